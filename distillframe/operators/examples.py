"""Build student training texts from document-summary pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    sequence,
    sha2,
    size,
    substr,
    when,
)

from distillframe.functions.chat import (
    ChatFormat,
    echoed_prompt_length,
    exchange_text,
    messages,
    prompt_text,
)
from distillframe.functions.prompts import DEFAULT_TEMPLATE, PromptTemplate
from distillframe.functions.summary_format import check_format_rules, summary_lines
from distillframe.functions.text import is_non_empty, trim
from distillframe.functions.tokens import count_tokens
from distillframe.operators.staging import compute_once, materialize
from distillframe.settings import Training

_COPIES_PER_TASK = 1 << 16


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose `document` and `summary` are neither null nor empty."""
    return pairs.where(is_non_empty(col("document")) & is_non_empty(col("summary")))


def with_record_key(pairs: DataFrame) -> DataFrame:
    """Return complete pairs with a unique `record` key built from a content hash and a duplicate index.

    Splits and shuffles on this key are reproducible regardless of input file layout or row order.
    """
    copies = col("copies")
    chunk_start = col("first")
    pair_counts = (
        filter_complete_pairs(pairs)
        .groupBy("document", "summary")
        .agg(count("*").alias("copies"))
    )
    content_hash = left(
        sha2(concat_ws(":", length("document"), "document", "summary"), 256), lit(32)
    )
    chunk_starts = explode(sequence(lit(1), copies, lit(_COPIES_PER_TASK)))
    chunks = materialize(pair_counts.withColumn("digest", content_hash)).withColumn(
        "first", chunk_starts
    )
    overflow_chunks = chunks.where(
        (copies > _COPIES_PER_TASK) & (chunk_start > 1)
    ).repartition("first")
    rebalanced = chunks.where(chunk_start == 1).union(overflow_chunks)
    indexed_pairs = rebalanced.withColumn(
        "copy",
        explode(
            sequence(chunk_start, least(chunk_start + _COPIES_PER_TASK - 1, copies))
        ),
    )
    return indexed_pairs.select(
        concat_ws(":", "digest", "copy").alias("record"), "document", "summary"
    )


def build_training_texts(
    pairs: DataFrame,
    template: PromptTemplate = DEFAULT_TEMPLATE,
    chat: ChatFormat = ChatFormat(),
) -> DataFrame:
    """Return complete pairs with `text`: the prompt as the user turn and the summary as the model turn."""
    text = exchange_text(template.fill(col("document")), col("summary"), chat)
    return filter_complete_pairs(pairs).withColumn("text", text)


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate on `text` and count `copies`. The result is evenly partitioned regardless of file layout."""
    return texts.groupBy("text").agg(count("*").alias("copies"))


def with_messages(
    pairs: DataFrame, template: PromptTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Drop pairs with a null document and add `messages` for tools that apply their own chat template."""
    valid_pairs = pairs.where(col("document").isNotNull())
    return valid_pairs.withColumn(
        "messages", messages(template.fill(col("document")), col("summary"))
    )


def preview_training_text(
    pairs: DataFrame,
    key: str,
    position: int = 3,
    template: PromptTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Return the training text at a zero-based position in key order, or no rows if out of range."""
    return build_training_texts(
        filter_complete_pairs(pairs).orderBy(key).offset(position).limit(1), template
    )


def without_prompt_echo(pairs: DataFrame) -> DataFrame:
    """Strip the echoed prompt from the start of each `summary`, trim the result and add `had_echo`.

    An echoed prompt would duplicate the document in the training text, and truncation could then
    remove the actual summary. Pairs left with an empty summary are dropped.
    """
    echo_length = col("_echo")
    cleaned = compute_once(
        pairs.withColumn("_echo", echoed_prompt_length(col("summary"))),
        summary=trim(substr("summary", echo_length + 1)),
        had_echo=echo_length > 0,
    )
    return cleaned.drop("_echo").where(is_non_empty(col("summary")))


def with_format_flags(pairs: DataFrame) -> DataFrame:
    """Validate the format of `summary`, adding `n_lines`, one flag per rule and `passes`."""
    lines = col("_lines")
    flags = {"n_lines": size(lines), **check_format_rules(lines)}
    return (
        pairs.withColumn("_lines", summary_lines(col("summary")))
        .withColumns(flags)
        .drop("_lines")
    )


def truncation_stats(
    pairs: DataFrame,
    by: str,
    template: PromptTemplate = DEFAULT_TEMPLATE,
    training: Training = Training(),
) -> DataFrame:
    """Count `pairs`, `truncated` pairs, `tokens_lost` and `summaries_lost` (fully truncated) per group."""
    limit = training.max_seq_length
    text = col("text")
    excess = col("excess")
    # A text cannot have more tokens than characters, so only texts longer than the limit are tokenized.
    tokens_over_limit = greatest(
        when(length(text) > limit, count_tokens(text) - limit), lit(0)
    )
    prompt = prompt_text(template.fill(col("document")), add_generation_prompt=True)
    pair_stats = build_training_texts(pairs, template).withColumn(
        "excess", tokens_over_limit
    )
    pair_stats = compute_once(
        pair_stats, loses_summary=(excess > 0) & (count_tokens(prompt) >= limit)
    )
    return pair_stats.groupBy(by).agg(
        count("*").alias("pairs"),
        count_if(excess > 0).alias("truncated"),
        F.sum(excess).alias("tokens_lost"),
        count_if("loses_summary").alias("summaries_lost"),
    )
