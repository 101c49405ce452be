"""Build prompts and apply the token limits that determine which documents are sent to a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from distillframe.functions.chat import prompt_text
from distillframe.functions.prompts import DEFAULT_TEMPLATE, PromptTemplate
from distillframe.functions.tokens import count_prompt_tokens, count_tokens
from distillframe.operators.staging import compute_once
from distillframe.operators.sweeps import aggregate_per_setting
from distillframe.settings import Prompting

_QUANTILE_ACCURACY = 2000


def build_prompt(document: Column, prompting: Prompting = Prompting()) -> Column:
    """Build the chat-formatted prompt for a document."""
    return prompt_text(
        prompting.template.fill(document),
        prompting.add_generation_prompt,
        prompting.chat,
    )


def input_length(document: Column, prompting: Prompting = Prompting()) -> Column:
    """Return the length checked against the input limit: the document's tokens plus one start token."""
    return prompting.tokenizer.count(document) + 1


def is_too_long(document: Column, prompting: Prompting = Prompting()) -> Column:
    return prompting.tokenizer.exceeds(document, prompting.max_input_length - 1)


def admission(
    document: Column, prompting: Prompting = Prompting(), limit_input: bool = True
) -> Column:
    """Return the first applicable rejection reason (`no_text`, `too_long`, `no_room`), or `ok`."""
    status = when(document.isNull(), "no_text")
    if limit_input:
        status = status.when(is_too_long(document, prompting), "too_long")
    reaches_max_length = prompting.tokenizer.exceeds(
        build_prompt(document, prompting), prompting.max_length - 1
    )
    return status.when(reaches_max_length, "no_room").otherwise("ok")


def split_by_length(
    documents: DataFrame, prompting: Prompting = Prompting()
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those within and over the input limit, adding `n_tokens`. Does not truncate."""
    document = col("document")
    n_tokens = input_length(document, prompting)
    within_limit = compute_once(documents, n_tokens=n_tokens).where(
        col("n_tokens") <= prompting.max_input_length
    )
    over_limit = (
        compute_once(documents, _over=is_too_long(document, prompting))
        .where("_over")
        .drop("_over")
    )
    return within_limit, over_limit.withColumn("n_tokens", n_tokens)


def with_generation_budget(
    documents: DataFrame, prompting: Prompting = Prompting()
) -> DataFrame:
    """Add `prompt_tokens` and `max_new_tokens`, the token budget remaining for the completion."""
    with_counts = documents.withColumn(
        "prompt_tokens",
        prompting.tokenizer.count(build_prompt(col("document"), prompting)),
    )
    return with_counts.withColumn(
        "max_new_tokens", greatest(prompting.max_length - col("prompt_tokens"), lit(0))
    )


def sweep_length_limits(
    documents: DataFrame,
    limits: Sequence[int],
    template: PromptTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Count skipped documents, kept documents and prompt tokens for each `token_limit`.

    Each limit is applied as both the input limit and the maximum total length.
    """
    document = col("document")
    document_tokens = col("own_tokens")
    prompt_tokens = col("prompt_tokens")
    with_counts = documents.where(document.isNotNull()).withColumn(
        "own_tokens", count_tokens(document)
    )
    with_counts = with_counts.withColumn(
        "prompt_tokens", count_prompt_tokens(template, document, document_tokens)
    )

    def build_metrics(limit: int) -> dict[str, Column]:
        fits_input_limit = document_tokens + 1 <= limit
        is_eligible = fits_input_limit & (prompt_tokens < limit)
        return {
            "token_limit": lit(limit),
            "too_long": count_if(~fits_input_limit),
            "no_room": count_if(fits_input_limit & ~is_eligible),
            "kept": count_if(is_eligible),
            "prompt_tokens": zeroifnull(F.sum(when(is_eligible, prompt_tokens))),
        }

    return aggregate_per_setting(with_counts, map(build_metrics, limits))


def length_quantiles(
    documents: DataFrame,
    by: str,
    quantiles: Sequence[float],
    prompting: Prompting = Prompting(),
) -> DataFrame:
    """Return the exact `documents` count and approximate token length per group and `quantile`.

    Quantile sketches are built per partition and then merged, so skewed groups add no extra cost.
    `n_tokens` is always an observed length, with a rank error of at most 0.05 percent.
    """
    non_null_documents = documents.where(col("document").isNotNull())
    lengths = non_null_documents.select(
        by, input_length(col("document"), prompting).alias("n_tokens")
    )
    probabilities = lit(list(quantiles))
    group_stats = lengths.groupBy(by).agg(
        count("*").alias("documents"),
        percentile_approx("n_tokens", probabilities, _QUANTILE_ACCURACY).alias(
            "n_tokens"
        ),
    )
    estimates = group_stats.select(
        by, "documents", inline(arrays_zip(probabilities.alias("quantile"), "n_tokens"))
    )
    return estimates.select(by, "quantile", "documents", "n_tokens")
