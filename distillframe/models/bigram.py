"""A count-based bigram student model.

This is not a practical summarizer. Spark can fit it exactly at any scale, so it provides a
baseline for the held-out loss of real students and lets every job run without model files.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    log,
    struct,
    zeroifnull,
)

from distillframe.functions.arrays import adjacent_pairs
from distillframe.functions.tokens import count_tokens, first_token
from distillframe.models.base import GenerationConfig, TextModel
from distillframe.models.decoding import generate_continuations
from distillframe.operators.budget import build_prompt
from distillframe.operators.generation import row_seed
from distillframe.operators.logits import prune_candidates
from distillframe.operators.lookup import lookup
from distillframe.operators.staging import materialize
from distillframe.settings import Prompting, Sampling

BIGRAM_COLUMNS = ("context", "token")


def explode_bigrams(df: DataFrame, sequence: Column, *keep_cols: str) -> DataFrame:
    """Explode each sequence into one (`context`, `token`) row per pair of adjacent tokens."""
    sequences = df.select(*keep_cols, sequence.alias("_sequence"))
    return sequences.select(
        *keep_cols, inline(adjacent_pairs(col("_sequence"), *BIGRAM_COLUMNS))
    )


def count_bigrams(
    df: DataFrame, sequence: Column, *by: str, copies: Column | None = None
) -> DataFrame:
    """Count bigrams as `n_seen`, grouped by `by`, `context` and `token`. Each row is weighted by `copies`."""
    weighted = df.withColumn("n_seen", lit(1) if copies is None else copies)
    return merge_counts(explode_bigrams(weighted, sequence, *by, "n_seen"), *by)


def merge_counts(counts: DataFrame, *by: str) -> DataFrame:
    """Sum counts per `by` and bigram. Merging counts from separate datasets is the same as fitting their union."""
    return counts.groupBy(*by, *BIGRAM_COLUMNS).agg(F.sum("n_seen").alias("n_seen"))


@dataclass(frozen=True)
class BigramStudent(TextModel):
    """Laplace-smoothed bigram model: p(token | context) = (`n_seen` + 1) / (context total + `vocabulary_size`)."""

    counts: DataFrame

    @cached_property
    def totals(self) -> DataFrame:
        """One row per known token as `context`, with the `total` count of bigrams that start with it."""
        contributions = array(
            struct("context", col("n_seen").alias("total")),
            struct(col("token").alias("context"), lit(0).cast("bigint").alias("total")),
        )
        return materialize(
            self.counts.select(inline(contributions))
            .groupBy("context")
            .agg(F.sum("total").alias("total"))
        )

    @cached_property
    def vocabulary_size(self) -> int:
        """The number of known tokens, plus one for all out-of-vocabulary tokens."""
        return (
            self.counts.select(explode(array(*BIGRAM_COLUMNS))).distinct().count() + 1
        )

    def probabilities(self) -> DataFrame:
        """Return the bigram counts with their smoothed `probability`."""
        with_totals = lookup(self.counts, self.totals, spread_by=["token"])
        return with_totals.select(
            *BIGRAM_COLUMNS, "n_seen", self._probability().alias("probability")
        )

    def losses(self, df: DataFrame, key: str, sequence: Column) -> DataFrame:
        """Return the number of bigrams (`n_scored`) and their mean `loss` in nats for each row."""
        bigrams = lookup(
            explode_bigrams(df, sequence, key),
            self.counts,
            self.totals,
            spread_by=[key],
        )
        return bigrams.groupBy(key).agg(
            count("*").alias("n_scored"), avg(-log(self._probability())).alias("loss")
        )

    def _probability(self) -> Column:
        return (zeroifnull("n_seen") + 1) / (zeroifnull("total") + self.vocabulary_size)

    def continue_documents(
        self, documents: DataFrame, key: str, prompting: Prompting, sampling: Sampling
    ) -> DataFrame:
        """Return `key`, the space-joined generated tokens as `output`, and `stop_reason`.

        Generation starts after the document's first token. All prompts share the same suffix, so
        starting from their last token would ignore the document entirely.
        """
        prompts = documents.withColumns(
            {
                "prompt": build_prompt(col("document"), prompting),
                "seed": row_seed(key, sampling),
            }
        )
        return self._continue(prompts, prompting.max_length, sampling).select(
            key, "output", "stop_reason"
        )

    def complete(
        self, prompts: DataFrame, key: str, config: GenerationConfig
    ) -> DataFrame:
        completions = self._continue(prompts, config.max_length, config.sampling)
        result_cols = {
            "generated_text": concat("prompt", "output"),
            "error": lit(None).cast("string"),
        }
        return completions.withColumns(result_cols).drop("output", "stop_reason")

    def _continue(
        self, prompts: DataFrame, max_length: int, sampling: Sampling
    ) -> DataFrame:
        max_new_tokens = zeroifnull(max_length - count_tokens(col("prompt")))
        decoder_inputs = prompts.withColumns(
            {"start": first_token(col("document")), "room": max_new_tokens}
        )
        return generate_continuations(
            decoder_inputs,
            prune_candidates(
                self.counts.withColumn("logit", log("n_seen")),
                *BIGRAM_COLUMNS,
                sampling
            ),
        )


@dataclass(frozen=True)
class UpdatedBigramStudent(BigramStudent):
    """A student that also records the `path` and `digest` of each pair file merged into it."""

    merged_files: DataFrame
