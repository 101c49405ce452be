"""An n-gram student for next-token prediction that backs off to shorter contexts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from distillframe.models.base import Model
from distillframe.operators.lookup import lookup
from distillframe.operators.subwords import END_ID

# Pseudocount added to each context's total, so a context seen only once is not rated fully reliable.
_PRIOR_MISSES = 2


def _context_columns(order: int) -> list[str]:
    return [f"back_{distance}" for distance in range(1, order + 1)]


def _explode_token_positions(
    examples: DataFrame, order: int, *keep_cols: str
) -> DataFrame:
    """Return one row per token after the first, with its 1-based `place`, `actual_id` and null-padded context."""
    num_targets = size("input_ids") - 1
    padded = concat(array_repeat(lit(None).cast("bigint"), order - 1), col("input_ids"))
    shifted = [
        F.slice("_padded", order + 1 - distance, num_targets).alias(name)
        for distance, name in enumerate(["actual_id", *_context_columns(order)])
    ]
    exploded = examples.withColumn("_padded", padded).select(
        *keep_cols, posexplode(arrays_zip(*shifted))
    )
    return exploded.select(*keep_cols, (col("pos") + 2).alias("place"), "col.*")


@dataclass(frozen=True)
class BackoffStudent(Model):
    """Stores the most frequent next token and its reliability for each context of up to `order` token ids.

    Each position is predicted from the matching context with the highest reliability in training.
    """

    rules: DataFrame
    order: int

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 2) -> "BackoffStudent":
        context_cols = _context_columns(order)
        ngram_counts = (
            _explode_token_positions(examples, order)
            .groupBy(*context_cols, "actual_id")
            .count()
        )
        # Derive the lower-order counts from these to avoid rescanning the examples.
        context_length = sum(col(name).isNotNull().cast("int") for name in context_cols)
        by_length = ngram_counts.withColumn(
            "length", explode(sequence(lit(0), context_length))
        )
        truncated_cols = [
            when(col("length") > index, col(name)).alias(name)
            for index, name in enumerate(context_cols)
        ]
        counts = by_length.groupBy("length", *truncated_cols, "actual_id").agg(
            F.sum("count").alias("count")
        )
        rules = counts.groupBy("length", *context_cols).agg(
            F.min(struct(-col("count"), "actual_id"))["actual_id"].alias("guess"),
            (F.max("count") / (F.sum("count") + _PRIOR_MISSES)).alias("reliability"),
        )
        return cls(rules, order)

    def predict(self, examples: DataFrame, key: str) -> DataFrame:
        """Return `key`, `place`, `actual_id` and `predicted_id`, predicting from the preceding tokens only."""
        lengths = range(1, self.order + 1)
        rule = struct("reliability", "length", "guess")
        rule_tables = [
            self.rules.where(col("length") == length).select(
                *_context_columns(length), rule.alias(f"rule_{length}")
            )
            for length in lengths
        ]
        unigram_rule = self.rules.where(col("length") == 0).first()
        matched = lookup(
            _explode_token_positions(examples, self.order, key),
            *rule_tables,
            spread_by=[key, "place"],
        )
        best_rule = array_max(array(*(f"rule_{length}" for length in lengths)))
        prediction = coalesce(
            best_rule["guess"], lit(unigram_rule["guess"] if unigram_rule else END_ID)
        )
        return matched.select(
            key, "place", "actual_id", prediction.alias("predicted_id")
        )
