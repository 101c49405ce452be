"""A lightweight extractive summarizer that learns to select sentences that overlap with the teacher's summary."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    rtrim,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from distillframe.functions.arrays import integer_divide
from distillframe.functions.summary_format import EXPECTED_LINES, MAX_LINE_LENGTH
from distillframe.functions.text import overlap, sentences, words
from distillframe.models.base import GenerationConfig, TextModel, TrainingRun
from distillframe.operators.lookup import lookup
from distillframe.operators.split import train_and_test
from distillframe.operators.staging import compute_once, materialize
from distillframe.settings import Training

# Pseudocount of neutral observations per feature, which shrinks the weights of rare features toward zero.
_SMOOTHING_COUNT = 10


def _sentence_features(
    sentence_words: Column, index: Column, n_sentences: Column
) -> Column:
    """Build a sentence's features: first and last word, position from each end of the document, and length."""
    features = {
        "opens": sentence_words[0],
        "closes": element_at(sentence_words, -1),
        "from_start": least(index, lit(8)),
        "from_end": least(n_sentences - index, lit(3)),
        "length": least(integer_divide(size(sentence_words), 2), lit(12)),
    }
    return array(
        *(concat_ws(":", lit(name), value) for name, value in features.items())
    )


@dataclass(frozen=True)
class ExtractiveStudent(TextModel):
    """A linear model with one `weight` per feature (`cue`). A sentence's score is the sum of its feature weights.

    A weight measures how much more the sentences with that feature overlap with the teacher's
    summary than the average sentence in the same document.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame) -> "ExtractiveStudent":
        documents = compute_once(
            pairs,
            words=transform(sentences(col("document")), words),
            wanted=array_distinct(words(col("summary"))),
        )
        overlaps = transform(
            "words", lambda sentence: overlap(col("wanted"), array_distinct(sentence))
        )
        scored = documents.withColumn("overlap", overlaps).withColumns(
            {
                "n_sentences": size("words"),
                "total_overlap": aggregate("overlap", lit(0.0), operator.add),
            }
        )
        exploded = scored.select(
            "*", posexplode(arrays_zip("words", "overlap")).alias("index", "sentence")
        )
        observations = exploded.select(
            explode(
                _sentence_features(
                    col("sentence.words"), col("index"), col("n_sentences")
                )
            ).alias("cue"),
            (col("sentence.overlap") - col("total_overlap") / col("n_sentences")).alias(
                "advantage"
            ),
        )
        weight = F.sum("advantage") / (count("*") + _SMOOTHING_COUNT)
        # Floating-point sums depend on addition order, so cast to decimal to keep sentence selection deterministic.
        return cls(
            observations.groupBy("cue").agg(
                weight.cast("decimal(10, 9)").alias("weight")
            )
        )

    def pick(
        self, documents: DataFrame, key: str, top_n: int = EXPECTED_LINES
    ) -> DataFrame:
        """Return `key`, `n_sentences` and `picked`, the ascending 1-based indices of the top-scoring sentences."""
        with_sentences = documents.select(
            key, sentences(col("document")).alias("sentences")
        )
        with_counts = with_sentences.withColumn(
            "n_sentences", zeroifnull(array_size("sentences"))
        )
        exploded = with_counts.select(
            key, "n_sentences", posexplode_outer("sentences").alias("index", "sentence")
        )
        features = _sentence_features(col("words"), col("index"), col("n_sentences"))
        with_features = exploded.withColumn("words", words(col("sentence"))).withColumn(
            "cue", explode(features)
        )
        weighted = lookup(with_features, self.weights, spread_by=[key, "index"])
        scored = weighted.groupBy(key, "n_sentences", "index").agg(
            zeroifnull(F.sum("weight")).alias("score")
        )
        rank = row_number().over(
            Window.partitionBy(key).orderBy(desc("score"), "index")
        )
        top_sentences = scored.withColumn("rank", rank).where(col("rank") <= top_n)
        return top_sentences.groupBy(key, "n_sentences").agg(
            sort_array(collect_list(col("index") + 1)).alias("picked")
        )

    def _with_picked_sentences(self, documents: DataFrame, key: str) -> DataFrame:
        picked_sentences = F.filter(
            sentences(col("document")),
            lambda _, index: array_contains("picked", index + 1),
        )
        return documents.join(
            self.pick(documents, key).drop("n_sentences"), key
        ).withColumn("picked", picked_sentences)

    def overlaps(self, pairs: DataFrame, key: str) -> DataFrame:
        """Return `key` and the word `overlap` between the selected sentences and the teacher's summary."""
        texts = array_join("picked", " "), col("summary")
        score = overlap(*(array_distinct(words(text)) for text in texts))
        return self._with_picked_sentences(pairs, key).select(
            key, score.alias("overlap")
        )

    def complete(
        self, prompts: DataFrame, key: str, config: GenerationConfig
    ) -> DataFrame:
        """Complete each prompt with the selected sentences as dash bullets, truncated to the required line length."""
        bullets = transform(
            "picked",
            lambda text: rtrim(concat(lit("- "), text).substr(1, MAX_LINE_LENGTH)),
        )
        generated_text = concat("prompt", array_join(bullets, "\n"))
        completions = self._with_picked_sentences(prompts, key).withColumn(
            "generated_text", generated_text
        )
        return completions.withColumn("error", lit(None).cast("string")).drop("picked")


def train_extractive_student(
    pairs: DataFrame, key: str, training: Training = Training()
) -> TrainingRun:
    """Fit on the train split in a single step. The loss is one minus the mean held-out overlap."""
    train, test = train_and_test(pairs, key, training)
    student = ExtractiveStudent(materialize(ExtractiveStudent.fit(train).weights))
    loss = (1 - avg("overlap")).alias("eval_loss")
    losses = student.overlaps(test, key).agg(lit(1).cast("bigint").alias("step"), loss)
    total_rows = pairs.count()
    return TrainingRun(
        student,
        total_rows - training.test_rows(total_rows),
        training.test_rows(total_rows),
        1,
        losses,
    )
