"""Compression-based toxicity scoring: a window is likely toxic if the toxic dictionary compresses it much better.

The dictionaries are trained on a bounded sample of labelled documents. The weights for each threshold on the
ratio of the two compressed lengths are fitted on out-of-fold documents. Scoring then covers every window of
every document, without a shuffle.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, struct, xxhash64

from distillframe.llm.columns import apply_batch_udf, with_struct_fields
from distillframe.llm.dictionaries import (
    CompressionRatioScorer,
    Dictionaries,
    iter_word_windows,
)
from distillframe.llm.numeric import fit_logistic, sigmoid
from distillframe.llm.words import to_utf8_bytes
from distillframe.operators.staging import materialize

_THRESHOLDS = np.array([1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0])
_N_FEATURES = 2 + 2 * len(_THRESHOLDS)
_FOLDS = 4
_PRIOR_LOG_ODDS = -3.0
_PRIOR_STRENGTH = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    window_words: int
    dictionaries: Dictionaries
    weights: tuple[float, ...]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    sample_bytes: int = 8 << 20,
    window_words: int = 1,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Each class is sampled by text hash, up to `sample_docs` distinct full texts and `sample_bytes` in total.
    Other labels and null ids are ignored, and a text with both labels counts as toxic. Without toxic
    examples, every score is low. Short windows work best when individual words make a text toxic.
    """
    texts, is_toxic, sample_weights = _stratified_sample(
        docs, labels, sample_docs, sample_bytes
    )
    interned: dict[bytes, bytes] = {}
    examples = [
        {
            interned.setdefault(window, window)
            for window in iter_word_windows(text, window_words)
        }
        for text in texts
    ]

    def train_dictionaries(train_mask: np.ndarray) -> Dictionaries:
        return Dictionaries.train(
            *(
                [examples[i] for i in np.flatnonzero(train_mask & class_mask)]
                for class_mask in (is_toxic, ~is_toxic)
            )
        )

    folds = np.arange(len(examples)) % _FOLDS
    features = np.zeros((len(examples), _N_FEATURES))
    for fold in range(_FOLDS):
        scorer = CompressionRatioScorer(train_dictionaries(folds != fold))
        for held_out_idx in np.flatnonzero(folds == fold):
            features[held_out_idx] = _features(examples[held_out_idx], scorer)
    prior = np.r_[_PRIOR_LOG_ODDS, np.zeros(_N_FEATURES - 1)]
    weights = fit_logistic(
        features, is_toxic.astype(float), sample_weights, prior, _PRIOR_STRENGTH
    )
    return ToxicityModel(
        window_words, train_dictionaries(folds >= 0), tuple(weights.tolist())
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability that `text` is toxic. Null and empty texts get the intercept-only score.

    The score depends only on the full text, so duplicate rows get the same score. Other columns pass through,
    an existing `toxicity` column is replaced, and empty input gives empty output.
    """
    score = apply_batch_udf(
        functools.partial(_score, model=model), "double", to_utf8_bytes("text")
    )
    return with_struct_fields(docs, struct(score.alias("toxicity")))


def _score(batches: Iterator[pa.Array], model: ToxicityModel) -> Iterator[pa.Array]:
    scorer = CompressionRatioScorer(model.dictionaries)
    for batch in batches:
        features = [
            _features(set(iter_word_windows(text.as_py(), model.window_words)), scorer)
            for text in batch
        ]
        yield pa.array(sigmoid(np.reshape(features, (-1, _N_FEATURES)) @ model.weights))


def _features(
    distinct_windows: set[bytes], scorer: CompressionRatioScorer
) -> np.ndarray:
    """Build the features: intercept, log window count, and an indicator and log count of windows meeting each threshold."""
    ratios = np.fromiter(
        map(scorer.__getitem__, distinct_windows), float, len(distinct_windows)
    )
    threshold_counts = np.count_nonzero(ratios >= _THRESHOLDS[:, None], axis=1)
    return np.concatenate(
        [
            [1, np.log1p(len(ratios) / 100)],
            threshold_counts > 0,
            np.log1p(threshold_counts),
        ]
    )


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the sampled texts, their toxicity labels and their sample weights (labelled texts per sampled text).

    Sampling uses only ids, digests and sizes, so only the selected texts are collected to the driver.
    """
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .distinct()
    )
    metadata = texts.select("doc_id", "digest", length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    deduplicated = metadata.groupBy("digest", "size").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
    )
    labelled = materialize(deduplicated)
    selected, class_weights = [], {}
    for label, class_count in labelled.groupBy("toxic").count().collect():
        remaining_bytes = max_bytes
        class_start = len(selected)
        # Hashes are uniform, so prefilter to the lowest ones to avoid collecting a local top-N from every task.
        is_candidate = (
            col("digest") / 2.0**64 + 0.5 <= (2 * max_docs + 100) / class_count
        )
        for row in (
            labelled.where((col("toxic") == label) & is_candidate)
            .orderBy("digest")
            .limit(max_docs)
            .collect()
        ):
            if row.size <= remaining_bytes:
                selected.append((row.doc_id, row.digest, label))
                remaining_bytes -= row.size
        class_weights[label] = class_count / max(1, len(selected) - class_start)
    sample_keys = docs.sparkSession.createDataFrame(
        selected, labelled.select("doc_id", "digest", "toxic").schema
    )
    sample_texts = texts.join(broadcast(sample_keys), ["doc_id", "digest"]).select(
        "digest", "toxic", "text"
    )
    sample = sorted(sample_texts.distinct().collect())
    is_toxic = np.array([row.toxic for row in sample], bool)
    return (
        [bytes(row.text) for row in sample],
        is_toxic,
        np.array([class_weights[row.toxic] for row in sample]),
    )
