"""Quality filtering: reject text whose compression ratio is too low or too high for its length.

Prose of a given length falls in a narrow band of Zstandard ratios. Text below the band is repetitive, and
text above it is noise, such as encoded data. The check runs on the whole document to catch long-range
repetition, and on fixed-size chunks to catch repetitive and noisy sections that would otherwise cancel out.
"""

import functools
from dataclasses import dataclass
from itertools import count

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, log2, size, when

from distillframe.functions.arrays import array_literal
from distillframe.llm.columns import pack_rows, apply_row_udf, with_struct_fields
from distillframe.llm.numeric import duplicate_group_ids
from distillframe.llm.words import WHITESPACE, iter_words, to_utf8_bytes

# Length class c contains texts of about 2 ** (c / 2) bytes.
_LENGTH_CLASSES = np.arange(63)
_RATIO_STEPS = 1000
_REPEAT_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_FRAME_BYTES = 5
_SIGMAS_PER_MAD = 1.4826

# (length in bytes, min ratio, max ratio) for prose in any script.
_PROSE_LIMITS = (
    (64, 0.45, 1.00),
    (128, 0.40, 1.00),
    (256, 0.34, 0.89),
    (512, 0.30, 0.81),
    (1024, 0.27, 0.75),
    (4096, 0.23, 0.70),
    (65536, 0.16, 0.68),
)

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_bytes bigint, ratio double, chunk_ratios array<double>"
)


@dataclass(frozen=True)
class Bands:
    """Lower and upper bounds on the acceptable compression ratio for each length class."""

    lower: tuple[float, ...]
    upper: tuple[float, ...]

    @classmethod
    def for_any_prose(cls) -> "Bands":
        lengths, *bounds = zip(*_PROSE_LIMITS)
        return cls(
            *(
                tuple(np.interp(_LENGTH_CLASSES, 2 * np.log2(lengths), bound).tolist())
                for bound in bounds
            )
        )

    def at(self, n_bytes: Column) -> tuple[Column, Column]:
        length_class = _length_class(n_bytes)
        return (
            array_literal(self.lower, "double")[length_class],
            array_literal(self.upper, "double")[length_class],
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet in addition to its compression band."""

    min_words: int = 10
    max_repeat_percent: int = 20
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3


def fit_compression_bands(
    docs: DataFrame,
    sigmas: float = 3.0,
    margins: tuple[float, float] = (0.1, 0.35),
    prior_documents: int = 20,
) -> Bands:
    """Tighten the default bands to this corpus, using an exact histogram of its compression ratios.

    Each band extends `sigmas` robust standard deviations from its length class's median. `margins` sets
    the minimum extent below and above, as fractions of the median. The default band acts as a prior with
    weight `prior_documents`, so bands for rare lengths stay wide. A median filter over three adjacent
    classes keeps one large group of duplicates from determining the band for its length.
    """
    text = to_utf8_bytes("text")
    ratio_bin = F.round(
        apply_row_udf(compression_ratio, "double", text) * _RATIO_STEPS
    ).cast("int")
    binned = docs.select(
        _length_class(length(text)).alias("length_class"), ratio_bin.alias("step")
    )
    histogram = np.zeros((len(_LENGTH_CLASSES), _RATIO_STEPS + 1))
    for length_class, ratio_bin, n_docs in (
        binned.groupBy("length_class", "step").count().collect()
    ):
        histogram[length_class, ratio_bin] = n_docs

    default_bands = Bands.for_any_prose()
    lower = np.array(default_bands.lower)
    upper = np.array(default_bands.upper)
    ratios = np.linspace(0, 1, _RATIO_STEPS + 1)
    for length_class in np.flatnonzero(histogram.any(axis=1)):
        counts = histogram[length_class]
        median = _weighted_median(ratios, counts)
        if not lower[length_class] <= median <= upper[length_class]:
            continue
        half_width = (
            sigmas * _SIGMAS_PER_MAD * _weighted_median(np.abs(ratios - median), counts)
        )
        lower_margin, upper_margin = (
            max(half_width, margin * median) for margin in margins
        )
        data_weight = counts.sum() / (counts.sum() + prior_documents)
        lower[length_class] += data_weight * max(
            0, median - lower_margin - lower[length_class]
        )
        upper[length_class] -= data_weight * max(
            0, upper[length_class] - median - upper_margin
        )
    return Bands(_median_filter(lower), _median_filter(upper))


def with_quality(
    docs: DataFrame, bands: Bands | None = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for `text`, the `base_failed` and `kept` flags, and a `reason` for rejected rows.

    `base_failed` flags documents with too few words, or too many words in repeated 5-grams. If `bands` is
    omitted, it is fitted to `docs` in an extra pass. Text is never shuffled. Null and empty texts are rejected
    as too short, long texts are not truncated, and duplicate rows get identical results. Other columns pass
    through unless an added column has the same name. Empty input produces empty output.
    """
    bands = bands or fit_compression_bands(docs)
    metrics = apply_row_udf(
        functools.partial(measure, chunk_bytes=rules.chunk_bytes),
        _METRICS_SCHEMA,
        to_utf8_bytes("text"),
    )
    lower, upper = bands.at(col("n_bytes"))
    chunk_band = bands.at(lit(rules.chunk_bytes))
    n_bad_chunks = size(
        F.filter("chunk_ratios", lambda ratio: ~ratio.between(*chunk_band))
    )
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < lower, "repetitive")
        .when(col("ratio") > upper, "incompressible")
        .when(
            n_bad_chunks > rules.max_bad_chunk_share * size("chunk_ratios"),
            "bad_chunks",
        )
    )
    result_columns = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return with_struct_fields(docs, metrics).withColumns(result_columns)


def drop_low_quality(
    docs: DataFrame, bands: Bands | None = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the `with_quality` checks, with the input columns unchanged."""
    return (
        with_quality(pack_rows(docs, "text"), bands, rules)
        .where("kept")
        .select("row.*")
    )


def measure(text: bytes, chunk_bytes: int) -> dict:
    """Compute word statistics and compression ratios. The last chunk overlaps the previous one to stay full-size."""
    word_to_id: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(word_to_id.setdefault, iter_words(text), count()), np.int64
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    last_chunk_start = len(text) - chunk_bytes
    chunk_starts = (
        [*range(0, last_chunk_start, chunk_bytes), last_chunk_start]
        if last_chunk_start >= 0
        else []
    )
    return {
        "n_words": len(word_ids),
        "word_chars": len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_ngram_words(word_ids),
        "n_bytes": len(text),
        "ratio": compression_ratio(text),
        "chunk_ratios": [
            compression_ratio(text[start : start + chunk_bytes])
            for start in chunk_starts
        ],
    }


def compression_ratio(text: bytes) -> float:
    """Return compressed size (excluding frame headers) over original size, capped at 1. Empty text returns 1."""
    return (
        min(1.0, (len(_make_compressor().compress(text)) - _FRAME_BYTES) / len(text))
        if text
        else 1.0
    )


@functools.cache
def _make_compressor() -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        compression_level=3,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    return zstandard.ZstdCompressor(compression_params=params)


def _count_repeated_ngram_words(word_ids: np.ndarray) -> int:
    """Count words in repeated n-grams. N-grams are encoded in base `len(word_ids)` and reindexed to avoid overflow."""
    base = len(word_ids)
    n_ngrams = len(word_ids) - _REPEAT_WINDOW + 1
    if n_ngrams < 2:
        return 0
    ngram_ids, id_bound = word_ids[:n_ngrams], base
    for offset in range(1, _REPEAT_WINDOW):
        if id_bound * base >= 2**63:
            ngram_ids = np.unique(ngram_ids, return_inverse=True)[1]
            id_bound = base
        ngram_ids = ngram_ids * base + word_ids[offset : offset + n_ngrams]
        id_bound = id_bound * base
    if np.diff(np.sort(ngram_ids)).all():
        return 0
    return np.count_nonzero(
        np.convolve(duplicate_group_ids(ngram_ids) >= 0, np.ones(_REPEAT_WINDOW, bool))
    )


def _length_class(n_bytes: Column) -> Column:
    return F.round(2 * log2(greatest(n_bytes, lit(1)))).cast("int")


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


def _median_filter(bounds: np.ndarray) -> tuple[float, ...]:
    padded = np.pad(bounds, 1, mode="edge")
    return tuple(np.median([padded[:-2], bounds, padded[2:]], axis=0).tolist())
