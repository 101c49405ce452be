"""Detect and redact PII with weak supervision, using only Spark SQL functions.

Regexes extract candidate spans, and regex, gazetteer and context labelers vote on each. There are no
ground-truth labels, so expectation-maximisation (EM) estimates labeler accuracies from their agreement
across the corpus. The resulting soft labels train a span classifier, which makes the final predictions.
Spans stay in their document's row; only vote pattern counts are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    printf,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from distillframe.functions.arrays import array_literal
from distillframe.llm.columns import let, with_struct_fields
from distillframe.llm.numeric import fit_logistic, sigmoid
from distillframe.llm.pii_labelers import (
    SPAN_FINDERS,
    KINDS,
    LABELERS,
    SpanFinder,
    passes_check,
)
from distillframe.llm.words import null_to_empty

_CONTEXT_BYTES = 48
_SURFACE_PATTERNS = (r"\p{Lu}", r"\p{Ll}", "[0-9]", "[ .-]", ".{24}")
_N_FEATURES = len(LABELERS) + len(KINDS) + len(_SURFACE_PATTERNS)

_EM_ITERATIONS = 100
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_UNSUPPORTED_PROBABILITY = 0.05
_PRIOR_STRENGTH = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's accuracy, excluding abstentions, and the classifier weights for `_features`."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit labeler accuracies and the span classifier on all candidate spans in the corpus.

    Candidates are grouped by feature vector, which has bounded cardinality. The group counts are
    sufficient statistics for both EM and the classifier.
    """
    features = explode(transform(find_candidate_spans(col("text")), _features)).alias(
        "features"
    )
    pattern_counts = sorted(docs.select(features).groupBy("features").count().collect())
    feature_matrix = np.array([row.features for row in pattern_counts], float).reshape(
        -1, _N_FEATURES
    )
    counts = np.array([row["count"] for row in pattern_counts], float)
    accuracies, probabilities = estimate_labeler_accuracies(
        feature_matrix[:, : len(LABELERS)], counts
    )
    prior = np.r_[
        1 + _log_odds(accuracies),
        -np.ones(len(KINDS)),
        np.zeros(len(_SURFACE_PATTERNS)),
    ]
    weights = fit_logistic(
        feature_matrix, probabilities, counts, prior, _PRIOR_STRENGTH
    )
    return SpanModel(dict(zip(LABELERS, accuracies.tolist())), tuple(weights.tolist()))


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's PII probability from the pattern counts.

    Votes are 1 (PII), -1 (not PII) or 0 (abstain). Labelers are assumed to make independent errors and
    to be no worse than chance (Dawid and Skene, 1979).
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_ITERATIONS):
        probabilities = sigmoid(votes @ _log_odds(accuracies))
        expected_correct = (counts * probabilities) @ (votes > 0) + (
            counts * (1 - probabilities)
        ) @ (votes < 0)
        smoothed = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies = np.maximum(smoothed, 0.5)
    return accuracies, np.where(
        votes.any(axis=1), probabilities, _UNSUPPORTED_PROBABILITY
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def with_pii_spans(
    docs: DataFrame, model: SpanModel | None = None, threshold: float = 0.6
) -> DataFrame:
    """Add a `spans` column with the PII detected in `text`, sorted by start and then kind.

    Each span has `kind`, `start` and `end` in code points (end exclusive), `is_base` and `score`. Validated
    emails, IP addresses, cards and phone numbers are base spans and are always included. Other candidates
    must score at least `threshold` and not be contained in another span. Null and empty texts have no spans,
    duplicate rows get identical spans, and long texts are not truncated. Other columns pass through, an
    existing `spans` column is overwritten, and empty input produces empty output. If `model` is omitted,
    one is fitted to `docs` first.
    """

    def to_sortable_span(span: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("kind", "start", "end", "is_base", "score")
        )
        kind_order = array_position(lit(list(KINDS)), span["kind"])
        return struct(span["start"], kind_order, struct(*fields).alias("span"))

    pii_spans = _accepted_spans(col("text"), model or fit_span_model(docs), threshold)
    return with_struct_fields(
        docs,
        struct(
            sort_array(transform(pii_spans, to_sortable_span))["span"].alias("spans")
        ),
    )


def redact(
    docs: DataFrame, model: SpanModel | None = None, threshold: float = 0.6
) -> DataFrame:
    """Replace the spans that `with_pii_spans` detects in `text` with placeholders such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder. Everything else, including null text, is unchanged.
    """
    pii_spans = _accepted_spans(col("text"), model or fit_span_model(docs), threshold)
    redacted = let(
        col("text").cast("binary"),
        lambda text_bytes: let(pii_spans, lambda spans: _replace(text_bytes, spans)),
    )
    return docs.withColumn("text", redacted)


def find_candidate_spans(text: Column) -> Column:
    """Return every finder's matches, with their code point offsets, byte offsets and surrounding context."""

    def extract_candidates(text_bytes: Column) -> Column:
        def build_candidate(match: Column) -> Column:
            start = match["byte_end"] - octet_length(match["value"])
            end = match["byte_end"]
            return struct(
                *(
                    match[name].alias(name)
                    for name in ("kind", "value", "from_base", "end", "byte_end")
                ),
                (match["end"] - length(match["value"])).alias("start"),
                start.alias("byte_start"),
                passes_check(match["kind"], match["value"]).alias("passes_check"),
                lower(
                    _substring_by_bytes(
                        text_bytes, greatest(start - _CONTEXT_BYTES, lit(0)), start
                    )
                ).alias("before"),
                _substring_by_bytes(text_bytes, end, end + _CONTEXT_BYTES).alias(
                    "after"
                ),
            )

        match_groups = (
            when(
                text.rlike(prefilter),
                concat(*(_find_matches(text, finder) for finder in finders)),
            ).otherwise(array())
            for prefilter, finders in SPAN_FINDERS.items()
        )
        return transform(
            flatten(transform(concat(*match_groups), _with_end_offsets)),
            build_candidate,
        )

    return let(null_to_empty(text).cast("binary"), extract_candidates)


def _find_matches(text: Column, finder: SpanFinder) -> Column:
    """Return a finder's matches and the gaps before them as a single-struct array, empty if nothing matches."""

    def with_gaps(values: Column) -> Column:
        finder_fields = lit(finder.kind).alias("kind"), lit(finder.is_base).alias(
            "from_base"
        )
        return struct(
            *finder_fields,
            values.alias("values"),
            split(text, finder.pattern).alias("gaps"),
        )

    values = array(regexp_extract_all(text, lit(finder.pattern), 0))
    return transform(F.filter(values, lambda matches: size(matches) > 0), with_gaps)


def _with_end_offsets(matches: Column) -> Column:
    """Add end offsets as a running sum of gap and match lengths, since Spark does not return match positions."""

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        lengths = transform(
            matches["values"],
            lambda value, index: length_fn(matches["gaps"][index]) + length_fn(value),
        )
        return _prefix_scan(lengths, lambda acc, x: zeroifnull(acc) + x)

    def with_finder_fields(match: Column) -> Column:
        match_fields = (
            match[name].alias(name) for name in ("value", "end", "byte_end")
        )
        return struct(
            matches["kind"].alias("kind"),
            matches["from_base"].alias("from_base"),
            *match_fields,
        )

    columns = (
        matches["values"].alias("value"),
        compute_end_offsets(length).alias("end"),
        compute_end_offsets(octet_length).alias("byte_end"),
    )
    return transform(arrays_zip(*columns), with_finder_fields)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride each pass (Hillis-Steele)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(acc, lambda x, index: combine(get(acc, index - stride), x))

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return let(values.cast("array<int>"), scan)


def _features(candidate: Column) -> Column:
    """Build the feature vector: labeler votes, one-hot encoded kind and surface features of the value."""
    votes = (
        zeroifnull(2 * labeler(candidate).cast("int") - 1)
        for labeler in LABELERS.values()
    )
    indicators = (
        *(candidate["kind"] == kind for kind in KINDS),
        *map(candidate["value"].rlike, _SURFACE_PATTERNS),
    )
    return array(*votes, *(indicator.cast("int") for indicator in indicators))


def _accepted_spans(text: Column, model: SpanModel, threshold: float) -> Column:
    """Return the accepted spans in order, with `covered` set to the maximum byte end of the preceding spans."""

    def score_candidate(candidate: Column) -> Column:
        terms = zip_with(
            _features(candidate),
            array_literal(model.weights, "double"),
            lambda x, weight: x * weight,
        )
        log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        is_base = candidate["from_base"] & coalesce(
            candidate["passes_check"], lit(True)
        )
        sort_key = struct(candidate["start"], -candidate["end"], ~is_base).alias(
            "order"
        )
        fields = (
            candidate[name].alias(name)
            for name in ("kind", "start", "end", "byte_start", "byte_end")
        )
        return struct(
            sort_key,
            *fields,
            is_base.alias("is_base"),
            (1 / (1 + exp(-log_odds))).alias("score"),
        )

    def with_covered_offset(spans: Column) -> Column:
        def annotate(running_max_ends: Column) -> Column:
            return transform(
                spans,
                lambda span, i: span.withField(
                    "covered", zeroifnull(get(running_max_ends, i - 1))
                ),
            )

        return let(_prefix_scan(spans["byte_end"], greatest), annotate)

    scored_spans = transform(find_candidate_spans(text), score_candidate)
    positive_spans = F.filter(
        scored_spans, lambda span: span["is_base"] | (span["score"] >= threshold)
    )
    sorted_spans = let(sort_array(positive_spans), with_covered_offset)
    return F.filter(
        sorted_spans,
        lambda span: span["is_base"] | (span["byte_end"] > span["covered"]),
    )


def _replace(text_bytes: Column, spans: Column) -> Column:
    def redact_segment(span: Column) -> Column:
        return concat(
            _substring_by_bytes(text_bytes, span["covered"], span["byte_start"]),
            printf(lit("[%S]"), span["kind"]),
        )

    segments = transform(
        F.filter(spans, lambda span: span["byte_start"] >= span["covered"]),
        redact_segment,
    )
    suffix = _substring_by_bytes(
        text_bytes, zeroifnull(array_max(spans["byte_end"])), length(text_bytes)
    )
    return concat(array_join(segments, ""), suffix)


def _substring_by_bytes(text_bytes: Column, start: Column, end: Column) -> Column:
    """Slice text by byte offsets, since slicing by code points would scan from the start of the string."""
    return make_valid_utf8(substring(text_bytes, start + 1, end - start).cast("string"))
