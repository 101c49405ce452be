"""Test sketch-based estimates and random sampling against exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, posexplode

from distillframe.operators.budget import length_quantiles
from distillframe.operators.logits import draw, prune_candidates
from distillframe.queries import prompting, scores
from distillframe.settings import Sampling
from tests.support import read_table_rows, tokens, collect_sorted_tuples


def assert_quantiles_within_tolerance(estimates, lengths: dict) -> None:
    assert Counter(row[0] for row in estimates) == dict.fromkeys(lengths, 4)
    for group, quantile, doc_count, estimate in estimates:
        assert doc_count == len(lengths[group])
        assert estimate in lengths[group]
        assert (
            sum(length < estimate for length in lengths[group])
            <= (quantile + 0.005) * doc_count
        )
        assert (
            sum(length <= estimate for length in lengths[group])
            >= (quantile - 0.005) * doc_count
        )


def test_length_quantile_rank_error_is_within_half_a_percent(spark, any_tables):
    lengths = defaultdict(list)
    for row in read_table_rows(any_tables, "report_texts"):
        if row["document"] is not None:
            lengths[row["committee"]].append(len(tokens(row["document"])) + 1)
    assert_quantiles_within_tolerance(
        prompting.token_length_quantiles(spark, any_tables).collect(), lengths
    )


def test_length_quantiles_stay_within_tolerance_after_sketch_compression(spark):
    docs_df = spark.range(40_000).selectExpr(
        "'a' AS group", "repeat('!', id * id % 307) AS document"
    )
    estimates = length_quantiles(docs_df, "group", prompting.LENGTH_QUANTILES).collect()
    assert_quantiles_within_tolerance(
        estimates, {"a": [i * i % 307 + 1 for i in range(40_000)]}
    )


def test_vocabulary_estimates_are_within_five_percent(spark, any_tables):
    counts_by_lang = defaultdict(Counter)
    for row in read_table_rows(any_tables, "documents"):
        counts_by_lang[row["lang"]].update(tokens(row["text"] or ""))
    estimates = prompting.vocab_size_estimate(spark, any_tables).collect()
    assert {lang: total for lang, total, _ in estimates} == {
        lang: counts.total() for lang, counts in counts_by_lang.items()
    }
    for lang, _, approx_distinct in estimates:
        assert approx_distinct == pytest.approx(len(counts_by_lang[lang]), rel=0.05)


def test_sampled_tokens_follow_pruned_distribution(spark, any_tables):
    candidates = {
        (row.context_id, row.token_id): row
        for row in scores.next_token_topk_topp(spark, any_tables).collect()
    }
    samples = scores.next_token_sample(spark, any_tables).collect()
    assert sorted(row.context_id for row in samples) == sorted(
        {context for context, _ in candidates}
    )
    assert all(
        candidates[context, token].probability == probability
        for context, token, probability in samples
    )
    for rank in (1, 2, 5):
        top_k_mass = Counter()
        for row in candidates.values():
            top_k_mass[row.context_id] += row.probability * (row.token_rank <= rank)
        stddev = math.sqrt(abs(sum(p * (1 - p) for p in top_k_mass.values())))
        hits = sum(
            candidates[context, token].token_rank <= rank
            for context, token, _ in samples
        )
        assert abs(hits - top_k_mass.total()) <= 5 * stddev + 1


def make_identical_contexts_df(spark, num_contexts: int):
    return spark.range(num_contexts).select(
        "id", posexplode(lit([2.0, 1.5, 1.0, 0.0, -1.0])).alias("token", "logit")
    )


def test_sampling_is_independent_of_partitioning_and_matches_expected_probabilities(
    spark,
):
    samples, repartitioned_samples = (
        collect_sorted_tuples(
            draw(prune_candidates(df, "id", "token", Sampling(top_k=4)), "id", seed=42),
            "id",
            "token",
            "probability",
        )
        for df in (
            make_identical_contexts_df(spark, 20_000),
            make_identical_contexts_df(spark, 20_000).repartition(3),
        )
    )
    assert samples == repartitioned_samples
    expected = {0: 0.730679, 1: 0.209343, 2: 0.059978}
    assert {token: probability for _, token, probability in samples} == pytest.approx(
        expected, abs=1e-6
    )
    frequencies = {
        token: count / 20_000
        for token, count in Counter(token for _, token, _ in samples).items()
    }
    assert frequencies == pytest.approx(expected, abs=0.012)


def test_greedy_decoding_keeps_only_top_token(spark):
    pruned_df = prune_candidates(
        make_identical_contexts_df(spark, 1), "id", "token", Sampling(do_sample=False)
    )
    assert collect_sorted_tuples(pruned_df, "token", "probability") == [(0, 1.0)]
