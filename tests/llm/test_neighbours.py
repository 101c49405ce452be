"""Tests for nearest neighbour search, using brute-force search as the reference."""

import numpy as np
import pytest

from distillframe.llm import queries
from distillframe.llm.graph import build_graph, robust_prune, search_graph
from distillframe.llm.neighbours import GraphSettings, build_index, search_index, recall
from tests.llm.corpora import with_extra_columns
from tests.support import read_table_rows, collect_sorted_tuples


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")


def test_recall_and_scores_on_sample_embeddings(spark, larger_tables):
    rows = sorted(
        read_table_rows(larger_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = np.array([row["vec_id"] for row in rows])
    matrix = np.array([row["embedding"] for row in rows])
    actual = collect_sorted_tuples(queries.nearest_neighbours(spark, larger_tables))
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        scores = dict(zip(ids.tolist(), matrix @ matrix[query]))
        del scores[ids[query]]
        _, ranks, neighbour_ids, actual_scores = zip(
            *(row for row in actual if row[0] == ids[query])
        )
        assert ranks == tuple(range(1, 21)) and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(
            [scores[vec_id] for vec_id in neighbour_ids], abs=1e-12
        )
        hits += len(set(neighbour_ids) & set(sorted(scores, key=scores.get)[-20:]))
    assert hits >= 0.95 * len(actual)


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "tight cluster"])
def test_single_shard_recall(shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 64))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(sigma=0.7, size=(3000, 1))
    if shape == "tight cluster":
        matrix[::3] = matrix[0] + 0.05 * matrix[::3]
    settings = GraphSettings()
    query_vectors = matrix[:100]
    graph = build_graph(matrix, settings.degree, settings.beam, settings.alpha)
    approximate = search_graph(graph, matrix, query_vectors, 128)
    exact = np.argsort(-query_vectors @ matrix.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:20])
                for expected, actual in zip(exact, approximate)
            ]
        )
        >= 0.95
    )
    for node, edges in enumerate(graph.neighbours):
        assert node not in edges and len(set(edges[edges >= 0])) == sum(edges >= 0)


@pytest.mark.parametrize(
    "alpha, expected", [(1.0, [1, 3, -1, -1]), (1.2, [1, 3, 4, -1])]
)
def test_pruning_keeps_diverse_neighbours_and_higher_alpha_keeps_long_edges(
    alpha, expected
):
    points = np.array([[0], [1], [2], [-3], [20]], np.float32)
    ones = np.ones((5, 1), np.float32)
    probes = np.hstack([-2 * points, points**2, ones])
    targets = np.hstack([points, ones, points**2])
    assert robust_prune(
        probes, targets, np.array([0]), np.array([[4, 2, -1, 3, 1]]), 4, alpha
    ).tolist() == [expected]


def test_multiple_shards_and_query_blocks_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).normal(size=(600, 8))
    matrix[::3] = 3
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index_df = build_index(vectors_df, GraphSettings(shard_size=200))
    queries_df = vectors_df.where("vec_id < 20")
    result_df = search_index(index_df, queries_df, 5, block_size=8)
    assert collect_sorted_tuples(
        result_df.where("query_id = 3"), "rank", "vec_id"
    ) == list(enumerate([0, 6, 9, 12, 15], 1))
    assert recall(result_df, search_index(index_df, queries_df, 5, beam=None)) == 1


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [1.0, 1.0, 5.0]),
        (3, [4.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_extra_columns(
        make_vectors_df(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]),
        "shard",
        "block",
        "score",
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 2.0),
        (3, 1, 2, 2.0),
        (3, 2, 1, 1.0),
    ]
    assert (
        collect_sorted_tuples(search_index(build_index(vectors_df), vectors_df, 20))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_query_has_no_neighbours(spark, rows):
    assert (
        search_index(
            build_index(make_vectors_df(spark, rows)),
            make_vectors_df(spark, [(0, [1.0])]),
            20,
        ).collect()
        == []
    )


def test_deduplicates_vectors_by_id(spark):
    rows = [(0, [1.0 + n, 1.0]) for n in range(300)] + [
        (n, [float(n), -1.0]) for n in range(1, 10)
    ]
    vectors_df = make_vectors_df(spark, rows)
    index_df = build_index(vectors_df, GraphSettings(shard_size=16))
    assert collect_sorted_tuples(index_df.groupBy("shard").count()) == [(0, 10)]
    assert collect_sorted_tuples(
        search_index(index_df, vectors_df.where("vec_id = 0"), k=2)
    ) == [(0, 1, 9, 8.0), (0, 2, 8, 7.0)]
