"""Test SimHash near-duplicate groups against a brute-force pairwise reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from distillframe.llm import queries
from distillframe.llm.components import connected_components
from distillframe.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_links,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_pivot_distances,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import collect_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    roots = {}
    for start in sorted(fingerprints):
        queue = [] if start in roots else [start]
        for node in queue:
            neighbors = (
                other
                for other, bits in fingerprints.items()
                if (bits ^ fingerprints[node]).bit_count() <= 3
            )
            unvisited = [other for other in neighbors if other not in roots]
            roots |= dict.fromkeys(unvisited, start)
            queue += unvisited
    return roots


def test_matches_reference_on_sample_documents(spark, sample_tables, sample_texts):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    groups = compute_reference_components(fingerprints)
    expected = sorted(
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    )
    assert (
        collect_sorted_tuples(queries.simhash_dedup(spark, sample_tables)) == expected
    )


def test_matches_reference_on_edge_case_texts(odd_docs):
    fingerprints = dict(enumerate(map(plain_fingerprint, EDGE_CASE_TEXTS)))
    groups = compute_reference_components(fingerprints)
    actual = [
        (doc_id, bits % 2**64, group)
        for doc_id, bits, group in collect_sorted_tuples(
            near_duplicate_groups(odd_docs)
        )
    ]
    assert actual == [
        (doc_id, bits, groups[doc_id]) for doc_id, bits in fingerprints.items()
    ]
    assert actual[:3] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(tile_size=16, split_above=150)]
)
def test_dense_cluster_components_match_reference(spark, settings):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(3, 7)))
        for _ in range(700)
    }
    signed_to_unsigned = {bits - (bits >> 63 << 64): bits for bits in cluster}
    nodes_df = spark.createDataFrame(
        [(node,) for node in signed_to_unsigned], "fingerprint bigint"
    )
    expected = sorted(
        (node, root)
        for node, root in compute_reference_components(signed_to_unsigned).items()
        if node != root
    )
    assert len(expected) > 100
    assert (
        collect_sorted_tuples(
            connected_components(find_near_duplicate_links(nodes_df, settings))
        )
        == expected
    )


def test_pivot_distances_lower_bound_hamming_distance_and_prune_distant_pairs():
    fingerprints = np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64)
    pivot_distances = compute_pivot_distances(fingerprints, SimHashConfig())
    lower_bounds = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    assert (
        lower_bounds <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    ).all()
    assert (lower_bounds <= 3).sum() == len(fingerprints)


def test_long_chain_is_one_component(spark):
    nodes = random.Random(1).sample(range(1000), 200)
    links_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, parent long",
    )
    assert collect_sorted_tuples(connected_components(links_df)) == [
        (node, min(nodes)) for node in sorted(nodes)[1:]
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 2000) for seed in range(3))
    rows = [
        (7, first),
        (4, first.upper() + " more"),
        (None, first),
        (9, second),
        (9, second),
        *[(None, third)] * 2,
    ]
    docs_df = with_extra_columns(
        documents(spark, [*rows, (9, "other text"), (2, None), (1, "")]),
        "row",
        "leader",
        "copy",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(collect_sorted_tuples(deduped_df, "doc_id", "text")) == {
        rows[1],
        (9, second),
        (None, third),
        (9, "other text"),
        (1, ""),
    }
    assert deduped_df.count() == 5


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        near_duplicate_groups(docs_df).collect()
        == drop_near_duplicates(docs_df).collect()
        == []
    )
