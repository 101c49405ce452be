"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into fixed-size shards, so clusters and duplicates cannot cause skew.
Queries are split into blocks, each task searches one (shard, block) pair, and the top-k results are merged.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from distillframe.llm.graph import Graph, build_graph, search_graph
from distillframe.llm.numeric import concat_ranges, run_starts
from distillframe.operators.staging import materialize
from distillframe.session import ship_package

_NODE_SCHEMA = "shard int, node int, vec_ids array<bigint>, embedding {}, neighbours array<int>, is_entry boolean"


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings: vectors per shard, edges per node, beam width and pruning relaxation factor."""

    shard_size: int = 8192
    degree: int = 40
    beam: int = 64
    alpha: float = 1.2


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index (`vec_id`, `embedding`) rows, returning a materialized table of graph nodes that can be saved.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Identical vectors in a shard share a node.
    Short vectors are zero-padded. Other columns are ignored, and empty input produces an empty index.
    """
    ship_package(vectors.sparkSession)
    valid_vectors = _prepare_vectors(vectors)
    n_shards = 1 + valid_vectors.count() // settings.shard_size
    sharded = valid_vectors.withColumn(
        "shard", _hash_partition_id(n_shards)
    ).repartitionById(n_shards, "shard")
    node_schema = _NODE_SCHEMA.format(
        valid_vectors.schema["embedding"].dataType.simpleString()
    )
    return materialize(
        sharded.mapInArrow(
            functools.partial(_build_shard, settings=settings), node_schema
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int | None = 128,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, one-based `rank`, `vec_id` and `score`.

    Queries follow the same schema and filtering rules as indexed rows, and never match their own id.
    Scores are exact, in double precision, with ties broken by the smaller id. A wider `beam` improves
    recall, and `None` runs a brute-force search.
    """
    ship_package(index.sparkSession)
    queries = _prepare_vectors(queries)
    n_blocks = 1 + queries.count() // block_size
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    nodes = index.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    replicated_queries = queries.withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": explode(sequence(lit(0), lit(last_shard))),
        }
    )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, beam)

    cogrouped = nodes.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours retrieved, or 1 if the ground truth is empty."""
    hits = ground_truth.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id. Map-side aggregation keeps duplicates from skewing a shard or block."""
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    valid_vectors = vectors.where(is_valid).select(
        col("vec_id").cast("bigint"), "embedding"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    matrix = np.zeros((len(table), dim))
    mask = np.arange(dim) < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(table["embedding"]).to_numpy()
    return matrix


def _width(*tables: pa.Table) -> int:
    return max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() for table in tables
    )


def _group_by_vector(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the rows sorted by vector and id, and the start offset of each distinct vector."""
    ids = table["vec_id"].to_numpy()
    group_ids = np.unique(
        _to_embedding_matrix(table, _width(table)), axis=0, return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    return table.take(order), run_starts(group_ids[order])


def _build_shard(
    batches: Iterator[pa.RecordBatch], settings: GraphSettings
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    rows, group_starts = _group_by_vector(pa.Table.from_batches(batches))
    nodes = rows.take(group_starts)
    node_ids = np.arange(len(group_starts), dtype=np.int32)
    graph = build_graph(
        _to_embedding_matrix(nodes, _width(nodes)),
        settings.degree,
        settings.beam,
        settings.alpha,
    )
    columns = {
        "shard": nodes["shard"],
        "node": node_ids,
        "vec_ids": np.split(rows["vec_id"].to_numpy(), group_starts[1:]),
        "embedding": nodes["embedding"],
        "neighbours": list(graph.neighbours),
        "is_entry": np.isin(node_ids, graph.entries),
    }
    yield from pa.table(columns).to_batches()


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam: int | None
) -> pa.Table:
    """Return each query's top `k` matches in one shard, rescored using the original vectors."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(query_block):
        nodes, query_block, dim = (
            nodes.sort_by("node"),
            query_block.sort_by("vec_id"),
            _width(nodes, query_block),
        )
        vectors = _to_embedding_matrix(nodes, dim)
        queries = _to_embedding_matrix(query_block, dim)
        id_lists = nodes["vec_ids"].combine_chunks()
        all_ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        # Each node's ids are sorted, so only the first k + 1 can reach the top k (one may be the query itself).
        candidate_counts = np.minimum(np.diff(offsets), k + 1)
        beams = _search_candidates(nodes, vectors, queries, beam and max(beam, 2 * k))
        for query_id, query, node_ids in zip(
            query_block["vec_id"].to_numpy(), queries, beams
        ):
            node_ids = node_ids[node_ids >= 0]
            ids = all_ids[concat_ranges(offsets[node_ids], candidate_counts[node_ids])]
            scores = np.repeat(
                np.cumsum(vectors[node_ids] * query, axis=1)[:, -1],
                candidate_counts[node_ids],
            )
            ranking = np.lexsort((ids, -scores))
            ranking = ranking[ids[ranking] != query_id][:k]
            results.append(
                (np.full(len(ranking), query_id), ids[ranking], scores[ranking])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _search_candidates(
    nodes: pa.Table, vectors: np.ndarray, queries: np.ndarray, beam: int | None
) -> np.ndarray:
    if beam is None:
        return np.broadcast_to(np.arange(len(nodes)), (len(queries), len(nodes)))
    neighbours = pc.list_flatten(nodes["neighbours"]).to_numpy().reshape(len(nodes), -1)
    return search_graph(
        Graph(neighbours, np.flatnonzero(nodes["is_entry"].to_numpy())),
        vectors,
        queries,
        beam,
    )
