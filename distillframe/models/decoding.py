"""Generate text token by token as a random walk over a transition table.

A completion can take two thousand steps, so a join or a job per step is too expensive. Instead, the most
frequent contexts are broadcast, up to the broadcast limit, and each worker decodes sequences in batches.
The remaining contexts are spilled to small pages in the shared directory, which workers read on
demand. Decoding is therefore a single pass with no shuffle for a model of any size, and the
result does not depend on the broadcast limit.
"""

import functools
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, crc32, floor, log2, octet_length

from distillframe.filesystem import file_uris, read_parquet_in_task
from distillframe.functions.chat import END_OF_TURN
from distillframe.operators.lookup import broadcast_limit
from distillframe.operators.staging import materialize
from distillframe.session import ship_package

_WALK_COLUMNS = ("start", "room", "seed")
_EDGE_COLUMNS = ("context", "token", "last_draw")
_EDGE_BYTES = 16
_DRAW_BITS = 32
_WALKS_PER_SLICE = 2048
_PAGE_BYTES = 1 << 17
_MAX_PAGES = 1 << 16
_PAGES_PER_WORKER = 512

_STOP_REASONS = pa.array(["length", "dead_end", "end"])
_LENGTH, _DEAD_END, _END = range(3)


def generate_continuations(df: DataFrame, transitions: DataFrame) -> DataFrame:
    """Replace `start`, `room` and `seed` with the generated `output` and its `stop_reason`.

    `transitions` has `context`, `token`, `n_seen` and `mass_through`, the cumulative probability of the
    token and all more likely ones. Decoding begins after the `start` token and stops after `room` new
    tokens (`length`), at a token with no successor (`dead_end`) or on sampling end-of-turn (`end`).
    """
    ship_package(df.sparkSession)
    draw_upper_bound = ceil(col("mass_through") * (1 << _DRAW_BITS)) - 1
    edges = materialize(
        transitions.select(
            "context", "token", draw_upper_bound.alias("last_draw"), "n_seen"
        )
    )
    broadcast_walker = df.sparkSession.sparkContext.broadcast(_build_walker(edges))

    @arrow_udf("struct<output: string, stop_reason: string>")
    def decode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for offset in range(0, len(columns[0]), _WALKS_PER_SLICE):
                yield broadcast_walker.value.walk(
                    *(column.slice(offset, _WALKS_PER_SLICE) for column in columns)
                )

    return (
        df.withColumn("_walk", decode_batches.asNondeterministic()(*_WALK_COLUMNS))
        .select("*", "_walk.*")
        .drop("_walk", *_WALK_COLUMNS)
    )


def _build_walker(edges: DataFrame) -> "Walker":
    """Keep the most frequent contexts' edges in memory, up to the broadcast limit, and spill the rest to pages."""
    edge_bytes = _EDGE_BYTES + octet_length("context") + octet_length("token")
    context_stats = edges.groupBy("context").agg(
        floor(log2(F.sum("n_seen"))).alias("level"), F.sum(edge_bytes).alias("bytes")
    )
    level_sizes = sorted(context_stats.groupBy("level").sum("bytes").collect())
    remaining_bytes = broadcast_limit(edges.sparkSession)
    while level_sizes and level_sizes[-1][1] <= remaining_bytes:
        remaining_bytes -= level_sizes.pop()[1]
    if not level_sizes:
        return Walker(SuccessorGraph(edges.select(*_EDGE_COLUMNS).toArrow()), ())

    edges_with_stats = edges.join(context_stats, "context")
    is_resident = col("level") > level_sizes[-1].level
    num_pages = min(_MAX_PAGES, 1 + sum(size for _, size in level_sizes) // _PAGE_BYTES)
    spilled_edges = edges_with_stats.where(~is_resident).select(
        *_EDGE_COLUMNS, (crc32("context") % num_pages).alias("page")
    )
    files_by_page = defaultdict(tuple)
    for uri in file_uris(materialize(spilled_edges.repartition("page"), "page")):
        files_by_page[int(re.findall(r"/page=(\d+)/", uri)[-1])] += (uri,)
    resident_graph = SuccessorGraph(
        edges_with_stats.where(is_resident).select(*_EDGE_COLUMNS).toArrow()
    )
    return Walker(
        resident_graph, tuple(files_by_page[page] for page in range(num_pages))
    )


class SuccessorGraph:
    """Edges sorted by a packed (context, draw) key, so one vectorized binary search advances a whole batch.

    Token ids are indices into `names`. Only ids below `contexts` have outgoing edges in this graph.
    """

    def __init__(self, edges: pa.Table):
        contexts = edges["context"].combine_chunks()
        tokens = edges["token"].combine_chunks()
        encoded = pa.concat_arrays([contexts, tokens]).dictionary_encode()
        sources, targets = encoded.indices.to_numpy().reshape(2, len(edges))
        keys = sources.astype(np.int64) << _DRAW_BITS | edges["last_draw"].to_numpy()
        sort_order = pc.sort_indices(
            pa.table({"key": keys, "token": tokens}),
            [("key", "ascending"), ("token", "ascending")],
        ).to_numpy()
        self.names = encoded.dictionary
        self.contexts = sources.max(initial=-1) + 1
        self._keys = keys[sort_order]
        self._targets = targets[sort_order]

    @functools.cached_property
    def numbers(self) -> dict[str, int]:
        return {
            token: token_id for token_id, token in enumerate(self.names.to_pylist())
        }

    def follow(self, contexts: np.ndarray | int, draws: np.ndarray | int) -> np.ndarray:
        return self._targets[
            np.searchsorted(self._keys, contexts << _DRAW_BITS | draws)
        ]


@dataclass(frozen=True)
class Walker:
    """A random-walk decoder backed by an in-memory graph and the page files of the spilled contexts."""

    resident: SuccessorGraph
    pages: tuple[tuple[str, ...], ...]

    def walk(
        self, start_tokens: pa.Array, max_new_tokens: pa.Array, seeds: pa.Array
    ) -> pa.StructArray:
        vocab = _TokenIndex(self.resident)
        token_limits = max_new_tokens.to_numpy()
        row_seeds = seeds.to_numpy()
        end_id = vocab.number(END_OF_TURN)
        null_id = vocab.number(None)
        current_ids = np.fromiter(map(vocab.number, start_tokens.to_pylist()), np.int64)
        lengths = np.zeros(len(start_tokens), np.int64)
        stop_reasons = np.full(len(start_tokens), _LENGTH)
        steps, active = [], np.arange(len(start_tokens))
        while len(active := active[len(steps) < token_limits[active]]):
            draws = _random_uint32(row_seeds[active], token_limits[active] - len(steps))
            next_ids = current_ids[active]
            is_resident = next_ids < self.resident.contexts
            next_ids[is_resident] = self.resident.follow(
                next_ids[is_resident], draws[is_resident]
            )
            for index in np.flatnonzero(~is_resident):
                next_ids[index] = vocab.number(
                    self._follow_in_page(vocab.name(next_ids[index]), draws[index])
                )
            (
                stop_reasons[active[next_ids == end_id]],
                stop_reasons[active[next_ids == null_id]],
            ) = (_END, _DEAD_END)
            is_unfinished = (next_ids != end_id) & (next_ids != null_id)
            active = active[is_unfinished]
            next_ids = next_ids[is_unfinished]
            steps.append((active, next_ids))
            current_ids[active], lengths[active] = next_ids, len(steps)

        offsets = np.append(0, np.cumsum(lengths))
        output_ids = np.empty(offsets[-1], np.int64)
        for position, (row_indices, next_ids) in enumerate(steps):
            output_ids[offsets[row_indices] + position] = next_ids
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, vocab.names().take(output_ids)), " "
        )
        return pa.StructArray.from_arrays(
            [texts, _STOP_REASONS.take(stop_reasons)], ["output", "stop_reason"]
        )

    def _follow_in_page(self, context: str | None, draw: int) -> str | None:
        files = (
            context
            and self.pages
            and self.pages[zlib.crc32(context.encode()) % len(self.pages)]
        )
        if not files:
            return None
        page = _read_page(files)
        context_id = page.numbers.get(context, page.contexts)
        return (
            page.names[page.follow(context_id, draw)].as_py()
            if context_id < page.contexts
            else None
        )


class _TokenIndex:
    """Extends the in-memory graph's token ids with ids for other tokens encountered while decoding one batch."""

    def __init__(self, graph: SuccessorGraph):
        self._graph = graph
        self._others = []
        self._numbers = {}

    def number(self, name: str | None) -> int:
        if name in self._graph.numbers:
            return self._graph.numbers[name]
        if name not in self._numbers:
            self._numbers[name] = len(self._graph.names) + len(self._others)
            self._others.append(name)
        return self._numbers[name]

    def name(self, number: int) -> str | None:
        resident_tokens = self._graph.names
        return (
            resident_tokens[number].as_py()
            if number < len(resident_tokens)
            else self._others[number - len(resident_tokens)]
        )

    def names(self) -> pa.Array:
        return pa.concat_arrays(
            [self._graph.names, pa.array(self._others, pa.string())]
        )


@functools.lru_cache(_PAGES_PER_WORKER)
def _read_page(files: tuple[str, ...]) -> SuccessorGraph:
    return SuccessorGraph(read_parquet_in_task(files))


def _random_uint32(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return uniform 32-bit integers, using each counter as the position in its seed's SplitMix64 stream."""
    bits = seeds.view(np.uint64) + counters.view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ bits >> np.uint64(31)) >> np.uint64(64 - _DRAW_BITS)).astype(
        np.int64
    )
