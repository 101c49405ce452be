"""Array-backed byte-level BPE vocabulary and a vectorized speculative word encoder.

Greedy longest-match tokenization is fast and often agrees with BPE. The two are identical exactly when
every adjacent token pair is compatible, meaning that BPE on their concatenated bytes yields the same pair.
"""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from distillframe.llm.numeric import concat_ranges, run_starts

_NO_MERGE = 2**31 - 1
# Vectorized encoding takes one iteration per token of the longest word, so longer words are handled separately.
_LONG_WORD_BYTES = 128

# Vocabulary files store these bytes as their Latin-1 characters and map the rest to U+0100 and above.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, merges as (left, right, result) ids in rank order, and special tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    special: dict[bytes, int]

    @classmethod
    def parse(cls, tokenizer_json: bytes) -> "Vocabulary":
        """Read a `tokenizer.json`. Options that would change the ids raise `ValueError`."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
            config["normalizer"]
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        token_to_id = model["vocab"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        id_to_bytes = {
            token_id: content for content, token_id in special_tokens.items()
        }
        for token_text, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token_text.translate(_UNICODE_TO_BYTE).encode(
                    "latin-1"
                )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            np.int64,
        )
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges.reshape(-1, 3),
            special_tokens,
        )


class WordEncoder:
    """Encodes words concatenated in a byte array, where word `i` spans `bounds[i]` to `bounds[i + 1]`.

    An encoding has the same length as the input, with each token's id at its start offset and -1 elsewhere.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._left, self._right, self._result = vocabulary.merges.T
        ranks = np.arange(len(self._result))
        self._pairs = pd.Index(self._left << 32 | self._right)
        self._rank = np.full(len(vocabulary.tokens), -1)
        self._rank[self._result] = ranks
        inputs_precede_merge = (
            np.maximum(self._rank[self._left], self._rank[self._right]) < ranks
        )
        if not (inputs_precede_merge & (self._rank[self._result] == ranks)).all():
            raise ValueError(
                "Every token must come from one merge, of tokens made before it"
            )
        self._byte_tokens = np.array(
            [vocabulary.tokens.index(bytes([byte])) for byte in range(256)]
        )
        self._build_trie(
            {vocabulary.tokens[token]: token for token in self._reachable_tokens()}
        )

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode greedily, verify, and fall back to exact BPE. Verification makes it safe to chunk long words."""
        lengths = np.diff(bounds)
        chunk_starts = (
            np.arange(bounds[word_id], bounds[word_id + 1], _LONG_WORD_BYTES)
            for word_id in np.flatnonzero(lengths > _LONG_WORD_BYTES)
        )
        tokens = self.speculate(
            data, np.unique(np.concatenate([bounds, *chunk_starts]))
        )
        failed_ids = self.failing_words(tokens, bounds)
        short_failed_ids = failed_ids[lengths[failed_ids] <= _LONG_WORD_BYTES]
        offsets = concat_ranges(bounds[short_failed_ids], lengths[short_failed_ids])
        tokens[offsets] = self.merge(
            data[offsets], np.repeat(short_failed_ids, lengths[short_failed_ids])
        )
        for word_id in failed_ids[lengths[failed_ids] > _LONG_WORD_BYTES]:
            tokens[bounds[word_id] : bounds[word_id + 1]] = self._merge_long_word(
                data[bounds[word_id] : bounds[word_id + 1]]
            )
        return tokens

    def speculate(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match, traversing the trie for all words at once, one byte per step."""
        tokens = np.full(len(data), -1)
        starts = bounds[:-1]
        ends = bounds[1:]
        while len(starts):
            active = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            offsets = starts
            match_ends = starts.copy()
            while len(active):
                nodes = self._edges.get_indexer(nodes << 8 | data[offsets]) + 1
                offsets = offsets + 1
                is_token = self._node_tokens[nodes] >= 0
                tokens[starts[active[is_token]]] = self._node_tokens[nodes[is_token]]
                match_ends[active[is_token]] = offsets[is_token]
                is_active = (nodes > 0) & (offsets < ends[active])
                active = active[is_active]
                nodes = nodes[is_active]
                offsets = offsets[is_active]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return tokens

    def failing_words(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        offsets = np.flatnonzero(tokens >= 0)
        word_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[offsets]
        pair_indices = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_compatible = self._compatible(
            tokens[offsets[pair_indices]], tokens[offsets[pair_indices + 1]], _NO_MERGE
        )
        failed_ids = word_ids[pair_indices[~is_compatible]]
        return failed_ids[run_starts(failed_ids)]

    def merge(self, data: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run exact BPE, merging each word's leftmost lowest-rank pair per round. `word_ids` maps bytes to words."""
        tokens = self._byte_tokens[data]
        offsets = np.arange(len(data))
        while len(offsets):
            starts = run_starts(word_ids[offsets])
            active_tokens = tokens[offsets]
            ranks = np.r_[
                self._merge_ranks(active_tokens[:-1], active_tokens[1:]), _NO_MERGE
            ]
            ranks[starts - 1] = _NO_MERGE
            min_keys = np.minimum.reduceat(
                ranks << 32 | np.arange(len(offsets)), starts
            )
            can_merge = min_keys >> 32 != _NO_MERGE
            merge_indices = min_keys[can_merge] & 0xFFFFFFFF
            tokens[offsets[merge_indices]], tokens[offsets[merge_indices + 1]] = (
                self._result[ranks[merge_indices]],
                -1,
            )
            is_active = np.repeat(can_merge, np.diff(starts, append=len(offsets)))
            is_active[merge_indices + 1] = False
            offsets = offsets[is_active]
        return tokens

    def _merge_long_word(self, data: np.ndarray) -> list[int]:
        """Run exact BPE on one word in O(n log n), using a heap of pairs and a doubly linked list of tokens."""
        tokens = [*self._byte_tokens[data].tolist(), -1]
        heap = []
        next_offsets = list(range(1, len(data) + 1))
        prev_offsets = list(range(-1, len(data)))

        def get_pair_rank(offset: int) -> int | None:
            return self._rank_of_pair.get(
                (tokens[offset], tokens[next_offsets[offset]])
            )

        def push_pair(offset: int) -> None:
            if (rank := get_pair_rank(offset)) is not None:
                heapq.heappush(heap, rank << 32 | offset)

        for offset in range(len(data)):
            push_pair(offset)
        while heap:
            rank, offset = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(offset) == rank:
                tokens[offset], tokens[next_offsets[offset]] = (
                    int(self._result[rank]),
                    -1,
                )
                next_offsets[offset] = next_offsets[next_offsets[offset]]
                prev_offsets[next_offsets[offset]] = offset
                push_pair(prev_offsets[offset])
                push_pair(offset)
        return tokens[:-1]

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(zip(self._left.tolist(), self._right.tolist()))
        }

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by a merge with rank below `rank_limit`.

        The merges that built the two tokens are undone along their boundary in descending rank order. A pair is
        incompatible if the subtokens at the boundary would have merged before the merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._merge_ranks(left, right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            latest_rank = np.maximum(self._rank[left], self._rank[right])
            is_active = ~crosses_boundary & (latest_rank >= 0)
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            latest_rank = latest_rank[is_active]
            split_right = self._rank[right] == latest_rank
            left = np.where(split_right, left, self._right[latest_rank])
            right = np.where(split_right, self._left[latest_rank], right)
            # Equal-rank merges apply left to right, so a cross-boundary merge precedes one in the right token.
            rank_limit = latest_rank + split_right
        return is_compatible

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens that BPE reproduces from their own bytes. Greedy matching may only use these."""
        reachable = set(self._byte_tokens.tolist())
        is_compatible = self._compatible(
            self._left, self._right, np.arange(len(self._result))
        )
        for left, right, result in np.stack(
            [self._left, self._right, self._result], axis=1
        )[is_compatible].tolist():
            if left in reachable and right in reachable:
                reachable.add(result)
        return reachable

    def _build_trie(self, token_to_id: dict[bytes, int]) -> None:
        prefixes = [
            b"",
            *{
                token[:length]
                for token in token_to_id
                for length in range(1, len(token) + 1)
            },
        ]
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._node_tokens = np.array(
            [token_to_id.get(prefix, -1) for prefix in prefixes]
        )
