"""Zstandard dictionaries for toxic and non-toxic text, and compression-ratio scoring of word windows.

Most words in a toxic document are non-toxic, so a dictionary trained on whole documents would not separate
the classes. The toxic dictionary is trained on the windows that best explain their documents' toxic labels.
"""

import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import zstandard

from distillframe.llm.words import iter_words

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Delimiters make a full-window match compress better than a substring match. Zstandard leaves very short
# input uncompressed, so padding is appended.
_WINDOW_TEMPLATE = b"<<<%b>>>"
_PADDING = b"\1" * 24

_DICTIONARY_WINDOWS = 8000
_MAX_CACHED_WINDOWS = 500_000

_ATTRIBUTION_ITERATIONS = 6
_NON_TOXIC_PENALTY = 10
_PRIOR_COUNT = 5
_MIN_ATTRIBUTION = 0.02


def iter_word_windows(text: bytes, window_size: int) -> Iterator[bytes]:
    """Split the full text into non-overlapping word windows, lowercased and without ASCII punctuation."""
    words = iter_words(
        text.decode(errors="replace").lower().encode().translate(_PUNCTUATION_TO_SPACE)
    )
    return words if window_size == 1 else map(b" ".join, batched(words, window_size))


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic_docs: Sequence[set[bytes]], non_toxic_docs: Sequence[set[bytes]]
    ) -> "Dictionaries":
        """Train both dictionaries from documents, each given as its set of distinct windows."""
        non_toxic_counts = Counter(chain.from_iterable(non_toxic_docs))
        most_common = sorted(
            sorted(non_toxic_counts), key=non_toxic_counts.get, reverse=True
        )
        return cls(
            _build_dictionary_content(
                _rank_toxic_windows(toxic_docs, non_toxic_counts)
            ),
            _build_dictionary_content(most_common),
        )


class CompressionRatioScorer(dict):
    """Cached mapping from a window to the ratio of its compressed lengths (non-toxic / toxic dictionary)."""

    def __init__(self, dictionaries: Dictionaries):
        super().__init__()
        self._toxic = _make_compressed_length_fn(dictionaries.toxic)
        self._ordinary = _make_compressed_length_fn(dictionaries.ordinary)

    def __missing__(self, window: bytes) -> float:
        if len(self) >= _MAX_CACHED_WINDOWS:
            self.clear()
        payload = _WINDOW_TEMPLATE % window + _PADDING
        return self.setdefault(window, self._ordinary(payload) / self._toxic(payload))


def _rank_toxic_windows(
    toxic_docs: Sequence[set[bytes]], non_toxic_counts: Counter
) -> list[bytes]:
    """Return the windows that best explain the toxic labels, by descending attribution score.

    Each iteration splits one unit of attribution per document across its windows in proportion to their
    current scores, then normalizes by penalized document frequency. Scores decay to zero for windows that
    only co-occur with higher-scoring ones, for example in duplicate documents.
    """
    toxic_counts = Counter(chain.from_iterable(toxic_docs))
    windows = sorted(toxic_counts)
    window_to_id = {window: window_id for window_id, window in enumerate(windows)}
    window_ids = np.fromiter(
        (
            window_id
            for doc in toxic_docs
            for window_id in sorted(map(window_to_id.get, doc))
        ),
        np.int64,
    )
    doc_ids = np.repeat(np.arange(len(toxic_docs)), [len(doc) for doc in toxic_docs])
    toxic_freq, non_toxic_freq = (
        np.array([counts[window] for window in windows])
        for counts in (toxic_counts, non_toxic_counts)
    )
    normalizer = toxic_freq + _NON_TOXIC_PENALTY * non_toxic_freq + _PRIOR_COUNT
    scores = toxic_freq / normalizer
    for _ in range(_ATTRIBUTION_ITERATIONS):
        scores = (
            np.bincount(
                window_ids,
                scores[window_ids] / np.bincount(doc_ids, scores[window_ids])[doc_ids],
            )
            / normalizer
        )
    selected_ids = np.flatnonzero(
        (scores > _MIN_ATTRIBUTION) & (toxic_freq > 1 + 2 * non_toxic_freq)
    )
    return [
        windows[window_id]
        for window_id in selected_ids[np.argsort(-scores[selected_ids], kind="stable")]
    ]


def _build_dictionary_content(ranked_windows: list[bytes]) -> bytes:
    """Concatenate the top-ranked windows with the best last, where back-references are cheapest.

    Zstandard's built-in trainer would split them into fragments that also occur in non-toxic words.
    """
    return bytes(16) + b"".join(
        _WINDOW_TEMPLATE % window
        for window in reversed(ranked_windows[:_DICTIONARY_WINDOWS])
    )


def _make_compressed_length_fn(dictionary: bytes) -> Callable[[bytes], int]:
    """Build a function that returns a payload's compressed length minus the padding overhead (at least 1)."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=5,
        hash_log=16,
        chain_log=16,
        window_log=17,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    overhead = len(compress(_PADDING))
    return lambda payload: max(1, len(compress(payload)) - overhead)
