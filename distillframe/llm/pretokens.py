r"""Vectorized pre-tokenization of a batch of texts for byte-level BPE.

Word boundaries match the regex `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`.
"""

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_UNSEEN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}

# English contraction suffixes, which form a single word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_char_class_cache = np.full(0x110000, _UNSEEN, np.uint8)


def word_starts(data: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in concatenated UTF-8 texts that begin at `text_starts`."""
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    char_classes = _classify(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[
        np.r_[np.searchsorted(byte_offsets, text_starts), len(code_points)]
    ] = True

    is_space = char_classes == _SPACE
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return byte_offsets[is_word_start[:-1]]


def _classify(code_points: np.ndarray) -> np.ndarray:
    """Classify code points. Cache misses use the `tokenizers` Unicode tables, whose version differs from Python's."""
    char_classes = _char_class_cache[code_points]
    if (char_classes != _UNSEEN).all():
        return char_classes
    uncached = np.unique(code_points[char_classes == _UNSEEN])
    _char_class_cache[uncached] = _OTHER
    for char_class, pattern in _CLASS_PATTERNS.items():
        for matched_chars, _ in Split(
            Regex(f"[^{pattern}]+"), "removed"
        ).pre_tokenize_str("".join(map(chr, uncached))):
            _char_class_cache[list(map(ord, matched_chars))] = char_class
    return _char_class_cache[code_points]
