"""Word tokenization for the corpus operators. A word is a sequence of characters other than ASCII whitespace."""

import re
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\x0b\x0c\r"

_RUN_BYTES = 1 << 19
_TO_SPACES = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_next_space = re.compile(rb"\s|\Z").search


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to bytes so that Python splits it on ASCII whitespace only. Null becomes empty bytes."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield bounded-size chunks of the text, split at word boundaries."""
    start = 0
    while start < len(text):
        end = _next_space(text, start + _RUN_BYTES).end()
        yield text[start:end]
        start = end


def normalize_whitespace(text: bytes) -> bytes:
    """Strip leading whitespace and follow every word, including the last, with exactly one space."""
    normalized = (text + b" ").translate(_TO_SPACES).lstrip()
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words in order as bounded-size lists, limiting memory use for very long texts."""
    return map(bytes.split, iter_text_chunks(text))


def iter_words(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(iter_word_chunks(text))
