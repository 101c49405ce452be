"""Column expressions for trimming text and splitting it into words and sentences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    greatest,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    rtrim,
    size,
    substr,
)

# Unicode whitespace and U+001C-U+001F. Spark's built-in trim removes only U+0020.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

WORD_PATTERN = r"[\p{L}\p{N}]+"
SENTENCE_PATTERN = r"[\p{L}\p{N}][^.!?\n]*"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.trim(text, lit(WHITESPACE))


def leading_whitespace(text: Column) -> Column:
    """Return the leading whitespace that `trim` would remove."""
    return F.left(text, length(text) - length(ltrim(text, lit(WHITESPACE))))


def trailing_whitespace(text: Column) -> Column:
    """Return the trailing whitespace that `trim` would remove."""
    return substr(text, length(rtrim(text, lit(WHITESPACE))) + 1)


def is_non_empty(text: Column) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def words(text: Column) -> Column:
    """Extract the words (runs of letters and digits) in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def sentences(text: Column) -> Column:
    """Extract sentences: spans from a letter or digit up to the next `.`, `!`, `?` or newline."""
    return regexp_extract_all(text, lit(SENTENCE_PATTERN), 0)


def overlap(left: Column, right: Column) -> Column:
    """Compute the Dice coefficient of two arrays of distinct values, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return 2 * intersection_size / greatest(size(left) + size(right), lit(1))
