"""Validate summaries against the format that the prompt requests: three short lines without Markdown."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    exists,
    forall,
    length,
    lit,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from distillframe.functions.text import trim

EXPECTED_LINES = 3
MAX_LINE_LENGTH = 50

# The tags ("summary result") that a model may wrap its answer in.
OPENING_TAG = "<요약 결과>"
CLOSING_TAG = "</요약 결과>"

_MARKDOWN = r"\A[#>*]|\*\*|__|\]\(|`"
_TAGGED_BODY = f"(?s)\\A(?>.*?{re.escape(OPENING_TAG)})(.*?){re.escape(CLOSING_TAG)}.*"


def summary_lines(summary: Column) -> Column:
    """Return the trimmed, non-empty lines between the result tags, or of the full text if either tag is missing."""
    text = coalesce(summary, lit(""))
    body = when(
        text.contains(CLOSING_TAG), regexp_replace(text, _TAGGED_BODY, "$1")
    ).otherwise(text)
    return array_remove(transform(split(body, "\n"), trim), "")


def check_format_rules(lines: Column) -> dict[str, Column]:
    """Validate the output of `summary_lines`, returning one flag per rule and an overall `passes` flag."""
    three_lines = size(lines) == EXPECTED_LINES
    short_lines = forall(lines, lambda line: length(line) <= MAX_LINE_LENGTH)
    no_markdown = ~exists(lines, lambda line: line.rlike(_MARKDOWN))
    return {
        "three_lines": three_lines,
        "short_lines": short_lines,
        "no_markdown": no_markdown,
        "passes": three_lines & short_lines & no_markdown,
    }
