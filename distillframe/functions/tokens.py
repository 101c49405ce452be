"""The built-in tokenizer: a regular expression that runs in the JVM and needs no model files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    lit,
    regexp_extract_all,
    regexp_substr,
    when,
)

from distillframe.functions.chat import prompt_text
from distillframe.functions.prompts import PromptTemplate
from distillframe.functions.text import leading_whitespace, trailing_whitespace, trim

# Matches a word, a special token, or any other non-blank character. A newline counts as a token.
TOKEN_PATTERN = (
    r"[\p{L}\p{N}]+|<(?:bos|eos|start_of_turn|end_of_turn)>|[^\x20\t\r\f\x0B]"
)


def tokens(text: Column, limit: int | None = None) -> Column:
    """Tokenize the text, truncating to `limit` (a model's sequence length) if given."""
    matches = regexp_extract_all(text, lit(TOKEN_PATTERN), 0)
    return matches if limit is None else F.slice(matches, 1, limit)


def first_token(text: Column) -> Column:
    """Return the first token of the text, or null if there is none."""
    return regexp_substr(text, lit(TOKEN_PATTERN))


def count_tokens(text: Column) -> Column:
    """Count the tokens in the text. Null input returns null."""
    # regexp_count builds a string for every match. Extracting an empty group is a third faster.
    return array_size(
        regexp_extract_all(text, lit(f"(?:{TOKEN_PATTERN}) ?()"), 1)
    ).cast("bigint")


def count_prompt_tokens(
    template: PromptTemplate, document: Column, document_tokens: Column
) -> Column:
    """Count the tokens in a document's prompt, reusing the document's token count when the result is exact.

    If no token can span a placeholder boundary, the count is the template's tokens plus the
    document's, minus those removed by trimming. Comparing many templates or limits then takes only
    one pass over the text. Other templates and blank documents fall back to tokenizing the full prompt.
    """
    full_count = count_tokens(prompt_text(template.fill(document)))
    if not template.slots or not _placeholders_on_token_boundaries(template):
        return full_count
    baseline_count = count_tokens(prompt_text(template.fill(lit("x"))))
    derived_count = baseline_count + template.slots * (document_tokens - 1)
    if not template.literals[0].strip():
        derived_count -= count_tokens(leading_whitespace(document))
    if not template.literals[-1].strip():
        derived_count -= count_tokens(trailing_whitespace(document))
    return when(trim(document) != "", derived_count).otherwise(full_count)


def _placeholders_on_token_boundaries(template: PromptTemplate) -> bool:
    """Check that nothing adjacent to a placeholder could merge with the document into a word or special token."""
    literals = template.literals
    adjacent_chars = "".join(
        before[-1:] + after[:1] for before, after in zip(literals, literals[1:])
    )
    return all(literals[1:-1]) and not any(
        char.isalnum() or char in "<_>" for char in adjacent_chars
    )
