"""Prompt templates with `{document}` placeholders."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

DOCUMENT_PLACEHOLDER = "{document}"
_BRACES = re.compile(r"(\{\{|\}\}|\{document\}|[{}])")


class InvalidTemplate(ValueError):
    """Raised when a template has an unescaped brace that is not part of a placeholder."""


@dataclass(frozen=True)
class PromptTemplate:
    """A template stored as the literal segments around its `{document}` placeholders."""

    literals: tuple[str, ...]

    @classmethod
    def parse(cls, template: str) -> "PromptTemplate":
        """Parse a template string, treating `{{` and `}}` as escaped braces."""
        literals = [""]
        for part in _BRACES.split(template):
            if part == DOCUMENT_PLACEHOLDER:
                literals.append("")
            elif part in ("{", "}"):
                raise InvalidTemplate(
                    f"{part!r} is neither doubled nor part of {DOCUMENT_PLACEHOLDER}"
                )
            else:
                literals[-1] += part[0] if part in ("{{", "}}") else part
        return cls(tuple(literals))

    @property
    def slots(self) -> int:
        return len(self.literals) - 1

    def fill(self, document: Column) -> Column:
        """Render the template, inserting the document verbatim at every placeholder."""
        parts = [lit(self.literals[0])]
        for literal in self.literals[1:]:
            parts += [document, lit(literal)]
        return concat(*parts)


DEFAULT_TEMPLATE = PromptTemplate.parse(
    "Summarize the text in three plain lines of at most 50 characters each.\nText: {document}"
)
