"""A stub model that needs no weights, for dry runs and tests of jobs that use a model."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from distillframe.models.base import ExecutorModel, GenerationConfig, Generator, Request

_SENTENCE = re.compile(r"[^\W_][^.!?\n]*")


@dataclass(frozen=True)
class LeadSentences(ExecutorModel):
    """Completes prompts with the document's first sentences as dash bullets, ignoring the sampling settings.

    With `fail_without_text`, it raises on a document with no sentences to simulate a model failure.
    """

    lines: int = 3
    line_length: int = 48
    fail_without_text: bool = False

    def load(self) -> Generator:
        return self.generate

    def generate(
        self, requests: Sequence[Request], config: GenerationConfig
    ) -> list[str]:
        return [request.prompt + self.answer(request.document) for request in requests]

    def answer(self, document: str) -> str:
        sentences = [
            match.group() for match in islice(_SENTENCE.finditer(document), self.lines)
        ]
        if self.fail_without_text and not sentences:
            raise ValueError("the document has no sentence to summarize")
        return "\n".join(
            "- " + sentence[: self.line_length].rstrip(" ") for sentence in sentences
        )
