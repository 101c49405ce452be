"""Prompting, sampling and training settings, with defaults shared by all jobs."""

import math
from dataclasses import dataclass
from fractions import Fraction

from distillframe.functions.chat import ChatFormat
from distillframe.functions.prompts import DEFAULT_TEMPLATE, PromptTemplate
from distillframe.functions.tokenizers import (
    PatternTokenizer,
    SubwordTokenizer,
    Tokenizer,
)


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        if not getattr(settings, name) > 0:
            raise ValueError(
                f"{name} must be positive, not {getattr(settings, name)!r}"
            )


@dataclass(frozen=True)
class Prompting:
    """Prompt formatting settings and token limits.

    `max_input_length` limits the teacher's input document alone, including the BOS token. `max_length`
    limits the prompt and answer combined, so a document within the first limit may leave no room for an answer.
    """

    template: PromptTemplate = DEFAULT_TEMPLATE
    tokenizer: Tokenizer = PatternTokenizer()
    chat: ChatFormat = ChatFormat()
    max_input_length: int = 2000
    max_length: int = 2000
    add_generation_prompt: bool = False

    def __post_init__(self):
        _require_positive(self, "max_input_length", "max_length")


@dataclass(frozen=True)
class Sampling:
    """Next-token sampling settings. Decoding is greedy when `do_sample` is false."""

    temperature: float = 0.4
    top_k: int = 50
    top_p: float = 0.95
    do_sample: bool = True
    seed: int = 42

    def __post_init__(self):
        _require_positive(self, "temperature", "top_k", "top_p")
        if self.top_p > 1:
            raise ValueError(f"top_p must be at most 1, not {self.top_p}")


@dataclass(frozen=True)
class Training:
    """Train/test split, batching and schedule settings for a training run.

    `tokenizer`, `chat` and `pad_id` apply to the student and may differ from the teacher's.
    """

    tokenizer: SubwordTokenizer | None = None
    chat: ChatFormat = ChatFormat()
    test_size: float = 0.2
    max_seq_length: int = 2048
    pad_id: int = 1
    epochs: int = 2
    train_batch_size: int = 4
    eval_batch_size: int = 4
    gradient_accumulation_steps: int = 1
    eval_steps: int = 500
    logging_steps: int = 100
    seed: int = 42

    def __post_init__(self):
        _require_positive(
            self, "max_seq_length", "epochs", "train_batch_size", "eval_batch_size"
        )
        _require_positive(
            self, "gradient_accumulation_steps", "eval_steps", "logging_steps"
        )
        if not 0 <= self.test_size < 1:
            raise ValueError(
                f"test_size must be at least 0 and below 1, not {self.test_size}"
            )

    @property
    def examples_per_step(self) -> int:
        return self.train_batch_size * self.gradient_accumulation_steps

    def steps_per_epoch(self, num_examples: int) -> int:
        return -(-num_examples // self.examples_per_step)

    def test_rows(self, num_rows: int) -> int:
        """Return `ceil(test_size * num_rows)`, using exact arithmetic so float rounding cannot add a row."""
        return math.ceil(Fraction(str(self.test_size)) * num_rows)
