"""Tokenizers for counting tokens and encoding text."""

import functools
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, length, lit, size, when

from distillframe.filesystem import Location, open_in_task
from distillframe.functions.tokens import count_tokens
from distillframe.session import prepare_workers


class Tokenizer(ABC):
    @abstractmethod
    def count(self, text: Column) -> Column:
        """Count the tokens in the text, without a BOS token. Null input returns null."""

    def exceeds(self, text: Column, limit: int) -> Column:
        """Check whether the text has more than `limit` tokens."""
        return self.count(text) > limit


@dataclass(frozen=True)
class PatternTokenizer(Tokenizer):
    """The built-in regex tokenizer, which matches words, punctuation and special tokens."""

    def count(self, text: Column) -> Column:
        return count_tokens(text)

    def exceeds(self, text: Column, limit: int) -> Column:
        # A token has at least one character, so the length check skips tokenization for most texts.
        return (length(text) > limit) & (self.count(text) > limit)


class SubwordTokenizer(Tokenizer):
    """A tokenizer with a vocabulary, which can also encode texts for training."""

    @abstractmethod
    def ids(self, text: Column) -> Column:
        """Encode non-null text as token ids, without adding BOS or EOS."""

    def count(self, text: Column) -> Column:
        return when(text.isNotNull(), size(self.ids(coalesce(text, lit(""))))).cast(
            "bigint"
        )


@dataclass(frozen=True)
class FileTokenizer(SubwordTokenizer):
    """A model's tokenizer, loaded from a `tokenizers` JSON file or a SentencePiece model on shared storage."""

    path: str

    def ids(self, text: Column) -> Column:
        spark = SparkSession.active()
        prepare_workers(spark)
        location = Location(spark, self.path)
        if not location.exists():
            raise FileNotFoundError(f"No tokenizer at {self.path}")
        uri = location.uri

        @arrow_udf("array<bigint>")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(_load_encoder(uri), texts.to_pylist()), pa.list_(pa.int64())
            )

        return encode(text)


@functools.cache
def _load_encoder(uri: str) -> Callable[[str], list[int]]:
    filesystem, path = open_in_task(uri)
    with filesystem.open_input_file(path) as file:
        content = file.read()
    if path.endswith(".json"):
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode
