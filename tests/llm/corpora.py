"""Synthetic test texts and helpers for building DataFrames from them."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
_LEXICON = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 4))
    for seed in range(5000)
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with the skewed word frequencies of natural language."""
    rng = random.Random(seed)
    return " ".join(
        _LEXICON[int(len(_LEXICON) ** rng.random())] for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "no break　here\x1cor\x85here",
    "ÉCOLE İstanbul 한국어 문서 😀 é \x00 ﻿",
    "line\nline\r\nline\n\n \n \nline",
    "x" * 50_000,
    "again " * 3000,
    generate_text(1, 120_000),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns and one with a dot in its name, all set to the literal `mine`."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "with.dot")))
