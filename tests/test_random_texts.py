"""Compare optimized encoding, token counting and parsing with reference implementations on random synthetic text."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from distillframe.functions.prompts import PromptTemplate
from distillframe.functions.tokens import count_prompt_tokens, count_tokens
from distillframe.operators.subwords import PieceTrie
from distillframe.sources.pair_csv import (
    BYTE_ORDER_MARK,
    check_pair_files,
    parse_pair_records,
)
from tests.support import tokens, collect_sorted_tuples, format_user_turn

ALPHABET = "ab \n가😀\0"


def encode_reference(text: str, pieces: list[str]) -> list[int]:
    ids = []
    while text:
        piece = max(
            (piece for piece in pieces if text.startswith(piece)), key=len, default=""
        )
        ids.append(10 + pieces.index(piece) if piece else 3)
        text = text[len(piece) or 1 :]
    return ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text(ALPHABET, max_size=4), max_size=30),
    st.lists(st.text(ALPHABET), min_size=1, max_size=5),
)
def test_trie_uses_greedy_longest_prefix_match(pieces, texts):
    ids = pa.array(range(10, 10 + len(pieces)), pa.int64())
    trie = PieceTrie(
        pa.table({"piece": pa.array(pieces, pa.string()), "token_id": ids})
    )
    assert trie.encode(pa.array(texts)).to_pylist() == [
        encode_reference(text, pieces) for text in texts
    ]


def test_prompt_token_counts_match_full_tokenization(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "가",
        "7",
        " ",
        "\n",
        "\x1f",
        "\xa0",
        ".",
        "<",
        ">",
        "_",
        "bos",
        "<end_of",
        "turn>",
        "<eos>",
    ]
    documents = {
        "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(1500)
    }
    templates = [
        "".join(rng.choices(fragments + ["{document}", "\n", " "] * 6, k=5))
        for _ in range(40)
    ]

    document = col("document")
    counts = [
        count_prompt_tokens(
            PromptTemplate.parse(text), document, count_tokens(document)
        )
        for text in templates
    ]
    counts_df = spark.createDataFrame(
        [(text,) for text in documents], "document string"
    ).select(document, *counts)
    for text, *actual in counts_df.collect():
        assert actual == [
            len(tokens(format_user_turn(template.format(document=text))))
            for template in templates
        ]


def parse_csv_reference(content: str) -> list[list[str]] | None:
    """Parse RFC 4180 CSV one field at a time and return its records, or `None` if it is malformed."""
    records = []
    record = []
    remaining = content.removeprefix(BYTE_ORDER_MARK)
    while remaining or record:
        match = re.match(r'(?:"((?:[^"]|"")*)"|([^",\r\n]*))(,|\r?\n|\Z)', remaining)
        if not match:
            return None
        quoted, unquoted, separator = match.groups()
        record.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if separator != ",":
            records += [] if len(record) == 1 and unquoted == "" else [record]
            record = []
        remaining = remaining[match.end() :]
    return records


def test_pair_csv_validation_and_parsing_match_reference_parser(spark):
    rng = random.Random(5)
    headers = [
        "document,summary",
        f'{BYTE_ORDER_MARK}"document",summary\n',
        "\r\ndocument,summary\r\n",
    ]
    fragments = [
        "a,b\n",
        '"a""",',
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        '"x,\ny"',
        "가",
        " ",
    ]
    contents = {
        rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randrange(7)))
        for _ in range(8000)
    }

    expected = []
    for content in contents:
        header, *records = parse_csv_reference(content) or [None]
        if header == ["document", "summary"] and all(
            len(record) == 2 for record in records
        ):
            expected += [
                (content, pos, *(field or None for field in record))
                for pos, record in enumerate(records, 1)
            ]
    files_df = spark.createDataFrame(
        [(content, content) for content in contents], "path string, content string"
    )
    assert len(expected) > 500
    assert collect_sorted_tuples(
        parse_pair_records(check_pair_files(files_df))
    ) == sorted(expected)
