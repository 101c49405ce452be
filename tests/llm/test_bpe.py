"""Tests for BPE, using the `tokenizers` library as the reference implementation."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from distillframe.llm import bpe, queries
from distillframe.llm.merges import Vocabulary, WordEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sha256, with_extra_columns
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'stdm0!=a",
    "  ",
    "re",
    "ll",
    "'S",
    "aaa",
    "<|endoftext|>",
    "<|",
    "é",
    "՘",
    "Ᲊ",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file) -> Vocabulary:
    return Vocabulary.parse(tokenizer_file.read_bytes())


@pytest.fixture(scope="module")
def word_encoder(vocabulary) -> WordEncoder:
    return WordEncoder(vocabulary)


def test_sample_documents_match_reference(spark, sample_tables, sample_texts, library):
    encodings = library.encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    expected = [
        (
            doc_id,
            len(encoding.ids),
            hashlib.sha256(np.array(encoding.ids, "<u4")).hexdigest(),
            sha256(text),
        )
        for (doc_id, text), encoding in zip(sample_texts.items(), encodings)
    ]
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, sample_tables)
    ) == sorted(expected)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        max_size=6,
    )
)
def test_random_texts_match_reference(library, word_encoder, texts):
    encoder = bpe.TextEncoder(word_encoder, {b"<|endoftext|>": 50256})
    actual = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert actual.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_verification_flags_exactly_the_incorrect_speculative_encodings(
    word_encoder, sample_texts
):
    distinct_words = sorted(
        {
            b" " + word
            for text in sample_texts.values()
            for word in text.encode().split()
        }
    )
    data = np.frombuffer(b"".join(distinct_words), np.uint8)
    offsets = np.cumsum([0, *map(len, distinct_words)])
    byte_to_word = np.repeat(np.arange(len(distinct_words)), np.diff(offsets))
    speculative_tokens = word_encoder.speculate(data, offsets)
    mismatched_words = np.unique(
        byte_to_word[speculative_tokens != word_encoder.merge(data, byte_to_word)]
    )
    assert 0 < len(mismatched_words) < len(distinct_words)
    assert (
        word_encoder.failing_words(speculative_tokens, offsets).tolist()
        == mismatched_words.tolist()
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "0123456789", "한국어中文", "=-", " \n"]
)
def test_very_long_words_match_reference(library, word_encoder, alphabet):
    texts = [
        "".join(random.Random(length).choices(alphabet, k=length))
        for length in (127, 129, 256, 100_001)
    ]
    actual = bpe.TextEncoder(word_encoder, {}).encode(
        pa.array([text.encode() for text in texts])
    )
    assert actual.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a<|endoftext|> b"),
        (None, "a<|endoftext|> b"),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "token_ids", "decoded")
    actual = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.decoded == (row.text or "")
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )


def test_decodes_malformed_token_sequences(spark, vocabulary, library):
    truncated_ids = library.encode("한국어 😀", add_special_tokens=False).ids[1:-1]
    tokens_df = spark.createDataFrame(
        enumerate([truncated_ids, None, [15496, None, -1, 99999]]),
        "id int, token_ids array<bigint>",
    )
    expected = [(0, library.decode(truncated_ids)), (1, ""), (2, "Hello")]
    assert (
        collect_sorted_tuples(bpe.decode(tokens_df, vocabulary), "id", "decoded")
        == expected
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(tokenizer_file.with_name("word_bpe_49k.json").read_bytes())


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
