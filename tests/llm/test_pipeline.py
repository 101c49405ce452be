"""End-to-end test of the corpus pipeline. The email address is synthetic."""

import pytest

import corpus_pipeline
from distillframe.llm import bpe, queries
from distillframe.sources.tables import table_path
from tests.llm.corpora import generate_text, with_extra_columns
from tests.support import collect_sorted_tuples

LONG = generate_text(1, 3000)
PRIVATE = f"{generate_text(2, 30)} kim@example.org {generate_text(3, 30)}"
ROWS = [
    (1, LONG),
    (2, LONG + " more"),
    (3, PRIVATE),
    (3, PRIVATE),
    (4, None),
    (5, "spam " * 99),
    (None, generate_text(4, 50)),
]
EXPECTED_DOCUMENTS = [
    (None, generate_text(4, 50)),
    (1, LONG),
    (3, PRIVATE.replace("kim@example.org", "[EMAIL]")),
]


@pytest.mark.parametrize(
    "rows, kept",
    [(ROWS, EXPECTED_DOCUMENTS), ([], [])],
    ids=["odd rows", "empty table"],
)
def test_pipeline_applies_every_stage(spark, tmp_path, rows, kept):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = spark.createDataFrame([(*row, None, None, None) for row in rows], schema)
    with_extra_columns(docs_df, "kept", "row", "key", "token_ids").write.parquet(
        table_path(str(tmp_path), "documents")
    )
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), queries.default_vocabulary(spark)
    )
    actual = collect_sorted_tuples(
        decoded_df, "doc_id", "decoded", "n_chars", "round_trips", "kept"
    )
    assert actual == [(doc_id, text, len(text), True, "mine") for doc_id, text in kept]
