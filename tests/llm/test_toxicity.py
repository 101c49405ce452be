"""Test toxicity scoring on held-out documents. The toxic examples here are synthetic."""

from distillframe.llm import queries
from distillframe.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import read_table_rows, collect_sorted_tuples

INSULTS = ("nincompoop", "blockhead", "dunderpate")


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def make_training_set(spark):
    texts = [
        f"{generate_text(n, 40)} {INSULTS[n % 3] if n % 4 == 0 else ''}"
        for n in range(400)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    return documents(
        spark, [*enumerate(texts), (0, texts[0]), (400, None), (None, "stray")]
    ), labels(spark, label_rows)


def test_held_out_f1_score(spark, larger_tables):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(larger_tables, "labels")
    }
    rows = queries.toxicity_scores(spark, larger_tables).collect()
    assert len(rows) == len(read_table_rows(larger_tables, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    f1 = 2 * pairs.count((1, 1)) / sum(map(sum, pairs))
    assert f1 >= 0.9


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark):
    model = fit_toxicity_model(*make_training_set(spark))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_text(-1, 5000) + " BLOCKHEAD!")] * 2,
    ]
    scored_df = with_toxicity(
        with_extra_columns(documents(spark, rows), "toxicity"), model
    )
    assert [
        score >= 0.3
        for _, score in collect_sorted_tuples(scored_df, "doc_id", "toxicity")
    ] == [True] * 2 + [False] * len(EDGE_CASE_TEXTS)


def test_bounded_training_sample_is_independent_of_ids_and_partitioning(spark):
    docs_df, labels_df = make_training_set(spark)
    renumbered_dfs = (
        df.withColumn("doc_id", 5000 - df.doc_id).repartition(3)
        for df in (docs_df, labels_df)
    )
    sample_limits = {"sample_docs": 50, "sample_bytes": 10_000}
    assert fit_toxicity_model(
        docs_df, labels_df, **sample_limits
    ) == fit_toxicity_model(*renumbered_dfs, **sample_limits)


def test_empty_tables(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert with_toxicity(documents(spark, []), model).collect() == []
    assert (
        with_toxicity(documents(spark, [(1, "blockhead")]), model).first().toxicity
        < 0.1
    )
