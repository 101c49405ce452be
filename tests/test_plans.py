"""Check physical plans for performance problems that would not show up on small datasets."""

import re

import pytest
from pyspark.sql.functions import col, lit, size

from distillframe.config import Config
from distillframe.operators.budget import split_by_length
from distillframe.operators.subwords import encode
from distillframe.operators.vocabulary import encode_tokens
from distillframe.plans.summarize import summarize_documents
from distillframe.plans.summarize_incrementally import ResumableRun
from distillframe.queries import calls, prompting, scores, students, training_data
from distillframe.sources.json_documents import parse_documents
from distillframe.sources.tables import read_table
from tests.support import (
    get_formatted_plan,
    measure_max_python_batch_bytes,
    make_long_documents_df,
    get_executed_plan,
    get_shuffled_columns,
)

PYTHON_NODE_PATTERN = re.compile(r"EvalPython|MapInArrow|InPandas")


@pytest.fixture
def plans(spark, monkeypatch) -> dict[str, list[str]]:
    """Capture the formatted plan of each DataFrame that a test collects or writes."""
    df_class = type(spark.range(0))
    captured_plans = {"collect": [], "write": []}

    def make_spy(action: str, original):
        return lambda df: captured_plans[action].append(
            get_formatted_plan(df)
        ) or original(df)

    monkeypatch.setattr(df_class, "collect", make_spy("collect", df_class.collect))
    monkeypatch.setattr(
        df_class, "write", property(make_spy("write", df_class.write.fget))
    )
    return captured_plans


def test_training_computes_split_and_schedule_sizes_without_reading_text(
    spark, sample_tables, plans
):
    students.train_student(spark, sample_tables)
    assert plans["collect"] and not re.search(
        r"ReadSchema: .*\b(text|content):", "".join(plans["collect"])
    )


def test_export_shuffles_input_ids_once_without_joins(spark, sample_tables, plans):
    training_data.training_shards_export(spark, sample_tables)
    assert "Join" not in plans["write"][-1]
    assert (
        sum(
            "input_ids" in columns
            for columns in get_shuffled_columns(plans["write"][-1])
        )
        == 1
    )


def test_export_sorts_before_padding_and_reads_back_without_sorting(
    spark, sample_tables, plans
):
    exported_df = training_data.training_shards_export(spark, sample_tables)
    sort_inputs = re.findall(r"\) Sort\nInput .*", plans["write"][-1])
    assert sort_inputs and not any("labels" in columns for columns in sort_inputs)
    assert "ShuffledHashJoin" in get_executed_plan(
        exported_df
    ) and "Sort" not in get_executed_plan(exported_df)


def test_encoding_with_derived_vocabulary_does_not_shuffle(spark):
    vocab_df = spark.createDataFrame([("a", 4)], "token string, token_id bigint")
    encoded_df = encode_tokens(
        spark.range(1).withColumn("text", lit("a b a")), "id", vocab_df
    )
    assert "Exchange" not in get_executed_plan(
        encoded_df
    ) and encoded_df.first().input_ids == [4, 3, 4]


def test_tokenizer_limits_python_worker_batch_bytes(spark):
    session = spark.newSession()
    vocab_df = session.createDataFrame([(6, "x")], "token_id bigint, piece string")
    encoded_df = encode(
        make_long_documents_df(session).withColumn("text", col("document")),
        "id",
        "text",
        vocab_df,
    )
    assert measure_max_python_batch_bytes(encoded_df, "document") < 3 << 20
    assert encoded_df.where(size("input_ids") == 4000).count() == 3000


def test_resumed_run_does_not_shuffle_text_columns(spark, sample_tables, config, plans):
    for stop_after in (1, None):
        run = ResumableRun(
            read_table(spark, sample_tables, "report_texts"),
            "doc_id",
            Config(config.paths),
            chunks=2,
        )
        run.advance(stop_after)
    run.outcomes().collect()
    assert not {"document", "summary"} & set().union(
        *get_shuffled_columns("".join(plans["write"] + plans["collect"]))
    )


def test_summarize_parses_and_calls_model_once_in_single_stage(
    spark, sample_tables, config
):
    parsed_df = parse_documents(
        read_table(spark, sample_tables, "corpus_files"), "paragraph"
    )
    is_ok = col("status") == "ok"
    plan = get_executed_plan(
        summarize_documents(parsed_df.where(is_ok), "path", config)
        .where(is_ok)
        .select("path", "summary")
    )
    assert "Exchange" not in plan
    assert len(PYTHON_NODE_PATTERN.findall(plan)) == 1
    assert plan.count("from_json(StructField(values,ArrayType(StructType") == 1


def test_length_filter_tokenizes_once(spark, sample_tables):
    within_limit_df, _ = split_by_length(
        read_table(spark, sample_tables, "report_texts")
    )
    assert get_executed_plan(within_limit_df).count("regexp_extract_all") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, sample_tables):
    plan = get_executed_plan(scores.next_token_sample(spark, sample_tables))
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan)
    assert plan.count("Exchange") == 2
    assert "ReadSchema: struct<context_id:bigint,token_id:bigint,logit:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        calls.nonempty_pairs,
        calls.pending_documents,
        calls.run_report,
        calls.teacher_student_compare,
        prompting.prompt_render,
        prompting.template_budget_compare,
        scores.final_versus_best_model,
        training_data.token_decode,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_window_cross_join_or_python(spark, sample_tables, query):
    plan = get_executed_plan(query(spark, sample_tables))
    assert not re.search("Window|Cartesian|NestedLoop", plan)
    assert not PYTHON_NODE_PATTERN.search(plan)
