"""Tests for streaming jobs across restarts and micro-batch replays. All documents and log lines are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from distillframe.config import Config
from distillframe.models.saving import save_model
from distillframe.plans.infer import infer
from distillframe.plans.train import train
from distillframe.sources.quarantine import read_quarantine, select_rejects
from distillframe.sources.tables import SCHEMAS
from distillframe.streaming import jobs, monitors
from distillframe.streaming.arrivals import (
    read_file_stream,
    read_table_stream,
    watch_files,
)
from distillframe.streaming.sinks import await_all
from tests.edge_tables import make_csv_file
from tests.support import collect_sorted_tuples

NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)
FIVE_DAYS_EARLIER = NOON - timedelta(days=5)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table's input directory and returns a streaming DataFrame over it."""

    def append_and_stream(table: str, rows: list[tuple]):
        input_dir = str(tmp_path / "inbox")
        if rows:
            spark.createDataFrame(rows, SCHEMAS[table]).repartition(1).write.parquet(
                input_dir, mode="append"
            )
        return read_table_stream(spark, input_dir, table)

    return append_and_stream


def delete_last_commit(config, query_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(config.paths.output(f"progress/{query_name}/commits"))
    last_commit = max(commits_dir.glob("[0-9]"))
    for file in commits_dir.glob(f"*{last_commit.name}*"):
        file.unlink()


def test_incoming_files_are_summarized_once(spark, config, model, deliver):
    def make_file_row(name: str, text: str | None) -> tuple:
        return f"data/raw/{name}", NOON, json.dumps({"paragraph": text})

    first_batch = [
        make_file_row("a.json", "first"),
        make_file_row("b.json", None),
        make_file_row("c.txt", "ignored"),
        make_file_row("d.json", "w " * 2000),
    ]
    await_all(jobs.summarize_stream(deliver("corpus_files", first_batch), config))
    delete_last_commit(config, jobs.OUTCOMES)
    for rows in ([], [make_file_row("e.json", "second")]):
        await_all(jobs.summarize_stream(deliver("corpus_files", rows), config))

    assert collect_sorted_tuples(jobs.read_pairs(spark, config), "summary") == [
        ("- first",),
        ("- second",),
    ]
    assert model.recorded() == {"first": 1, "second": 1}
    outcomes_df = jobs.read_outcomes(spark, config)
    assert [
        status for _, status in collect_sorted_tuples(outcomes_df, "path", "status")
    ] == ["ok", "not_string", "too_long", "ok"]
    assert collect_sorted_tuples(select_rejects(outcomes_df), "path", "reason") == [
        ("data/raw/b.json", "not_string")
    ]


def test_failed_calls_are_stored_and_can_be_retried(spark, config, deliver):
    files = [
        (f"data/raw/{text}.json", NOON, json.dumps({"paragraph": text}))
        for text in ("fine", "poison")
    ]
    await_all(jobs.summarize_stream(deliver("corpus_files", files), config))
    assert collect_sorted_tuples(jobs.read_outcomes(spark, config), "status") == [
        ("error",),
        ("ok",),
    ]
    for retry_config in (config, Config(config.paths), Config(config.paths)):
        jobs.retry_failed_documents(spark, retry_config)
    assert collect_sorted_tuples(jobs.read_pairs(spark, config), "summary") == [
        ("- fine",),
        ("- poison",),
    ]


def test_raw_files_are_summarized_incrementally(spark, config, tmp_path):
    config = replace(config, paths=replace(config.paths, corpus=f"{tmp_path}/*.json"))
    source_args = spark, config.paths.corpus, f"{tmp_path}/ledger"
    await_all(jobs.summarize_stream(read_file_stream(*source_args), config))
    (tmp_path / "empty.json").touch()
    for name in ("_a", "b (1)"):
        (tmp_path / f"{name}.json").write_text(json.dumps({"paragraph": name}))
        await_all(jobs.summarize_stream(read_file_stream(*source_args), config))
    expected = [
        (f"{tmp_path}/{name}.json", name, f"- {name.strip('_')}")
        for name in ("_a", "b (1)")
    ]
    assert collect_sorted_tuples(jobs.read_pairs(spark, config)) == expected
    assert collect_sorted_tuples(select_rejects(jobs.read_outcomes(spark, config))) == [
        (f"{tmp_path}/empty.json", "malformed", "")
    ]


def test_watcher_records_each_file_once(spark, tmp_path):
    (tmp_path / "a.json").touch()
    watcher = watch_files(spark, f"{tmp_path}/*.json", f"{tmp_path}/ledger", "1 second")
    while len(watcher.recentProgress) < 2:
        watcher.awaitTermination(1)
    watcher.stop()
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/ledger"), "path") == [
        (f"{tmp_path}/a.json",)
    ]


@pytest.mark.parametrize("student", ["extractive", "counts"])
def test_streaming_inference_matches_batch_inference(
    spark, config, deliver, broadcast_limit, student
):
    pairs_csv = make_csv_file(
        [(f"One {i}. Two. Three. Aside.", "- One\n- Two") for i in range(10)]
    )
    files_df = spark.createDataFrame(
        [("pairs.csv", pairs_csv)], "path string, content string"
    )
    train(files_df, replace(config, student=student))
    broadcast_limit(0)
    requests = [
        (1, NOON, '{"document": "Two. Aside. One more. Three."}'),
        (2, NOON, '{"document": "Unseen"}'),
    ]
    await_all(jobs.infer_stream(deliver("request_files", requests), config))
    expected = collect_sorted_tuples(
        infer(spark.createDataFrame(requests, SCHEMAS["request_files"]), config)
    )
    assert (
        collect_sorted_tuples(jobs.read_answers(spark, config)) == expected
        and expected[0][2]
    )


def test_requests_are_deduplicated_regardless_of_lateness(
    spark, config, model, deliver
):
    save_model(spark, model, config.paths.final_model)
    old_requests = [
        (1, FIVE_DAYS_EARLIER, '{"document": "same"}'),
        (2, FIVE_DAYS_EARLIER, "{"),
    ]
    for rows in (old_requests * 2 + [(3, NOON, '{"document": "same"}')], old_requests):
        await_all(jobs.infer_stream(deliver("request_files", rows), config))

    assert collect_sorted_tuples(jobs.read_answers(spark, config)) == [
        (1, "same", "- same"),
        (3, "same", "- same"),
    ]
    assert model.recorded() == {"same": 2}
    assert collect_sorted_tuples(
        read_quarantine(spark, config.paths.quarantine("streamed_requests"))
    ) == [(2, "malformed", "{")]


def test_student_error_stops_all_streaming_queries_in_job(
    spark, config, model, deliver
):
    save_model(spark, model, config.paths.final_model)
    requests_df = deliver("request_files", [(1, NOON, '{"document": "poison"}')])
    with pytest.raises(StreamingQueryException, match="poisoned"):
        await_all(
            jobs.infer_stream(requests_df, config, {"processingTime": "1 second"})
        )
    assert not spark.streams.active


def test_train_test_assignment_is_stable_across_batches(spark, config, deliver):
    snapshots = []
    for pair_ids in (range(50), range(50, 400)):
        await_all(
            jobs.format_stream(
                deliver(
                    "summary_pairs", [(pair_id, "", "a", "b") for pair_id in pair_ids]
                ),
                config,
            )
        )
        snapshots.append(
            collect_sorted_tuples(jobs.read_examples(spark, config), "pair_id", "split")
        )
    assert (len(snapshots[1]), snapshots[1][:50]) == (400, snapshots[0])
    partition_dirs = Path(config.paths.output(jobs.EXAMPLES)).glob("split=*")
    assert {path.name for path in partition_dirs} == {"split=test", "split=train"}


def call(
    call_id: int, called_at: datetime, answer: str, error: str | None = None
) -> tuple:
    return call_id, 7, "teacher", called_at, NOON, "prompt", f"prompt{answer}", error


def test_only_newer_successful_call_replaces_answer(spark, config, deliver):
    monitor = monitors.LATEST_ANSWERS
    await_all(
        monitor.start(
            deliver("model_calls", [call(1, NOON, "first"), call(2, NOON, "second")]),
            config,
        )
    )
    delete_last_commit(config, monitor.name)
    for rows in (
        [],
        [
            call(3, FIVE_DAYS_EARLIER, "late"),
            call(4, NOON, " "),
            call(5, NOON, "cut", "timeout"),
        ],
    ):
        await_all(monitor.start(deliver("model_calls", rows), config))
        assert collect_sorted_tuples(
            monitor.read(spark, config), "call_id", "answer"
        ) == [(2, "second")]


def test_hourly_counts_ignore_duplicates_and_replays_but_include_late_records(
    spark, config, deliver
):
    monitor = monitors.CALL_OUTCOMES
    count_cols = ("calls", "errors", "empty_answers", "late_calls")
    await_all(
        monitor.start(
            deliver("model_calls", [call(1, NOON, "a")] * 2 + [call(2, NOON, " ")]),
            config,
        )
    )
    assert collect_sorted_tuples(monitor.read(spark, config), *count_cols) == [
        (2, 0, 1, 0)
    ]
    delete_last_commit(config, monitor.name)
    for rows in (
        [],
        [
            call(1, NOON, "a"),
            call(3, NOON, "", "timeout"),
            call(4, FIVE_DAYS_EARLIER, "a"),
        ],
    ):
        await_all(monitor.start(deliver("model_calls", rows), config))
    assert collect_sorted_tuples(monitor.read(spark, config), *count_cols) == [
        (1, 0, 0, 1),
        (3, 1, 1, 0),
    ]


def test_late_log_record_can_update_best_checkpoint(spark, config, deliver):
    monitor = monitors.BEST_CHECKPOINTS
    batches = [
        ({1000: 1.5, 1500: float("nan")}, ("run", 1500, 1000, 1.5)),
        ({500: 1.5}, ("run", 1500, 500, 1.5)),
    ]
    for losses, expected in batches:
        log_rows = [
            ("run", step, NOON, 0.0, None, None, loss) for step, loss in losses.items()
        ]
        await_all(monitor.start(deliver("trainer_logs", log_rows), config))
        assert collect_sorted_tuples(monitor.read(spark, config)) == [expected]
