"""Integration tests for batch job outputs, reruns and restarts. All documents are synthetic."""

import csv
import json
from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet
import pytest
import yaml
from pyspark.sql.functions import array, col, lit, repeat

from distillframe.__main__ import main
from distillframe.config import Config, load_config
from distillframe.filesystem import Location
from distillframe.models.bigram import BigramStudent
from distillframe.models.saving import load_model, save_model
from distillframe.operators.examples import with_record_key
from distillframe.operators.staging import materialize, releasing_stages
from distillframe.plans.export import export_training_shards
from distillframe.plans.infer import infer
from distillframe.plans.run import JOBS, run_job
from distillframe.plans.summarize import TeacherFailedError, summarize
from distillframe.plans.summarize_incrementally import CorpusSummaries, ResumableRun
from distillframe.plans.train import train, update_student
from distillframe.plans.train_resumably import train_resumably
from distillframe.sources.quarantine import InvalidInputError, read_quarantine
from distillframe.sources.store import Output, StoredTable
from distillframe.sources.tables import SCHEMAS, read_table, table_path
from tests.edge_tables import make_csv_file
from tests.support import collect_sorted_tuples


def make_corpus_df(spark, **contents):
    return spark.createDataFrame(list(contents.items()), "path string, content string")


def paragraph(text: str, **extra_fields) -> str:
    return json.dumps({"paragraph": text, **extra_fields})


def test_summarize_reports_status_for_every_file(spark, config, model):
    texts = {
        "ok": "fine",
        "error": "poison",
        "empty": "...",
        "no_room": "w " * 1977,
        "too_long": "w " * 2000,
    }
    corpus_df = make_corpus_df(
        spark, cut="{", **{status: paragraph(text) for status, text in texts.items()}
    )
    run = summarize(corpus_df, config)

    assert collect_sorted_tuples(run.outcomes, "path", "status") == sorted(
        [("cut", "malformed"), *zip(texts, texts)]
    )
    assert collect_sorted_tuples(run.pairs) == [("ok", "fine", "- fine")]
    assert set(model.recorded()) == {"fine", "poison", "..."}
    assert collect_sorted_tuples(
        read_quarantine(spark, config.paths.quarantine("corpus"))
    ) == [("cut", "malformed", "{")]


def test_summarize_writes_no_pairs_when_all_teacher_calls_fail(spark, config):
    with pytest.raises(TeacherFailedError, match="poisoned"):
        summarize(make_corpus_df(spark, a=paragraph("poison")), config)
    assert not Output(spark, config.paths.summaries).exists()


def test_strict_mode_fails_before_calling_teacher(spark, config, model):
    with pytest.raises(InvalidInputError, match="b: missing_key"):
        summarize(
            make_corpus_df(spark, a=paragraph("fine"), b="{}"),
            replace(config, strict=True),
        )
    assert not model.recorded()


def test_restart_processes_only_pending_documents(spark, config, model):
    texts = [*(f"text {i}" for i in range(20)), "..."]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "id bigint, document string"
    )

    partial_run = ResumableRun(documents_df, "id", config, chunks=3)
    partial_run.advance(stop_after=1)
    assert 0 < partial_run.summaries().count() < 20
    with (
        pytest.raises(RuntimeError),
        partial_run.table.writing(append=True) as output_dir,
    ):
        partial_run.outcomes().withColumn("summary", lit("half-written")).write.parquet(
            output_dir
        )
        raise RuntimeError("crashed before the chunk was committed")

    resumed_run = ResumableRun(documents_df, "id", config, chunks=2)
    versions = set()
    for _ in range(2):
        resumed_run.advance()
        versions.add(resumed_run.table.version())
        assert collect_sorted_tuples(resumed_run.summaries()) == [
            (i, f"- text {i}") for i in range(20)
        ]
    assert len(versions) == 1
    assert model.recorded() == dict.fromkeys(texts, 1)


def test_restart_retries_failed_documents(spark, config):
    documents_df = spark.createDataFrame([(1, "poison")], "id bigint, document string")
    for run_config, expected in (config, []), (Config(config.paths), [(1, "- poison")]):
        run = ResumableRun(documents_df, "id", run_config)
        run.advance()
        assert collect_sorted_tuples(run.summaries()) == expected


def test_merge_summarizes_only_changed_documents(spark, config, model):
    def make_updates_df(*updates):
        rows = [
            (seq, f"data/raw/{name}.json", datetime(2025, 3, day), text)
            for seq, name, day, text in updates
        ]
        return spark.createDataFrame(rows, SCHEMAS["corpus_updates"])

    summaries = CorpusSummaries(spark, config)
    summaries.load(
        make_updates_df(
            *(
                (0, name, 2, paragraph(name))
                for name in ("same", "edited", "removed", "broken")
            )
        )
    )
    updates_df = make_updates_df(
        (1, "same", 3, paragraph("same", page=2)),
        (2, "edited", 2, paragraph("new text")),
        (3, "removed", 4, None),
        (4, "broken", 3, "{"),
        (5, "added", 1, paragraph("added")),
    )
    summaries.merge(updates_df)
    version = summaries.table.version()
    summaries.merge(
        updates_df.union(make_updates_df((6, "removed", 3, paragraph("late"))))
    )

    assert summaries.table.version() == version
    current = [
        (timestamp.day, text)
        for _, timestamp, text in collect_sorted_tuples(summaries.read())
    ]
    assert current == [(1, "- added"), (2, "- new text"), (3, "- same")]
    assert model.recorded() == dict.fromkeys(
        ["same", "edited", "removed", "broken", "new text", "added"], 1
    )
    quarantined_df = read_quarantine(spark, config.paths.quarantine("corpus_changes"))
    assert collect_sorted_tuples(quarantined_df) == [
        ("data/raw/broken.json", "malformed", "{")
    ]

    failing_update_df = make_updates_df((7, "edited", 5, paragraph("poison")))
    summaries.merge(failing_update_df)
    assert collect_sorted_tuples(summaries.read(), "summary") == [
        ("- added",),
        ("- same",),
    ]
    CorpusSummaries(spark, Config(config.paths)).merge(failing_update_df)
    assert collect_sorted_tuples(summaries.read(), "summary") == [
        ("- added",),
        ("- poison",),
        ("- same",),
    ]


def test_train_without_pairs_does_not_overwrite_student(spark, config, model):
    save_model(spark, model, config.paths.final_model)
    with pytest.raises(ValueError, match="no pairs"):
        train(make_corpus_df(spark, bad="text,abstract"), config)
    assert load_model(spark, config.paths.final_model) == model


def test_update_student_skips_already_processed_pair_files(spark, config):
    counts_df = spark.createDataFrame(
        [("x", "y", 10)], "context string, token string, n_seen bigint"
    )
    save_model(spark, BigramStudent(counts_df), config.paths.final_model)
    content = make_csv_file([("x y", "z")])
    update_student(make_corpus_df(spark, first=content, bad="text"), config)
    student = update_student(
        make_corpus_df(spark, first=content, second=content, bad="text"), config
    )

    assert collect_sorted_tuples(student.counts.where("context = 'x'")) == [
        ("x", "y", 12)
    ]
    assert collect_sorted_tuples(
        read_quarantine(spark, config.paths.quarantine("pair_updates"))
    ) == [("bad", "bad_header", "text")]
    version = Output(spark, config.paths.final_model).version()
    update_student(make_corpus_df(spark, second=content), config)
    assert Output(spark, config.paths.final_model).version() == version


def test_training_resumes_from_last_committed_checkpoint(spark, config):
    examples_df = spark.range(21).withColumn("input_ids", array("id", lit(0)))
    checkpoint = StoredTable(spark, config.paths.output("checkpoint"))
    final_model = Output(spark, config.paths.final_model)

    assert (
        train_resumably(
            examples_df, "id", config, checkpoints_per_epoch=3, stop_after=2
        )
        is None
    )
    assert [checkpoint.current().notes[name] for name in ("epoch", "step")] == [0, 4]
    assert checkpoint.read().count() == 16
    with pytest.raises(RuntimeError), checkpoint.writing(step=6) as output_dir:
        checkpoint.read().limit(1).write.parquet(output_dir)
        raise RuntimeError("crashed before the checkpoint was committed")
    with pytest.raises(ValueError, match="other examples"):
        train_resumably(examples_df.where("id > 0"), "id", config)

    for _ in range(2):
        student = train_resumably(examples_df, "id", config, checkpoints_per_epoch=1)
        assert collect_sorted_tuples(student.counts) == [
            (token_id, 0, 2) for token_id in range(21)
        ]
        assert (checkpoint.version(), final_model.version()) == (4, 1)


def test_shards_contain_complete_padded_batches(spark, config, edge_tables):
    df = spark.range(2700).select(
        "id", repeat(lit("w"), (col("id") % 9 + 1).cast("int")).alias("document")
    )
    vocab_df = read_table(spark, edge_tables, "tokenizer_vocab")
    export_training_shards(
        df.withColumn("summary", lit("a<eos>")), "id", vocab_df, config
    )

    batches = defaultdict(list)
    files_by_batch = defaultdict(set)
    for file in Path(config.paths.output("shards")).glob("*/*/*.parquet"):
        for row in pyarrow.parquet.ParquetFile(file).read().to_pylist():
            batches[*file.parts[-3:-1], row["batch_id"]].append(row)
            files_by_batch[*file.parts[-3:-1], row["batch_id"]].add(file)

    batch_counts = {
        ("split=train", "epoch=0"): 540,
        ("split=train", "epoch=1"): 540,
        ("split=test", "epoch=0"): 135,
    }
    assert set(batches) == {
        (*partition, i)
        for partition, count in batch_counts.items()
        for i in range(count)
    }
    assert all(len(files) == 1 for files in files_by_batch.values())
    for rows in batches.values():
        max_length = max(sum(row["attention_mask"]) for row in rows)
        assert sorted(row["slot"] for row in rows) == [0, 1, 2, 3]
        for row in rows:
            seq_length = sum(row["attention_mask"])
            assert row["attention_mask"] == [1] * seq_length + [0] * (
                max_length - seq_length
            )
            assert row["input_ids"][seq_length:] == [1] * (max_length - seq_length)
            assert row["labels"] == [
                -100 if token == 1 else token for token in row["input_ids"]
            ]


def test_export_limits_tokens_per_task_and_writes_rows_in_order(
    spark, config, edge_tables
):
    config = replace(config, training=replace(config.training, max_seq_length=1 << 17))
    pairs_df = spark.range(700).select(
        "id", col("id").cast("string").alias("document"), lit("a").alias("summary")
    )
    export_training_shards(
        pairs_df, "id", read_table(spark, edge_tables, "tokenizer_vocab"), config
    )

    rows_per_task = defaultdict(int)
    for file in Path(config.paths.output("shards")).glob("*/*/*.parquet"):
        ranks = [
            4 * row["batch_id"] + row["slot"]
            for row in pyarrow.parquet.ParquetFile(file).read().to_pylist()
        ]
        assert (
            ranks == list(range(ranks[0], ranks[0] + len(ranks))) and ranks[0] % 4 == 0
        )
        rows_per_task[file.name.split("-")[1]] += len(ranks)
    assert sum(rows_per_task.values()) == 2 * 560 + 140
    assert max(rows_per_task.values()) * config.training.max_seq_length <= 1 << 24


def test_infer_quarantines_invalid_requests_and_raises_on_model_error(
    spark, config, model
):
    save_model(spark, model, config.paths.final_model)
    rows = [
        (1, '{"document": "fine"}'),
        (2, "{}"),
        (3, json.dumps({"document": "w " * 3000})),
    ]
    answers_df = infer(
        spark.createDataFrame(rows * 2, "request_id bigint, content string"), config
    )

    assert collect_sorted_tuples(answers_df, "request_id", "output") == [
        (1, "- fine"),
        (3, None),
    ]
    assert model.recorded() == {"fine": 1}
    assert collect_sorted_tuples(
        read_quarantine(spark, config.paths.quarantine("requests"))
    ) == [(2, "missing_key", "{}")]
    with pytest.raises(Exception, match="poisoned"):
        infer(
            spark.createDataFrame(
                [(4, '{"document": "poison"}')], "request_id bigint, content string"
            ),
            config,
        )
    assert collect_sorted_tuples(
        spark.read.json(config.paths.output("answers")), "request_id"
    ) == [(1,), (3,)]


@pytest.mark.parametrize("job", JOBS)
def test_missing_input_error_includes_path(spark, config, tmp_path, job):
    missing = f"{tmp_path}/missing"
    paths = replace(
        config.paths,
        corpus=f"{missing}/*.json",
        summaries=missing,
        requests=f"{missing}/a.json",
    )
    with pytest.raises(FileNotFoundError, match=missing):
        run_job(spark, job, replace(config, paths=paths))


def test_cli_runs_end_to_end_and_rerun_overwrites_answers(spark, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    for i in range(10):
        (tmp_path / "raw" / f"{i}.json").write_text(
            paragraph(f"One {i}. Two. Three. Aside. Other.")
        )
    (tmp_path / "request.json").write_text(
        '{"document": "One more. Two. Three. Aside. Other."}'
    )
    paths = {
        "corpus": "raw/*.json",
        "requests": "request.json",
        "summaries": "pairs",
        "output_dir": "output",
    }
    settings = {
        "paths": {name: f"{tmp_path}/{path}" for name, path in paths.items()},
        "student": "extractive",
    }
    (tmp_path / "config.yaml").write_text(yaml.safe_dump(settings))

    main(
        [
            "summarize",
            "train",
            "infer",
            "infer",
            "--config",
            str(tmp_path / "config.yaml"),
        ]
    )

    assert list(map(json.loads, capsys.readouterr().out.splitlines()))[:3] == [
        {
            "job": "summarize",
            "documents": 10,
            "pairs": 10,
            "output": f"{tmp_path}/pairs",
        },
        {
            "job": "train",
            "train_rows": 8,
            "test_rows": 2,
            "train_steps": 1,
            "output": f"{tmp_path}/output/final_model",
        },
        {
            "job": "infer",
            "requests": 1,
            "answered": 1,
            "output": f"{tmp_path}/output/answers",
        },
    ]
    assert collect_sorted_tuples(
        spark.read.json(f"{tmp_path}/output/answers"), "output"
    ) == [("- One more\n- Two\n- Three",)]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/output/losses").read()
    ) == [(1, 0.0)]


def test_run_job_dispatches_validate_resume_and_export(
    spark, config, model, edge_tables, tmp_path
):
    make_corpus_df(
        spark, a=paragraph("first"), b=paragraph("second"), c="{"
    ).write.parquet(f"{tmp_path}/packed")
    vocab_path = table_path(edge_tables, "tokenizer_vocab")
    paths = replace(
        config.paths,
        corpus="*",
        corpus_table=f"{tmp_path}/packed",
        vocabulary=vocab_path,
    )
    config = replace(config, paths=paths)

    assert run_job(spark, "validate", config) == {
        "malformed": 1,
        "ok": 2,
        "output": paths.quarantine("corpus"),
    }
    for _ in range(2):
        assert run_job(spark, "summarize-resumably", config) == {
            "documents": 2,
            "pairs": 2,
            "output": paths.summaries,
        }
    assert model.recorded() == {"first": 1, "second": 1}
    assert run_job(spark, "export", config) == {
        "train_rows": 1,
        "test_rows": 1,
        "output": paths.output("shards"),
    }


def read_csv_records(directory: str) -> list[list[str]]:
    texts = (file.read_text("utf-8-sig") for file in Path(directory).glob("*.csv"))
    return sorted(
        record for text in texts for record in list(csv.reader(text.splitlines()))[1:]
    )


def test_resumed_job_reprocesses_only_modified_files(spark, config, model, tmp_path):
    config = replace(config, paths=replace(config.paths, corpus=f"{tmp_path}/*.json"))
    (tmp_path / "same.json").write_text(paragraph("same"))
    for text in ("old text", "brand new", "old text"):
        (tmp_path / "edited.json").write_text(paragraph(text))
        report = run_job(spark, "summarize-resumably", config)
        assert read_csv_records(report["output"]) == [
            [text, f"- {text}"],
            ["same", "- same"],
        ]
    assert model.recorded() == {"same": 1, "old text": 1, "brand new": 1}


def test_export_is_deterministic_and_uses_student_tokenizer_and_chat_format(
    spark, tmp_path
):
    pieces = ["<s>", "</s>", "[A]", *"0123456789"]
    spark.createDataFrame(
        enumerate(pieces, 1), SCHEMAS["tokenizer_vocab"]
    ).write.parquet(f"{tmp_path}/pieces")
    chat = {
        "before_request": "<s>",
        "after_request": "",
        "before_answer": "[A]",
        "after_answer": "</s>",
    }
    training_settings = {
        "tokenizer": {"pieces": f"{tmp_path}/pieces", "unknown_id": 0},
        "chat": chat,
        "pad_id": 2,
    }
    corpus_df = make_corpus_df(
        spark, **{f"file{n}": paragraph(str(n % 25)) for n in range(40)}
    )
    exports = []
    for num_partitions in (1, 5):
        corpus_df.repartition(num_partitions).write.parquet(
            path := f"{tmp_path}/packed{num_partitions}"
        )
        paths = {
            "corpus": "*",
            "corpus_table": path,
            "summaries": f"{path}pairs",
            "output_dir": str(tmp_path),
        }
        settings = {
            "paths": paths,
            "prompting": {"template": "{document}"},
            "training": training_settings,
        }
        (tmp_path / "config.yaml").write_text(yaml.safe_dump(settings))
        *_, report = (
            run_job(spark, job, load_config(f"{tmp_path}/config.yaml"))
            for job in ("summarize", "export")
        )
        exports.append(
            sorted(pyarrow.parquet.read_table(report["output"]).to_pylist(), key=repr)
        )
    assert exports[0] == exports[1] and len(exports[1]) == 2 * 32 + 8
    assert [1, 11, 3, 0, 0, 11, 2] in [
        row["input_ids"][: sum(row["attention_mask"])] for row in exports[1]
    ]


def test_duplicate_pairs_get_unique_record_keys(spark, monkeypatch):
    monkeypatch.setattr("distillframe.operators.examples._COPIES_PER_TASK", 4)
    pairs_df = spark.createDataFrame(
        [("a", "b")] * 10 + [("a:", "b"), ("a", ":b")],
        "document string, summary string",
    )
    keyed_df = with_record_key(pairs_df)
    assert (
        collect_sorted_tuples(keyed_df, "document", "summary")
        == collect_sorted_tuples(pairs_df)
        and len(set(collect_sorted_tuples(keyed_df, "record"))) == 12
    )


def test_staging_cleanup_deletes_only_tables_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with releasing_stages():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()
    assert existing_df.count() == 3


def test_example_config_matches_defaults():
    assert (
        load_config(str(Path(__file__).parents[1] / "config.example.yaml")) == Config()
    )


@pytest.mark.parametrize(
    "text",
    [
        "unknown: 1",
        "sampling: {top_p: 1.5}",
        "training: {epoch: 2}",
        "prompting: {template: '{title}'}",
        "teacher: {type: os.system}",
        "teacher: {type: no_such_module.Model}",
        "student: large",
        "paths: [",
        "- a list",
    ],
)
def test_invalid_config_error_includes_path(tmp_path, text):
    (tmp_path / "config.yaml").write_text(text)
    with pytest.raises(ValueError, match=r"config\.yaml"):
        load_config(str(tmp_path / "config.yaml"))
