"""Tests for file, JSON and CSV sources and stored outputs. All file contents, including corrupt ones, are synthetic."""

import csv
import json
import random
from functools import partial
from pathlib import Path

import pyarrow.fs
import pytest
from pyspark.sql.functions import col, lit, lpad

from distillframe import filesystem
from distillframe.operators.latest import latest
from distillframe.sources import csv_ranges
from distillframe.sources import files as folders
from distillframe.sources.files import (
    matches_pattern,
    build_listing,
    read_folder,
    read_listed_files,
)
from distillframe.sources.json_documents import (
    parse_documents,
    scan_corpus,
    validate_corpus,
)
from distillframe.sources.pair_csv import (
    check_pair_files,
    parse_pair_records,
    read_pair_files,
    write_pairs,
)
from distillframe.sources.quarantine import (
    InvalidInputError,
    quarantine,
    read_quarantine,
    select_rejects,
)
from distillframe.sources.store import PublishedFolder, Output, StoredTable, UpsertTable
from distillframe.sources.tables import read_parquet, read_table
from tests.edge_tables import BAD_CSV_FILES, DOCUMENTS, make_csv_file, make_json_files
from tests.support import get_executed_plan, collect_sorted_tuples


def write_files(root: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        ("raw/*.json", ["raw/_b.json", "raw/a b.json", "raw/a.json"]),
        ("raw/?.json", ["raw/a.json"]),
        ("raw/[!a-c]*.json", ["raw/_b.json"]),
        ("raw/.*", ["raw/.c.json"]),
        ("*/*/a.json", ["raw/sub/a.json"]),
    ],
)
def test_matches_pattern_uses_shell_glob_semantics(spark, pattern, matching):
    names = [
        "a.json",
        "_b.json",
        "a b.json",
        ".c.json",
        "a.JSON",
        "a.json\n",
        "axjson",
        "sub/a.json",
    ]
    paths_df = spark.createDataFrame(
        [(f"raw/{name}",) for name in names], "path string"
    )
    assert collect_sorted_tuples(
        paths_df.where(matches_pattern(col("path"), pattern))
    ) == [(path,) for path in matching]


def test_read_folder_includes_files_spark_skips(spark, tmp_path):
    write_files(tmp_path, {"_a.json": "가", "empty.json": "", "latin.json": b"\xe9"})
    write_files(tmp_path, {".hidden.json": "", "folder.json/inside.json": ""})
    assert collect_sorted_tuples(read_folder(spark, f"{tmp_path}/*.json")) == [
        (f"{tmp_path}/_a.json", "가"),
        (f"{tmp_path}/empty.json", ""),
        (f"{tmp_path}/latin.json", None),
    ]


def test_scan_corpus_expands_directory_wildcards(spark, tmp_path):
    valid_json = '{"paragraph": "text"}'
    write_files(
        tmp_path,
        {
            "raw/a/1.json": valid_json,
            "raw/b %41/2.json": valid_json,
            "raw/a/3.json": "{",
            "raw/4.json": valid_json,
        },
    )
    corpus_df = scan_corpus(spark, "raw/*/*.json", root=str(tmp_path))
    assert collect_sorted_tuples(corpus_df) == [
        ("raw/a/1.json", "text"),
        ("raw/b %41/2.json", "text"),
    ]


def test_remote_filesystem_supports_listing_and_range_reads(tmp_path, monkeypatch):
    write_files(tmp_path, {"raw/a.json": "abc", "raw/sub/b.json": ""})
    remote_fs = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path), pyarrow.fs.LocalFileSystem()
    )
    monkeypatch.setattr(
        filesystem, "_connect", lambda scheme, authority: (remote_fs, ".")
    )
    assert dict(folders._iter_entries("s3a://bucket/raw")) == {
        "a.json": 3,
        "sub/": None,
    }
    assert dict(folders._iter_entries("s3a://bucket/missing")) == {}
    ranges = pyarrow.record_batch(
        {"uri": ["s3a://bucket/raw/a.json"] * 2, "offset": [0, 1], "size": [3, 1]}
    )
    assert [
        batch["bytes"].to_pylist() for batch in folders._read_batches([ranges])
    ] == [[b"abc", b"b"]]


def test_large_file_read_is_zero_copy(tmp_path):
    content = b"0123456789" * (2 << 20)
    (tmp_path / "large").write_bytes(content)
    ranges = pyarrow.record_batch(
        {"uri": [f"file:{tmp_path}/large"], "offset": [0], "size": [len(content)]}
    )
    allocated_before = pyarrow.total_allocated_bytes()
    (batch,) = folders._read_batches([ranges])
    assert pyarrow.total_allocated_bytes() - allocated_before < 1 << 20
    assert batch["bytes"].to_pylist() == [content]


def test_inventory_table_replaces_directory_listing(spark, tmp_path):
    write_files(tmp_path, {"a.json": "abc", "unlisted.json": ""})
    inventory_df = spark.createDataFrame(
        [("a", f"file:{tmp_path}/a.json", None)], "path string, uri string, size bigint"
    )
    assert collect_sorted_tuples(read_listed_files(build_listing(inventory_df))) == [
        ("a", "abc")
    ]


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"nowhere/\*\.json"):
        scan_corpus(spark, f"{tmp_path}/nowhere/*.json")
    with pytest.raises(FileNotFoundError, match="report_texts"):
        read_table(spark, str(tmp_path), "report_texts")


def parse_json_reference(content: str) -> tuple[str, str | None]:
    try:
        value = json.loads(content, parse_constant=int)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict) or "paragraph" not in value:
        return "missing_key", None
    if not isinstance(value["paragraph"], str):
        return "not_string", None
    return "ok", value["paragraph"].encode(errors="replace").decode()


def test_json_parsing_matches_python_on_corrupt_files(spark):
    rng = random.Random(1)
    contents = [
        content for content in make_json_files("paragraph") if len(content) < 150
    ]
    for original in contents * 60:
        offset = rng.randrange(len(original) + 1)
        noise = rng.choice(
            [*'{}[]",:\\ \n\t\x0c\x7f\xa0019-+.eE/ntfu', "", "null", ',"paragraph":']
        )
        contents.append(
            original[:offset] + noise + original[offset + rng.randrange(2) :]
        )
    parsed_df = parse_documents(
        spark.createDataFrame([(text,) for text in set(contents)], "content string"),
        "paragraph",
    )
    assert [
        row
        for row in parsed_df.collect()
        if (row.status, row.document) != parse_json_reference(row.content)
    ] == []


def test_long_numbers_deep_nesting_and_long_keys_are_valid_json(spark):
    key, text = "k\\n😀" * 20_000, "x" * 60_000
    members = [
        f'"n": {"1" * 1100}',
        f'"deep": {"[" * 1100}{"]" * 1100}',
        f'"a": "b", "{key}" : {{"{key}": 1}}',
    ]
    contents = [
        f'{{{member}, "paragraph": "{text}"}}'
        for member in (*members, f'"{key}\\q": 1')
    ]
    parsed_df = parse_documents(
        spark.createDataFrame(enumerate(contents), "id int, content string"),
        "paragraph",
    )
    assert collect_sorted_tuples(parsed_df, "id", "status", "document") == [
        *((n, "ok", text) for n in range(3)),
        (3, "malformed", None),
    ]


def test_invalid_files_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    rows = [
        ("a.json", '{"paragraph": ""}'),
        ("b.json", '{"paragraph": 1}'),
        ("c.txt", "{"),
    ]
    rejects_df = select_rejects(
        validate_corpus(
            spark.createDataFrame(rows, "path string, content string"), "*.json"
        )
    )
    quarantine(rejects_df, str(tmp_path))
    assert collect_sorted_tuples(read_quarantine(spark, str(tmp_path))) == [
        ("b.json", "not_string", '{"paragraph": 1}')
    ]
    with pytest.raises(InvalidInputError, match=r"b\.json: not_string"):
        quarantine(rejects_df, str(tmp_path), strict=True)


def test_check_pair_files_reports_rejection_reasons(spark):
    files_df = spark.createDataFrame(
        [(content,) for content in BAD_CSV_FILES], "content string"
    )
    assert dict(check_pair_files(files_df).collect()) == BAD_CSV_FILES


def generate_random_pairs(count: int) -> list[tuple[str, str]]:
    rng = random.Random(2)
    fields = [
        "".join(rng.choices('a가😀"",\n\r\\ #', k=rng.randrange(1, 12)))
        for _ in range(2 * count)
    ]
    return list(zip(fields[::2], fields[1::2]))


def test_write_pairs_overwrites_output_with_standard_csv(spark, tmp_path):
    path = str(tmp_path / "new [1]" / "summaries")
    pairs = generate_random_pairs(300) + [(text, text) for text in DOCUMENTS if text]
    write_pairs(
        spark.createDataFrame([("old", "old")], "document string, summary string"), path
    )
    write_pairs(spark.createDataFrame(pairs, "document string, summary string"), path)

    records = []
    for file in Path(path).rglob("*.csv"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbfdocument,summary\n")
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            records += list(map(tuple, csv.reader(csv_file, strict=True)))[1:]
    assert sorted(records) == sorted(pairs)
    assert collect_sorted_tuples(
        parse_pair_records(check_pair_files(read_pair_files(spark, path))),
        "document",
        "summary",
    ) == sorted(pairs)


def test_write_pairs_splits_large_partition_into_bounded_files(spark, tmp_path):
    text = lpad(col("id").cast("string"), 1500, "x")
    pairs_df = spark.range(6000, numPartitions=1).select(
        text.alias("document"), text.alias("summary")
    )
    write_pairs(pairs_df, f"{tmp_path}/pairs")
    contents = [file.read_bytes() for file in (tmp_path / "pairs").glob("*.csv")]
    assert max(map(len, contents)) < 8 << 20
    assert sum(content.count(b"\n") - 1 for content in contents) == 6000


@pytest.mark.parametrize("section_bytes", [257, 1 << 20])
def test_csv_records_and_rejects_are_independent_of_split_size(
    spark, tmp_path, section_bytes
):
    pairs = [
        *generate_random_pairs(200),
        ("long\n" * 600, "field"),
        *generate_random_pairs(20),
    ]
    files = {
        "large.csv": make_csv_file(pairs),
        "late header.csv": "\r\n" * 400 + "document,summary\na,b",
        "cut.csv": make_csv_file(pairs[:50])
        + "a,b,c\n"
        + "a,b\n" * 200
        + '"never closed\n',
        "stray.csv": make_csv_file(pairs[:50]) + 'a"b,c\n' + make_csv_file(pairs),
        "wide.csv": make_csv_file(pairs) + "a,b,c\n" * 200,
    }
    write_files(tmp_path, files)
    validated_df = check_pair_files(
        read_pair_files(spark, f"{tmp_path}/*.csv", section_bytes)
    )
    assert (validated_df.count() > 15) == (section_bytes == 257)
    records = [
        (f"{tmp_path}/large.csv", record_number, *pair)
        for record_number, pair in enumerate(pairs, 1)
    ]
    assert collect_sorted_tuples(parse_pair_records(validated_df)) == [
        *records,
        (f"{tmp_path}/late header.csv", 1, "a", "b"),
    ]
    reasons = [
        (Path(path).stem, reason)
        for path, reason in collect_sorted_tuples(
            select_rejects(validated_df), "path", "reason"
        )
    ]
    assert reasons == [
        ("cut", "bad_quoting"),
        ("stray", "bad_quoting"),
        ("wide", "field_count"),
    ]


def test_oversized_record_error_includes_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_ranges, "_LONGEST_RANGE", 1000)
    write_files(tmp_path, {"huge.csv": make_csv_file([("a", "b" * 3000)])})
    with pytest.raises(Exception, match=r"too long to hold.*huge\.csv"):
        read_pair_files(spark, f"{tmp_path}/*.csv", section_bytes=257)


def test_publish_archives_previous_version_and_rejects_unmanaged_folder(
    spark, tmp_path
):
    for row_count in (5, 2):
        with PublishedFolder(spark, f"{tmp_path}/ours").writing() as folder:
            spark.range(row_count).write.parquet(folder)
    assert spark.read.parquet(f"{tmp_path}/ours").count() == 2
    assert spark.read.parquet(f"{tmp_path}/ours.versions/*").count() == 5
    write_files(tmp_path, {"theirs/notes.txt": "keep"})
    with pytest.raises(FileExistsError, match="theirs"), PublishedFolder(
        spark, f"{tmp_path}/theirs"
    ).writing():
        pass


def test_field_with_many_quotes_does_not_overflow_stack(spark):
    document = 'a"\n' * 200_000
    files_df = spark.createDataFrame(
        [("a.csv", make_csv_file([(document, "b")]))], "path string, content string"
    )
    assert collect_sorted_tuples(parse_pair_records(check_pair_files(files_df))) == [
        ("a.csv", 1, document, "b")
    ]


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(RuntimeError), table.writing() as folder:
        spark.range(5).write.parquet(folder)
        raise RuntimeError("stopped before the manifest")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert table.superseded() == [folder]


def test_versioned_output_finds_latest_version_and_rejects_conflicting_commit(
    spark, tmp_path
):
    output = Output(spark, str(tmp_path))
    for version in range(10):
        assert output.version() == version
        with output.writing(number=version):
            pass
    with pytest.raises(FileExistsError), output.writing(
        number="slower"
    ), output.writing(number="faster"):
        pass
    assert output.current().notes == {"number": "faster"}


def test_compaction_preserves_upserts(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        lambda df: latest(df, per=["key"], by=["version"]),
        max_parts=2,
    )
    for rows in ([(1, 1), (2, 5)], [(1, 2)], [(2, 4)], [(3, 1), (1, 2)]):
        table.upsert(spark.createDataFrame(rows, "key int, version int"))
    assert collect_sorted_tuples(table.read()) == [(1, 2), (2, 5), (3, 1)]
    assert len(table.current().parts) == 2


def test_small_upserts_do_not_rewrite_base_and_key_lookups_prune_buckets(
    spark, tmp_path
):
    merge = partial(latest, per=["id"], by=["version"])
    table = UpsertTable(spark, str(tmp_path), merge, max_parts=3, seek_by=["id"])
    table.upsert(spark.range(50_000).withColumn("version", lit(0)))
    (base_part,) = table.current().parts
    for version in range(1, 8):
        table.upsert(
            spark.range(version, version + 2, numPartitions=1).withColumn(
                "version", lit(version)
            )
        )
    assert table.current().parts[0] == base_part and len(table.current().parts) <= 3
    matched_df = table.read(keys=spark.range(0, 12, 4))
    assert collect_sorted_tuples(matched_df) == [(0, 0), (4, 4), (8, 7)]
    assert "PushedFilters: [In(_bucket" in get_executed_plan(matched_df)


def test_read_parquet_repartitions_only_with_too_few_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for num_files in (1, parallelism):
        spark.range(1000, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
        is_repartitioned = "Exchange" in get_executed_plan(
            read_parquet(spark, f"{tmp_path}/{num_files}", "id bigint", spread=True)
        )
        assert is_repartitioned == (num_files < parallelism // 2)
