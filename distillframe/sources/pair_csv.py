"""Read and write the document-summary CSV files passed from the teacher to the trainer.

Files are UTF-8 with a byte-order mark, have the header `document,summary` and follow RFC 4180.
Spark's CSV reader silently repairs malformed quoting and cannot number records, so files are validated
and parsed with regular expressions instead. An error anywhere in a file rejects the entire file.
"""

import glob

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    concat,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    struct,
    substr,
    when,
)

from distillframe.operators.lookup import anti_join
from distillframe.operators.staging import compute_once, materialize
from distillframe.sources.csv_ranges import record_ranges
from distillframe.sources.files import (
    list_files,
    read_listed_files,
    read_ranges,
    utf8_text,
)
from distillframe.sources.quarantine import quarantine, read_quarantine, select_rejects
from distillframe.sources.store import PublishedFolder

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Each read task loads a whole file into memory, so files are limited to a few MB.
RECORDS_PER_FILE = 2_000

# All quantifiers are possessive, so matching takes linear time and constant stack space at any input size.
_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_LINE_BREAKS = r"(?:\r?\n)++"
_START = rf"\A{BYTE_ORDER_MARK}?+(?:{_LINE_BREAKS})?+"
_END = rf"(?:{_LINE_BREAKS})?+\z"
_HEADER = rf'{_START}(?:document|"document"),(?:summary|"summary")(?=\r?\n|\z)'
_TWO_FIELD_RECORDS = rf"{_HEADER}(?:{_LINE_BREAKS}{_FIELD},{_FIELD})*+{_END}"
_ANY_RECORDS = rf"{_HEADER}(?:(?:,|{_LINE_BREAKS}){_FIELD})*+\z"
_NEXT_FIELD = rf"\G(?:{_START}|,|{_LINE_BREAKS}(?!\z))({_FIELD})"

# In ascending precedence: a file's status is the highest-precedence error among its sections.
_ERROR_STATUSES = ["field_count", "bad_quoting", "bad_header", "empty_file", "not_utf8"]


def write_pairs(pairs_df: DataFrame, path: str) -> None:
    """Write the `document` and `summary` columns as CSV files, replacing the folder at `path`."""
    # No Spark encoding writes a byte-order mark, so prepend it to the first column name.
    records_df = pairs_df.select(
        col("document").alias(f"{BYTE_ORDER_MARK}document"), "summary"
    )
    with PublishedFolder(pairs_df.sparkSession, path).writing() as staging_dir:
        records_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
            staging_dir,
            header=True,
            escape='"',
            emptyValue="",
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_pair_files(
    spark: SparkSession, path: str, section_bytes: int = 64 << 20
) -> DataFrame:
    """Return `path` and `content` for the files in a `write_pairs` output folder or matching a glob pattern.

    To limit task memory, a file larger than `section_bytes` is split into several rows with the same path.
    Each section has its own header and a `records_before` count. If such a file is invalid, only the section
    that determines its error status is returned. Records and statuses do not depend on `section_bytes`.
    """
    listing = list_files(
        spark,
        f"{glob.escape(path)}/*.csv" if PublishedFolder(spark, path).exists() else path,
    )
    if listing.largest_size <= section_bytes:
        return read_listed_files(listing)

    range_columns = listing.files.columns
    validated_df = check_pair_files(
        _read_sections(record_ranges(listing, section_bytes), listing.tasks)
    )
    record_count = (
        (regexp_count("content", lit(_NEXT_FIELD)) / 2 - 1)
        .cast("bigint")
        .alias("records")
    )
    error_rank = array_position(lit(_ERROR_STATUSES), col("status")).alias("fault")
    file_window = Window.partitionBy("uri")
    section_stats_df = materialize(
        validated_df.select(*range_columns, record_count, error_rank)
    ).select(
        *range_columns,
        (F.sum("records").over(file_window.orderBy("offset")) - col("records")).alias(
            "records_before"
        ),
        F.max(struct("fault", (-col("offset")).alias("earliest")))
        .over(file_window)
        .alias("worst"),
    )
    selected_ranges_df = section_stats_df.where(
        "worst.fault = 0 or worst.earliest = -offset"
    ).drop("worst")
    small_files_df = listing.files.where(col("size") <= section_bytes).withColumn(
        "records_before", lit(0)
    )
    return _read_sections(
        small_files_df.unionByName(selected_ranges_df), listing.tasks
    ).select("path", "content", "records_before")


def _read_sections(ranges_df: DataFrame, num_tasks: int) -> DataFrame:
    header = when(col("offset") == 0, "").otherwise("document,summary\n")
    return (
        read_ranges(ranges_df, num_tasks)
        .withColumn("content", concat(header, utf8_text(col("bytes"))))
        .drop("bytes")
    )


def check_pair_files(files_df: DataFrame) -> DataFrame:
    """Add a `status` column: `ok`, `not_utf8`, `empty_file`, `bad_header`, `field_count` or `bad_quoting`."""
    content = col("content")
    status = (
        when(content.rlike(_TWO_FIELD_RECORDS), "ok")
        .when(content.isNull(), "not_utf8")
        .when(content.rlike(_START + r"\z"), "empty_file")
        .when(~content.rlike(_HEADER), "bad_header")
        .when(content.rlike(_ANY_RECORDS), "field_count")
        .otherwise("bad_quoting")
    )
    return compute_once(files_df, status=status)


def extract_valid_records(
    files_df: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Validate each file once, quarantine invalid files, and parse the rest as in `parse_pair_records`."""
    quarantine(select_rejects(check_pair_files(files_df)), quarantine_path, strict)
    return _parse_records(
        anti_join(
            files_df,
            read_quarantine(files_df.sparkSession, quarantine_path).select("path"),
        )
    )


def parse_pair_records(validated_df: DataFrame) -> DataFrame:
    """Return `path`, `record_no`, `document` and `summary` for each record in files with status `ok`.

    Records are numbered from 1, excluding the header. Empty fields become null; other text is preserved.
    """
    return _parse_records(validated_df.where(col("status") == "ok"))


def _parse_records(files_df: DataFrame) -> DataFrame:
    record_offset = (
        col("records_before") if "records_before" in files_df.columns else lit(0)
    ).alias("before")
    fields_df = files_df.select(
        "path",
        record_offset,
        regexp_extract_all("content", lit(_NEXT_FIELD), 1).alias("fields"),
    )
    documents = F.filter("fields", lambda _, index: index % 2 == 0).alias("document")
    summaries = F.filter("fields", lambda _, index: index % 2 == 1).alias("summary")
    records_df = fields_df.select(
        "path",
        "before",
        posexplode(arrays_zip(documents, summaries)).alias("row", "record"),
    )
    return records_df.where(col("row") > 0).select(
        "path",
        (col("before") + col("row")).cast("bigint").alias("record_no"),
        _unquote(col("record.document")).alias("document"),
        _unquote(col("record.summary")).alias("summary"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
