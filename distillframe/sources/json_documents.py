"""Strict parsing of JSON files that contain one document each."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from distillframe.operators.staging import compute_once
from distillframe.sources.files import matches_pattern, matching_files, read_folder

CORPUS_FIELD = "paragraph"
REQUEST_FIELD = "document"

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+")'
# The parser rejects keys longer than 50,000 UTF-16 code units, and the limit is not configurable.
# _UP_TO_LONG_KEY matches everything up to and including the next well-formed key that could exceed it.
_LONG_KEY_CHARACTERS = 25_000
_LONG_KEY = rf'"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{{_LONG_KEY_CHARACTERS},}}+"(?=\s*+:)'
_UP_TO_LONG_KEY = rf'\G((?:[^"]++|(?!{_LONG_KEY}){_STRING_LITERAL})*+){_LONG_KEY}'
_NULL_MEMBER = r'"\s*+:\s*+null'
# Matches the output of from_json when it coerces an object, array, number or boolean to a string.
_AMBIGUOUS_VALUE = r'\A(?:[{\[]|(?:-?\d[\d.eE+-]*+|true|false|"-?Infinity")\z)'


def parse_documents(files_df: DataFrame, field: str) -> DataFrame:
    """Parse the JSON text in `content` and add `status` and `document` columns.

    `status` is the first match among `malformed` (not exactly one strict JSON value),
    `missing_key` (not an object with a top-level `field`), `not_string` and `ok`. For duplicate
    keys, the last value is used. `document` is null unless the status is `ok`.
    """
    content = _blank_long_keys(col("content"))
    parsed_objects = col("_objects")
    # from_json ignores trailing content after the first value. To detect it, wrap the content in
    # an array and append a hash-based sentinel element that the content cannot forge.
    sentinel = xxhash64("content").cast("string")
    sentinel_json = concat(
        lit(f'{{{json.dumps(field, ensure_ascii=False)}:"'), sentinel, lit('"}')
    )
    wrapped_json = concat(
        lit('{"values":['), content, lit(","), sentinel_json, lit("]}")
    )

    def parse_as(element_type: DataType) -> Column:
        # The parser recovers from some errors and reports them only in the corrupt-record column.
        schema = (
            StructType()
            .add("values", ArrayType(element_type))
            .add("corrupt", StringType())
        )
        return from_json(
            wrapped_json,
            schema,
            {**_STRICT_PARSER_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
        )

    def is_single_value(parsed: Column, expected_sentinel: Column) -> Column:
        return parsed["corrupt"].isNull() & (
            F.slice(parsed["values"], 2, 2) == array(expected_sentinel)
        )

    is_object = is_single_value(parsed_objects, struct(sentinel.alias(field)))
    value = get(parsed_objects["values"], 0)[field]
    status = (
        when(is_object & ~value.rlike(_AMBIGUOUS_VALUE), "ok")
        .when(is_object, _classify_field_value(content, field))
        .when(is_single_value(parse_as(StringType()), sentinel_json), "missing_key")
        .otherwise("malformed")
    )
    validated_df = compute_once(
        files_df.withColumn("_objects", parse_as(_single_field_schema(field))),
        status=status,
        document=value,
    )
    return validated_df.drop("_objects").withColumn(
        "document", when(col("status") == "ok", col("document"))
    )


def _blank_long_keys(content: Column) -> Column:
    """Replace oversized JSON keys with empty strings. Such keys never hold the document."""
    is_long = octet_length(content) > 2 * _LONG_KEY_CHARACTERS
    return when(is_long, regexp_replace(content, _UP_TO_LONG_KEY, '$1""')).otherwise(
        content
    )


def _single_field_schema(field: str) -> StructType:
    return StructType().add(field, StringType())


def _classify_field_value(content: Column, field: str) -> Column:
    """Return the field's status, distinguishing `"5"` from `5` and null from a missing key.

    from_json conflates these cases, so the few ambiguous files are reparsed with every string
    prefixed with `s` and every null member replaced with a number.
    """
    tagged_json = regexp_replace(
        regexp_replace(content, _STRING_LITERAL, '"s$1'), _NULL_MEMBER, '":0'
    )
    value = from_json(
        tagged_json, _single_field_schema(f"s{field}"), _STRICT_PARSER_OPTIONS
    )[f"s{field}"]
    return (
        when(value.isNull(), "missing_key")
        .when(value.startswith("s"), "ok")
        .otherwise("not_string")
    )


def scan_corpus(
    spark: SparkSession,
    pattern: str,
    root: str | None = None,
    field: str = CORPUS_FIELD,
) -> DataFrame:
    """Return `path` and `document` for valid files matching `pattern`, relative to `root` if given.

    Raises `FileNotFoundError` if no file matches.
    """
    parsed_df = parse_documents(read_folder(spark, pattern, root), field)
    return parsed_df.where(col("status") == "ok").select("path", "document")


def validate_corpus(
    files_df: DataFrame, pattern: str, field: str = CORPUS_FIELD
) -> DataFrame:
    """Apply `parse_documents` to a file table, marking paths that do not match `pattern` as `ignored`.

    Raises `FileNotFoundError` if no path matches.
    """
    matching_files(files_df, pattern)
    is_match = matches_pattern(col("path"), pattern)
    parsed_df = parse_documents(
        files_df.withColumn("content", when(is_match, col("content"))), field
    )
    return parsed_df.withColumn(
        "status", when(is_match, col("status")).otherwise("ignored")
    )
