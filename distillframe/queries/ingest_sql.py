"""DuckDB reference queries for `ingest`."""

from distillframe.queries.common_sql import (
    CSV_FIELD,
    CSV_HEADER,
    CSV_RECORDS,
    IN_CORPUS,
    IS_PAIR_FILE,
    PARSED_REQUESTS,
    parsed_json,
)

CORPUS_FILE_STATUSES = f"""
SELECT path, if({IN_CORPUS}, status, 'ignored') AS status FROM {parsed_json("corpus_files", "paragraph")}
"""

REQUEST_STATUSES = f"SELECT request_id, status, document FROM {PARSED_REQUESTS}"

PAIRS_READ_BACK = "SELECT nullif(document, '') AS document, nullif(summary, '') AS summary FROM summary_pairs"

PAIR_FILE_STATUSES = rf"""
SELECT path,
    CASE WHEN {IS_PAIR_FILE} THEN 'ok'
         WHEN regexp_full_match(content, '\x{{FEFF}}?(\r?\n)*') THEN 'empty_file'
         WHEN NOT regexp_matches(content, '^{CSV_HEADER}(\r?\n|$)') THEN 'bad_header'
         WHEN regexp_full_match(content, '{CSV_HEADER}((,|\r?\n){CSV_FIELD})*') THEN 'field_count'
         ELSE 'bad_quoting' END AS status
FROM pair_csv_files
"""

PAIR_FILE_RECORDS = f"SELECT path, record_no, document, summary FROM {CSV_RECORDS}"
