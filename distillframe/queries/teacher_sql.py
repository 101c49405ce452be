"""DuckDB SQL equivalents of the queries in `teacher`."""

from distillframe.queries.common_sql import (
    CORPUS,
    FITS_LIMITS,
    IN_CORPUS,
    LEAD_ANSWER,
    PROMPT,
    parsed_json,
    trimmed,
)

CORPUS_PAIRS = f"SELECT path, document, {PROMPT} || {LEAD_ANSWER} AS summary FROM {CORPUS} WHERE {FITS_LIMITS}"

GENERATED_TEXTS = f"""
SELECT doc_id, committee, {PROMPT} || {LEAD_ANSWER} AS generated_text FROM report_texts WHERE document IS NOT NULL
"""

ANSWERS_AND_ERRORS = f"""
SELECT doc_id, answer = '' AS failed, answer,
    CASE WHEN answer = '' THEN 'ValueError: the document has no sentence to summarize' END AS error
FROM (SELECT doc_id, {LEAD_ANSWER} AS answer FROM report_texts WHERE document IS NOT NULL)
"""

REPORT_SUMMARIES = f"""
SELECT doc_id, {trimmed(LEAD_ANSWER)} AS summary FROM report_texts WHERE {FITS_LIMITS} AND summary <> ''
"""

_CURRENT_FILES = """(
    SELECT * FROM (SELECT * FROM corpus_updates UNION ALL BY NAME SELECT * FROM corpus_files)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, update_id DESC NULLS LAST) = 1
)"""

CURRENT_SUMMARIES = f"""
SELECT path, modified_at, {trimmed(LEAD_ANSWER)} AS summary
FROM {parsed_json(_CURRENT_FILES, "paragraph")}
WHERE {IN_CORPUS} AND {FITS_LIMITS} AND summary <> ''
"""
