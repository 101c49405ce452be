"""DuckDB reference queries for `calls`."""

from distillframe.queries.common_sql import (
    FITS_LIMITS,
    LOGGED_ANSWER,
    PROMPT,
    distinct_words,
    n_tokens,
    with_format_flags,
)

_IS_LATEST = "row_number() OVER (PARTITION BY doc_id, model ORDER BY called_at DESC, call_id DESC) = 1"
_TEACHER_CALLS = "(SELECT DISTINCT * FROM model_calls WHERE model = 'teacher')"
_LATEST_TEACHER_CALLS = f"(SELECT * FROM {_TEACHER_CALLS} QUALIFY {_IS_LATEST})"
_SUCCESSFUL_TEACHER_CALLS = f"""(
    SELECT * FROM {_TEACHER_CALLS} WHERE error IS NULL AND generated_text <> '' QUALIFY {_IS_LATEST}
)"""
_ANSWERED_CALLS = "(SELECT DISTINCT * FROM model_calls WHERE error IS NULL AND generated_text IS NOT NULL)"

COMPLETIONS = f"SELECT DISTINCT call_id, {LOGGED_ANSWER} AS completion FROM model_calls"

LOGGED_PAIRS = f"""
SELECT doc_id, call_id, document, generated_text AS summary
FROM report_texts JOIN {_SUCCESSFUL_TEACHER_CALLS} USING (doc_id)
WHERE document IS NOT NULL
"""

PENDING_DOCUMENTS = f"""
SELECT doc_id, coalesce(attempts, 0) AS attempts, error AS last_error
FROM report_texts
ANTI JOIN {_SUCCESSFUL_TEACHER_CALLS} USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS attempts FROM {_TEACHER_CALLS} GROUP BY doc_id) USING (doc_id)
LEFT JOIN {_LATEST_TEACHER_CALLS} USING (doc_id)
WHERE {FITS_LIMITS}
"""

OUTCOMES_BY_COMMITTEE = f"""
SELECT committee,
    CASE WHEN document IS NULL THEN 'no_text'
         WHEN {n_tokens("document")} + 1 > 2000 THEN 'too_long'
         WHEN {n_tokens(PROMPT)} >= 2000 THEN 'no_room'
         WHEN call_id IS NULL THEN 'not_called'
         WHEN error IS NOT NULL THEN 'error'
         WHEN {LOGGED_ANSWER} <> '' THEN 'ok'
         ELSE 'empty' END AS status,
    count(*) AS documents,
    coalesce(sum({n_tokens("document")} + 1), 0)::BIGINT AS tokens
FROM report_texts LEFT JOIN {_LATEST_TEACHER_CALLS} USING (doc_id)
GROUP BY ALL
"""

DAILY_FORMAT_RATES = f"""
SELECT model, make_timestamp(epoch_us(called_at))::DATE AS call_day,
    count(*) AS answers, count(*) FILTER (passes) AS passed, passed / answers AS pass_rate
FROM {with_format_flags(_ANSWERED_CALLS, "substr(generated_text, length(prompt) + 1)")}
GROUP BY model, call_day
"""

LATEST_ANSWERS = f"""
SELECT doc_id, model, call_id, called_at, {LOGGED_ANSWER} AS answer
FROM model_calls WHERE error IS NULL AND answer <> '' QUALIFY {_IS_LATEST}
"""

ANSWER_OVERLAPS = f"""
WITH answers AS (SELECT *, {distinct_words("answer")} AS words FROM ({LATEST_ANSWERS}))
SELECT doc_id, teacher.answer AS teacher_answer, student.answer AS student_answer,
    2 * len(list_intersect(teacher.words, student.words))
        / greatest(len(teacher.words) + len(student.words), 1) AS overlap
FROM answers teacher JOIN answers student USING (doc_id)
WHERE teacher.model = 'teacher' AND student.model = 'student'
"""
