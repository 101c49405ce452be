"""DuckDB reference queries for `prompting`."""

from distillframe.queries.common_sql import (
    PROMPT,
    REQUEST,
    encoded,
    n_tokens,
    trimmed,
    user_turn,
)

_REPORTS = "(SELECT * FROM report_texts WHERE document IS NOT NULL)"

_VALID_TEMPLATES = r"""(
    SELECT template_name, regexp_extract_all(template, '\{\{|\}\}|\{document\}|[^{}]+|[{}]') AS pieces
    FROM prompt_templates
    WHERE NOT list_has_any(pieces, ['{', '}'])
)"""

_RENDERED_TEMPLATE = """coalesce(array_to_string(
    [CASE piece WHEN '{{' THEN '{' WHEN '}}' THEN '}' WHEN '{document}' THEN document ELSE piece END
        FOR piece IN pieces],
    ''
), '')"""

TOKEN_COUNTS = f"SELECT doc_id, {n_tokens('text')} + 1 AS n_tokens FROM documents"

REPORTS_WITHIN_LIMIT = f"""
SELECT doc_id, document, {n_tokens("document")} + 1 AS n_tokens FROM report_texts WHERE n_tokens <= 2000
"""

REPORTS_OVER_LIMIT = f"""
SELECT doc_id, committee, {n_tokens("document")} + 1 AS n_tokens FROM report_texts WHERE n_tokens > 2000
"""

SUBWORD_COUNTS = f"""
SELECT doc_id, len(ids) + 1 AS n_tokens, len([1 FOR id IN ids IF id = 3]) AS n_unknown, len(ids) + 1 > 2000 AS too_long
FROM {encoded(_REPORTS, "doc_id", "document")}
"""

RENDERED_TEMPLATES = f"""
SELECT template_name, doc_id, {_RENDERED_TEMPLATE} AS prompt
FROM (SELECT *, unnest((SELECT list(valid) FROM {_VALID_TEMPLATES} valid), max_depth := 2) FROM {_REPORTS})
"""

MESSAGE_LISTS = f"""
SELECT pair_id,
    [{{'role': 'user', 'content': {REQUEST}}}]
        || if(summary <> '', [{{'role': 'model', 'content': summary}}], []) AS messages
FROM summary_pairs WHERE document IS NOT NULL
"""

RENDERED_CONVERSATIONS = f"""
SELECT conv_id,
    CASE WHEN count(DISTINCT turn) < count(*) OR bool_or(role IS NULL OR text IS NULL) THEN 'incomplete'
         WHEN bool_or(place = 1 AND role = 'system') THEN 'system_role'
         WHEN bool_or((role = 'user') <> (place % 2 = 1)) THEN 'not_alternating'
         ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN '<bos>' || string_agg(
        '<start_of_turn>' || if(role = 'assistant', 'model', role) || chr(10) || {trimmed("text")}
            || '<end_of_turn>' || chr(10),
        '' ORDER BY turn
    ) END AS chat_text
FROM (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn) AS place
    FROM (SELECT DISTINCT * FROM conversations)
)
GROUP BY conv_id
"""

GENERATION_BUDGETS = f"""
SELECT doc_id, {n_tokens(PROMPT)} AS prompt_tokens, greatest(2000 - prompt_tokens, 0) AS max_new_tokens FROM {_REPORTS}
"""

OUTCOMES_BY_LIMIT = f"""
SELECT token_limit,
    count(*) FILTER (own > token_limit) AS too_long,
    count(*) FILTER (own <= token_limit AND cost >= token_limit) AS no_room,
    count(*) FILTER (own <= token_limit AND cost < token_limit) AS kept,
    coalesce(sum(cost) FILTER (own <= token_limit AND cost < token_limit), 0)::BIGINT AS prompt_tokens
FROM (
    SELECT {n_tokens("document")} + 1 AS own, {n_tokens(PROMPT)} AS cost,
        unnest([512, 1024, 2000, 4096, 8192]) AS token_limit
    FROM (SELECT text AS document FROM documents UNION ALL SELECT NULL)
)
GROUP BY token_limit
"""

TEMPLATE_BUDGETS = f"""
SELECT template_name,
    count(*) FILTER (cost >= 2000) AS no_room,
    count(*) FILTER (cost < 2000) AS answerable,
    coalesce(sum(cost) FILTER (cost < 2000), 0)::BIGINT AS prompt_tokens
FROM {_VALID_TEMPLATES}
LEFT JOIN (
    SELECT template_name, {n_tokens(user_turn("prompt"))} AS cost
    FROM ({RENDERED_TEMPLATES}) SEMI JOIN ({REPORTS_WITHIN_LIMIT}) USING (doc_id)
) USING (template_name)
GROUP BY template_name
"""
