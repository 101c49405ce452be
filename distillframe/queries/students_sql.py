"""DuckDB SQL equivalents of the queries in `students`."""

from distillframe.queries.common_sql import (
    CORPUS,
    CSV_RECORDS,
    FITS_LIMITS,
    TRUNCATED_TOKENS,
    LEAD_ANSWER,
    PAIR_TEXTS,
    PROMPT,
    REQUESTS,
    SPLIT_PAIR_TEXTS,
    VALID_EXAMPLES,
    bigrams,
    n_tokens,
    tokens,
    training_texts,
    trimmed,
    with_split,
)

_BIGRAM_MODEL_CTES = f"""
pairs AS MATERIALIZED {bigrams(SPLIT_PAIR_TEXTS, TRUNCATED_TOKENS, "pair_id, split")},
counts AS (SELECT context, token, count(*) AS n_seen FROM pairs WHERE split = 'train' GROUP BY ALL),
totals AS (SELECT context, sum(n_seen) AS total FROM counts GROUP BY context),
known AS (SELECT context FROM counts UNION SELECT token FROM counts)
"""

_PROBABILITY = "(coalesce(n_seen, 0) + 1) / (coalesce(total, 0) + (SELECT count(*) + 1 FROM known))"

PAIR_PROBABILITIES = f"""
WITH {_BIGRAM_MODEL_CTES}
SELECT context, token, n_seen, {_PROBABILITY} AS probability FROM counts JOIN totals USING (context)
"""

LOSSES_BY_PAIR = f"""
WITH {_BIGRAM_MODEL_CTES}
SELECT pair_id, count(*) AS n_scored, avg(-ln({_PROBABILITY})) AS loss
FROM pairs LEFT JOIN counts USING (context, token) LEFT JOIN totals USING (context)
WHERE split = 'test'
GROUP BY pair_id
"""

LOSSES_BY_STEP = f"""
WITH
texts AS MATERIALIZED {with_split(training_texts(CSV_RECORDS), "text")},
scheduled AS (
    SELECT text, epoch * ((count(*) OVER (PARTITION BY epoch) + 3) // 4)
        + (row_number() OVER (PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || text)) + 3) // 4 AS learned_at
    FROM (SELECT text, unnest([0, 1]) AS epoch FROM texts WHERE split = 'train')
),
evaluated AS (
    SELECT list(DISTINCT learned_at) FROM scheduled
    WHERE learned_at % 500 = 0 OR learned_at = (SELECT max(learned_at) FROM scheduled)
),
learned AS MATERIALIZED {bigrams("scheduled", TRUNCATED_TOKENS, "learned_at")},
counts AS (
    SELECT step, context, token, count(*) AS n_seen
    FROM (SELECT *, unnest((FROM evaluated)) AS step FROM learned)
    WHERE learned_at <= step
    GROUP BY ALL
),
totals AS (SELECT step, context, sum(n_seen) AS total FROM counts GROUP BY ALL),
known AS (SELECT context FROM learned UNION SELECT token FROM learned)
SELECT step, avg(-ln({_PROBABILITY})) AS eval_loss
FROM (SELECT *, unnest((FROM evaluated)) AS step FROM {bigrams("texts WHERE split = 'test'", TRUNCATED_TOKENS)})
LEFT JOIN counts USING (step, context, token)
LEFT JOIN totals USING (step, context)
GROUP BY step
"""

_ALL_TEXTS = f"(SELECT text FROM {PAIR_TEXTS} UNION ALL SELECT text FROM {training_texts(CSV_RECORDS)})"

MERGED_COUNTS = f"SELECT context, token, count(*) AS n_seen FROM {bigrams(_ALL_TEXTS, TRUNCATED_TOKENS)} GROUP BY ALL"

TWO_EPOCH_COUNTS = f"""
SELECT context AS previous_id, token AS token_id, 2 * count(*) AS n_seen
FROM {bigrams(VALID_EXAMPLES, "ids")}
GROUP BY ALL
"""

GREEDY_ANSWERS = f"""
WITH RECURSIVE
successors AS MATERIALIZED (
    SELECT context, token FROM {bigrams("summary_pairs", tokens("summary || '<end_of_turn>'"))}
    GROUP BY context, token
    QUALIFY row_number() OVER (PARTITION BY context ORDER BY count(*) DESC, token) = 1
),
walk AS (
    SELECT request_id, {tokens("document")}[1] AS context, {n_tokens(PROMPT)} AS length, false AS is_added
    FROM {REQUESTS} WHERE context IS NOT NULL
    UNION ALL
    SELECT request_id, token, length + 1, true
    FROM walk JOIN successors USING (context)
    WHERE length < 2000 AND token <> '<end_of_turn>'
)
SELECT request_id, coalesce(string_agg(context, ' ' ORDER BY length) FILTER (is_added), '') AS output,
    CASE WHEN max(length) >= 2000 THEN 'length' WHEN bool_or(token IS NULL) THEN 'dead_end'
         ELSE 'end' END AS stop_reason
FROM walk LEFT JOIN successors USING (context)
GROUP BY request_id
"""

ANSWERED_REQUESTS = f"""
SELECT request_id, document AS input, CASE WHEN {n_tokens(PROMPT)} < 2000 THEN {trimmed(LEAD_ANSWER)} END AS output
FROM {REQUESTS}
"""

JOB_METRICS = f"""
SELECT documents, pairs, usable - (usable + 4) // 5 AS train_rows, (usable + 4) // 5 AS test_rows,
    2 * ((train_rows + 3) // 4) AS train_steps, requests, answered
FROM (
    SELECT count(*) AS documents, count(*) FILTER (fits) AS pairs, count(*) FILTER (fits AND document <> '') AS usable
    FROM (SELECT document, {FITS_LIMITS} AS fits FROM {CORPUS})
)
POSITIONAL JOIN (SELECT count(*) AS requests, count(*) FILTER ({n_tokens(PROMPT)} < 2000) AS answered FROM {REQUESTS})
"""
