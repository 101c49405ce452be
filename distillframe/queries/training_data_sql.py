"""DuckDB SQL equivalents of the queries in `training_data`."""

from distillframe.queries.common_sql import (
    SUMMARY_PREFIX,
    PAIR_TEXTS,
    SPLIT_PAIR_TEXTS,
    VALID_EXAMPLES,
    encoded,
    n_tokens,
    tokens,
    trimmed,
    with_format_flags,
    with_split,
)

TRAINING_TEXTS = f"SELECT pair_id, document, summary, text FROM {PAIR_TEXTS}"

FOURTH_TEXT = (
    f"SELECT pair_id, text FROM {PAIR_TEXTS} ORDER BY pair_id LIMIT 1 OFFSET 3"
)

REPAIRED_PAIRS = rf"""
SELECT pair_id, document, {trimmed("rest")} AS summary, rest <> original AS had_echo
FROM (
    SELECT pair_id, document, summary AS original,
        regexp_replace(summary, '(?s)^<bos><start_of_turn>user\n.*?<end_of_turn>\n', '') AS rest
    FROM summary_pairs
)
WHERE summary <> ''
"""

FORMAT_FLAGS = f"""
SELECT pair_id, n_lines, three_lines, short_lines, no_markdown, passes
FROM {with_format_flags("summary_pairs", "summary")}
"""

TRUNCATION_BY_COMMITTEE = f"""
SELECT committee, count(*) AS pairs,
    count(*) FILTER (total > 2048) AS truncated,
    sum(greatest(total - 2048, 0))::BIGINT AS tokens_lost,
    count(*) FILTER (before_summary >= 2048) AS summaries_lost
FROM (SELECT committee, {n_tokens("text")} AS total, {n_tokens(SUMMARY_PREFIX)} AS before_summary FROM {PAIR_TEXTS})
GROUP BY committee
"""

SPLIT_PAIRS = f"SELECT pair_id, document, summary, split FROM {with_split('summary_pairs', 'pair_id')}"

VOCABULARY = f"""
SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) + 3 AS token_id, count(*) AS occurrences
FROM (SELECT unnest({tokens("text")}) AS token FROM {SPLIT_PAIR_TEXTS} WHERE split = 'train')
GROUP BY token
QUALIFY token_id < 8004
"""

DERIVED_IDS = f"""
SELECT pair_id, list(coalesce(token_id, 3) ORDER BY place)[:2048] AS input_ids,
    count(*) AS n_ids, count(*) > 2048 AS truncated
FROM (
    SELECT pair_id, unnest(items) AS token, generate_subscripts(items, 1) AS place
    FROM (SELECT pair_id, {tokens("text")} AS items FROM {PAIR_TEXTS})
)
LEFT JOIN ({VOCABULARY}) USING (token)
GROUP BY pair_id
"""

TRUNCATED_IDS = f"""
SELECT pair_id, ids[:2048] AS input_ids, len(ids) AS n_ids, len(ids) > 2048 AS truncated
FROM {encoded(PAIR_TEXTS, "pair_id", "text")}
"""

DECODED_TEXTS = """
SELECT example_id,
    CASE WHEN input_ids IS NOT NULL THEN coalesce(text, '') END AS text,
    CASE WHEN input_ids IS NOT NULL THEN coalesce(n_unknown, 0) END AS n_unknown
FROM encoded_examples
LEFT JOIN (
    SELECT example_id, string_agg(piece, '' ORDER BY place) AS text, count(*) - count(piece) AS n_unknown
    FROM (SELECT example_id, unnest(input_ids) AS id, generate_subscripts(input_ids, 1) AS place FROM encoded_examples)
    LEFT JOIN tokenizer_vocab ON token_id = id
    WHERE id IS NULL OR id NOT BETWEEN 0 AND 5
    GROUP BY example_id
) USING (example_id)
"""

BATCH_PLAN = f"""
SELECT epoch, example_id, place // 4 AS batch_id, (place % 4)::INTEGER AS slot,
    epoch * ((examples + 3) // 4) + place // 4 + 1 AS step
FROM (
    SELECT *, count(*) OVER (PARTITION BY epoch) AS examples,
        row_number() OVER (PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || example_id)) - 1 AS place
    FROM (SELECT example_id, unnest([0, 1]) AS epoch FROM {VALID_EXAMPLES})
)
"""

PADDED_BATCHES = f"""
SELECT example_id, batch_id, list_resize(ids, width, 1) AS input_ids,
    list_resize([1 FOR id IN ids], width, 0) AS attention_mask,
    [if(id = 1, -100, id) FOR id IN list_resize(ids, width, 1)] AS labels
FROM (
    SELECT *, max(len(ids)) OVER (PARTITION BY batch_id) AS width
    FROM (SELECT *, (row_number() OVER (ORDER BY example_id) - 1) // 4 AS batch_id FROM {VALID_EXAMPLES})
)
"""

PADDING_BY_BATCH_SIZE = f"""
SELECT batch_size, count(batch_id) AS batches,
    coalesce(sum(own), 0)::BIGINT AS real_ids, coalesce(sum(padded - own), 0)::BIGINT AS pad_ids
FROM (SELECT unnest([1, 4, 16, 64]) AS batch_size)
LEFT JOIN (
    SELECT batch_size, place // batch_size AS batch_id, sum(length) AS own, max(length) * count(*) AS padded
    FROM (
        SELECT len(ids) AS length, row_number() OVER (ORDER BY example_id) - 1 AS place,
            unnest([1, 4, 16, 64]) AS batch_size
        FROM {VALID_EXAMPLES}
    )
    GROUP BY ALL
) USING (batch_size)
GROUP BY batch_size
"""

EXPORTED_PAIRS = f"""
SELECT pair_id, input_ids, split,
    (row_number() OVER (PARTITION BY split ORDER BY md5('42:0:' || pair_id)) - 1) // 4 AS first_batch,
    CASE WHEN split = 'train' THEN (row_number() OVER (PARTITION BY split ORDER BY md5('42:1:' || pair_id)) - 1) // 4
        END AS second_batch
FROM {SPLIT_PAIR_TEXTS} JOIN ({TRUNCATED_IDS}) USING (pair_id)
"""
