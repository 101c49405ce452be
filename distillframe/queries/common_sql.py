"""DuckDB SQL fragments shared by the reference queries.

Default settings are deliberately hardcoded here so that tests verify the library's constants
as well as its logic.
"""

_SPACE = r"[\t-\r\x1C-\x1F\x85\p{Z}]"
_TOKEN = (
    r"<(?:bos|eos|start_of_turn|end_of_turn)>|[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\t\r\f\x0B]"
)
CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'

IN_CORPUS = r"regexp_full_match(path, 'data/raw/[^./][^/]*\.json')"


def trimmed(text: str) -> str:
    return f"regexp_replace(regexp_replace({text}, '^{_SPACE}+', ''), '{_SPACE}+$', '')"


def tokens(text: str) -> str:
    return f"regexp_extract_all({text}, '{_TOKEN}')"


def n_tokens(text: str) -> str:
    return f"len({tokens(text)})"


def distinct_words(text: str) -> str:
    return rf"list_distinct(regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+'))"


def user_turn(request: str) -> str:
    return f"('<bos><start_of_turn>user' || chr(10) || {trimmed(request)} || '<end_of_turn>' || chr(10))"


REQUEST = """(
    'Summarize the text in three plain lines of at most 50 characters each.' || chr(10) || 'Text: ' || document
)"""
PROMPT = user_turn(REQUEST)
SUMMARY_PREFIX = f"({PROMPT} || '<start_of_turn>model' || chr(10))"
TRAINING_TEXT = (
    f"({SUMMARY_PREFIX} || {trimmed('summary')} || '<end_of_turn>' || chr(10))"
)
FITS_LIMITS = f"({n_tokens('document')} + 1 <= 2000 AND {n_tokens(PROMPT)} < 2000)"
LOGGED_ANSWER = trimmed("substr(generated_text, length(prompt) + 1)")

LEAD_ANSWER = r"""coalesce(array_to_string(
    ['- ' || rtrim(left(s, 48), ' ') FOR s IN regexp_extract_all(document, '[\p{L}\p{N}][^.!?\n]*')[:3]], chr(10)
), '')"""


def parsed_json(files: str, field: str) -> str:
    """Build a subquery that parses JSON files, adding `status` and `document`.

    DuckDB accepts trailing commas and NaN, so they are rejected explicitly.
    """
    return rf"""(
    SELECT * EXCLUDE (json, value),
        CASE WHEN json IS NULL THEN 'malformed' WHEN value IS NULL THEN 'missing_key'
             WHEN value.kind <> 'VARCHAR' THEN 'not_string' ELSE 'ok' END AS status,
        CASE WHEN value.kind = 'VARCHAR' THEN value.text END AS document
    FROM (
        SELECT *, [
            {{'kind': json_type(json, '$.*')[i], 'text': json_extract_string(json, '$.*')[i]}}
            FOR name, i IN json_keys(json) IF name = '{field}'
        ][-1] AS value
        FROM (
            SELECT *, CASE WHEN json_valid(content) AND NOT regexp_matches(
                regexp_replace(content, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[]}}]|(?i:nan|inf)'
            ) THEN content END AS json
            FROM {files}
        )
    )
)"""


CORPUS = f"(SELECT path, document FROM {parsed_json('corpus_files', 'paragraph')} WHERE {IN_CORPUS} AND status = 'ok')"
PARSED_REQUESTS = parsed_json(
    "(SELECT DISTINCT request_id, content FROM request_files)", "document"
)
REQUESTS = f"(SELECT request_id, document FROM {PARSED_REQUESTS} WHERE status = 'ok')"


def _csv_value(group: int) -> str:
    field = rf"regexp_extract(line, '^({CSV_FIELD}),({CSV_FIELD})$', {group})"
    return f"""nullif(if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field}), '')"""


CSV_HEADER = r'\x{FEFF}?(\r?\n)*(document|"document"),(summary|"summary")'
IS_PAIR_FILE = rf"regexp_full_match(content, '{CSV_HEADER}((\r?\n)+{CSV_FIELD},{CSV_FIELD})*(\r?\n)*')"

CSV_RECORDS = f"""(
    SELECT path, line_no - 1 AS record_no, {_csv_value(1)} AS document, {_csv_value(2)} AS summary
    FROM (
        SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT path, regexp_extract_all(ltrim(content, chr(65279)), '{CSV_FIELD},{CSV_FIELD}') AS lines
            FROM pair_csv_files WHERE {IS_PAIR_FILE}
        )
    )
    WHERE line_no > 1
)"""


def training_texts(pairs: str) -> str:
    return f"(SELECT *, {TRAINING_TEXT} AS text FROM {pairs} WHERE document <> '' AND summary <> '')"


def with_split(relation: str, key: str) -> str:
    return f"""(
    SELECT *,
        if(row_number() OVER (ORDER BY md5('42:' || {key})) <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split
    FROM {relation}
)"""


def bigrams(relation: str, sequence: str, extra_columns: str = "NULL") -> str:
    """Build a subquery with one row of `extra_columns`, `context` and `token` per bigram in the sequence."""
    return f"""(
    SELECT {extra_columns}, unnest(items[:-2]) AS context, unnest(items[2:]) AS token
    FROM (SELECT *, {sequence} AS items FROM {relation})
)"""


def encoded(relation: str, key: str, text: str) -> str:
    """Build a subquery returning `key` and token `ids`, using a recursive CTE for greedy longest-match tokenization."""
    return f"""(
    WITH RECURSIVE
    characters AS MATERIALIZED (
        SELECT {key}, unnest(range(1, len(chars) + 1)) AS start, unnest(chars) AS stretch
        FROM (SELECT {key}, regexp_extract_all({text}, '(?s).') AS chars FROM {relation})
    ),
    beginnings AS MATERIALIZED (
        SELECT DISTINCT left(piece, unnest(range(1, length(piece) + 1))) AS beginning FROM tokenizer_vocab
    ),
    stretches AS (
        SELECT * FROM characters
        UNION ALL
        SELECT so_far.{key}, so_far.start, so_far.stretch || added.stretch
        FROM stretches so_far
        JOIN characters added ON added.{key} = so_far.{key} AND added.start = so_far.start + length(so_far.stretch)
        WHERE so_far.stretch || added.stretch IN (FROM beginnings)
    ),
    matches AS MATERIALIZED (
        SELECT {key}, start, coalesce(max(length(piece)), 1) AS width,
            coalesce(arg_max(token_id, length(piece)), 3) AS id
        FROM stretches LEFT JOIN tokenizer_vocab ON piece = stretch
        GROUP BY ALL
    ),
    walk AS (
        SELECT * FROM matches
        QUALIFY start >= coalesce(max(start + width) OVER (
            PARTITION BY {key} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 1)
        UNION
        SELECT matches.*
        FROM walk JOIN matches ON matches.{key} = walk.{key} AND matches.start = walk.start + walk.width
    )
    SELECT {key}, coalesce(list(id ORDER BY start) FILTER (id IS NOT NULL), []) AS ids
    FROM {relation} LEFT JOIN walk USING ({key})
    GROUP BY {key}
)"""


def with_format_flags(relation: str, summary: str) -> str:
    tag_pattern = "'(?s)<요약 결과>(.*?)</요약 결과>'"
    return rf"""(
    SELECT *, three_lines AND short_lines AND no_markdown AS passes
    FROM (
        SELECT *, len(lines)::INTEGER AS n_lines, len(lines) = 3 AS three_lines,
            len([1 FOR line IN lines IF length(line) > 50]) = 0 AS short_lines,
            len([1 FOR line IN lines IF regexp_matches(line, '^[#>*]|\*\*|__|\]\(|`')]) = 0 AS no_markdown
        FROM (
            SELECT *,
                [line FOR line IN [{trimmed("raw")} FOR raw IN string_split(body, chr(10))] IF line <> ''] AS lines
            FROM (
                SELECT *, if(regexp_matches(whole, {tag_pattern}), regexp_extract(whole, {tag_pattern}, 1), whole) AS body
                FROM (SELECT *, coalesce({summary}, '') AS whole FROM {relation})
            )
        )
    )
)"""


PAIR_TEXTS = training_texts("summary_pairs")
SPLIT_PAIR_TEXTS = with_split(PAIR_TEXTS, "pair_id")
TRUNCATED_TOKENS = f"{tokens('text')}[:2048]"
VALID_EXAMPLES = """(
    SELECT example_id, input_ids[:2048] AS ids FROM encoded_examples
    WHERE len(input_ids) > 0 AND list_count(input_ids) = len(input_ids)
)"""
