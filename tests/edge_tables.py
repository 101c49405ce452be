"""A small test dataset in which nearly every row covers an edge case.

All texts, chat turns, log lines and corrupted files here are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from distillframe.sources.tables import SCHEMAS, table_path
from tests.support import prompt

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 1, 23, 30, tzinfo=UTC)

DOCUMENTS = [
    *(
        "",
        " ",
        "\n\n",
        "...",
        "NA",
        "007",
        "null",
        "true",
        "5",
        "[1]",
        "{}",
        '"',
        "#",
        "\\",
        "a,b",
        "a\rb",
        "\0",
    ),
    "\u3000\x1f\n first. second! third? fourth.\xa0\n\x1f\u2028",
    "\x85가나 다라.\r\n마바 \u1100\u1161 e\u0301 😀 𠀋.\u200b",
    "{document} {{x}} %s $1 \\n C:\\dir\\",
    'she said "yes", then ""no""',
    "<bos>x<end_of_turn>\n<eos> <bos <start_of_turn>",
    "bos> word_with_underscores <",
    "x" * 47 + " tail. " + "y" * 47 + "\ttail. " + "😀z" * 40,
    "\ufeffmarked",
    "loop on",
    "loop on",
    "stop here",
    *("w " * count for count in (1976, 1977, 1999, 2000, 2013, 2021, 2022, 2100)),
    "w " * 1976 + "\n" * 23,
    "w " * 1976 + "\n" * 24,
    "!" * 1999,
    "!" * 2000,
]

SUMMARIES = [
    *(None, "", " ", "\u3000", "NA"),
    "- one\n- two\n- three",
    "- one\r\n\r\n- two\r\n- three\r\n",
    "a\nb",
    "a\nb\nc\nd",
    "😀" * 50 + "\nb\nc",
    "x" * 51 + "\nb\nc",
    *(
        f"a\n{line}\nc"
        for line in (
            "**b**",
            "__b",
            "[b](c)",
            "`b`",
            " # b",
            "> b",
            "* b",
            "b * c #",
            "b\r# c",
        )
    ),
    "intro\n<요약 결과>\n- a\n- b\n- c\n</요약 결과>\n<요약 결과>d</요약 결과>",
    "<요약 결과>\n- a\n- b\n- c",
    "</요약 결과>\na\n<요약 결과>",
    "<요약 결과></요약 결과>",
    prompt("doc") + " - a\n",
    prompt("doc"),
    prompt("doc") + prompt("doc") + "b",
    "<bos><start_of_turn>user\nnever closed",
    "loop on loop on loop on loop",
    "stop",
]


def make_json_files(field: str) -> list[str]:
    valid_files = [
        json.dumps({"n": 1, field: text}, ensure_ascii=index % 2 == 0)
        for index, text in enumerate(DOCUMENTS)
    ]
    edge_cases = [
        *(
            "",
            " ",
            "null",
            "5",
            '"K"',
            "{}",
            '[{"K": "a"}]',
            '{"x": {"K": "a"}}',
            '{"sK": "a"}',
        ),
        *('{"K": ', '{"K": "a"', "{'K': 'a'}", '{"K": "a",}', '{"K": "a\nb"}'),
        *('{"K": "a", "x": "\t"}', '\ufeff{"K": "a"}'),
        *(
            '{"K": "a"} x',
            '{"K": "a"}{"K": "b"}',
            '{"K": "a"},{"K": "b"}',
            '{"K": "a"}]',
            '{"K": "a"},{"K": "0"}]',
        ),
        *(
            '{"K": "a", "x": NaN}',
            '{"K": "a", "x": 01}',
            '{"K": "\\q"}',
            '{K: "a"}',
            '{"K": "a"} // note',
        ),
        *(
            '{"K": null}',
            '{"K": 5}',
            '{"K": -1.5}',
            '{"K": true}',
            '{"K": ["a"]}',
            '{"K": {"k": 1, "k": 2}}',
        ),
        *(
            '{"K": 1E+400}',
            '{"K": -2e-400}',
            '{"K": 123456789012345678901234567890}',
            '{"K": "1. Item"}',
        ),
        *(
            '{"K": "a", "K": "b"}',
            '{"K": "a", "K": null}',
            '{"K": 5, "K": "6"}',
            '{"K": "a", "K": {"k": 1, "k": 2}}',
        ),
        ' \r\n\t{\n  "K": "spaced",\n  "x": {"k": 1, "k": 2}\n}\n',
    ]
    return [
        *valid_files,
        *(text.replace("K", field) for text in edge_cases),
        json.dumps({field.title(): "a"}),
    ]


def make_csv_file(records: list[tuple], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([("document", "summary"), *records])
    return buffer.getvalue()


BAD_CSV_FILES = {
    "": "empty_file",
    "\ufeff\r\n": "empty_file",
    "text,abstract\na,b\n": "bad_header",
    "document,summary,extra\na,b,c\n": "bad_header",
    "document,summary\na,b\nc,d,e\n": "field_count",
    "document,summary\na,b\n \n": "field_count",
    'document,summary\na,b\n"c,d\n': "bad_quoting",
    'document,summary\na"b,c\n': "bad_quoting",
    'document,summary\n"a"b,c\n': "bad_quoting",
}


def _timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def _make_corpus_tables() -> dict[str, list[tuple]]:
    def to_json(text: str) -> str:
        return json.dumps({"paragraph": text})

    names = ["_a.json", "a b (1).json", "%41+é.json", "[x]*.json"]
    names += [".a.json", ".json", "a.JSON", "a.json.bak", "sub/a.json"]
    changed_names = ["same", "edited", "stale", "tied", "removed", "broken", "returned"]
    files = [
        *(
            (f"data/raw/{index}.json", START_TIME, text)
            for index, text in enumerate(make_json_files("paragraph"))
        ),
        *((f"data/raw/{name}", START_TIME, to_json("named")) for name in names),
        *(
            (f"data/raw/{name}.json", START_TIME, to_json("original"))
            for name in changed_names
        ),
        ("other/data/raw/a.json", START_TIME, "{"),
    ]
    changes = [
        ("same", 1, to_json("original")),
        ("edited", 2, to_json("second edit")),
        ("edited", 1, to_json("first edit")),
        ("stale", -1, to_json("older")),
        ("tied", 0, to_json("lower id")),
        ("tied", 0, to_json("higher id")),
        ("removed", 1, None),
        ("broken", 1, "{"),
        ("returned", 1, None),
        ("returned", 2, to_json("back")),
        ("added", 1, to_json("new")),
        ("never", 1, None),
        ("sub/added", 1, to_json("outside")),
    ]
    updates = [
        (update_id, f"data/raw/{name}.json", _timestamp_at(minutes), text)
        for update_id, (name, minutes, text) in enumerate(changes, -5)
    ]
    requests = [
        (index, START_TIME, text)
        for index, text in enumerate(make_json_files("document"))
    ]
    return {
        "corpus_files": files,
        "corpus_updates": updates * 2,
        "request_files": requests + requests[15:45],
    }


def _pairs(rng: random.Random) -> dict[str, list[tuple]]:
    pairs = [(document, "- a b\n- c") for document in [None, *DOCUMENTS]]
    pairs += [(rng.choice(DOCUMENTS[17:28]), summary) for summary in SUMMARIES] + [
        (None, None)
    ] * 2
    files = [
        "\ufeff" + make_csv_file(pairs, lineterminator="\n"),
        make_csv_file(pairs[:30], quoting=csv.QUOTE_ALL).rstrip(),
        make_csv_file([("one text on most rows", "copy")] * 2700),
        make_csv_file(
            [(f"text {index % 400} of many", f"s{index % 7}") for index in range(600)]
        ),
        '\ufeff\n\r\n"document",summary\n\n\na,"b\n\nc"\r\n\r\n,\n"",""\nlast,',
        "document,summary",
        *BAD_CSV_FILES,
    ]
    committees = [None, "", "a", "A", "a "]
    return {
        "report_texts": [
            (index, rng.choice(committees), text)
            for index, text in enumerate([None, *DOCUMENTS])
        ],
        "summary_pairs": [
            (index * 2**56 - 2**62, rng.choice(committees), *pair)
            for index, pair in enumerate(pairs)
        ],
        "pair_csv_files": [
            (f"runs/{index}.csv", text) for index, text in enumerate(files)
        ],
        "documents": [
            (index, text, rng.choice([None, "en", "EN"]) if text else "none", "test", 0)
            for index, text in enumerate(
                [None, *DOCUMENTS, "w " * 488, "w " * 489, "w " * 511, "w " * 512]
            )
        ],
    }


def _make_model_calls(rng: random.Random) -> list[tuple]:
    calls = []
    for call_id in range(160):
        prompt_text, called_at = prompt(rng.choice(["😀 doc", "doc"])), _timestamp_at(
            rng.choice([0, 29.99, 30, 90])
        )
        text = rng.choice(
            [
                None,
                "",
                "short",
                prompt_text,
                prompt_text + " \n",
                *(prompt_text + text for text in SUMMARIES[3:12]),
            ]
        )
        logged_at = called_at + timedelta(
            seconds=rng.choice([0, 3600, 3600.000001, 3 * 86400])
        )
        model = rng.choice(["teacher", "teacher", "student", "student", "Teacher"])
        doc_id = rng.choice([20, rng.randrange(60), rng.randrange(30)])
        error = rng.choice([None] * 4 + ["", "oom"])
        calls.append(
            (call_id, doc_id, model, called_at, logged_at, prompt_text, text, error)
        )
    return calls + calls[::3]


def _make_conversations() -> list[tuple]:
    chats = [
        [(0, "user", " hi\n"), (1, "assistant", "\u3000hello"), (0, "user", " hi\n")],
        [
            (-(2**62), "user", ""),
            (7, "tool", "b"),
            (2**20, "user", "c"),
            (2**62, "system", "d"),
        ],
        [(0, "system", "a"), (1, "user", "b")],
        [(0, "user", "a"), (2**20, "user", "b")],
        [(0, "User", "a")],
        [(0, "assistant", "a")],
        [(0, "user", "a"), (0, "user", "b")],
        [(None, "user", "a")],
        [(0, "system", "a"), (1, None, "b")],
        [(0, "user", None)],
    ]
    return [(conv_id, *turn) for conv_id, chat in enumerate(chats) for turn in chat]


def _make_trainer_logs(rng: random.Random) -> list[tuple]:
    curves = {
        "plain": [2.0, 1.5, 1.5, NAN, 1.7, 1.25],
        "names": [
            INF,
            1e23,
            2.00005,
            1.03125,
            1.00005,
            0.00005,
            0.0,
            -0.00001,
            -INF,
            -INF,
        ],
        "diverged": [NAN, NAN, INF],
        "never": [None],
    }
    lines = [
        (run, 500 * (index + 1), 1.0, loss)
        for run, curve in curves.items()
        for index, loss in enumerate(curve)
    ]
    for _ in range(150):
        step = rng.randrange(-20, 40) * 300_000
        values = [None, None, NAN, INF, 3 - step / 1e7, rng.uniform(1, 4)]
        lines.append(
            (
                "long",
                step,
                rng.choice([*values, -INF]),
                rng.choice([*values, None, None]),
            )
        )
    return [
        (run, step, START_TIME, 0.0, loss, None, eval_loss)
        for run, step, loss, eval_loss in lines
    ]


def _make_token_logits(rng: random.Random) -> list[tuple]:
    contexts = [
        [2.0, 1.5, 1.0, 0.0, -1.0],
        [0.0] * 70,
        [900.0, 899.5, -900.0],
        [1e15 + 2, 1e15 + 1.5, 1e15],
        [64.5, 63.5, -64.5],
        [-1e300, -1e300],
        [7.0],
        [None, NAN, INF, -INF],
        *(
            [rng.choice([None, NAN, *range(6)]) for _ in range(rng.randrange(1, 90))]
            for _ in range(20)
        ),
    ]
    rows = [
        (
            context,
            f"run-{context % 3}",
            context % 2,
            token,
            logit,
            token == len(logits) - 1 or rng.random() < 0.005,
        )
        for context, logits in enumerate(contexts)
        for token, logit in enumerate(logits)
    ]
    return rows + [
        (*row[:4], rng.choice([NAN, 4.25]), rng.random() < 0.05) for row in rows[100::9]
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    pieces = [
        "<pad>",
        "<eos>",
        "<bos>",
        "<unk>",
        "<start_of_turn>",
        "<end_of_turn>",
        "",
        "\n",
        "\n\n",
        " ",
        "w",
        "w w",
    ]
    pieces += [
        " w w w",
        "!!",
        "!!!",
        "xxx",
        "😀z",
        "가나",
        "first",
        "firs",
        "t. s",
        "loop of",
        "a",
        "e",
        "o",
        "\nText",
    ]
    id_lists = [
        None,
        [],
        [None],
        [9, None],
        [1],
        [7],
        [10, 1, 10, 1],
        [-100, -1, 2**40, 6],
    ]
    id_lists += [[11] * 2048, [10, 11] * 1100]
    id_lists += [
        [rng.randrange(30) for _ in range(rng.randrange(1, 40))] for _ in range(71)
    ]
    templates = [
        "",
        "{document}",
        " \n{document}\n ",
        "a{document}b",
        "<{document}bos>",
        "{document}{document}",
    ]
    templates += [
        "\n{document}\n{document}\n",
        "x\n{document}",
        "{{{document}}} {{document}} %s $1",
        "no slot\n",
    ]
    templates += ["{title}", "}", "{{{"]
    return {
        **_make_corpus_tables(),
        **_pairs(rng),
        "model_calls": _make_model_calls(rng),
        "conversations": _make_conversations(),
        "trainer_logs": _make_trainer_logs(rng),
        "token_logits": _make_token_logits(rng),
        "tokenizer_vocab": list(enumerate(pieces)),
        "encoded_examples": [
            (2**62 + index if index % 2 else -index, ids)
            for index, ids in enumerate(id_lists)
        ],
        "prompt_templates": [
            (f"template {index}", text) for index, text in enumerate(templates)
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(
            [
                dict(zip(schema.names, row, strict=True))
                for row in rows_by_table.get(name, [])
            ],
            schema,
        )
        pyarrow.parquet.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)
