"""Tests for student models with no SQL reference, and for the fallbacks used when a model is too large to broadcast."""

import json
import math
from collections import Counter, defaultdict
from itertools import accumulate, batched, pairwise
from statistics import fmean

import pytest
from pyspark.sql.functions import array, col, lit, when

from distillframe.models import bigram_training, decoding, loss_log
from distillframe.models.backoff import BackoffStudent
from distillframe.models.bigram import BigramStudent
from distillframe.queries import (
    ingest,
    prompting,
    prompting_sql,
    students,
    students_sql,
    training_data,
    training_data_sql,
)
from distillframe.settings import Prompting, Sampling, Training
from tests.support import (
    assert_matches_sql,
    jobs_started,
    md5,
    prompt,
    sentences,
    read_table_rows,
    tokens,
    split_train_test,
    collect_sorted_tuples,
    words,
)


def train_reference(texts: list[str], training: Training) -> dict[int, float]:
    ordered = sorted(texts, key=lambda text: md5(f"42:{text}"))
    test = ordered[: training.test_rows(len(texts))]
    train = ordered[training.test_rows(len(texts)) :]
    vocab_size = (
        len(
            {
                token
                for text in train
                for token in tokens(text)[: training.max_seq_length]
            }
        )
        + 1
    )
    batches = []
    for epoch in range(training.epochs):
        shuffled = sorted(train, key=lambda text: md5(f"42:{epoch}:{text}"))
        batches += batched(shuffled, training.examples_per_step)

    def extract_bigrams(batch: list[str]) -> list[tuple[str, str]]:
        return [
            bigram
            for text in batch
            for bigram in pairwise(tokens(text)[: training.max_seq_length])
        ]

    counts, totals, losses = Counter(), Counter(), {}
    for step, batch in enumerate(batches, 1):
        counts.update(extract_bigrams(batch))
        totals.update(context for context, _ in extract_bigrams(batch))
        if step % training.eval_steps == 0 or step == len(batches):
            losses[step] = fmean(
                -math.log((counts[bigram] + 1) / (totals[bigram[0]] + vocab_size))
                for bigram in extract_bigrams(test)
            )
    return losses


def test_loss_curve_matches_sequential_training(spark, monkeypatch):
    monkeypatch.setattr(bigram_training, "_INTERVALS_PER_BLOCK", 4)
    texts = ["a b a b c"] * 50 + [f"a {i % 11} b {i % 5} c cut{i}" for i in range(57)]
    training = Training(
        max_seq_length=5,
        epochs=3,
        train_batch_size=3,
        gradient_accumulation_steps=2,
        eval_steps=2,
    )
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    run = bigram_training.train_bigram_student(texts_df, training)
    assert (run.train_rows, run.test_rows, run.steps) == (85, 22, 45)
    assert dict(run.losses.collect()) == pytest.approx(
        train_reference(texts, training), rel=1e-12
    )


def test_loss_log_matches_sequential_training(spark, any_tables, monkeypatch):
    monkeypatch.setattr(loss_log, "_STEPS_PER_BLOCK", 16)
    train, _ = load_sequence_splits(any_tables)
    vocab_size = len({token for row in train for token in row["input_ids"]}) + 1
    counts, totals, losses = Counter(), Counter(), []
    for epoch in range(2):
        for batch in batched(
            sorted(train, key=lambda row: md5(f"42:{epoch}:{row['example_id']}")), 4
        ):
            bigrams = [bigram for row in batch for bigram in pairwise(row["input_ids"])]
            losses.append(
                bigrams
                and fmean(
                    -math.log((counts[bigram] + 1) / (totals[bigram[0]] + vocab_size))
                    for bigram in bigrams
                )
            )
            counts.update(bigrams)
            totals.update(context for context, _ in bigrams)
    steps = [min(end, len(losses)) for end in range(100, len(losses) + 100, 100)]
    means = [
        pytest.approx(fmean(filter(None, interval_losses)), rel=1e-12)
        for interval_losses in batched(losses, 100)
    ]
    expected = [
        (step, step / (len(losses) // 2), mean) for step, mean in zip(steps, means)
    ]
    assert collect_sorted_tuples(students.train_loss_log(spark, any_tables)) == expected


def test_loss_log_handles_no_bigrams_and_empty_input(spark, empty_tables):
    single_token_df = spark.range(5).withColumn("input_ids", array("id"))
    assert collect_sorted_tuples(loss_log.training_loss_log(single_token_df, "id")) == [
        (4, 2.0, None)
    ]
    assert students.train_loss_log(spark, empty_tables).collect() == []


def get_allowed_successors(data_dir: str) -> dict[str, set[str]]:
    counts = defaultdict(Counter)
    for pair in read_table_rows(data_dir, "summary_pairs"):
        for context, token in pairwise(
            tokens((pair["summary"] or "") + "<end_of_turn>")
        ):
            counts[context][token] += 1
    allowed = {}
    for context, successors in counts.items():
        top_k_tokens = sorted(
            successors, key=lambda token: (-successors[token], token)
        )[:50]
        *prefix_sums, total = accumulate(
            (successors[token] ** 2.5 for token in top_k_tokens), initial=0
        )
        allowed[context] = {
            token
            for token, mass in zip(top_k_tokens, prefix_sums)
            if mass < 0.95 * total
        }
    return allowed


def test_sampled_decoding_uses_allowed_successors_and_reports_stop_reason(
    spark, any_tables
):
    allowed = get_allowed_successors(any_tables)
    contents = {
        row["request_id"]: row["content"]
        for row in read_table_rows(any_tables, "request_files")
    }
    answers = students.student_decode_sampled(spark, any_tables).collect()
    requests = (
        ingest.inference_request_scan(spark, any_tables)
        .where("status = 'ok'")
        .collect()
    )
    assert (
        sorted(row[0] for row in answers)
        == sorted(row.request_id for row in requests if tokens(row.document))
        != []
    )
    for request_id, output, reason in answers:
        document = json.loads(contents[request_id])["document"]
        sequence = [tokens(document)[0], *filter(None, output.split(" "))]
        max_new_tokens = max(2000 - len(tokens(prompt(document))), 0)
        assert all(
            token in allowed[context] - {"<end_of_turn>"}
            for context, token in pairwise(sequence)
        )
        assert len(sequence) - 1 <= max_new_tokens
        assert reason == (
            "length"
            if len(sequence) - 1 == max_new_tokens
            else "end" if sequence[-1] in allowed else "dead_end"
        )
        assert reason != "end" or "<end_of_turn>" in allowed[sequence[-1]]


@pytest.fixture
def small_student(spark) -> BigramStudent:
    counts = [
        ("go", "a", 400),
        ("go", "b", 300),
        ("go", "never", 100),
        ("a", "go", 900),
    ]
    counts += [("b", "rare", 2), ("b", "void", 2)]
    counts += [
        ("rare", "<end_of_turn>", 1),
        ("rare", "spin", 1),
        ("spin", "again", 1),
        ("again", "spin", 1),
    ]
    return BigramStudent(
        spark.createDataFrame(counts, "context string, token string, n_seen bigint")
    )


def test_sampling_matches_temperature_scaled_probabilities(spark, small_student):
    documents_df = spark.range(4000).withColumn("document", lit("go"))
    answers_df = small_student.continue_documents(
        documents_df, "id", Prompting(max_length=27), Sampling()
    )
    output_counts = Counter(
        row.output.replace(" go", "").split(" rare")[0].split(" void")[0]
        for row in answers_df.collect()
    )
    prob_a = 4**2.5 / (4**2.5 + 3**2.5)
    expected = {"a a": prob_a**2, "a b": prob_a * (1 - prob_a), "b": 1 - prob_a}
    assert {
        output: count / 4000 for output, count in output_counts.items()
    } == pytest.approx(expected, abs=0.03)


def test_decoding_is_unchanged_when_model_exceeds_broadcast_limit(
    spark, small_student, broadcast_limit
):
    documents_df = spark.range(60).withColumn(
        "document", when(col("id") > 0, "go").otherwise("unseen")
    )
    expected = collect_sorted_tuples(
        small_student.continue_documents(documents_df, "id", Prompting(), Sampling())
    )
    assert {reason for _, _, reason in expected} == {"length", "dead_end", "end"}
    broadcast_limit(80)
    assert (
        collect_sorted_tuples(
            small_student.continue_documents(
                documents_df.repartition(3), "id", Prompting(), Sampling()
            )
        )
        == expected
    )


@pytest.mark.parametrize("do_sample", [False, True])
def test_decoding_long_sequence_over_broadcast_limit_runs_few_jobs(
    spark, broadcast_limit, monkeypatch, do_sample
):
    monkeypatch.setattr(decoding, "_PAGE_BYTES", 10_000)
    counts = [(f"t{n}", f"t{n + stride}", 1) for n in range(3000) for stride in (1, 2)]
    student = BigramStudent(
        spark.createDataFrame(counts, "context string, token string, n_seen bigint")
    )
    decode_args = (
        spark.range(1).withColumn("document", lit("t0")),
        "id",
        Prompting(),
        Sampling(do_sample=do_sample),
    )
    expected = collect_sorted_tuples(student.continue_documents(*decode_args))
    broadcast_limit(0)
    with jobs_started(spark) as jobs:
        assert (
            collect_sorted_tuples(student.continue_documents(*decode_args)) == expected
        )
    assert len(expected[0][1].split()) > 1000 and len(jobs) < 30


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            prompting.subword_token_count, prompting_sql.SUBWORD_COUNTS, id="count"
        ),
        pytest.param(
            prompting.chat_template_render,
            prompting_sql.RENDERED_CONVERSATIONS,
            id="chats",
        ),
        pytest.param(
            training_data.tokenize_truncate,
            training_data_sql.TRUNCATED_IDS,
            id="encode",
        ),
        pytest.param(
            training_data.token_decode, training_data_sql.DECODED_TEXTS, id="decode"
        ),
        pytest.param(
            students.eval_loss_by_pair, students_sql.LOSSES_BY_PAIR, id="losses"
        ),
        pytest.param(
            students.student_decode_greedy, students_sql.GREEDY_ANSWERS, id="greedy"
        ),
    ],
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, edge_tables, broadcast_limit, query, sql
):
    broadcast_limit(0)
    assert_matches_sql(query(spark, edge_tables), sql, edge_tables)


def load_sequence_splits(data_dir: str) -> tuple[list[dict], list[dict]]:
    examples = read_table_rows(data_dir, "encoded_examples")
    valid_rows = [
        row for row in examples if row["input_ids"] and None not in row["input_ids"]
    ]
    return split_train_test(
        [{**row, "input_ids": row["input_ids"][:2048]} for row in valid_rows],
        "example_id",
    )


def predict_all_positions(spark, data_dir: str) -> list[tuple]:
    predictions = collect_sorted_tuples(
        students.student_next_token_learn(spark, data_dir)
    )
    _, test = load_sequence_splits(data_dir)
    targets = [
        (row["example_id"], position, token)
        for row in test
        for position, token in enumerate(row["input_ids"][1:], 2)
    ]
    assert [prediction[:3] for prediction in predictions] == sorted(targets)
    assert all(prediction[3] is not None for prediction in predictions)
    return predictions


def test_backoff_student_predicts_every_position_on_edge_cases(spark, edge_tables):
    assert predict_all_positions(spark, edge_tables)


def test_backoff_student_outperforms_bigram_baseline(spark, sample_tables):
    predictions = predict_all_positions(spark, sample_tables)
    train, test = load_sequence_splits(sample_tables)
    counts = Counter(bigram for row in train for bigram in pairwise(row["input_ids"]))
    top_successors = dict(
        sorted(counts, key=lambda bigram: (counts[bigram], -bigram[1]))
    )
    baseline = fmean(
        top_successors.get(context) == token
        for row in test
        for context, token in pairwise(row["input_ids"])
    )
    assert (
        fmean(actual == predicted for *_, actual, predicted in predictions)
        >= baseline + 0.02
    )


def test_backoff_student_uses_longest_reliable_context_without_lookahead(spark):
    schema = "id bigint, input_ids array<bigint>"
    examples_df = spark.createDataFrame(
        [(0, [6, 9, 9, 7])] * 9 + [(0, [8, 9, 9, 5])] * 8, schema
    )
    student = BackoffStudent.fit(examples_df, order=3)
    predictions_df = student.predict(
        spark.createDataFrame([(1, [8, 9, 9, 0]), (2, [40, 41])], schema), "id"
    )
    assert collect_sorted_tuples(predictions_df) == [
        (1, 2, 9, 9),
        (1, 3, 9, 9),
        (1, 4, 0, 5),
        (2, 2, 41, 9),
    ]


def collect_test_pair_selections(spark, data_dir: str) -> list[tuple[dict, list[int]]]:
    pairs = [
        row
        for row in read_table_rows(data_dir, "summary_pairs")
        if row["document"] and row["summary"]
    ]
    test_pairs = {row["pair_id"]: row for row in split_train_test(pairs, "pair_id")[1]}
    selections = students.student_extractive_learn(spark, data_dir).collect()
    assert sorted(row.pair_id for row in selections) == sorted(test_pairs)
    for pair_id, n_sentences, selected in selections:
        assert n_sentences == len(sentences(test_pairs[pair_id]["document"]))
        assert selected == sorted(set(selected) & set(range(1, n_sentences + 1)))
        assert len(selected) == min(n_sentences, 3)
    return [(test_pairs[row.pair_id], row.picked) for row in selections]


def test_extractive_student_handles_edge_case_documents(spark, edge_tables):
    assert any(
        not selected for _, selected in collect_test_pair_selections(spark, edge_tables)
    )


def test_extractive_student_outperforms_lead_3_baseline(spark, sample_tables):
    def compute_word_f1(pair: dict, selected: list[int]) -> float:
        indexed_sentences = enumerate(sentences(pair["document"]), 1)
        selected_words = {
            word
            for position, sentence in indexed_sentences
            if position in selected
            for word in words(sentence)
        }
        reference_words = set(words(pair["summary"]))
        return (
            2
            * len(selected_words & reference_words)
            / max(len(selected_words) + len(reference_words), 1)
        )

    selections = collect_test_pair_selections(spark, sample_tables)
    assert (
        fmean(
            compute_word_f1(pair, selected) - compute_word_f1(pair, [1, 2, 3])
            for pair, selected in selections
        )
        >= 0.08
    )


def test_extractive_student_output_matches_requested_format(spark, edge_tables):
    answers = students.student_extractive_infer(spark, edge_tables).collect()
    assert len({row.request_id for row in answers}) == len(answers) > 30
    for _, document, output in answers:
        assert (output is None) == (len(tokens(prompt(document))) >= 2000)
        if output is not None:
            lines = [line.strip() for line in output.split("\n") if line]
            assert len(lines) == min(len(sentences(document)), 3)
            assert set(lines) <= {
                f"- {sentence}"[:50].strip() for sentence in sentences(document)
            }
