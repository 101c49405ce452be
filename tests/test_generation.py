"""Test model inference: one request per row, generation settings and error handling."""

import sys
from dataclasses import dataclass
from functools import partial
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, length

from distillframe.functions.prompts import InvalidTemplate, PromptTemplate
from distillframe.functions.tokenizers import FileTokenizer
from distillframe.models.base import ExecutorModel, GenerationConfig, Request
from distillframe.models.bigram import BigramStudent
from distillframe.models.lead import LeadSentences
from distillframe.models.pretrained import PretrainedModel
from distillframe.models.saving import load_model, save_model
from distillframe.operators.budget import admission, split_by_length
from distillframe.operators.generation import generate
from distillframe.operators.subwords import encode
from distillframe.operators.templates import (
    TEMPLATES_PER_PASS,
    fill_templates,
    evaluate_templates,
)
from distillframe.settings import Prompting, Sampling
from tests.support import (
    measure_max_python_batch_bytes,
    make_long_documents_df,
    prompt,
    collect_sorted_tuples,
    format_user_turn,
)


def make_documents_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id bigint, document string")


def test_generates_once_per_row_and_loads_model_once_per_worker(spark, model):
    texts = [f"text {i}" for i in range(200)]
    generated_df = generate(
        make_documents_df(spark, None, *texts).repartition(24), "id", model
    )
    successful_df = generated_df.where(length("generated_text") > 0).where(
        col("error").isNull()
    )

    assert collect_sorted_tuples(successful_df, "generated_text") == sorted(
        (f"{prompt(text)}- {text}",) for text in texts
    )
    assert model.recorded() == dict.fromkeys(texts, 1)
    assert set(model.recorded("load").values()) == {1}
    expected_config = GenerationConfig(
        Sampling(temperature=0.4, top_k=50, top_p=0.95, do_sample=True),
        2000,
        skip_errors=False,
    )
    assert set(model.recorded("settings")) == {repr(expected_config)}


def test_on_error_skips_row_or_fails_job(spark, model):
    docs_df = make_documents_df(spark, "a", "poison", "b", "c", "d").coalesce(1)
    rows = generate(docs_df, "id", model, on_error="skip").orderBy("id").collect()
    assert [row.error for row in rows] == [
        None,
        "RuntimeError: poisoned",
        None,
        None,
        None,
    ]
    assert [row.generated_text[-3:] for row in rows] == ["- a", "", "- b", "- c", "- d"]
    with pytest.raises(PythonException, match="poisoned"):
        generate(docs_df, "id", model, on_error="raise").collect()


def test_custom_model_gets_same_row_seed_regardless_of_task_count(spark):
    @dataclass(frozen=True)
    class SeedEchoModel(ExecutorModel):
        tasks: int

        def load(self):
            return lambda requests, config: [str(request.seed) for request in requests]

    docs_df = make_documents_df(spark, *"abcdef")
    single_task_rows, multi_task_rows = (
        collect_sorted_tuples(
            generate(docs_df, "id", SeedEchoModel(tasks)), "id", "generated_text"
        )
        for tasks in (1, 5)
    )
    assert single_task_rows == multi_task_rows
    assert len({seed for _, seed in single_task_rows}) == 6


def test_model_load_failure_fails_job_even_in_skip_mode(spark):
    class MissingWeightsModel(ExecutorModel):
        def load(self):
            raise OSError("no weights here")

    with pytest.raises(PythonException, match="no weights here"):
        generate(
            make_documents_df(spark, "a"), "id", MissingWeightsModel(), on_error="skip"
        ).collect()


def test_add_generation_prompt_appends_model_turn_marker(spark):
    generated_df = generate(
        make_documents_df(spark, "a"),
        "id",
        LeadSentences(),
        Prompting(add_generation_prompt=True),
    )
    assert (
        generated_df.first().generated_text == prompt("a") + "<start_of_turn>model\n- a"
    )


def test_token_limits_are_exact_and_skipped_documents_are_reported(spark):
    docs_df = make_documents_df(
        spark, None, *("w " * word_count for word_count in (1976, 1977, 1999, 2000))
    )
    status_df = docs_df.select("id", admission(col("document")))
    assert [status for _, status in collect_sorted_tuples(status_df)] == [
        "no_text",
        "ok",
        "no_room",
        "no_room",
        "too_long",
    ]
    accepted_df, skipped_df = split_by_length(docs_df)
    assert collect_sorted_tuples(accepted_df, "id", "n_tokens") == [
        (1, 1977),
        (2, 1978),
        (3, 2000),
    ]
    assert collect_sorted_tuples(skipped_df, "id", "n_tokens") == [(4, 2001)]


def test_file_tokenizer_is_used_for_token_limits_and_encoding(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    bpe_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"?": 0, "a": 1, "aa": 2}, [("a", "a")], unk_token="?")
    )
    bpe_tokenizer.enable_truncation(2)
    bpe_tokenizer.save(str(tmp_path / "tokenizer.json"))
    prompting = Prompting(
        tokenizer=FileTokenizer(str(tmp_path / "tokenizer.json")), max_input_length=4
    )
    accepted_df, skipped_df = split_by_length(
        make_documents_df(spark, "aaaaaa", "bbbb", None), prompting
    )
    assert (
        collect_sorted_tuples(accepted_df, "id", "n_tokens"),
        collect_sorted_tuples(skipped_df, "id", "n_tokens"),
    ) == ([(0, 4)], [(1, 5)])
    assert collect_sorted_tuples(
        encode(make_documents_df(spark, "aaab"), "id", "document", prompting.tokenizer)
    ) == [(0, [2, 1, 0])]


def test_file_tokenizer_counts_tokens_with_sentencepiece_model(spark, tmp_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(["abc cab"]),
        model_prefix=str(tmp_path / "chars"),
        model_type="char",
        minloglevel=2,
    )
    token_count = FileTokenizer(str(tmp_path / "chars.model")).count(col("document"))
    assert collect_sorted_tuples(
        make_documents_df(spark, "abc", "").select("id", token_count)
    ) == [(0, 4), (1, 0)]


@pytest.mark.parametrize(
    "template",
    ["{", "}", "{title}", "{}", "{document!r}", "{{document}", "{document}}"],
)
def test_template_rejects_unmatched_braces_and_unsupported_placeholders(template):
    with pytest.raises(InvalidTemplate):
        PromptTemplate.parse(template)


def test_evaluates_templates_in_multiple_passes_and_logs_invalid_ones(spark, caplog):
    rows = [(f"stray {i}", "}") for i in range(TEMPLATES_PER_PASS)]
    rows += [(f"valid {i}", f"{i}:{{document}}") for i in range(TEMPLATES_PER_PASS + 1)]
    templates_df = spark.createDataFrame(rows, "template_name string, template string")
    prompts_df = evaluate_templates(
        templates_df, partial(fill_templates, make_documents_df(spark, "a", None), "id")
    )
    assert collect_sorted_tuples(prompts_df, "prompt") == sorted(
        (f"{i}:a",) for i in range(TEMPLATES_PER_PASS + 1)
    )
    assert "stray 7" in caplog.text


def test_save_model_overwrites_existing_model(spark, tmp_path):
    save_model(spark, LeadSentences(), str(tmp_path))
    save_model(spark, PretrainedModel("models/student", tasks=3), str(tmp_path))
    assert load_model(spark, str(tmp_path)) == PretrainedModel(
        "models/student", tasks=3
    )
    with pytest.raises(TypeError, match="BigramStudent"):
        load_model(spark, str(tmp_path), BigramStudent)


def test_pretrained_model_forwards_config_and_decodes_only_new_tokens(monkeypatch):
    transformers = MagicMock()
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    tokenizer = transformers.AutoTokenizer.from_pretrained.return_value
    tokenizer.apply_chat_template.return_value.to.return_value = {"input_ids": [[2, 9]]}
    tokenizer.decode.side_effect = lambda ids, skip_special_tokens: str(ids)
    causal_lm = (
        transformers.AutoModelForCausalLM.from_pretrained.return_value.to.return_value
    )
    causal_lm.generate.return_value = [[2, 9, 7, 8]]

    prompt_text = format_user_turn("a<end_of_turn>\nb") + "<start_of_turn>model\n"
    texts = PretrainedModel("any").load()(
        [Request(prompt_text, "b", -1)], GenerationConfig(Sampling(), 2000, False)
    )
    assert texts == [prompt_text + "[7, 8]"]
    (messages,), options = tokenizer.apply_chat_template.call_args
    assert (messages, options["add_generation_prompt"]) == (
        [{"role": "user", "content": "a<end_of_turn>\nb"}],
        True,
    )
    transformers.set_seed.assert_called_once_with(2**32 - 1)
    causal_lm.generate.assert_called_once_with(
        input_ids=[[2, 9]],
        max_length=2000,
        do_sample=True,
        temperature=0.4,
        top_k=50,
        top_p=0.95,
    )


def test_python_worker_batch_bytes_are_bounded(spark):
    generated_df = generate(
        make_long_documents_df(spark.newSession()), "id", LeadSentences()
    )
    assert measure_max_python_batch_bytes(generated_df, "prompt") < 3 << 20


def test_request_batches_are_full_and_worker_releases_previous_responses(spark):
    class TrackedResponse(str):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    class CountingModel(ExecutorModel):
        def load(self):
            def generate_batch(requests, config):
                TrackedResponse.alive += len(requests)
                return [
                    TrackedResponse(
                        f"{r.document.lstrip('x')} {len(requests)} {TrackedResponse.alive}"
                    )
                    for r in requests
                ]

            return generate_batch

    should_generate = (col("id") % 7 > 0) & ~col("id").between(100, 1299)
    generated_df = generate(
        make_long_documents_df(spark.newSession()),
        "id",
        CountingModel(),
        where=should_generate,
    )
    rows = collect_sorted_tuples(generated_df, "id", "generated_text")
    responses = {
        key: list(map(int, text.split())) for key, text in rows if text is not None
    }
    echoed_ids, batch_sizes, live_counts = zip(*responses.values())

    assert len(rows) == 3000
    assert (
        list(responses)
        == list(echoed_ids)
        == [n for n in range(3000) if n % 7 and not 100 <= n < 1300]
    )
    assert set(batch_sizes[100:-64]) == {64}
    assert max(live_counts) <= 2 * 64
