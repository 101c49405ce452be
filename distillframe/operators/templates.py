"""Evaluation of a table of prompt templates against a corpus.

Templates are treated as configuration: each is compiled into a column expression, so the documents
are scanned once and no join is needed.
"""

import logging
from collections.abc import Callable, Mapping
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from distillframe.functions.prompts import InvalidTemplate, PromptTemplate
from distillframe.functions.tokens import count_prompt_tokens, count_tokens
from distillframe.operators.staging import compute_once
from distillframe.operators.sweeps import aggregate_per_setting
from distillframe.session import scratch_path
from distillframe.settings import Prompting
from distillframe.sources.store import StoredTable

logger = logging.getLogger(__name__)

TEMPLATES_PER_PASS = 64


def parse_templates(raw_templates: Mapping[str, str]) -> dict[str, PromptTemplate]:
    """Return the valid templates by name, logging the name and error of each invalid one."""
    templates = {}
    for name, text in raw_templates.items():
        try:
            templates[name] = PromptTemplate.parse(text)
        except InvalidTemplate as error:
            logger.warning("Skipping invalid template %s: %s", name, error)
    return templates


def evaluate_templates(
    table: DataFrame, evaluate: Callable[[dict[str, PromptTemplate]], DataFrame]
) -> DataFrame:
    """Apply `evaluate` to the valid templates in a table of `template_name` and `template`.

    If there are too many templates for one query plan, they are evaluated in batches, and each
    batch's results are written as it completes.
    """
    rows = table.select("template_name", "template").toLocalIterator()
    batches = (
        parse_templates(dict(batch)) for batch in batched(rows, TEMPLATES_PER_PASS)
    )
    first = next(batches, {})
    second = next(batches, None)
    if second is None:
        return evaluate(first)
    results = StoredTable(
        table.sparkSession, scratch_path(table.sparkSession, "template_trials")
    )
    for batch in chain([first, second], batches):
        results.append(evaluate(batch))
    return results.read()


def fill_templates(
    documents: DataFrame, key: str, templates: Mapping[str, PromptTemplate]
) -> DataFrame:
    """Return `template_name`, `key` and `prompt` for every combination of template and non-null document."""
    prompts = [
        struct(lit(name), template.fill(col("document")))
        for name, template in templates.items()
    ]
    row_type = "struct<template_name: string, prompt: string>"
    prompt_array = array(*(prompt.cast(row_type) for prompt in prompts)).cast(
        f"array<{row_type}>"
    )
    non_null_documents = documents.where(col("document").isNotNull())
    return non_null_documents.select(key, inline(prompt_array)).select(
        "template_name", key, "prompt"
    )


def compare_template_budgets(
    documents: DataFrame,
    templates: Mapping[str, PromptTemplate],
    prompting: Prompting = Prompting(),
) -> DataFrame:
    """Count the `no_room` and `answerable` documents per template, among those within the input limit.

    `prompt_tokens` is the total length of the answerable prompts, measured with the built-in tokenizer.
    """
    if not templates:
        schema = "template_name string, no_room bigint, answerable bigint, prompt_tokens bigint"
        return documents.sparkSession.createDataFrame([], schema)
    document = col("document")
    doc_tokens = col("own_tokens")
    eligible = compute_once(documents, own_tokens=count_tokens(document)).where(
        doc_tokens + 1 <= prompting.max_input_length
    )
    prompt_lengths = array(
        *(
            count_prompt_tokens(template, document, doc_tokens)
            for template in templates.values()
        )
    )

    def build_metrics(index: int, name: str) -> dict[str, Column]:
        prompt_length = col("costs")[index]
        is_answerable = prompt_length < prompting.max_length
        return {
            "template_name": lit(name),
            "no_room": count_if(~is_answerable),
            "answerable": count_if(is_answerable),
            "prompt_tokens": zeroifnull(F.sum(when(is_answerable, prompt_length))),
        }

    settings = [build_metrics(index, name) for index, name in enumerate(templates)]
    return aggregate_per_setting(compute_once(eligible, costs=prompt_lengths), settings)
