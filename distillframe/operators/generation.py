"""Run batch inference over a DataFrame of documents."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from distillframe.models.base import GenerationConfig, TextModel
from distillframe.operators.budget import build_prompt
from distillframe.settings import Prompting, Sampling


def generate(
    documents: DataFrame,
    key: str,
    model: TextModel,
    prompting: Prompting = Prompting(),
    sampling: Sampling = Sampling(),
    *,
    on_error: Literal["skip", "raise"] = "raise",
    where: Column | None = None,
) -> DataFrame:
    """Add `prompt`, `generated_text` (the prompt followed by the completion) and `error` to every row.

    Rows that have a null `document` or do not match `where` get nulls and are not sent to the model.
    With `on_error="skip"`, a failed row gets empty text and the error message without affecting other
    rows; with `"raise"`, the job fails. Like any DataFrame, the result is recomputed for each action,
    so materialize it before reusing it.
    """
    if on_error not in ("skip", "raise"):
        raise ValueError(f"on_error must be 'skip' or 'raise', not {on_error!r}")
    document = col("document")
    should_generate = (
        document.isNotNull() if where is None else document.isNotNull() & where
    )
    prompts = documents.withColumns(
        {
            "prompt": when(should_generate, build_prompt(document, prompting)),
            "seed": row_seed(key, sampling),
        }
    )
    generation_config = GenerationConfig(
        sampling, prompting.max_length, skip_errors=on_error == "skip"
    )
    return model.complete(prompts, key, generation_config).drop("seed")


def row_seed(key: str, sampling: Sampling) -> Column:
    """Derive a per-row seed so that sampling does not depend on task or batch assignment."""
    return xxhash64(lit(sampling.seed), key)
