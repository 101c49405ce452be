"""Validate and render conversations stored as one row per turn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from distillframe.functions.chat import chat_text
from distillframe.operators.lookup import lookup
from distillframe.operators.ordering import with_preceding_aggregates
from distillframe.operators.staging import materialize

_TURNS_PER_BLOCK = 1 << 16


def check_conversations(turns: DataFrame) -> DataFrame:
    """Return the `status` of each `conv_id`: `incomplete`, `system_role`, `not_alternating` or `ok`.

    A conversation is incomplete if a turn has a null number, role or text, or has conflicting rows.
    The chat format has no system role and requires user turns at all odd positions and no others.
    Only hashes of the texts are shuffled, and conversations of any length are validated in blocks.
    """
    role = col("role")
    content_hash = xxhash64("role", "text")
    has_null = col("turn").isNull() | role.isNull() | col("text").isNull()
    distinct_turns = turns.groupBy(
        "conv_id", coalesce("turn", lit(0)).alias("position")
    ).agg(
        (bool_or(has_null) | (F.min(content_hash) != F.max(content_hash))).alias(
            "is_broken"
        ),
        bool_or(role == "user").alias("is_user"),
        bool_or(role == "system").alias("is_system"),
    )
    indexed_turns = with_preceding_aggregates(
        materialize(distinct_turns),
        "sum",
        {"earlier": lit(1)},
        within=["conv_id"],
        order=col("position"),
        span=_TURNS_PER_BLOCK,
    )
    return indexed_turns.groupBy("conv_id").agg(
        when(bool_or("is_broken"), "incomplete")
        .when(bool_or(col("is_system") & (col("earlier") == 0)), "system_role")
        .when(bool_or(col("is_user") != (col("earlier") % 2 == 0)), "not_alternating")
        .otherwise("ok")
        .alias("status")
    )


def render_conversations(
    turns: DataFrame, add_generation_prompt: bool = False
) -> DataFrame:
    """Return each `conv_id` with its `status` and, when the status is `ok`, the serialized `chat_text`.

    Validation runs first and turns are deduplicated before the shuffle, so each group collects
    only the text needed for a single output value.
    """
    with_status = lookup(
        turns, materialize(check_conversations(turns)), spread_by=["turn", "text"]
    )
    is_ok = col("status") == "ok"
    messages = sort_array(
        collect_set(when(is_ok, struct("turn", "role", col("text").alias("content"))))
    )
    text = when(is_ok, chat_text(messages, add_generation_prompt))
    return with_status.groupBy("conv_id", "status").agg(text.alias("chat_text"))
