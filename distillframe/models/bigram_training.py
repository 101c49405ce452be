"""A whole training run of the count-based student, with its held-out loss at every evaluation.

Replaying the steps would take a job per evaluation, and the number of evaluations grows with the
data. But with T for held-out counts, C for the counts learned so far and N for the sum of T,

    N * loss = sum over a of T(a) ln(C(a) + V)  -  sum over a, b of T(a, b) ln(C(a, b) + 1)

and between two evaluations only the terms of the pairs seen in that interval change. So each text
is assigned to its intervals, the changes are summed per interval, and a running total of them is
the loss curve, exactly and in a fixed number of passes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from distillframe.functions.arrays import integer_divide
from distillframe.functions.tokens import tokens
from distillframe.models.base import TrainingRun
from distillframe.models.bigram import (
    BIGRAM_COLUMNS,
    BigramStudent,
    merge_counts,
    count_bigrams,
)
from distillframe.operators.examples import deduplicate_texts
from distillframe.operators.ordering import (
    epoch_keys,
    find_split_boundary,
    rank_by_epoch_keys,
    shuffle_key,
    with_preceding_aggregates,
)
from distillframe.operators.staging import materialize
from distillframe.settings import Training

_HELD_OUT = -1
_ANY_TOKEN = ""
_INTERVALS_PER_BLOCK = 1 << 16


def train_bigram_student(
    texts: DataFrame, training: Training = Training()
) -> TrainingRun:
    """Split and shuffle by the hash of `text`, learn for all epochs, and evaluate on the way."""
    # Equal texts tie in every order, so each group of copies is one weighted row. Its hashes are stored
    # beside it, and the split and the schedule are made from those alone.
    order, copies = col("order"), col("copies")
    hashes = {
        "order": shuffle_key(training.seed, "text"),
        "keys": epoch_keys("text", training.seed, training.epochs),
    }
    distinct = materialize(deduplicate_texts(texts).withColumns(hashes))
    cut = find_split_boundary(distinct, order, training.test_rows, copies, cache=False)
    test_copies = cut.copies_before(order, copies)
    test = distinct.select(
        order, lit(_HELD_OUT).alias("interval"), test_copies.alias("copies")
    )
    train = distinct.select(
        order, "keys", (copies - test_copies).alias("copies")
    ).where(copies > 0)
    schedule = _assign_eval_intervals(train, training).unionByName(
        test.where(copies > 0)
    )

    uses = schedule.groupBy(order).agg(
        collect_list(struct("interval", copies)).alias("uses")
    )
    kept = tokens(col("text"), training.max_seq_length).alias("kept")
    # Without the hint a small table of texts is broadcast, and tokenized in the few tasks of the narrow side.
    scheduled = (
        distinct.join(uses.hint("shuffle_hash"), "order")
        .select(kept, "uses")
        .select("kept", inline("uses"))
    )
    counts = materialize(
        count_bigrams(scheduled, col("kept"), "interval", copies=copies)
    )

    train_rows = cut.total - cut.before
    steps = training.epochs * training.steps_per_epoch(train_rows)
    student = BigramStudent(
        materialize(merge_counts(counts.where(col("interval") != _HELD_OUT)))
    )
    losses = _loss_curve(counts, student.vocabulary_size, steps, training.eval_steps)
    return TrainingRun(student, train_rows, cut.before, steps, losses)


def _assign_eval_intervals(train: DataFrame, training: Training) -> DataFrame:
    """Each text's `order` with the number of its `copies` that are learned in each `interval` between evaluations."""
    ranked, examples = rank_by_epoch_keys(
        train, col("keys"), training.epochs, copies="copies"
    )
    # An epoch's last step may be short, so the next epoch's places start at a full step.
    places_per_epoch = training.steps_per_epoch(examples) * training.examples_per_step
    width = training.eval_steps * training.examples_per_step
    first = col("epoch").cast("bigint") * places_per_epoch + col("rank")
    beyond = first + col("copies")
    interval = col("interval")
    spanned = ranked.withColumn(
        "interval",
        explode(
            sequence(integer_divide(first, width), integer_divide(beyond - 1, width))
        ),
    )
    inside = least(beyond, (interval + 1) * width) - greatest(first, interval * width)
    return spanned.select("order", "interval", inside.alias("copies"))


def _loss_curve(
    counts: DataFrame, vocabulary_size: int, steps: int, eval_steps: int
) -> DataFrame:
    interval = col("interval")
    n_seen = col("n_seen")
    is_learned = interval != _HELD_OUT
    n_scored = counts.where(~is_learned).agg(zeroifnull(F.sum(n_seen))).first()[0]
    span = _INTERVALS_PER_BLOCK if steps > eval_steps * _INTERVALS_PER_BLOCK else None

    def with_context_totals(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(
            merge_counts(pairs.withColumn("token", lit(_ANY_TOKEN)), "interval")
        )

    # A term without held-out counts is zero, so only the others reach the running sum.
    held_out = with_context_totals(counts.where(~is_learned)).select(
        *BIGRAM_COLUMNS, n_seen.alias("held_out")
    )
    scored = with_context_totals(counts.where(is_learned)).join(
        held_out, list(BIGRAM_COLUMNS)
    )
    terms = with_preceding_aggregates(
        scored,
        "sum",
        {"learned": n_seen},
        within=BIGRAM_COLUMNS,
        order=interval,
        span=span,
    )
    growth = when(
        col("token") == _ANY_TOKEN, log1p(n_seen / (col("learned") + vocabulary_size))
    ).otherwise(-log1p(n_seen / (col("learned") + 1)))
    changes = terms.groupBy("interval").agg(
        F.sum(col("held_out") * growth).alias("change")
    )

    curve = with_preceding_aggregates(
        changes, "sum", {"earlier": col("change")}, within=[], order=interval, span=span
    )
    mean_change = try_divide(col("earlier") + col("change"), lit(n_scored))
    return curve.select(
        least((interval + 1) * eval_steps, lit(steps)).alias("step"),
        (math.log(vocabulary_size) + mean_change).alias("eval_loss"),
    )
