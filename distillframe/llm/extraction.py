"""Main text extraction from web pages, using a minimum cut over each page's text blocks.

A logistic classifier scores each block as content or boilerplate, which sets its source or sink capacity.
Weighted edges connect blocks that are adjacent or close in the DOM and penalize labelling them differently.
This keeps short lines inside the article and drops long ones surrounded by navigation.
"""

import functools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, xxhash64

from distillframe.llm.columns import apply_row_udf, with_struct_fields
from distillframe.llm.html_blocks import parse_page
from distillframe.llm.html_features import (
    Features,
    Markup,
    compute_block_affinities,
    extract_block_features,
)
from distillframe.llm.mincut import min_cut_labels
from distillframe.llm.numeric import fit_logistic
from distillframe.llm.words import null_to_empty
from distillframe.operators.ordering import find_split_boundary, shuffle_key

# Content log-odds: the prior weights for training, and the offset each markup class adds to the classifier score.
PRIOR_WEIGHTS = Features(
    constant=-3.0,
    under_4_words=-0.5,
    over_10_words=0.5,
    over_30_words=1.0,
    third_linked=-1.5,
    mostly_linked=-4.5,
    ends_sentence=0.5,
    is_paragraph=0.5,
    is_heading=1.0,
    is_notice=-3.0,
    in_densest_container=3.5,
)
_MARKUP_LOG_ODDS: dict[Markup, float] = {
    "article": 2.5,
    "furniture": -12.0,
    "beside_article": -2.0,
    "unmarked": 0.0,
}

_CAPACITY_UNITS = 100
_PRIOR_STRENGTH = 5.0
_PRIOR_SHARE = 0.05


def fit_block_classifier(
    pages_df: DataFrame, sample_pages: int = 2000, seed: int = 42
) -> Features:
    """Fit the block classifier on at most `sample_pages` pages, sampled by a hash of their `html`.

    Training labels come from markup that explicitly identifies article or boilerplate regions. The weights
    generalize to pages without such markup, and stay close to the prior for features absent from the sample.
    """
    sample_key = shuffle_key(seed, xxhash64("html"))
    sample_df = pages_df.where(
        sample_key < find_split_boundary(pages_df, sample_key, sample_pages).key
    )
    examples_col = apply_row_udf(
        _labelled_blocks,
        "array<struct<features: array<boolean>, label: boolean>>",
        null_to_empty("html"),
    )
    example_counts = sorted(
        sample_df.select(inline(examples_col))
        .groupBy("features", "label")
        .count()
        .collect()
    )
    features, labels, counts = (
        np.array([row[column] for row in example_counts], float) for column in range(3)
    )
    reg_strength = _PRIOR_STRENGTH + _PRIOR_SHARE * counts.sum()
    return Features(
        *fit_logistic(
            features, labels, counts, np.array(PRIOR_WEIGHTS), reg_strength
        ).tolist()
    )


def with_main_text(
    pages_df: DataFrame, weights: Features | None = None, smoothness: float = 1.5
) -> DataFrame:
    """Extract the main text from `html`, adding `text` (one block per line), `n_blocks` and `n_kept_blocks`.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    all-boilerplate pages produce empty text; long pages are not truncated. Rows are processed independently,
    without a shuffle. Existing columns are preserved unless they share a name with an output column, and
    empty input gives empty output. If `weights` is omitted, the classifier is first fitted on `pages_df`.
    """
    extract = functools.partial(
        main_text,
        weights=weights or fit_block_classifier(pages_df),
        smoothness=smoothness,
    )
    return with_struct_fields(
        pages_df,
        apply_row_udf(
            extract,
            "text string, n_blocks bigint, n_kept_blocks bigint",
            null_to_empty("html"),
        ),
    )


def main_text(html: str, weights: Features, smoothness: float) -> dict:
    elements, blocks = parse_page(html)
    log_odds = (
        math.sumprod(weights, features) + _MARKUP_LOG_ODDS[markup]
        for features, markup in extract_block_features(elements, blocks)
    )
    terminal_capacities = [round(_CAPACITY_UNITS * value) for value in log_odds]
    edges = (
        (u, v, round(_CAPACITY_UNITS * smoothness * affinity))
        for u, v, affinity in compute_block_affinities(blocks)
    )
    content_lines = [
        block.text
        for block, is_content in zip(blocks, min_cut_labels(terminal_capacities, edges))
        if is_content
    ]
    return {
        "text": "\n".join(content_lines),
        "n_blocks": len(blocks),
        "n_kept_blocks": len(content_lines),
    }


def _labelled_blocks(html: str) -> list[tuple[list[bool], bool]]:
    block_features = extract_block_features(*parse_page(html))
    return [
        (list(features), markup == "article")
        for features, markup in block_features
        if markup in ("article", "furniture")
    ]
