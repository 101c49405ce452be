"""DuckDB reference queries for `scores`."""

_TOP_K = """(
    SELECT context_id, token_id, max(logit) - max(max(logit)) OVER (PARTITION BY context_id) AS gap,
        (row_number() OVER (PARTITION BY context_id ORDER BY max(logit) DESC, token_id))::INTEGER AS token_rank
    FROM token_logits WHERE isfinite(logit)
    GROUP BY context_id, token_id
    QUALIFY token_rank <= 50
)"""

_EVALUATIONS = """(
    SELECT run_id, step, min(eval_loss) AS eval_loss FROM trainer_logs WHERE eval_loss IS NOT NULL GROUP BY ALL
)"""
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

PRUNED_DISTRIBUTIONS = f"""
SELECT context_id, token_id, token_rank, weight / sum(weight) OVER (PARTITION BY context_id) AS probability
FROM (
    SELECT *, exp(gap / 0.4) AS weight FROM {_TOP_K}
    QUALIFY coalesce(sum(weight) OVER (PARTITION BY context_id ORDER BY token_rank {_PRECEDING_ROWS_FRAME}), 0)
        < 0.95 * sum(weight) OVER (PARTITION BY context_id)
)
"""

CANDIDATES_BY_SETTING = f"""
WITH settings AS (
    SELECT temperature, unnest([0.8, 0.9, 0.95])::DOUBLE AS top_p
    FROM (SELECT unnest([0.2, 0.4, 0.7, 1.0])::DOUBLE AS temperature)
)
SELECT temperature, top_p, count(kept) AS contexts, coalesce(sum(kept), 0)::BIGINT AS kept_tokens,
    count(*) FILTER (kept = 1) AS single_choice
FROM settings
LEFT JOIN (
    SELECT temperature, top_p, context_id, count(*) AS kept
    FROM (
        SELECT *, exp(gap / temperature) AS weight
        FROM (SELECT *, unnest((SELECT list(settings) FROM settings), recursive := true) FROM {_TOP_K})
        WINDOW whole AS (PARTITION BY temperature, top_p, context_id)
        QUALIFY coalesce(sum(weight) OVER (whole ORDER BY token_rank {_PRECEDING_ROWS_FRAME}), 0) < top_p * sum(weight) OVER whole
    )
    GROUP BY ALL
) USING (temperature, top_p)
GROUP BY ALL
"""

CHECKPOINT_LOSSES = """
SELECT run_id, step, count(*) AS n_scored, avg(loss) AS eval_loss
FROM (
    SELECT run_id, step, ln(sum(exp(gap))) - max(gap) FILTER (is_label) AS loss
    FROM (
        SELECT run_id, step, context_id, bool_or(is_label) AS is_label,
            max(logit) - max(max(logit)) OVER (PARTITION BY run_id, step, context_id) AS gap
        FROM token_logits WHERE isfinite(logit)
        GROUP BY run_id, step, context_id, token_id
    )
    GROUP BY run_id, step, context_id
    HAVING count(*) FILTER (is_label) = 1
)
GROUP BY ALL
"""

IMPROVING_EVALUATIONS = f"""
SELECT run_id, step, eval_loss, printf('best_model_eval_loss_%.4f', eval_loss) AS checkpoint_name
FROM {_EVALUATIONS}
QUALIFY eval_loss < least('infinity'::DOUBLE, min(eval_loss) OVER (PARTITION BY run_id ORDER BY step {_PRECEDING_ROWS_FRAME}))
"""

LAST_AND_BEST_EVALUATIONS = f"""
SELECT run_id, count(step) AS evaluations, max(step) AS last_step, arg_max(eval_loss, step) AS last_loss,
    first(step ORDER BY eval_loss, step) FILTER (isfinite(eval_loss)) AS best_step,
    min(eval_loss) FILTER (isfinite(eval_loss)) AS best_loss,
    CASE WHEN isfinite(last_loss) THEN last_loss - best_loss END AS loss_gap
FROM (SELECT DISTINCT run_id FROM trainer_logs) LEFT JOIN {_EVALUATIONS} USING (run_id)
GROUP BY run_id
"""

LOSS_CURVES = f"""
SELECT run_id, step, eval_loss, coalesce(train_points, 0) AS train_points, train_loss
FROM {_EVALUATIONS}
LEFT JOIN (
    SELECT evaluations.run_id, evaluations.step, count(*) AS train_points, avg(loss) AS train_loss
    FROM (SELECT run_id, step, min(loss) AS loss FROM trainer_logs WHERE isfinite(loss) GROUP BY ALL) points
    ASOF JOIN {_EVALUATIONS} evaluations ON points.run_id = evaluations.run_id AND points.step <= evaluations.step
    GROUP BY ALL
) USING (run_id, step)
"""
