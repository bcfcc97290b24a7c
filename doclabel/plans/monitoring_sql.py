"""DuckDB reference queries for the monitoring jobs."""

from doclabel.plans.shared_sql import SCORED_CTE

CONFIDENCE_CALIBRATION = f"""
WITH {SCORED_CTE}
SELECT run_id, least(floor(10 * confidence), 9)::INTEGER AS band, count(*) AS n,
    avg(confidence) AS mean_confidence, avg((NOT is_mistake)::INTEGER) AS accuracy
FROM scored WHERE confidence IS NOT NULL GROUP BY ALL
"""

CONFIDENCE_THRESHOLDS = f"""
WITH {SCORED_CTE}
SELECT run_id, threshold, count(*) AS n, avg((confidence >= threshold)::INTEGER) AS coverage,
    avg((NOT is_mistake)::INTEGER) FILTER (confidence >= threshold) AS kept_accuracy,
    avg((confidence < threshold)::INTEGER) FILTER (is_mistake) AS mistakes_caught
FROM (SELECT *, unnest([0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]::DOUBLE[]) AS threshold FROM scored)
WHERE confidence IS NOT NULL GROUP BY run_id, threshold
"""

PAIRED_RUN_COMPARISON = f"""
WITH {SCORED_CTE},
verdicts AS (SELECT run_id, article_id, NOT bool_or(is_mistake) AS ok FROM scored GROUP BY ALL)
SELECT *, (only_b_right - only_a_right) / n_shared AS accuracy_gain
FROM (
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared,
        count(*) FILTER (a.ok AND b.ok) AS both_right,
        count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
        count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
        count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
    FROM verdicts AS a JOIN verdicts AS b ON a.article_id = b.article_id AND a.run_id < b.run_id
    GROUP BY ALL
)
"""

SOURCE_LEANING_PROFILE = """
SELECT run_id, source, class_index, class_name, count(*) AS n,
    avg((prediction = class_index)::INTEGER) AS predicted_share,
    avg((label = class_index)::INTEGER) AS labelled_share
FROM prediction_log JOIN (
    SELECT run_id, unnest(class_names) AS class_name,
        unnest(range(len(class_names)))::INTEGER AS class_index
    FROM model_runs
) USING (run_id)
GROUP BY ALL
"""

# Drift is the total variation distance between two distributions: 1 minus their overlap.
PREDICTION_DRIFT = """
WITH shares AS (
    SELECT *, k / sum(k) OVER (PARTITION BY run_id, month_start) AS part
    FROM (
        SELECT run_id, date_trunc('month', scored_at)::DATE AS month_start, prediction,
            count(*) AS k
        FROM prediction_log GROUP BY ALL
    )
),
calendar AS (
    SELECT run_id, month_start, sum(k)::BIGINT AS n,
        lag(month_start) OVER (PARTITION BY run_id ORDER BY month_start) AS previous_month
    FROM shares GROUP BY run_id, month_start
)
SELECT calendar.*,
    if(previous_month IS NULL, NULL, 1 - sum(least(own.part, coalesce(prior.part, 0)))) AS drift
FROM calendar JOIN shares AS own USING (run_id, month_start)
LEFT JOIN shares AS prior
    ON prior.run_id = own.run_id AND prior.month_start = previous_month
        AND prior.prediction = own.prediction
GROUP BY calendar.run_id, calendar.month_start, n, previous_month
"""

RUN_LEADERBOARD = """
WITH standing AS (
    SELECT experiment_id, run, model,
        if(accuracy BETWEEN 0 AND 1, accuracy, NULL) AS accuracy,
        if(f1 BETWEEN 0 AND 1, f1, NULL) AS f1,
        if(weighted_precision BETWEEN 0 AND 1, weighted_precision, NULL) AS weighted_precision,
        if(weighted_recall BETWEEN 0 AND 1, weighted_recall, NULL) AS weighted_recall
    FROM run_log
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY experiment_id, run, model)
)
SELECT *,
    accuracy - lag(accuracy) OVER history AS accuracy_delta,
    f1 - lag(f1) OVER history AS f1_delta,
    weighted_precision - lag(weighted_precision) OVER history AS precision_delta,
    weighted_recall - lag(weighted_recall) OVER history AS recall_delta,
    f1 - max(f1) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f1_vs_best,
    (row_number() OVER (
        PARTITION BY experiment_id ORDER BY f1 DESC NULLS LAST, run, model
    ))::INTEGER AS place
FROM standing
WINDOW history AS (PARTITION BY experiment_id, model ORDER BY run)
"""

RUN_LOG_CHECKS = """
SELECT * FROM (
    SELECT entry_id, experiment_id,
        accuracy + f1 + weighted_precision + weighted_recall IS NULL AS incomplete,
        coalesce(
            least(accuracy, f1, weighted_precision, weighted_recall) < 0
                OR greatest(accuracy, f1, weighted_precision, weighted_recall) > 1,
            false
        ) AS out_of_range,
        coalesce(accuracy <> weighted_recall, false) AS recall_mismatch,
        (
            SELECT min(other.entry_id) FROM run_log AS other
            WHERE other.experiment_id = own.experiment_id AND other.entry_id < own.entry_id
                AND (other.run <> own.run OR other.model <> own.model)
                AND other.accuracy = own.accuracy AND other.f1 = own.f1
                AND other.weighted_precision = own.weighted_precision
                AND other.weighted_recall = own.weighted_recall
        ) AS copied_from
    FROM run_log AS own
)
WHERE incomplete OR out_of_range OR recall_mismatch OR copied_from IS NOT NULL
"""

CLASS_RANKING_QUALITY = """
WITH entries AS (
    SELECT run_id, label, unnest(probability) AS score,
        (generate_subscripts(probability, 1) - 1)::INTEGER AS class_index
    FROM prediction_log WHERE label IS NOT NULL
),
ranked AS (
    SELECT run_id, class_index, label = class_index AS is_positive,
        (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
        avg((label = class_index)::INTEGER) OVER falling AS share_positive
    FROM entries WHERE score BETWEEN 0 AND 1
    WINDOW rising AS (PARTITION BY run_id, class_index ORDER BY score),
        falling AS (PARTITION BY run_id, class_index ORDER BY score DESC)
)
SELECT run_id, class_index,
    count(*) FILTER (is_positive) AS n_positive, count(*) FILTER (NOT is_positive) AS n_negative,
    (sum(middle_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_auc,
    avg(share_positive) FILTER (is_positive) AS average_precision
FROM ranked GROUP BY run_id, class_index
"""
