"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from doclabel.plans.shared_sql import (
    ANY_BLANK,
    ARTICLES_CTE,
    FEED_CTE,
    IDF_FROM_DOCS,
    NAIVE_BAYES_CTE,
    SCORED_CTE,
    COMBINED_TEXT_EXPR,
    metrics,
)

FEED_SCORES = f"""
WITH {ARTICLES_CTE}, {FEED_CTE},
docs AS (
    SELECT 0 AS trial, 20000 AS width, 1 AS smoothing, *
    FROM (
        SELECT article_id AS id, leaning AS label, split, text FROM labelled WHERE split = 'train'
        UNION ALL
        SELECT delivery_id, NULL, 'test', text FROM deliveries WHERE text <> ''
    )
),
{NAIVE_BAYES_CTE}
SELECT delivery_id, article_id, prediction AS predicted, confidence
FROM predictions JOIN deliveries ON delivery_id = id
"""

FEED_AUDIT = f"""
WITH {FEED_CTE}
SELECT coalesce(updated_at, received_at)::DATE AS audit_date, count(*) AS n,
    count(*) - count(leaning) AS null_leaning,
    count(*) - count(clean_title) AS null_title,
    count(*) - count(clean_content) AS null_content,
    count(*) FILTER ({ANY_BLANK}) AS n_blank,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (received_at > updated_at + INTERVAL 24 HOURS) AS n_late
FROM deliveries GROUP BY audit_date
"""

LATEST_VERSIONS = f"""
WITH {FEED_CTE}
SELECT article_id, delivery_id, source, leaning, text FROM latest WHERE text <> ''
"""

FEED_IDF = f"""
WITH {FEED_CTE},
docs AS (SELECT delivery_id AS id, text FROM deliveries WHERE text <> ''),
{IDF_FROM_DOCS}
"""

CURRENT_MODEL = f"""
WITH {FEED_CTE},
versions AS (
    SELECT article_id, leaning, {COMBINED_TEXT_EXPR} AS text FROM articles ANTI JOIN latest USING (article_id)
    UNION ALL
    SELECT article_id, coalesce(latest.leaning, articles.leaning), text
    FROM latest LEFT JOIN articles USING (article_id)
),
docs AS (
    SELECT 0 AS trial, article_id AS id, leaning AS label, 'train' AS split, text,
        20000 AS width, 1 AS smoothing
    FROM versions WHERE text <> '' AND leaning IN ('center-left', 'center', 'right')
),
{NAIVE_BAYES_CTE}
SELECT class AS leaning, bucket, n AS n_train, log_prior,
    ln((coalesce(s, 0) + 1) / denominator) AS log_likelihood
FROM (SELECT *, unnest(range(20000))::INTEGER AS bucket FROM classes)
LEFT JOIN sums USING (class, bucket)
"""

MONTHLY_METRICS = f"""
WITH {SCORED_CTE}, {metrics("scored", "run_id, month_start")}
SELECT run_id, month_start, n, mistakes, accuracy, f1 FROM metrics
"""
