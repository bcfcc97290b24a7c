"""DuckDB reference queries for the evaluation jobs."""

from doclabel.plans.shared_sql import SCORED_CTE, metrics, percentage, truncate_text

_CLASS_ERRORS_CTE = f"""{SCORED_CTE},
class_errors AS (
    SELECT *, (sum(n) OVER (PARTITION BY run_id))::BIGINT AS run_n,
        (sum(wrong) OVER (PARTITION BY run_id))::BIGINT AS run_wrong
    FROM (
        SELECT run_id, leaning, count(*) AS n, count(*) FILTER (is_mistake) AS wrong
        FROM scored GROUP BY ALL
    )
)"""

_ERROR_RATE_COLUMNS = """
count(*) AS n, count(*) FILTER (is_mistake) AS mistakes, avg(is_mistake::INTEGER) AS error_rate"""

CONFUSION_COUNTS = f"""
WITH {SCORED_CTE} SELECT run_id, label, prediction, count(*) AS n FROM scored GROUP BY ALL
"""

CLASSIFICATION_METRICS = (
    f"WITH {SCORED_CTE}, {metrics('scored', 'run_id')} SELECT * FROM metrics"
)

PER_CLASS_METRICS = f"""
WITH {SCORED_CTE}, {metrics("scored", "run_id")}
SELECT run_id, class AS class_index, * EXCLUDE (run_id, class) FROM per_class
"""

CONFUSION_MATRIX = """
WITH classes AS (
    SELECT run_id, class_names, unnest(class_names) AS class_name,
        unnest(range(len(class_names)))::INTEGER AS label_index
    FROM model_runs
),
cells AS (
    SELECT grid.run_id, label_index, class_name, guess, count(log.run_id) AS n
    FROM (SELECT *, unnest(range(len(class_names))) AS guess FROM classes) AS grid
    LEFT JOIN prediction_log AS log
        ON log.run_id = grid.run_id AND log.label = label_index AND log.prediction = guess
    GROUP BY ALL
)
SELECT run_id, label_index, class_name, list(n ORDER BY guess) AS counts FROM cells GROUP BY ALL
"""

_DECODED_PREDICTIONS = """
SELECT *, class_names[nth] AS predicted, probability[nth] AS confidence
FROM (
    SELECT *, if(prediction = abs(floor(prediction)), try_cast(prediction AS INT) + 1, NULL) AS nth
    FROM prediction_log
) LEFT JOIN model_runs USING (run_id)
"""

DECODE_LABELS = f"SELECT run_id, article_id, prediction, predicted, confidence FROM ({_DECODED_PREDICTIONS})"

UNANIMOUS_MISTAKES = f"""
SELECT article_id, leaning, any_value(guess) AS predicted, count(DISTINCT run_id) AS n_models,
    min(confidence) AS lowest_confidence
FROM (SELECT *, predicted AS guess FROM ({_DECODED_PREDICTIONS}))
GROUP BY article_id, leaning
HAVING count(guess) = count(*) AND count(DISTINCT guess) = 1
    AND n_models >= 2 AND any_value(guess) <> leaning
"""

MISCLASSIFIED_ROWS = f"""
SELECT run_id, article_id, log.source, log.leaning,
    {truncate_text("clean_title", 1000)} AS clean_title,
    {truncate_text("clean_content", 1000)} AS clean_content, prediction, probability
FROM prediction_log AS log LEFT JOIN articles USING (article_id)
WHERE label <> prediction
"""

CONFIDENT_MISTAKES = f"""
WITH {SCORED_CTE},
once AS (
    SELECT * FROM scored WHERE is_mistake AND confidence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, article_id ORDER BY confidence DESC, prediction, label
    ) = 1
)
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, article_id))::INT AS place,
    article_id, label, prediction, confidence
FROM once QUALIFY place <= 10
"""

MISTAKE_SHARE = f"""
WITH {_CLASS_ERRORS_CTE}
SELECT run_id, leaning, wrong AS mistake_count, run_wrong AS total_mistakes,
    {percentage("wrong", "run_wrong")} AS mistake_percentage
FROM class_errors WHERE wrong > 0
"""

ERROR_VS_SUPPORT = f"""
WITH {_CLASS_ERRORS_CTE}
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY leaning NULLS FIRST))::INTEGER AS place,
    leaning, n AS test_count, {percentage("n", "run_n")} AS test_percentage,
    wrong AS mistake_count, {percentage("wrong", "run_wrong")} AS mistake_percentage
FROM class_errors
"""

FLAG_WEAK_CLASSES = f"""
WITH {_CLASS_ERRORS_CTE}
SELECT run_id, leaning, n / run_n AS test_share,
    coalesce(wrong / nullif(run_wrong, 0), 0) AS mistake_share,
    wrong::HUGEINT * run_n > n::HUGEINT * run_wrong AS over_represented, wrong / n AS error_rate,
    lag(wrong / n) OVER (PARTITION BY leaning ORDER BY run_id) AS previous_error_rate
FROM class_errors
"""

ERRORS_BY_SOURCE = f"""
WITH {SCORED_CTE} SELECT run_id, source, {_ERROR_RATE_COLUMNS} FROM scored GROUP BY ALL
"""

ERRORS_BY_CATEGORY = f"""
WITH {SCORED_CTE}
SELECT run_id, category, scored.leaning, {_ERROR_RATE_COLUMNS}
FROM scored LEFT JOIN articles USING (article_id) GROUP BY ALL
"""
