"""DuckDB reference queries for the Naive Bayes jobs."""

from doclabel.plans.shared_sql import NAIVE_BAYES_CTE, article_docs_cte, metrics

_PARAMETERS_CTE = f"""{article_docs_cte()}, {NAIVE_BAYES_CTE},
parameters AS (
    SELECT class AS leaning, bucket, log_prior,
        ln((coalesce(s, 0) + 1) / denominator) AS log_likelihood
    FROM (SELECT *, unnest(range(20000))::INTEGER AS bucket FROM classes)
    LEFT JOIN sums USING (class, bucket)
)"""

TRAIN_NAIVE_BAYES = f"WITH {_PARAMETERS_CTE} SELECT * FROM parameters"

PREDICT_NAIVE_BAYES = f"""
WITH {article_docs_cte()}, {NAIVE_BAYES_CTE}
SELECT id AS article_id, label AS leaning, prediction AS predicted, confidence FROM predictions
"""

_SEARCH_DOCS = article_docs_cte(
    trials="[0.1, 1, 10]::DOUBLE[]",
    split="if(lot < 6800, 'train', 'test')",
    smoothing="trial",
    where="lot < 8500",
)

TUNE_NAIVE_BAYES = f"""
WITH {_SEARCH_DOCS}, {NAIVE_BAYES_CTE}, {metrics("predictions", "trial")}
SELECT trial AS smoothing, coalesce(n_train, 0) AS n_fit, coalesce(n, 0) AS n_validation,
    f1 AS validation_f1, row_number() OVER (ORDER BY round(f1, 14) DESC, trial) = 1 AS is_best
FROM trials LEFT JOIN sizes USING (trial) LEFT JOIN metrics USING (trial)
"""

TOP_TERMS_PER_CLASS = f"""
WITH {_PARAMETERS_CTE},
words AS (
    SELECT bucket, first(term ORDER BY n DESC, term) AS token
    FROM (SELECT bucket, term, count(*) AS n FROM hashed WHERE split = 'train' GROUP BY ALL)
    GROUP BY bucket
),
margins AS (
    SELECT leaning, bucket, token, log_likelihood - max(log_likelihood) OVER (
        PARTITION BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        EXCLUDE CURRENT ROW
    ) AS margin
    FROM parameters JOIN words USING (bucket)
)
SELECT leaning,
    (row_number() OVER (PARTITION BY leaning ORDER BY round(margin, 9) DESC, bucket))::INT AS place,
    bucket, token, margin
FROM margins WHERE margin IS NOT NULL QUALIFY place <= 20
"""

EXPLAIN_MISTAKES = f"""
WITH {article_docs_cte()}, {NAIVE_BAYES_CTE},
pushes AS (
    SELECT id, label, prediction, bucket, token,
        x * (
            max(log_likelihood) FILTER (class = prediction)
                - max(log_likelihood) FILTER (class = label)
        ) AS push
    FROM predictions JOIN evidence USING (id)
    WHERE label <> prediction
    GROUP BY id, label, prediction, bucket, token, x
)
SELECT id AS article_id,
    (row_number() OVER (PARTITION BY id ORDER BY round(push, 9) DESC, bucket))::INTEGER AS place,
    label AS leaning, prediction AS predicted, bucket, token, push
FROM pushes WHERE push IS NOT NULL QUALIFY place <= 3
"""
