"""DuckDB reference queries for the Naive Bayes experiments."""

from doclabel.plans.shared_sql import (
    NAIVE_BAYES_CTE,
    NAIVE_BAYES_FROM_HASHED_CTE,
    article_docs_cte,
    hashed_terms_cte,
    split_bucket,
    metrics,
)


def _build_report_sql(
    trial_alias: str,
    docs_cte: str,
    measures: str = "accuracy, f1",
    model: str = NAIVE_BAYES_CTE,
) -> str:
    return f"""
WITH {docs_cte}, {model}, {metrics("predictions", "trial")}
SELECT trial AS {trial_alias}, coalesce(n_train, 0) AS n_train, coalesce(n, 0) AS n_test, {measures}
FROM trials LEFT JOIN sizes USING (trial) LEFT JOIN metrics USING (trial)
"""


SWEEP_SPLIT_RATIOS = _build_report_sql(
    "train_percent",
    article_docs_cte(
        trials="[80, 85, 90]", split="if(lot < 100 * trial, 'train', 'test')"
    ),
    measures="accuracy, f1, weighted_precision, weighted_recall",
)

LEARNING_CURVE = _build_report_sql(
    "percent_used",
    article_docs_cte(
        trials="[10, 20, 40, 70, 100]", where="split = 'test' OR lot < 85 * trial"
    ),
)

CROSS_VALIDATE = _build_report_sql(
    "fold",
    article_docs_cte(
        trials="[0, 1, 2, 3, 4]", split="if(lot // 2000 = trial, 'test', 'train')"
    ),
)

FEATURE_WIDTH_SWEEP = _build_report_sql(
    "num_features", article_docs_cte(trials="[5000, 20000, 80000]", width="trial")
)

TITLE_ABLATION = _build_report_sql(
    "text_used",
    article_docs_cte(
        trials="['both', 'title', 'content']",
        text="""trim(lower(
            CASE trial WHEN 'title' THEN clean_title WHEN 'content' THEN clean_content ELSE text END
        ), ' ')""",
    ),
)

STOP_WORD_ABLATION = _build_report_sql(
    "stop_words_removed",
    article_docs_cte(trials="[true, false]"),
    model=f"{hashed_terms_cte(filtered='trial')}, {NAIVE_BAYES_FROM_HASHED_CTE}",
)

_SPLIT_KEY = "if(trial = 'source', source, article_id::VARCHAR)"

UNSEEN_SOURCE_EVALUATION = _build_report_sql(
    "split_key",
    article_docs_cte(
        trials="['article_id', 'source']",
        split=f"if({split_bucket(_SPLIT_KEY)} < 8500, 'train', 'test')",
        where="source IS NOT NULL",
    ),
)

_DATED_DOCS = article_docs_cte(
    split="if(published_at < TIMESTAMP '2024-07-01', 'train', 'test')",
    where="published_at IS NOT NULL",
)

FORWARD_IN_TIME_EVALUATION = f"""
WITH {_DATED_DOCS}, {NAIVE_BAYES_CTE},
dated AS (
    SELECT date_trunc('month', published_at)::DATE AS month_start, label, prediction
    FROM predictions JOIN articles ON article_id = id
),
{metrics("dated", "month_start")}
SELECT month_start, n AS n_test, accuracy, f1 FROM metrics
"""
