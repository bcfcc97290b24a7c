"""DuckDB reference queries for the error report and corpus merge jobs."""

from doclabel.plans.shared_sql import (
    FEED_CTE,
    NAIVE_BAYES_CTE,
    article_docs_cte,
    split_bucket,
    percentage,
)


def _build_error_report_sql(class_col: str, docs_cte: str) -> str:
    return f"""
WITH {docs_cte}, {NAIVE_BAYES_CTE}
SELECT label AS {class_col},
    n AS test_count, {percentage("n", "sum(n) OVER ()")} AS test_percentage,
    wrong AS mistake_count, {percentage("wrong", "sum(wrong) OVER ()")} AS mistake_percentage
FROM (
    SELECT label, count(*) AS n, count(*) FILTER (label IS DISTINCT FROM prediction) AS wrong
    FROM predictions GROUP BY label
)
"""


NAIVE_BAYES_ERROR_REPORT = _build_error_report_sql("leaning", article_docs_cte())

DOCUMENTS_ERROR_REPORT = _build_error_report_sql(
    "lang",
    f"""docs AS (
        SELECT 0 AS trial, doc_id AS id, lang AS label,
            if({split_bucket("doc_id")} < 8500, 'train', 'test') AS split,
            trim(lower(text), ' ') AS text, 20000 AS width, 1 AS smoothing
        FROM documents WHERE lang IS NOT NULL AND trim(text, ' ') <> ''
    )""",
)

MERGE_FEED_INTO_ARTICLES = f"""
WITH {FEED_CTE}
SELECT article_id, source, leaning, clean_title, clean_content, 'kept' AS outcome
FROM articles ANTI JOIN latest USING (article_id)
UNION ALL
SELECT latest.article_id, latest.source, coalesce(latest.leaning, articles.leaning),
    latest.clean_title, latest.clean_content, if(articles.article_id IS NULL, 'inserted', 'updated')
FROM latest LEFT JOIN articles ON latest.article_id = articles.article_id
"""
