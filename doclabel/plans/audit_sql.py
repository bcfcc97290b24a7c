"""DuckDB reference queries for the audit jobs."""

from doclabel.plans.shared_sql import (
    ANY_BLANK,
    ARTICLES_CTE,
    COMBINED_TEXT_EXPR,
    truncate_text,
)

PREVIEW_TEXT = f"""
SELECT (row_number() OVER (ORDER BY article_id))::INTEGER AS place, article_id, source, leaning,
    title, {truncate_text("content", 500)} AS content,
    {truncate_text("clean_content", 500)} AS clean_content
FROM articles ORDER BY article_id LIMIT 5
"""

NULL_COUNTS = """
SELECT unnest(['leaning', 'clean_title', 'clean_content']) AS column_name,
    n_rows - unnest(filled) AS null_count, n_rows,
    (SELECT count(*) FROM (DESCRIBE articles))::INTEGER AS n_columns
FROM (
    SELECT count(*) AS n_rows, [count(leaning), count(clean_title), count(clean_content)] AS filled
    FROM articles
)
"""

BLANK_ROWS = f"""
SELECT article_id, source, leaning, clean_title, clean_content FROM articles WHERE {ANY_BLANK}
"""

COMBINE_TEXT = (
    f"WITH {ARTICLES_CTE} SELECT article_id, source, leaning, text FROM texts"
)

CLASS_DISTRIBUTION = f"""
SELECT (row_number() OVER (ORDER BY n DESC, leaning NULLS LAST))::INTEGER AS place, *
FROM (
    SELECT leaning, count(*) AS n_all, count(*) FILTER ({COMBINED_TEXT_EXPR} <> '') AS n
    FROM articles GROUP BY leaning
)
"""

SOURCE_LABEL_PURITY = """
SELECT source, sum(k)::BIGINT AS n, count(*) AS n_leanings,
    first(leaning ORDER BY k DESC, leaning) AS top_leaning, max(k) AS top_count,
    max(k) / sum(k) AS purity
FROM (SELECT source, leaning, count(*) AS k FROM articles WHERE leaning IS NOT NULL GROUP BY ALL)
GROUP BY source
"""
