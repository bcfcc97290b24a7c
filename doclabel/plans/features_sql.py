"""DuckDB reference queries for the feature extraction and vocabulary jobs."""

from doclabel.plans.shared_sql import (
    ARTICLES_CTE,
    FEED_CTE,
    IDF_FROM_DOCS,
    NAIVE_BAYES_CTE,
    article_docs_cte,
    hashed_terms_cte,
    terms_cte,
    tokens,
)

TOKENIZE = f"""
WITH {ARTICLES_CTE}
SELECT article_id, {tokens("text")} AS words, len(words)::INTEGER AS n_words FROM texts
"""

REMOVE_STOP_WORDS = f"""
SELECT article_id, filtered_words, (n_words - len(filtered_words))::INTEGER AS n_removed
FROM (
    SELECT *, list_filter(words, lambda word: NOT list_contains(unwanted, word)) AS filtered_words
    FROM (
        SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS unwanted
        FROM ({TOKENIZE})
    )
)
"""

HASHED_TF = f"""
WITH {ARTICLES_CTE}, docs AS (SELECT article_id, text FROM texts), {hashed_terms_cte()}
SELECT article_id, bucket, count(*) AS tf FROM hashed GROUP BY ALL
"""

FIT_IDF = f"""
WITH {ARTICLES_CTE},
docs AS (SELECT article_id AS id, text FROM labelled WHERE split = 'train'),
{IDF_FROM_DOCS}
"""

TFIDF_FEATURES = f"""
WITH {article_docs_cte()}, {NAIVE_BAYES_CTE}
SELECT id AS article_id, bucket, split, x AS tfidf FROM features
"""

HASH_COLLISIONS = f"""
WITH {ARTICLES_CTE}, docs AS (SELECT article_id, text FROM texts), {hashed_terms_cte()}
SELECT tokens_in_bucket, count(*) AS n_buckets
FROM (
    SELECT count(DISTINCT term) AS tokens_in_bucket
    FROM range(20000) AS buckets(b) LEFT JOIN hashed ON bucket = b GROUP BY b
)
GROUP BY ALL
"""

VOCABULARY_DRIFT = f"""
WITH {ARTICLES_CTE}, {FEED_CTE},
docs AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, text
    FROM deliveries WHERE text <> ''
    UNION ALL
    SELECT NULL, text FROM labelled WHERE split = 'train'
),
{terms_cte()},
weekly AS (
    SELECT week_start, count(*) AS seen,
        count(*) FILTER (term NOT IN (SELECT term FROM terms WHERE week_start IS NULL)) AS unseen
    FROM terms GROUP BY week_start
)
SELECT week_start, n_deliveries, coalesce(seen, 0) AS n_tokens, coalesce(unseen, 0) AS n_unknown,
    unseen / seen AS unknown_share
FROM (SELECT week_start, count(*) AS n_deliveries FROM docs GROUP BY ALL)
LEFT JOIN weekly USING (week_start)
WHERE week_start IS NOT NULL
"""
