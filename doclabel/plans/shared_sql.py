"""SQL fragments shared by the DuckDB reference queries, mostly common table expressions (CTEs)."""

COMBINED_TEXT_EXPR = "trim(lower(concat_ws(' ', clean_title, clean_content)), ' ')"
ANY_BLANK = "(trim(clean_title, ' ') = '' OR trim(clean_content, ' ') = '')"


def split_bucket(key: str) -> str:
    return f"(('0x' || md5('42:' || {key})[:8])::BIGINT % 10000)::INTEGER"


def truncate_text(text: str, max_length: int) -> str:
    return rf"left(regexp_replace({text}, '[\r\n]+', ' ', 'g'), {max_length})"


def tokens(text: str) -> str:
    separator = r"[ \t\n\x0B\f\r]"
    stripped = f"nullif(regexp_replace({text}, '{separator}+$', ''), '')"
    return f"coalesce(string_split_regex({stripped}, '{separator}'), [])"


def percentage(numerator: str, denominator: str) -> str:
    """Build a percentage expression rounded half-up to two decimal places.

    Rounds the double's decimal representation to match Spark; DuckDB would otherwise round its
    binary value.
    """
    decimal_expr = (
        f"(({numerator}) / nullif({denominator}, 0) * 100)::VARCHAR::DECIMAL(38, 20)"
    )
    return f"coalesce(round({decimal_expr}, 2)::DOUBLE, 0)"


# Defines ``texts`` (articles with non-empty text) and ``labelled`` (the subset with a label).
ARTICLES_CTE = f"""
texts AS (
    SELECT * FROM (
        SELECT *, {COMBINED_TEXT_EXPR} AS text, {split_bucket("article_id")} AS lot,
            if(lot < 8500, 'train', 'test') AS split
        FROM articles
    ) WHERE text <> ''
),
labelled AS (SELECT * FROM texts WHERE leaning IS NOT NULL)"""

# Defines ``deliveries`` (the deduplicated feed) and ``latest`` (each article's latest version).
FEED_CTE = f"""
deliveries AS (SELECT DISTINCT *, {COMBINED_TEXT_EXPR} AS text FROM article_feed),
latest AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY article_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC
    ) = 1
)"""


def terms_cte(filtered: str = "true") -> str:
    """Build the ``terms`` CTE from ``docs.text``, removing stop words where ``filtered`` holds."""
    return f"""
terms AS (
    SELECT * FROM (SELECT * EXCLUDE (text), unnest({tokens("text")}) AS term FROM docs)
    WHERE NOT ({filtered} AND term IN (SELECT lower(word) FROM stop_words))
)"""


# Computes the signed 32-bit MurmurHash3 (seed 42) of each distinct term in ``terms``.
TERM_HASHES_CTE = """
term_blocks AS (
    SELECT term, strlen(term)::UBIGINT AS size, list_transform(
        list_transform(range(0, length(digits) + 1, 8), lambda i: (
            '0x0' || digits[i + 7:i + 8] || digits[i + 5:i + 6]
                || digits[i + 3:i + 4] || digits[i + 1:i + 2]
        )::UBIGINT * 3432918353 % 4294967296),
        lambda k: (k * 32768 % 4294967296 + k // 131072) * 461845907 % 4294967296
    ) AS blocks
    FROM (SELECT DISTINCT term, hex(encode(term)) AS digits FROM terms)
),
term_states AS MATERIALIZED (
    SELECT term, xor(xor(blocks[-1], size), list_reduce(
        list_prepend(42::UBIGINT, array_pop_back(blocks)),
        lambda h, k:
            ((xor(h, k) * 8192 % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296
    )) AS h0
    FROM term_blocks
),
term_hashes AS (
    SELECT term,
        xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
        (xor(h2, h2 >> 16)::BIGINT + 2147483648) % 4294967296 - 2147483648 AS signed
    FROM term_states
)"""


def hashed_terms_cte(width: str = "20000", filtered: str = "true") -> str:
    """Build the ``hashed`` CTE from ``docs``: one row per term occurrence, with its ``bucket``."""
    return f"""{terms_cte(filtered)}, {TERM_HASHES_CTE},
hashed AS (
    SELECT terms.*, ((signed % {width} + {width}) % {width})::INTEGER AS bucket
    FROM terms JOIN term_hashes USING (term)
)"""


# Computes the IDF of every hash bucket from ``docs(id, text)``.
IDF_FROM_DOCS = f"""{hashed_terms_cte()}
SELECT b::INTEGER AS bucket, count(DISTINCT id) AS doc_freq,
    ln(((SELECT count(*) FROM docs) + 1) / (count(DISTINCT id) + 1)) AS idf
FROM range(20000) AS buckets(b) LEFT JOIN hashed ON hashed.bucket = b
GROUP BY b"""

# Fits one Naive Bayes model per trial and defines ``predictions`` for its test rows.
# Requires ``docs(trial, id, label, split, text, width, smoothing)`` and its ``hashed`` terms.
NAIVE_BAYES_FROM_HASHED_CTE = """
tf AS (
    SELECT trial, id, label, split, bucket, count(*) AS tf, min(term) AS token
    FROM hashed GROUP BY ALL
),
sizes AS (SELECT trial, count(*) FILTER (split = 'train') AS n_train FROM docs GROUP BY ALL),
doc_freqs AS (
    SELECT trial, bucket, count(*) AS doc_freq FROM tf WHERE split = 'train' GROUP BY ALL
),
features AS (
    SELECT tf.*, tf.tf * ln((n_train + 1) / (coalesce(doc_freq, 0) + 1)) AS x
    FROM tf JOIN sizes USING (trial) LEFT JOIN doc_freqs USING (trial, bucket)
),
sums AS (
    SELECT trial, label AS class, bucket, sum(x) AS s
    FROM features WHERE split = 'train' GROUP BY ALL
),
classes AS (
    SELECT trial, class, n, smoothing, coalesce(total, 0) + width * smoothing AS denominator,
        ln((n + smoothing) / sum(n + smoothing) OVER (PARTITION BY trial)) AS log_prior
    FROM (
        SELECT trial, label AS class, width, smoothing::DOUBLE AS smoothing, count(*) AS n
        FROM docs WHERE split = 'train' GROUP BY ALL
    ) LEFT JOIN (SELECT trial, class, sum(s) AS total FROM sums GROUP BY ALL) USING (trial, class)
),
evidence AS (
    SELECT trial, id, class, bucket, token, x,
        ln((coalesce(s, 0) + smoothing) / denominator) AS log_likelihood
    FROM features JOIN classes USING (trial) LEFT JOIN sums USING (trial, class, bucket)
    WHERE split = 'test'
),
scores AS (
    SELECT trial, id, label, class, n, log_prior + coalesce(weight, 0) AS score
    FROM docs LEFT JOIN classes USING (trial) LEFT JOIN (
        SELECT trial, id, class, sum(x * log_likelihood) AS weight FROM evidence GROUP BY ALL
    ) USING (trial, id, class)
    WHERE split = 'test'
),
predictions AS (
    SELECT trial, id, label, first(class ORDER BY score DESC, n DESC, class) AS prediction,
        1 / sum(exp(score - best)) AS confidence
    FROM (SELECT *, max(score) OVER (PARTITION BY trial, id) AS best FROM scores)
    GROUP BY ALL
)"""

NAIVE_BAYES_CTE = f"{hashed_terms_cte('width')}, {NAIVE_BAYES_FROM_HASHED_CTE}"


def article_docs_cte(
    trials: str = "[0]",
    split: str = "split",
    text: str = "text",
    width: str = "20000",
    smoothing: str = "1",
    where: str = "true",
) -> str:
    """Build the ``docs`` CTE for `NAIVE_BAYES_CTE`: one row per labelled article and trial."""
    return f"""{ARTICLES_CTE},
trials AS (SELECT unnest({trials}) AS trial),
docs AS (
    SELECT trial, article_id AS id, leaning AS label, {split} AS split, {text} AS text,
        {width} AS width, {smoothing} AS smoothing
    FROM (SELECT *, unnest({trials}) AS trial FROM labelled) WHERE {where}
)"""


def metrics(source: str, group_cols: str) -> str:
    """Build the ``per_class`` and ``metrics`` CTEs from ``label`` and ``prediction`` columns."""
    return f"""
per_class AS (
    SELECT {group_cols}, class, sum(t)::BIGINT AS n_true, sum(p)::BIGINT AS n_predicted,
        sum(c)::BIGINT AS n_correct,
        coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
        coalesce(n_correct / nullif(n_true, 0), 0) AS class_recall,
        coalesce(
            2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0
        ) AS class_f1
    FROM (
        SELECT {group_cols}, label AS class, 1 AS t, 0 AS p, if(label = prediction, 1, 0) AS c FROM {source}
        UNION ALL
        SELECT {group_cols}, prediction, 0, 1, 0 FROM {source} WHERE prediction IS NOT NULL
    ) GROUP BY {group_cols}, class
),
metrics AS (
    SELECT {group_cols}, sum(n_true)::BIGINT AS n, (sum(n_true) - sum(n_correct))::BIGINT AS mistakes,
        sum(n_correct) / nullif(sum(n_predicted), 0) AS accuracy,
        sum(n_true * class_f1) / nullif(sum(n_predicted), 0) AS f1,
        sum(n_true * class_precision) / nullif(sum(n_predicted), 0) AS weighted_precision,
        sum(n_true * class_recall) / nullif(sum(n_predicted), 0) AS weighted_recall
    FROM per_class GROUP BY {group_cols}
)"""


# Defines ``scored`` (the labelled rows of the prediction log).
SCORED_CTE = """
scored AS (
    SELECT *, label <> prediction AS is_mistake,
        date_trunc('month', scored_at)::DATE AS month_start,
        if(list_max(probability) BETWEEN 0 AND 1, list_max(probability), NULL) AS confidence
    FROM prediction_log WHERE label IS NOT NULL
)"""
