"""DuckDB reference queries for the CSV jobs."""

from doclabel.news import ARTICLE_SCHEMA
from doclabel.plans.shared_sql import ANY_BLANK, COMBINED_TEXT_EXPR, split_bucket

# Maps each Spark type to its DuckDB type and the regex that valid values must match.
_TYPE_PATTERNS = {
    "int": ("INTEGER", r"[+-]?\d+"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"),
}


def _try_cast_sql(expr: str, spark_type: str) -> str:
    if spark_type == "string":
        return expr
    duckdb_type, pattern = _TYPE_PATTERNS[spark_type]
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {duckdb_type}), NULL)"


_TYPED_FIELDS = ", ".join(
    f"{_try_cast_sql(f'fields[{ordinal}]', field.dataType.simpleString())} AS {field.name}"
    for ordinal, field in enumerate(ARTICLE_SCHEMA, start=1)
)

_RECORDS_CTE = rf"""
lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) = 1 AS is_header
    FROM (
        SELECT file_id, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') AS found
        FROM article_files
    )
),
split_lines AS (
    SELECT file_id, is_header, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda raw: nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
    ) AS fields
    FROM lines
),
typed AS (
    SELECT file_id, len(fields) AS n_fields, {_TYPED_FIELDS} FROM split_lines WHERE NOT is_header
),
records AS (SELECT *, {COMBINED_TEXT_EXPR} AS text, {split_bucket("article_id")} AS lot FROM typed)"""

TYPED_RECORDS = f"WITH {_RECORDS_CTE} SELECT * EXCLUDE (file_id, n_fields) FROM typed"

COLUMN_TYPES = f"""
WITH {_RECORDS_CTE},
cells AS (
    SELECT is_header, unnest(fields) AS cell, generate_subscripts(fields, 1)::INTEGER AS ordinal
    FROM split_lines
),
fitting AS (
    SELECT ordinal, CASE count(*)
        WHEN count({_try_cast_sql("cell", "int")}) THEN 'int'
        WHEN count({_try_cast_sql("cell", "bigint")}) THEN 'bigint'
        WHEN count({_try_cast_sql("cell", "double")}) THEN 'double'
        WHEN count({_try_cast_sql("cell", "timestamp_ntz")}) THEN 'timestamp'
    END AS narrowest
    FROM cells WHERE NOT is_header AND cell IS NOT NULL GROUP BY ordinal
)
SELECT DISTINCT ordinal, cell AS column_name, coalesce(narrowest, 'string') AS data_type
FROM cells LEFT JOIN fitting USING (ordinal) WHERE is_header
"""

RECORD_AUDIT = f"""
WITH {_RECORDS_CTE}
SELECT leaning, count(*) AS n_records,
    count(*) - count(clean_title) AS null_title,
    count(*) - count(clean_content) AS null_content,
    count(*) FILTER ({ANY_BLANK}) AS n_blank,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (text <> '' AND article_id IS NULL) AS n_no_id,
    count(*) FILTER (text <> '' AND lot < 8500) AS n_train,
    count(*) FILTER (text <> '' AND lot >= 8500) AS n_test
FROM records GROUP BY leaning
"""

VERDICTS_BY_FILE = f"""
WITH {_RECORDS_CTE},
verdicts AS (
    SELECT file_id, CASE
        WHEN n_fields <> {len(ARTICLE_SCHEMA)} THEN 'malformed'
        WHEN article_id IS NULL THEN 'bad_id'
        WHEN leaning NOT IN ('center-left', 'center', 'right') THEN 'unknown_label'
        WHEN text = '' THEN 'empty_text'
        ELSE 'accepted'
    END AS verdict
    FROM records
)
SELECT file_id, count(verdict) AS n_records,
    count(*) FILTER (verdict = 'malformed') AS n_malformed,
    count(*) FILTER (verdict = 'bad_id') AS n_bad_id,
    count(*) FILTER (verdict = 'unknown_label') AS n_unknown_label,
    count(*) FILTER (verdict = 'empty_text') AS n_empty_text,
    count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM article_files LEFT JOIN verdicts USING (file_id) GROUP BY file_id
"""

PREPARED_TEXT = f"""
WITH {_RECORDS_CTE} SELECT article_id, source, leaning, text FROM records WHERE text <> ''
"""
