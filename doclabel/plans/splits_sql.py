"""DuckDB reference queries for the train/test split, class weight and label index jobs."""

from doclabel.plans.shared_sql import ARTICLES_CTE, percentage

_TRAINING_CLASSES_CTE = f"""{ARTICLES_CTE},
training_classes AS (
    SELECT leaning, n, sum(n) OVER () / (count(*) OVER () * n) AS weight,
        (row_number() OVER (ORDER BY n DESC, leaning) - 1)::DOUBLE AS label
    FROM (SELECT leaning, count(*) AS n FROM labelled WHERE split = 'train' GROUP BY leaning)
)"""

KEYED_SPLIT = f"WITH {ARTICLES_CTE} SELECT article_id, lot, split FROM texts"

SPLIT_CLASS_SHARES = f"""
WITH {ARTICLES_CTE}
SELECT *, {percentage("n", "split_total")} AS percentage
FROM (
    SELECT split, leaning, count(*) AS n,
        (sum(count(*)) OVER (PARTITION BY split))::BIGINT AS split_total
    FROM labelled GROUP BY split, leaning
)
"""

CLASS_WEIGHTS = (
    f"WITH {_TRAINING_CLASSES_CTE} SELECT leaning, n, weight FROM training_classes"
)

ATTACH_CLASS_WEIGHTS = f"""
WITH {_TRAINING_CLASSES_CTE}
SELECT article_id, leaning, weight AS class_weight
FROM labelled JOIN training_classes USING (leaning) WHERE split = 'train'
"""

INDEX_LABELS = f"""
WITH {_TRAINING_CLASSES_CTE}
SELECT article_id, split, leaning, label FROM labelled LEFT JOIN training_classes USING (leaning)
"""
