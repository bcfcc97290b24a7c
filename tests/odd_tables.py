"""Small news tables full of edge-case rows. All text, including corrupt text, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from doclabel.news import ARTICLE_SCHEMA

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
REAL = pa.float64()
TIME = pa.timestamp("us")
METRIC_COLUMNS = ("accuracy", "f1", "weighted_precision", "weighted_recall")

SCHEMAS = {
    "articles": to_arrow_schema(ARTICLE_SCHEMA),
    "article_files": pa.schema(
        {"file_id": LONG, "file_name": TEXT, "delivered_at": TIME, "csv_text": TEXT}
    ),
    "article_feed": pa.schema(
        {"delivery_id": LONG, "article_id": LONG}
        | dict.fromkeys(["source", "leaning", "clean_title", "clean_content"], TEXT)
        | {"updated_at": TIME, "received_at": TIME}
    ),
    "prediction_log": pa.schema(
        {"run_id": LONG, "article_id": LONG, "source": TEXT, "leaning": TEXT}
        | {
            "label": REAL,
            "prediction": REAL,
            "probability": pa.list_(REAL),
            "scored_at": TIME,
        }
    ),
    "model_runs": pa.schema(
        {"run_id": LONG, "model": TEXT, "class_names": pa.list_(TEXT)}
    ),
    "run_log": pa.schema(
        {"entry_id": LONG, "experiment_id": LONG, "run": INT, "model": TEXT}
        | dict.fromkeys(METRIC_COLUMNS, REAL)
    ),
    "stop_words": pa.schema({"word": TEXT}),
    "documents": pa.schema({"doc_id": LONG, "text": TEXT, "lang": TEXT}),
}

CLASS_KEYWORDS = {
    "center-left": ["welfare", "climate", "union", "Équité"],
    "center": ["budget", "treaty", "panel", "центр"],
    "right": ["border", "tariff", "liberty", "右翼"],
}
COMMON_WORDS = [
    "The",
    "the.",
    "of",
    "ÜBER",
    "a\xa0b",
    "x\u2003y",
    "🙂",
    "c:\\",
    'say "no",',
    "NULL",
]
SEPARATORS = [" "] * 12 + ["  ", "\t", "\n", "\r\n", "\x0b", "\f"]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "  ",
    "\n",
    "\xa0",
    " \t ",
    "the OF",
    "\nleading",
    "trailing \n\n",
]
SOURCES = (
    ["Hub"] * 6 + ["hub", " Hub", "Écho", "", None] + [f"Outlet {n}" for n in range(12)]
)
START_TIME = datetime(2024, 1, 1)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the rows of every table. Non-unique keys have a hot key with about 1/3 of rows."""
    rng = random.Random(7)
    ids = [-(2**63), -5, 0, *range(3, 720, 2), 2**63 - 1]
    articles = [_make_article(rng, article_id) for article_id in ids]
    articles[10]["clean_content"] = "tariff border liberty " * 6000
    # ID 0 hashes to the test split and ID 3 to the train split; these classes have no other rows.
    articles[2].update(leaning="only tested", clean_title="budget")
    articles[3].update(leaning="only trained", clean_title="panel")
    return {
        "articles": articles,
        "article_files": _files(rng),
        "article_feed": _make_feed(rng),
        "prediction_log": _make_predictions(rng),
        "model_runs": [
            {
                "run_id": 1,
                "model": "logistic",
                "class_names": ["center-left", "center", "right"],
            },
            {
                "run_id": 2,
                "model": "logistic",
                "class_names": ["right", "center-left", "center"],
            },
            {"run_id": 3, "model": "naive_bayes", "class_names": ["center", None]},
            {"run_id": 4, "model": "logistic", "class_names": []},
            {
                "run_id": 5,
                "model": "logistic",
                "class_names": ["right", "center", "right", "left"],
            },
            {"run_id": 6, "model": "logistic", "class_names": ["center", "right"]},
        ],
        "run_log": _make_run_log(rng),
        "stop_words": [{"word": word} for word in ("the", "OF", "Über", "it's")],
        "documents": [
            {
                "doc_id": row["article_id"],
                "text": row["clean_content"],
                "lang": row["leaning"],
            }
            for row in articles
        ],
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def format_csv_record(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _text(rng: random.Random, leaning: str | None, n_words: int) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TEXTS)
    all_keywords = [word for words in CLASS_KEYWORDS.values() for word in words]
    pool = CLASS_KEYWORDS.get(leaning, []) * 2 + all_keywords + COMMON_WORDS
    pool += [f"w{rng.randrange(900)}" for _ in range(6)]
    return "".join(rng.choice(pool) + rng.choice(SEPARATORS) for _ in range(n_words))


def _random_timestamp(rng: random.Random, days: int) -> datetime:
    return START_TIME + timedelta(hours=6 * rng.randrange(4 * days))


def _make_article(rng: random.Random, article_id) -> dict:
    leanings = [*CLASS_KEYWORDS, None, "Center", ""]
    leaning = rng.choices(leanings, weights=[50, 25, 15, 6, 2, 2])[0]
    return {
        "article_id": article_id,
        "source": rng.choice(SOURCES),
        "leaning": leaning,
        "title": _text(rng, leaning, 3),
        "content": _text(rng, leaning, 120),
        "clean_title": _text(rng, leaning, 3),
        "clean_content": _text(rng, leaning, 20),
        "published_at": _random_timestamp(rng, 300) if rng.random() < 0.95 else None,
        "collected_at": _random_timestamp(rng, 300),
        "category": rng.choice(["economy", "Economy", "sport", None]),
        "category_score": rng.choice([1, 0.25, 1e-7]),
        "bertopic_topic": rng.randrange(-1, 5),
        "topic_score": rng.choice([0.5, None]),
    }


def _files(rng: random.Random) -> list[dict]:
    def make_record() -> str:
        invalid_ids = [None, "n/a", "1.0", " 12", 2**63]
        article_id = (
            rng.choice(invalid_ids) if rng.random() < 0.1 else rng.randrange(500)
        )
        row = _make_article(rng, article_id)
        row["published_at"] = rng.choice(
            [START_TIME, START_TIME, "unknown", "2024-02-30 10:00:00"]
        )
        row["flesch_reading_ease"] = rng.choice([3, -(2**40)])
        row["flesch_kincaid_grade"] = rng.choice([7.5, "n/a"])
        fields = [row.get(name) for name in ARTICLE_SCHEMA.names]
        fields = [
            value.replace("\r", "") if isinstance(value, str) else value
            for value in fields
        ]
        variants = [
            fields,
            fields[:7],
            fields[:3],
            fields[:33],
            [*fields, "extra"],
            [*fields, None],
        ]
        return format_csv_record(rng.choices(variants, weights=[30, 1, 1, 1, 1, 1])[0])

    def make_csv_text(
        n_records: int, line_endings: list[str], trailing_newline: bool = True
    ) -> str:
        lines = [
            format_csv_record(ARTICLE_SCHEMA.names),
            *(make_record() for _ in range(n_records)),
        ]
        text = "".join(
            line + rng.choice(line_endings) for line in [*lines, *lines[1:3]]
        )
        return text if trailing_newline else text.rstrip("\r\n")

    texts = [
        make_csv_text(90, ["\n"]),
        make_csv_text(40, ["\r\n"]),
        make_csv_text(40, ["\r\n"], trailing_newline=False),
        make_csv_text(30, ["\n", "\r\n", "\n\n", "\r\n\r\n"]),
        make_csv_text(30, ["\r\n", "\n"], trailing_newline=False),
        make_csv_text(0, ["\r\n"]),
        make_csv_text(0, ["\n"], trailing_newline=False),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "../same.csv",
            "delivered_at": START_TIME,
            "csv_text": text,
        }
        for file_id, text in enumerate([*texts, texts[1]], start=-1)
    ]


def _make_feed(rng: random.Random) -> list[dict]:
    deliveries = []
    for delivery_id in range(240):
        received_at = _random_timestamp(rng, 120)
        delays = [timedelta(hours=hours) for hours in (-3, 0, 24, 25, 500)]
        updated_at = rng.choice(
            [None, START_TIME, *(received_at - delay for delay in delays)]
        )
        article_id = 11 if rng.random() < 0.33 else rng.randrange(680, 800)
        article = _make_article(rng, article_id)
        deliveries.append(
            {
                **article,
                "delivery_id": delivery_id,
                "updated_at": updated_at,
                "received_at": received_at,
            }
        )
    deliveries += rng.choices(deliveries, k=30) + [deliveries[5]] * 130
    rng.shuffle(deliveries)
    return deliveries


def _make_predictions(rng: random.Random) -> list[dict]:
    invalid_probabilities = [
        [],
        [None],
        [None, 0.7],
        [1.5, 0.2],
        [-0.1],
        [0.0],
        [float("nan"), 0.4],
    ]
    rows = []
    for _ in range(900):
        run_id = rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 99])
        label = rng.choices(
            [0.0, 1.0, 2.0, None, 7.0, 0.5], weights=[9, 5, 3, 1, 1, 1]
        )[0]
        is_correct = label is not None and (run_id == 4 or rng.random() < 0.6)
        probabilities = [
            [1.0, 0.0, 0.0],
            [0.1, 0.6, 0.3],
            [round(rng.random(), 2), 0.3, 0.2],
        ]
        article_id = 11 if rng.random() < 0.33 else rng.randrange(200)
        rows.append(
            {
                "run_id": run_id,
                "article_id": article_id,
                "source": rng.choice(SOURCES),
                "leaning": [*CLASS_KEYWORDS, "Right", None][article_id % 5],
                "label": label,
                "prediction": (
                    label if is_correct else rng.choice([0.0, 1.0, 2.0, 3.0, -1.0, 1.5])
                ),
                "probability": rng.choice(probabilities * 9 + invalid_probabilities),
                "scored_at": _random_timestamp(rng, 60)
                + timedelta(days=rng.choice([0, 200])),
            }
        )
    return rows + rows[:40]


def _make_run_log(rng: random.Random) -> list[dict]:
    values = [0.0, 0.5, 0.50001, 0.8, 0.9, 1.0] * 4 + [None, 91.5, -0.2, float("nan")]
    rows = []
    for entry_id in rng.sample(range(5000), 500):
        metrics = [0.8] * 4 if rng.random() < 0.33 else rng.choices(values, k=4)
        rows.append(
            {
                "entry_id": entry_id,
                "experiment_id": 1 if rng.random() < 0.33 else rng.randrange(60),
                "run": rng.choice([1, 2, 3, rng.randrange(1, 6000)]),
                "model": rng.choice(["logistic", "logistic", "naive_bayes", "Zed"]),
                **dict(zip(METRIC_COLUMNS, metrics)),
            }
        )
    return rows
