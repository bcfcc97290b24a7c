"""Workflows that load raw CSV files, prepare the text, and tune and evaluate a classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from doclabel.corpus import Corpus
from doclabel.execution import create_local_dataframe, repartition_small_scan
from doclabel.functions.parsing import parse_as
from doclabel.models import (
    FINAL_MODEL,
    LOGISTIC_GRID,
    Learner,
    Logistic,
    NaiveBayes,
    fit,
)
from doclabel.models.training import Selection
from doclabel.models.trials import Trial, run_trials
from doclabel.news import ARTICLES, LEANINGS
from doclabel.operators.audit import (
    PREVIEW_LENGTH,
    audit_by_label,
    blank_rows,
    truncate_text_columns,
)
from doclabel.operators.features import NUM_FEATURES, Featurizer, english_stop_words
from doclabel.operators.prepare import (
    combine_text,
    drop_empty_text,
    filter_labelled_rows,
    select_columns,
)
from doclabel.operators.splits import (
    TRAIN_PERCENT,
    in_lowest_split_buckets,
    is_test,
    is_train,
    keyed_split,
)
from doclabel.sources.csv_files import read_csv, read_header, build_string_schema
from doclabel.sources.outputs import Outputs
from doclabel.workflows.evaluation import evaluate_model
from doclabel.workflows.inspection import inspect_model
from doclabel.workflows.tuning import tune_and_deploy

NUM_PREVIEW_RECORDS = 3
COMPARISON_TRAIN_PERCENTS = (80, 85, 90)


def load_csv(
    spark: SparkSession, csv_path: str, corpus: Corpus, text_ids: bool = False
) -> DataFrame:
    """Load all CSV records, taking column names from the header.

    Ids must be 64-bit integers unless ``text_ids`` is set. Other columns stay strings, since
    classification needs no other types and schema inference would require an extra scan.
    """
    column_names = read_header(spark, csv_path) or corpus.columns
    records = read_csv(spark, csv_path, build_string_schema(column_names))
    id_type = StringType() if text_ids else LongType()
    return records.withColumn(corpus.id_col, parse_as(F.col(corpus.id_col), id_type))


def store_and_audit(
    records: DataFrame,
    corpus: Corpus,
    outputs: Outputs,
    train_percent: float = TRAIN_PERCENT,
) -> dict[str, DataFrame]:
    """Write the text of raw ``records`` once, using all cores, and audit the stored data.

    Publishes and returns these tables:

    - ``records``: the corpus columns of every record, plus ``lot`` (split bucket) and ``split``.
    - ``audit``: per-label counts of records, missing and blank texts, and split assignments.
    - ``blank_rows``: the records with a text column that contains only spaces.
    - ``shape``: the input's ``n_rows`` and ``n_columns``.
    - ``preview``: a few records with all columns and truncated text.
    """
    string_cols = [name for name, data_type in records.dtypes if data_type == "string"]
    # take() stops at the first partition, whereas writing the rows would start a task on each one.
    preview = truncate_text_columns(records, string_cols, PREVIEW_LENGTH).take(
        NUM_PREVIEW_RECORDS
    )
    corpus_df = repartition_small_scan(select_columns(records, corpus), corpus.id_col)
    stored_df = outputs.publish(
        "records", keyed_split(corpus_df, corpus.id_col, train_percent)
    )
    n_columns = F.lit(len(records.columns))
    reports = outputs.publish_all(
        audit=audit_by_label(stored_df, corpus),
        blank_rows=blank_rows(select_columns(stored_df, corpus), corpus.text_cols),
        shape=stored_df.agg(F.count("*").alias("n_rows"), n_columns.alias("n_columns")),
        preview=create_local_dataframe(records.sparkSession, preview, records.schema),
    )
    return {"records": stored_df, **reports}


def audit_and_prepare(
    records: DataFrame, corpus: Corpus, outputs: Outputs
) -> dict[str, DataFrame]:
    """Run `store_and_audit`, then publish the rows that have text and an id as ``prepared``.

    Text columns are combined into ``text``, or ``combined_text`` if a corpus column has that name.
    """
    tables = store_and_audit(records, corpus, outputs)
    text_col = "combined_text" if "text" in corpus.columns else "text"
    valid_df = drop_empty_text(tables["records"], corpus.text_cols).dropna(
        subset=corpus.id_col
    )
    prepared_df = combine_text(valid_df, corpus.text_cols, text_col).drop(
        *corpus.text_cols
    )
    return {**tables, "prepared": outputs.publish("prepared", prepared_df)}


def classify_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None,
    corpus: Corpus = ARTICLES,
    classes: Sequence[str] | None = LEANINGS,
    stop_words: Sequence[str] | None = None,
    grid: Sequence[Learner] = LOGISTIC_GRID,
    text_ids: bool = False,
    train_percent: float = TRAIN_PERCENT,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Run the end-to-end workflow: load, audit, split, tune, refit, save and evaluate.

    The outputs of `store_and_audit`, `tune_and_deploy` and `evaluate_model` are written to
    ``output_dir``. Records with labels outside ``classes`` are audited but excluded from training;
    ``None`` allows every label. The stop words default to MLlib's English list. See `load_csv` for
    ``text_ids``.

    Returns the error report, with the best hyperparameters and the test metrics on each row.
    """
    outputs = Outputs(spark, output_dir)
    records = load_csv(spark, csv_path, corpus, text_ids)
    stored_df = store_and_audit(records, corpus, outputs, train_percent)["records"]
    labelled_df = filter_labelled_rows(stored_df, corpus, classes)

    featurizer = _build_featurizer(corpus, stop_words, num_features)
    tuning = tune_and_deploy(
        labelled_df, corpus.label_col, featurizer, grid, outputs, train_percent
    )

    evaluation = evaluate_model(
        tuning.model, labelled_df.filter(is_test()), corpus, outputs
    )
    param_cols = [
        F.lit(value).alias(name) for name, value in tuning.best_settings.items()
    ]
    return evaluation.error_report.select(
        "*", *param_cols, *evaluation.metric_columns("accuracy", "f1")
    )


def compare_csv(
    spark: SparkSession,
    csv_path: str,
    corpus: Corpus = ARTICLES,
    classes: Sequence[str] | None = LEANINGS,
    stop_words: Sequence[str] | None = None,
    learners: Sequence[Learner] = (Logistic(), NaiveBayes()),
    text_ids: bool = False,
    train_percents: Sequence[float] = COMPARISON_TRAIN_PERCENTS,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Return test metrics for each learner and training percentage, parsing the files only once.

    See `classify_csv` for the other arguments.
    """
    records = select_columns(load_csv(spark, csv_path, corpus, text_ids), corpus)
    labelled_df = filter_labelled_rows(
        repartition_small_scan(records, corpus.id_col), corpus, classes
    )
    featurizer = _build_featurizer(corpus, stop_words, num_features)
    trials = []
    for percent in train_percents:
        train_selection = Selection(featurizer, in_lowest_split_buckets(percent))
        for learner in learners:
            tags = {"train_percent": float(percent), "model": learner.name}
            trials.append(
                Trial(learner, train_selection, ~train_selection.condition, tags)
            )
    results = run_trials(
        keyed_split(labelled_df, corpus.id_col), corpus.label_col, trials, cache=True
    )
    return results.report().orderBy("trial").drop("trial")


def inspect_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None,
    corpus: Corpus = ARTICLES,
    classes: Sequence[str] | None = LEANINGS,
    stop_words: Sequence[str] | None = None,
    learner: Learner = FINAL_MODEL,
    text_ids: bool = False,
    train_percent: float = TRAIN_PERCENT,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Fit one model without tuning and return its confusion counts in label order.

    The outputs of `store_and_audit` and `inspect_model` are written to ``output_dir``. See
    `classify_csv` for the other arguments.
    """
    outputs = Outputs(spark, output_dir)
    records = load_csv(spark, csv_path, corpus, text_ids)
    stored_df = store_and_audit(records, corpus, outputs, train_percent)["records"]
    labelled_df = filter_labelled_rows(stored_df, corpus, classes)
    featurizer = _build_featurizer(corpus, stop_words, num_features)
    model = fit(labelled_df.filter(is_train()), corpus.label_col, featurizer, learner)
    return inspect_model(model, labelled_df.filter(is_test()), corpus, outputs)


def _build_featurizer(
    corpus: Corpus, stop_words: Sequence[str] | None, num_features: int
) -> Featurizer:
    words = english_stop_words() if stop_words is None else tuple(stop_words)
    return Featurizer(corpus.text_cols, words, num_features)
