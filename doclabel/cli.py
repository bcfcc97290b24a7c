"""Command-line interface. The master and all other Spark settings come from ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from doclabel.corpus import Corpus
from doclabel.models import ModelRegistry
from doclabel.news import ARTICLES, LEANINGS
from doclabel.operators.features import NUM_FEATURES
from doclabel.operators.metrics import confusion_table
from doclabel.operators.prepare import drop_empty_text
from doclabel.operators.splits import TRAIN_PERCENT
from doclabel.plans import (
    audit,
    deliveries,
    evaluation,
    experiments,
    features,
    monitoring,
    production,
    splits,
    streams,
    training,
)
from doclabel.sources.outputs import Outputs
from doclabel.workflows.csv_corpus import (
    COMPARISON_TRAIN_PERCENTS,
    classify_csv,
    compare_csv,
    inspect_csv,
)

JOB_MODULES = (
    deliveries,
    audit,
    splits,
    features,
    training,
    production,
    experiments,
    evaluation,
    monitoring,
    streams,
)

# Tables that ``classify`` prints before its confusion matrix and result.
CLASSIFY_REPORTS = (
    "shape",
    "audit",
    "blank_rows",
    "label_order",
    "class_weights",
    "tuning",
    "prediction_preview",
    "metrics",
    "mistake_preview",
)
# Tables that ``inspect`` prints before its result.
INSPECT_REPORTS = ("blank_rows", "label_order", "sample_predictions", "named_matrix")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs (the public functions of `JOB_MODULES`), keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name:31} {job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("doclabel").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"doclabel {arguments.command}").getOrCreate()
    _print_table(arguments.action(spark, arguments), arguments)


def _print_table(df: DataFrame, arguments: argparse.Namespace) -> None:
    df.show(arguments.rows, truncate=arguments.width, vertical=arguments.vertical)


def _print_reports(
    outputs: Outputs, names: Sequence[str], arguments: argparse.Namespace
) -> None:
    for name in names:
        print(name)
        report = outputs.read(name)
        _print_table(report.orderBy(*report.columns[:2]), arguments)


def _get_csv_settings(arguments: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments shared by all CSV workflows."""
    corpus = Corpus(
        arguments.id, arguments.label, tuple(arguments.text), tuple(arguments.context)
    )
    classes = arguments.classes
    if classes is None and arguments.label == ARTICLES.label_col:
        classes = LEANINGS
    return {
        "csv_path": arguments.csv_path,
        "corpus": corpus,
        "classes": classes or None,
        "text_ids": arguments.text_ids,
        "num_features": arguments.num_features,
    }


def _classify(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    report = classify_csv(
        spark,
        output_dir=arguments.output_dir,
        train_percent=arguments.train_percent,
        **_get_csv_settings(arguments),
    )
    outputs = Outputs(spark, arguments.output_dir)
    _print_reports(outputs, CLASSIFY_REPORTS, arguments)
    print("confusion_matrix")
    labels = [row.class_name for row in sorted(outputs.read("label_order").collect())]
    _print_table(confusion_table(outputs.read("confusion_matrix"), labels), arguments)
    return report.orderBy(arguments.label)


def _compare(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return compare_csv(
        spark, train_percents=arguments.train_percent, **_get_csv_settings(arguments)
    )


def _inspect(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    counts = inspect_csv(
        spark,
        output_dir=arguments.output_dir,
        train_percent=arguments.train_percent,
        **_get_csv_settings(arguments),
    )
    _print_reports(Outputs(spark, arguments.output_dir), INSPECT_REPORTS, arguments)
    return counts.orderBy("label_index")


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    model = ModelRegistry(spark, arguments.registry).load()
    text_cols = model.featurizer.text_cols
    documents = spark.read.parquet(arguments.table).select(arguments.id, *text_cols)
    predictions = model.predict(drop_empty_text(documents, text_cols)).drop(*text_cols)
    return Outputs(spark, arguments.output_dir).publish("predictions", predictions)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = get_jobs()[arguments.job]
    output_dir = arguments.output_dir
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark, arguments.data_dir, *([output_dir] if accepts_output_dir else [])
    )
    if output_dir is None:
        return result
    return Outputs(spark, output_dir).publish(f"results/{arguments.job}", result)


def _show(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return Outputs(spark, arguments.output_dir).read(arguments.table)


def _add_csv_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("csv_path", help="a headed CSV file or a folder of them")
    parser.add_argument("--id", default=ARTICLES.id_col, help="the id column")
    parser.add_argument(
        "--text-ids", action="store_true", help="accept ids that are no integers"
    )
    parser.add_argument("--label", default=ARTICLES.label_col, help="the class column")
    parser.add_argument(
        "--text", nargs="+", default=ARTICLES.text_cols, help="the text columns"
    )
    parser.add_argument(
        "--context",
        nargs="*",
        default=ARTICLES.context_cols,
        help="columns to list with mistakes",
    )
    parser.add_argument(
        "--classes",
        nargs="*",
        help="the labels to learn; give none to learn all that occur",
    )
    parser.add_argument(
        "--num-features", type=int, default=NUM_FEATURES, help="hash buckets"
    )


def _build_parser() -> argparse.ArgumentParser:
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument("--rows", type=int, default=20, help="rows to print")
    display.add_argument(
        "--width", type=int, default=60, help="characters to print of a value"
    )
    display.add_argument(
        "--vertical", action="store_true", help="print one value per line"
    )

    parser = argparse.ArgumentParser(
        prog="doclabel", description="Classify documents on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[display], help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    classify_cmd = add_command(
        "classify", _classify, "tune and evaluate a classifier on CSV files"
    )
    inspect_cmd = add_command(
        "inspect", _inspect, "fit the final model on CSV files and show its work"
    )
    for training_cmd in (classify_cmd, inspect_cmd):
        _add_csv_arguments(training_cmd)
        training_cmd.add_argument("output_dir")
        training_cmd.add_argument(
            "--train-percent",
            type=float,
            default=TRAIN_PERCENT,
            help="the share to train on",
        )

    compare_cmd = add_command(
        "compare", _compare, "compare the two baseline models on CSV files"
    )
    _add_csv_arguments(compare_cmd)
    compare_cmd.add_argument(
        "--train-percent",
        type=float,
        nargs="+",
        default=COMPARISON_TRAIN_PERCENTS,
        help="shares to try",
    )

    predict_cmd = add_command(
        "predict", _predict, "score a Parquet table with a registry's model in use"
    )
    predict_cmd.add_argument("registry")
    predict_cmd.add_argument("table")
    predict_cmd.add_argument("output_dir")
    predict_cmd.add_argument("--id", default=ARTICLES.id_col, help="the id column")

    run_cmd = add_command(
        "run", _run, "run a ready-made job on a folder of news tables"
    )
    run_cmd.add_argument("job", choices=get_jobs(), metavar="job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--output-dir", help="keep the result and all else that the job writes here"
    )

    show_cmd = add_command("show", _show, "print a table of an output folder")
    show_cmd.add_argument("output_dir")
    show_cmd.add_argument("table")

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser
