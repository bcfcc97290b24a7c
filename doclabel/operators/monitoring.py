"""Compare logged predictions over time, across outlets and across models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclabel.functions.logic import sum_where
from doclabel.functions.periods import month_start
from doclabel.functions.predictions import is_misclassified


def monthly_prediction_counts(
    predictions: DataFrame, model_col: str, time_col: str
) -> DataFrame:
    """Count ``rows`` per model, ``month_start`` and ``prediction``, including unlabelled rows."""
    month = month_start(time_col).alias("month_start")
    return predictions.groupBy(model_col, month, "prediction").agg(
        F.count("*").alias("rows")
    )


def prediction_drift(monthly_counts: DataFrame, model_col: str) -> DataFrame:
    """Compute each model's monthly prediction drift from `monthly_prediction_counts`.

    ``drift`` is the total variation distance (0 to 1) between a month's predicted class
    distribution and that of the model's previous month with data.
    """
    class_counts = F.sort_array(F.collect_list(F.struct("prediction", "rows")))
    per_month = monthly_counts.groupBy(model_col, "month_start").agg(
        F.sum("rows").alias("n"), F.map_from_entries(class_counts).alias("mix")
    )
    distributions = per_month.withColumn(
        "mix", F.transform_values("mix", lambda _, count: count / F.col("n"))
    )
    history_window = Window.partitionBy(model_col).orderBy("month_start")
    lagged = distributions.withColumns(
        {
            "previous_month": F.lag("month_start").over(history_window),
            "previous_mix": F.lag("mix").over(history_window),
        }
    )
    abs_diffs = F.map_zip_with(
        "mix",
        "previous_mix",
        lambda _, curr, prev: F.abs(F.zeroifnull(curr) - F.zeroifnull(prev)),
    )
    drift = F.aggregate(F.map_values(abs_diffs), F.lit(0.0), lambda acc, x: acc + x) / 2
    return lagged.select(
        model_col, "month_start", "n", "previous_month", drift.alias("drift")
    )


def class_profile(
    predictions: DataFrame, models: DataFrame, model_col: str, group_col: str
) -> DataFrame:
    """Compute ``predicted_share`` and ``labelled_share`` per model, group and class.

    ``models`` has one row of ``class_names`` per ``model_col``, and is joined after aggregation.
    """
    counts = predictions.groupBy(model_col, group_col, "label", "prediction").agg(
        F.count("*").alias("rows")
    )
    classes = models.select(
        model_col, F.posexplode("class_names").alias("class_index", "class_name")
    )
    index = F.col("class_index")
    label = F.col("label")
    predicted_share = sum_where("rows", F.col("prediction") == index) / F.sum("rows")
    labelled_share = F.try_divide(
        sum_where("rows", label == index), sum_where("rows", label.isNotNull())
    )
    return (
        counts.join(classes, model_col)
        .groupBy(model_col, group_col, "class_index", "class_name")
        .agg(
            F.sum("rows").alias("n"),
            predicted_share.alias("predicted_share"),
            labelled_share.alias("labelled_share"),
        )
    )


def paired_comparison(predictions: DataFrame, model_col: str, id_col: str) -> DataFrame:
    """Compare each pair of models, ``model_a`` < ``model_b``, on the documents that both scored.

    A model is correct on a document if none of its labelled rows for it is misclassified. To avoid
    a self-join, each document's predictions are aggregated into one pattern: the models that scored
    it and the models that misclassified it. Only distinct patterns are exploded into pairs, and
    their count is bounded by a function of the number of models.
    """
    model = F.col(model_col)
    patterns = (
        predictions.filter(F.col("label").isNotNull())
        .groupBy(id_col)
        .agg(
            F.sort_array(F.collect_set(model)).alias("scored_by"),
            F.sort_array(F.collect_set(F.when(is_misclassified(), model))).alias(
                "missed_by"
            ),
        )
        .groupBy("scored_by", "missed_by")
        .agg(F.count("*").alias("documents"))
    )
    with_model_a = patterns.select(
        "*", F.posexplode("scored_by").alias("at", "model_a")
    )
    remaining_models = F.slice("scored_by", F.col("at") + 2, F.size("scored_by"))
    pairs = with_model_a.select("*", F.explode(remaining_models).alias("model_b"))

    a_correct = ~F.array_contains("missed_by", F.col("model_a"))
    b_correct = ~F.array_contains("missed_by", F.col("model_b"))
    outcomes = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    totals = pairs.groupBy("model_a", "model_b").agg(
        F.sum("documents").alias("n_shared"),
        *[
            sum_where("documents", condition).alias(name)
            for name, condition in outcomes.items()
        ],
    )
    accuracy_gain = (F.col("only_b_right") - F.col("only_a_right")) / F.col("n_shared")
    return totals.withColumn("accuracy_gain", accuracy_gain)
