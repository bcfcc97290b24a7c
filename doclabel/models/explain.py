"""Term-level explanations for linear models on hashed features.

Feature hashing stores no vocabulary, so each bucket's terms are recovered from the text. The
model's bucket table is safe to broadcast because fitting enforces a maximum model size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.functions.predictions import is_misclassified
from doclabel.models.text_model import TextModel
from doclabel.operators.features import explode_terms, with_bucket
from doclabel.operators.ordering import top_per_group
from doclabel.operators.vocabulary import term_counts

# Round scores to this many decimals when ranking, so floating-point noise cannot change the order.
ORDERING_DECIMALS = 9


def top_terms(model: TextModel, train: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` buckets by margin for each ``class_name``, among those in ``train``.

    ``margin`` is the class's coefficient minus the highest among the other classes, and ``token``
    is the bucket's most frequent term. A single-class model has no margins.
    """
    counts = with_bucket(
        term_counts(train, model.featurizer), model.featurizer.num_features
    )
    bucket_tokens = counts.groupBy("bucket").agg(
        F.min_by("term", F.struct(-F.col("n"), "term")).alias("token")
    )
    coefs = bucket_tokens.join(
        F.broadcast(model.bucket_table(train.sparkSession)), "bucket"
    ).select(
        "bucket",
        "token",
        F.slice(F.sort_array("coefficients", asc=False), 1, 2).alias("leaders"),
        F.posexplode("coefficients").alias("index", "own"),
    )
    coef = F.col("own")
    max_coef = F.get("leaders", 0)
    second_coef = F.get("leaders", 1)
    margins = coefs.select(
        model.class_name("index").alias("class_name"),
        "bucket",
        "token",
        (coef - F.when(coef == max_coef, second_coef).otherwise(max_coef)).alias(
            "margin"
        ),
    ).filter(F.col("margin").isNotNull())
    return top_per_group(margins, ["class_name"], _order_by_score_desc("margin"), k)


def explain_misclassifications(
    model: TextModel, test: DataFrame, corpus: Corpus, k: int = 3
) -> DataFrame:
    """Return the ``k`` buckets that contributed most to each misclassified document's prediction.

    ``push`` is the bucket's TF-IDF value times the difference between the predicted and true class
    coefficients. ``token`` is the document's lexicographically first term in that bucket. Documents
    whose label is unknown to the model are skipped. Only misclassified rows are shuffled, once.
    """
    id_col = corpus.id_col
    label_col = corpus.label_col
    scored = model.predict(test.filter(model.class_index(label_col).isNotNull()))
    # The generator blocks predicate pushdown, so each row is scored once, before the shuffle.
    predicted = F.explode_outer(F.array("predicted")).alias("predicted")
    predictions = scored.select(
        id_col, label_col, *model.featurizer.text_cols, predicted
    )
    misclassified = predictions.filter(
        is_misclassified(label_col, "predicted")
    ).repartition(id_col)

    doc_cols = [id_col, label_col, "predicted"]
    terms = explode_terms(misclassified, model.featurizer, doc_cols).filter(
        F.col("term").isNotNull()
    )
    buckets = (
        with_bucket(terms, model.featurizer.num_features)
        .groupBy(*doc_cols, "bucket")
        .agg(F.min("term").alias("token"), F.count("*").alias("tf"))
        .join(F.broadcast(model.bucket_table(test.sparkSession)), "bucket")
    )

    def get_coef(class_col: str) -> Column:
        return F.get("coefficients", model.class_index(class_col))

    contribution = (
        F.col("tf") * F.col("idf") * (get_coef("predicted") - get_coef(label_col))
    )
    contributions = buckets.select(
        *doc_cols, "bucket", "token", contribution.alias("push")
    )
    return top_per_group(contributions, [id_col], _order_by_score_desc("push"), k)


def _order_by_score_desc(score_col: str) -> list[Column]:
    return [F.round(score_col, ORDERING_DECIMALS).desc(), F.col("bucket")]
