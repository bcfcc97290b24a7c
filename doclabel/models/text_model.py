"""A fitted classifier bundled with the preprocessing needed to score raw text."""

from dataclasses import dataclass
from typing import get_args

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, feature
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.execution import create_local_dataframe
from doclabel.functions.predictions import index_of, string_array
from doclabel.operators.features import Featurizer, hashed_tf, tfidf

# Temporary columns used by the MLlib classifier. They are dropped before results are returned.
WORK_COLUMNS = {
    "featuresCol": "_features",
    "rawPredictionCol": "_scores",
    "probabilityCol": "_probability",
    "predictionCol": "_prediction",
}

Classifier = LogisticRegressionModel | NaiveBayesModel

_CLASSIFIERS = {model_cls.__name__: model_cls for model_cls in get_args(Classifier)}
_SAVED_SCHEMA = """
    text_cols array<string>, stop_words array<string>, num_features int, output_col string,
    labels array<string>, class_counts array<bigint>, idf array<double>, classifier string
"""


@dataclass(frozen=True, eq=False)
class TextModel:
    """Feature hashing, IDF, label order and a linear MLlib classifier, fitted together.

    Scoring is a projection in the JVM. It needs no label and no shuffle, and supports streaming.

    Attributes:
        featurizer: Converts text to term counts.
        labels: Class names in index order.
        class_counts: Number of training rows per class.
        idf: Inverse document frequency of each bucket in the training data.
        classifier: The MLlib model. May be None if training had fewer than two classes.
    """

    featurizer: Featurizer
    labels: tuple[str, ...]
    class_counts: tuple[int, ...]
    idf: np.ndarray
    classifier: Classifier | None

    @property
    def n_train(self) -> int:
        return sum(self.class_counts)

    def predict(self, df: DataFrame) -> DataFrame:
        """Featurize the raw text columns and `classify` each row."""
        return self.classify(hashed_tf(df, [self.featurizer])).drop(
            self.featurizer.output_col
        )

    def classify(self, hashed_df: DataFrame) -> DataFrame:
        """Add prediction columns to rows that already contain the featurizer's output vector.

        ``probability`` holds the probabilities by class index. ``prediction`` is the index of the
        most likely class, ``predicted`` its name and ``confidence`` its probability. Ties go to
        the lower index. A model fitted on no rows predicts null.
        """
        probability = vector_to_array("_probability")
        prediction_cols = {
            "prediction": F.col("_prediction"),
            "predicted": self.class_name("_prediction"),
            "probability": probability,
            "confidence": F.array_max(probability),
        }
        return (
            self._scored(hashed_df)
            .withColumns(prediction_cols)
            .drop(*WORK_COLUMNS.values())
        )

    def with_predicted(self, hashed_df: DataFrame, output_col: str) -> DataFrame:
        """Like `classify`, but add only the class name, so several models can score the same rows."""
        predicted_label = self.class_name("_prediction").alias(output_col)
        return self._scored(hashed_df).select(*hashed_df.columns, predicted_label)

    def class_name(self, index_col: str) -> Column:
        """Map the class index in ``index_col`` to its name."""
        return F.get(string_array(self.labels), F.col(index_col).cast("int"))

    def class_index(self, name_col: str) -> Column:
        """Map the class name in ``name_col`` to its index, or null for an unseen class."""
        return index_of(self.labels, name_col)

    def linear_form(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the K intercepts and the K by D coefficient matrix for the TF-IDF features.

        For Naive Bayes these are the log priors and the log likelihoods.
        """
        if isinstance(self.classifier, NaiveBayesModel):
            return self.classifier.pi.toArray(), self.classifier.theta.toArray()
        if isinstance(self.classifier, LogisticRegressionModel):
            lr_model = self.classifier
            return (
                lr_model.interceptVector.toArray(),
                lr_model.coefficientMatrix.toArray(),
            )
        return np.zeros(len(self.labels)), np.zeros((len(self.labels), len(self.idf)))

    def label_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class with its ``index``, ``class_name`` and ``n_train``."""
        rows = list(zip(range(len(self.labels)), self.labels, self.class_counts))
        return create_local_dataframe(
            spark, rows, "index int, class_name string, n_train bigint"
        )

    def bucket_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``bucket`` with its ``idf`` and ``coefficients`` by class index."""
        bucket_coefficients = self.linear_form()[1].T
        offsets = np.arange(len(bucket_coefficients) + 1, dtype=np.int32) * len(
            self.labels
        )
        columns = {
            "bucket": np.arange(len(bucket_coefficients), dtype=np.int32),
            "idf": self.idf,
            "coefficients": pa.ListArray.from_arrays(
                offsets, bucket_coefficients.ravel()
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    def parameter_table(self, spark: SparkSession) -> DataFrame:
        """Return ``intercept``, ``coefficient`` and ``idf`` per ``class_name`` and ``bucket``.

        This is enough to score without this library. A class's score is its intercept plus the sum
        of term count times IDF times coefficient. Probabilities are the softmax of the scores.
        """
        rows = [
            (*parameters, self.idf)
            for parameters in zip(self.labels, *self.linear_form())
        ]
        schema = "class_name string, intercept double, coefficient array<double>, idf array<double>"
        entries = F.posexplode(F.arrays_zip("coefficient", "idf")).alias(
            "bucket", "entry"
        )
        exploded_df = create_local_dataframe(spark, rows, schema).select(
            "class_name", "intercept", entries
        )
        return exploded_df.select("class_name", "bucket", "intercept", "entry.*")

    def to_mllib(self) -> PipelineModel:
        """Convert to built-in MLlib stages, which Scala or Java can load without this library.

        The pipeline adds ``predicted`` and MLlib's default output columns to rows that have text.
        """
        if self.classifier is None:
            raise ValueError("a model without a classifier has no MLlib form")
        featurizer = self.featurizer
        quoted_cols = ", ".join(f"`{name}`" for name in featurizer.text_cols)
        concat_sql = f"SELECT *, trim(lower(concat_ws(' ', {quoted_cols}))) AS _text FROM __THIS__"
        col_params = {
            self.classifier.getParam(name): name[: -len("Col")] for name in WORK_COLUMNS
        }
        return PipelineModel(
            [
                feature.SQLTransformer(statement=concat_sql),
                feature.Tokenizer(inputCol="_text", outputCol="_tokens"),
                feature.StopWordsRemover(
                    stopWords=list(featurizer.stop_words),
                    inputCol="_tokens",
                    outputCol="_terms",
                ),
                feature.HashingTF(
                    numFeatures=featurizer.num_features,
                    inputCol="_terms",
                    outputCol="_tf",
                ),
                feature.ElementwiseProduct(
                    scalingVec=self.idf, inputCol="_tf", outputCol="features"
                ),
                self.classifier.copy(col_params),
                feature.IndexToString(
                    labels=list(self.labels),
                    inputCol="prediction",
                    outputCol="predicted",
                ),
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        featurizer = self.featurizer
        row = (
            list(featurizer.text_cols),
            list(featurizer.stop_words),
            featurizer.num_features,
            featurizer.output_col,
            list(self.labels),
            list(self.class_counts),
            self.idf,
            None if self.classifier is None else type(self.classifier).__name__,
        )
        if self.classifier is not None:
            self.classifier.write().session(spark).save(f"{path}/classifier")
        create_local_dataframe(spark, [row], _SAVED_SCHEMA).write.parquet(
            f"{path}/features"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        """Load a saved model. Its predictions are identical to the original's."""
        metadata = spark.read.schema(_SAVED_SCHEMA).parquet(f"{path}/features").first()
        classifier = None
        if metadata.classifier is not None:
            reader = _CLASSIFIERS[metadata.classifier].read().session(spark)
            classifier = reader.load(f"{path}/classifier")
        return cls(
            featurizer=Featurizer(
                tuple(metadata.text_cols),
                tuple(metadata.stop_words),
                metadata.num_features,
                metadata.output_col,
            ),
            labels=tuple(metadata.labels),
            class_counts=tuple(metadata.class_counts),
            idf=np.array(metadata.idf),
            classifier=classifier,
        )

    def _scored(self, hashed_df: DataFrame) -> DataFrame:
        if self.classifier is not None:
            tfidf_df = tfidf(
                hashed_df, self.idf, self.featurizer.output_col, "_features"
            )
            return self.classifier.transform(tfidf_df)
        probability = F.lit([1.0] * len(self.labels)).cast("array<double>")
        prediction = F.lit(0.0 if self.labels else None).cast("double")
        return hashed_df.withColumns(
            {"_prediction": prediction, "_probability": array_to_vector(probability)}
        )
