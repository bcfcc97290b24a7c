"""A file-based model registry that stores model versions and tracks the active one."""

from pyspark.sql import SparkSession

from doclabel.execution import create_local_dataframe
from doclabel.models.text_model import TextModel
from doclabel.sources.versions import VersionedTable, VersionedFolder

_RECORD_SCHEMA = "model_version int, reason string"


class ModelRegistry:
    """Versioned model store in which saving and promotion are separate steps.

    Each step is atomic, so the active model is complete even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._models = VersionedFolder(spark, f"{path}/models")
        self._in_use = VersionedTable(spark, f"{path}/in_use")

    def save(self, model: TextModel) -> int:
        """Save a model without promoting it, and return its version."""
        with self._models.writing() as path:
            model.save(self.spark, path)
        return self._models.current()

    def promote(self, version: int, reason: str) -> None:
        """Make a saved version the active model. Promote an earlier version to roll back."""
        if version not in self._models.committed():
            raise LookupError(f"there is no model version {version}")
        self._in_use.publish(
            create_local_dataframe(self.spark, [(version, reason)], _RECORD_SCHEMA)
        )

    def deploy(self, model: TextModel, reason: str) -> int:
        """Save and promote a model, and return its version."""
        version = self.save(model)
        self.promote(version, reason)
        return version

    def version_in_use(self) -> int | None:
        if self._in_use.current() is None:
            return None
        return self._in_use.read(_RECORD_SCHEMA).first().model_version

    def load(self, version: int | None = None) -> TextModel:
        """Load a saved model, defaulting to the active version."""
        version = version or self.version_in_use()
        if version is None:
            raise LookupError(f"no model of {self._models.folder.path} is in use")
        return TextModel.load(self.spark, self._models.location(version).path)
