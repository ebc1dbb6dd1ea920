"""A registry of named, trained models and their evaluation metrics."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, localtimestamp

from tallyword.sources.table import Table


class ModelStore:
    """A directory of model artifacts with a metadata table. Saving under an existing name supersedes that model."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._records = Table(spark, f"{folder}/records")

    def new_path(self) -> str:
        """Return a unique path for a model's artifacts. They are not registered until the model is saved."""
        return f"{self.folder}/files/{uuid4().hex}"

    def save(self, name: str, details: dict) -> None:
        """Register the model described by `details` under `name`."""
        self._records.note(
            models={**self._records.version().notes.get("models", {}), name: details}
        )

    def record(self, name: str, metrics_df: DataFrame) -> None:
        """Append a run to the history. `metrics_df` has one row with eval_rows, accuracy and baseline_accuracy."""
        self._records.append(
            metrics_df.select(
                lit(name).alias("name"), localtimestamp().alias("trained_at"), "*"
            )
        )

    def details(self, name: str) -> dict:
        """Return the model metadata saved under `name`."""
        models = self._records.version().notes.get("models", {})
        if name not in models:
            raise LookupError(f"no model named {name!r}; there are {sorted(models)}")
        return models[name]

    def history(self) -> DataFrame:
        """Return one row per training run: name, trained_at, eval_rows, accuracy and baseline_accuracy."""
        return self._records.read()
