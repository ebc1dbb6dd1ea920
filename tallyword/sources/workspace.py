"""Working directories shared by all executors."""

import tempfile
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyword.sources import storage


def shared_root(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyword-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/tallyword/{purpose}-{uuid4().hex}"


def working_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path with the same lifetime as a `materialize` result."""
    folder = _Folder(spark, new_folder(spark, purpose))
    _track_folder(folder)
    return folder.path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared root and read them back.

    Unlike a cached DataFrame, the result is guaranteed to be stable across repeated reads and executor loss.
    Inside a `WorkingData` context, the data is deleted when the context exits; otherwise it is never deleted.
    """
    spark = rows.sparkSession
    folder = _Folder(spark, new_folder(spark, purpose))
    _track_folder(folder)
    rows.write.parquet(folder.path)
    folder.rows = spark.read.schema(rows.schema).parquet(folder.path)
    return folder.rows


class WorkingData:
    """A context manager that deletes the data materialized within it on exit, even after a failure.

    This includes `materialize` calls made through `run_concurrently`. Only directories created within the context are
    tracked, so it never touches inputs, outputs or another run's data.
    """

    def __enter__(self) -> Self:
        self._made, self._kept = [], []
        self._entered = _tracked_folders.set(self._made)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _tracked_folders.reset(self._entered)
        for folder in self._kept:
            _track_folder(folder)
        self.discard()

    def discard(self, sparing: DataFrame | None = None) -> None:
        """Delete the data written so far, except `sparing`, which must be a `materialize` result from this context."""
        excluded_folder = None if sparing is None else self._folder_of(sparing)
        for folder in [
            folder for folder in self._made if folder is not excluded_folder
        ]:
            storage.remove_folder(folder.spark, folder.path)
            self._made.remove(folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Retain a `materialize` result after this context exits. Ownership passes to the enclosing context, if any."""
        folder = self._folder_of(rows)
        self._made.remove(folder)
        self._kept.append(folder)
        return rows

    def _folder_of(self, rows: DataFrame) -> "_Folder":
        for folder in self._made:
            if folder.rows is rows:
                return folder
        raise ValueError("these rows were not materialized in this block")


@dataclass(eq=False)
class _Folder:
    spark: SparkSession
    path: str
    rows: DataFrame | None = None


_tracked_folders: ContextVar[list[_Folder] | None] = ContextVar(
    "working_folders", default=None
)


def _track_folder(folder: _Folder) -> None:
    if (tracked := _tracked_folders.get()) is not None:
        tracked.append(folder)
