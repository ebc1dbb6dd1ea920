"""A log of model call outcomes, written incrementally by running tasks.

Spark commits a job's output only after the whole job succeeds, so a failure would discard calls already paid for.
Instead, each task periodically appends a file to the log, and a failure loses only the calls since the last commit.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull

from tallyword.operators.ranking import first_per_group
from tallyword.sources import storage
from tallyword.sources.task_files import locate

# ANSWERED and REJECTED are terminal statuses. Throttled and failed requests are retried in a later run.
ANSWERED = "answered"
REJECTED = "rejected"
THROTTLED = "throttled"
FAILED = "failed"
OUTCOME_COLUMNS = (
    "response string, error string, flagged boolean, status string, attempts int"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ReplyLog:
    """A Parquet log under `folder` with `_request`, the outcome `columns` and a 1-based `run` number.

    Each task commits once it has buffered `calls_per_commit` outcomes, or after `seconds_per_commit`. Concurrent runs
    on the same log are not supported.
    """

    spark: SparkSession
    folder: str
    columns: str = OUTCOME_COLUMNS
    calls_per_commit: int = 20_000
    seconds_per_commit: float = 60

    def read(self) -> DataFrame:
        """Read all logged outcomes."""
        storage.make_folder(self.spark, self.folder)
        reader = self.spark.read.schema(f"_request binary, {self.columns}, run int")
        return reader.parquet(
            self.folder, recursiveFileLookup=True, pathGlobFilter="outcomes-*"
        )

    def latest(self) -> DataFrame:
        """Return one outcome per request: its terminal outcome if it has one, otherwise its latest attempt."""
        order_by = [
            col("status").isin(ANSWERED, REJECTED).desc(),
            desc("attempts"),
            "run",
            "response",
        ]
        return first_per_group(self.read(), ["_request"], order_by)

    def unfinished(self, requests: DataFrame) -> DataFrame:
        """Return the pending requests with their `attempts` so far. `requests` must already be deduplicated."""
        joined_df = requests.join(
            self.latest().select("_request", "status", "attempts"), "_request", "left"
        )
        pending_df = joined_df.filter(
            isnull("status") | col("status").isin(THROTTLED, FAILED)
        )
        return pending_df.drop("status").fillna(0, ["attempts"])

    def record(self, requests: DataFrame, ask: Callable[[Batches], Batches]) -> None:
        """Start a new run: one Spark job in which each task calls `ask` on its requests and logs the outcomes."""
        run = len(storage.children(self.spark, self.folder)) + 1
        run_dir = storage.qualify_path(self.spark, f"{self.folder}/run-{run}")
        storage.make_folder(self.spark, run_dir)
        process_partition = partial(
            _run_and_log_requests,
            ask,
            run_dir,
            run,
            self.calls_per_commit,
            self.seconds_per_commit,
        )
        requests.mapInArrow(process_partition, "unused int").write.format("noop").mode(
            "append"
        ).save()


def _run_and_log_requests(
    ask: Callable[[Batches], Batches],
    folder: str,
    run: int,
    calls: int,
    seconds: float,
    requests: Batches,
) -> Batches:
    """Send a partition's requests and log the outcomes, skipping requests logged by earlier attempts of the task."""
    file_system, task_dir = locate(f"{folder}/task-{TaskContext.get().partitionId()}")
    file_system.create_dir(task_dir)
    logged_keys = ds.dataset(
        task_dir, pa.schema({"_request": pa.binary()}), "parquet", file_system
    ).to_table()["_request"]
    buffer, commit_deadline = [], time.monotonic() + seconds

    def commit() -> None:
        outcomes = pa.Table.from_batches(buffer)
        file_name = f"outcomes-{uuid4().hex}.parquet"
        outcomes_with_run = outcomes.append_column(
            "run", pa.repeat(pa.scalar(run, pa.int32()), len(outcomes))
        )
        # Readers ignore names with a leading underscore, so they never see a partially written file.
        pq.write_table(
            outcomes_with_run, f"{task_dir}/_{file_name}", filesystem=file_system
        )
        file_system.move(f"{task_dir}/_{file_name}", f"{task_dir}/{file_name}")

    for outcomes in ask(
        batch.filter(pc.invert(pc.is_in(batch["_request"], logged_keys)))
        for batch in requests
    ):
        buffer.append(outcomes)
        if sum(map(len, buffer)) >= calls or time.monotonic() >= commit_deadline:
            commit()
            buffer, commit_deadline = [], time.monotonic() + seconds
    if buffer:
        commit()
    return iter(())
