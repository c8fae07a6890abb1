"""Atomic Parquet commits for jobs that may be interrupted and rerun.

Data is always written to a new directory and then committed by creating an empty marker file.
Readers never see partial writes, an interrupted attempt is never committed, and nothing is
overwritten or deleted. Each table expects one writer at a time.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketloom.sources import files


class CommitLog:
    """A log of marker files recording the id and directory name of each committed write."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_commits"
        self._known: list[str] = []

    def names(self) -> dict[int, str]:
        """Return commit names keyed by commit id, in ascending order."""
        self._known = files.list_names(self._spark, self._folder, self._known)
        return {int(name.partition("-")[0]): name for name in self._known}

    def last(self) -> int:
        """Return the highest commit id, or -1 if there are no commits."""
        return max(self.names(), default=-1)

    def attempt(self, commit_id: int) -> str:
        """Generate a unique name for an attempt to write `commit_id`."""
        return f"{commit_id:010d}-{uuid.uuid4().hex}"

    def mark(self, name: str) -> None:
        """Commit an attempt by creating its marker file."""
        files.create_marker(self._spark, f"{self._folder}/{name}")
        self._known = sorted({*self._known, name})


class BatchLog:
    """An append-only log of batches, with idempotent writes keyed by batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.commits = CommitLog(spark, path)
        self._schema: StructType | None = None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch unless `batch_id` is already committed; return whether it was written."""
        if batch_id in self.commits.names():
            return False
        name = self.commits.attempt(batch_id)
        df.write.parquet(f"{self.path}/{name}")
        self.commits.mark(name)
        self._schema = df.schema
        return True

    def folders(self) -> dict[int, str]:
        """Return the path of each committed batch, keyed by batch id."""
        return {
            batch_id: f"{self.path}/{name}"
            for batch_id, name in self.commits.names().items()
        }

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        committed = self.folders()
        if not committed:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        paths = [
            committed[batch_id]
            for batch_id in (committed if batch_ids is None else batch_ids)
        ]
        self._schema = self._schema or self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def latest(self) -> DataFrame:
        """Read the latest batch, for logs in which each batch supersedes the previous one."""
        return self.read([self.commits.last()])
