"""Shared directories for intermediate tables and default outputs that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources import files
from ticketloom.sources.tables import store_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    A local session without one gets a temporary folder. On a cluster such a folder would be
    visible to one machine only, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="ticketloom-")).as_uri()
    _delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root that is deleted when the application exits."""
    scratch_dir = new_shared_path(spark, f"scratch-{label}")
    files.make_folder(spark, scratch_dir)
    _delete_on_exit(spark, scratch_dir)
    return f"{scratch_dir}/data"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives Spark size statistics for
    choosing join strategies.
    """
    return store_table(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit. Intended for long-running jobs."""
    scratch_dir = new_shared_path(rows.sparkSession, f"scratch-{label}")
    fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, scratch_dir)
    try:
        yield store_table(rows, scratch_dir)
    finally:
        fs.delete(hadoop_path, True)


def _delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
