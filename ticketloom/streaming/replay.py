"""Replay a stored table as a stream to backfill a streaming job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ticketloom.sources.files import MAX_FILE_AGE, resolve_hadoop_path


def replay_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    staging_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream all rows of a Parquet table in about `num_batches` batches, in no particular order.

    A file source cannot split a file across batches, so `columns` are first staged in `staging_dir`
    as enough files to use every core in every batch. Staging is itself a checkpointed stream: each
    call processes only the files added to the table since the previous call.
    """
    source_df = spark.read.parquet(path)
    staging_path = f"{staging_dir}/rows"
    rows_per_file = math.ceil(
        source_df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    staging_writer = (
        _build_stream_reader(source_df)
        .parquet(_to_stream_path(spark, path))
        .select(*columns)
        .writeStream.trigger(availableNow=True)
        .options(
            checkpointLocation=f"{staging_dir}/checkpoint",
            maxRecordsPerFile=rows_per_file,
        )
    )
    staging_writer.start(staging_path, "parquet").awaitTermination()

    staged_df = spark.read.schema(source_df.select(*columns).schema).parquet(
        staging_path
    )
    files_per_batch = max(1, math.ceil(len(staged_df.inputFiles()) / num_batches))
    return (
        _build_stream_reader(staged_df)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staging_path)
    )


def _build_stream_reader(df: DataFrame) -> DataStreamReader:
    return df.sparkSession.readStream.schema(df.schema).option(
        "maxFileAge", MAX_FILE_AGE
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since a file source requires a directory or glob."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return path if filesystem.isDirectory(hadoop_path) else f"{path[:-1]}[{path[-1]}]"
