"""The Parquet input tables: raw_tickets, ticket_json, ticket_updates and report_periods."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources import files

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a Parquet file or directory named `<name>.parquet`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read one input table.

    Set `spread` when per-row processing is expensive. A table with fewer row groups than cores is
    then repartitioned across all cores; larger tables are never shuffled.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if spread:
        num_cores = spark.sparkContext.defaultParallelism
        has_few_files = len(df.inputFiles()) < num_cores
        if (
            has_few_files
            and files.size_in_bytes(spark, path) < num_cores * _ROW_GROUP_BYTES
        ):
            return df.repartition(num_cores)
    return df


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a path that must not exist yet, and return the stored table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
