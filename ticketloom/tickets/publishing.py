"""Publish the clean table partitioned by month, so queries can skip parsing and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_distinct, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ticketloom.functions.lists import RepoCounts
from ticketloom.functions.scalars import format_month
from ticketloom.schema import CLEAN_SCHEMA
from ticketloom.sources.partitioned import PartitionedTable
from ticketloom.tickets.profiling import UNKNOWN_MONTH

_SCHEMA = StructType([StructField("record_id", LongType()), *CLEAN_SCHEMA]).add(
    "month", StringType()
)


class MonthlyTicketTable:
    """Cleaned records partitioned by month, with an `unknown` partition for null dates."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, "month", _SCHEMA)

    def publish(self, tickets: DataFrame, month: str | None = None) -> None:
        """Overwrite the month partitions present in `tickets`, or only the given `month` (yyyy-MM).

        If `month` is given and `tickets` has no rows for it, that partition is dropped.
        """
        records = tickets.withColumn("month", format_month(col("date"), UNKNOWN_MONTH))
        if month:
            self._table.replace_partitions(
                records.filter(col("month") == month), also=[month]
            )
        else:
            self._table.replace_partitions(records)

    def read(self) -> DataFrame:
        """Read the published records, which any analysis accepts in place of a cleaned export."""
        return self._table.read()

    def inventory(self) -> DataFrame:
        """Count records, distinct tickets, KPI elements and lines of code per month partition."""
        published = self.read()
        return published.groupBy("month").agg(
            count("*").alias("records"),
            count_distinct("jira_ticket_id").alias("tickets"),
            coalesce(F.sum(array_size("kpis")), lit(0)).alias("kpi_elements"),
            F.sum(RepoCounts.of(published).total_lines()).alias("lines"),
        )
