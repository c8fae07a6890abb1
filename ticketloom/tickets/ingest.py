"""Ingest JSON exports into clean tables: batch loads, quarantine and incremental loads."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import DataType, StructField, StructType

from ticketloom.functions.lists import (
    RepoCounts,
    entries_to_pairs,
    concat_matching_names,
)
from ticketloom.operators.nested import flatten_structs, with_column_evaluated_once
from ticketloom.schema import CLEAN_SCHEMA, FIELDS, PARSED_FIELDS, describe_schema
from ticketloom.sources import json_lines
from ticketloom.sources.commits import CommitLog
from ticketloom.sources.json_lines import (
    BLANK,
    MALFORMED,
    parse_lines,
    drop_blank_lines,
)
from ticketloom.tickets.cleaning import (
    STANDARD_RULES,
    CleaningRules,
    clean_records,
    clean_tickets,
)
from ticketloom.tickets.structure import infer_field_types

log = logging.getLogger(__name__)

ACCEPTED, REJECTED = "accepted", "rejected"


class LineCountMismatchError(RuntimeError):
    """Raised when the number of lines written differs from the number of input lines."""


def load_clean(
    spark: SparkSession, path: str | list[str], rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Load JSON files into the clean nine-column table. Malformed lines become all-null rows."""
    return clean_tickets(json_lines.read_export(spark, path), rules=rules)


def load_with_members(
    spark: SparkSession,
    path: str | list[str],
    declared: Mapping[str, str] | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Load like `load_clean`, adding a typed, uncleaned column for each extra JSON field.

    Types are inferred from all lines, and the schema is logged. Fields in `declared` use the given
    SQL type instead and get a column even if absent from the data. Case-insensitive name
    collisions are resolved by appending underscores to the later name.
    """
    lines = drop_blank_lines(json_lines.read_export_lines(spark, path))
    field_types = infer_field_types(lines, skip=json_lines.JSON_FIELD_NAMES)
    field_types |= {
        name: DataType.fromDDL(sql_type) for name, sql_type in (declared or {}).items()
    }
    extra_fields = sorted(
        field_types, key=lambda name: (name not in (declared or ()), name)
    )
    extra_struct = json_lines.parse_typed(
        StructType([StructField(name, field_types[name]) for name in extra_fields])
    )
    cleaned = rules.apply(parse_lines(lines))
    loaded = with_column_evaluated_once(cleaned, "_further", extra_struct).select(
        *FIELDS, "_further.*"
    )

    unique_names: dict[str, str] = {}
    for name in loaded.columns:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    loaded = loaded.toDF(*unique_names.values())
    log.info("loaded schema: %s", describe_schema(loaded))
    return loaded


def clean_lines(lines: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return the non-blank lines with their parse `status` and nine cleaned fields.

    Malformed lines are exempt from rules that drop records, so they can be counted or quarantined.
    """
    return rules.apply(
        parse_lines(drop_blank_lines(lines)), exempt=col("status") == MALFORMED
    )


def repo_lines(lines: DataFrame) -> DataFrame:
    """Explode each input line into one row per repo entry, with its 1-based array position."""
    parent_cols = ("jira_ticket_id", "completed")
    cleaned = clean_records(parse_lines(lines, [*parent_cols, "lines_per_repo"]))
    pairs = entries_to_pairs(col("lines_per_repo"))
    return flatten_structs(cleaned, pairs, "line_id", *parent_cols).select(
        "line_id",
        "position",
        *parent_cols,
        col("key").alias("repo"),
        col("value").alias("lines"),
    )


def unparseable_fields(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> Column:
    """Return the comma-separated names of non-null fields that cleaning would set to null."""

    def is_unparseable(field: str) -> Column:
        return col(field).isNotNull() & rules.value(raw, field).isNull()

    return concat_matching_names(
        {field: is_unparseable(field) for field in PARSED_FIELDS}
    )


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and rejected rows written by `validate_lines`, with line counts per verdict."""

    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def validate_lines(
    lines: DataFrame, path: str, rules: CleaningRules = STANDARD_RULES
) -> ValidationResult:
    """Clean and write valid lines, rejecting malformed or unparseable ones with their `reasons`.

    A single write creates the `verdict=accepted`, `verdict=rejected` and `verdict=blank`
    partitions, so each line is parsed once. `path` must not already exist. The output row count is
    reconciled against the input, so `rules` must not drop rows.
    """
    metadata_cols = [name for name in lines.columns if name != "payload"]
    raw = parse_lines(lines)
    is_malformed = col("status") == MALFORMED
    reasons = when(is_malformed, MALFORMED).otherwise(unparseable_fields(raw, rules))
    is_rejected = col("reasons") != ""
    is_blank = col("status") == BLANK
    verdict = when(is_blank, BLANK).when(is_rejected, REJECTED).otherwise(ACCEPTED)
    validated = rules.apply(with_column_evaluated_once(raw, "reasons", reasons)).select(
        *metadata_cols,
        *FIELDS,
        "reasons",
        when(is_rejected, col("payload")).alias("payload"),
        verdict.alias("verdict"),
    )
    validated.write.partitionBy("verdict").parquet(path)

    stored = lines.sparkSession.read.schema(validated.schema).parquet(path)
    verdicts = (ACCEPTED, REJECTED, BLANK)
    counts = stored.agg(
        *(count_if(col("verdict") == v).alias(v) for v in verdicts)
    ).first()
    if sum(counts) != (input_count := lines.count()):
        raise LineCountMismatchError(
            f"{input_count} lines came in, but {counts.asDict()} were stored"
        )
    return ValidationResult(
        accepted=stored.filter(col("verdict") == ACCEPTED).select(
            *metadata_cols, *FIELDS
        ),
        rejected=stored.filter(col("verdict") == REJECTED).select(
            *metadata_cols, "reasons", "payload"
        ),
        counts=counts.asDict(),
    )


class Quarantine:
    """A stored clean table and its quarantined lines, which can be replayed with new rules.

    Pass 0 validates the export; each later pass revalidates the lines the previous pass rejected.
    Each pass commits its accepted and rejected lines atomically, so interruptions and retries
    cause no data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._passes = CommitLog(spark, path)

    def admit(self, lines: DataFrame) -> None:
        """Validate (`line_id`, `payload`) rows with the standard rules. Later calls are no-ops."""
        if self._passes.last() < 0:
            self._screen(lines, STANDARD_RULES)

    def replay(self, rules: CleaningRules) -> None:
        """Revalidate quarantined lines with `rules` and move the valid ones to the clean table."""
        self._screen(self.held(), rules)

    def table(self) -> DataFrame:
        """Return accepted lines with `line_id`, the nine fields and the `stored_in` pass number."""
        accepted_dfs = (
            self._lines(number, ACCEPTED) for number in self._passes.names()
        )
        return reduce(DataFrame.union, accepted_dfs).select(
            "line_id", *FIELDS, "stored_in"
        )

    def held(self) -> DataFrame:
        """Return the lines still in quarantine, with their rejection `reasons`."""
        return self._lines(self._passes.last(), REJECTED).select(
            "line_id", "reasons", "payload"
        )

    def _screen(self, lines: DataFrame, rules: CleaningRules) -> None:
        attempt_name = self._passes.attempt(self._passes.last() + 1)
        validate_lines(
            lines.select("line_id", "payload"), f"{self.path}/{attempt_name}", rules
        )
        self._passes.mark(attempt_name)

    def _lines(self, number: int, verdict: str) -> DataFrame:
        validation_ddl = "reasons string, payload string, verdict string"
        reader = self.spark.read.schema(
            f"line_id bigint, {CLEAN_SCHEMA.toDDL()}, {validation_ddl}"
        )
        stored = reader.parquet(f"{self.path}/{self._passes.names()[number]}")
        return stored.filter(col("verdict") == verdict).withColumn(
            "stored_in", lit(number)
        )


class IncrementalLoader:
    """Incrementally appends cleaned lines from newly landed files to a table.

    Each run is a streaming query with an `availableNow` trigger. The checkpoint tracks processed
    files and the sink's metadata log tracks committed batches, so an interrupted run resumes under
    the same run number with exactly-once semantics. `rules` apply only to newly loaded files;
    existing rows are not reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        path: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        self.spark = spark
        self.landing_path = landing_path
        self.path = path
        self.rules = rules
        self._runs = CommitLog(spark, path)

    def run(self, files_per_batch: int | None = None) -> int:
        """Load new files and return the 1-based run number."""
        run_number = max(self._runs.last(), 0) + 1
        lines = json_lines.stream_export_lines(
            self.spark, self.landing_path, files_per_batch
        )
        is_malformed = (col("status") == MALFORMED).alias("malformed")
        query = (
            clean_lines(lines, self.rules)
            .select(
                "file_name",
                lit(run_number).alias("loaded_in_run"),
                is_malformed,
                *FIELDS,
            )
            .writeStream.trigger(availableNow=True)
            .start(
                f"{self.path}/table",
                "parquet",
                checkpointLocation=f"{self.path}/checkpoint",
            )
        )
        query.awaitTermination()
        self._runs.mark(self._runs.attempt(run_number))
        return run_number

    def table(self) -> DataFrame:
        """Return loaded rows with `file_name`, `loaded_in_run`, `malformed` and the nine fields."""
        schema = f"file_name string, loaded_in_run int, malformed boolean, {CLEAN_SCHEMA.toDDL()}"
        return self.spark.read.schema(schema).parquet(f"{self.path}/table")

    def loaded_files(self) -> DataFrame:
        """Return each file's run number, record count, malformed count and total lines of code."""
        table = self.table()
        return table.groupBy("file_name").agg(
            F.min("loaded_in_run").alias("loaded_in_run"),
            count("*").alias("records"),
            count_if("malformed").alias("malformed"),
            F.sum(RepoCounts.of(table).total_lines()).alias("lines"),
        )
