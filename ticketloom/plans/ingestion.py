"""Jobs that load, validate and profile the JSON exports."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ticketloom.functions.scalars import EXTRA_DATE_FORMATS
from ticketloom.operators.joins import join_group_columns
from ticketloom.plans import inputs
from ticketloom.schema import FIELDS, PARSED_FIELDS
from ticketloom.sources.json_lines import read_export, write_export
from ticketloom.sources.tables import read_table, store_table
from ticketloom.tickets import ingest, rule_suggestions, structure
from ticketloom.tickets.cleaning import CleaningRules
from ticketloom.workspace import new_shared_path, new_scratch_path

# Fields added in later exports, with the types that downstream reports depend on.
ADDED_FIELDS = {
    "priority": "string",
    "reviewer": "string",
    "sprint": "struct<carried: boolean, number: bigint, points: double>",
    "tags": "array<string>",
}


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into one raw nested table, retaining malformed lines."""
    return read_export(spark, inputs.stage_export_files(spark, data_dir))


def load_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files and return the clean nine-column table."""
    return ingest.load_clean(spark, inputs.stage_export_files(spark, data_dir))


def load_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the export files, including fields added later as typed columns."""
    loaded_df = ingest.load_with_members(
        spark, inputs.stage_export_files(spark, data_dir), ADDED_FIELDS
    )
    return loaded_df.select(*FIELDS, *ADDED_FIELDS)


def flatten_repo_lines(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the lines per repo as a flat child table, covering every repo in the exports."""
    repo_lines_df = ingest.repo_lines(inputs.lines(spark, data_dir))
    return store_table(
        repo_lines_df, output_dir or new_shared_path(spark, "repo-lines")
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Clean and write the valid lines, and return those quarantined to prevent data loss."""
    lines = inputs.lines(spark, data_dir).select("line_id", "file_name", "payload")
    return ingest.validate_lines(
        lines, output_dir or new_shared_path(spark, "screened")
    ).rejected


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    id_prefixes: Sequence[str] = ("TKT-",),
    hour_units: Sequence[str] = ("h", "hours"),
    date_layouts: Sequence[str] = EXTRA_DATE_FORMATS,
) -> DataFrame:
    """Repair quarantined lines, release them into the clean table, and return each line's status.

    A second replay confirms that nothing repairable remains.
    """
    quarantine = ingest.Quarantine(
        spark, output_dir or new_shared_path(spark, "quarantine")
    )
    quarantine.admit(inputs.lines(spark, data_dir))
    repair_rules = CleaningRules(
        id_prefixes=id_prefixes, hour_units=hour_units, date_layouts=date_layouts
    )
    for _ in range(2):
        quarantine.replay(repair_rules)
    clean_df = quarantine.table().withColumn(
        "status", expr("if(stored_in = 0, 'accepted', 'released')")
    )
    quarantined_df = quarantine.held().withColumn("status", lit("held"))
    all_lines = clean_df.unionByName(quarantined_df, allowMissingColumns=True)
    return all_lines.select("line_id", "status", "reasons", *PARSED_FIELDS)


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    backfill_until: datetime.date = datetime.date(2023, 10, 1),
) -> DataFrame:
    """Load each export file exactly once, using a backfill followed by incremental runs.

    The first run sees the files that began to land before `backfill_until`, the second sees all,
    and the third confirms that nothing remains. Returns a summary of the loaded data per file.
    """
    lines = read_table(spark, data_dir, "ticket_json")
    is_backfill = F.min("landed_at").cast("date") < backfill_until
    files = lines.groupBy("file_name").agg(is_backfill.alias("backlog"))
    lines = join_group_columns(lines, files, ["file_name"])

    landing_dir = new_scratch_path(spark, "landing")
    loader = ingest.IncrementalLoader(
        spark, landing_dir, new_shared_path(spark, "loaded")
    )
    for batch_filter in (col("backlog"), ~col("backlog")):
        write_export(lines.filter(batch_filter), landing_dir, by_file_name=True)
        loader.run()
    loader.run()
    return loader.loaded_files()


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of the exports, including every observed repo and field."""
    return structure.infer_schema(inputs.lines(spark, data_dir))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fields and their types by month to detect schema drift."""
    return structure.detect_schema_drift(inputs.lines(spark, data_dir))


def suggest_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a type and cleaning rules for each field based on its distinct raw values."""
    return rule_suggestions.suggest_rules(inputs.lines(spark, data_dir))
