"""ML jobs trained on ticket records. Each writes and logs an evaluation summary."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ticketloom.learning import code_areas, effort_models, initiatives
from ticketloom.plans import inputs
from ticketloom.sources.tables import store_table
from ticketloom.workspace import new_shared_path

log = logging.getLogger(__name__)


def impute_missing_hours(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Impute missing or unparseable hours from message counts, line counts and other fields."""
    predictions = effort_models.impute_hours(inputs.tickets(spark, data_dir))
    _write_summary(
        predictions.quality, output_dir or new_shared_path(spark, "hours-quality")
    )
    return predictions.rows


def predict_completion(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Predict the completion probability for records with a missing `completed` flag."""
    predictions = effort_models.predict_completion(inputs.tickets(spark, data_dir))
    _write_summary(
        predictions.quality, output_dir or new_shared_path(spark, "completion-quality")
    )
    return predictions.rows


def suggest_initiative(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Suggest an initiative from the description for records that have none."""
    predictions = initiatives.suggest_initiatives(inputs.tickets(spark, data_dir))
    _write_summary(
        predictions.quality, output_dir or new_shared_path(spark, "initiative-quality")
    )
    return predictions.rows


def cluster_engineers_by_repo_mix(
    spark: SparkSession, data_dir: str, output_dir: str = "", clusters: int = 6
) -> DataFrame:
    """Cluster engineers into code areas by the mix of repos they work in."""
    clustering = code_areas.cluster_engineers(inputs.tickets(spark, data_dir), clusters)
    _write_summary(clustering.areas, output_dir or new_shared_path(spark, "code-areas"))
    return clustering.members


def _write_summary(summary_df: DataFrame, path: str) -> None:
    """Write and log a small summary: a single row, or one row per cluster."""
    stored_df = store_table(summary_df, path)
    if log.isEnabledFor(logging.INFO):
        for row in stored_df.collect():
            log.info("%s: %s", path, row.asDict())
