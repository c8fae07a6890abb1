"""Train/test split shared by all prediction jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

TRAIN, TEST, MISSING = "train", "test", "missing"

# Hold out all records of every fifth ticket, so duplicate test records cannot leak into training.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Predictions:
    """Predicted `rows` for unlabelled and test records, plus one row of test `quality` metrics."""

    rows: DataFrame
    quality: DataFrame


def with_split_role(tickets: DataFrame, label: Column) -> DataFrame:
    """Add `label` and `role` columns; the role is missing for null labels, else test or train."""
    is_holdout = col("jira_ticket_id") % HOLDOUT_MODULUS == 0
    role = when(col("label").isNull(), MISSING).when(is_holdout, TEST).otherwise(TRAIN)
    return tickets.withColumn("label", label).withColumn("role", role)


def deduplicate_training_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate training examples on all columns except `record_id`.

    Models train on every labelled row unless `fold_copies` is set. Use that option for exports in
    which a heavily duplicated record would bias the model.
    """
    non_training_id = when(col("role") != TRAIN, col("record_id"))
    return examples.withColumn("record_id", non_training_id).distinct()


def filter_by_role(examples: DataFrame, *roles: str) -> DataFrame:
    """Return the examples whose `role` is in `roles`."""
    return examples.filter(col("role").isin(*roles))
