"""Entity resolution for engineer names and collaboration graph analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from ticketloom.functions.scalars import normalize_text
from ticketloom.operators import components, filters
from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.network import Network
from ticketloom.workspace import materialize


def find_name_variants(tickets: DataFrame) -> DataFrame:
    """Return names that differ only in whitespace, with their `preferred` spelling."""
    name_counts = _count_records_by_engineer(tickets).withColumn(
        "folded", normalize_text(col("engineer"))
    )
    variants = _with_most_frequent_spelling(name_counts, "folded").filter(
        col("spellings") > 1
    )
    return variants.select("engineer", col("identity").alias("preferred"), "records")


def find_alias_groups(tickets: DataFrame) -> DataFrame:
    """Cluster names transitively by edit distance 1, using the most frequent as the `identity`."""
    name_counts = materialize(_count_records_by_engineer(tickets), "names")
    edges = components.edges_within_one_edit(name_counts, "engineer")
    labeled = components.with_component(name_counts, "engineer", edges)
    return _with_most_frequent_spelling(labeled, "component").select(
        "engineer", "identity", "records", "spellings"
    )


def find_collaboration_groups(tickets: DataFrame) -> DataFrame:
    """Return the name and size of each engineer's connected component, linked by shared tickets."""
    key = "jira_ticket_id"
    assigned = filters.not_null(tickets, "engineer").select(key, "engineer")
    ticket_engineers = materialize(assigned.distinct(), "seats")
    edges = components.edges_by_shared_key(
        filters.not_null(ticket_engineers, key), [key], "engineer"
    )
    labeled = components.with_component(
        ticket_engineers.select("engineer").distinct(), "engineer", edges
    )
    groups = labeled.groupBy("component").agg(
        F.min("engineer").alias("group_name"), count("*").alias("group_size")
    )
    return join_group_columns(labeled, groups, ["component"]).drop("component")


def compute_collaboration_rank(tickets: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute `partners` and a weighted PageRank `score` for each engineer who shares a ticket."""
    network = Network.of(tickets, "jira_ticket_id", "engineer")
    ranked = network.partner_counts().join(network.page_rank(iterations), "member")
    return ranked.withColumnRenamed("member", "engineer")


def _count_records_by_engineer(tickets: DataFrame) -> DataFrame:
    assigned = filters.not_null(tickets, "engineer")
    return assigned.groupBy("engineer").agg(count("*").alias("records"))


def _with_most_frequent_spelling(name_counts: DataFrame, group_col: str) -> DataFrame:
    most_frequent = min_by("engineer", struct(-col("records"), "engineer"))
    groups = name_counts.groupBy(group_col).agg(
        most_frequent.alias("identity"), count("*").alias("spellings")
    )
    return join_group_columns(name_counts, groups, [group_col])
