"""Identify areas of the codebase by clustering engineers on their repo activity."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from ticketloom.operators import filters
from ticketloom.operators.nested import explode_repo_entries
from ticketloom.tickets.repos import CORE_REPOS
from ticketloom.workspace import materialize


@dataclass(frozen=True)
class CodeAreas:
    """Clustering results.

    `members` holds the assignments (engineer, entries, cluster), and `areas` holds the cluster
    summaries (cluster, engineers, centre), where `centre` is the centroid keyed by repo.
    """

    members: DataFrame
    areas: DataFrame


def cluster_engineers(
    tickets: DataFrame,
    num_clusters: int = 6,
    min_entries: int = 10,
    repos: tuple[str, ...] = CORE_REPOS,
    seed: int = 1,
) -> CodeAreas:
    """Cluster engineers with k-means on the share of their entries in each of `repos`."""
    repo_names = lit(list(repos))

    def get_repo_share(repo: Column) -> Column:
        return coalesce(try_element_at("counts", repo), lit(0)) / col("entries")

    profiles_df = materialize(
        explode_repo_entries(filters.not_null(tickets, "engineer"), "engineer")
        .groupBy("engineer", "repo")
        .count()
        .groupBy("engineer")
        .agg(
            F.sum("count").alias("entries"),
            map_from_entries(collect_list(struct("repo", "count"))).alias("counts"),
        )
        .filter(col("entries") >= min_entries)
        .select(
            "engineer",
            "entries",
            transform(repo_names, get_repo_share).alias("profile"),
        ),
        "profiles",
    )
    # K-means fails unless it can initialise at least two distinct centroids.
    if not profiles_df.selectExpr("min(profile) <> max(profile)").first()[0]:
        clustered_df = profiles_df.withColumn("cluster", lit(0))
    else:
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster")
        clustered_df = kmeans.fit(features_df).transform(features_df)

    centroid = expr(
        f"array({', '.join(f'avg(profile[{i}])' for i in range(len(repos)))})"
    )
    return CodeAreas(
        clustered_df.select("engineer", "entries", "cluster"),
        clustered_df.groupBy("cluster").agg(
            count("*").alias("engineers"),
            map_from_arrays(repo_names, centroid).alias("centre"),
        ),
    )
