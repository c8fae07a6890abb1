"""Top-N selection, latest-record deduplication and random sampling per group.

Spark evaluates a filter on `row_number` or `rank` in two steps, applying the per-group limit
within each input partition before the shuffle. A hot key therefore shuffles only a few rows per
partition instead of the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, xxhash64

from ticketloom.operators.joins import join_group_columns


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int = 1,
) -> DataFrame:
    """Return the first `limit` rows of each group, ordered by `order_cols`."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, determined by the highest `version_cols` values."""
    return top_n_per_group(df, key_cols, [desc(column) for column in version_cols])


def filter_max_score(df: DataFrame, score: Column) -> DataFrame:
    """Return all rows with the maximum score, without shuffling them however many tie.

    The score is computed twice, so it must be exact: not a sum of floating-point numbers.
    """
    return df.filter(score == df.agg(F.max(score)).scalar())


def top_ranks_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    max_rank: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's rows ranked up to `max_rank` by descending score, including ties."""
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(score_col)))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= max_rank)


def top_n_rows(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows by `order_cols`, with their 1-based `position`."""
    position = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(limit).select(position.alias("position"), "*")


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample `sample_size` rows per group and add the exact `group_size`.

    Sampling uses a hash of the unique `key_col`, so it is independent of row order and retries.
    """
    key_hash = xxhash64(lit(seed), key_col)
    group_sizes = df.groupBy(*group_cols).agg(count("*").alias("group_size"))
    return join_group_columns(
        top_n_per_group(df, group_cols, [key_hash, key_col], sample_size),
        group_sizes,
        group_cols,
    )
