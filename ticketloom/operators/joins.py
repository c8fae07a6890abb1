"""Skew-tolerant joins of per-group aggregates back to their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_group_columns(
    df: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `groups`, which must have one row per key, to `df` using null-safe equality.

    Adaptive query execution broadcasts `groups` if it is small at runtime and otherwise splits
    skewed partitions across tasks. Splitting requires both sides to come directly from a shuffle,
    which is not the case in a plain join with an aggregate on the same key. The null-safe
    comparison hashes differently from that aggregate, forcing a separate shuffle of `groups`.
    """
    key_aliases = {key: f"_group_{key}" for key in by}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(groups.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
