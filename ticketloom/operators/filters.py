"""Row filters with explicit null handling."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this keeps NaN values."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def in_date_range(
    df: DataFrame,
    column: str,
    start: datetime.date,
    end: datetime.date,
    *,
    keep_null: bool = False,
) -> DataFrame:
    """Keep rows dated between `start` and `end` inclusive, plus null dates if `keep_null`."""
    in_range = col(column).between(start, end)
    return df.filter(in_range | col(column).isNull() if keep_null else in_range)


def filter_true(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is true; false and null are both dropped."""
    return df.filter(col(column))


def not_negative(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is non-negative. NaN is kept and null is dropped."""
    return df.filter(col(column) >= 0)


def filter_array_length(df: DataFrame, column: str, length: int) -> DataFrame:
    """Keep rows whose array has exactly `length` elements, counting null elements."""
    return df.filter(array_size(column) == length)
