"""Table digests that are independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    map_values,
    md5,
    monotonically_increasing_id,
    sort_array,
    substring,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ticketloom.operators.ordered import number_rows
from ticketloom.workspace import materialize


def fingerprint(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count` and a `fingerprint` of all non-grouping columns, overall or per group.

    Each value is encoded as `<length>:<text>`, or `~` for null. The fingerprint is the exact sum of
    the first 60 bits of each row's MD5, so duplicate rows do not cancel out and the fingerprints of
    a table's partitions sum to that of the whole table.
    """
    fields = [field for field in df.schema if field.name not in by]
    text = concat(*(_encode(col(field.name), field.dataType) for field in fields))
    digest = (
        conv(substring(md5(text), 1, 15), 16, 10).cast("bigint").cast("decimal(38,0)")
    )
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        coalesce(F.sum(digest), lit(0)).alias("fingerprint"),
    )


def with_row_order(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Number the rows in their current order to make a digest order-sensitive."""
    snapshot = materialize(
        df.withColumn("_order", monotonically_increasing_id()), "delivered"
    )
    return number_rows(snapshot, ["_order"], output_col).drop("_order")


def _encode(value: Column, data_type: DataType) -> Column:
    text = _text(value, data_type)
    return coalesce(concat(length(text).cast("string"), lit(":"), text), lit("~"))


def _text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return array_join(
            transform(value, lambda v: _encode(v, data_type.elementType)), ""
        )
    if isinstance(data_type, MapType):
        pairs = transform_values(
            value,
            lambda k, v: concat(
                _encode(k, data_type.keyType), _encode(v, data_type.valueType)
            ),
        )
        return array_join(sort_array(map_values(pairs)), "")
    if isinstance(data_type, StructType):
        fields = (_encode(value[field.name], field.dataType) for field in data_type)
        return when(value.isNotNull(), concat(*fields))
    return value.cast("string")
