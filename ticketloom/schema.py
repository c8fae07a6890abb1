"""Schemas for the nine fields of a ticket record, and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)


def _build_ticket_schema(revenue_type: DataType, lines_type: DataType) -> StructType:
    kpi_type = (
        StructType().add("initiative", StringType()).add("new_revenue", revenue_type)
    )
    return (
        StructType()
        .add("jira_ticket_id", IntegerType())
        .add("date", DateType())
        .add("completed", BooleanType())
        .add("num_slack_messages", IntegerType())
        .add("num_hours", FloatType())
        .add("engineer", StringType())
        .add("ticket_description", StringType())
        .add("kpis", ArrayType(kpi_type))
        .add("lines_per_repo", ArrayType(MapType(StringType(), lines_type)))
    )


# Cleaning keeps nested numbers at 64 bits; the schema declared to consumers downcasts them.
CLEAN_SCHEMA = _build_ticket_schema(DoubleType(), LongType())
DECLARED_SCHEMA = _build_ticket_schema(FloatType(), IntegerType())

FIELDS = tuple(CLEAN_SCHEMA.names)
LIST_FIELDS = ("kpis", "lines_per_repo")
SCALAR_FIELDS = tuple(name for name in FIELDS if name not in LIST_FIELDS)

# Fields whose raw text can fail to parse, in which case cleaning sets the value to null.
PARSED_FIELDS = ("jira_ticket_id", "date", "num_slack_messages", "num_hours")


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""


def describe_schema(df: DataFrame) -> dict[str, str]:
    """Return a mapping of column names to SQL types, in column order."""
    return dict(df.dtypes)


def verify_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Return `df` if its column names, order and types, including nested ones, match `expected`.

    Nullability is ignored. Raises `SchemaMismatchError` naming the first mismatched column.
    """
    actual = df.dtypes
    for position, field in enumerate(expected):
        if position >= len(actual):
            raise SchemaMismatchError(f"column {field.name} is missing")
        name, data_type = actual[position]
        if name != field.name:
            raise SchemaMismatchError(
                f"column {position + 1} is {name}, expected {field.name}"
            )
        if data_type != field.dataType.simpleString():
            raise SchemaMismatchError(
                f"column {name} is {data_type}, expected {field.dataType.simpleString()}"
            )
    if len(actual) > len(expected):
        raise SchemaMismatchError(f"column {actual[len(expected)][0]} is not expected")
    return df
