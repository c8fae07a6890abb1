"""Column expressions for raw JSON lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    ltrim,
    regexp_replace,
    schema_of_variant,
    substr,
    substring_index,
    try_element_at,
    when,
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Integers and short decimals, which round-trip through the JSON parser unchanged.
_ROUND_TRIP_NUMBER = r"(?:0|-?[1-9]\d*+|-?\d{1,7}\.(?:0|\d{0,2}[1-9]))"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return ltrim(line, lit(" \t")) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Strip the leading byte order mark (BOM) that some writers add at the start of a file."""
    return when(line.startswith("\ufeff"), substr(line, lit(2))).otherwise(line)


def preserve_number_literals(line: Column) -> Column:
    """Quote a line's numeric literals if parsing would reformat any of them.

    `from_json` converts a number to a double before storing it in a string field, so `1e2` becomes
    `100.0` and `12000000.0` becomes `1.2E7`, which the cleaning rules treat differently. String
    literals are skipped, and malformed lines stay malformed. A cheap pre-check lets most lines
    bypass the rewrite.
    """
    needs_quoting = line.rlike(rf":\s*+(?=[-\d])(?!{_ROUND_TRIP_NUMBER}[\s,}}])")
    number_pattern = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
    return when(
        needs_quoting, regexp_replace(line, number_pattern, '$1"$2"')
    ).otherwise(line)


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, boolean, null, integer or fraction.

    An integer fits in 64 bits and has no decimal point or exponent; any other number is a fraction.
    """
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = expr(
        "map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string',"
        " 'BOOLEAN', 'boolean', 'VOID', 'null', 'BIGINT', 'integer')"
    )
    json_type = coalesce(try_element_at(type_map, sql_type), lit("fraction"))
    return when(value.isNotNull(), json_type)
