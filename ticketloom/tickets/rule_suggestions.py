"""Profile a raw export to suggest column types and cleaning rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    trim,
    when,
)

from ticketloom.functions import scalars
from ticketloom.functions.json_text import preserve_number_literals
from ticketloom.functions.scalars import matches_trimmed
from ticketloom.workspace import materialize

# Common string representations of boolean values.
BOOLEAN_TOKENS = ("true", "false", "yes", "no", "y", "n", "t", "f", "1", "0")

# Minimum fraction of a column's non-empty values that must match a type for it to be suggested.
TYPE_MATCH_THRESHOLD = 0.8

_NUMERIC_TYPES = ("bigint", "double")
_NON_STRING_TYPES = ("boolean", "date", *_NUMERIC_TYPES)


def suggest_rules(raw_df: DataFrame) -> DataFrame:
    """Return the `suggested_type` and each applicable cleaning `rule` per top-level field.

    `records`, `share` and `spellings` are the count, fraction and distinct count of non-null
    values a rule would affect, and `example` is the most frequent one. The `convert` rule counts
    values that parse without cleaning. Suggestions do not depend on field names, and each
    distinct value is evaluated once.
    """
    value = col("raw_value")
    fields = from_json(preserve_number_literals(col("payload")), "map<string,string>")
    value_counts_df = (
        raw_df.select(explode(fields).alias("column_name", "raw_value"))
        .filter(value.isNotNull())
        .groupBy("column_name", _strip_nested_content(value).alias("raw_value"))
        .agg(count("*").alias("records"))
    )
    matching_types = _matching_predicate_names(_type_predicates(value))
    values_df = materialize(
        value_counts_df.withColumn("readable_as", matching_types), "raw-values"
    )

    case_window = Window.partitionBy("column_name", lower(value))
    is_case_variant = row_number().over(case_window.orderBy(desc("records"), value)) > 1
    return (
        values_df.withColumn("rarer_case", is_case_variant)
        .join(_suggest_types(values_df), expr("column_name <=> typed_column"))
        .withColumn("rule", explode(_matching_predicate_names(_rule_predicates(value))))
        .groupBy("column_name", "suggested_type", "rule")
        .agg(
            F.sum("records").alias("records"),
            (F.sum("records") / F.max("column_values")).alias("share"),
            count("*").alias("spellings"),
            min_by(value, struct(-col("records"), value)).alias("example"),
        )
    )


def _strip_nested_content(value: Column) -> Column:
    """Replace JSON arrays and objects with placeholders, since no rule depends on their content."""
    return (
        when(
            value.rlike(r'\A\[(?:[\[\]{"\d-]|true|false|null)') & value.endswith("]"),
            "[...]",
        )
        .when(value.rlike(r'\A\{["}]') & value.endswith("}"), "{...}")
        .otherwise(value)
    )


def _type_predicates(value: Column) -> dict[str, Column]:
    """Return a match predicate for each candidate type, narrowest type first."""
    return {
        "array": value == "[...]",
        "struct": value == "{...}",
        "boolean": scalars.to_flag(value, BOOLEAN_TOKENS, trim=True),
        "bigint": matches_trimmed(value, r"[+-]?\d{1,18}"),
        "double": scalars.to_float(value).isNotNull(),
        "date": scalars.to_date(value).isNotNull(),
    }


def _suggest_types(values_df: DataFrame) -> DataFrame:
    value = col("raw_value")
    record_count = col("records")
    patterns = (scalars.date_pattern(fmt)[0] for fmt in scalars.EXTRA_DATE_FORMATS)
    matches_extra_date_format = matches_trimmed(value, "|".join(patterns))
    predicates = {
        name: array_contains("readable_as", name) for name in _type_predicates(value)
    }
    predicates["date"] |= matches_extra_date_format
    min_matches = TYPE_MATCH_THRESHOLD * F.sum(when(trim(value) != "", record_count))
    candidates = (
        when(F.sum(when(cond, record_count)) >= min_matches, name)
        for name, cond in predicates.items()
    )
    return values_df.groupBy(col("column_name").alias("typed_column")).agg(
        coalesce(*candidates, lit("string")).alias("suggested_type"),
        F.sum(record_count).alias("column_values"),
    )


def _rule_predicates(value: Column) -> dict[str, Column]:
    dtype = col("suggested_type")
    is_non_string = dtype.isin(*_NON_STRING_TYPES)
    is_numeric = dtype.isin(*_NUMERIC_TYPES)
    is_date = dtype == "date"
    is_parsable = (dtype == "string") | array_contains("readable_as", dtype)
    repair_rules = {
        "empty_to_null": trim(value) == "",
        "cut_fraction": (dtype == "bigint") & matches_trimmed(value, r"[+-]?\d*\.\d+"),
        "strip_unit": is_numeric
        & ~is_parsable
        & matches_trimmed(value, r"[+-]?[\d.]+ ?[A-Za-z%+]+"),
        "strip_prefix": is_numeric & matches_trimmed(value, r"[A-Za-z#]+-?\d+"),
        "drop_thousands_comma": is_numeric
        & matches_trimmed(value, r"[+-]?\d{1,3}(?:,\d{3})++"),
        "read_decimal_comma": is_numeric & matches_trimmed(value, r"[+-]?\d+,\d{1,2}"),
        **{
            f"read_layout {fmt}": is_date
            & scalars.to_date_with_format(value, fmt).isNotNull()
            for fmt in scalars.EXTRA_DATE_FORMATS
        },
    }
    return {
        "convert": is_parsable,
        "trim": value.rlike(r"\A[\x00-\x20\xA0]|[\x00-\x20\xA0]\z"),
        "unify_case": dtype.isin("string", "boolean") & col("rarer_case"),
        "drop_time_of_day": is_date & is_parsable & value.rlike(r"\d[ T]\S"),
        "check_negative": is_numeric & is_parsable & value.rlike(r"\A\s*-[0.]*[1-9]"),
        "check_not_finite": is_numeric & ~scalars.is_finite(scalars.to_float(value)),
        **repair_rules,
        "unreadable_to_null": is_non_string
        & ~is_parsable
        & ~greatest(*repair_rules.values()),
    }


def _matching_predicate_names(predicates: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(cond, name) for name, cond in predicates.items()))
    )
