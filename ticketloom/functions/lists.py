"""Column expressions for a record's two nested arrays: KPIs and per-repo line counts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    concat_ws,
    expr,
    flatten,
    lit,
    map_entries,
    map_from_entries,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

# Alias that the SQL expressions in `RepoCounts` use to reference a single array element.
ELEMENT = "_element"


@dataclass(frozen=True)
class RepoCounts:
    """SQL expressions for reading an array of per-repo line counts.

    Elements are either sparse structs with one field per repo, as produced by schema inference and
    Parquet exports, or maps from repo to count. An element's *entry* is its first repo, in code
    point order, with a positive count. Extracting entries is idempotent, so analyses accept both
    raw and cleaned arrays.

    The expressions are generated as SQL because a struct needs one branch per repo.
    """

    column: str
    slots: Mapping[str, str] | None
    entry_repo: str
    entry_lines: str
    entry_map: str
    positive_counts: str
    positive_lines: str
    count_map: str | None

    @classmethod
    def of(cls, df: DataFrame, column: str = "lines_per_repo") -> "RepoCounts":
        """Build expressions for `column`; raise `TypeError` if not an array of per-repo counts."""
        data_type = df.schema[column].dataType
        element_type = getattr(data_type, "elementType", None)
        if isinstance(element_type, StructType) and element_type.fields:
            if all(_is_count_type(field.dataType) for field in element_type):
                return cls._of_structs(column, element_type)
        elif isinstance(element_type, MapType) and isinstance(
            element_type.keyType, StringType
        ):
            if _is_count_type(element_type.valueType):
                return cls._of_maps(column, element_type)
        raise TypeError(
            f"{column} is {data_type.simpleString()}, not a list of per-repo counts"
        )

    @classmethod
    def _of_structs(cls, column: str, struct_type: StructType) -> "RepoCounts":
        count_exprs = {
            name: _count_sql(
                f"{ELEMENT}.{quote_identifier(name)}", struct_type[name].dataType
            )
            for name in sorted(struct_type.names)
        }

        def first_positive_sql(template: str) -> str:
            branches = (
                f"if({count} > 0, {template.format(repo=_quote_literal(name), lines=count)}, NULL)"
                for name, count in count_exprs.items()
            )
            return f"coalesce({', '.join(branches)})"

        return cls(
            column,
            count_exprs,
            entry_repo=first_positive_sql("{repo}"),
            entry_lines=first_positive_sql("{lines}"),
            entry_map=first_positive_sql("map({repo}, {lines})"),
            positive_counts=_sum_sql(
                [f"if({count} > 0, 1, 0)" for count in count_exprs.values()]
            ),
            positive_lines=_sum_sql(
                [f"greatest({count}, 0L)" for count in count_exprs.values()]
            ),
            count_map=None,
        )

    @classmethod
    def _of_maps(cls, column: str, map_type: MapType) -> "RepoCounts":
        counts = ELEMENT
        if not isinstance(map_type.valueType, LongType):
            counts = f"transform_values({ELEMENT}, (k, v) -> {_count_sql('v', map_type.valueType)})"
        positives = f"filter(map_entries({counts}), pair -> pair.value > 0)"
        return cls(
            column,
            None,
            entry_repo=f"array_min({positives}).key",
            entry_lines=f"array_min({positives}).value",
            entry_map=f"map_from_entries(array(array_min({positives})))",
            positive_counts=f"coalesce(array_size({positives}), 0)",
            positive_lines=f"coalesce(aggregate({positives}, 0L, (n, pair) -> n + pair.value), 0L)",
            count_map=f"map_filter({counts}, (k, v) -> v IS NOT NULL)",
        )

    def entries(self) -> Column:
        """Return one single-key map per entry, in order, or null for a null or empty array."""
        source = quote_identifier(self.column)
        entries = f"array_compact(transform({source}, {ELEMENT} -> {self.entry_map}))"
        return expr(f"CASE WHEN array_size({source}) > 0 THEN {entries} END")

    def total_lines(self) -> Column:
        """Sum the line counts of the row's entries, returning 0 if there are none."""
        merge = f"(total, {ELEMENT}) -> total + coalesce({self.entry_lines}, 0L)"
        return expr(
            f"coalesce(aggregate({quote_identifier(self.column)}, 0L, {merge}), 0L)"
        )


def sum_array(values: Column) -> Column:
    """Sum an array of doubles, ignoring nulls; like `sum`, return null if no values remain."""
    initial = lit(None).cast("double")
    return aggregate(values, initial, lambda acc, x: coalesce(acc + x, acc, x))


def fill_null_kpis(kpis: Column) -> Column:
    """Replace each null element of the KPI array with a struct of two null fields."""
    return arrays_zip(
        kpis["initiative"].alias("initiative"), kpis["new_revenue"].alias("new_revenue")
    )


def entries_to_pairs(entries: Column) -> Column:
    """Convert single-key maps to (key, value) structs, which Spark can compare, group and sort."""
    return flatten(transform(entries, lambda entry: map_entries(entry)))


def pairs_to_entries(pairs: Column) -> Column:
    """Convert (key, value) structs to single-key maps; the inverse of `entries_to_pairs`."""
    return transform(pairs, lambda pair: map_from_entries(array(pair)))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names whose condition is true with commas, in order; empty if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def quote_identifier(name: str) -> str:
    """Quote a column or field name for SQL so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_count_type(data_type: DataType) -> bool:
    return isinstance(data_type, (NumericType, StringType))


def _count_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return f"CAST({value} AS BIGINT)"
    integer_check = (
        r"RLIKE r'\A-?\d+\z'" if isinstance(data_type, StringType) else "% 1 = 0"
    )
    return f"CASE WHEN {value} {integer_check} THEN try_cast({value} AS BIGINT) END"


def _sum_sql(terms: list[str]) -> str:
    """Sum the terms as a balanced expression tree, which stays shallow with hundreds of repos."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_sum_sql(terms[:middle])} + {_sum_sql(terms[middle:])})"
