"""Explode nested arrays into rows and collect rows into sorted arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    posexplode_outer,
    sort_array,
    try_element_at,
)
from pyspark.sql.types import StructType

from ticketloom.functions.lists import (
    ELEMENT,
    RepoCounts,
    entries_to_pairs,
    quote_identifier,
)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once per row.

    Predicate pushdown inlines a column's expression into every filter that references it.
    Wrapping the expression in a generator that emits exactly one value prevents this.
    """
    return df.select("*", explode(array(value)).alias(name))


def flatten_structs(
    df: DataFrame, array_col: Column | str, *keep_cols: str
) -> DataFrame:
    """Return one row per array element with `keep_cols`, its 1-based `position` and its fields.

    Null and empty arrays produce no rows; a null element produces a row of null fields.
    """
    position = expr("position + 1 AS position")
    return _explode_with_position(df, array_col, keep_cols).select(
        *keep_cols, position, f"{ELEMENT}.*"
    )


def explode_maps(df: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Explode an array of maps into one row per pair, with `keep_cols`, `key` and `value`.

    All pairs are included regardless of value. Null and empty arrays and maps produce no rows.
    """
    pairs = entries_to_pairs(array_compact(array_col))
    return flatten_structs(df, pairs, *keep_cols).drop("position")


def lookup_in_maps(
    df: DataFrame, array_col: str, key: object, *keep_cols: str
) -> DataFrame:
    """Return one row per map with `keep_cols`, its 1-based `position` and the `value` for `key`.

    The value is null if the map is null or lacks the key. Null and empty arrays produce no rows.
    """
    position = expr("position + 1 AS position")
    value = try_element_at(ELEMENT, lit(key)).alias("value")
    return _explode_with_position(df, array_col, keep_cols).select(
        *keep_cols, position, value
    )


def explode_repo_elements(
    df: DataFrame, *keep_cols: str, column: str = "lines_per_repo", outer: bool = False
) -> DataFrame:
    """Explode an array of repo counts into one row per element, for `RepoCounts` expressions.

    With `outer`, a null or empty array is treated as one null element.
    """
    element_type = df.schema[column].dataType.elementType
    if not isinstance(element_type, StructType):
        return _explode_with_position(df, column, keep_cols, outer).drop("position")
    # Extracting each field once into its own column more than halves the generated code. With a
    # few dozen repos, that determines whether the JVM still compiles it. Spark optimises the
    # rebuilt struct away.
    slot_cols = [f"_slot{i}" for i in range(len(element_type))]
    fields_sql = ", ".join(
        f"{slot} AS {quote_identifier(repo)}"
        for slot, repo in zip(slot_cols, element_type.names)
    )
    inlined_df = df.select(
        *keep_cols, (inline_outer if outer else inline)(column).alias(*slot_cols)
    )
    return inlined_df.select(*keep_cols, expr(f"struct({fields_sql})").alias(ELEMENT))


def explode_repo_entries(
    df: DataFrame, *keep_cols: str, column: str = "lines_per_repo", outer: bool = False
) -> DataFrame:
    """Return one row per repo entry, with `keep_cols`, `repo` and `lines`.

    With `outer`, arrays and elements without an entry are retained as rows with a null repo.
    """
    counts = RepoCounts.of(df, column)
    # As in `with_column_evaluated_once`, the generator stops the filter re-evaluating the lookup.
    entry = expr(f"inline(array(struct({counts.entry_repo}, {counts.entry_lines})))")
    elements = explode_repo_elements(df, *keep_cols, column=column, outer=True)
    entries = elements.select(*keep_cols, entry.alias("repo", "lines"))
    return entries if outer else entries.filter("repo IS NOT NULL")


def explode_entries_for_repo(
    df: DataFrame, repo: str, *keep_cols: str, column: str = "lines_per_repo"
) -> DataFrame:
    """Return the `explode_repo_entries` rows for a single repo, matched case-sensitively.

    Only repos that sort before it can take precedence within an element, so the later fields of
    sparse structs are pruned from the scan.
    """
    candidate_repos = [
        name for name in RepoCounts.of(df, column).slots or () if name <= repo
    ]
    if candidate_repos:
        required_fields = (
            col(column).getField(name).alias(name) for name in candidate_repos
        )
        df = df.withColumn(column, arrays_zip(*required_fields))
    return explode_repo_entries(df, *keep_cols, column=column).filter(
        col("repo") == repo
    )


def explode_repo_counts(
    df: DataFrame, *keep_cols: str, column: str = "lines_per_repo"
) -> DataFrame:
    """Return one row per non-null count of any sign, with `repo`, `lines` and `is_entry`."""
    counts = RepoCounts.of(df, column)
    elements = explode_repo_elements(df, *keep_cols, column=column).withColumn(
        "_entry", expr(counts.entry_repo)
    )
    id_cols = [*keep_cols, "_entry"]
    if counts.slots:
        wide_df = elements.selectExpr(
            *id_cols,
            *(
                f"{count} AS {quote_identifier(name)}"
                for name, count in counts.slots.items()
            ),
        )
        pairs = wide_df.unpivot(id_cols, None, "repo", "lines").filter(
            col("lines").isNotNull()
        )
    else:
        pairs = elements.selectExpr(
            *id_cols, f"explode({counts.count_map}) AS (repo, lines)"
        )
    is_entry = col("repo").eqNullSafe(col("_entry"))
    return pairs.select(*keep_cols, "repo", "lines", is_entry.alias("is_entry"))


def collect_sorted(element: Column, *, ascending: bool = True) -> Column:
    """Collect the non-null elements of a group into an array sorted by their fields.

    Null fields come first when ascending and last when descending. Sorting the collected array
    makes the result independent of shuffle order. Use it on pre-aggregated rows.
    """
    return sort_array(collect_list(element), ascending)


def _explode_with_position(
    df: DataFrame,
    array_col: Column | str,
    keep_cols: Sequence[str],
    outer: bool = False,
) -> DataFrame:
    # Spark adds a non-empty check before an inner explode, which evaluates a computed array two
    # more times. Using an outer explode and dropping the placeholder rows evaluates it once.
    elements = df.select(
        *keep_cols, posexplode_outer(array_col).alias("position", ELEMENT)
    )
    return elements if outer else elements.filter("position IS NOT NULL")
