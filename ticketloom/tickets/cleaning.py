"""Transform raw ticket records into the clean table.

Each clean value depends only on its own row, so cleaning is a single projection with no shuffle
and supports both batch and streaming input. Only pooling aggregates across rows.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from ticketloom.functions import scalars
from ticketloom.functions.lists import RepoCounts, quote_identifier
from ticketloom.operators import filters
from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.nested import explode_repo_elements, explode_repo_entries
from ticketloom.schema import (
    CLEAN_SCHEMA,
    DECLARED_SCHEMA,
    FIELDS,
    LIST_FIELDS,
    describe_schema,
    verify_schema,
)

log = logging.getLogger(__name__)

FLIP, DROP = "flip", "drop"

# Cleaning rule for each scalar field. The description and KPIs are passed through unchanged.
RULES = {
    "jira_ticket_id": scalars.to_int,
    "date": scalars.to_date,
    "completed": scalars.to_flag,
    "num_slack_messages": scalars.to_int,
    "num_hours": scalars.to_magnitude,
    "engineer": scalars.to_name,
}


def clean_value(raw: DataFrame, field: str, column: str | None = None) -> Column:
    """Build the cleaning expression for a scalar field from a typed or string source column."""
    column = column or field
    return _apply_rule(
        field, column, isinstance(raw.schema[column].dataType, NumericType)
    )


@cache
def _apply_rule(field: str, column: str, is_number: bool) -> Column:
    value = col(quote_identifier(column))
    rule = RULES.get(field)
    if is_number and rule is scalars.to_int:
        return value.try_cast("int")
    text = value.cast("string")
    return rule(text) if rule else text


def clean_scalars(raw: DataFrame) -> DataFrame:
    """Clean the scalar fields present in `raw`, leaving other columns unchanged.

    This is sufficient for the analyses: they read entries directly from the raw repo arrays, which
    is faster than building the clean arrays first.
    """
    return raw.withColumns(
        {name: clean_value(raw, name) for name in raw.columns if name in RULES}
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Clean the scalar fields and repo arrays, keeping extra columns such as a record id."""
    entries = RepoCounts.of(raw).entries()
    return clean_scalars(raw).withColumn("lines_per_repo", entries)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning options for non-standard exports. The defaults apply the standard rules.

    `names` maps fields to source columns where they differ; columns are not renamed. `true_words`
    are the values treated as completed, after trimming if `trim_flags` is set. When the standard
    rule cannot parse a value, fallbacks strip one of `id_prefixes` from ids, strip one of
    `hour_units` from hours, and try `date_layouts` in order for dates. `negative_hours` either
    takes the absolute value (`FLIP`) or drops rows with negative, missing or unparseable hours
    (`DROP`).
    """

    names: Mapping[str, str] | None = None
    true_words: Sequence[str] = scalars.TRUE_WORDS
    trim_flags: bool = False
    date_layouts: Sequence[str] = ()
    id_prefixes: Sequence[str] = ()
    hour_units: Sequence[str] = ()
    negative_hours: str = FLIP
    keep_null_engineers: bool = True

    def __post_init__(self):
        if self.negative_hours not in (FLIP, DROP):
            raise ValueError(f"negative hours can be treated by {FLIP!r} or {DROP!r}")
        if unknown_fields := set(self.names or ()) - set(FIELDS):
            raise ValueError(f"there are no fields {sorted(unknown_fields)}")

    def name(self, field: str) -> str:
        """Return the source column name for one of the nine fields."""
        return (self.names or {}).get(field, field)

    def value(self, raw: DataFrame, field: str) -> Column:
        """Build the cleaning expression for a field in `RULES`."""
        text = self._text(field)
        if field == "completed":
            return scalars.to_flag(text, self.true_words, trim=self.trim_flags)
        if field == "num_hours":
            return F.abs(self._signed_hours())
        candidates = [clean_value(raw, field, self.name(field))]
        if field == "jira_ticket_id" and self.id_prefixes:
            candidates.append(
                scalars.to_int(scalars.strip_prefix(text, self.id_prefixes))
            )
        if field == "date":
            candidates += [
                scalars.to_date_with_format(text, fmt) for fmt in self.date_layouts
            ]
        return coalesce(*candidates)

    def apply(self, raw: DataFrame, exempt: Column | bool = False) -> DataFrame:
        """Clean like `clean_records` using these rules, dropping rejected rows unless `exempt`."""
        if self.negative_hours == DROP:
            raw = raw.filter((self._signed_hours() >= 0) | exempt)
        if not self.keep_null_engineers:
            raw = raw.filter(self._text("engineer").isNotNull() | exempt)
        repos_column = self.name("lines_per_repo")
        clean_columns = {
            self.name(f): self.value(raw, f)
            for f in RULES
            if self.name(f) in raw.columns
        }
        return raw.withColumns(
            clean_columns | {repos_column: RepoCounts.of(raw, repos_column).entries()}
        )

    def _text(self, field: str) -> Column:
        return col(quote_identifier(self.name(field))).cast("string")

    def _signed_hours(self) -> Column:
        candidates = [self._text("num_hours")]
        if self.hour_units:
            candidates.append(scalars.strip_suffix(candidates[0], self.hour_units))
        return coalesce(*map(scalars.to_float, candidates))


STANDARD_RULES = CleaningRules()
STRICT_RULES = CleaningRules(negative_hours=DROP, keep_null_engineers=False)


def clean_tickets(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Clean `raw`, select `columns` (by default the nine fields) and log the resulting schema.

    The standard rules preserve the row count. Raises `TypeError` if `lines_per_repo` is not an
    array of per-repo counts.
    """
    default_columns = [quote_identifier(rules.name(field)) for field in FIELDS]
    clean_df = select_columns(rules.apply(raw), columns or default_columns)
    if log.isEnabledFor(logging.INFO):
        log.info("clean schema: %s", describe_schema(clean_df))
    return clean_df


def clean_tickets_strict(
    raw: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Like `clean_tickets`, but drop unassigned rows and those with negative or missing hours."""
    return clean_tickets(raw, columns, STRICT_RULES)


def select_columns(
    tickets: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select `columns` in order, defaulting to the nine fields if it is `None` or empty."""
    return tickets.select(*(columns or FIELDS))


def downcast_array(field: str) -> Column:
    """Cast a clean array to its declared 32-bit type; counts that overflow become null."""
    return col(field).try_cast(DECLARED_SCHEMA[field].dataType)


def conform_to_declared_schema(clean_df: DataFrame) -> DataFrame:
    """Downcast nested numeric fields. Raises `SchemaMismatchError` if schema validation fails."""
    verify_schema(clean_df, CLEAN_SCHEMA)
    downcast_df = clean_df.withColumns(
        {name: downcast_array(name) for name in LIST_FIELDS}
    )
    return verify_schema(downcast_df, DECLARED_SCHEMA)


def pool_entries(tickets: DataFrame, key: str = "jira_ticket_id") -> DataFrame:
    """Replace each row's repo entries with the sorted entries from all rows of its ticket.

    Rows without a ticket id get null, and their entries go to one extra, otherwise null row.
    Pooling inflates line totals (see `audits.pooling_inflation`), and each pooled array must
    fit in one row; `pooled_entry_counts` has neither drawback. Identical entries are run-length
    encoded for the shuffle and expanded only after the join.
    """
    repo_counts = RepoCounts.of(tickets)
    entry_counts_df = (
        explode_repo_elements(tickets, key)
        .selectExpr(
            key,
            f"{repo_counts.entry_repo} AS repo",
            f"{repo_counts.entry_lines} AS lines",
        )
        .groupBy(key, "repo", "lines")
        .count()
    )
    encoded_entry = when(col("repo").isNotNull(), struct("repo", "lines", "count"))
    # Computing `_has_id` as an aggregate lets both branches below share one scan and shuffle.
    pooled_df = entry_counts_df.groupBy(key).agg(
        sort_array(collect_list(encoded_entry)).alias("_runs"),
        (count(key) > 0).alias("_has_id"),
    )
    base_df = tickets.drop("lines_per_repo")
    joined_df = join_group_columns(
        filters.not_null(base_df, key), pooled_df.filter("_has_id"), [key], "left"
    )
    # Null keys bypass the join to avoid skew: they would all go to one task and never match.
    joined_df = joined_df.unionByName(
        base_df.filter(col(key).isNull()), allowMissingColumns=True
    )
    null_key_pool_df = pooled_df.filter("NOT _has_id")
    entries_sql = "flatten(transform(_runs, r -> array_repeat(map(r.repo, r.lines), int(r.count))))"
    return (
        joined_df.unionByName(null_key_pool_df, allowMissingColumns=True)
        .withColumn("lines_per_repo", expr(entries_sql))
        .select(tickets.columns)
    )


def pooled_entry_counts(tickets: DataFrame, key: str = "jira_ticket_id") -> DataFrame:
    """Count `repeats` of each (`repo`, `lines`) pair per ticket: a compact form of `pool_entries`.

    `ticket_records` is the ticket's total row count. Null ids are grouped as one ticket. The result
    never has more rows than there are entries, regardless of how many records share a ticket.
    """
    grouped_entries = explode_repo_entries(tickets, key).groupBy(key, "repo", "lines")
    record_counts_df = tickets.groupBy(key).agg(count("*").alias("ticket_records"))
    return join_group_columns(
        grouped_entries.agg(count("*").alias("repeats")), record_counts_df, [key]
    )
