"""Running totals, lag and lead over ordered groups that may be too large for one task.

A window sends each group to a single task. To handle skew, `apply_over_ordered_groups` counts the
rows per group first. Small groups use ordinary windows. Large groups are range-partitioned into
slices that are processed in parallel and combined using one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from ticketloom.operators.joins import join_group_columns
from ticketloom.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.ticketloom.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_SLICE_COLUMN = "_slice"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


@dataclass(frozen=True)
class WindowOps:
    """Window operations partitioned on `by` and sorted ascending on `order`.

    `order` must be unique within each group.
    """

    by: Sequence[str]
    order: Sequence[Column | str]

    def with_previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the previous row's `value`, or null on a group's first row."""
        return df.withColumn(output_col, lag(value).over(self._window()))

    def with_next(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the next row's `value`, or null on a group's last row."""
        return df.withColumn(output_col, lead(value).over(self._window()))

    def with_totals(self, df: DataFrame, weight: Column) -> DataFrame:
        """Sum a non-null `weight` over preceding rows as `before` and over the group as `total`."""
        return df.withColumns(_totals(weight, self._window(), "before", "total"))

    def _window(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.by, *extra_partition_cols).orderBy(*self.order)


class _SlicedWindowOps(WindowOps):
    """Window operations on a DataFrame that `cut` has range-partitioned into slices."""

    def cut(self, df: DataFrame) -> DataFrame:
        # Range bounds are sampled, so materialize the slices to keep them consistent across reads.
        return materialize(
            self._ranges(df).withColumn(_SLICE_COLUMN, spark_partition_id()), "slices"
        )

    def with_previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        return self._with_neighbour(df, value, output_col, lag, max_by)

    def with_next(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        return self._with_neighbour(df, value, output_col, lead, min_by)

    def with_totals(self, df: DataFrame, weight: Column) -> DataFrame:
        offsets = (
            df.groupBy(*self.by, _SLICE_COLUMN)
            .agg(F.sum(weight).alias("_weight"))
            .withColumns(
                _totals(col("_weight"), self._across_slices(), "_offset", "total")
            )
            .drop("_weight")
        )
        preceding_sum = col("_offset") + _exclusive_cumulative_sum(
            weight, self._window(_SLICE_COLUMN)
        )
        return (
            self._placed(df, offsets)
            .withColumn("before", preceding_sum)
            .drop("_offset")
        )

    def _ranges(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.by, *self.order)

    def _placed(self, df: DataFrame, offsets: DataFrame) -> DataFrame:
        return join_group_columns(df, offsets, [*self.by, _SLICE_COLUMN])

    def _with_neighbour(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        shift_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        # The struct distinguishes a neighbour with a null value from no neighbour in the slice.
        wrapped_value = struct(value.alias("value"))
        boundary_values = (
            df.groupBy(*self.by, _SLICE_COLUMN)
            .agg(boundary_agg(wrapped_value, struct(*self.order)).alias("_carried"))
            .withColumn("_carried", shift_fn("_carried").over(self._across_slices()))
        )
        neighbour = coalesce(
            shift_fn(wrapped_value).over(self._window(_SLICE_COLUMN)), col("_carried")
        )
        return (
            join_group_columns(df, boundary_values, [*self.by, _SLICE_COLUMN])
            .withColumn(output_col, neighbour["value"])
            .drop("_carried")
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(_SLICE_COLUMN)


class _SortedWindowOps(_SlicedWindowOps):
    """Single-group variant that keeps slices in order, so sorting the result needs no shuffle."""

    def _ranges(self, df: DataFrame) -> DataFrame:
        # Unlike a repartition, a sort skips the shuffle if the input is already range-partitioned.
        return df.orderBy(*self.order)

    def _placed(self, df: DataFrame, offsets: DataFrame) -> DataFrame:
        # Safe to broadcast: a single group has one offset per partition, regardless of row count.
        return super()._placed(df, broadcast(offsets)).repartitionByRange(_SLICE_COLUMN)


def apply_over_ordered_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    transform: Callable[[DataFrame, WindowOps], DataFrame],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform(df, window_ops)`, splitting large groups across tasks.

    `df` is read more than once, first to compute group sizes. If it is expensive, materialize it
    or pass a cheaper DataFrame with the same group sizes as `counted`.
    """
    group_sizes = (df if counted is None else counted).groupBy(*group_cols).count()
    large_groups = group_sizes.filter(col("count") > get_rows_per_task(df.sparkSession))
    if large_groups.isEmpty():
        return transform(df, WindowOps(group_cols, order_cols))
    large_groups = materialize(large_groups.select(*group_cols), "large-groups")
    sliced_ops = _SlicedWindowOps(group_cols, order_cols)
    large_result = transform(
        sliced_ops.cut(join_group_columns(df, large_groups, group_cols, "left_semi")),
        sliced_ops,
    )
    small_result = transform(
        join_group_columns(df, large_groups, group_cols, "left_anti"),
        WindowOps(group_cols, order_cols),
    )
    return small_result.unionByName(large_result.drop(_SLICE_COLUMN))


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    *,
    ascending: bool = True,
    sort: bool = False,
) -> DataFrame:
    """Add global 1-based row numbers, computed per slice. `order_cols` must form a unique key.

    Nulls come first when ascending and last when descending. With `sort`, the result is ordered
    by row number, which is cheaper than sorting it afterwards.
    """
    sort_keys = [asc(key) if ascending else desc(key) for key in order_cols]
    sliced_ops = (_SortedWindowOps if sort else _SlicedWindowOps)((), sort_keys)
    totals_df = sliced_ops.with_totals(sliced_ops.cut(df), lit(1))
    if sort:
        totals_df = totals_df.orderBy(_SLICE_COLUMN, *sort_keys)
    return totals_df.select((col("before") + 1).alias(output_col), *df.columns)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Range-partition the rows and add running totals per group, excluding the current row.

    `totals` maps each output column name to the non-null input column to sum.
    """
    sliced_ops = _SlicedWindowOps(group_cols, order_cols)
    df = sliced_ops.cut(df)
    for output_col, input_col in totals.items():
        df = sliced_ops.with_totals(df, col(input_col)).withColumnRenamed(
            "before", output_col
        )
        df = df.drop("total")
    return df.drop(_SLICE_COLUMN)


def _exclusive_cumulative_sum(weight: Column, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(running_window) - weight


def _totals(
    weight: Column, window: WindowSpec, before_col: str, total_col: str
) -> dict[str, Column]:
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        before_col: _exclusive_cumulative_sum(weight, window),
        total_col: F.sum(weight).over(full_window),
    }
