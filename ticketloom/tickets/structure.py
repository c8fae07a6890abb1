"""Schema inference and schema drift detection for JSON exports.

Results stay distributed regardless of the number of paths. Only `infer_field_types` collects a
bounded number of paths to the driver to build Spark data types.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from ticketloom.functions.json_text import json_kind, strip_byte_order_mark
from ticketloom.functions.scalars import format_month
from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.nested import with_column_evaluated_once
from ticketloom.workspace import materialize

_LEVELS_PER_PASS = 3


def infer_schema(raw_df: DataFrame) -> DataFrame:
    """Infer the `data_type` of every `path`, at any depth, from all lines that are JSON objects.

    Paths join field names with `/` and mark array elements with `[]`. Nulls and empty strings do
    not affect the type. A path with conflicting types falls back to string, and its nested paths
    are omitted.
    """
    return _infer_path_types(raw_df).select("path", "data_type").distinct()


def infer_field_types(
    raw_df: DataFrame, skip: Sequence[str] = (), max_paths: int = 10_000
) -> dict[str, DataType]:
    """Return the Spark type of each top-level field not in `skip`, using `infer_schema` rules.

    Raises `ValueError` if there are more than `max_paths` paths, as the schema would be too wide
    for a table.
    """
    path_rows = (
        _infer_path_types(raw_df, skip)
        .distinct()
        .limit(max_paths + 1)
        .toArrow()
        .to_pylist()
    )
    if len(path_rows) > max_paths:
        raise ValueError(f"the lines have more than {max_paths} different paths")
    children = defaultdict(dict)
    for row in path_rows:
        children[row["parent"]][row["path"]] = row["data_type"]

    def build_type(path: str, data_type: str) -> DataType:
        child_types = {
            p[len(path) + 1 :]: build_type(p, dtype)
            for p, dtype in sorted(children[path].items())
        }
        if data_type == "struct":
            return StructType([StructField(*field) for field in child_types.items()])
        if data_type == "array":
            return ArrayType(next(iter(child_types.values()), StringType()))
        return DataType.fromDDL(data_type)

    return {
        name: build_type(name, data_type) for name, data_type in children[None].items()
    }


def detect_schema_drift(raw_df: DataFrame) -> DataFrame:
    """Return the record count and share per landing month, top-level field and JSON type.

    `is_new` flags the first month in which a field appears with a given type.
    """
    json_type = json_kind(col("value"))
    fields_df = _explode_children(
        _parse_json_objects(raw_df, format_month(col("landed_at")).alias("month"))
    )
    counts_df = (
        fields_df.groupBy(
            "month", col("key").alias("member"), json_type.alias("json_type")
        )
        .agg(
            count("*").alias("records"),
            expr("count_if(nvl(pos, 0) = 0)").alias("objects"),
        )
        .replace({"integer": "number", "fraction": "number"}, subset="json_type")
        .groupBy("month", "member", "json_type")
        .agg(F.sum("records").alias("records"), F.sum("objects").alias("objects"))
    )
    monthly_object_count = F.sum("objects").over(Window.partitionBy("month"))
    first_month = F.min("month").over(Window.partitionBy("member", "json_type"))
    return (
        counts_df.withColumn("share", col("records") / monthly_object_count)
        .filter(col("member").isNotNull())
        .withColumn("is_new", col("month") == first_month)
        .drop("objects")
    )


def _infer_path_types(raw_df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Return every `path` with its `parent` and `data_type`. The result may contain duplicates."""
    leaf_paths_df = _distinct_leaf_paths(raw_df, skip)
    steps_df = leaf_paths_df.select("trail", posexplode("trail").alias("depth", "step"))
    steps_df = steps_df.selectExpr(
        "trail", "depth", "get(trail, depth - 1).path AS parent", "step.*"
    )
    types_df = steps_df.groupBy("path").agg(
        _common_type(collect_set("kind")).alias("data_type")
    )
    min_string_depth = F.min(when(col("data_type") == "string", col("depth")))
    return (
        join_group_columns(steps_df, types_df, ["path"])
        .withColumn("last", min_string_depth.over(Window.partitionBy("trail")))
        .filter("last IS NULL OR depth <= last")
        .select("path", "parent", "data_type")
    )


def _parse_json_objects(raw_df: DataFrame, passthrough_col: Column) -> DataFrame:
    """Parse lines into a variant `value`, keeping only those that are one complete JSON object."""
    raw_df = raw_df.withColumn("payload", strip_byte_order_mark(col("payload")))
    candidates_df = raw_df.filter(col("payload").rlike(r"\A\s*+\{")).select(
        passthrough_col, "payload"
    )
    parsed_df = with_column_evaluated_once(
        candidates_df, "value", try_parse_json("payload")
    )
    return parsed_df.filter(col("value").isNotNull()).drop("payload")


def _explode_children(nodes_df: DataFrame) -> DataFrame:
    """Explode `value` into `pos`, `key` and `value` per field or element, or nulls if none."""
    children_df = nodes_df.sparkSession.tvf.variant_explode_outer(col("parent").outer())
    return (
        nodes_df.withColumnRenamed("value", "parent")
        .lateralJoin(children_df)
        .drop("parent")
    )


def _distinct_leaf_paths(raw_df: DataFrame, skip: Sequence[str]) -> DataFrame:
    """Return the distinct root-to-leaf paths, each as a `trail` array of (path, kind) structs."""
    empty_steps = array().cast("array<struct<path:string,kind:string>>")
    nodes_df = _parse_json_objects(raw_df, empty_steps.alias("trail"))
    path_dfs = []
    while True:
        path = try_element_at("trail", lit(-1))["path"]
        steps = []
        for level in range(_LEVELS_PER_PASS):
            nodes_df = _descend(nodes_df, path, f"path{level}", f"kind{level}")
            path = col(f"path{level}")
            kind = col(f"kind{level}")
            if skip and not path_dfs and level == 0:
                nodes_df = nodes_df.filter(~path.isin(list(skip)))
            steps.append(
                when(path.isNotNull(), struct(path.alias("path"), kind.alias("kind")))
            )

        all_steps = concat("trail", array_compact(array(*steps))).alias("trail")
        is_container = kind.isin("object", "array")
        paths_df = (
            nodes_df.drop("value")
            .distinct()
            .select(all_steps, is_container.alias("goes_on"))
        )
        path_dfs.append(materialize(paths_df, "trails"))
        if path_dfs[-1].filter("goes_on").isEmpty():
            return reduce(DataFrame.union, path_dfs).select("trail")
        nodes_df = materialize(
            nodes_df.filter(is_container).select(all_steps, "value"), "deeper"
        )


def _descend(
    nodes_df: DataFrame, parent_path: Column, path_col: str, kind_col: str
) -> DataFrame:
    """Explode one nesting level and add each child's path and kind. Leaves are kept with nulls."""
    path = when(col("key").isNotNull(), concat_ws("/", parent_path, "key")).when(
        col("pos").isNotNull(), concat(parent_path, lit("[]"))
    )
    is_empty = (col(kind_col) == "string") & (col("value").try_cast("string") == "")
    return (
        _explode_children(nodes_df)
        .withColumns({path_col: path, kind_col: json_kind(col("value"))})
        .withColumn(kind_col, when(is_empty, "null").otherwise(col(kind_col)))
        .drop("pos", "key")
    )


def _common_type(kinds: Column) -> Column:
    non_null_kinds = array_join(sort_array(array_remove(kinds, "null")), ",")
    return (
        when(non_null_kinds == "object", "struct")
        .when(non_null_kinds.isin("array", "boolean"), non_null_kinds)
        .when(non_null_kinds == "integer", "bigint")
        .when(non_null_kinds.isin("fraction", "fraction,integer"), "double")
        .otherwise("string")
    )
