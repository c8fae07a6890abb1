"""Read, write and parse line-delimited JSON exports.

Lines are parsed against a fixed schema in which repos are map keys. This avoids a schema
inference pass, and new repos or JSON fields need no code change. A byte-order mark at the start
of a line is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    replace,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from ticketloom.functions.json_text import (
    is_blank,
    preserve_number_literals,
    strip_byte_order_mark,
)
from ticketloom.functions.lists import ELEMENT, RepoCounts
from ticketloom.operators.nested import with_column_evaluated_once
from ticketloom.schema import CLEAN_SCHEMA, FIELDS, SCALAR_FIELDS
from ticketloom.sources.files import MAX_FILE_AGE

# Line statuses: one complete JSON object, only spaces and tabs, or anything else.
RECORD = "record"
BLANK = "blank"
MALFORMED = "malformed"

# Column -> (JSON field name, parsed type). All leaves are strings, so no value can fail parsing.
_JSON_FIELDS = {
    **{field: (field, "string") for field in SCALAR_FIELDS},
    "kpis": ("KPIs", "array<struct<initiative:string,new_revenue:string>>"),
    "lines_per_repo": ("lines_per_repo", "array<map<string,string>>"),
}
JSON_FIELD_NAMES = tuple(name for name, _ in _JSON_FIELDS.values())
_CORRUPT_RECORD_COLUMN = "_unparsed"
_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
}


def read_export(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the export files at `path` into a raw nested DataFrame, one row per non-blank line.

    Scalars keep their original text, and repo counts become maps with unparseable values dropped.
    A malformed line has nine null fields and its text in `corrupt_record`.
    """
    reader = spark.read.schema(_schema(FIELDS)).options(
        recursiveFileLookup=True, **_OPTIONS
    )
    # Spark disallows queries that reference only the corrupt record column. A no-op reference to
    # another field keeps `corrupt_record` queryable on its own.
    corrupt_col = expr(
        f"coalesce({_CORRUPT_RECORD_COLUMN}, nullif(completed, completed)) AS corrupt_record"
    )
    parsed_df = reader.json(path).alias("_parsed")
    return _cast_array_fields(parsed_df.select(*_raw_fields(FIELDS), corrupt_col))


def parse_lines(lines_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse each `payload`, adding its `status` and raw `fields` in the `read_export` format."""
    parsed_col = parse_payload(_schema(fields))
    is_record = expr(
        f"_parsed IS NOT NULL AND _parsed.{_CORRUPT_RECORD_COLUMN} IS NULL"
    )
    status = (
        when(is_record, RECORD)
        .when(is_blank(col("payload")), BLANK)
        .otherwise(MALFORMED)
    )
    return _cast_array_fields(
        with_column_evaluated_once(lines_df, "_parsed", parsed_col).select(
            *lines_df.columns, status.alias("status"), *_raw_fields(fields)
        )
    )


def parse_payload(schema: StructType | str) -> Column:
    """Parse `payload` into a struct, preserving number literals verbatim in string fields."""
    line = strip_byte_order_mark(col("payload"))
    return from_json(preserve_number_literals(line), schema, _OPTIONS)


def parse_typed(schema: StructType) -> Column:
    """Parse `payload` and cast it to `schema`; failed casts and non-record lines yield null."""
    string_schema = _with_string_leaves(schema)
    return when(col("status") == RECORD, parse_payload(string_schema)).try_cast(schema)


def read_export_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every line of the export files at `path` into a `payload` column."""
    return spark.read.option("recursiveFileLookup", True).text(path).toDF("payload")


def stream_export_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_name` and `payload` of every line in the files arriving under `path`."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).select(
        _extract_export_name(col("_metadata.file_path")).alias("file_name"),
        col("value").alias("payload"),
    )


def write_export(lines_df: DataFrame, path: str, *, by_file_name: bool = False) -> None:
    """Append the payloads to the directory `path` as line-delimited JSON files.

    With `by_file_name`, the output is partitioned into `file_name=<name>` directories, so a very
    large export can be written by many tasks and still be read back under its name.
    """
    partition_cols = ["file_name"] if by_file_name else []
    lines_df.select(*partition_cols, "payload").write.mode("append").partitionBy(
        *partition_cols
    ).text(path)


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines whose payload is blank."""
    return lines_df.filter(~is_blank(col("payload")))


def _schema(fields: Sequence[str]) -> str:
    return ", ".join(
        [
            *(" ".join(_JSON_FIELDS[field]) for field in fields),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()


def _raw_fields(fields: Sequence[str]) -> list[Column]:
    """Alias JSON fields to their column names, nulling partial results from malformed lines."""
    return [
        expr(
            f"if(_parsed.{_CORRUPT_RECORD_COLUMN} IS NULL, _parsed.{_JSON_FIELDS[field][0]}, NULL) AS {field}"
        )
        for field in fields
    ]


def _cast_array_fields(raw_df: DataFrame) -> DataFrame:
    typed_cols = {}
    if "kpis" in raw_df.columns:
        typed_cols["kpis"] = col("kpis").try_cast(CLEAN_SCHEMA["kpis"].dataType)
    if "lines_per_repo" in raw_df.columns:
        map_sql = RepoCounts.of(raw_df).count_map
        typed_cols["lines_per_repo"] = expr(
            f"transform(lines_per_repo, {ELEMENT} -> {map_sql})"
        )
    return raw_df.withColumns(typed_cols)


def _extract_export_name(uri: Column) -> Column:
    """Extract the `file_name` partition value from a URI, falling back to the file's base name."""

    def url_decode(text: Column) -> Column:
        return try_url_decode(replace(text, lit("+"), lit("%2B")))

    partition_value = substring_index(substring_index(uri, "/file_name=", -1), "/", 1)
    return (
        when(~uri.contains("/file_name="), url_decode(substring_index(uri, "/", -1)))
        .when(partition_value == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(url_decode(url_decode(partition_value)))
    )
