"""A table with one row per key, whose upserts and lookups access only the affected partitions."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, expr, lit, when
from pyspark.sql.types import IntegralType, StructType

from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.ranking import get_latest_per_key
from ticketloom.sources import files
from ticketloom.sources.commits import CommitLog
from ticketloom.workspace import materialized

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class KeyedTable:
    """A merge-on-read table with one row per key and upserts versioned consecutively from 0.

    Rows are sorted by key and, if the first key is an integer, range-partitioned on it. An upsert
    writes a delta directory for each affected partition; every `snapshot_every`-th write to a
    partition compacts it into a full snapshot instead. A read therefore merges one snapshot per
    partition with a bounded number of small deltas, and unaffected partitions are never rewritten.

    Partition ids wrap around modulo `ranges`, which bounds the partition count even for sparse
    keys. `range_width` and `ranges` must stay the same for the life of a table.
    """

    snapshot_every = 16
    range_width = 1 << 20
    ranges = 1024

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._commits = CommitLog(spark, path)
        self._listings: dict[str, list[str]] = {}
        self._schema: StructType | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first upsert."""
        return self._commits.last()

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert `df`, which must have one row per key; skip an already committed version."""
        if version <= self.version:
            return False
        if version > self.version + 1:
            raise ValueError(f"{self.path} lacks the versions before {version}")
        changes_df = df.withColumn("_version", lit(version).cast("bigint"))
        chains = self._chains(version - 1)
        compactable_ids = {
            part_id
            for part_id, chain in chains.items()
            if len(chain) >= self.snapshot_every
        }
        if not compactable_ids:
            self._write(
                changes_df, version, is_snapshot=~self._range(df).isin(list(chains))
            )
            return True
        # Materialize the changes: a stateful streaming micro-batch must not be computed twice.
        with materialized(changes_df, "changes") as changes_df:
            ids_to_compact = compactable_ids.intersection(self._extent(changes_df)[0])
            unchanged_df = self._untouched(
                self._as_of(version - 1, ids_to_compact), changes_df
            )
            is_delta = self._range(df).isin(list(chains.keys() - ids_to_compact))
            self._write(
                unchanged_df.unionByName(changes_df), version, is_snapshot=~is_delta
            )
        return True

    def read(
        self, version: int | None = None, *, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version`, or the latest version by default.

        With `around`, prune the scan to a superset of the rows whose first key appears in it.
        """
        version = self.version if version is None else version
        part_ids, key_filter = (
            (None, lit(True)) if around is None else self._extent(around)
        )
        return self._as_of(version, part_ids).filter(key_filter).drop("_version")

    def changed_between(self, old_version: int, new_version: int) -> DataFrame:
        """Return the rows as of `new_version` that were upserted after `old_version`."""
        df = self._scan(
            [path for _, _, path in self._parts(old_version + 1, new_version)]
        )
        return self._newest(
            df.filter(col("_version") > old_version), new_version - old_version
        ).drop("_version")

    def _range(self, df: DataFrame) -> Column:
        if not isinstance(df.schema[self.keys[0]].dataType, IntegralType):
            return lit(0)
        return expr(
            f"pmod(nvl({self.keys[0]}, 0) DIV {self.range_width}, {self.ranges})"
        )

    def _extent(self, df: DataFrame) -> tuple[list[int], Column]:
        """Return the partition ids in `df` and a min/max key predicate for data skipping."""
        key = col(self.keys[0])
        part_ids, min_key, max_key = df.agg(
            collect_set(self._range(df)), F.min(key), F.max(key)
        ).first()
        return part_ids, key.isNull() | key.between(min_key, max_key)

    def _write(self, df: DataFrame, version: int, is_snapshot: Column) -> None:
        name = self._commits.attempt(version)
        kind = when(is_snapshot, _SNAPSHOT).otherwise(_CHANGES)
        partitioned_df = df.withColumn("part", concat_ws("-", self._range(df), kind))
        sorted_df = partitioned_df.hint("rebalance", "part").sortWithinPartitions(
            "part", *self.keys
        )
        sorted_df.write.partitionBy("part").parquet(f"{self.path}/{name}")
        if version == 0:
            # Persist the schema separately, since an initially empty table has no data files.
            df.limit(0).write.parquet(f"{self.path}/{name}/columns")
        self._commits.mark(name)
        self._schema = df.schema

    def _parts(
        self, start_version: int, end_version: int
    ) -> list[tuple[int, str, str]]:
        """List (partition id, kind, path) for the inclusive version range, oldest first."""
        parts = []
        for version, name in self._commits.names().items():
            if start_version <= version <= end_version:
                if name not in self._listings:
                    entries = files.list_names(self.spark, f"{self.path}/{name}")
                    self._listings[name] = [
                        entry for entry in entries if entry.startswith("part=")
                    ]
                for entry in self._listings[name]:
                    part_id, kind = entry.removeprefix("part=").split("-")
                    parts.append((int(part_id), kind, f"{self.path}/{name}/{entry}"))
        return parts

    def _chains(self, version: int) -> dict[int, list[str]]:
        """Map each partition id to the paths of its latest snapshot and subsequent deltas."""
        chains = defaultdict(list)
        for part_id, kind, path in self._parts(0, version):
            chains[part_id] = [path] if kind == _SNAPSHOT else [*chains[part_id], path]
        return chains

    def _as_of(self, version: int, part_ids: Collection[int] | None) -> DataFrame:
        chains = [
            c
            for part_id, c in self._chains(version).items()
            if part_ids is None or part_id in part_ids
        ]
        snapshot_df = self._scan([chain[0] for chain in chains])
        max_deltas = max(map(len, chains), default=1) - 1
        if not max_deltas:
            return snapshot_df
        changes_df = self._scan([path for chain in chains for path in chain[1:]])
        return self._untouched(snapshot_df, changes_df).unionByName(
            self._newest(changes_df, max_deltas)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if self.version < 0:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        schema_path = f"{self.path}/{self._commits.names()[0]}/columns"
        self._schema = self._schema or self.spark.read.parquet(schema_path).schema
        return self.spark.read.schema(self._schema).parquet(*(paths or [schema_path]))

    def _newest(self, df: DataFrame, num_upserts: int) -> DataFrame:
        return (
            df if num_upserts == 1 else get_latest_per_key(df, self.keys, ["_version"])
        )

    def _untouched(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return join_group_columns(
            df, changes_df.select(self.keys), self.keys, "left_anti"
        )
