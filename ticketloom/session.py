"""SparkSession setup with the default configuration for the jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULTS = {
    # Joins rely on adaptive query execution for runtime size statistics and skew handling.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

CLUSTER_DEFAULTS = {
    # Streaming state has no watermark to bound it, so it is stored off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "ticketloom") -> SparkSession:
    """Get or create a session. SQL settings passed to `spark-submit` override these defaults."""
    conf = SparkConf().setAppName(app_name).set("spark.ui.enabled", "false")
    sc = SparkContext.getOrCreate(conf)
    spark = SparkSession.builder.getOrCreate()
    if sc.master.startswith("local"):
        defaults = DEFAULTS | {
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
        }
    else:
        defaults = DEFAULTS | CLUSTER_DEFAULTS
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
