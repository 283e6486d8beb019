"""Spark session setup and accessors for the library's configuration."""

from collections.abc import Mapping
from weakref import WeakSet

from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.stationlake.hotKeyRows"
FOLD_ROWS_CONF = "spark.stationlake.foldRows"

# Applied to every session that runs a job, unless already set: split skewed joins even at the cost
# of an extra shuffle, avoid generated methods too large to JIT-compile, keep the last value of
# duplicate JSON keys, and store streaming state off-heap because it never expires.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_MAX_REPEATED_BROADCAST_BYTES = 2**20

_prepared_sessions: WeakSet[SparkSession] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for the jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("stationlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**_NEW_SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``RUNTIME_DEFAULTS`` without overriding existing settings.

    Local mode also defaults to one shuffle partition per core, and smaller splits, since local files are cheap to open.
    """
    if spark in _prepared_sessions:
        return
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.files.openCostInBytes"] = "1m"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _prepared_sessions.add(spark)


def with_adaptive_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a cloned session that chooses broadcast joins only from runtime shuffle statistics (AQE).

    Spark's static estimates use a fraction of the compressed file size, which makes millions of ids look small.
    The caller's broadcast threshold is capped at 1 MB: a multi-pass job collects every broadcast side again
    on each pass, and broadcasting saves little once both sides have been shuffled.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    threshold = spark.conf.get(
        _ADAPTIVE_BROADCAST_THRESHOLD_CONF, None
    ) or spark.conf.get(_BROADCAST_THRESHOLD_CONF)
    if not threshold.lstrip().startswith("-"):
        configured_bytes = getattr(
            spark._jvm, "org.apache.spark.network.util.JavaUtils"
        ).byteStringAsBytes(threshold)
        threshold = min(configured_bytes, _MAX_REPEATED_BROADCAST_BYTES)
    session.conf.set(_ADAPTIVE_BROADCAST_THRESHOLD_CONF, threshold)
    session.conf.set(_BROADCAST_THRESHOLD_CONF, "-1")
    return session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key may be split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "25000"))


def get_fold_chunk_size(spark: SparkSession) -> int:
    """Return the number of rows a task processes per chunk in a sequential fold."""
    return int(spark.conf.get(FOLD_ROWS_CONF, "100000"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the expected number of tasks after a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
