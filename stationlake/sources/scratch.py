"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stationlake.session import is_local_mode
from stationlake.sources.filesystem import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Write completion is tracked elsewhere, so skip the _SUCCESS marker to save a storage request.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_application_dirs: dict[str, str] = {}
_application_dirs_lock = threading.Lock()
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path shared by all executors, valid until the application or its :func:`scratch_scope` exits."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory for the block and delete it on exit, so streams do not accumulate files."""
    with Location(spark, _get_application_dir(spark)).temporary_folder() as temp_dir:
        token = _scope_dir.set(temp_dir.path)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def get_shared_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Falls back to a temporary directory in local mode only."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, using ``spark`` or the DataFrame's own session.

    This truncates the lineage in a way that survives executor loss, enables column pruning
    downstream, and gives the planner accurate size statistics for broadcast decisions.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**WRITE_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Like :func:`materialize`, but preserves partitioning and enables MLlib checkpointing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the application's checkpoint directory to the shared directory, unless one is already set."""
    with _application_dirs_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_checkpoint_dir(spark))


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _application_dirs_lock:
        if app_id not in _application_dirs:
            _application_dirs[app_id] = (
                Location(spark, get_shared_checkpoint_dir(spark))
                .folder_until_exit()
                .path
            )
    return _application_dirs[app_id]
