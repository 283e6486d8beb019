"""Helpers for running vectorized code in Spark tasks, in small chunks to bound memory usage."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.llm.arrays import find_run_offsets
from stationlake.sources.scratch import materialize

CHUNK_BYTES = 1 << 19

_BYTES_PER_ROW = 1 << 10
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Pickle this package by value so that tasks also run on executors that do not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Chunks = Iterator[pa.RecordBatch]
PartitionFunction = Callable[[Chunks], Iterable[Sequence]]


def map_batches(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_chunks(
    docs: DataFrame,
    func: PartitionFunction,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but split batches on row boundaries into chunks of about ``chunk_bytes``."""
    return map_batches(
        _cast_text_to_string(docs),
        lambda batches: func(_split_batches(batches, chunk_bytes)),
        schema,
    )


def annotate(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed per chunk by ``func``, replacing existing columns of the same name."""
    docs, added_schema = _cast_text_to_string(docs), StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    passthrough_indices = [
        index
        for index, name in enumerate(docs.columns)
        if name.lower() not in added_schema.names
    ]

    def append_columns(batches: Chunks) -> Chunks:
        for chunk in _split_batches(batches, chunk_bytes):
            existing = chunk.select(passthrough_indices)
            added = _to_record_batch(func(chunk), arrow_schema)
            yield pa.RecordBatch.from_arrays(
                existing.columns + added.columns,
                schema=pa.schema([*existing.schema, *arrow_schema]),
            )

    # Rename columns containing dots or backticks, which Spark would parse as syntax when passing them to Python.
    sanitized_df = docs.toDF(
        *(
            f"_{index}_" if {".", "`"} & set(name) else name
            for index, name in enumerate(docs.columns)
        )
    )
    return sanitized_df.mapInArrow(
        append_columns,
        StructType(
            [docs.schema[index] for index in passthrough_indices] + added_schema.fields
        ),
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Access ``value`` only inside tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, truncate its lineage, and free upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)


def _cast_text_to_string(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.col("text").cast("string"))


def _split_batches(batches: Chunks, chunk_bytes: int) -> Chunks:
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _BYTES_PER_ROW
        )
        for start, end in pairwise(find_run_offsets(np.cumsum(sizes) // chunk_bytes)):
            yield batch.slice(start, end - start)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
