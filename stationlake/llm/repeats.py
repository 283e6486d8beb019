"""Find duplicate hashes in a corpus that has roughly one hash per word.

Shuffling one row per occurrence would move several times the corpus size. Occurrences are instead packed
into arrays, one row per task and bucket. They are partitioned by hash first, and the duplicates are then
repartitioned by document. The bucket count scales with the input to keep each bucket small.

Keys are deduplicated within each task, so only one occurrence is shuffled to the key's bucket. This
prevents skew, even when a passage appears in a third of the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    to_arrow_lists,
    find_duplicate_groups,
    mix64,
    segment_ids,
    find_run_offsets,
)
from stationlake.llm.tasks import Chunks, map_batches, map_chunks
from stationlake.session import get_task_slots

OCCURRENCES_PER_TASK = 1_500_000


class Occurrences(NamedTuple):
    """Hashes and their locations. ``places`` orders occurrences within a document; omit it to get counts only."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray | None = None
    second_hashes: np.ndarray | None = None

    def take(self, rows: np.ndarray) -> "Occurrences":
        """Return the occurrences at the given row indices."""
        return Occurrences(
            *(None if column is None else column[rows] for column in self)
        )


OccurrenceFinder = Callable[[pa.RecordBatch], Occurrences]


def find_duplicate_candidates(
    docs: DataFrame, finder: OccurrenceFinder, expected_count: int
) -> DataFrame:
    """Find all occurrences of duplicate hashes, with a false positive rate of about 1 in 3,000.

    ``finder`` extracts the occurrences from a chunk of documents, and ``expected_count`` estimates their
    total. Returns ``doc_id``, ``found`` (the match count) and ``places`` for each document with a match.
    """
    return _find_duplicates(docs, finder, expected_count, "int", _select_all_duplicates)


def find_repeat_occurrences(
    docs: DataFrame, finder: OccurrenceFinder, expected_count: int
) -> DataFrame:
    """Like :func:`find_duplicate_candidates`, but exclude each hash's first occurrence by ``doc_id`` and position.

    All 64 bits are compared, and ``second_hashes`` determines the bucket. Because bucket size is bounded, the
    collision probability per occurrence stays near 1e-13 regardless of corpus size.
    """
    return _find_duplicates(
        docs, finder, expected_count, "long", _select_later_duplicates
    )


def _select_all_duplicates(found: Occurrences) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all rows with a duplicate hash, and of one representative row per hash."""
    dup_rows, offsets = find_duplicate_groups(found.hashes)
    return dup_rows, _deduplicate_by_hash(
        len(found.hashes), dup_rows, dup_rows[offsets[:-1]]
    )


def _select_later_duplicates(found: Occurrences) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows that duplicate an earlier occurrence, and of the earliest row per hash."""
    dup_rows, offsets = find_duplicate_groups(found.hashes)
    group_ids = segment_ids(np.diff(offsets))
    is_earliest = np.ones(len(dup_rows), bool)
    for column in (found.doc_ids[dup_rows], found.places[dup_rows]):
        candidates = np.where(is_earliest, column, np.iinfo(np.int64).max)
        is_earliest &= (
            column == np.minimum.reduceat(candidates, offsets[:-1])[group_ids]
        )
    first_rows = dup_rows[is_earliest][find_run_offsets(group_ids[is_earliest])[:-1]]
    return dup_rows[~is_earliest], _deduplicate_by_hash(
        len(found.hashes), dup_rows, first_rows
    )


def _deduplicate_by_hash(
    size: int, dup_rows: np.ndarray, representative_rows: np.ndarray
) -> np.ndarray:
    keep_mask = np.ones(size, bool)
    keep_mask[dup_rows] = False
    keep_mask[representative_rows] = True
    return np.flatnonzero(keep_mask)


def _find_duplicates(
    docs: DataFrame,
    finder: OccurrenceFinder,
    expected_count: int,
    key_type: str,
    select_duplicates: Callable,
) -> DataFrame:
    n_buckets = max(
        get_task_slots(docs.sparkSession), -(-expected_count // OCCURRENCES_PER_TASK)
    )
    key_dtype = np.int32 if key_type == "int" else np.int64

    def bucket_by_document(found: Occurrences, rows: np.ndarray) -> list:
        return _pack_buckets(
            found, rows, mix64(found.doc_ids[rows].astype(np.uint64)) % n_buckets, None
        )

    def deduplicate_and_bucket(chunks: Chunks) -> Iterator[list]:
        for found in _batch_occurrences(map(finder, chunks)):
            dup_rows, distinct_rows = select_duplicates(found)
            bucket_keys = (
                found.hashes >> 32
                if found.second_hashes is None
                else found.second_hashes
            )
            yield _pack_buckets(
                found, distinct_rows, bucket_keys[distinct_rows] % n_buckets, key_dtype
            )
            yield bucket_by_document(found, dup_rows)

    def find_global_duplicates(batches: Chunks) -> Iterator[list]:
        candidates = []
        for batch in batches:
            candidates.append(_unpack_buckets(batch.filter(batch["hashes"].is_valid())))
            yield batch.filter(batch["hashes"].is_null()).columns
        if candidates := [part for part in candidates if len(part.hashes)]:
            found = _concat_occurrences(candidates)
            yield bucket_by_document(found, select_duplicates(found)[0])

    def aggregate_duplicates(batches: Chunks) -> Iterator[list]:
        if duplicates := [_unpack_buckets(batch) for batch in batches]:
            yield _group_by_document(_concat_occurrences(duplicates))

    bucket_schema = (
        f"bucket int, hashes array<{key_type}>, doc_ids array<long>, places array<long>"
    )
    valid_df = docs.where(F.col("doc_id").isNotNull()).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    # Sort for determinism: a retried task must resolve the same duplicates locally as the original attempt.
    by_hash_df = map_chunks(
        valid_df.sortWithinPartitions("doc_id"), deduplicate_and_bucket, bucket_schema
    ).repartitionById(n_buckets, "bucket")
    by_document_df = map_batches(
        by_hash_df, find_global_duplicates, bucket_schema
    ).repartitionById(n_buckets, "bucket")
    return map_batches(
        by_document_df,
        aggregate_duplicates,
        "doc_id long, found long, places array<long>",
    )


def _batch_occurrences(parts: Iterable[Occurrences]) -> Iterator[Occurrences]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part.hashes)
        if size >= OCCURRENCES_PER_TASK // 2:
            yield _concat_occurrences(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_occurrences(buffer)


def _concat_occurrences(parts: list[Occurrences]) -> Occurrences:
    return Occurrences(
        *(
            None if column[0] is None else np.concatenate(column)
            for column in zip(*parts, strict=True)
        )
    )


def _pack_buckets(
    found: Occurrences, rows: np.ndarray, bucket_ids: np.ndarray, key_dtype: type | None
) -> list:
    """Pack occurrences into one row per bucket. For known duplicates, ``key_dtype`` is None and hashes are omitted."""
    sorted_keys = np.sort(bucket_ids.astype(np.int64) << 32 | rows)
    bucket_ids = sorted_keys >> 32
    found = found.take(sorted_keys & 0xFFFFFFFF)
    offsets = find_run_offsets(bucket_ids)
    nulls = pa.nulls(len(offsets) - 1)
    return [
        bucket_ids[offsets[:-1]],
        (
            nulls
            if key_dtype is None
            else to_arrow_lists(found.hashes.astype(key_dtype), offsets)
        ),
        to_arrow_lists(found.doc_ids, offsets),
        nulls if found.places is None else to_arrow_lists(found.places, offsets),
    ]


def _unpack_buckets(batch: pa.RecordBatch) -> Occurrences:
    hashes, doc_ids, locations = (
        batch[name].flatten().to_numpy() for name in ("hashes", "doc_ids", "places")
    )
    return Occurrences(hashes, doc_ids, locations if len(locations) else None)


def _group_by_document(found: Occurrences) -> list:
    order = np.argsort(found.doc_ids)
    offsets = find_run_offsets(found.doc_ids[order])
    locations = (
        pa.nulls(len(offsets) - 1)
        if found.places is None
        else to_arrow_lists(found.places[order], offsets)
    )
    return [found.doc_ids[order[offsets[:-1]]], np.diff(offsets), locations]
