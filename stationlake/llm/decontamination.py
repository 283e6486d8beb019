"""Detect benchmark contamination in documents by exact or approximate text matching.

The corpus is not shuffled. The benchmark is split into passages, which are broadcast to the executors in
blocks of bounded size. Each block takes one full scan of the documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.errors import validate_range
from stationlake.llm.approximate_search import GRAM_CHARS, PassageIndex
from stationlake.llm.arrays import to_arrow_lists
from stationlake.llm.tasks import (
    annotate,
    broadcast_model,
    checkpoint_and_cleanup,
    unique_column_name,
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    passage_chars: int = 200,
    min_chars: int = 24,
    passages_per_block: int = 10_000,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` (``item_id``, ``text``) passages found in each full text.

    Items are split evenly into passages of at most ``passage_chars``, so partial quotes of long items are
    detected. Matching ignores case and whitespace differences and allows up to ``error_rate`` edits per character.
    Each leak has the ``item_id``, the ``start`` and ``end`` of the closest match (0-based, half-open character
    offsets; ties go to the earliest match) and its edit distance, ``edits``.

    Items that are null or shorter than ``min_chars`` are skipped as insufficient evidence of contamination, and
    duplicate benchmark rows count once. Null or empty texts have no leaks. Each document row is checked
    independently, regardless of its id.
    """
    validate_range("error_rate", error_rate, 0, 0.1)
    validate_range("min_chars", min_chars, 3 * GRAM_CHARS, passage_chars // 2)
    validate_range("passage_chars", passage_chars, 2 * min_chars, 2000)
    passages = checkpoint_and_cleanup(
        _split_passages(benchmark, passage_chars, min_chars)
    )
    num_blocks = max(1, -(-passages.count() // passages_per_block))
    block_id = F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_blocks))

    temp_column = unique_column_name(docs, "more_leaks")
    for block in range(num_blocks):
        block_passages = (
            passages.where(block_id == block)
            .toArrow()
            .sort_by([("item_id", "ascending"), ("passage", "ascending")])
        )
        annotated = _search_passages(
            checkpoint_and_cleanup(docs) if block else docs,
            block_passages,
            error_rate,
            temp_column,
        )
        docs = annotated.withColumn(
            "leaks",
            F.sort_array(F.concat("leaks", temp_column) if block else temp_column),
        ).drop(temp_column)
    return docs


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving the input columns."""
    backup_column = unique_column_name(docs, "own_leaks")
    annotated = find_leaks(
        docs.withColumnRenamed("leaks", backup_column), benchmark, **options
    )
    return (
        annotated.where(F.size("leaks") == 0)
        .drop("leaks")
        .withColumnRenamed(backup_column, "leaks")
    )


def _split_passages(
    benchmark: DataFrame, passage_chars: int, min_chars: int
) -> DataFrame:
    text = F.trim(F.regexp_replace("text", r"(?U)\s+", " "))
    items = benchmark.select(F.col("item_id").cast("long"), text.alias("text"))
    items = items.withColumn("size", F.length("text").cast("long"))
    num_parts = F.ceil(F.col("size") / passage_chars)
    start, end = (
        F.floor(F.col("size") * (F.col("part") + step) / num_parts).cast("int")
        for step in (0, 1)
    )
    return (
        items.where(F.col("size") >= min_chars)
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select("item_id", F.substring("text", start + 1, end - start).alias("passage"))
        .distinct()
    )


def _search_passages(
    docs: DataFrame, passages: pa.Table, error_rate: float, output_column: str
) -> DataFrame:
    item_ids, texts = (
        passages[name].combine_chunks() for name in ("item_id", "passage")
    )
    broadcast_index = broadcast_model(
        docs.sparkSession, (item_ids, PassageIndex(texts, error_rate))
    )

    def search(chunk: pa.RecordBatch) -> list:
        item_ids, index = broadcast_index.value
        matches = index.search(chunk["text"])
        fields = {"item_id": item_ids.take(matches["passage"].copy())}
        fields |= {
            name: pa.array(matches[name].copy()) for name in ("start", "end", "edits")
        }
        leaks = pa.record_batch(fields).to_struct_array()
        return [
            to_arrow_lists(
                leaks, np.searchsorted(matches["text"], np.arange(len(chunk) + 1))
            )
        ]

    return annotate(
        docs,
        search,
        f"{output_column} array<struct<item_id: long, start: long, end: long, edits: long>>",
    )
