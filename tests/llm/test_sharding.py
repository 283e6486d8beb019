import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stationlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars double"


@pytest.mark.parametrize("shards", [5, 8])
def test_shards_are_balanced_despite_heavy_duplication(spark, shards):
    rng = random.Random(shards)
    texts = [
        rng.choice(["copy" * 20, f"{n % 900}é" * (n % 900 % 30), f"{n} " * 9, None])
        for n in range(3000)
    ]
    rows = [
        (
            n,
            text,
            rng.choice(["a", "b", None]),
            rng.choice("hhhxyz"),
            float(len(text or "")),
        )
        for n, text in enumerate(texts)
    ]
    result = collect_rows(
        assign_shards(table(spark, rows, DOCUMENT_SCHEMA), shards=shards), "doc_id"
    )
    encoded = [(text or "").encode() for text in texts]
    for row, text in zip(result, encoded, strict=True):
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))

    sizes = [row["size"] for row in result]
    target_bytes = sum(sizes) / shards
    for shard in range(shards):
        shard_rows = [row for row in result if row["shard"] == shard]
        assert abs(sum(row["size"] for row in shard_rows) - target_bytes) <= max(
            *sizes, target_bytes / 100
        )
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
    shards_by_text = defaultdict(list)
    for text, row in zip(encoded, result, strict=True):
        shards_by_text[text].append(row["shard"])
    assert all(
        len(set(ids)) == 1
        for text, ids in shards_by_text.items()
        if len(ids) * (len(text) + 1) <= target_bytes / 100
    )


def test_grid_is_partitioned_into_quadrants(spark):
    rows = [(n, f"{n:03}", n // 10, 1000 * (n % 10)) for n in range(100)]
    grid = table(spark, rows, "doc_id long, text string, x int, y int")
    assignments = assign_shards(grid, target_bytes=100, dimensions=["x", "y"])
    assert collect_sorted_values(assignments, "doc_id", "shard") == [
        (n, 2 * (n >= 50) + (n % 10 >= 5)) for n in range(100)
    ]


def test_write_shards_preserves_edge_case_rows(spark, output):
    lengths = [None, float("nan"), float("inf")]
    rows = [
        (n % 4 or None, text, None, None, lengths[n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(spark, rows * 2, DOCUMENT_SCHEMA).withColumns(
        {"size": F.lit("x"), "slot": F.lit("y")}
    )
    assignments = assign_shards(docs, shards=2)
    assert len(set(collect_sorted_values(assignments, "shard", "slot"))) == 2 * len(
        rows
    )
    write_shards(docs, assignments, output)
    assert_same_rows(spark.read.parquet(output).drop("shard"), docs)
