import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationlake.llm import approximate_search
from stationlake.llm.decontamination import drop_leaks, find_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    min_edit_distance,
    table,
)
from tests.support.compare import collect_rows, collect_sorted_values


def inject_typos(rng: random.Random, text: str, num_edits: int, letters: str) -> str:
    """Return the text with synthetic typos, evenly spaced to corrupt as many q-grams as possible."""
    edit_ops = rng.choice([[(1, 0)], [(0, 1)], [(1, 1)], [(1, 0), (0, 1), (1, 1)]])
    for position in [len(text) * i // (num_edits + 1) for i in range(num_edits, 0, -1)]:
        num_deleted, num_inserted = rng.choice(edit_ops)
        text = (
            text[:position]
            + rng.choice(letters) * num_inserted
            + text[position + num_deleted :]
        )
    return text


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopé漢"])
def test_search_returns_exactly_the_matches_within_max_edit_distance(
    monkeypatch, letters
):
    monkeypatch.setattr(approximate_search, "_HITS_AT_ONCE", 100)
    rng = random.Random(len(letters))

    def generate_text(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    passages = [generate_text(40, 75) for _ in range(5)]
    texts = [
        rng.choice(["", generate_text(1, 30)])
        + inject_typos(rng, rng.choice(passages), rng.randint(0, 9), letters)
        + generate_text(0, 3)
        for _ in range(120)
    ]
    matches = (
        approximate_search.PassageIndex(pa.array(passages), 0.1)
        .search(pa.array(texts))
        .tolist()
    )
    distances = {
        (t, p): min_edit_distance(passages[p], texts[t])
        for t in range(len(texts))
        for p in range(len(passages))
    }
    expected = [
        (t, p, distance)
        for (t, p), distance in distances.items()
        if distance <= len(passages[p]) // 10
    ]
    assert [match[:3] for match in matches] == expected
    assert 30 < len(expected) < 115
    for t, p, distance, start, end in matches:
        assert (
            min_edit_distance(passages[p], texts[t][start:end], whole=True) == distance
        )


@pytest.mark.parametrize("passages_per_block", [2, 1000])
def test_finds_leaks_regardless_of_case_whitespace_and_position(
    spark, passages_per_block
):
    rng = random.Random(1)
    short_text, long_text = (
        " ".join(generate_random_words(rng, size)) for size in (10, 70)
    )
    items = [
        (1, short_text),
        (1, short_text),
        (2, long_text),
        (3, None),
        (4, "again and"),
        (5, ""),
    ]
    benchmark = table(spark, items, "item_id long, text string")
    reformatted = short_text.upper().replace(" ", " \n ")
    filler = " ".join(generate_random_words(rng, 30_000))
    texts = [
        f"{filler}  é{reformatted}!",
        long_text[:260],
        inject_typos(rng, short_text, 4, "xyz"),
        short_text[:45],
        short_text[45:],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, partitions=1).withColumns(
        {"leaks": F.lit(1), "more_leaks": F.lit(2)}
    )

    result = find_leaks(docs, benchmark, passages_per_block=passages_per_block)
    leaks_by_doc = [row["leaks"] for row in collect_rows(result, "doc_id")]
    assert [[leak["item_id"] for leak in leaks] for leaks in leaks_by_doc] == [
        [1],
        [2],
        [1],
        *[[]] * (len(texts) - 3),
    ]
    assert (
        texts[0][leaks_by_doc[0][0]["start"] : leaks_by_doc[0][0]["end"]] == reformatted
    )
    clean_docs = drop_leaks(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_values(clean_docs, "doc_id", "leaks") == [
        (doc_id, 1) for doc_id in range(3, len(texts))
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
    assert drop_leaks(
        docs, table(spark, [], "item_id long, text string")
    ).count() == len(EDGE_CASE_TEXTS)
