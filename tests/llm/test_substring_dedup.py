import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import repeats
from stationlake.llm.arrays import mix64, segment_ids
from stationlake.llm.recompression import find_anchored_spans
from stationlake.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    remove_duplicate_ngrams,
    words_of,
)
from tests.support.compare import collect_rows, collect_sorted_values

PASSAGE = " ".join(f"p{i}" for i in range(20))


@pytest.mark.parametrize("alphabet", [1, 2, 3, 20, 5000])
@pytest.mark.parametrize("width", [1, 3, 9, 20, 50])
def test_duplicate_windows_have_distinct_spans_and_same_anchor(alphabet, width):
    rng = np.random.default_rng(alphabet + width)
    source = np.repeat(
        rng.integers(alphabet, size=400), rng.choice([1, 1, 1, 1, 2, 5], 400)
    )
    source = np.concatenate([source, np.tile(source[:2], 30), np.tile(source[5:8], 20)])
    anchor_by_window = {}
    for _ in range(12):
        tokens = np.concatenate(
            [
                source[pos : pos + rng.integers(90)]
                for pos in rng.integers(len(source), size=40)
            ]
        )
        starts = np.arange(len(tokens) - width + 1)
        anchors, bounds = find_anchored_spans(
            mix64(tokens.astype(np.uint64)), starts, width
        )
        window_spans = {
            (tokens[pos : pos + width].tobytes(), span_id)
            for pos, span_id in enumerate(segment_ids(np.diff(bounds)))
        }
        assert len(window_spans) == len(starts)
        for window, span_id in window_spans:
            assert (
                anchor_by_window.setdefault(window, anchors[span_id])
                == anchors[span_id]
            )


def test_anchors_cover_multiple_windows():
    anchors, _ = find_anchored_spans(
        mix64(np.arange(20_000, dtype=np.uint64)), np.arange(19_981), 20
    )
    assert len(anchors) < 20_000 / 5


@pytest.mark.parametrize("window", [4, 20])
def test_dedup_matches_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "OCCURRENCES_PER_TASK", 6000)
    rng = random.Random(window)
    source = generate_random_words(rng, 1500) + rng.choices("ab", k=500)
    overlapping_texts = [
        rng.choice([" ", "\n", " \t"]).join(
            word
            for start in rng.sample(range(2000), 4)
            for word in source[start : start + rng.randint(1, 45)]
        )
        for _ in range(100)
    ]
    periodic_texts = [
        " ".join((generate_random_words(rng, period) * 40)[: window + period])
        for period in range(1, 15)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *periodic_texts,
        *[PASSAGE] * 60,
        *EDGE_CASE_TEXTS,
    ]
    result = collect_rows(
        remove_duplicate_substrings(documents(spark, texts), window), "doc_id"
    )
    assert [words_of(row["text"]) for row in result] == remove_duplicate_ngrams(
        texts, window
    )
    for row, text in zip(result, texts, strict=True):
        removed_positions = {
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        }
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert [
            word
            for pos, word in enumerate(words_of(text))
            if pos not in removed_positions
        ] == words_of(row["text"])
        assert removed_positions or row["text"] == text


def test_dedup_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    other_passage = PASSAGE.replace("p", "q")
    texts = [
        PASSAGE,
        PASSAGE,
        PASSAGE,
        f"before\n{PASSAGE}\n\nafter ",
        f"own {other_passage}",
    ]
    docs = documents(spark, texts, [None, -5, -5, 7, 7]).withColumns(
        {"places": F.lit("kept"), "N_WORDS": F.lit("x")}
    )
    assert collect_sorted_values(
        remove_duplicate_substrings(docs).fillna(99),
        "doc_id",
        "text",
        "n_words",
        "places",
    ) == [
        (-5, PASSAGE, 20, "kept"),
        (-5, PASSAGE, 20, "kept"),
        (7, "before\nafter ", 22, "kept"),
        (7, f"own {other_passage}", 21, "kept"),
        (99, PASSAGE, 20, "kept"),
    ]
