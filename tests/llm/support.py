"""Synthetic test data and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

# Texts that tend to break splitting, hashing and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "a\x00b a\x00 a",
    "no break spaces\u0085join\x1cwords",
    "İstanbul ΟΔΟΣ Straße ǅ é K ﬁ",
    "漢字 かな 한글 𠀀 😀👩‍👩‍👧 ½ ٣",
    "It's they'RE we'll ''s ... 12345 <|endoftext|><|startoftext|>  <|endoftext|> <|ENDOFTEXT|>",
    "line\nline\r\nline\n\n \nline",
    "w" * 5000,
    "again and " * 3000,
]


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return table(spark, rows, "doc_id long, text string").repartition(partitions)


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a small single-partition DataFrame."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)


def generate_random_words(
    rng: random.Random, count: int, letters: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(letters, k=rng.randint(3, 12))) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def remove_duplicate_ngrams(texts: list, width: int) -> list[list[str]]:
    """Return each text's words, excluding those covered by a previously seen n-gram."""
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start, ngram in enumerate(get_ngrams(words, width)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def build_shingle_sets(texts: list, width: int = 5) -> list[set]:
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokenized = [words_of((text or "").translate(lowercase_map)) for text in texts]
    return [
        set(get_ngrams(words, min(width, len(words)))) if words else set()
        for words in tokenized
    ]


def cluster_by_similarity(
    texts: list, width: int = 5, threshold_pct: int = 80
) -> list[tuple[int, int, int]]:
    """Cluster texts by all-pairs Jaccard similarity and return (index, shingle count, component ID) for each."""
    shingles, components = build_shingle_sets(texts, width), list(range(len(texts)))
    for i, j in combinations(components.copy(), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id])
        for doc_id in range(len(texts))
    ]


def compute_base_metrics(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = get_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def min_edit_distance(passage: str, text: str, whole: bool = False) -> int:
    """Return the edit distance from ``passage`` to the closest substring of ``text``, or to all of it if ``whole``."""
    row = list(range(len(text) + 1)) if whole else [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for position, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[position] + (passage_char != text_char),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1] if whole else min(row)
