"""Unsupervised quality rules that compare each document with the rest of its language.

Each language has two reference histograms, computed over the whole corpus: character classes and most
frequent words. A document fails if the Jensen-Shannon distance between either of its histograms and the
reference exceeds a threshold. Short texts are noisy, so they get a looser threshold or skip the comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    combine_hashes,
    interval_mask,
    find_duplicate_groups,
    segment_histograms,
    segment_ids,
    segment_sums,
)
from stationlake.llm.tasks import Chunks, annotate, map_chunks, broadcast_model
from stationlake.llm.words import (
    SpanHasher,
    Words,
    all_characters,
    code_points,
    hash_bytes,
)

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "other",
    "letter",
    "capital",
    "digit",
    "space",
    "line break",
    "punctuation",
    "symbol",
)

_PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”„–—…、。，！？"
_REPEAT_WINDOW = 5
_COUNTING_CHUNK_BYTES = 8 << 20
_COUNTS_PER_TASK = 500_000
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Distance thresholds range from 0 to 1 and are relaxed for short texts."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.25
    max_word_distance: float = 0.35
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and common word histograms. The last word bin counts all other words."""

    class_counts: np.ndarray
    common_words: pa.Array
    word_counts: np.ndarray


def profile_languages(
    docs: DataFrame, *, common_words: int = 32, max_languages: int = 500
) -> dict:
    """Build a :class:`LanguageProfile` for each of the ``max_languages`` most frequent values of ``lang``.

    Counts are exact, and words are lowercased. Rows with a null ``lang`` and languages with no words are
    skipped. Ties in word frequency are broken lexicographically.
    """
    texts_df = docs.select(F.col("lang").cast("string"), "text").where(
        F.col("lang").isNotNull()
    )
    top_langs_df = (
        texts_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
    )
    texts_df = texts_df.where(
        F.col("lang").isin([row.lang for row in top_langs_df.collect()])
    )
    class_table = broadcast_model(docs.sparkSession, _build_class_table())
    schema = "lang string, kind string, item string, n long"
    rank_window = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    top_items_df = (
        map_chunks(
            texts_df,
            lambda chunks: _aggregate_partition_counts(chunks, class_table.value),
            schema,
            _COUNTING_CHUNK_BYTES,
        )
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= max(common_words, len(CHARACTER_CLASSES)))
    )
    counts: dict[str, dict[str, dict[str, int]]] = {}
    for row in sorted(top_items_df.collect(), key=lambda row: (row.lang, row.position)):
        counts.setdefault(row.lang, {}).setdefault(row.kind, {})[row.item] = row.n
    return {
        lang: _build_profile(by_kind, common_words)
        for lang, by_kind in counts.items()
        if "word" in by_kind
    }


def apply_quality_rules(
    docs: DataFrame, profiles: dict, thresholds: QualityThresholds | None = None
) -> DataFrame:
    """Compute quality metrics on each full text and add the pass flag ``kept``. Null text counts as empty and fails.

    Also adds ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line); ``n_repeat_words`` (words covered by a 5-gram that repeats within the text);
    ``base_failed`` (too few words or too many repeats); ``class_distance`` and ``word_distance``.

    If ``lang`` is null or has no profile, the profile with the smallest word distance is used.
    If there are no profiles, the distances are null and only the base rules apply.
    """
    thresholds = thresholds or QualityThresholds()
    broadcast = broadcast_model(docs.sparkSession, (profiles, _build_class_table()))
    schema = f"{_METRICS_SCHEMA}, base_failed boolean, kept boolean, class_distance double, word_distance double"
    return annotate(
        docs, lambda chunk: _evaluate_rules(chunk, *broadcast.value, thresholds), schema
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance (0 to 1) from the reference counts, or NaN for an all-zero row."""
    totals = counts.sum(axis=1)
    p = counts / np.maximum(totals, 1)[:, None]
    q = reference / reference.sum()
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.where(totals > 0, np.sqrt(divergence.clip(0, 1)), np.nan)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _evaluate_rules(
    chunk: pa.RecordBatch,
    profiles: dict,
    class_table: np.ndarray,
    thresholds: QualityThresholds,
) -> list:
    texts = chunk["text"]
    words = Words.of(texts)
    class_counts = _count_character_classes(texts, class_table)
    n_words = words.counts
    n_chars = class_counts.sum(axis=1)
    n_repeats = _count_repeated_words(words)
    n_whitespace = (
        np.diff(words.text_bounds)
        - 1
        - segment_sums(words.ends - words.starts, words.bounds)
    )
    n_symbols = class_counts[:, CHARACTER_CLASSES.index("symbol")]
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeats > thresholds.max_repeat_percent * n_words
    )

    class_dist, word_dist = _compute_profile_distances(
        texts, chunk["lang"].cast(pa.string()), class_counts, profiles
    )
    n_word_bins = max(
        (len(profile.word_counts) for profile in profiles.values()), default=1
    )
    is_class_outlier = _exceeds_divergence_limit(
        class_dist, thresholds.max_class_distance, len(CHARACTER_CLASSES), n_chars
    )
    is_word_outlier = _exceeds_divergence_limit(
        word_dist, thresholds.max_word_distance, n_word_bins, n_words
    )
    diverges = is_class_outlier & (n_chars >= thresholds.min_chars_to_compare)
    diverges |= is_word_outlier & (n_words >= thresholds.min_words_to_compare)

    metrics = [
        n_words,
        n_chars - n_whitespace,
        n_symbols,
        _count_duplicate_lines(words),
        n_repeats,
    ]
    distances = [
        pa.array(distance, from_pandas=True) for distance in (class_dist, word_dist)
    ]
    return [*metrics, base_failed, ~base_failed & ~diverges, *distances]


def _exceeds_divergence_limit(
    distances: np.ndarray, limit: float, n_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Flag divergences that exceed the limit by more than twice the expected sampling bias for their sample size."""
    sampling_bias = (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    return distances**2 > limit**2 + 2 * sampling_bias


def _compute_profile_distances(
    texts: pa.Array, langs: pa.Array, class_counts: np.ndarray, profiles: dict
) -> np.ndarray:
    profile_ids = (
        pc.index_in(langs, pa.array(profiles, pa.string())).fill_null(-1).to_numpy()
    )
    class_dist, word_dist = distances = np.full((2, len(texts)), np.nan)
    for profile_id, profile in enumerate(profiles.values()):
        rows = np.flatnonzero((profile_ids == profile_id) | (profile_ids < 0))
        if not len(rows):
            continue
        words = _tokenize_lowercase(texts.take(rows))
        oov_bin = len(profile.common_words)
        bins = (
            pc.index_in(words.strings(), profile.common_words)
            .fill_null(oov_bin)
            .to_numpy()
        )
        distance = jensen_shannon(
            segment_histograms(bins, words.counts, oov_bin + 1), profile.word_counts
        )
        is_closer = ~(distance >= word_dist[rows])
        word_dist[rows[is_closer]] = distance[is_closer]
        class_dist[rows[is_closer]] = jensen_shannon(
            class_counts[rows[is_closer]], profile.class_counts
        )
    return distances


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, counts = words.windows(_REPEAT_WINDOW)
    window_hashes = combine_hashes(
        SpanHasher(words.hashes())(starts, _REPEAT_WINDOW), segment_ids(counts)
    )
    dup_starts = starts[find_duplicate_groups(window_hashes)[0]]
    return segment_sums(
        interval_mask(dup_starts, dup_starts + _REPEAT_WINDOW, len(words.starts)),
        words.bounds,
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    rows = np.searchsorted(words.text_bounds, starts, side="right") - 1
    dup_lines, offsets = find_duplicate_groups(
        combine_hashes(hash_bytes(words.data, starts, ends), rows)
    )
    return np.bincount(
        rows[np.delete(dup_lines, offsets[:-1])], minlength=len(words.counts)
    )


def _aggregate_partition_counts(
    chunks: Chunks, class_table: np.ndarray
) -> Iterator[list]:
    """Pre-aggregate a partition's counts, flushing whenever the buffer exceeds ``_COUNTS_PER_TASK`` rows."""
    keys, buffer = ["lang", "kind", "item"], []
    for chunk in chunks:
        for lang in chunk["lang"].unique():
            buffer += _build_count_tables(
                lang, chunk["text"].filter(pc.equal(chunk["lang"], lang)), class_table
            )
        aggregated = (
            pa.concat_tables(buffer)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        buffer = [aggregated.select([*keys, "n_sum"]).rename_columns([*keys, "n"])]
        if len(aggregated) > _COUNTS_PER_TASK:
            yield from (batch.columns for batch in buffer.pop().to_batches())
    yield from (batch.columns for table in buffer for batch in table.to_batches())


def _build_count_tables(
    lang: pa.Scalar, texts: pa.Array, class_table: np.ndarray
) -> list[pa.Table]:
    words = _tokenize_lowercase(texts).strings()
    class_counts = sum(
        _count_character_classes(texts[row : row + 128], class_table).sum(axis=0)
        for row in range(0, len(texts), 128)
    )
    counts_by_kind = {
        "word": words.value_counts().flatten(),
        "class": (CHARACTER_CLASSES, class_counts),
        "total": (["words"], [len(words)]),
    }
    return [
        pa.table(
            {
                "lang": pa.repeat(lang, len(n)),
                "kind": pa.repeat(kind, len(n)),
                "item": items,
                "n": n,
            }
        )
        for kind, (items, n) in counts_by_kind.items()
    ]


def _build_profile(
    counts: dict[str, dict[str, int]], common_words: int
) -> LanguageProfile:
    words, word_counts = zip(*list(counts["word"].items())[:common_words], strict=True)
    return LanguageProfile(
        np.array([counts["class"][name] for name in CHARACTER_CLASSES]),
        pa.array(words),
        np.array([*word_counts, counts["total"]["words"] - sum(word_counts)]),
    )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts))


def _count_character_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    codes, offsets = code_points(texts)
    return segment_histograms(
        class_table.take(codes), np.diff(offsets), len(CHARACTER_CLASSES)
    )


def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class. Later classes take precedence."""
    characters = all_characters()
    selectors = {
        "letter": np.strings.isalpha(characters),
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "line break": [ord("\n")],
        "punctuation": list(map(ord, _PUNCTUATION)),
        "symbol": list(map(ord, SYMBOLS)),
    }
    table = np.zeros(len(characters), np.uint8)
    for name, selector in selectors.items():
        table[selector] = CHARACTER_CLASSES.index(name)
    return table
