"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalised TF-IDF vector of hashed character bigrams and trigrams. Spherical k-means
fits several centroids per language to cover different scripts and styles. A text is assigned to the
centroid with the highest cosine similarity, unless it falls below that centroid's learned threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.errors import validate_range
from stationlake.functions.columns import map_lookup
from stationlake.llm.arrays import (
    to_arrow_lists,
    sizes_to_offsets,
    from_arrow_lists,
    segment_ids,
)
from stationlake.llm.tasks import Chunks, annotate, map_chunks, broadcast_model
from stationlake.llm.words import all_characters, code_points, lower_case_table

UNDETERMINED = "und"

_CHUNK_BYTES = 1 << 17
_KMEANS_STEPS = 10
_SAMPLING_RANGE = 1 << 40
# A centroid's acceptance threshold is this quantile of the training similarities, scaled by this factor.
_FURTHEST_SHARE, _ACCEPTED_SHARE = 0.05, 0.5


class CharNgramVectorizer:
    """Hashes lowercase character bigrams and trigrams into ``2 ** bits`` bins. Non-letters are word boundaries."""

    # Two odd multipliers from xxHash.
    _SPREAD, _SHIFT = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)

    def __init__(self, bits: int):
        self.bits = bits
        codes = lower_case_table() * self._SPREAD
        self._codes = np.where(
            np.strings.isalpha(all_characters()), codes ^ codes >> 15, 0
        ).astype(np.uint32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return one row of n-gram counts per text, all zeros if the text has no letters."""
        chars, offsets = code_points(texts, "  ", "  ")
        codes = self._codes.take(chars)
        bigrams = (codes[:-2] * self._SHIFT + codes[1:-1]) * self._SPREAD
        trigrams = (bigrams + codes[2:]) * self._SHIFT
        row_offsets = np.repeat(np.arange(len(texts)) << self.bits, np.diff(offsets))[
            :-2
        ]
        flat_indices = np.concatenate(
            [row_offsets + (hashes >> 32 - self.bits) for hashes in (bigrams, trigrams)]
        )
        counts = (
            np.bincount(flat_indices, minlength=len(texts) << self.bits)
            .reshape(len(texts), -1)
            .astype(np.float32)
        )
        counts[:, 0] = 0  # N-grams with no letters hash to zero.
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids, each with a language label and a minimum cosine similarity."""

    grams: CharNgramVectorizer
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosines: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the accepted language, nearest language and cosine similarity for each text."""
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED)] * 2 + [np.zeros(len(texts))]
        vectors = _to_normalized_tfidf(self.grams.count(texts), self.idf)
        similarities = vectors @ self.centroids.T
        best_index = similarities.argmax(axis=1)
        best_similarity = similarities.max(axis=1).clip(0, 1).astype(np.float64)
        nearest = np.where(
            vectors.any(axis=1),
            np.array(self.languages, object)[best_index],
            UNDETERMINED,
        )
        return [
            np.where(
                best_similarity >= self.least_cosines[best_index], nearest, UNDETERMINED
            ),
            nearest,
            best_similarity,
        ]


def train_language_model(
    labelled_docs: DataFrame,
    *,
    centroids: int = 4,
    texts_per_language: int = 1000,
    max_languages: int = 500,
    bits: int = 13,
) -> LanguageModel:
    """Train a language classifier on the rows where both ``text`` and ``lang`` are non-null.

    Document frequencies use all of these rows. Each of the ``max_languages`` most frequent languages is
    clustered in its own task, on at most ``texts_per_language`` full texts sampled by a hash of ``doc_id``.
    The model holds at most ``max_languages * centroids * 2 ** bits`` centroid weights.
    """
    validate_range("bits", bits, 8, 18)
    validate_range("centroids", centroids, 1, texts_per_language)
    docs = labelled_docs.select("doc_id", "text", F.col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    lang_counts = dict(
        docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    vectorizer = CharNgramVectorizer(bits)
    if not lang_counts:
        return LanguageModel(vectorizer, np.empty(0), [], np.empty(0), np.empty(0))
    vectorizer_bc = broadcast_model(docs.sparkSession, vectorizer)
    idf = _compute_idf(docs, vectorizer_bc, bits)

    def fit_centroids(samples: pa.Table) -> pa.Table:
        means, thresholds = _fit_spherical_kmeans(
            _to_normalized_tfidf(_to_dense_counts(samples, bits), idf), centroids
        )
        vectors = to_arrow_lists(means.ravel(), np.arange(len(means) + 1) << bits)
        return pa.table(
            {
                "lang": samples["lang"][: len(means)],
                "centroid": vectors,
                "least_cosine": thresholds,
            }
        )

    fitted = (
        _sample_ngram_counts(docs, lang_counts, texts_per_language, vectorizer_bc)
        .groupBy("lang")
        .applyInArrow(
            fit_centroids, "lang string, centroid array<float>, least_cosine double"
        )
        .toArrow()
        .sort_by("lang")
    )
    means = from_arrow_lists(fitted["centroid"].combine_chunks())[0].reshape(
        -1, 1 << bits
    )
    return LanguageModel(
        vectorizer,
        idf,
        fitted["lang"].to_pylist(),
        means,
        fitted["least_cosine"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, ``nearest_language`` and ``cosine`` (0 to 1), computed independently from each full text.

    ``language`` is the nearest language, or ``und`` if the similarity is below the threshold. Both are ``und``,
    with a cosine of 0, if the text is null or has no letters, or if the model is empty. Ties are broken
    alphabetically by language.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    prediction_schema = "language string, nearest_language string, cosine double"
    return annotate(
        docs,
        lambda chunk: model_bc.value.predict(chunk["text"]),
        prediction_schema,
        _CHUNK_BYTES,
    )


def _compute_idf(docs: DataFrame, vectorizer_bc: Broadcast, bits: int) -> np.ndarray:
    def count_doc_freqs(chunks: Chunks) -> Iterator[list]:
        doc_freqs = np.zeros(1 << bits, np.int64)
        for chunk in chunks:
            doc_freqs += np.count_nonzero(
                vectorizer_bc.value.count(chunk["text"]), axis=0
            )
            doc_freqs[0] += len(
                chunk
            )  # Bin 0 holds no n-grams, so reuse it for the total document count.
        yield [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]

    partial_counts = map_chunks(
        docs.select("text"), count_doc_freqs, "bin int, texts long", _CHUNK_BYTES
    )
    totals = partial_counts.groupBy("bin").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(1 << bits)
    doc_freqs[totals["bin"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))).astype(np.float32)


def _sample_ngram_counts(
    docs: DataFrame, lang_counts: dict[str, int], limit: int, vectorizer_bc: Broadcast
) -> DataFrame:
    """Return sparse n-gram counts for at most ``limit`` texts per language, downsampling before the shuffle."""

    def to_sparse_counts(chunk: pa.RecordBatch) -> list:
        counts = vectorizer_bc.value.count(chunk["text"])
        offsets = sizes_to_offsets(np.count_nonzero(counts, axis=1))
        return [
            to_arrow_lists(counts.nonzero()[1], offsets),
            to_arrow_lists(counts[counts > 0], offsets),
        ]

    hash_cutoff = map_lookup(
        "lang",
        {
            lang: _SAMPLING_RANGE * min(limit, size) // size
            for lang, size in lang_counts.items()
        },
    )
    sampled = docs.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_RANGE))
    ).where(F.col("draw") <= hash_cutoff)
    return (
        annotate(
            sampled,
            to_sparse_counts,
            "bins array<int>, counts array<float>",
            _CHUNK_BYTES,
        )
        .where(F.size("bins") > 0)
        .select(
            "lang",
            "bins",
            "counts",
            F.row_number()
            .over(Window.partitionBy("lang").orderBy("draw"))
            .alias("row"),
        )
        .where(F.col("row") <= limit)
    )


def _to_dense_counts(samples: pa.Table, bits: int) -> np.ndarray:
    bins, offsets = from_arrow_lists(samples["bins"].combine_chunks())
    counts = np.zeros((len(samples), 1 << bits), np.float32)
    rows = samples["row"].to_numpy()[segment_ids(np.diff(offsets))] - 1
    counts[rows, bins] = from_arrow_lists(samples["counts"].combine_chunks())[0]
    return counts


def _to_normalized_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to unit TF-IDF vectors in place. Square-root scaling stops repeated phrases from dominating."""
    np.sqrt(counts, out=counts)
    counts *= idf
    return _normalised(counts)


def _normalised(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    return vectors


def _fit_spherical_kmeans(
    vectors: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_clusters`` centroids and their similarity thresholds. ``vectors`` must be in random order."""
    means = vectors[:n_clusters]
    for _ in range(_KMEANS_STEPS):
        assignments = (vectors @ means.T).argmax(axis=1)
        cluster_masks = np.unique(assignments)[:, None] == assignments
        means = _normalised(cluster_masks.astype(np.float32) @ vectors)
    similarities = means @ vectors.T
    cluster_quantiles = [
        np.quantile(row[mask], _FURTHEST_SHARE)
        for row, mask in zip(similarities, cluster_masks, strict=True)
    ]
    overall_quantile = np.quantile(similarities.max(axis=0), _FURTHEST_SHARE)
    return means, _ACCEPTED_SHARE * np.minimum(
        cluster_quantiles, overall_quantile
    ).astype(np.float64)
