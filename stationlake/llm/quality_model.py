"""Text quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Feature counts are divided by the word count, so the score is a sparse dot product that does not depend
on text length. In addition to unigrams and bigrams, two coarser feature types generalise to unseen
words: word shapes, and a single feature that counts repeated trigrams within the text.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.errors import validate_range
from stationlake.llm.arrays import (
    to_arrow_lists,
    combine_hashes,
    from_arrow_lists,
    mix64,
    segment_ids,
    find_run_offsets,
)
from stationlake.llm.tasks import (
    Chunks,
    annotate,
    broadcast_model,
    checkpoint_and_cleanup,
)
from stationlake.llm.words import Words
from stationlake.sources.scratch import checkpoint_dataframe

_BIAS, _REPEATED_TRIPLE, _FIRST_HASHED = 0, 1, 2
_EXAMPLES_PER_LEARNER = 2500
_MAX_LEARNERS = 32


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature, including ``2 ** bits`` hashed features."""

    bits: int
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        words = Words.of(texts)
        weight_sums = sum(
            np.bincount(rows, self.weights[features], len(texts))
            for rows, features in _extract_features(words, self.bits)
        )
        margins = self.weights[_BIAS] + weight_sums / np.maximum(words.counts, 1)
        return np.where(words.counts > 0, _sigmoid(margins), 0.0)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. Its state has two rows: the sums of adjusted gradients and of squared gradients."""

    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far.

        A weight is exactly 0 where the magnitude of its accumulated gradient is at most ``l1``.
        """
        gradients, squared_gradients = state
        soft_thresholded = np.sign(gradients) * np.maximum(
            np.abs(gradients) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_gradients)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        feature_state = state[:, features]
        weights = self.weights(feature_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        squared_gradients = feature_state[1] + gradient**2
        state[0, features] = (
            feature_state[0]
            + gradient
            - (np.sqrt(squared_gradients) - np.sqrt(feature_state[1]))
            / self.alpha
            * weights
        )
        state[1, features] = squared_gradients


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
    epochs: int = 4,
    bits: int = 18,
    optimiser: Ftrl | None = None,
) -> QualityModel:
    """Train a classifier on the ``label`` column of ``labels`` (1 good, 0 bad), joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, which bounds the size of
    the only broadcast join. They are partitioned across parallel learners whose states are averaged after
    each epoch. Other label values, null ids and texts without words are skipped. Ids are deduplicated,
    keeping the lowest label. With no training examples, every text with words scores 0.5.
    """
    validate_range("bits", bits, 8, 22)
    validate_range("max_examples", max_examples, 1, 2_000_000)
    optimiser = optimiser or Ftrl()
    sampled_labels = checkpoint_and_cleanup(
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    n_learners = min(_MAX_LEARNERS, -(-sampled_labels.count() // _EXAMPLES_PER_LEARNER))
    state = np.zeros((2, _FIRST_HASHED + (1 << bits)))
    if n_learners:
        examples = _build_training_examples(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
            n_learners,
            bits,
        )
        for _ in range(epochs):
            state = _train_epoch(examples, state, optimiser)
    return QualityModel(bits, optimiser.weights(state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1), computed independently from each full text; 0 if it is null or has no words."""
    model_bc = broadcast_model(docs.sparkSession, model)
    return annotate(
        docs,
        lambda chunk: [model_bc.value.score(chunk["text"])],
        "quality_score double",
    )


def _build_training_examples(
    labelled_docs: DataFrame, n_learners: int, bits: int
) -> DataFrame:
    """Build sparse feature vectors, with one partition per learner and a deterministic pseudorandom order."""
    return checkpoint_dataframe(
        annotate(
            labelled_docs,
            lambda chunk: _vectorize_texts(chunk["text"], bits),
            "features array<int>, values array<float>",
        )
        .where(F.size("features") > 0)
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("features", "values")).alias("vector"))
        .repartitionById(n_learners, F.pmod(F.hash("doc_id"), F.lit(n_learners)))
        .sortWithinPartitions(F.xxhash64("doc_id"))
        .select("label", "vector.*")
    )


def _train_epoch(
    examples: DataFrame, initial_state: np.ndarray, optimiser: Ftrl
) -> np.ndarray:
    """Train each partition for one epoch from ``initial_state`` and return the mean of the resulting states."""
    state_bc = broadcast_model(examples.sparkSession, initial_state)

    def train_partition(batches: Chunks) -> Chunks:
        state = state_bc.value.copy()
        for batch in batches:
            (features, offsets), (values, _) = from_arrow_lists(
                batch["features"]
            ), from_arrow_lists(batch["values"])
            for label, (start, end) in zip(
                batch["label"].to_pylist(), pairwise(offsets), strict=True
            ):
                optimiser.update(
                    state,
                    np.append(features[start:end], _BIAS),
                    np.append(values[start:end], 1),
                    label,
                )
        yield pa.record_batch({"state": [state.astype(np.float32).tobytes()]})

    states = [
        np.frombuffer(row.state, np.float32)
        for row in examples.mapInArrow(train_partition, "state binary").collect()
    ]
    state_bc.destroy()
    return (
        np.mean(states, axis=0, dtype=np.float64).reshape(initial_state.shape)
        if states
        else initial_state
    )


def _vectorize_texts(texts: pa.Array, bits: int) -> list:
    words = Words.of(texts)
    packed_keys = np.sort(
        np.concatenate(
            [rows << 32 | features for rows, features in _extract_features(words, bits)]
        )
    )
    run_offsets = find_run_offsets(packed_keys)
    rows, features = np.divmod(packed_keys[run_offsets[:-1]], 1 << 32)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [
        to_arrow_lists(features, offsets),
        to_arrow_lists(
            (np.diff(run_offsets) / words.counts[rows]).astype(np.float32), offsets
        ),
    ]


def _extract_features(
    words: Words, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the row index and feature index of every occurrence."""
    hashes = words.hashes()
    rows = segment_ids(words.counts)
    bigram_starts = words.windows(2)[0]
    trigram_starts = words.windows(3)[0]
    bigram_hashes = combine_hashes(hashes[:-1], hashes[1:])
    for ngram_rows, ngram_hashes in (
        (rows, hashes),
        (rows[bigram_starts], bigram_hashes[bigram_starts]),
        (rows, _hash_word_shapes(words)),
    ):
        yield ngram_rows, (ngram_hashes >> 64 - bits).view(np.int64) + _FIRST_HASHED

    row_bits = len(words.counts).bit_length()
    trigram_hashes = combine_hashes(
        bigram_hashes[trigram_starts], hashes[trigram_starts + 2]
    )
    packed_keys = np.sort(
        rows[trigram_starts].view(np.uint64) << 64 - row_bits
        | trigram_hashes >> row_bits
    )
    repeat_rows = (
        packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> 64 - row_bits
    ).view(np.int64)
    yield repeat_rows, np.full(len(repeat_rows), _REPEATED_TRIPLE)


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash the character classes of each word's first and last byte: lowercase, uppercase, digit or a specific symbol."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last, char_class in ("aza", "AZA", "090", "\x80\xffa"):
        char_classes[ord(first) : ord(last) + 1] = ord(char_class)
    return mix64(
        char_classes[words.data[words.starts]] << 8
        | char_classes[words.data[words.ends - 1]]
    )


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)
