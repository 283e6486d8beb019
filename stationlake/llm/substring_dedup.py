"""Substring deduplication: remove passages that occur earlier in the corpus.

Comparing every window of words would shuffle several times the corpus size. Instead, recompression assigns
each window an anchor shared by identical windows, and one anchor covers many consecutive windows:

1. Shuffle the anchors to find duplicates.
2. Fingerprint and shuffle only the windows with a duplicate anchor, to find each one's first occurrence.
3. Join each document with the start positions of its duplicate windows, and remove those windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.errors import validate_range
from stationlake.llm.arrays import (
    to_arrow_lists,
    to_arrow_strings,
    sizes_to_offsets,
    interval_mask,
    from_arrow_lists,
    segment_ids,
    ranges,
    find_run_offsets,
    segment_sums,
)
from stationlake.llm.recompression import find_anchored_spans
from stationlake.llm.repeats import (
    Occurrences,
    find_duplicate_candidates,
    find_repeat_occurrences,
)
from stationlake.llm.tasks import annotate, checkpoint_and_cleanup, unique_column_name
from stationlake.llm.words import SpanHasher, Words, hash_bytes

# Each ``places`` value stores a word position in its low 32 bits. The high bits store a span's window
# count or, for a single window, a checksum that distinguishes texts with the same id.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_BYTES_PER_WORD = 5


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. Windows are matched by fingerprint on
    the original input, without normalizing words. Each word is removed along with its trailing whitespace.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (half-open word ranges).

    Null texts and texts shorter than a window are unchanged. Rows with a null id are also unchanged and are
    excluded from matching. Rows with the same id and text count as one document; different texts with the
    same id are ordered by checksum.
    """
    validate_range("window", window, 1, 10_000)
    texts_df = docs.select("doc_id", "text")
    estimated_words = _sum_column(texts_df, F.octet_length("text")) // _BYTES_PER_WORD
    estimated_anchors = estimated_words // 3 if window >= 16 else estimated_words
    spans_df = checkpoint_and_cleanup(
        find_duplicate_candidates(
            texts_df, partial(_find_anchors, width=window), estimated_anchors
        ).drop("found")
    )

    n_windows = F.aggregate(
        "places",
        F.lit(0).cast("long"),
        lambda acc, span: acc + F.shiftright(span, _POSITION_BITS),
    )
    candidates_df = texts_df.join(spans_df.hint("merge"), "doc_id")
    duplicates_df = find_repeat_occurrences(
        candidates_df,
        partial(_fingerprint_windows, width=window),
        _sum_column(spans_df, n_windows),
    )

    locations_col = unique_column_name(docs, "places")
    joined_df = docs.join(
        checkpoint_and_cleanup(
            duplicates_df.select("doc_id", F.col("places").alias(locations_col))
        ).hint("merge"),
        "doc_id",
        "left",
    )
    schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    return annotate(
        joined_df,
        lambda chunk: _remove_duplicate_windows(
            chunk["text"], chunk[locations_col], window
        ),
        schema,
    ).drop(locations_col)


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _find_anchors(chunk: pa.RecordBatch, width: int) -> Occurrences:
    """Return one occurrence for each span of consecutive windows that share an anchor symbol."""
    words = Words.of(chunk["text"])
    starts, counts = words.windows(width)
    anchors, span_offsets = find_anchored_spans(words.hashes(), starts, width)
    rows = segment_ids(counts)[span_offsets[:-1]]
    packed_spans = (
        np.diff(span_offsets) << _POSITION_BITS
        | starts[span_offsets[:-1]] - words.bounds[rows]
    )
    return Occurrences(anchors, chunk["doc_id"].to_numpy()[rows], packed_spans)


def _fingerprint_windows(chunk: pa.RecordBatch, width: int) -> Occurrences:
    """Return one occurrence for each window in the spans listed in ``places``."""
    words = Words.of(chunk["text"])
    packed_spans, offsets = from_arrow_lists(chunk["places"])
    sizes = packed_spans >> _POSITION_BITS
    rows = np.repeat(segment_ids(np.diff(offsets)), sizes)
    positions = ranges(packed_spans & _POSITION_MASK, sizes)
    in_bounds = positions + width <= words.counts[rows]
    rows = rows[in_bounds]
    positions = positions[in_bounds]
    hashes = words.hashes()
    starts = words.bounds[rows] + positions
    return Occurrences(
        SpanHasher(hashes, seed=1)(starts, width),
        chunk["doc_id"].to_numpy()[rows],
        _compute_checksums(words)[rows] << _POSITION_BITS | positions,
        SpanHasher(hashes, seed=2)(starts, width),
    )


def _compute_checksums(words: Words) -> np.ndarray:
    hashes = hash_bytes(words.data, words.text_bounds[:-1], words.text_bounds[1:])
    return (hashes >> _POSITION_BITS + 1).astype(np.int64)


def _remove_duplicate_windows(
    texts: pa.Array, duplicates: pa.ListArray, width: int
) -> list:
    words = Words.of(texts)
    locations, offsets = from_arrow_lists(duplicates)
    rows = segment_ids(np.diff(offsets))
    starts = (words.bounds[rows] + (locations & _POSITION_MASK))[
        locations >> _POSITION_BITS == _compute_checksums(words)[rows]
    ]
    removed = np.flatnonzero(interval_mask(starts, starts + width, len(words.starts)))

    rows = segment_ids(words.counts)[removed]
    span_offsets = find_run_offsets(removed - np.arange(len(removed)), rows)
    rows = rows[span_offsets[:-1]]
    span_starts = removed[span_offsets[:-1]]
    span_ends = removed[span_offsets[1:] - 1] + 1
    row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    removed_spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[rows], span_ends - words.bounds[rows]],
        ["start", "end"],
    )

    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.text_bounds[rows + 1] - 1,
    )
    deduped_texts = pc.if_else(
        texts.is_valid(),
        _remove_byte_ranges(words, words.starts[span_starts], byte_ends, row_offsets),
        None,
    )
    return [
        deduped_texts,
        words.counts,
        segment_sums(span_ends - span_starts, row_offsets),
        to_arrow_lists(removed_spans, row_offsets),
    ]


def _remove_byte_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    """Return the texts with the given disjoint byte ranges removed."""
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    keep_mask[words.text_bounds[1:] - 1] = False
    return to_arrow_strings(
        words.data[keep_mask],
        sizes_to_offsets(
            np.diff(words.text_bounds) - 1 - segment_sums(ends - starts, row_offsets)
        ),
    )
