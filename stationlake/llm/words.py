"""Vectorized text operations that avoid allocating a Python object per word or character."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.arrays import (
    to_arrow_strings,
    sizes_to_offsets,
    combine_hashes,
    from_arrow_strings,
    mix64,
    ranges,
    segment_sums,
)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace. Null text has no words.

    ``data`` holds the UTF-8 bytes of each text plus a trailing newline, delimited by the ``text_bounds`` offsets.
    ``starts`` and ``ends`` are each word's byte offsets in ``data``; ``bounds`` holds each text's word offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words."""
        data, text_bounds = from_arrow_strings(
            pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
        )
        word_boundaries = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_arrow_strings(
            self.data[_is_word_byte(self.data)],
            sizes_to_offsets(self.ends - self.starts),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], counts), counts


class SpanHasher:
    """Polynomial rolling hash of any span of a hash sequence in constant time. Different seeds give unrelated hashes."""

    def __init__(self, hashes: np.ndarray, seed: int = 0):
        base = int(mix64(np.array([seed], np.uint64))[0]) & ~7 | 5
        self._undo = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
        self._prefixes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), base, np.uint64)),
            out=self._prefixes[1:],
        )

    def __call__(self, starts: np.ndarray, sizes) -> np.ndarray:
        return mix64(
            (self._prefixes[starts + sizes] - self._prefixes[starts])
            * self._undo[starts]
        )


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    lanes, sizes = byte_lanes(data), ends - starts
    hashes = mix64(lanes[starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)])
    multi_lane_indices = np.flatnonzero(sizes > _LANE_BYTES)
    extra_lane_counts = (sizes[multi_lane_indices] - 1) // _LANE_BYTES
    lane_numbers = ranges(1, extra_lane_counts)
    lane_offsets = (
        np.repeat(starts[multi_lane_indices], extra_lane_counts)
        + _LANE_BYTES * lane_numbers
    )
    masks = _LANE_MASKS[
        np.minimum(
            np.repeat(ends[multi_lane_indices], extra_lane_counts) - lane_offsets,
            _LANE_BYTES,
        )
    ]
    hashes[multi_lane_indices] += segment_sums(
        combine_hashes(mix64(lanes[lane_offsets] & masks), lane_numbers),
        sizes_to_offsets(extra_lane_counts),
    )
    return combine_hashes(hashes, sizes)


def byte_lanes(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets for texts wrapped in ``before`` and ``after``. Null text is treated as empty."""
    wrapped_texts = [f"{before}{text or ''}{after}" for text in texts.to_pylist()]
    return np.frombuffer(
        "".join(wrapped_texts).encode("utf-32-le"), "<u4"
    ), sizes_to_offsets([len(text) for text in wrapped_texts])


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a character, for building lookup tables with ``numpy.strings``."""
    return np.arange(_NUM_CODE_POINTS, dtype="<u4").view("<U1")


def lower_case_table() -> np.ndarray:
    """Build a lookup table that maps each code point to a single lowercase code point."""
    table = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
    uppercase_code_points = np.flatnonzero(np.strings.isupper(all_characters()))
    table[uppercase_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_code_points
    ]
    return table


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
