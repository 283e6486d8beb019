"""Approximate substring search within a maximum edit distance, based on the q-gram lemma.

A passage of ``m`` characters that occurs with ``k`` edits still shares ``m + 1 - q(k + 1)`` q-grams
with the text, all on ``k + 1`` adjacent diagonals of the alignment. Shared q-grams are counted in overlapping
bands of diagonals, and only bands that reach this threshold are aligned. The filter has no false negatives.
See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches" (2006).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from stationlake.llm.arrays import GOLDEN_GAMMA, segment_ids, ranges, find_run_offsets
from stationlake.llm.words import (
    all_characters,
    byte_lanes,
    code_points,
    lower_case_table,
)

GRAM_CHARS = 8
MATCH = np.dtype(
    [(name, np.int64) for name in ("text", "passage", "edits", "start", "end")]
)

_HITS_AT_ONCE = 1 << 19
_BANDS_AT_ONCE = 1 << 11
# Sentinel between texts. It is outside the Unicode range, so it never matches a character.
_GAP = 0x110000


class PassageIndex:
    """Inverted q-gram index of passages. Matching is case-insensitive and collapses runs of whitespace."""

    def __init__(self, passages: pa.Array, error_rate: float):
        self._folded = np.where(
            np.strings.isspace(all_characters()), ord(" "), lower_case_table()
        ).astype(np.uint32)
        self._chars, bounds, _ = self._normalised(passages, gap=1)
        self._starts = bounds[:-1]
        self._sizes = np.diff(bounds) - 1
        gram_counts = np.maximum(self._sizes - GRAM_CHARS + 1, 0)
        edit_limits = np.maximum(gram_counts - 1, 0) // GRAM_CHARS
        self._budgets = np.minimum(
            (error_rate * self._sizes + 1e-9).astype(np.int64), edit_limits
        )
        self._least_shared = gram_counts - GRAM_CHARS * self._budgets
        self._longest, self._most_edits = int(self._sizes.max(initial=0)), int(
            self._budgets.max(initial=0)
        )

        hashes = _grams(self._chars)[ranges(self._starts, gram_counts)]
        order = np.argsort(hashes)
        self._passage_of = segment_ids(gram_counts)[order]
        self._offset_of = ranges(0, gram_counts)[order]
        self._postings = find_run_offsets(hashes[order])
        self._grams = pd.Index(hashes[order][self._postings[:-1]])
        self._sieve_shift = 64 - (len(hashes).bit_length() + 4)
        self._sieve = np.zeros(1 << 64 - self._sieve_shift, bool)
        self._sieve[hashes >> self._sieve_shift] = True

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return the closest match per text and passage as sorted ``MATCH`` rows, breaking ties by earliest start."""
        chars, bounds, source_positions = self._normalised(
            texts, gap=self._most_edits + 1
        )
        matches = np.empty(0, MATCH)
        for passages, diagonals in self._promising_bands(chars):
            for start in range(0, len(passages), _BANDS_AT_ONCE):
                batch = slice(start, start + _BANDS_AT_ONCE)
                aligned = self._align(chars, passages[batch], diagonals[batch])
                aligned["text"] = (
                    np.searchsorted(
                        bounds, (aligned["start"] + aligned["end"]) // 2, side="right"
                    )
                    - 1
                )
                matches = np.sort(np.concatenate([matches, aligned]))
                matches = matches[
                    find_run_offsets(matches["text"], matches["passage"])[:-1]
                ]
        start = bounds[matches["text"]]
        end = bounds[matches["text"] + 1] - self._most_edits - 1
        for field in ("start", "end"):
            matches[field] = (
                source_positions[matches[field].clip(start, end)]
                - source_positions[start]
            )
        return matches

    def _normalised(
        self, texts: pa.Array, gap: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized characters with ``gap`` sentinels after each text, text bounds and original positions."""
        raw_chars, bounds = code_points(texts, after=" " * gap)
        chars = self._folded.take(raw_chars)
        chars[ranges(bounds[1:] - gap, np.full(len(texts), gap))] = _GAP
        keep_mask = chars != ord(" ")
        keep_mask[1:] |= chars[:-1] != ord(" ")
        keep_mask[:1] = True
        source_positions = np.flatnonzero(keep_mask)
        return (
            chars[keep_mask],
            np.searchsorted(source_positions, bounds),
            source_positions,
        )

    def _promising_bands(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage indices and first diagonals of bands that reach the threshold, per chunk of text."""
        hashes = _grams(chars)
        positions = np.flatnonzero(
            self._sieve.take((hashes >> self._sieve_shift).view(np.int64))
        )
        gram_ids = self._grams.get_indexer(hashes[positions])
        positions = positions[gram_ids >= 0]
        gram_ids = gram_ids[gram_ids >= 0]
        offsets = self._postings[gram_ids]
        counts = self._postings[gram_ids + 1] - offsets
        for start, end in pairwise(
            find_run_offsets(np.cumsum(counts) // _HITS_AT_ONCE)
        ):
            batch = slice(
                start,
                np.searchsorted(
                    positions, positions[end - 1] + self._longest + self._most_edits
                ),
            )
            yield self._count_bands(
                np.repeat(positions[batch], counts[batch]),
                ranges(offsets[batch], counts[batch]),
            )

    def _count_bands(
        self, positions: np.ndarray, postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count shared q-grams per band and return the bands that reach the threshold.

        A band is two adjacent bins of ``k + 1`` diagonals. Each passage q-gram counts once per bin.
        """
        passages = self._passage_of[postings]
        offsets = self._offset_of[postings]
        offset_bits = self._longest.bit_length()
        bin_bits = int(positions[-1] + self._longest + 1).bit_length()
        bins = (
            (positions - offsets + self._longest) / (self._budgets + 1)[passages]
        ).astype(np.int64)
        hits = np.sort((passages << bin_bits | bins) << offset_bits | offsets)
        hits = hits[find_run_offsets(hits)[:-1]] >> offset_bits
        run_offsets = find_run_offsets(hits)
        bins = hits[run_offsets[:-1]]
        hit_counts = np.diff(run_offsets)
        hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
        passages, bins = np.divmod(
            bins[hit_counts >= self._least_shared[bins >> bin_bits]], 1 << bin_bits
        )
        return passages, bins * (self._budgets[passages] + 1) - self._longest

    def _align(
        self, chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment row by row, widening each band by its edit budget and pruning bands that exceed it.

        Each dynamic programming cell stores ``edits * width`` plus the start column of its alignment.
        """
        width = 4 * int(self._budgets[passages].max()) + 2
        columns = np.arange(width, dtype=np.int32)
        band_starts = diagonals - self._budgets[passages]
        dp = np.tile(columns, (len(passages), 1))
        matches, row = [], 0
        while len(passages):
            pos = (band_starts + row)[:, None] + columns
            mismatch = (
                chars.take(pos, mode="clip")
                != self._chars[self._starts[passages] + row][:, None]
            ) | (pos < 0)
            prev_dp, dp = dp, dp + mismatch * np.int32(width)
            np.minimum(dp[:, :-1], prev_dp[:, 1:] + width, out=dp[:, :-1])
            dp = np.minimum.accumulate(dp - columns * width, axis=1) + columns * width
            row += 1

            edits, start_col = np.divmod(dp.min(axis=1), width)
            within_budget = edits <= self._budgets[passages]
            complete = self._sizes[passages] == row
            for band in np.flatnonzero(within_budget & complete):
                left = band_starts[band]
                matches.append(
                    (
                        0,
                        passages[band],
                        edits[band],
                        left + start_col[band],
                        left + row + dp[band].argmin(),
                    )
                )
            active = within_budget & ~complete
            passages = passages[active]
            band_starts = band_starts[active]
            dp = dp[active]
        return np.array(matches, MATCH)


def _grams(chars: np.ndarray) -> np.ndarray:
    """Hash the q-gram at each position using one byte per character. Collisions can only add candidate bands."""
    return byte_lanes((chars ^ chars >> 8).astype(np.uint8)) * GOLDEN_GAMMA
