"""Recompression of token sequences (Jeż, 2015), used to assign identical windows the same anchor.

Each round replaces every run of one symbol with a new symbol, partitions the alphabet into left and
right symbols, and replaces every left-right pair with a new symbol. A symbol's name and side are
hashes of its content, so they are consistent across tasks without a shared dictionary.

Identical substrings get the same symbols except near their boundaries. To bound this effect, each symbol
tracks its context: the tokens read to produce it. The same context always produces the same symbol.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from stationlake.llm.arrays import GOLDEN_GAMMA, combine_hashes, find_run_offsets
from stationlake.llm.words import SpanHasher

# Symbols with a shorter context produce too many coincidental matches.
_MIN_CONTEXT_TOKENS = 8
_OUT_OF_BOUNDS = 1 << 30
# Symbols are ranked by a bit-packed key: shortest context, then name prefix, then position.
_NAME_BITS, _PLACE_BITS = 28, 32


class Symbols(NamedTuple):
    """One level: symbol ``i`` covers tokens ``bounds[i]:bounds[i + 1]`` and has context ``since[i]:until[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    since: np.ndarray
    until: np.ndarray


def recompress(tokens: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the symbols after each round, stopping once every context exceeds ``max_context`` tokens."""
    offsets = np.arange(len(tokens) + 1)
    symbols = Symbols(tokens, offsets, offsets[:-1], offsets[1:])
    for round_number in count():
        if not (symbols.until - symbols.since <= max_context).any():
            return
        symbols = _compress_pairs(_compress_runs(symbols, tokens), round_number)
        yield symbols


def find_anchored_spans(
    tokens: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group windows of ``width`` tokens into spans that share an anchor symbol; return the anchors and span offsets.

    Each window selects the interior symbol with the shortest eligible context, since that fits inside the
    most windows, and falls back to the window itself. The anchor is a hash of the symbol and its context.
    Identical windows select the same symbol regardless of position, so their spans have the same anchor.
    """
    min_context = min(_MIN_CONTEXT_TOKENS, width)
    max_context = min(width, 2 * min_context)
    range_max = _RangeMaxima(len(tokens), width)
    for symbols in recompress(tokens, max_context):
        context_len = symbols.until - symbols.since
        eligible = np.flatnonzero(
            (context_len >= min_context) & (context_len <= max_context)
        )
        context_start = symbols.since[eligible]
        context_len = context_len[eligible]
        scores = (max_context + 1 - context_len).astype(
            np.uint64
        ) << _NAME_BITS | symbols.names[eligible] >> 64 - _NAME_BITS
        range_max.offer(
            np.maximum(context_start + context_len - width, 0),
            context_start + 1,
            scores << _PLACE_BITS | context_start.astype(np.uint64),
        )

    best_keys = np.maximum(range_max.result()[starts], starts.astype(np.uint64))
    offsets = find_run_offsets(best_keys)
    scores, context_start = np.divmod(best_keys[offsets[:-1]], 1 << _PLACE_BITS)
    context_len = np.where(
        scores > 0, max_context + 1 - (scores >> _NAME_BITS).astype(np.int64), width
    )
    return (
        combine_hashes(
            SpanHasher(tokens)(context_start.astype(np.int64), context_len), scores
        ),
        offsets,
    )


def _compress_runs(symbols: Symbols, tokens: np.ndarray) -> Symbols:
    run_offsets = find_run_offsets(symbols.names)
    names, offsets, context_start, context_end = _merge_symbols(symbols, run_offsets)
    lengths = np.diff(run_offsets)
    repeat_runs = np.flatnonzero(lengths > 1)
    names[repeat_runs] = combine_hashes(names[repeat_runs], lengths[repeat_runs])

    # One adjacent token usually determines a run's boundary. Otherwise, include the neighbour's full context.
    first = tokens[offsets[:-1]]
    last = tokens[offsets[1:] - 1]
    boundaries = offsets[1:-1]
    context_start[1:] = np.minimum(
        context_start[1:],
        np.where(
            last[1:] != last[:-1], boundaries - 1, symbols.since[run_offsets[1:-1] - 1]
        ),
    )
    context_end[:-1] = np.maximum(
        context_end[:-1],
        np.where(
            first[1:] != first[:-1], boundaries + 1, symbols.until[run_offsets[1:-1]]
        ),
    )
    context_start[0], context_end[-1] = -_OUT_OF_BOUNDS, len(tokens) + _OUT_OF_BOUNDS
    return Symbols(names, offsets, context_start, context_end)


def _compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    is_left = (
        symbols.names * np.uint64(pow(int(GOLDEN_GAMMA), round_number + 1, 2**64))
    ).view(np.int64) < 0
    group_offsets = np.flatnonzero(
        np.concatenate([[True], is_left[1:] | ~is_left[:-1], [True]])
    )
    first = group_offsets[:-1]
    last = group_offsets[1:] - 1
    names = symbols.names[first]
    pairs = np.flatnonzero(first != last)
    names[pairs] = combine_hashes(names[pairs], symbols.names[last[pairs]])

    # An unpaired symbol depends on the neighbour it could have paired with, so include that neighbour's context.
    context_start = symbols.since.take(first - ~is_left[first], mode="clip")
    context_end = symbols.until.take(last + is_left[last], mode="clip")
    return Symbols(names, symbols.bounds[group_offsets], context_start, context_end)


def _merge_symbols(symbols: Symbols, group_offsets: np.ndarray) -> Symbols:
    first = group_offsets[:-1]
    last = group_offsets[1:] - 1
    return Symbols(
        symbols.names[first],
        symbols.bounds[group_offsets],
        symbols.since[first],
        symbols.until[last],
    )


class _RangeMaxima:
    """Reverse sparse table of the maximum at each position. A range updates two overlapping power-of-two blocks."""

    def __init__(self, size: int, max_length: int):
        self._levels = np.zeros((max_length.bit_length(), size), np.uint64)

    def offer(self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> None:
        level = np.frexp(ends - starts)[1].astype(np.int64) - 1
        cells = self._levels.reshape(-1)
        row_offset = level * self._levels.shape[1]
        np.maximum.at(cells, row_offset + starts, values)
        np.maximum.at(cells, row_offset + ends - (1 << level), values)

    def result(self) -> np.ndarray:
        for level in range(len(self._levels) - 1, 0, -1):
            parent = self._levels[level]
            child = self._levels[level - 1]
            half = 1 << level - 1
            np.maximum(child, parent, out=child)
            np.maximum(child[half:], parent[:-half], out=child[half:])
        return self._levels[0]
