"""Prefix-filter signatures: token combinations from an extended prefix. Similar sets always share at least one.

Tokens are sorted by ascending frequency and bucketed into frequency classes. A candidate pair needs one
shared token in the rarest class, two in the next, then three. Frequent classes are hash-partitioned into
groups, and tokens are only combined within a group to limit the number of combinations.

The first ``k - 1`` tokens of a group cannot complete a combination, so they do not count towards the prefix
length, which extends the prefix. See Wang et al., "Local Similarity Search for Unstructured Text" (2016).
"""

from dataclasses import dataclass

import numpy as np

from stationlake.llm.arrays import combine_hashes, mix64, ranges, find_run_offsets


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard similarity threshold of ``percent``.

    A token's class is the number of ``class_limits`` that its frequency exceeds.
    """

    percent: int
    class_limits: tuple[int, ...]

    def sign(
        self, tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the signatures of a set of ``size`` tokens from the ``tokens`` it shares with other sets.

        Each signature has a miss count: how many of this set's tokens another set must lack if that is their
        first shared signature. Grouping depends on the smaller set of a pair, so signatures are generated
        for every scale (log2 size) that set could have.
        """
        order = np.lexsort((tokens, frequencies))
        tokens, classes = tokens[order], np.searchsorted(
            self._usable_limits(), frequencies[order]
        )
        min_overlap = -(-size * self.percent // 100)
        n_unshared = size - len(tokens)
        max_misses = size - min_overlap
        scales = range(min_overlap.bit_length() - 1, size.bit_length())
        scale_results = [
            self._combinations(tokens, classes, n_unshared, max_misses, scale)
            for scale in scales
        ]
        signatures, miss_counts = zip(*scale_results, strict=True)
        return np.concatenate(signatures), np.concatenate(miss_counts)

    def _usable_limits(self) -> list[int]:
        """Return the class limits that are safe to use at this threshold.

        Similar sets must share more tokens than all groups can hold without completing a combination.
        """
        indexed_limits = enumerate(self.class_limits, 1)
        return [
            limit
            for n, limit in indexed_limits
            if n * (n + 1) // 2 * (100 - self.percent) < self.percent
        ]

    def _combinations(
        self,
        tokens: np.ndarray,
        classes: np.ndarray,
        n_unshared: int,
        max_misses: int,
        scale: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures and miss counts for one scale.

        Each frequent class has one group per token of an unextended prefix at this scale.
        """
        n_groups = (1 << scale) * (100 - self.percent) // 100
        n_extra_tokens = classes if n_groups else np.zeros_like(classes)
        group_ids = n_extra_tokens * n_groups + (
            mix64(tokens) % max(n_groups, 1)
        ).astype(np.int64)
        group_order = np.argsort(group_ids, kind="stable")
        ranks = np.empty(len(tokens), np.int64)
        ranks[group_order] = ranges(
            0, np.diff(find_run_offsets(group_ids[group_order]))
        )
        completes_combination = ranks >= n_extra_tokens
        miss_counts = n_unshared + np.cumsum(completes_combination) - 1
        in_prefix = completes_combination & (miss_counts <= max_misses)

        tokens, n_extra_tokens, ranks, miss_counts = (
            column[group_order]
            for column in (tokens, n_extra_tokens, ranks, miss_counts)
        )
        last_idx = first_idx = np.flatnonzero(in_prefix[group_order])
        signatures = combine_hashes(tokens[last_idx], np.full(len(last_idx), scale))
        for n_added in range(n_extra_tokens[last_idx].max(initial=0)):
            needs_token = n_extra_tokens[last_idx] > n_added
            n_choices = np.where(needs_token, ranks[first_idx], 1)
            first_idx = ranges(first_idx - needs_token * n_choices, n_choices)
            last_idx, signatures, needs_token = (
                np.repeat(column, n_choices)
                for column in (last_idx, signatures, needs_token)
            )
            signatures = np.where(
                needs_token, combine_hashes(signatures, tokens[first_idx]), signatures
            )
        return signatures, miss_counts[last_idx]
