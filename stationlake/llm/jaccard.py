"""Near-duplicate detection by exact Jaccard similarity of word n-grams (shingles).

1. Deduplicate documents with identical shingle sets, keeping one representative (the leader).
2. Prune sets that share too few shingles with the rest of the corpus to reach the similarity threshold.
3. Compute shingle frequencies for the remaining sets and build an inverted index on their prefix signatures.
4. Compare the sets under each signature with its most typical member. This connects a group of
   near-duplicates with a linear number of comparisons.
5. Compare sets that share a signature but are still in different groups, so no connection is missed.
   Skewed signatures are salted across tasks, and a bitmap filter prunes most pairs before they are shuffled.

When all similar pairs are needed, :func:`find_similar_pairs` verifies every candidate instead of steps 4 and 5.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.errors import validate_range
from stationlake.functions.columns import (
    with_columns_evaluated_once,
    join_skewed_summary,
    null_as_zero,
)
from stationlake.llm.arrays import (
    to_arrow_lists,
    sizes_to_offsets,
    from_arrow_lists,
    segment_histograms,
    mix64,
    segment_ids,
    ranges,
    find_run_offsets,
    segment_sums,
)
from stationlake.llm.prefix_signatures import PrefixScheme
from stationlake.llm.repeats import Occurrences, find_duplicate_candidates
from stationlake.llm.tasks import (
    Chunks,
    annotate,
    map_batches,
    checkpoint_and_cleanup,
    unique_column_name,
)
from stationlake.llm.words import SpanHasher, Words
from stationlake.operators.components import connected_components

CLASS_LIMITS = (32, 4096)

_SETS_AT_ONCE = 256
_MEMBERS_PER_BLOCK = 1024
_PARITY_BITS = 512


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, stored between leaders rather than for every duplicate.

    Attributes:
        members: Each ``doc_id`` and its ``leader``, the smallest id with the same shingle set.
        pairs: ``leader``, a greater ``other_leader`` and their ``similarity``, for pairs that meet the threshold.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return the members with ``n_links``, the number of other similar documents, including duplicates."""
        copy_counts = self.members.groupBy("leader").agg(F.count("*").alias("copies"))
        symmetric_pairs = self.pairs.select("leader", "other_leader").union(
            self.pairs.select("other_leader", "leader")
        )
        neighbor_counts = (
            join_skewed_summary(symmetric_pairs, copy_counts, "leader")
            .groupBy("other_leader")
            .agg(F.sum("copies"))
        )
        counts = copy_counts.join(
            neighbor_counts.toDF("leader", "near"), "leader", "left"
        ).select(
            "leader", (F.col("copies") - 1 + null_as_zero("near")).alias("n_links")
        )
        return join_skewed_summary(self.members, counts, "leader").select(
            "doc_id", "leader", "n_links"
        )


class _SignatureIndex(NamedTuple):
    rows: DataFrame
    copies: DataFrame
    sets: DataFrame
    postings: DataFrame


def find_similar_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    A document's set contains its distinct shingles of ``shingle_words`` words, after ASCII lowercasing; a
    shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is at least
    ``percent``. Shingles are compared by 64-bit hash. ``class_limits`` affects performance, never the result.

    Null texts, texts without words and rows with a null id have no edges; a null id gets a null component.
    Rows that share an id form a single node with the edges of all their texts.
    """
    rows, copies, sets, postings = _build_index(
        docs, shingle_words, percent, class_limits
    )
    components = connected_components(
        _find_spanning_edges(sets, postings, percent).union(copies)
    )
    return rows.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> SimilarPairs:
    """Return every edge of the graph defined by :func:`find_similar_groups`, with its exact similarity.

    The output is quadratic in the number of distinct, mutually similar texts, so prefer groups where possible.
    A text without words is its own leader and has no duplicates. Rows with a null id are dropped, and the
    lexicographically greatest text is used for a duplicate id.
    """
    texts = checkpoint_and_cleanup(
        docs.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    rows, copies, sets, postings = _build_index(
        texts, shingle_words, percent, class_limits
    )
    candidate_postings = checkpoint_and_cleanup(
        _find_cross_group_postings(postings.withColumn("group", F.col("member.doc_id")))
    )
    pairs = _verify_candidate_pairs(
        _find_cross_group_pairs(candidate_postings, sets, percent), sets, percent
    ).select(
        F.least("doc_id", "other_id").alias("leader"),
        F.greatest("doc_id", "other_id").alias("other_leader"),
        "similarity",
    )
    empty_docs = rows.where(F.col("n_shingles") == 0).select(
        "doc_id", F.col("doc_id").alias("leader")
    )
    return SimilarPairs(
        checkpoint_and_cleanup(copies.union(empty_docs)),
        checkpoint_and_cleanup(pairs.distinct()),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_similar_groups` group, with all its columns.

    If several rows share that id, the greatest text is kept. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_similar_groups(docs, **options)
        .where(F.col("component_id") != F.col("doc_id"))
        .select("doc_id")
    )
    row_number_col = unique_column_name(docs, "copy")
    deduplicated = (
        docs.where(F.col("doc_id").isNotNull())
        .join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
        )
        .where(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return docs.where(F.col("doc_id").isNull()).unionByName(deduplicated)


def _build_index(
    docs: DataFrame, shingle_words: int, percent: int, class_limits: tuple[int, ...]
) -> _SignatureIndex:
    """Run steps 1 to 3, returning per-row set sizes, the leader mapping, the candidate sets and their postings."""
    validate_range("percent", percent, 1, 100)
    validate_range("shingle_words", shingle_words, 1, 1000)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    fingerprinted = annotate(
        texts,
        lambda chunk: _fingerprint_sets(chunk["text"], shingle_words),
        "n_shingles long, digest binary",
    )
    rows = checkpoint_and_cleanup(fingerprinted.drop("text"))

    valid_rows = rows.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    leaders = valid_rows.groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.min("n_shingles").alias("size")
    )
    copies = join_skewed_summary(valid_rows, leaders.drop("size"), "digest").select(
        "doc_id", "leader"
    )
    sets = _build_candidate_sets(
        texts,
        leaders,
        rows.agg(F.sum("n_shingles")).first()[0] or 0,
        shingle_words,
        percent,
    )
    postings = checkpoint_and_cleanup(
        _postings(sets, PrefixScheme(percent, tuple(sorted(class_limits))))
    )
    return _SignatureIndex(rows, copies, sets, postings)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ranges(words.bounds[:-1], counts)
    sizes = np.repeat(np.minimum(words.counts, width), counts)
    shingles = SpanHasher(words.hashes())(starts, sizes)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_offsets(shingles, segment_ids(counts))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _fingerprint_sets(texts: pa.Array, width: int) -> list:
    """Return the size and a 128-bit digest of each text's shingle set."""
    shingles, offsets = _build_shingle_sets(texts, width)
    digests = np.column_stack(
        [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
    )
    return [np.diff(offsets), [digest.tobytes() for digest in digests]]


def _find_shingle_occurrences(chunk: pa.RecordBatch, width: int) -> Occurrences:
    shingles, offsets = _build_shingle_sets(chunk["text"], width)
    return Occurrences(
        shingles, np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
    )


def _build_candidate_sets(
    texts: DataFrame, leaders: DataFrame, n_shingles: int, width: int, percent: int
) -> DataFrame:
    """Return ``set_id``, ``doc_id``, ``tokens`` and ``parity`` for leaders with enough shared shingles to match."""

    def tokenize(chunk: pa.RecordBatch) -> list:
        shingles, offsets = _build_shingle_sets(chunk["text"], width)
        return [
            to_arrow_lists(shingles.view(np.int64), offsets),
            _build_parity_bitmaps(shingles, offsets),
        ]

    shared_counts = find_duplicate_candidates(
        texts, partial(_find_shingle_occurrences, width=width), n_shingles
    )
    is_candidate = (F.col("doc_id") == F.col("leader")) & (
        100 * F.col("found") >= percent * F.col("size")
    )
    candidate_ids = checkpoint_and_cleanup(
        shared_counts.join(leaders, is_candidate, "left_semi").select("doc_id")
    )
    candidate_texts = texts.join(candidate_ids.hint("merge"), "doc_id").distinct()
    sets = annotate(candidate_texts, tokenize, "tokens array<long>, parity array<long>")
    return checkpoint_and_cleanup(
        sets.select(
            F.monotonically_increasing_id().alias("set_id"),
            "doc_id",
            "tokens",
            "parity",
        )
    )


def _build_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build one XOR bitmap per set, in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    See Sandes et al., "Bitmap Filter" (2017).
    """
    flip_counts = segment_histograms(
        (shingles % _PARITY_BITS).view(np.int64), np.diff(offsets), _PARITY_BITS
    )
    return to_arrow_lists(
        np.packbits(flip_counts & 1).view("<i8"),
        np.arange(len(offsets)) * (_PARITY_BITS // 64),
    )


def _postings(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Build the inverted index as ``signature`` and ``member`` rows. The most typical member sorts first."""

    def generate_signatures(batches: Chunks) -> Iterator[list]:
        for batch in batches:
            for start in range(0, len(batch), _SETS_AT_ONCE):
                yield _compute_signatures(batch.slice(start, _SETS_AT_ONCE), scheme)

    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    frequencies = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .where(F.col("frequency") > 1)
    )
    shared_tokens = (
        join_skewed_summary(tokens, frequencies, "token")
        .groupBy("set_id")
        .agg(F.flatten(F.collect_list(F.array("token", "frequency"))).alias("shared"))
        .join(
            sets.select(
                "set_id", "doc_id", F.size("tokens").cast("long").alias("size")
            ),
            "set_id",
        )
    )
    schema = "set_id long, doc_id long, size long, oddness float, signature array<long>, missed array<long>"
    return (
        map_batches(shared_tokens, generate_signatures, schema)
        .select(
            "set_id",
            "doc_id",
            "size",
            "oddness",
            F.inline(F.arrays_zip("signature", "missed")),
        )
        .select(
            "signature",
            F.struct("oddness", "doc_id", "set_id", "size", "missed").alias("member"),
        )
    )


def _compute_signatures(sets: pa.RecordBatch, scheme: PrefixScheme) -> list:
    """Compute each set's prefix signatures and ``oddness``, the mean inverse frequency of its tokens."""
    entries, offsets = from_arrow_lists(sets["shared"])
    tokens, frequencies, offsets = (
        entries[0::2].view(np.uint64),
        entries[1::2],
        offsets // 2,
    )
    set_signatures = [
        scheme.sign(tokens[start:end], frequencies[start:end], size)
        for size, (start, end) in zip(
            sets["size"].to_pylist(), pairwise(offsets), strict=True
        )
    ]
    mean_inverse_frequency = (
        1 - segment_sums(1 - 1 / frequencies, offsets) / sets["size"].to_numpy()
    )
    signatures, miss_counts = zip(*set_signatures, strict=True)
    offsets = sizes_to_offsets(list(map(len, signatures)))
    list_columns = (
        to_arrow_lists(np.concatenate(column).view(np.int64), offsets)
        for column in (signatures, miss_counts)
    )
    return [
        sets["set_id"],
        sets["doc_id"],
        sets["size"],
        mean_inverse_frequency.astype(np.float32),
        *list_columns,
    ]


def _find_spanning_edges(
    sets: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return id pairs that yield the same connected components as the full similarity graph.

    Postings outside their signature's largest group are compared with new representatives for as long as
    candidate pairs far outnumber postings and each iteration at least halves the pair count.
    """
    edges = _verified(_pair_with_representatives(postings, percent), sets, percent)
    previous_n_pairs = float("inf")
    while True:
        groups = connected_components(edges)
        postings = checkpoint_and_cleanup(
            _find_cross_group_postings(_with_groups(postings, groups))
        )
        n_postings, n_pairs = postings.agg(
            F.count("*"), F.sum(F.when(F.col("outside"), F.col("members")))
        ).first()
        if not n_postings:
            return groups
        if n_pairs <= 16 * n_postings or 2 * n_pairs > previous_n_pairs:
            return checkpoint_and_cleanup(
                groups.union(
                    _verified(
                        _find_cross_group_pairs(postings, sets, percent), sets, percent
                    )
                )
            )
        edges = groups.union(
            _verified(
                _pair_with_representatives(postings.where("outside"), percent),
                sets,
                percent,
            )
        )
        previous_n_pairs = n_pairs


def _pair_with_representatives(postings: DataFrame, percent: int) -> DataFrame:
    representatives = postings.groupBy("signature").agg(F.min("member").alias("other"))
    pairs = join_skewed_summary(postings, representatives, "signature")
    return pairs.where(
        (F.col("member.doc_id") != F.col("other.doc_id"))
        & _passes_positional_filter(percent)
    )


def _with_groups(postings: DataFrame, groups: DataFrame) -> DataFrame:
    return postings.join(
        groups, F.col("member.doc_id") == F.col("node"), "left"
    ).select(
        "signature", "member", F.coalesce("component", "member.doc_id").alias("group")
    )


def _find_cross_group_postings(postings: DataFrame) -> DataFrame:
    """Return postings whose signature spans multiple groups; ``outside`` flags those not in the largest group.

    Each row also has its signature's total posting count (``members``) and flagged count (``outsiders``).
    """
    group_sizes = postings.groupBy("signature", "group").count()
    cross_group_signatures = (
        group_sizes.groupBy("signature")
        .agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.sum("count").alias("members"),
        )
        .withColumn("outsiders", F.col("members") - F.col("largest.count"))
        .where(F.col("outsiders") > 0)
    )
    cross_group_postings = join_skewed_summary(
        postings, cross_group_signatures, "signature"
    )
    return cross_group_postings.withColumn(
        "outside", F.col("group") != F.col("largest.group")
    ).drop("largest")


def _find_cross_group_pairs(
    postings: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Generate candidate pairs that share a signature but belong to different groups.

    The smaller set of each pair is the probe, since it needs a shorter prefix. The largest group is never
    joined with itself. To limit skew, the indexed side is salted into blocks of bounded size, and each
    probe is replicated to every block.
    """

    def count_blocks(probes_all_col: str) -> Column:
        return F.ceil(
            F.when(F.col(probes_all_col), F.col("members")).otherwise(
                F.col("outsiders")
            )
            / _MEMBERS_PER_BLOCK
        )

    size = F.col("member.size")
    miss_count = F.col("member.missed")
    with_parity = postings.join(
        sets.select("set_id", "parity"), F.col("member.set_id") == F.col("set_id")
    )
    probe_side = with_parity.where(
        (100 + percent) * miss_count <= (100 - percent) * size
    ).select(
        "signature",
        F.col("outside").alias("meets"),
        F.explode(F.sequence(F.lit(0), count_blocks("outside") - 1)).alias("block"),
        F.col("member").alias("other"),
        F.col("group").alias("its_group"),
        F.col("parity").alias("its_parity"),
    )
    indexed_side = (
        with_parity.withColumn(
            "meets",
            F.explode(
                F.when(F.col("outside"), F.lit([True, False])).otherwise(F.lit([True]))
            ),
        )
        .withColumn("block", F.pmod(F.xxhash64("set_id"), count_blocks("meets")))
        .select("signature", "meets", "block", "member", "group", "parity")
    )
    bitmap_indices = range(_PARITY_BITS // 64)
    hamming_distance = sum(
        F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("its_parity")[i]))
        for i in bitmap_indices
    )
    passes_bitmap_filter = (100 + percent) * hamming_distance <= (100 - percent) * (
        size + F.col("other.size")
    )
    return indexed_side.join(probe_side, ["signature", "meets", "block"]).where(
        (F.col("group") != F.col("its_group"))
        & (F.col("other.size") <= size)
        & _passes_positional_filter(percent)
        & passes_bitmap_filter
    )


def _passes_positional_filter(percent: int) -> Column:
    """Check whether ``member`` and ``other`` can reach the threshold if this is their first shared signature."""
    max_overlap = F.least(
        *(
            F.col(f"{side}.size") - F.col(f"{side}.missed")
            for side in ("member", "other")
        )
    )
    return _is_similar(max_overlap, F.col("member.size") + F.col("other.size"), percent)


def _is_similar(shared: Column, both_sizes: Column, percent: int) -> Column:
    return (100 + percent) * shared.cast("long") >= percent * both_sizes.cast("long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return checkpoint_and_cleanup(
        _verify_candidate_pairs(pairs, sets, percent).drop("similarity")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for the candidate pairs that meet the threshold."""
    candidates = (
        pairs.select("member.set_id", "other.set_id")
        .toDF("set_id", "other_set")
        .distinct()
    )
    sets = sets.drop("parity")
    with_tokens = candidates.join(sets, "set_id").join(
        sets.toDF("other_set", "other_id", "other_tokens"), "other_set"
    )
    with_overlap = with_columns_evaluated_once(
        with_tokens,
        shared=F.size(F.array_intersect("tokens", "other_tokens")),
        both_sizes=F.size("tokens") + F.size("other_tokens"),
    )
    overlap = F.col("shared")
    total_size = F.col("both_sizes")
    return with_overlap.where(_is_similar(overlap, total_size, percent)).select(
        "doc_id", "other_id", (overlap / (total_size - overlap)).alias("similarity")
    )
