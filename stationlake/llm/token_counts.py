"""Incremental token counting for edited documents, without re-encoding the full text.

Each document has a segment tree over its pre-tokens, where every node stores the character and token
counts of its subtree. An edit locates the affected leaves by character offset, re-encodes only those, and
updates their ancestors. Trees are plain columns, so they can be persisted with the corpus between runs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.errors import validate_range
from stationlake.llm.arrays import sizes_to_offsets, ranges, segment_sums
from stationlake.llm.bpe import BytePairCodec
from stationlake.llm.encoding import ENCODING_CHUNK_BYTES
from stationlake.llm.tasks import annotate, broadcast_model, checkpoint_and_cleanup
from stationlake.operators.timeline import Timeline, row_number
from stationlake.sources.scratch import materialize

_PIECES_PER_LEAF = 8
# Maximum factor by which an edit may grow leaves beyond their initial size before the tree is rebuilt.
_LEAF_GROWTH = 4
# A leaf's first two characters determine whether its start is a valid pre-token boundary.
_CONTEXT_CHARS = 2

_EDIT_COLUMNS = ["edit_no", "start", "length", "replacement"]
_COUNTS_SCHEMA = (
    "n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"
)


def count_tokens(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` used for incremental updates. Null or empty text has zero tokens."""
    broadcast_codec = broadcast_model(docs.sparkSession, codec)
    return annotate(
        docs,
        lambda batch: _trees_to_columns(
            _build_token_trees(batch["text"], broadcast_codec.value)
        ),
        _COUNTS_SCHEMA,
        ENCODING_CHUNK_BYTES,
    )


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array from rows of ``doc_id``, ``edit_no`` (sort key), ``start``, ``length`` and ``replacement``.

    All edits for a document are collected into one array. If their number is unbounded, use :func:`apply_edit_log`.
    """
    sorted_edits = F.sort_array(F.collect_list(F.struct(*_EDIT_COLUMNS)))
    return docs.drop("edits").join(
        edits.groupBy("doc_id").agg(sorted_edits.alias("edits")), "doc_id", "left"
    )


def apply_edit_log(
    docs: DataFrame,
    edit_log: DataFrame,
    codec: BytePairCodec,
    edits_per_pass: int = 100_000,
) -> DataFrame:
    """Update ``text``, ``n_tokens`` and ``token_tree`` from a table of edits; see :func:`apply_edits`.

    ``edit_log`` has ``doc_id``, ``edit_no``, ``start``, ``length`` and ``replacement``, and is applied sorted by
    those columns, nulls first. Rows are not deduplicated, and edits with no matching document are ignored.
    A task receives at most ``edits_per_pass`` edits per document; only documents with more need additional passes.
    """
    validate_range("edits_per_pass", edits_per_pass, 1, 2**31 - 1)
    edit_log = edit_log.select("doc_id", *_EDIT_COLUMNS).dropna(subset="doc_id")
    numbered_edits = (
        Timeline.of(edit_log, ["doc_id"], _EDIT_COLUMNS).scan(number=row_number()).rows
    )
    edit_log = materialize(
        numbered_edits.withColumn(
            "pass_no", F.floor((F.col("number") - 1) / edits_per_pass)
        ),
        ["pass_no"],
    )

    def apply_pass(df: DataFrame, pass_no: int) -> DataFrame:
        edited_docs = apply_edits(
            attach_edits(df, edit_log.where(F.col("pass_no") == pass_no)), codec
        )
        return checkpoint_and_cleanup(
            edited_docs.drop("n_tokens_before", "reencoded_chars")
        )

    docs = apply_pass(docs, 0)
    last_pass = edit_log.agg(F.max("pass_no")).first()[0]
    if not last_pass:
        return docs
    pending_doc_ids = edit_log.where(F.col("pass_no") == 1).select("doc_id").distinct()
    pending_docs = docs.join(pending_doc_ids, "doc_id", "left_semi")
    for pass_no in range(1, last_pass + 1):
        pending_docs = apply_pass(pending_docs, pass_no)
    return docs.join(pending_doc_ids, "doc_id", "left_anti").unionByName(pending_docs)


def apply_edits(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and update ``n_tokens`` and ``token_tree``.

    Each edit replaces ``length`` characters at the zero-based offset ``start`` with ``replacement``. Offsets refer
    to the result of the preceding edits and are clamped to the text. A null length, replacement or text is treated
    as empty, and edits with a null start are skipped. Text without edits is unchanged, even if null.

    Also adds ``n_tokens_before`` and ``reencoded_chars``, and drops ``edits``. A tree that is missing or does
    not match the text length is rebuilt first; all other trees must have been built with the same tokenizer.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)
    has_trees = (
        dict(docs.dtypes).get("token_tree")
        == "struct<chars:array<int>,tokens:array<int>>"
    )

    def edit_batch(batch: pa.RecordBatch) -> list:
        stored_trees = (
            batch["token_tree"].to_pylist() if has_trees else [None] * len(batch)
        )
        buffers = _create_edit_buffers(
            batch["text"], stored_trees, broadcast_codec.value
        )
        n_tokens_before = [buffer.tree.n_tokens for buffer in buffers]
        _apply_batched_edits(buffers, batch["edits"].to_pylist(), broadcast_codec.value)
        texts = [buffer.text for buffer in buffers]
        reencoded_chars = [buffer.reencoded_chars for buffer in buffers]
        return [
            texts,
            n_tokens_before,
            reencoded_chars,
            *_trees_to_columns([buffer.tree for buffer in buffers]),
        ]

    output_schema = (
        f"text string, n_tokens_before long, reencoded_chars long, {_COUNTS_SCHEMA}"
    )
    return annotate(docs, edit_batch, output_schema, ENCODING_CHUNK_BYTES).drop("edits")


@dataclass
class TokenTree:
    """A segment tree stored in two lists. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "TokenTree":
        """Build a tree from leaf counts, padding with empty leaves to a power of two."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return self.tokens[1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, which is clamped to the text."""
        chars, node, start = self.chars, 1, 0
        position = max(0, min(position, chars[1] - 1))
        first_leaf = len(chars) // 2
        while node < first_leaf:
            node *= 2
            if position >= start + chars[node]:
                start += chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace the leaves from ``first`` to ``last``, inclusive, and update their ancestors."""
        num_slots = last - first + 1
        if len(chars) > _LEAF_GROWTH * num_slots:
            self._rebuild(first, last, chars, tokens)
            return
        for nodes, leaves in ((self.chars, chars), (self.tokens, tokens)):
            slot_ranges = pairwise(
                len(leaves) * slot // num_slots for slot in range(num_slots + 1)
            )
            nodes[first : last + 1] = [
                sum(leaves[start:end]) for start, end in slot_ranges
            ]
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
                low, high = low // 2, high // 2

    def _rebuild(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        left_leaves = [
            leaf for leaf in range(len(self.chars) // 2, first) if self.chars[leaf]
        ]
        right_leaves = [
            leaf for leaf in range(last + 1, len(self.chars)) if self.chars[leaf]
        ]
        for nodes, leaves in ((self.chars, chars), (self.tokens, tokens)):
            nodes[:] = _build_sum_tree(
                [nodes[leaf] for leaf in left_leaves]
                + leaves
                + [nodes[leaf] for leaf in right_leaves]
            )


@dataclass
class _EditBuffer:
    text: str | None
    tree: TokenTree
    reencoded_chars: int = 0

    def splice(self, edit: dict) -> tuple[int, int, str]:
        """Apply an edit to the text. Return the first and last invalidated leaf and the region to re-encode."""
        text = self.text or ""
        replacement = edit["replacement"] or ""
        start = max(0, min(edit["start"], len(text)))
        end = max(start, min(edit["start"] + (edit["length"] or 0), len(text)))
        first, region_start = self.tree.leaf_at(start - _CONTEXT_CHARS)
        last, last_start = self.tree.leaf_at(end)
        region = (
            text[region_start:start]
            + replacement
            + text[end : last_start + self.tree.chars[last]]
        )
        self.text = text[:start] + replacement + text[end:]
        self.reencoded_chars += len(region)
        return first, last, region


def _create_edit_buffers(
    texts: pa.Array, stored_trees: list[dict | None], codec: BytePairCodec
) -> list[_EditBuffer]:
    strings = texts.to_pylist()
    trees = [
        (
            TokenTree(**tree)
            if tree and (tree["chars"] or [])[1:2] == [len(text or "")]
            else None
        )
        for text, tree in zip(strings, stored_trees, strict=True)
    ]
    new_trees = iter(
        _build_token_trees(
            texts.filter(pa.array([tree is None for tree in trees], pa.bool_())), codec
        )
    )
    return [
        _EditBuffer(text, tree or next(new_trees))
        for text, tree in zip(strings, trees, strict=True)
    ]


def _apply_batched_edits(
    buffers: list[_EditBuffer], edits: list[list[dict] | None], codec: BytePairCodec
) -> None:
    """Apply one edit per buffer at each step, so that the affected regions can be encoded in one batch."""
    valid_edits = (
        [edit for edit in doc_edits or () if edit and edit["start"] is not None]
        for doc_edits in edits
    )
    pending = list(zip(buffers, valid_edits, strict=True))
    for step in count():
        pending = [
            (buffer, doc_edits)
            for buffer, doc_edits in pending
            if step < len(doc_edits)
        ]
        if not pending:
            return
        first_leaves, last_leaves, regions = zip(
            *(buffer.splice(doc_edits[step]) for buffer, doc_edits in pending),
            strict=True,
        )
        region_counts = _compute_leaf_counts(pa.array(regions, pa.string()), codec)
        for (buffer, _), first, last, leaf_counts in zip(
            pending, first_leaves, last_leaves, region_counts, strict=True
        ):
            buffer.tree.replace(first, last, *leaf_counts)


def _build_token_trees(texts: pa.Array, codec: BytePairCodec) -> list[TokenTree]:
    return [
        TokenTree.over(*leaf_counts)
        for leaf_counts in _compute_leaf_counts(texts, codec)
    ]


def _compute_leaf_counts(
    texts: pa.Array, codec: BytePairCodec
) -> Iterator[tuple[list[int], list[int]]]:
    """Return the per-leaf character and token counts for each text."""
    pieces, text_offsets = codec.pieces(texts)
    leaves_per_text = -(-np.diff(text_offsets) // _PIECES_PER_LEAF)
    leaf_offsets = np.append(
        np.repeat(text_offsets[:-1], leaves_per_text)
        + _PIECES_PER_LEAF * ranges(0, leaves_per_text),
        len(pieces),
    )
    chars = segment_sums(pc.utf8_length(pieces).to_numpy(), leaf_offsets).tolist()
    tokens = segment_sums(codec.count(pieces), leaf_offsets).tolist()
    return (
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(sizes_to_offsets(leaves_per_text).tolist())
    )


def _build_sum_tree(leaves: list[int]) -> list[int]:
    nodes = level = leaves + [0] * (
        (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
    )
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def _trees_to_columns(trees: list[TokenTree]) -> list:
    return [
        [tree.n_tokens for tree in trees],
        [(tree.chars, tree.tokens) for tree in trees],
    ]
