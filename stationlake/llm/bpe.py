"""Vectorized byte-pair encoding (BPE) that produces the same ids as the ``tokenizers`` library.

Texts are split at boundaries that no token can span, and the parts are encoded independently:

1. Texts are split into *pieces*, at whitespace that ends a pre-token in any context.
2. Each distinct piece is split into pre-tokens, using the tokenizer's own pattern.
3. Each distinct pre-token is split into *fragments*, between two bytes that are never adjacent in a
   vocabulary token. No merge can cross such a boundary, so the fragments' tokens are simply concatenated.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from stationlake.llm.arrays import (
    to_arrow_lists,
    to_arrow_strings,
    sizes_to_offsets,
    from_arrow_lists,
    from_arrow_strings,
    ranges,
    find_run_offsets,
)

# The two supported patterns. Neither produces a pre-token with interior whitespace followed by a word.
# The byte-level pattern keeps spaces; the pattern for tokenizers with an end-of-word suffix drops them.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# This byte never occurs in valid UTF-8, so it distinguishes special tokens from pre-tokens.
_SPECIAL_TOKEN_MARKER = b"\xff"


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. Truncation and padding are not applied."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._splitter = _PreTokenizer(spec, Tokenizer.from_str(tokenizer_json))
        self._merges = _MergeRules(spec["model"])
        self._specials = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.binary(),
        )
        self._special_ids = np.array(list(special_tokens.values()), np.int32)

        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in special_tokens),
            ]
        ] = False

        decoder = (spec["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        self._decodes_bytes = decoder == "ByteLevel"
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    @classmethod
    def load(
        cls, name: str = "word_bpe_49k.json", folder: str | None = None
    ) -> "BytePairCodec":
        """Load a tokenizer by absolute path, or by file name in ``folder``, which defaults to ``TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ.get("TOKENIZER_DIR", "."), name).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids (empty for null). Special tokens are recognized but never added."""
        pieces, offsets = self.pieces(texts)
        dict_array = pieces.dictionary_encode()
        return _concat_lists(
            self._encode_pieces(dict_array.dictionary), dict_array.indices, offsets
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Null and unknown ids are skipped."""
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        tokens = self._spellings.take(pc.if_else(in_range, ids, None))
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        if not self._decodes_bytes:
            return pc.binary_join(to_arrow_lists(tokens, offsets), b" ").cast(
                pa.string()
            )
        joined = pc.binary_join(to_arrow_lists(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable pieces, returning the pieces and per-text offsets.

        Each split falls before a space or newline followed by a word, so it depends only on those two characters.
        """
        data, offsets = from_arrow_strings(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        boundaries[space_indices] = self._starts_word[data[space_indices + 1]]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return to_arrow_strings(data, boundaries), np.searchsorted(boundaries, offsets)

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece."""
        dict_array = pieces.dictionary_encode()
        return (
            self._encode_pieces(dict_array.dictionary)
            .value_lengths()
            .take(dict_array.indices)
            .to_numpy()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        pre_tokens, offsets = self._splitter.split(pieces)
        dict_array = pre_tokens.dictionary_encode()
        special_indices = pc.index_in(dict_array.dictionary, self._specials)
        ids, id_offsets = self._merges.apply(
            pc.if_else(
                special_indices.is_valid(), _SPECIAL_TOKEN_MARKER, dict_array.dictionary
            )
        )
        marker_positions = id_offsets[:-1][
            special_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        ids[marker_positions] = self._special_ids[
            special_indices.drop_null().to_numpy()
        ]
        return _concat_lists(
            to_arrow_lists(ids, id_offsets), dict_array.indices, offsets
        )


class _PreTokenizer:
    """Normalizes pieces and splits them into pre-tokens.

    Falls back to ``tokenizers`` for characters above U+012F, where the result can depend on the Unicode version.
    """

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        *splits, byte_level = _get_component_steps(
            spec["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        normalizers = _get_component_steps(spec["normalizer"], "normalizers")
        supported_normalizers = [
            {"type": "NFC"},
            {"type": "Lowercase"},
            *([_WHITESPACE_NORMALIZER] if splits else []),
        ]
        _require_supported(
            byte_level.get("type") == "ByteLevel"
            and not byte_level["add_prefix_space"],
            "this pre-tokenizer",
        )
        _require_supported(
            splits == ([] if byte_level.get("use_regex", True) else [_WORD_SPLIT]),
            "this split pattern",
        )
        _require_supported(
            all(step in supported_normalizers for step in normalizers),
            "this normalizer",
        )
        for token in spec["added_tokens"]:
            options = (
                token["lstrip"],
                token["rstrip"],
                token["single_word"],
                token["normalized"] and normalizers,
            )
            _require_supported(
                not any(options) and not regex.search(r"\s", token["content"]),
                f"the token {token['content']}",
            )

        self._pattern = regex.compile(_WORD_PATTERN if splits else _BYTE_LEVEL_PATTERN)
        self._lowers = {"type": "Lowercase"} in normalizers
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        longest_first = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        special_patterns = [regex.escape(token) for token in longest_first]
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._unusual = "|".join([r"[^\x00-\x{012F}]", *special_patterns])

    def split(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens as bytes, along with per-piece offsets."""
        texts = pieces.to_pylist()
        pre_tokens = list(
            map(self._pattern.findall, map(str.lower, texts) if self._lowers else texts)
        )
        for index in pc.indices_nonzero(
            pc.match_substring_regex(pieces, self._unusual)
        ).to_pylist():
            pre_tokens[index] = self._split_unusual(texts[index])
        return pa.array(
            list(chain.from_iterable(pre_tokens)), pa.binary()
        ), sizes_to_offsets(list(map(len, pre_tokens)))

    def _split_unusual(self, piece: str) -> list[bytes]:
        pre_tokens = []
        for index, part in enumerate(self._special.split(piece)):
            if index % 2:
                pre_tokens.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    _token_to_bytes(token)
                    for token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pre_tokens


class _MergeRules:
    """BPE merge rules, vectorized across all fragments."""

    def __init__(self, model: dict):
        options = (
            model.get("dropout"),
            model.get("continuing_subword_prefix"),
            model.get("ignore_merges"),
        )
        _require_supported(
            model["type"] == "BPE" and not any(options), "this kind of model"
        )
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocabulary[char] for char in _BYTE_ALPHABET])
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in _BYTE_ALPHABET]
        )

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        merge_table = np.array(
            [[vocabulary[token] for token in (*rule, "".join(rule))] for rule in rules],
            np.int64,
        )
        left, right, self._results = merge_table.reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        rank_by_id = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_id[self._results] = np.arange(len(rules))
        is_ordered = (
            np.maximum(rank_by_id[left], rank_by_id[right]) < np.arange(len(rules))
        ).all()
        _require_supported(
            is_ordered and self._pairs.is_unique,
            "a merge that is listed twice or before those of its parts",
        )

        self._joinable = np.zeros((256, 256), bool)
        for token in vocabulary:
            token_bytes = np.frombuffer(
                _token_to_bytes(token.removesuffix(word_suffix)), np.uint8
            )
            self._joinable[token_bytes[:-1], token_bytes[1:]] = True

    def apply(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, returning the flat token ids and per-pre-token offsets."""
        data, offsets = from_arrow_strings(pre_tokens)
        ids = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        ids[last_indices] = self._final_ids[data[last_indices]]
        ends_fragment = np.ones(len(data), bool)
        ends_fragment[:-1] = ~self._joinable[data[:-1], data[1:]]
        ends_fragment[last_indices] = True
        ids_by_position = self._merge(ids, ends_fragment)
        return (
            ids_by_position[ids_by_position >= 0],
            sizes_to_offsets(ids_by_position >= 0)[offsets],
        )

    def _merge(self, ids: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Repeatedly apply each fragment's lowest-rank merge until none applies.

        The result holds each token's id at the position of its first byte, and -1 elsewhere.
        """
        tokens = np.full(len(ids), -1, np.int32)
        positions = np.arange(len(ids))
        no_merge_rank = len(self._pairs)
        ranks = self._ranks(ids, is_last, positions)
        while len(ids):
            offsets = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < no_merge_rank
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = ids[finished]

            indices = np.flatnonzero((ranks == min_ranks) & is_active)
            run_lengths = np.diff(find_run_offsets(indices - np.arange(len(indices))))
            indices = indices[ranges(0, run_lengths) & 1 == 0]
            ids[indices], is_last[indices], is_active[indices + 1] = (
                self._results[ranks[indices]],
                is_last[indices + 1],
                False,
            )
            ranks[indices] = ranks[indices - 1] = -1

            remaining = np.flatnonzero(is_active)
            ids = ids[remaining]
            is_last = is_last[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks(ids, is_last, stale_indices)
        return tokens

    def _ranks(
        self, ids: np.ndarray, is_last: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            ids[indices] << 32 | ids.take(indices + 1, mode="clip")
        )
        return np.where((ranks < 0) | is_last[indices], len(self._pairs), ranks)


def _build_byte_alphabet() -> str:
    """Map bytes 0-255 to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onward."""
    extra_codepoints = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_codepoints)
        )
        for byte in range(256)
    )


_BYTE_ALPHABET = _build_byte_alphabet()
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group defined by ``offsets``."""
    values, list_offsets = from_arrow_lists(lists)
    indices = indices.to_numpy()
    sizes = np.diff(list_offsets)[indices]
    return to_arrow_lists(
        values[ranges(list_offsets[indices], sizes)], sizes_to_offsets(sizes)[offsets]
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"tokenizers with {feature} are not supported")
