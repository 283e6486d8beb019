import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlake.llm.bpe import BytePairCodec
from stationlake.llm.encoding import decode_documents, encode_documents
from stationlake.llm.token_counts import (
    apply_edit_log,
    apply_edits,
    attach_edits,
    count_tokens,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_random_words, table
from tests.support.compare import collect_rows, collect_sorted_values

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t'sta1.é́ 　Σ漢<|",
    "'ll",
    "<|endoftext|>",
    "aaaa",
    "the",
    "</w>",
]
EDIT_SCHEMA = "doc_id long, edit_no int, start long, length long, replacement string"


def assert_matches_reference_tokenizer(codecs, texts: list) -> None:
    codec, reference = codecs
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=8,
    )
)
def test_codec_matches_reference_on_arbitrary_text(codecs, texts):
    assert_matches_reference_tokenizer(codecs, texts)


def test_codec_matches_reference_on_low_code_points(codecs):
    assert_matches_reference_tokenizer(
        codecs,
        [
            f"A{chr(code_point)}b  {chr(code_point)} 1{chr(code_point) * 2}'S"
            for code_point in range(0x3100)
        ],
    )


def test_rejects_unsupported_normalizer(codecs):
    config = json.loads(codecs[1].to_str()) | {"normalizer": {"type": "NFKC"}}
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(json.dumps(config))


@pytest.mark.parametrize("packed", [False, True])
def test_document_encode_decode_round_trip(spark, codecs, packed):
    codec, reference = codecs
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"token_ids": F.lit("x"), "decoded": F.lit(1)}
    )
    result = collect_rows(
        decode_documents(encode_documents(docs, codec, packed=packed), codec), "doc_id"
    )
    for row, text in zip(result, EDGE_CASE_TEXTS, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == (
            b"".join(token_id.to_bytes(4, "little") for token_id in ids)
            if packed
            else ids
        )
        assert (row["n_tokens"], row["decoded"]) == (
            len(ids),
            reference.decode(ids, skip_special_tokens=False),
        )
        assert reference.decoder is None or row["decoded"] == (text or "")


def test_null_and_unknown_ids_are_skipped(codecs):
    codec, reference = codecs
    ids = pa.array([None, [], [65, None, -1, 10**6, 66]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == ["", "", reference.decode([65, 66])]


def test_token_counts_are_exact_across_two_edit_batches(spark, codecs):
    codec, reference = codecs
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 600)))
            for _ in range(150)
        ),
    ]
    docs = count_tokens(documents(spark, texts), codec)
    for _ in range(2):
        edits, texts_before = [], list(texts)
        for doc_id in range(len(texts)):
            for edit_no in range(rng.randint(0, 8)):
                text = texts[doc_id] or ""
                start = rng.randint(0, len(text))
                length = rng.choice([0, 0, 1, 2, 30, 500])
                replacement = "".join(
                    rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 900]))
                )
                texts[doc_id] = text[:start] + replacement + text[start + length :]
                edits.append((doc_id, edit_no, start, length, replacement))
        docs = apply_edits(
            attach_edits(docs, table(spark, edits[::-1], EDIT_SCHEMA)), codec
        )
    counts = (
        [
            len(reference.encode(text or "", add_special_tokens=False))
            for text in snapshot
        ]
        for snapshot in (texts_before, texts)
    )
    expected = list(zip(range(len(texts)), texts, *counts, strict=True))
    assert (
        collect_sorted_values(docs, "doc_id", "text", "n_tokens_before", "n_tokens")
        == expected
    )


def test_apply_edits_reencodes_locally_and_tolerates_malformed_edits(spark):
    long_text = " ".join(generate_random_words(random.Random(1), 20_000))
    edits = [
        (0, 0, 70_000, 3, "new"),
        (1, 0, None, 1, "x"),
        (1, 1, 99, None, "!"),
        (1, 2, -1, 2, None),
    ]
    docs = documents(spark, [long_text, "short", None]).withColumn(
        "token_tree", F.lit("not a tree")
    )
    long_row, short_row, null_row = collect_rows(
        apply_edits(
            attach_edits(docs, table(spark, edits, EDIT_SCHEMA)), BytePairCodec.load()
        ),
        "doc_id",
    )
    assert 0 < long_row["reencoded_chars"] < 250
    assert (short_row["text"], null_row["text"], null_row["n_tokens"]) == (
        "hort!",
        None,
        0,
    )


def test_skewed_edit_log_is_applied_in_bounded_passes(harsh_session, codecs):
    codec, reference = codecs
    rng = random.Random(1)
    texts = ["much edited text", "edited once", None]
    edits = []
    docs = documents(harsh_session, texts).withColumn("pass_no", F.lit("mine"))
    for edit_no, doc_id in enumerate([0] * 50 + [1]):
        start = rng.randint(0, len(texts[doc_id]))
        length = rng.randint(0, 1)
        replacement = rng.choice(EDGE_CASE_FRAGMENTS)
        texts[doc_id] = (
            texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
        )
        edits.append((doc_id, edit_no, start, length, replacement))
    edit_log = table(
        harsh_session,
        [*edits[::-1], (9, 0, 0, 0, "x"), (None, 0, 0, 0, "x")],
        EDIT_SCHEMA,
    )

    counts = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    expected = [(doc_id, texts[doc_id], counts[doc_id], "mine") for doc_id in range(3)]
    edited = apply_edit_log(docs, edit_log, codec, edits_per_pass=20)
    assert (
        collect_sorted_values(edited, "doc_id", "text", "n_tokens", "pass_no")
        == expected
    )
    assert (
        collect_sorted_values(
            apply_edit_log(edited, edit_log.limit(0), codec),
            "doc_id",
            "text",
            "n_tokens",
            "pass_no",
        )
        == expected
    )
