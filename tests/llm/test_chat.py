"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from stationlake.llm import chat
from stationlake.llm.jobs import conversation_digests
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support.compare import collect_rows, collect_sorted_values

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_top_branches_match_reference_tree_traversal(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(12):
        size = rng.choice([1, 5, 60])
        parents = [
            None,
            *(rng.randint(max(0, node - 3), node - 1) for node in range(1, size)),
        ]
        scores, paths = [float(rng.randint(0, 3)) for _ in parents], []
        for node, parent in enumerate(parents):
            rows.append((conv_id, node, parent, "user", f"m{node}", scores[node]))
            paths.append([node] if parent is None else [*paths[parent], node])
        ranked = sorted(
            (path for path in paths if path[-1] not in parents),
            key=lambda path, scores=scores: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            ),
        )
        expected += [
            (conv_id, rank + 1, [f"m{node}" for node in path])
            for rank, path in enumerate(ranked[:3])
        ]
    branches = chat.format_branches(table(spark, rows, MESSAGE_SCHEMA), branches=3)
    texts = branches.withColumn("texts", chat.parse_turns(F.col("formatted"))["text"])
    assert collect_sorted_values(texts, "conv_id", "branch", "texts") == expected


def test_recovers_valid_branches_from_malformed_trees(spark):
    rows = [
        (1, 1, 99, "user", "é<|x|>", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (1, None, 2, "user", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below the cycle", 0.0),
        (3, 1, None, None, None, float("nan")),
        (None, 1, None, "user", "no conversation", 0.0),
    ]
    messages = table(spark, rows, MESSAGE_SCHEMA).withColumns(
        {"depth": F.lit("x"), "formatted": F.lit(1)}
    )
    first, second = collect_rows(chat.format_branches(messages), "conv_id")
    assert (
        first["formatted"]
        == "<|im_start|>user\né<\\|x|><|im_end|>\n<|im_start|>assistant\nbetter<|im_end|>\n"
    )
    assert (first["score"], first["loss_spans"]) == (
        1,
        [{"start": first["formatted"].index("better"), "length": 6}],
    )
    assert (second["conv_id"], second["formatted"], second["loss_spans"]) == (
        3,
        "<|im_start|>\n<|im_end|>\n",
        [],
    )


def test_splits_skewed_conversation_into_bounded_parts(harsh_session):
    messages = [
        (("user", "assistant")[turn % 2], f"é<|{turn:03}") for turn in range(200)
    ]
    rows = [(7, turn, *message) for turn, message in enumerate(messages)]
    messages += [
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", "b"),
        ("user", "a"),
    ]
    rows += [
        *((7, None, *message) for message in messages[200:]),
        (8, 0, "assistant", "short"),
    ]
    random.Random(1).shuffle(rows)
    turns = table(
        harsh_session, rows, "conv_id long, turn long, role string, text string"
    )

    parts = collect_rows(
        chat.format_branches(chat.to_reply_chains(turns), turns_per_part=50),
        "conv_id",
        "part",
    )[:-1]
    expected_text = "".join(
        f"<|im_start|>{role}\n{text.replace('<|', '<\\|')}<|im_end|>\n"
        for role, text in messages
    )
    assert [part["formatted"].count(chat.TURN_START) for part in parts] == [
        50,
        50,
        50,
        50,
        4,
    ]
    assert "".join(part["formatted"] for part in parts) == expected_text

    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    digests = conversation_digests(turns, turns_per_part=50)
    assert collect_sorted_values(digests, *digests.columns) == [
        (
            7,
            204,
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(expected_text),
        ),
        (8, 1, sha256("assistant\nshort\n"), 5, sha256("short"), 38),
    ]


def test_turns_round_trip_without_python_udfs(spark, capsys):
    rng, rows, expected = random.Random(1), [], []
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|break|>",
        "assistant",
        "😀",
    ]
    for conv_id in range(40):
        texts = [
            rng.choice(EDGE_CASE_TEXTS),
            *("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(3)),
        ]
        turns = [
            (rng.choice(["user", "assistant", "assistant", None, texts[-1]]), text)
            for text in texts
        ]
        turns.insert(1, turns[0])
        rows += [
            (conv_id, turn, *message)
            for turn, message in zip([-1, -1, 3, 10, None], turns, strict=True)
        ]
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        expected.append(
            (conv_id, 5, sha256(transcript), len(loss_text), sha256(loss_text))
        )
    rng.shuffle(rows)
    digests = conversation_digests(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )
    assert collect_sorted_values(digests, *digests.columns[:5]) == expected
    digests.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
