"""Convert reply trees into training conversations.

Uses pointer jumping: each message is joined to its ancestors at distance 1, 2, 4 and so on, so a tree
of depth ``d`` takes ``log d`` self-joins. This gives each leaf the total score of its branch.
Only the top-ranked branches are then expanded, using the same ancestor tables, and joined to their texts.
Very long branches are formatted in consecutive parts, so no task has to hold one in full.
"""

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.errors import validate_range
from stationlake.functions.columns import (
    with_columns_evaluated_once,
    named_struct,
    union_all,
)
from stationlake.llm.tasks import checkpoint_and_cleanup
from stationlake.operators.timeline import Timeline, row_number

# The ChatML template: TURN_START, the role, a newline, the text, TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_ROLE_SEPARATOR = "<|break|>"
_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_KEY = ["conv_id", "branch"]
_BRANCH_METADATA_COLUMNS = ["leaf_id", "score", "n_turns"]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role``, ``text`` rows into messages whose parent is the previous turn.

    Null turns sort last. Rows with the same turn are all kept, with ties broken by role and text.
    Row numbering for a very long conversation is distributed across tasks.
    """
    order_columns = ["has_no_turn", "turn"]
    row_numbering = replace(
        row_number(),
        within_slice=lambda window: F.row_number().over(
            window.orderBy(*order_columns, "role", "text")
        ),
    )
    turns = turns.select(
        "conv_id", F.col("turn").isNull().alias("has_no_turn"), "turn", "role", "text"
    )
    numbered = (
        Timeline.of(turns, ["conv_id"], order_columns)
        .scan(message_id=row_numbering)
        .rows
    )
    numbered = numbered.select(
        "conv_id", F.col("message_id").cast("long"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def format_branches(
    messages: DataFrame,
    *,
    branches: int = 1,
    learned_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation as ChatML.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Branches are
    ranked by mean score descending, length descending, then leaf id ascending. Returns ``conv_id``, ``branch``
    (1-based rank), ``leaf_id``, ``score``, ``n_turns``, ``formatted`` and ``loss_spans``: the 0-based ``start``
    and ``length``, in characters, of each ``learned_role`` text. Texts are escaped to prevent injection of
    turn delimiters; see :func:`escape`.

    A branch longer than ``turns_per_part`` turns is split into several rows, each with whole turns and its own
    spans. Concatenating their texts in ``part`` order (0-based) gives the full conversation.

    Null roles and texts become empty strings, and null or NaN scores become 0. A message with a null or unknown
    parent is a root. Messages with null ids, and those in or descended from a cycle, are dropped. Rows with the
    same ids are deduplicated, keeping the highest score.
    """
    validate_range("branches", branches, 1, 2**31 - 1)
    validate_range("turns_per_part", turns_per_part, 1, 2**31 - 1)
    nodes = checkpoint_and_cleanup(_deduplicate_messages(messages))
    levels = _build_ancestor_levels(nodes)
    best_leaves = checkpoint_and_cleanup(
        _select_best_leaves(nodes, _get_rooted_paths(levels), branches)
    )
    turns = _expand_branches(best_leaves, levels[:-1]).join(
        nodes.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY
    )
    return _render_turns(
        turns.withColumn("part", F.floor(F.col("position") / turns_per_part)),
        learned_role,
    )


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` followed by a pipe or backslash, so the result never contains ``<|``."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return _replace(text, "<\\", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substring_index(turn, TURN_END, 1), "\n", 2)
        return named_struct(
            role=unescape(_replace(parts[0], _ROLE_SEPARATOR, "\n")),
            text=unescape(parts[1]),
        )

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_START)), lambda _, index: index > 0),
        parse_turn,
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    string_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    dedup_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        F.desc("score"), "parent_id", "role", "text"
    )
    return (
        messages.select(
            *_MESSAGE_KEY, "parent_id", score.alias("score"), *string_columns
        )
        .dropna(subset=_MESSAGE_KEY)
        .withColumn("copy", F.row_number().over(dedup_window))
        .where(F.col("copy") == 1)
        .drop("copy")
    )


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build pointer-jumping tables, where level ``k`` maps each message to its ``ancestor`` at distance ``2 ** k``.

    ``depth`` and ``total`` are the length and total score of the path up to, but excluding, that ancestor.
    Once a path includes the root, its ancestor is null and the message is omitted from later levels.
    """
    parents = nodes.select(
        "conv_id",
        F.col("message_id").alias("parent_id"),
        F.col("message_id").alias("ancestor"),
    )
    level = nodes.join(parents, ["conv_id", "parent_id"], "left").select(
        *_MESSAGE_KEY,
        "ancestor",
        F.lit(1).cast("long").alias("depth"),
        F.col("score").alias("total"),
    )
    levels, previous_count = [], None
    while True:
        levels.append(level := checkpoint_and_cleanup(level))
        unresolved = level.dropna(subset="ancestor")
        if (count := unresolved.count()) in (0, previous_count):
            return levels
        ancestor_paths = unresolved.union(_get_rooted_paths(levels)).toDF(
            "conv_id", "ancestor", "next", "depth_above", "total_above"
        )
        level = unresolved.join(ancestor_paths, ["conv_id", "ancestor"]).select(
            *_MESSAGE_KEY,
            F.col("next").alias("ancestor"),
            *(
                (F.col(name) + F.col(f"{name}_above")).alias(name)
                for name in ("depth", "total")
            ),
        )
        previous_count = count


def _get_rooted_paths(levels: list[DataFrame]) -> DataFrame:
    return union_all(*levels).where(F.col("ancestor").isNull())


def _select_best_leaves(nodes: DataFrame, paths: DataFrame, branches: int) -> DataFrame:
    parents = nodes.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = paths.join(parents, _MESSAGE_KEY, "left_anti")
    scored = leaves.select(
        "conv_id", "message_id", F.col("total") / F.col("depth"), "depth"
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("n_turns"), "leaf_id"
    )
    ranked = scored.toDF("conv_id", "leaf_id", "score", "n_turns").withColumn(
        "branch", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("branch") <= branches)


def _expand_branches(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its branch, with its ``position`` from the root."""
    messages = leaves.withColumns(
        {"message_id": F.col("leaf_id"), "position": F.col("n_turns") - 1}
    )
    for level in reversed(levels):
        current = F.struct("message_id", "position")
        ancestor = named_struct(
            message_id="ancestor", position=F.col("position") - F.col("depth")
        )
        joined = messages.join(level, _MESSAGE_KEY, "left")
        messages = joined.select(
            *_BRANCH_KEY,
            *_BRANCH_METADATA_COLUMNS,
            F.inline(F.array(current, ancestor)),
        ).dropna(subset="message_id")
    return messages


def _render_turns(turns: DataFrame, learned_role: str) -> DataFrame:
    header = F.concat(
        F.lit(TURN_START),
        _replace(escape(F.col("role")), "\n", _ROLE_SEPARATOR),
        F.lit("\n"),
    )
    rendered = with_columns_evaluated_once(turns, text=escape(F.col("text"))).select(
        *_BRANCH_KEY,
        *_BRANCH_METADATA_COLUMNS,
        "part",
        "position",
        F.concat(header, "text", F.lit(TURN_END)).alias("piece"),
        F.when(F.col("role") == learned_role, F.length("text")).alias("length"),
    )
    end_offset = F.sum(F.length("piece")).over(
        Window.partitionBy(*_BRANCH_KEY, "part").orderBy("position")
    )
    with_offsets = rendered.withColumn(
        "start", (end_offset - len(TURN_END) - F.col("length")).cast("int")
    )
    span = F.when(F.col("length").isNotNull(), F.struct("start", "length"))
    return with_offsets.groupBy(*_BRANCH_KEY, "part", *_BRANCH_METADATA_COLUMNS).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "piece")))["piece"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
