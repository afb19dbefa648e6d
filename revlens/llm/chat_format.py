"""Chat training texts from trees of replies.

A tree of messages holds many conversations, one for each path from its root to
a leaf. The paths are enumerated by joining the reply links to themselves, which
doubles the distance covered each time, so a conversation of n turns takes about
log2(n) joins. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from revlens.llm.tables import Stored, stored

# The template: "<|im_start|>role\ntext<|im_end|>\n" for each turn.
START, END = "<|im_start|>", "<|im_end|>"
#: Strings that this template or common tokenizers give a meaning.
CONTROL = [START, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

# A control string is broken by a "~" after its first character. One that already
# has such marks gets one more, so taking one away restores every text.
_tails = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = rf"([<\[])(~*)(?={_tails})"
_UNESCAPE = rf"([<\[])~(~*)(?={_tails})"


def escape(text: Column) -> Column:
    """A text in which no control string is left; ``unescape`` restores it."""
    return F.regexp_replace(text, _ESCAPE, "$1~$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def _role_line(role: Column) -> Column:
    """A role on one line: "~" and line breaks are written as ~0 and ~1."""
    return escape(F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def _reply_links(messages: DataFrame) -> tuple[DataFrame, list[Stored]]:
    """Each message's ``depth`` and ``total`` score from its root, and its ancestors at distance 1, 2, 4, ..."""
    known = messages.select(F.col("node").alias("parent"), F.col("node").alias("up"))
    links = messages.join(known, "parent", "left").select("node", "up", F.lit(1).alias("depth"), F.col("score").alias("total"))
    jumps, longest = [Stored(links, "replies")], 1
    n = jumps[0].df.count()
    # A chain longer than the table is a circle of replies, which has no root.
    while longest <= n and not jumps[-1].df.where("up is not null").isEmpty():
        far = jumps[-1].df.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("extra"))
        further = jumps[-1].df.join(far, "up", "left").select(
            "node",
            F.col("next").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("extra", F.lit(0.0))).alias("total"),
        )
        jumps.append(Stored(further, "replies"))
        longest *= 2
    return jumps[-1].df.where("up is null").drop("up"), jumps


def conversation_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths.

    Returns ``tree_id, branch, leaf_id, branch_score, position, role, text``.
    Branches are ranked from 1 by the total score of their messages (null scores
    count 0; ties: the smaller leaf id), and ``branches`` of each tree are kept,
    or all of them if None.
    """
    content = F.struct(
        F.struct("tree_id", F.col("parent_id").alias("message_id")).alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    # Of rows repeated under one id the first in order counts.
    nodes = messages.where("message_id is not null").groupBy(F.struct("tree_id", "message_id").alias("node"))
    messages = stored(nodes.agg(F.min(content).alias("content")).select("node", "content.*"), "messages")
    rooted, jumps = _reply_links(messages.select("node", "parent", "score"))
    parents = jumps[0].df.where("up is not null").select(F.col("up").alias("node"))
    best = Window.partitionBy("node.tree_id").orderBy(F.desc("total"), "node.message_id")
    leaves = rooted.join(parents, "node", "left_anti").withColumn("branch", F.row_number().over(best))
    if branches is not None:
        leaves = leaves.where(F.col("branch") <= branches)
    paths = leaves.select("node", F.col("depth").alias("position"), "branch", F.col("node.message_id").alias("leaf_id"), F.col("total").alias("branch_score"))
    for n, jump in enumerate(jumps):
        # Every message found so far adds its ancestor 2^n replies before.
        up = F.struct(F.col("up").alias("node"), (F.col("position") - 2**n).alias("position"))
        steps = F.array(F.struct("node", "position"), up)
        joined = paths.join(jump.df.where("up is not null").select("node", "up"), "node", "left")
        paths = joined.select("branch", "leaf_id", "branch_score", F.inline(steps)).where("node is not null")
    return paths.join(messages, "node").select("node.tree_id", "branch", "leaf_id", "branch_score", "position", "role", "text")


def format_conversations(messages: DataFrame, branches: int | None = 1, learn_from: str = "assistant") -> DataFrame:
    """One formatted training text for each chosen path of every reply tree.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other
    columns are ignored. Returns ``tree_id, branch, leaf_id, branch_score,
    n_turns, formatted, loss_spans``. ``loss_spans`` are the code points, as
    ``start`` and ``length``, that training learns to produce: the texts of the
    role ``learn_from``. Control strings inside texts and roles are escaped.

    A message whose parent is null or absent starts a tree of its own under its
    ``tree_id``, and paths from all of them are ranked together. Null roles and
    texts count as empty, messages without an id are left out, of messages with
    the same id one is used, and replies that form a circle belong to no
    conversation. An empty table gives an empty table.
    """
    head = F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n"))
    turns = conversation_paths(messages, branches).select(
        "*", head.alias("head"), escape(F.col("text")).alias("body")
    )
    turn = F.struct(
        "position", F.concat("head", "body", F.lit(END + "\n")).alias("turn"), F.char_length("head").alias("before"), F.char_length("body").alias("length"),
        (F.col("role") == learn_from).alias("learn"),
    )
    path = ["tree_id", "branch"]
    so_far = F.sum(F.char_length(turn["turn"])).over(Window.partitionBy(*path).orderBy("position").rowsBetween(Window.unboundedPreceding, -1))
    placed = turns.select(*path, "leaf_id", "branch_score", turn.alias("turn"), F.coalesce(so_far, F.lit(0)).alias("start"))
    grouped = placed.groupBy(*path).agg(
        F.first("leaf_id").alias("leaf_id"), F.first("branch_score").alias("branch_score"),
        F.array_sort(F.collect_list(F.struct("turn.position", "turn", "start"))).alias("turns"),
    )
    spans = F.transform(
        F.filter("turns", lambda t: t["turn"]["learn"]),
        lambda t: F.struct((t["start"] + t["turn"]["before"]).alias("start"), t["turn"]["length"].cast("long").alias("length")),
    )
    return grouped.select(
        *path, "leaf_id", "branch_score", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["turn"]["turn"]), "").alias("formatted"), spans.alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, re.escape(END) + "\n", -1), lambda t: t != "")
    bare = F.transform(turns, lambda t: F.substr(t, F.lit(len(START) + 1)))
    return F.transform(
        bare,
        lambda t: F.struct(
            _role_of(F.substring_index(t, "\n", 1)).alias("role"),
            unescape(F.substr(t, F.char_length(F.substring_index(t, "\n", 1)) + 2)).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, as an array."""
    # Four bytes a character, so that a span is found without counting from the start.
    points = F.encode(formatted, "UTF-32")
    cut = lambda s: F.substr(points, (s["start"] * 4 + 1).cast("int"), (s["length"] * 4).cast("int"))
    return F.transform(loss_spans, lambda s: unescape(F.decode(cut(s), "UTF-32")))
