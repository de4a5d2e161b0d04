"""Conversations from reply trees.

Every message points to the one it answers. Self-joins that double their reach
each time find the path from every message to its root, so a thread of a
thousand turns takes ten joins. Branches rank by their mean score, and each
chosen path becomes one conversation.

A conversation is text with control strings around roles and turns. Control
strings inside messages are kept apart by a backslash after their first
character, which reading back removes again.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.llm.staging import staged

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat vocabularies read as control tokens.
CONTROL_STRINGS = (TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)
_PLAIN = rf"([<\[])(\\*)(?={_REST})"
_ESCAPED = rf"([<\[])(\\*)\\(?={_REST})"


def escape(text: Column) -> Column:
    """The text without any control string; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _PLAIN, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _paths_to_root(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and summed score of every node, and its ancestors 1, 2, 4, ... steps up.

    Nodes whose parents form a ring have no root and are left out.
    """
    known = nodes.select(F.col("node").alias("up"))
    level = (nodes.join(known, nodes["parent"] == known["up"], "left")
             .select("node", "up", "score", F.lit(1).cast("long").alias("depth")))
    level = staged(level, "reply-levels")
    levels = []
    for _ in range(math.ceil(math.log2(level.count() + 1)) + 1):
        if level.where("up IS NOT NULL").isEmpty():
            break
        levels.append(level)
        above = level.select(F.col("node").alias("up"), F.col("up").alias("_up"),
                             F.col("score").alias("_score"), F.col("depth").alias("_depth"))
        further = level.where("up IS NOT NULL").join(above, "up").select(
            "node", F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score"),
            (F.col("depth") + F.col("_depth")).alias("depth"))
        level = staged(level.where("up IS NULL").unionByName(further), "reply-levels")
    return level.where("up IS NULL").drop("up"), levels


def _along_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """One row per ``leaf`` and node on its path, with the node's ``depth``.

    A stretch of a path is its lowest node and a length; each level halves the
    stretches that are still longer than its steps.
    """
    stretches = leaves.select(F.col("node").alias("leaf"), "node", "depth",
                              F.col("depth").alias("length"))
    for k in reversed(range(len(levels))):
        step = F.lit(1 << k).cast("long")
        lower = F.struct("node", "depth", step.alias("length"))
        upper = F.struct(F.col("up").alias("node"), (F.col("depth") - step).alias("depth"),
                         (F.col("length") - step).alias("length"))
        above = levels[k].where("up IS NOT NULL").select("node", "up")
        halves = (stretches.where(F.col("length") > step).join(above, "node")
                  .select("leaf", F.explode(F.array(lower, upper)).alias("s")).select("leaf", "s.*"))
        stretches = staged(stretches.where(F.col("length") <= step).unionByName(halves),
                           "reply-stretches")
    return stretches.drop("length")


def _one_row_per_message(messages: DataFrame, tree_col: str, id_col: str,
                         order: list[Column | str]) -> DataFrame:
    same = Window.partitionBy(tree_col, id_col).orderBy(*order)
    return (messages.withColumn("_place", F.row_number().over(same)).where("_place = 1")
            .drop("_place"))


def format_reply_trees(messages: DataFrame, tree_col: str = "tree_id", id_col: str = "message_id",
                       parent_col: str = "parent_id", role_col: str = "role",
                       text_col: str = "text", score_col: str = "score",
                       branches: int = 1) -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of every tree.

    Returns one row per path: the tree's id, ``branch`` (1 is the best mean score,
    ties go to the smaller leaf id), ``branch_score``, ``n_turns``, ``formatted``
    and ``loss_spans`` (``start`` and ``length`` in code points of every assistant text).

    A message without a parent, or whose parent is missing, is a root. Messages
    that answer each other in a ring have no root and are left out. Of several rows
    with one message id in a tree, the one with the best score counts, then the smallest
    parent, role and text. Null texts and roles are empty, null scores 0, and a null
    tree id is a tree of its own. An empty table gives no rows.
    """
    messages = staged(_one_row_per_message(messages.select(
        tree_col, id_col, parent_col, role_col, text_col, score_col), tree_col, id_col,
        [F.coalesce(-F.col(score_col).cast("double"), F.lit(0.0)), parent_col, role_col, text_col]),
        "reply-messages")
    node = F.struct(F.col(tree_col).alias("tree"), F.col(id_col).alias("id"))
    parent = F.when(F.col(parent_col).isNotNull(),
                    F.struct(F.col(tree_col).alias("tree"), F.col(parent_col).alias("id")))
    nodes = messages.select(node.alias("node"), parent.alias("parent"),
                            F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)).alias("score"))
    depths, levels = _paths_to_root(nodes)
    answered = nodes.select(F.col("parent").alias("node")).distinct()
    score = F.col("score") / F.col("depth")
    best = Window.partitionBy("node.tree").orderBy(F.desc("branch_score"), "node.id")
    leaves = (depths.join(answered, "node", "left_anti").withColumn("branch_score", score)
              .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches))
    leaves = staged(leaves, "reply-leaves")

    texts = messages.select(node.alias("node"), F.coalesce(role_col, F.lit("")).alias("role"),
                            escape(F.col(text_col)).alias("text"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turn = F.concat("head", "text", F.lit(END))
    before = Window.partitionBy("leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = (_along_paths(leaves, levels).join(texts, "node")
             .select("leaf", "depth", "role", "text", head.alias("head"))
             .withColumn("turn", turn)
             .withColumn("_start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0))))
    span = F.when(F.col("role") == "assistant", F.struct(
        (F.col("_start") + F.length("head")).alias("start"),
        F.length("text").cast("long").alias("length")))
    formatted = turns.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(F.struct("depth", "turn")))["turn"], "")
        .alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))
    ranks = leaves.select(F.col("node").alias("leaf"), "branch", "branch_score")
    return formatted.join(ranks, "leaf").select(
        F.col("leaf.tree").alias(tree_col), "branch", "branch_score", "n_turns", "formatted",
        "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation."""
    def turn(part: Column) -> Column:
        pieces = F.split(part, re.escape(TEXT), -1)
        return F.struct(unescape(F.substring(pieces[0], len(TURN) + 1, 2**31 - 1)).alias("role"),
                        unescape(pieces[1]).alias("text"))
    parts = F.split(formatted, re.escape(END), -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def as_reply_tree(conversations: DataFrame) -> DataFrame:
    """Linear conversations as trees in which every turn answers the one before.

    Turns follow ``turn``, null last; equal turns follow role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text")
    place = F.row_number().over(order)
    return (conversations.select("conv_id", "role", "text", place.alias("message_id"))
            .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))
            .withColumn("score", F.lit(0.0)))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read turns and trained text back from the result.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; ``loss_sha256`` covers the text under the loss spans.
    """
    done = format_reply_trees(as_reply_tree(conversations), tree_col="conv_id")
    lines = F.transform(read_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return (done.withColumns({"_turns": F.array_join(lines, ""), "_loss": F.array_join(loss, "")})
            .select("conv_id", "n_turns", F.sha2("_turns", 256).alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"),
                    F.sha2("_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
