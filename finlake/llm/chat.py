"""Reply trees as training conversations.

Self-joins that double their reach each round list the messages from every leaf up to its
root.  Branches of a tree are ranked by their messages' mean score, and each chosen one is
written as a conversation in which turns are marked by control strings.  Control strings
inside texts are escaped, so the written form can be read back exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.llm.common import materialize

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``; one with backslashes gets another."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role is one line of the written form."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def branches(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: ``tree_id, leaf_id, up, role, text, score``.

    ``up`` counts the replies from the message down to the leaf.  A message whose parent is not
    in its tree is a root.
    """
    key = ["tree_id", "message_id"]
    one = (messages.filter("tree_id is not null and message_id is not null").groupBy(key)
           .agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m"))
           .select(*key, "m.*"))
    jump = materialize(
        one.select("tree_id", "message_id", "parent_id")
        .join(one.select("tree_id", F.col("message_id").alias("parent_id")),
              ["tree_id", "parent_id"], "left_semi").select(*key, F.col("parent_id").alias("to")), "jumps")
    replied = jump.select("tree_id", F.col("to").alias("message_id"))
    path = one.join(replied, key, "left_anti").select(
        *key, F.col("message_id").alias("leaf_id"), F.lit(0).cast("long").alias("up"))
    largest = one.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 1
    parents = jump.withColumn("has_parent", F.lit(True)).drop("to")
    # Each round reads what the last one wrote, so that plans stay small in long conversations.
    for k in range(math.ceil(math.log2(largest))):
        further = path.join(jump, key).select("tree_id", F.col("to").alias("message_id"), "leaf_id",
                                              (F.col("up") + (1 << k)).alias("up"))
        path = materialize(path.unionByName(further), "paths")
        jump = materialize(jump.join(jump.select(
            "tree_id", F.col("message_id").alias("to"), F.col("to").alias("next")), ["tree_id", "to"])
            .select(*key, F.col("next").alias("to")), "jumps")
    return (path.join(one.join(parents, key, "left"), key)
            .select("tree_id", "leaf_id", "up", "has_parent", "role", "text", "score"))


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Write the branches of each reply tree as conversations, best first.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``.  Null roles and
    texts are empty, a null score is 0, and repeated ids of a tree count once (the smallest
    row).  Messages on or below a cycle of replies have no root and are left out.  ``best``
    limits the branches per tree; without it, all are written.

    Returns ``tree_id, leaf_id, rank, score, formatted`` and ``segments``: the written text in
    pieces, each marked as learnt (``loss``) or not.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    turns = (branches(messages).groupBy("tree_id", "leaf_id").agg(
        F.sort_array(F.collect_list(F.struct(
            (-F.col("up")).alias("place"), text("role").alias("role"), text("text").alias("text"))))
        .alias("turns"),
        F.avg(F.coalesce("score", F.lit(0.0))).alias("score"),
        F.max_by(F.coalesce("has_parent", F.lit(False)), "up").alias("rootless"))
        .filter("not rootless"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    ranked = turns.withColumn("rank", F.row_number().over(order))
    if best is not None:
        ranked = ranked.filter(F.col("rank") <= best)
    piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), _role(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == LEARNT_ROLE),
        piece(F.lit(END + "\n"), F.lit(False)))))
    return ranked.select("tree_id", "leaf_id", "rank", "score", segments.alias("segments")).select(
        "*", F.array_join("segments.text", "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a written conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(parts, lambda p: F.struct(
        _read_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: every turn answers the one before.

    Turns are ordered by ``turn`` (nulls first), then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long")
        .alias("message_id"), "role", "text", F.lit(0.0).alias("score")).withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the written form."""
    made = format_trees(turns_as_replies(conversations)).select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                 lambda s: unescape(s["text"])), "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.char_length("learnt").cast("long")
        .alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
