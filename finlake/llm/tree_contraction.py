"""Subtree totals of a forest by parallel tree contraction.

Each round first rakes all leaves, adding them to their parents, and then compresses chains of
nodes with a single child: no two neighbours go at once, and about half of a chain does.  So even
a path of n nodes takes only about log2(n) rounds of joins.  Afterwards the nodes that were taken
out of chains come back in reverse order and add the total of the child they had then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.common import materialize


def _rank(depth: str) -> Column:
    """The greatest power of two that divides a depth.

    Between two nodes of equal rank on a path lies one of a higher rank, and it is taken out after
    them.  So neighbours never have equal ranks.
    """
    return F.col(depth).bitwiseAND(-F.col(depth))


def _add(nodes: DataFrame, lost: DataFrame, values: Sequence[str]) -> DataFrame:
    """Give parents the values of removed children, and update which children they have left.

    ``lost`` has ``parent``, the ``gone`` children that are not replaced, the xor of ids that
    changes ``children``, and values.  The xor of all children's ids is the id of an only child.
    """
    new = lost.groupBy(F.col("parent").alias("id")).agg(
        F.sum("gone").alias("gone"), F.bit_xor("changed").alias("changed"),
        *(F.sum(v).alias(f"more_{v}") for v in values))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return nodes.join(new, "id", "left").withColumns({
        "n_children": F.col("n_children") - zero("gone"),
        "children": F.col("children").bitwiseXOR(zero("changed")),
        **{v: F.col(v) + zero(f"more_{v}") for v in values}}).select(nodes.columns)


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """The sums of ``values`` over every node and all nodes below it: ``id`` and the sums.

    ``nodes`` has unique long ``id``, ``parent`` (null for roots), ``depth`` (one more than the
    parent's) and the whole-number columns ``values``, none of them null.
    """
    kids = nodes.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("n_children"), F.bit_xor("id").alias("children"))
    left = materialize(nodes.select("id", "parent", F.col("depth").cast("long").alias("depth"), *values)
                       .join(kids, "id", "left").fillna(0, ["n_children", "children"]), "tree")
    finished, chained = [], []
    while not left.filter("parent is not null").isEmpty():
        leaf = F.col("parent").isNotNull() & (F.col("n_children") == 0)
        leaves = left.filter(leaf)
        finished.append((len(chained), leaves.select("id", *values)))
        raked = materialize(_add(left.filter(~leaf), leaves.select(
            "parent", F.lit(1).alias("gone"), F.col("id").alias("changed"), *values), values), "raked")
        single = raked.filter("parent is not null and n_children = 1").withColumn("rank", _rank("depth"))
        below = single.select(F.col("id").alias("children"), F.col("rank").alias("rank_below"))
        later = single.join(below, "children").select(
            F.when(F.col("rank") > F.col("rank_below"), F.col("id")).otherwise(F.col("children"))
            .alias("id")).distinct()
        taken = materialize(single.join(later, "id", "left_anti").select(
            "id", "parent", F.col("children").alias("child"), *values), "chained")
        chained.append(taken)
        moved = taken.select(F.col("child").alias("id"), F.col("parent").alias("above"))
        rest = raked.join(taken, "id", "left_anti").join(moved, "id", "left").withColumn(
            "parent", F.coalesce("above", "parent")).drop("above")
        left = materialize(_add(rest, taken.select(
            "parent", F.lit(0).alias("gone"), F.col("id").bitwiseXOR(F.col("child")).alias("changed"),
            *values), values), "tree")
    totals = left.select("id", *values)
    for number in range(len(chained) - 1, -1, -1):
        for _, leaves in (f for f in finished if f[0] == number + 1):
            totals = totals.unionByName(leaves)
        child = totals.select(F.col("id").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values))
        back = chained[number].join(child, "child").select(
            "id", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
        totals = totals.unionByName(materialize(back, "back"))
    for _, leaves in (f for f in finished if f[0] == 0):
        totals = totals.unionByName(leaves)
    return totals
