"""Prefix tree of conversations: which openings they share, and what sharing them would save.

A node stands for the first turns that some conversations have in common.  Its identity is a sum of
hashes of its turns and their places, so prefixes are running sums, and a conversation of any
length is spread over tasks by ranges.  Subtree totals come from tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.llm.common import materialize, text_or_empty
from finlake.llm.tree_contraction import subtree_totals

KEY = ["key_1", "key_2"]
_LANES = ["lane_0", "lane_1", "lane_2", "lane_3"]  # sums of 32-bit hashes
_IDS_AT_ONCE = 50_000


def _key(lanes: list[Column]) -> list[Column]:
    """128 bits that identify a prefix, from the sums of its turns' hashes."""
    low = [lane.bitwiseAND(F.lit(0xFFFFFFFF)) for lane in lanes]
    return [F.shiftleft(low[i], 32).bitwiseOR(low[i + 1]).alias(k) for i, k in zip((0, 2), KEY)]


def _earlier(parts: DataFrame, columns: list[str]) -> DataFrame:
    """For every part of a conversation, the sums over its earlier parts."""
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in columns})


def prefixes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prefix that ends at every turn, and the whole of every conversation with turns.

    Turns are ordered by ``turn`` (nulls first), then role and text.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = turns.filter("conv_id is not null").select(
        "conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
        ).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Ids grow with the order of the rows, since ranges are numbered in order.
    rows = materialize(ranged.select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"),
        F.xxhash64(F.lit(1), "role", "text").alias("hash_1"),
        F.xxhash64(F.lit(2), "role", "text").alias("hash_2"),
        F.char_length("text").cast("long").alias("chars")), "turns")
    found = _earlier(rows.groupBy("conv_id", "part").agg(
        F.count("*").alias("n"), F.min("at").alias("first")), ["n"])
    placed = rows.join(found.select("conv_id", "part", "first", "n_before"), ["conv_id", "part"]).withColumn(
        "depth", F.col("at") - F.col("first") + F.col("n_before") + 1)
    hashes = [F.xxhash64(F.lit(seed), "depth", "hash_1", "hash_2") for seed in (3, 4)]
    halves = [h for x in hashes for h in (x.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(x, 32))]
    placed = materialize(placed.select("conv_id", "part", "depth", "chars",
                                       *(h.alias(lane) for h, lane in zip(halves, _LANES))), "placed-turns")
    sums = placed.groupBy("conv_id", "part").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in _LANES))
    whole = sums.groupBy("conv_id").agg(F.sum("n").alias("depth"), *(F.sum(c).alias(c) for c in _LANES))
    before = _earlier(sums, _LANES).select("conv_id", "part", *(f"{c}_before" for c in _LANES))
    running = Window.partitionBy("conv_id", "part").orderBy("depth")
    sofar = placed.join(before, ["conv_id", "part"]).select(
        "conv_id", "depth", "chars", *_LANES,
        *((F.sum(c).over(running) + F.col(f"{c}_before")).alias(f"{c}_sum") for c in _LANES))
    above = [k.alias(f"above_{name}") for k, name in zip(
        _key([F.col(f"{c}_sum") - F.col(c) for c in _LANES]), KEY)]
    return (sofar.select("conv_id", "depth", "chars", *_key([F.col(f"{c}_sum") for c in _LANES]), *above),
            whole.select("conv_id", *_key([F.col(c) for c in _LANES])))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of the conversations that end at each prefix.

    Ids are first joined into pieces of bounded length where they lie in order, so that a prefix
    with very many of them is read as a stream of few rows.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, one, two = (batch.column(i).to_numpy() for i in range(3))
            new = np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
            cuts = np.unique(np.concatenate([[0], new, np.arange(0, len(ids), _IDS_AT_ONCE), [len(ids)]]))
            at = pa.array(cuts[:-1])
            texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.take(at).columns, pa.array(texts, pa.string())],
                                             ["conv_id", *KEY, "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            out = []
            for *now, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if now == key:
                    state.update(b",")
                else:
                    out += [(*key, state.hexdigest())] if key else []
                    key, state = now, hashlib.sha256()
                state.update(ids.encode())
            yield table(out)
        if key:
            yield table([(*key, state.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.string()))], [*KEY, "ends_sha256"])

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = ends.select("conv_id", *KEY).repartitionByRange(parts, *KEY, "conv_id").sortWithinPartitions(
        *KEY, "conv_id").mapInArrow(join, "conv_id long, key_1 long, key_2 long, ids string")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(
        digest, "key_1 long, key_2 long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts are empty, and repeated rows
    are turns of their own.  ``conversations`` lists every ``conv_id`` once more, so that those
    without turns count too; null ids are ignored.  Without conversations there are no rows.

    Returns ``conv_id`` (smallest of the conversations with this prefix), ``depth`` (its turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless prefixes from here on),
    ``saved_tokens`` (characters that are stored once instead of several times from here on) and
    ``ends_sha256`` (digest of the ids of conversations that end here).
    """
    rows, whole = prefixes(turns)
    everyone = conversations.filter("conv_id is not null").select("conv_id").distinct()
    zero = lambda name: F.lit(0).cast("long").alias(name)
    start = everyone.select("conv_id", zero("depth"), zero("chars"), *(zero(k) for k in KEY),
                            *(F.lit(None).cast("long").alias(f"above_{k}") for k in KEY))
    nodes = materialize(rows.unionByName(start).groupBy("depth", *KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        *(F.max(f"above_{k}").alias(f"above_{k}") for k in KEY)).withColumn(
        "id", F.monotonically_increasing_id()), "prefixes")
    above = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                         *(F.col(k).alias(f"above_{k}") for k in KEY))
    nodes = materialize(nodes.join(above, [f"above_{k}" for k in KEY], "left"), "prefix-tree")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, "id", "left").fillna(0, ["n_children"])
    totals = subtree_totals(nodes.select(
        "id", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = everyone.join(whole, "conv_id", "left").fillna(0, KEY)
    return (nodes.join(totals, "id").join(_digests(ends), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
