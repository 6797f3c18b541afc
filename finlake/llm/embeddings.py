"""Near-duplicate vectors by random-hyperplane hashing.

In each of several tables a vector's bucket is the signs of its products with a few random
hyperplanes.  Vectors that share a bucket are compared exactly, and a pair that meets in
several tables counts in the first one only.  The number of tables follows from the hyperplanes
per table and from how often a link may be missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import connected_components, join_lookup, materialize, read, spread_join

MIN_COSINE = 0.98
MISSED = 1e-9  # probability that a link at the least cosine meets in no table
PER_BUCKET = 256
BLOCK = 2048  # vectors of a bucket that one task holds against as many others
_SEED = 20_240_229


def tables_for(vectors: int, min_cosine: float = MIN_COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Number of tables, and of hyperplanes in each, for so many vectors of one label."""
    planes = min(max(round(math.log2(max(vectors, 1) / PER_BUCKET)), 1), 30)
    meet = (1 - math.acos(min_cosine) / math.pi) ** planes
    return max(1, math.ceil(math.log(missed) / math.log1p(-meet))), planes


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = rows.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def buckets(vector: Column, tables: int, planes: int) -> Column:
    """The bucket of a vector in every table."""
    @F.arrow_udf("array<int>")
    def sign(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        out = np.zeros((len(vectors), tables), np.int32)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            normals = np.random.default_rng(_SEED).standard_normal((length, tables * planes))
            signs = (_matrix(vectors.take(pa.array(at))) @ normals > 0).reshape(-1, tables, planes)
            out[at] = signs @ (1 << np.arange(planes))
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * tables,
                                        out.ravel())

    return sign(vector)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each over the links ``a[i]`` to ``b[i]``."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _compare(min_cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        """Link the vectors of one block of a bucket with those of another, or of the same."""
        group = group.sort_by("id").combine_chunks()
        table, one, other = (group.column(c)[0].as_py() for c in ("table", "one", "other"))
        block = group.column("block").to_numpy()
        vectors = _matrix(group.column("embedding").combine_chunks())
        signs = np.stack(group.column("buckets").to_numpy())[:, :table]
        weight = group.column("copies").to_numpy()
        right = np.flatnonzero(block == other)
        left = np.flatnonzero(block == one)
        found = [], []
        for start in range(0, len(left), 256):
            rows = left[start:start + 256]
            a, b = np.nonzero(vectors[rows] @ vectors[right].T >= min_cosine)
            a, b = rows[a], right[b]
            if one == other:
                a, b = a[a < b], b[a < b]
            new = np.ones(len(a), bool)
            for earlier in range(table):
                new &= signs[a, earlier] != signs[b, earlier]
            found[0].append(a[new])
            found[1].append(b[new])
        a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in found)
        ids, size = group.column("id").to_numpy(), len(group)
        links = np.bincount(a, weight[b], size) + np.bincount(b, weight[a], size)
        at = np.flatnonzero(links)
        return pa.table({"id": ids[at], "links": links[at].astype(np.int64),
                         "root": ids[_roots(size, a, b)[at]]})

    return compare


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id, embedding, label``.  Rows with a null label, and vectors that are
    null, empty or zero or have a null or non-finite component, link with nothing; neither do
    vectors of different length.  Equal vectors are compared once.  Returns ``vec_id,
    n_links`` (other vectors linked directly) and ``component_id`` (smallest id reachable).
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    key = F.concat(*(F.hex(F.xxhash64(F.lit(seed), "label", "embedding")) for seed in (1, 2)))
    rows = vectors.select("vec_id", "label", "embedding", F.when(usable, key).alias("key"))
    distinct = materialize(
        rows.filter("key is not null").groupBy("key").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"),
            F.first("label").alias("label"), F.first("embedding").alias("embedding")), "vectors")
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, planes = tables_for(most, min_cosine)
    signed = materialize(distinct.drop("key").withColumn(
        "buckets", buckets(F.col("embedding"), tables, planes)), "signed-vectors")
    place = F.struct("table", "bucket", "label", F.size("embedding").alias("length")).alias("place")
    placed = signed.select("*", F.posexplode("buckets").alias("table", "bucket")).select("*", place)
    crowded = placed.groupBy("place").count().filter(F.col("count") > BLOCK).select(
        "place", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    pairs = (join_lookup(placed, crowded, "place", "id")
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("id", "embedding", "buckets", "copies", "table", "place", "block",
                     F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")))
    links = materialize(pairs.groupBy("place", "one", "other").applyInArrow(
        _compare(min_cosine), "id bigint, links bigint, root bigint"), "vector-links")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    moved = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    lookup = distinct.select("key", "id", "copies").join(counted, "id", "left").join(
        moved, "id", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return spread_join(rows.select("vec_id", "key"), lookup, "key", "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    return near_duplicates(read(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
