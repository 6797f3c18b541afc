"""Helpers shared by the text operators: table access, written intermediate tables and
connected components over links between integer ids."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.session import work_dir

# White space between words: space and the ASCII controls tab to carriage return.
# ``bytes.split()`` splits at exactly these bytes.
WHITE = r"[\x20\x09-\x0D]+"
_FEW = 200_000
# Folders written so far by the steps of the innermost ``materialize_last``.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, so that work done once is not repeated by later branches and
    survives lost executors.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_last(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``make`` returns, and then remove the tables that it materialized on the way.

    Nothing else may read those tables later.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        made = make()
    finally:
        _steps.reset(outer)
    last = materialize(made, name)
    context = made.sparkSession.sparkContext
    for folder in steps:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return last


def few(df: DataFrame) -> DataFrame:
    """Mark a table for broadcast if it is counted as small."""
    return F.broadcast(df) if df.limit(_FEW + 1).count() <= _FEW else df


def remainder_of_id(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable way to set rows apart."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` holds pairs of long ids in columns ``a`` and ``b``, in either order.  Each
    round hangs every node's larger neighbours under its smallest neighbour, then every
    node and its smaller neighbours under the smallest of them (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014).  A round never has more links than the
    one before, and rounds grow with the logarithm of a component's size.  Rounds are
    written to the shared checkpoint folder.  Returns ``id`` and ``component_id`` for every id
    that is not the smallest of its component; all others are their own component.
    """
    edges = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(), "links")
    before = None
    for _ in range(max_rounds):
        state = edges.agg(F.count("*"), F.count_distinct("u"), F.sum(F.xxhash64("u", "v").cast(
            "decimal(38,0)"))).first()
        # Stars are reached when each node has one parent and another round changes nothing.
        if state[0] == 0 or state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (edges.withColumnsRenamed({"u": "child", "v": "u"}).join(low, "u")
                 .select(F.col("child").alias("u"), F.col("low").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        edges = materialize(
            large.join(least, "u").select(F.explode(F.array(
                F.struct("u", F.col("low").alias("v")),
                F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").filter("u <> v").distinct(), "links")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: str, salts: int = 32) -> DataFrame:
    """Left join to a lookup with unique keys, where one key may hold a large part of ``rows``.

    Rows are dealt over ``salts`` shares of their key by the hash of column ``by``, and the
    lookup is repeated once per share.  Null keys match nothing.
    """
    share = F.pmod(F.xxhash64(by), F.lit(salts)).cast("int")
    shares = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    return (rows.withColumn("_share", share)
            .join(lookup.withColumn("_share", shares), [key, "_share"], "left").drop("_share"))


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, by: str,
                broadcast_rows: int = 100_000) -> DataFrame:
    """Left join to a lookup with unique keys: broadcast if it is counted as small, and
    otherwise dealt out as in ``spread_join``."""
    if lookup.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return rows.join(F.broadcast(lookup), key, "left")
    return spread_join(rows, lookup, key, by)
