"""Keyed selection: first arrival per key, latest row per key, rank within a group, key anti-joins.

"First" and "latest" are aggregations (``min_by`` / ``max_by`` over the whole row), not
window functions: Spark combines them map-side, so repeated copies of one key collapse
before the shuffle and a hot key never has to be buffered in one task.  Nulls in key
columns group together, which is the "nulls equal" rule of every loader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.sources.tables import write_once


def _pack(df: DataFrame, keys: Sequence[str]) -> tuple[list[str], Column]:
    others = [c for c in df.columns if c not in keys]
    return others, F.struct(*[F.col(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """The row with the lowest ``order`` value per key; columns keep their order."""
    others, row = _pack(df, keys)
    picked = df.groupBy(*keys).agg(F.min_by(row, F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def first_per_key_counted(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq",
                          count_name: str = "rows") -> DataFrame:
    """:func:`first_per_key` plus the number of rows that shared the key."""
    others, row = _pack(df, keys)
    picked = df.groupBy(*keys).agg(F.min_by(row, F.col(order)).alias("_row"),
                                   F.count(F.lit(1)).alias(count_name))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others], count_name)


def latest_order(date_col: str, order: str | None = "ingest_seq") -> Column:
    """Sort key under which the greatest one is the latest row: greatest date, null dates
    last, and among equal dates the lowest ``order`` (when given)."""
    parts = [F.col(date_col).isNotNull().alias("_dated"), F.col(date_col).alias("_d")]
    if order:
        parts.append((-F.col(order)).alias("_o"))
    return F.struct(*parts)


def latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str = "date",
                   order: str | None = "ingest_seq") -> DataFrame:
    """The latest row per key: greatest ``date_col``, null dates last, lowest ``order`` on ties."""
    others, row = _pack(df, keys)
    picked = df.groupBy(*keys).agg(F.max_by(row, latest_order(date_col, order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def anti_join_keys(batch: DataFrame, stored_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not among ``stored_keys``; null key parts match null."""
    right = stored_keys.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        part = batch[k].eqNullSafe(right[f"_k_{k}"])
        cond = part if cond is None else cond & part
    return batch.join(right, cond, "left_anti")


def semi_join_keys(batch: DataFrame, stored_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is among ``stored_keys``; null key parts match null."""
    right = stored_keys.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        part = batch[k].eqNullSafe(right[f"_k_{k}"])
        cond = part if cond is None else cond & part
    return batch.join(right, cond, "left_semi")


def in_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Rows cut into ranges of ``order``, numbered from 0 in ``_pid``.

    The ranges are written once, so everything that reads them sees the same ones.
    """
    count = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_once(df.repartitionByRange(count, *order).withColumn("_pid", F.spark_partition_id()), "ranges")


def previous_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                      columns: Sequence[str]) -> DataFrame:
    """Adds ``previous``, a struct of ``columns`` of the row just before within ``group``; null for the first.

    ``order`` must be unique within a group.  A group of any size is spread over ranges of
    (group, order); a range's first row takes the last row of the group's nearest earlier range.
    """
    ranged = in_ranges(df, [F.col(c) for c in (*group, *order)])
    row, place = F.struct(*columns), F.struct(*order)
    local = Window.partitionBy(*group, "_pid").orderBy(*order)
    last = ranged.groupBy(*group, "_pid").agg(F.max_by(row, place).alias("_last"))
    before = last.withColumn("_before", F.lag("_last").over(Window.partitionBy(*group).orderBy("_pid")))
    found = ranged.withColumn("_near", F.lag(row).over(local))
    same = [found[c].eqNullSafe(before[c]) for c in (*group, "_pid")]
    return found.join(before, same, "left").select(
        *(found[c] for c in df.columns), F.coalesce("_near", "_before").alias("previous"))


def rank_in_group(df: DataFrame, group: Sequence[str], order_col: str, rank_name: str = "rank",
                  descending: bool = True, partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` of ``order_col`` within ``group``: 1 plus the number of the group's rows
    that come strictly earlier; nulls come after every value; equal values share a rank.

    Built so that a group holding a large share of all rows is still spread over many
    tasks: rows are first counted per distinct (group, value), those counts are cut into
    ranges of (group, value) by :func:`in_ranges`, ranked inside each range, and offset by
    the totals of the group's earlier ranges (a table of at most one row per range and group).
    """
    value = F.col(order_col)
    ordered = value.desc_nulls_last() if descending else value.asc_nulls_last()
    counts = df.groupBy(*group, order_col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = in_ranges(counts, [*[F.col(g) for g in group], ordered], partitions)
    before_local = Window.partitionBy(*group, "_pid").orderBy(ordered).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before_local), F.lit(0)))
    per_part = ranged.groupBy(*group, "_pid").agg(F.sum("_n").alias("_part_n"))
    earlier_parts = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_part_n").over(earlier_parts), F.lit(0))).drop("_part_n")
    same = [local[c].eqNullSafe(offsets[c]) for c in (*group, "_pid")]
    ranks = local.join(offsets, same).select(
        *[local[g].alias(f"_r_{g}") for g in group],
        F.col(order_col).alias(f"_r_{order_col}"),
        (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(rank_name),
    )
    cond = None
    for c in [*group, order_col]:
        part = df[c].eqNullSafe(ranks[f"_r_{c}"])
        cond = part if cond is None else cond & part
    joined = df.join(ranks, cond, "left")
    return joined.select(*df.columns, rank_name)
