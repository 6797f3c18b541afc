"""Whitening of embeddings with exact sums from bit planes.

Vectors become whole numbers, and each task cuts every dimension into bit planes: one bit per row,
packed into words.  The cross-product of two dimensions is then the sum of their planes' common
bits, each counted with its weight, so covariances rest on exact integers and do not depend on how
rows are spread.  Only sums of the size of the covariance matrix leave the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import materialize, read

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Larger entries count as this, so that whole numbers fit into 64 bits.
LIMIT = 2.0 ** 40
_ROWS = 1 << 16


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Entries of vectors of equal length, scaled and rounded down."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    entries = np.floor(SCALE * entries.clip(-LIMIT, LIMIT)).astype(np.int64) + SHIFT
    return entries.reshape(len(vectors), -1)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each column and of the products of each two columns, as Python integers."""
    low = x.min(0)
    shifted = (x - low).astype(np.uint64)
    # A word holds the same bit of 64 rows.
    planes, weights, owner = [], [], []
    for bit in range(int(shifted.max()).bit_length()):
        bits = np.packbits((shifted >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=0)
        packed = np.zeros((-(-len(bits) // 8) * 8, x.shape[1]), np.uint8)
        packed[:len(bits)] = bits
        planes.append(np.ascontiguousarray(packed.T).view(np.uint64))
        weights.append(1 << bit)
    products = np.zeros((x.shape[1],) * 2, object)
    for (i, one), (j, other) in combinations_with_replacement(enumerate(planes), 2):
        common = np.stack([np.bitwise_count(row & other).sum(1, dtype=np.int64) for row in one])
        common = common.astype(object) * (weights[i] * weights[j])
        products += common if i == j else common + common.T
    low, sums = low.astype(object), shifted.sum(0).astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    return sums + len(x) * low, products


@dataclass(frozen=True)
class Whitening:
    """Exact sums of ``rows`` vectors, and the directions and variances of their components."""

    rows: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, rows: int, sums: np.ndarray, products: np.ndarray, most: int) -> "Whitening":
        """The covariance is centred in whole numbers and divided once."""
        centred = rows * products - np.outer(sums, sums)
        covariance = (centred / (rows * rows)).astype(np.float64)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1], vectors[:, ::-1]
        found = values > len(values) * np.finfo(np.float64).eps * max(values[0], 0)
        kept = np.flatnonzero(found)[:most]
        return cls(rows, tuple(sums), vectors[:, kept], values[kept],
                   values[kept] / max(np.trace(covariance), np.finfo(np.float64).tiny))

    def transform(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened components of vectors, and their exact squared deviations times rows squared."""
        base = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows for s in self.sums], np.int64)
        near = x - base
        white = (near - rest / self.rows) @ self.directions / np.sqrt(self.variances)
        if (self.rows * (float(np.abs(near).max()) + 1)) ** 2 * x.shape[1] < 2 ** 62:
            off = self.rows * near - rest
            return white, (off * off).sum(1).tolist()
        return white, [sum((self.rows * int(a) - int(r)) ** 2 for a, r in zip(row, rest)) for row in near]


def _usable(vector: Column) -> Column:
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, lambda x: F.coalesce(
        (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))


def _total(vectors: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, column sums and cross-products of all vectors, added up over tasks."""
    top = np.triu_indices(length)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products, held, size = [0, 0], 0, [], 0

        def add() -> None:
            nonlocal total, products, held, size
            ones, both = cross_products(np.concatenate(held))
            total, products, held, size = [total[0] + size, total[1] + ones], products + both, [], 0

        for batch in batches:
            held.append(whole_numbers(batch.column(0)))
            size += batch.num_rows
            if size >= _ROWS:
                add()
        if size:
            add()
        if total[0]:
            values = [total[0], *total[1], *products[top]]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(values)), pa.int32()), pa.array([str(v) for v in values])],
                ["place", "value"])

    found = vectors.select("embedding").mapInArrow(sums, "place int, value string").groupBy(
        "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    values = [int(r["value"]) for r in found.orderBy("place").collect()]
    products = np.zeros((length, length), object)
    products[top] = values[1 + length:]
    products.T[top] = products[top]
    return values[0], np.array(values[1:1 + length], object), products


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened leading components of ``vec_id, embedding``.

    Vectors that are empty or null or have a null or non-finite entry are dropped, as are those
    whose length is not the most frequent one (of equally frequent ones, the greatest).  Repeated
    ids are treated as different vectors.  Components without variance are left out.  Returns one
    row per vector and component: ``vec_id, component, n, deviation, whitened, explained,
    identity_error``; ``deviation`` is the sum of squares of n times the distance from the mean.
    """
    usable = vectors.select("vec_id", "embedding").filter(_usable(F.col("embedding")))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.agg(F.max(F.struct("count", "length")).alias("most")).first()["most"]
    schema = "vec_id bigint, deviation decimal(38,0), whitened array<double>"
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if common is None:
        return usable.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, deviation "
                                                   "decimal(38,0), whitened double, explained double, "
                                                   "identity_error double")
    usable = usable.filter(F.size("embedding") == common["length"])
    fitted = Whitening.of(*_total(usable, common["length"]), components)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white, deviation = fitted.transform(whole_numbers(batch.column(1)))
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(map(str, deviation), pa.string()).cast(pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(ends, white.ravel())], ["vec_id", "deviation", "whitened"])

    white = materialize(usable.mapInArrow(transform, schema), "whitened")
    count = len(fitted.variances)
    pairs = list(combinations_with_replacement(range(count), 2))
    # covar_pop keeps running means, so products are centred.
    spread = white.agg(F.count("*"), *(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j])
                                       for i, j in pairs)).first()
    error = max((abs(c - (i == j)) for c, (i, j) in zip(spread[1:], pairs)), default=math.nan)
    explained = F.array(*(F.lit(float(e)) for e in fitted.explained))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error")).select(columns)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of all embeddings; a deviation beyond 64 bits is null."""
    return whiten(read(spark, folder, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
