"""SimHash near-duplicates by anchor-point covering.

The anchors are the words of a covering code of the 64-bit space: the bits are cut into blocks
of odd length, and an anchor repeats one bit through each block.  The anchor nearest to a
fingerprint takes the majority bit of every block.  Two fingerprints that differ in at most
``max_bits`` bits meet at the nearest anchor of either one if the other is also sent to every
anchor that ``max_bits`` changed bits can make nearest.  These lie within the covering radius
plus the threshold, so no link is missed, and fingerprints are compared only per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import (connected_components, materialize, read, spread_join,
                                text_or_empty)

SHINGLE_WORDS = 3
MAX_BITS = 2
# Distinct fingerprints that an anchor is the nearest of, on average.
PER_ANCHOR = 32
_HASHES_AT_ONCE = 100_000


def fingerprint_of(text: bytes, width: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: the majority bits of its shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # lowers A-Z only and splits at ASCII white space
    if not words:
        return 0
    if len(words) < width:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(width)))), len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64,
                             min(n - at, _HASHES_AT_ONCE))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """SimHash of lower-cased ``width``-word shingles as a signed 64-bit integer.

    A text of fewer words is one shingle; one without words, or null, has fingerprint zero.
    """
    @F.arrow_udf("bigint")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t.as_py() or b"", width)
                         for t in texts.cast(pa.large_binary())), pa.int64())

    return hash_texts(text)


def anchor_blocks(fingerprints: int) -> list[int]:
    """Odd lengths, 64 in sum, of the code's blocks: anchors grow with the fingerprints."""
    count = max(2, min(20, 2 * round(math.log2(max(fingerprints, 1) / PER_ANCHOR + 1) / 2)))
    length = (64 // count - 1) | 1
    longer = (64 - count * length) // 2
    return [length + 2] * longer + [length] * (count - longer)


def anchors_of(prints: np.ndarray, blocks: list[int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and anchor of every anchor that ``max_bits`` changes can make nearest.

    The first ``len(prints)`` entries are the nearest anchors themselves.
    """
    starts = np.cumsum([0, *blocks[:-1]])
    masks = np.array([((1 << n) - 1) << int(s) for n, s in zip(blocks, starts)], np.uint64)
    ones = np.bitwise_count(prints.view(np.uint64)[:, None] & masks).astype(np.int64)
    half = np.array(blocks) // 2
    bits = np.left_shift(1, np.arange(len(blocks)))
    home = ((ones > half) * bits).sum(1)
    cost = np.where(ones > half, ones - half, half + 1 - ones)  # changes that turn a block over
    rows, anchors = [np.arange(len(prints))], [home]
    for turned in range(1, max_bits + 1):
        for chosen in combinations(range(len(blocks)), turned):
            at = np.flatnonzero(cost[:, chosen].sum(1) <= max_bits)
            rows.append(at)
            anchors.append(home[at] ^ int(bits[list(chosen)].sum()))
    return np.concatenate(rows), np.concatenate(anchors)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Ids ``a`` and ``b`` of all distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct values in ``fingerprint`` and their ``id``.
    """
    blocks = anchor_blocks(prints.count())

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                rows, anchors = anchors_of(part.column(0).to_numpy(), blocks, max_bits)
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(anchors),
                     pa.array(np.arange(len(rows)) < part.num_rows)],
                    ["fingerprint", "id", "anchor", "nearest"])

    sent = materialize(prints.select("fingerprint", "id").mapInArrow(
        replicate, "fingerprint bigint, id bigint, anchor bigint, nearest boolean"), "anchors")
    home = sent.filter("nearest").select("anchor", F.col("id").alias("a"),
                                         F.col("fingerprint").alias("fa"))
    near = sent.select("anchor", F.col("id").alias("b"), F.col("fingerprint").alias("fb"))
    return home.join(near, (home["anchor"] == near["anchor"]) & (F.col("fa") < F.col("fb"))
                     & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)
                     ).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest document
    id reachable over links.  Texts without words have fingerprint zero and link like others.
    Equal fingerprints are compared once.
    """
    found = materialize(docs.select("doc_id", fingerprint(text_or_empty(), width)
                                    .alias("fingerprint")), "fingerprints")
    prints = materialize(found.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), (F.count("*") > 1).alias("shared")), "distinct-fingerprints")
    moved = connected_components(links(prints, max_bits))
    lookup = (prints.join(moved, "id", "left").filter("shared or component_id is not null")
              .select("fingerprint", F.coalesce("component_id", "id").alias("component_id")))
    return spread_join(found, lookup, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    return near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
