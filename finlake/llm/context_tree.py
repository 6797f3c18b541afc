"""Scoring of texts by context-tree weighting over bytes.

A byte is eight binary decisions, each with a tree of its own whose contexts are the bytes
before it.  Every context keeps a Krichevsky-Trofimov estimate, and the estimates of all depths
are mixed by how well they coded the training texts.  Counts, mixing weights and
predictions of the shorter contexts are built level by level as DataFrames.  Longer contexts are
dealt out by their last bytes, and each share of the tree is built in memory, so the tree may grow
with the corpus.

Texts are scored in chunks.  A chunk asks for its distinct byte n-grams and words once, and meets
the answers again in one group, so neither the tree nor the vocabulary is ever broadcast.  N-grams
travel as one compressed array per chunk and share of the tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import materialize, read, remainder_of_id, text_or_empty

DEPTH = 6
SHARED_DEPTH = 3  # contexts up to this length are joined across the shares of the tree
BYTES_PER_SHARE = 1_500_000
LEAST_SHARES = 12
CHUNK_BYTES = 24_000_000
LEAST_CHUNKS = 8
_BYTES_AT_ONCE = 4_000_000
# Neither byte occurs in UTF-8: contexts before the first byte of a text, and its end.
_BEFORE, _END = b"\xfe", b"\xff"
_QUESTION_COLUMNS = ["chunk", "share", "size", "grams", "counts", "word", "n"]


def _pieces(texts: Iterator[bytes], most: int | None = None
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Packed (context, byte) n-grams of texts in arrays of bounded size, of at most ``most`` pieces each.

    Yields the n-grams, where each piece's own ones begin and end, and the number of its text.
    A piece starts with ``DEPTH`` bytes of context that are not its own.
    """
    held: list[bytes] = []
    numbers: list[int] = []

    def packed():
        data = np.frombuffer(b"".join(held), np.uint8)
        keys = np.zeros(len(data), np.int64)
        for back in range(DEPTH, -1, -1):
            keys[DEPTH:] <<= 8
            keys[DEPTH:] |= data[DEPTH - back:len(data) - back]
        ends = np.cumsum([len(p) for p in held])
        starts = ends - [len(p) - DEPTH for p in held]
        return keys, starts, ends, np.array(numbers)

    size = 0
    for number, text in enumerate(texts):
        whole = _BEFORE * DEPTH + text + _END
        for at in range(0, len(whole) - DEPTH, _BYTES_AT_ONCE):
            held.append(whole[at:at + _BYTES_AT_ONCE + DEPTH])
            numbers.append(number)
            size += len(held[-1])
            if size >= _BYTES_AT_ONCE or len(held) == most:
                yield packed()
                held, numbers, size = [], [], 0
    if held:
        yield packed()


def _own(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which n-grams do not belong to the context that a piece starts with."""
    own = np.ones(len(keys), bool)
    own[(starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return own


def _words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every word of the texts, the number of its text and its place in the distinct words."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks().cast(pa.large_string())))
    coded = pc.dictionary_encode(split.flatten())
    at, words = coded.indices.to_numpy(), coded.dictionary
    text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    empty = pc.index(words, pa.scalar("", words.type)).as_py()  # beside white space at either end
    return (text, at, words) if empty < 0 else (text[at != empty], at[at != empty], words)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the lowest byte of each, then the next one of each, and so on."""
    bytewise = numbers.view(np.uint8).reshape(len(numbers), -1).T
    return pa.compress(bytewise.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: pa.ChunkedArray, sizes: list[int], kind: type) -> np.ndarray:
    width, numbers, at = np.dtype(kind).itemsize, np.empty(sum(sizes), kind), 0
    for data, size in zip(packed, sizes):
        bytewise = np.frombuffer(pa.decompress(data.as_buffer(), size * width, codec="zstd"), np.uint8)
        numbers[at:at + size].view(np.uint8).reshape(size, width)[:] = bytewise.reshape(width, size).T
        at += size
    return numbers


def _nearest_first(grams: np.ndarray) -> np.ndarray:
    """N-grams with the bytes that the shares go by in front: in this order they compress best."""
    near = 8 * SHARED_DEPTH + 8
    return (grams & (1 << near) - 1) << 8 * (DEPTH - SHARED_DEPTH) | grams >> near


def unpack_grams(table: pa.Table) -> np.ndarray:
    turned, far = unpack(table.column("grams"), table.column("size").to_pylist(), np.int64), 8 * (DEPTH - SHARED_DEPTH)
    near = turned >> far
    turned &= (1 << far) - 1
    turned <<= 8 * SHARED_DEPTH + 8
    turned |= near
    return turned


def _share_of(context, shares: int):
    """The share of the tree that holds a context of ``SHARED_DEPTH`` bytes, for columns and arrays."""
    return context * 40_503 % 16_777_213 % shares


def pack_grams(chunk: int, grams: np.ndarray, n: np.ndarray, shares: int) -> pa.Table:
    """Distinct n-grams of a chunk and their training counts, one row per share of the tree."""
    share = _share_of(grams >> 8 & (1 << 8 * SHARED_DEPTH) - 1, shares)
    turned = _nearest_first(grams)
    order = np.lexsort((turned, share))
    found, starts = np.unique(share[order], return_index=True)
    parts = np.split(order, starts[1:])
    return pa.table({
        "chunk": pa.array(np.full(len(found), chunk, np.int64)), "share": pa.array(found, pa.int64()),
        "size": pa.array([len(p) for p in parts], pa.int64()),
        "grams": pa.array([_pack(turned[p]) for p in parts], pa.binary()),
        "counts": pa.array([_pack(n[p]) for p in parts], pa.binary())})


def _texts(table: pa.Table) -> list[bytes]:
    return table.column("text").cast(pa.large_binary()).to_pylist()


def _questions(table: pa.Table, shares: int) -> pa.Table:
    """Distinct n-grams and words of a chunk, with their counts in its training texts."""
    chunk, grams, counts = table.column("chunk")[0].as_py(), [], []
    train = table.column("train").to_numpy()
    for learn in (True, False):
        part = _texts(table.filter(pa.array(train == learn)))
        for keys, starts, ends, _ in _pieces(iter(part)):
            found, n = np.unique(keys[_own(keys, starts)], return_counts=True)
            grams.append(found)
            counts.append(n * learn)
    found, at = np.unique(np.concatenate(grams), return_inverse=True)
    asked = pack_grams(chunk, found, np.bincount(at, np.concatenate(counts)).astype(np.int64), shares)
    text, at, words = _words(table.column("text"))
    return pa.concat_tables([asked, pa.table({
        "chunk": pa.array(np.full(len(words), chunk, np.int64)), "word": words.cast(pa.string()),
        "n": pa.array(np.bincount(at[train[text]], minlength=len(words)).astype(np.int64))})],
        promote_options="default").select(_QUESTION_COLUMNS)


def _gram_scores(texts: pa.Table, grams: pa.Table) -> np.ndarray:
    """Natural log probability of each text; the arrays of n-grams are gone when this returns."""
    keys, values = unpack_grams(grams), unpack(grams.column("logs"), grams.column("size").to_pylist(), np.float32)
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    del order
    score = np.zeros(len(texts))
    # An n-gram leaves one byte free for the number of its piece, and sorted ones are found fastest.
    for asked, starts, ends, number in _pieces(iter(_texts(texts)), most=256):
        piece = np.repeat(np.arange(len(ends), dtype=np.uint64), np.diff(ends, prepend=0))
        marked = np.sort((asked.view(np.uint64) << 8 | piece)[_own(asked, starts)])
        gram = (marked >> 8).view(np.int64)
        new = np.append(True, gram[1:] != gram[:-1])
        found = values[np.searchsorted(keys, gram[new])]
        np.add.at(score, number, np.bincount(
            (marked & 255).view(np.int64), np.repeat(found, np.diff(np.flatnonzero(new), append=len(new))), len(ends)))
    return score


def _scores(texts: pa.Table, answers: pa.Table, tokens: int, distinct: int) -> pa.Table:
    """Score the texts of a chunk from the answers to its questions."""
    is_word = answers.column("word").is_valid()
    score = _gram_scores(texts, answers.filter(pc.invert(is_word)))
    known = answers.filter(is_word)
    text, at, words = _words(texts.column("text"))
    count = np.zeros(len(words))
    if len(known):
        place = pc.index_in(words.cast(pa.string()), known.column("word").combine_chunks())
        count = known.column("value").to_numpy()[pc.fill_null(place, 0).to_numpy()]
    # One end token per text comes on top of its words.
    ended, size = texts.column("ended").to_numpy(), len(texts)
    n_tokens = np.bincount(text, minlength=size) + 1
    base = np.bincount(text, np.log10(count + 0.5)[at], size) + np.log10(ended + 0.5)
    return pa.table({
        "doc_id": texts.column("doc_id"), "train": texts.column("train"),
        "n_tokens": n_tokens.astype(np.int64),
        "n_known": (np.bincount(text, (count > 0)[at], size) + (ended > 0)).astype(np.int64),
        "base_score": base - n_tokens * math.log10(tokens + 0.5 * (distinct + 1)),
        "score": score / math.log(10)})


def _log_gamma(x, log=F.log):
    """Natural log of the gamma function for positive ``x``: Stirling's series at ``x + 8``."""
    y = x + 8
    series = (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (
        360 * y * y * y)
    return series - log(reduce(lambda product, i: product * (x + i), range(1, 8), x))


def _log_kt(n0, n1, log=F.log):
    """Log probability that the KT estimator gives to ``n0`` zeros and ``n1`` ones."""
    return (_log_gamma(n0 + 0.5, log) + _log_gamma(n1 + 0.5, log) - _log_gamma(n0 + n1 + 1.0, log)
            - math.log(math.pi))


class _Share:
    """All contexts longer than ``SHARED_DEPTH`` that end in the same bytes as the given n-grams'.

    A byte is eight decisions.  A decision's key is its context and, in the last byte, the bits before it.
    """

    def __init__(self, asked: pa.Table) -> None:
        # Several chunks may ask for one n-gram; ``places`` tells where each finds its answers.
        gram, self.places = np.unique(unpack_grams(asked), return_inverse=True)
        counts = unpack(asked.column("counts"), asked.column("size").to_pylist(), np.int64)
        n = np.tile(np.bincount(self.places, counts), 8)
        byte = gram & 255
        keys = np.concatenate([gram - byte + (byte >> 8 - i) + (1 << i) for i in range(8)])
        self.bit = np.concatenate([byte >> 7 - i & 1 for i in range(8)])
        keys, self.at = self._distinct(keys)
        n0, n1 = (np.bincount(self.at, n * (self.bit == b), len(keys)) for b in (0, 1))
        coded, own = _log_kt(n0, n1, np.log), np.ones(len(keys))
        self.levels = []
        for depth in range(DEPTH - 1, SHARED_DEPTH - 1, -1):
            keys, up = self._distinct(keys & (1 << 8 * depth + 8) - 1)
            self.levels.append((n0, n1, own, up))
            n0, n1, split = (np.bincount(up, x, len(keys)) for x in (n0, n1, coded))
            alone = _log_kt(n0, n1, np.log)
            gain = split - alone
            coded = alone + math.log(0.5) + np.logaddexp(0, gain)
            own = 1 / (1 + np.exp(np.minimum(gain, 700)))
        self.keys, self.n0, self.n1, self.split = keys, n0, n1, split

    @staticmethod
    def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coded = pc.dictionary_encode(pa.array(keys))
        return coded.dictionary.to_numpy(), coded.indices.to_numpy()

    def values(self, before: np.ndarray, mixed: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Log probability of every n-gram's byte, from what the shared contexts predict."""
        for n0, n1, own, up in reversed(self.levels):
            one = (n1 + 0.5) / (n0 + n1 + 1)
            before, mixed, left = before[up], mixed[up], left[up]
            before = np.where(n0 + n1 > 0, mixed + left * one, before)
            mixed, left = mixed + left * own * one, left * (1 - own)
        one = before[self.at]
        return np.log(np.where(self.bit == 1, one, 1 - one)).reshape(8, -1).sum(0)


def _shared_counts(asked: pa.Table) -> pa.Table:
    share = _Share(asked)
    return pa.table({"context": share.keys >> 8, "node": (share.keys & 255).astype(np.int32),
                     "n0": share.n0, "n1": share.n1, "split": share.split})


def _gram_values(asked: pa.Table, shared: pa.Table) -> pa.Table:
    share = _Share(asked)
    keys = shared.column("context").to_numpy() << 8 | shared.column("node").to_numpy()
    order = np.argsort(keys)
    order = order[np.searchsorted(keys, share.keys, sorter=order)]
    values = share.values(*(shared.column(c).to_numpy()[order] for c in ("before", "mixed", "left")))
    answers = values.astype(np.float32)[share.places]
    ends = np.cumsum(asked.column("size").to_numpy())
    return asked.select(["chunk", "size", "grams"]).append_column(
        "logs", pa.array([_pack(part) for part in np.split(answers, ends[:-1])], pa.binary()))


def predict(asked: DataFrame, shares: int) -> DataFrame:
    """Natural log probability of every n-gram's byte after its context.

    ``asked`` has rows as made by ``pack_grams``; training counts may be 0.  Returns ``chunk, size,
    grams`` as they were, and ``logs``, packed in the same order in single precision.  A decision
    whose longer contexts were never seen stops at the longest one that was.
    """
    merged = asked.groupBy("share").applyInArrow(
        _shared_counts, "context bigint, node int, n0 double, n1 double, split double")
    levels, alone = {}, _log_kt(F.col("n0"), F.col("n1"))
    for depth in range(SHARED_DEPTH, -1, -1):
        if depth < SHARED_DEPTH:
            shorter = F.col("context").bitwiseAND((1 << 8 * depth) - 1).cast("long").alias("context")
            merged = levels[depth + 1].groupBy(shorter, "node").agg(
                F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("coded").alias("split"))
        # Half the weight is on the estimate made here, half on those of the longer contexts.
        gain = F.col("split") - alone
        levels[depth] = materialize(merged.select(
            "context", "node", "n0", "n1",
            (alone + math.log(0.5) + F.greatest(gain, F.lit(0.0))
             + F.log1p(F.exp(-F.abs(gain)))).alias("coded"),
            (1 / (1 + F.exp(F.least(gain, F.lit(700.0))))).alias("own")), "contexts")
    one = (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
    level = levels[0].select("*", F.lit(0.0).alias("mixed"), F.lit(1.0).alias("left"),
                             F.lit(0.5).alias("before"))
    for depth in range(SHARED_DEPTH + 1):
        here = F.when(F.col("n0") + F.col("n1") > 0, F.col("mixed") + F.col("left") * one).otherwise(
            F.col("before"))
        level = level.select("context", "node", here.alias("before"),
                             (F.col("mixed") + F.col("left") * F.col("own") * one).alias("mixed"),
                             (F.col("left") * (1 - F.col("own"))).alias("left"))
        if depth < SHARED_DEPTH:
            shorter = F.col("context").bitwiseAND((1 << 8 * depth) - 1)
            level = (levels[depth + 1].withColumn("shorter", shorter)
                     .join(level.withColumnRenamed("context", "shorter"), ["shorter", "node"])
                     .drop("shorter"))
    return asked.groupBy("share").cogroup(
        level.withColumn("share", _share_of(F.col("context"), shares)).groupBy("share")).applyInArrow(
        _gram_values, "chunk bigint, size bigint, grams binary, logs binary")


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every whole text, learning from the rows where ``train`` holds.

    ``docs`` has ``doc_id`` and ``text``; null texts count as empty, and the end of a text is
    coded too.  Returns ``doc_id, train, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` comes from smoothed frequencies of lower-case words, with one end token per
    text.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"), F.coalesce(train, F.lit(False))
                       .alias("train"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long")), F.count_if("train")).first()
    chunks = max(LEAST_CHUNKS, math.ceil((size[0] or 0) / CHUNK_BYTES))
    shares = max(LEAST_SHARES, math.ceil((size[0] or 0) / BYTES_PER_SHARE))
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))

    def ask(texts: pa.Table) -> pa.Table:
        return _questions(texts, shares)

    asked = materialize(docs.groupBy("chunk").applyInArrow(
        ask, "chunk bigint, share bigint, size bigint, grams binary, counts binary, word string, n bigint"),
        "questions")
    words = materialize(asked.filter("word is not null").groupBy("word")
                        .agg(F.sum("n").cast("double").alias("value")), "word-counts")
    seen = words.agg(F.sum("value"), F.count_if(F.col("value") > 0)).first()
    ended = size[1] or 0
    tokens, distinct = int(seen[0] or 0) + ended, seen[1] + (ended > 0)
    grams = asked.filter("word is null").select("chunk", "share", "size", "grams", "counts")
    answers = predict(grams, shares).unionByName(
        asked.filter("word is not null").join(words, "word").select("chunk", "word", "value"),
        allowMissingColumns=True)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return _scores(texts, answers, tokens, distinct)

    scored = docs.withColumn("ended", F.lit(float(ended))).groupBy("chunk").cogroup(
        answers.groupBy("chunk")).applyInArrow(
        score, "doc_id bigint, train boolean, n_tokens bigint, n_known bigint, base_score double, "
               "score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them, by a hash of the id, is held out of training."""
    held_out = remainder_of_id("doc_id", 5) == 1
    return score_texts(read(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
