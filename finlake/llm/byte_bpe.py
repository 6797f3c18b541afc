"""Byte-level BPE encoding and decoding.

Short pre-tokens seen for the first time are merged many at once, in rounds.  A long one's merges
are driven by a rank queue: one bucket of linked-list positions per merge rank, and a two-level
bitmap over the ranks in which the lowest set bit names the next rank to merge.  Every merge costs a constant number of steps (plus a heap step within one
bucket), so a pre-token of a million letters takes time in proportion to its length.
"""

from __future__ import annotations

import base64
import os
import re
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import read, text_or_empty
from finlake.llm.pair_merges import PairMerges, packed_words

# The split pattern that belongs to the vocabulary file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_BITS = 8  # ranks per bitmap word, as a power of two
_LOW = (1 << _WORD_BITS) - 1
_CACHED_LENGTH = 64
_CACHED_PIECES = 400_000
_CHARACTERS_AT_ONCE = 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in
                (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: always merge the leftmost pair of the lowest rank.

    ``buckets`` holds, per merge rank, a heap of the positions where that merge can start.
    ``words`` has one bit per rank in use, and ``top`` one bit per non-empty word.
    """
    rank_of = ranks.get
    if (whole := rank_of(piece)) is not None:
        return [whole]
    n = len(piece)
    after = list(range(1, n + 1))  # start of the next part; n ends the list
    before = list(range(-1, n))
    pair = [rank_of(piece[i:i + 2]) for i in range(n)]  # rank of merging a part with the next
    pair[n - 1] = None
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    top = 0
    for i, rank in enumerate(pair):
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                word = rank >> _WORD_BITS
                words[word] = words.get(word, 0) | 1 << (rank & _LOW)
                top |= 1 << word
    while top:
        word = (top & -top).bit_length() - 1
        bits = words[word]
        rank = word << _WORD_BITS | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[word] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
        if pair[i] != rank:
            continue  # stale: one of the two parts has been merged since
        gone = after[i]
        after[i] = end = after[gone]
        pair[gone] = None
        before[end] = i
        left = before[i]
        pair[i] = new = rank_of(piece[i:after[end]]) if end < n else None
        if left >= 0:
            pair[left] = other = rank_of(piece[left:end])
            changed = ((left, other), (i, new))
        else:
            changed = ((i, new),)
        for at, rank in changed:
            if rank is not None:
                if rank in buckets:
                    heappush(buckets[rank], at)
                else:
                    buckets[rank] = [at]
                    word = rank >> _WORD_BITS
                    words[word] = words.get(word, 0) | 1 << (rank & _LOW)
                    top |= 1 << word
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


def splitter():
    """A function from a text to its pre-tokens.

    ``re`` runs the pattern more than twice as fast as ``regex`` but knows no Unicode
    properties, so they are written out as ranges of the basic plane; a text with characters
    beyond it goes to ``regex``.
    """
    import regex

    plane = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))

    def ranges(kind: str) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}"
                       for run in regex.findall(kind + "+", plane))

    pattern = SPLIT.replace(r"\s+(?!\S)", r"[\s]+(?![^\s])").replace(r"|\s+", r"|[\s]+")
    pattern = pattern.replace(r" ?\p{L}+", r" ?[\p{L}]+").replace(r" ?\p{N}+", r" ?[\p{N}]+")
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(kind, ranges(kind))
    basic, full = re.compile(pattern).findall, regex.compile(SPLIT).findall

    def split(text: str) -> list[str]:
        in_plane = len(text.encode("utf-16-le")) == 2 * len(text)
        return basic(text) if in_plane else full(text)

    return split


def _merges(ranks: dict[bytes, int]) -> PairMerges:
    """Every pair of tokens that together are a token, whose rank is the pair's."""
    pairs = np.array([(left, right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                      if (left := ranks.get(token[:cut])) is not None
                      and (right := ranks.get(token[cut:])) is not None], np.int64).reshape(-1, 3)
    return PairMerges(*pairs.T, pairs[:, 2])


class Encoder(dict):
    """Packed ids of each pre-token; short ones are kept for the next time they occur."""

    def __init__(self, path: str) -> None:
        self.ranks = read_ranks(path)
        self.split = splitter()
        self.merges = _merges(self.ranks)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    def __missing__(self, piece: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in merge(piece.encode(), self.ranks))

    def learn(self, pieces: list[str]) -> None:
        """Keep the ids of new short pre-tokens, merged all at once."""
        written = [p.encode() for p in pieces]
        owner = np.repeat(np.arange(len(written)), [len(w) for w in written])
        tokens, place = self.merges.apply(
            self.bytes[np.frombuffer(b"".join(written), np.uint8)], owner)
        self.update(zip(pieces, packed_words(tokens, owner[place], len(pieces))))
        # A pre-token that is a token itself is not merged.
        self.update((p, self.ranks[w].to_bytes(4, "little")) for p, w in zip(pieces, written)
                    if w in self.ranks)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(t) for t in texts]
        if len(self) > _CACHED_PIECES:
            self.clear()
        new = [p for p in set().union(*split) - self.keys() if len(p) <= _CACHED_LENGTH]
        if new:
            self.learn(new)
        return [b"".join(map(self.__getitem__, pieces)) for pieces in split]


_open: dict[tuple[str, str], object] = {}


def _once(kind: str, path: str, make):
    """One vocabulary per worker process."""
    if (kind, path) not in _open:
        _open[kind, path] = make(path)
    return _open[kind, path]


def _tokens_by_rank(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text as packed little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of the rank file on every executor.  Null gives null, an
    empty text gives no ids.
    """
    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        encoder = _once("encode", vocabulary, Encoder)
        ids: list[bytes] = []
        part, held = [], 0
        for text in texts:
            part.append(text.as_py() or "")
            held += len(part[-1])
            if held > _CHARACTERS_AT_ONCE:
                ids += encoder.encode(part)
                part, held = [], 0
        return pa.array(ids + encoder.encode(part), pa.binary(), mask=texts.is_null().to_numpy(False))

    return encode_texts(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """Bytes of a text from its packed token ids; null gives null."""
    @F.arrow_udf("binary")
    def decode_ids(packed: pa.Array) -> pa.Array:
        tokens = _once("decode", vocabulary, _tokens_by_rank)
        return pa.array((None if x is None else b"".join(map(
            tokens.__getitem__, memoryview(x).cast("I"))) for x in
            (p.as_py() for p in packed)), pa.binary())

    return decode_ids(ids)


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every whole document and decode it again: token count and SHA-256 of the ids
    and of the decoded bytes.  A null text counts as empty."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = read(spark, folder, "documents").select(
        "doc_id", encode(text_or_empty(), vocabulary).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
