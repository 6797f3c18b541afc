"""Packing of documents into fixed-length training sequences by best-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import read, text_or_empty
from finlake.llm.word_bpe import WordTokenizer

WINDOW = 2048
END_ID = 1
# One pool of pieces is sorted and packed at a time; it is bounded by tokens, not by documents.
POOL_TOKENS = 6_000_000
CARRIED_WINDOWS = 256
_BYTES_AT_ONCE = 8_000_000

PIECE = ("struct<doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>")

_tokenizers: dict[str, WordTokenizer] = {}


def word_ids(texts: pa.Array, vocabulary: str) -> Iterator[bytes | None]:
    """Packed little-endian unsigned 32-bit ids of texts under a ``tokenizers`` file whose
    vocabulary drops white space, so that words can be looked up one by one.

    Special tokens written in a text are ordinary text.  Null gives null.
    """
    if vocabulary not in _tokenizers:
        _tokenizers[vocabulary] = WordTokenizer(vocabulary)
    part, held = [], 0
    for text in texts.cast(pa.large_binary()):
        part.append(text.as_py())
        held += len(part[-1] or b"")
        if held > _BYTES_AT_ONCE:
            yield from _tokenizers[vocabulary].encode(part)
            part, held = [], 0
    yield from _tokenizers[vocabulary].encode(part)


class OpenWindows:
    """Windows that still have room, in a segment tree over remaining capacity.

    Leaf ``c`` counts the open windows with ``c`` free places and each inner node the
    windows below it, so the tightest window that fits is found in logarithmic time.
    """

    def __init__(self, window: int) -> None:
        self.size = 1 << window.bit_length()
        self.counts = [0] * (2 * self.size)
        self.windows: list[list[list]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, room: int, window: list) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def tightest(self, need: int) -> tuple[int, list] | None:
        """Remove and return the window with the least room of at least ``need``."""
        node = need + self.size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.windows[room].pop()

    def close(self, keep: int) -> Iterator[list]:
        """Give out all windows but the ``keep`` emptiest, tightest first."""
        for room, windows in enumerate(self.windows):
            while windows and self.counts[1] > keep:
                self._add(room, -1)
                yield windows.pop()


def best_fit(pieces: list[tuple], windows: OpenWindows, window: int) -> Iterator[list]:
    """Place pieces, longest first, each in the tightest window with room; yield full windows.

    A piece is a tuple that starts with its length.
    """
    for piece in sorted(pieces, key=lambda p: -p[0]):
        room, into = windows.tightest(piece[0]) or (window, [])
        into.append(piece)
        if room == piece[0]:
            yield into
        else:
            windows.put(room - piece[0], into)


def pack(tokens: DataFrame, window: int = WINDOW,
         read_ids: Callable[[pa.Array], Iterable[bytes | None]] = pa.Array.to_pylist) -> DataFrame:
    """Pack tokenized documents into sequences of at most ``window`` ids.

    ``tokens`` has ``doc_id`` and ``ids`` (packed 32-bit ids; null or empty ones have no
    piece), or in ``ids`` anything else that ``read_ids`` turns into them.  A document longer
    than the window is first cut into full windows and a rest.  Every task packs its own
    documents in pools of bounded size and carries the emptiest windows over to the next pool,
    so nothing is shuffled.  Returns one row per sequence: ``sequence_id``, ``input_ids`` (packed)
    and ``pieces`` with each piece's document, place in the document, length and offset in the
    sequence.
    """
    schema = pa.schema([("input_ids", pa.binary()), ("pieces", pa.list_(pa.struct([
        (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")])))])

    def as_batches(done: Iterator[list]) -> Iterator[pa.RecordBatch]:
        ids, places, held = [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(places, schema.field(1).type)], schema=schema)

        for pieces in done:
            offset, place = 0, []
            for length, doc, start, total, _ in pieces:
                place.append({"doc_id": doc, "start": start, "length": length,
                              "doc_tokens": total, "offset": offset})
                offset += length
            ids.append(b"".join(p[4] for p in pieces))
            places.append(place)
            held += offset
            if held >= POOL_TOKENS // 4:
                yield batch()
                ids, places, held = [], [], 0
        if ids:
            yield batch()

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        windows, pool, held = OpenWindows(window), [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0), read_ids(batch.column(1))):
                ids = ids or b""
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    piece = (length, doc.as_py(), start, total, ids[4 * start:4 * (start + length)])
                    if length == window:
                        yield [piece]
                    else:
                        pool.append(piece)
                        held += length
                if held >= POOL_TOKENS:
                    yield from best_fit(pool, windows, window)
                    yield from windows.close(CARRIED_WINDOWS)
                    pool, held = [], 0
        yield from best_fit(pool, windows, window)
        yield from windows.close(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return as_batches(windows_of(batches))

    return (tokens.select("doc_id", "ids")
            .mapInArrow(run, f"input_ids binary, pieces array<{PIECE}>")
            .select(F.monotonically_increasing_id().alias("sequence_id"), "input_ids", "pieces"))


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Tokenize whole texts (null: empty), end each with the end id, and pack them.

    Both happen in one pass, so that a task keeps a single Python process with one vocabulary.
    """
    end = END_ID.to_bytes(4, "little")

    def ended(texts: pa.Array) -> Iterator[bytes]:
        return (ids + end for ids in word_ids(texts, vocabulary))

    return pack(docs.select("doc_id", text_or_empty().alias("ids")), window, ended)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, with a checksum of its ids."""
    return sequences.select("sequence_id", "input_ids", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.start", "p.length",
        F.crc32(F.substring("input_ids", (F.col("p.offset") * 4 + 1).cast("int"),
                            (F.col("p.length") * 4).cast("int"))).alias("ids_crc32"),
        "p.doc_tokens", "sequence_id", "p.offset")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids and list every piece."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return piece_digests(pack_documents(read(spark, folder, "documents"), vocabulary))
