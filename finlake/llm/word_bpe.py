"""Token ids of words under a vocabulary file of the ``tokenizers`` library that drops white space.

Every distinct word of a batch of texts is cut into its runs of letters, numbers and other signs, and the
distinct ones of these are merged many at once, in rounds.  Words with apostrophes or with characters beyond
the Latin ones, and long ones, are left to the library, whose results the rounds equal.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from finlake.llm.pair_merges import PairMerges

LATIN = 0x180  # characters below have one lower-case form each, of the same size, but for the one left out here
DOTTED_I = "İ"
LONGEST = 64  # bytes of a word that is merged in rounds
REMEMBERED = 120_000  # words that were left to the library
LETTER, NUMBER, OTHER, LEFT_OUT = range(4)


def _letters_of_bytes() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _kind(letter: str) -> int:
    """How the split pattern treats a character: but for its apostrophes, it puts letters together, and
    other signs, and leaves each number character alone."""
    if letter in ("'", DOTTED_I) or regex.match(r"\s", letter):
        return LEFT_OUT
    return LETTER if regex.match(r"\p{L}", letter) else NUMBER if regex.match(r"\p{N}", letter) else OTHER


def _bytes_and_ends(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, and where each word begins and the last one ends."""
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset:words.offset + len(words) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


class WordTokenizer:
    """Ids of the words of texts; those that the library found are remembered up to a bound."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(vocabulary)
        self.library.encode_special_tokens = True
        with open(vocabulary, encoding="utf-8") as file:
            made = json.load(file)
        model, end = made["model"], made["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        self.kinds = np.array([_kind(chr(c)) for c in range(LATIN)], np.uint8)
        # By a character's first byte; characters of two bytes are looked up by their number.
        self.kinds_of_bytes = np.append(self.kinds[:128], np.full(128, LEFT_OUT, np.uint8))
        letters = _letters_of_bytes()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + end] for c in letters], np.int64)
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        self.merges = PairMerges(*pairs.T, np.arange(len(pairs)))
        self.known: dict[bytes, bytes] = {}

    def merge(self, parts: pa.Array) -> pa.Array:
        """Packed ids of lower-case runs of letters or other signs."""
        text, ends = _bytes_and_ends(parts)
        tokens, part = self.inner[text], np.repeat(np.arange(len(parts)), np.diff(ends))
        tokens[ends[1:] - 1] = self.last[text[ends[1:] - 1]]
        tokens, place = self.merges.apply(tokens, part)
        count = np.bincount(part[place], minlength=len(parts))
        return _binary(tokens.astype("<u4"), 4 * np.append(0, np.cumsum(count)))

    def _by_library(self, words: list[bytes]) -> pa.Array:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, (np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(
            [w.decode() for w in new], add_special_tokens=False))))
        return pa.array([self.known[w] for w in words], pa.large_binary())

    def _ids(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Packed ids of distinct words in another order, and each word's place there."""
        text, ends = _bytes_and_ends(words)
        kind = self.kinds_of_bytes[text]
        two = np.flatnonzero((text >= 0xC2) & (text < 0xC0 + (LATIN >> 6)))
        kind[two] = kind[two + 1] = self.kinds[(text[two] & 31).astype(int) << 6 | text[two + 1] & 63]
        left_out = np.append(0, np.cumsum(kind == LEFT_OUT))[ends]
        size = np.diff(ends)
        simple = (np.diff(left_out) == 0) & (size <= LONGEST)
        place = np.where(simple, np.cumsum(simple), np.cumsum(~simple) + simple.sum()) - 1
        kept = np.repeat(simple, size)
        text, kind, ends = text[kept], kind[kept], np.append(0, np.cumsum(size[simple]))
        starts = np.append(True, kind[1:] != kind[:-1])[:len(kind)] | (kind == NUMBER) & (text & 0xC0 != 0x80)
        starts[ends[:-1][size[simple] > 0]] = True
        lower = np.frombuffer(text.tobytes().decode().lower().encode(), np.uint8)
        parts = _binary(lower, np.append(np.flatnonzero(starts), len(text))).dictionary_encode()
        ids, cuts = _bytes_and_ends(self.merge(parts.dictionary).take(parts.indices))
        made = _binary(ids, cuts[np.append(0, np.cumsum(starts))[ends]])
        rest = words.filter(pa.array(~simple)).cast(pa.large_binary()).to_pylist()
        return pa.concat_arrays([made, self._by_library(rest)]), place

    def encode(self, texts: list[bytes | None]) -> list[bytes | None]:
        """Packed little-endian unsigned 32-bit ids of each text; null stays null."""
        split = pc.ascii_split_whitespace(pa.array([t or b"" for t in texts], pa.large_binary()).cast(
            pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids, place = self._ids(words.dictionary)
        ids, ends = _bytes_and_ends(ids.take(pa.array(place[words.indices.to_numpy()])))
        cuts, packed = ends[split.offsets.to_numpy()].tolist(), memoryview(ids)
        return [None if t is None else bytes(packed[a:b]) for t, a, b in zip(texts, cuts[:-1], cuts[1:])]
