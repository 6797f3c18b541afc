"""Language identification by interpolated Kneser-Ney character models.

Every language has a 4-gram character model, kept as sorted arrays of packed n-grams with
their interpolated log probabilities and back-off weights.  A text gets the language with the
lowest cross-entropy per character.  A text whose cross-entropy is far above what documents of
its best language show, given its length, is rejected.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import read, remainder_of_id

ORDER = 4
# Bound of the training sample in characters, over all languages together.
SAMPLE_CHARACTERS = 6_000_000
UNKNOWN = "und"
REJECT_MARGIN = 1.5
# Deviations above this quantile of the calibration texts may come from wrong labels.
USUAL = 0.95
_CHARACTERS_AT_ONCE = 500_000
# Letters have 16-bit numbers; those beyond the most frequent ones count as unknown letters.
_LETTERS = 65_000


@dataclass
class Model:
    """One language: per order the sorted n-grams with log probabilities, and the sorted
    contexts with back-off weights; cross-entropy expected of its documents."""

    name: str
    grams: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    floor: float
    mean: float = 0.0
    spread: float = 1.0
    noise: float = 1.0
    limit: float = np.inf

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """Natural log probability of the last character of each packed 4-gram."""
        out = np.zeros(len(keys))
        open_ = np.arange(len(keys))
        for n in range(ORDER, 0, -1):
            gram = keys[open_] & _mask(n)
            at = np.searchsorted(self.grams[n - 1], gram).clip(max=len(self.grams[n - 1]) - 1)
            hit = self.grams[n - 1][at] == gram
            out[open_[hit]] += self.scores[n - 1][at[hit]]
            open_, gram = open_[~hit], gram[~hit]
            if n == 1:
                out[open_] += self.floor
            elif len(open_):
                context = gram >> np.uint64(16)
                at = np.searchsorted(self.contexts[n - 1], context).clip(
                    max=len(self.contexts[n - 1]) - 1)
                seen = self.contexts[n - 1][at] == context
                out[open_[seen]] += self.backoffs[n - 1][at[seen]]
        return out


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << 16 * n) - 1)


class Alphabet:
    """Characters as 16-bit numbers: 0 for all that is not a letter, 1 for unknown letters."""

    def __init__(self, letters: str) -> None:
        self.numbers = np.zeros(0x110000, np.uint16)
        self.letters = letters

    def fill(self) -> "Alphabet":
        if not self.numbers[-1] and not self.numbers.any():
            self.numbers[[c for c in range(0x110000) if chr(c).isalpha()]] = 1
            for number, letter in enumerate(self.letters, 2):
                self.numbers[ord(letter)] = number
        return self

    def __getstate__(self) -> dict:
        return {"letters": self.letters}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["letters"])

    def keys(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed 4-grams of all texts in a row, which of them count, and where texts end.

        Counted are letters and the ends of words.
        """
        low = [t.lower() + "   " for t in texts]
        ends = np.cumsum([len(t) for t in low])
        chars = self.numbers[np.frombuffer("".join(["   ", *low]).encode(
            "utf-32-le", "surrogatepass"), np.uint32)]
        keys = np.zeros(len(chars) - 3, np.uint64)
        for back in (3, 2, 1, 0):
            keys = keys << np.uint64(16) | chars[3 - back:len(chars) - back]
        return keys, (chars[3:] != 0) | (chars[2:-1] != 0), ends


def fit(name: str, keys: np.ndarray) -> Model:
    """Interpolated Kneser-Ney estimates from the packed 4-grams of a language's sample."""
    grams, counts = np.unique(keys, return_counts=True)
    levels = {ORDER: (grams, counts)}
    for n in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before them
        levels[n] = np.unique(levels[n + 1][0] & _mask(n), return_counts=True)
    characters = len(levels[1][0]) + 1
    model = Model(name, [], [], [], [], -np.log(characters))
    lower = None
    for n in range(1, ORDER + 1):
        grams, counts = levels[n]
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        contexts, at, kinds = np.unique(grams >> np.uint64(16), return_inverse=True,
                                        return_counts=True)
        total = np.bincount(at, counts)
        weight = discount * kinds / total
        below = 1 / characters if lower is None else lower[np.searchsorted(
            levels[n - 1][0], grams & _mask(n - 1))]
        lower = (counts - discount) / total[at] + weight[at] * below
        model.grams.append(grams)
        model.scores.append(np.log(lower))
        model.contexts.append(contexts)
        model.backoffs.append(np.log(weight))
        if n == 1:
            model.floor = float(np.log(weight[0] / characters))
    return model


class Identifier:
    """The models of all languages; plain data that is sent to the executors."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        seen = Counter()
        for own in texts.values():
            for text in own:
                seen.update(text.lower())
        letters = [c for c, _ in seen.most_common() if c.isalpha()]
        self.alphabet = Alphabet("".join(sorted(letters[:_LETTERS]))).fill()
        self.models, held = [], []
        for name, own in sorted(texts.items()):
            # One text in five is kept back to learn which cross-entropy is usual.
            kept = own[::5] if len(own) > 5 else own
            learnt = [t for i, t in enumerate(own) if i % 5] if len(own) > 5 else own
            keys, counted, _ = self.alphabet.keys(learnt)
            if counted.any():
                self.models.append(fit(name, keys[counted]))
                held.append(kept)
        for model, kept in zip(self.models, held):
            self._calibrate(model, kept)

    def _calibrate(self, model: Model, texts: list[str]) -> None:
        """Learn which cross-entropy is usual, although some of the texts may be in another language."""
        keys, counted, ends = self.alphabet.keys(texts)
        coded = pc.dictionary_encode(pa.array(keys))
        grams, at = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        n = _sums(counted, ends)

        def losses(m: Model) -> np.ndarray:
            return np.where(counted, -m.log_probability(grams)[at], 0)

        loss = losses(model)
        total = _sums(loss, ends)
        own = n > 0
        fits = own & (total <= np.min([_sums(losses(m), ends) for m in self.models], axis=0) + 1e-6)
        own = fits if fits.any() else own
        if not own.any():
            return
        n, mean, squares = n[own], total[own] / n[own], _sums(loss ** 2, ends)[own]
        model.mean = float(np.median(mean))
        off = np.abs(mean - model.mean)
        near = off <= np.median(off)
        # Neighbouring characters are not independent.
        model.noise = 4 * float((squares - n * mean ** 2)[near].sum() / n[near].sum())
        # The median of a squared normal deviate is 0.455.
        model.spread = max(float(np.median(off ** 2 - 0.455 * model.noise / n)) / 0.455, 0.0) + 1e-4
        z = (mean - model.mean) / np.sqrt(model.spread + model.noise / n)
        model.limit = REJECT_MARGIN * max(float(np.quantile(z, USUAL, method="lower")), 5.0)

    def identify(self, texts: list[str | None]) -> tuple[list, list, list]:
        """Language, score from 0 to 1, and whether the text is accepted, for each text."""
        keys, counted, ends = self.alphabet.fill().keys([t or "" for t in texts])
        n = _sums(counted, ends)
        coded = pc.dictionary_encode(pa.array(keys))
        grams, at = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        if not self.models:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        loss = np.stack([_sums(np.where(counted, -m.log_probability(grams)[at], 0), ends)
                         for m in self.models]) / np.maximum(n, 1)
        best = loss.argmin(0)
        lead = np.exp(-(loss - loss.min(0)) * np.minimum(n, 100))
        score = 1 / lead.sum(0)
        picked = [np.array([getattr(m, k) for m in self.models])[best]
                  for k in ("mean", "spread", "noise", "limit")]
        z = (loss.min(0) - picked[0]) / np.sqrt(picked[1] + picked[2] / np.maximum(n, 1))
        names = [self.models[b].name if k else UNKNOWN for b, k in zip(best, n)]
        return names, np.where(n > 0, score, 0.0).tolist(), ((n > 0) & (z <= picked[3])).tolist()


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[
        np.concatenate([[0], ends])])


def train(labelled: DataFrame, characters: int = SAMPLE_CHARACTERS) -> Identifier:
    """Fit the models on a bounded sample of rows with ``doc_id``, ``text`` and ``lang``.

    Each language gets an equal share of ``characters``; its documents are drawn by the hash
    of their id, and of long ones a piece from the middle is taken.  Rows with null text or language are ignored.
    """
    rows = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    count = rows.agg(F.count_distinct("lang")).first()[0]
    if not count:
        return Identifier({})
    share = characters // count
    # Pieces are small enough for a share to hold many of them.
    most, length = max(share // 16, 1), F.char_length("text")
    start = F.greatest(F.floor((length - most) / 2), F.lit(0)).cast("int") + 1
    rows = rows.withColumn("text", F.substring("text", start, F.lit(most)))
    languages = rows.groupBy("lang").agg(F.sum(F.char_length("text")).alias("size")).collect()
    drawn = F.lit(False)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    for row in languages:
        drawn |= (F.col("lang") == row["lang"]) & (place < share / max(row["size"], 1))
    sample: dict[str, list[str]] = {}
    for row in rows.filter(drawn).orderBy("doc_id").select(
            "lang", "text").toLocalIterator():
        sample.setdefault(row["lang"], []).append(row["text"])
    return Identifier(sample)


def identify(text: Column, identifier: Identifier) -> Column:
    """``struct<lang, score, accepted>`` of a whole text.

    Null texts and those without a letter are ``und`` with score 0, and not accepted.
    """
    import pickle

    models = pickle.dumps(identifier)
    cache: list[Identifier] = []

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def identify_texts(texts: pa.Array) -> pa.Array:
        if not cache:
            cache.append(pickle.loads(models))
        found: tuple[list, list, list] = [], [], []
        part, held = [], 0
        for text in texts:
            part.append(text.as_py())
            held += len(part[-1] or "")
            if held > _CHARACTERS_AT_ONCE:
                for out, new in zip(found, cache[0].identify(part)):
                    out += new
                part, held = [], 0
        if part:
            for out, new in zip(found, cache[0].identify(part)):
                out += new
        return pa.StructArray.from_arrays(
            [pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()),
             pa.array(found[2], pa.bool_())], ["lang", "score", "accepted"])

    return identify_texts(text)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them, by a hash of the id, is held out."""
    docs = read(spark, folder, "documents")
    held_out = remainder_of_id("doc_id", 3) == 1
    identifier = train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       identify(F.col("text"), identifier).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        "found.accepted")
