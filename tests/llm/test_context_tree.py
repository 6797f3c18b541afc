"""Context-tree scores against a plain context tree, and their word-frequency base against a plain count."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from finlake.llm import context_tree
from finlake.llm.context_tree import DEPTH, pack_grams, score_texts, unpack_grams

LEARNT = ["the cat sat on the mat", "The  mat\tsat", "", None, "the cat sat on the mat", "über den Hut 帽子"]
SCORED = ["the cat on the hat", "", None, "帽子 the", "zzz"]


def decisions(text):
    """Every bit of a text and its end, with the bytes before it and the bits before it in its byte."""
    data = b"\xfe" * DEPTH + text.encode() + b"\xff"
    for at in range(DEPTH, len(data)):
        bits = f"{data[at]:08b}"
        for i, bit in enumerate(bits):
            yield data[at - DEPTH:at], bits[:i], int(bit)


def plain_tree(texts):
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in texts:
        for context, before, bit in decisions(text):
            for start in range(DEPTH + 1):
                counts[context[start:], before][bit] += 1
                if start:
                    longer[context[start:], before].add((context[start - 1:], before))

    def estimate(node):
        zeros, ones = counts[node]
        return (math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi))

    def coded(node):
        if len(node[0]) == DEPTH:
            return estimate(node)
        alone, split = estimate(node), sum(coded(n) for n in longer[node])
        return max(alone, split) + math.log1p(math.exp(-abs(alone - split))) - math.log(2)

    def chance(context, before, bit):
        mixed, left = 0.0, 1.0
        for length in range(DEPTH + 1):
            node = context[DEPTH - length:], before
            zeros, ones = counts.get(node, (0, 0))
            here = ((zeros, ones)[bit] + 0.5) / (zeros + ones + 1)
            if length == DEPTH or (context[DEPTH - length - 1:], before) not in counts:
                return mixed + left * here
            own = math.exp(math.log(0.5) + estimate(node) - coded(node))
            mixed, left = mixed + left * own * here, left * (1 - own)

    return lambda text: sum(math.log10(chance(*d)) for d in decisions(text))


def test_scores_equal_a_plain_context_tree(spark):
    rows = [(i, text) for i, text in enumerate(LEARNT + SCORED)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < len(LEARNT))
    found = {r["doc_id"]: r for r in found.collect()}
    score = plain_tree([text or "" for text in LEARNT])
    words = lambda text: [*(text or "").encode().lower().split(), None]  # None: the end of a text
    known = Counter(w for text in LEARNT for w in words(text))
    assert len(found) == len(rows)
    for i, text in rows:
        assert found[i]["score"] == pytest.approx(score(text or ""), rel=1e-5)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10(
            (known[w] + 0.5) / (known.total() + 0.5 * (len(known) + 1))) for w in words(text)))
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (
            len(words(text)), sum(w in known for w in words(text)), known.total())


def test_reading_ngrams_takes_little_more_room_than_they_fill():
    grams = np.unique(np.random.default_rng(1).integers(0, 1 << 56, 1_000_000))
    table = pack_grams(0, grams, np.ones(len(grams), np.int64), 4)
    tracemalloc.start()
    found = unpack_grams(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.5 * found.nbytes
    assert np.array_equal(np.sort(found), grams)


def test_texts_of_many_pieces_get_the_sum_of_their_n_grams(monkeypatch):
    monkeypatch.setattr(context_tree, "_BYTES_AT_ONCE", 1000)  # so that long texts are cut
    rng = np.random.default_rng(5)
    texts = [bytes(rng.choice([97, 98, 195, 169], n).tolist()) for n in [*rng.integers(0, 9, 700), 2500, 999]]
    keys = [[int.from_bytes(whole[i:i + 7], "big") for i in range(len(text) + 1)]
            for text in texts for whole in [b"\xfe" * 6 + text + b"\xff"]]
    grams = np.unique(np.concatenate(keys))
    logs = -rng.integers(1, 90, len(grams)).astype(np.float32)
    value = dict(zip(grams.tolist(), logs.tolist()))
    order = np.argsort(context_tree._nearest_first(grams))
    answers = pa.table({"size": [len(grams)], "grams": [context_tree._pack(context_tree._nearest_first(grams)[order])],
                        "logs": [context_tree._pack(logs[order])]})
    got = context_tree._gram_scores(pa.table({"text": pa.array(texts, pa.binary())}), answers)
    assert got.tolist() == [sum(value[k] for k in text) for text in keys]
