"""Attention over passages: gradients, texts cut into blocks, and accuracy on texts left out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm import passage_quality as quality


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(2)
    weights = {k: v.astype(float) + 0.1 for k, v in quality.new_weights().items()}
    x, text = rng.random((7, quality.PATTERNS + 1)) / 9, np.array([0, 0, 0, 1, 2, 2, 2])
    good = np.array([1.0, 0.0, 1.0])

    def loss(w):
        encoded, _, _, weight = quality._encode(w, x)
        whole = np.stack([np.average(encoded[text == t], 0, weight[text == t]) for t in range(3)])
        p = quality._sigmoid(whole @ w["judge"] + w["bias"])
        return -np.mean(np.log(np.where(good == 1, p, 1 - p)))

    for name, found in quality.gradients(weights, x, text, good).items():
        at = tuple(rng.integers(0, n) for n in found.shape)
        moved = []
        for by in (1e-5, -1e-5):
            other = {k: v.copy() for k, v in weights.items()}
            other[name][at] += by
            moved.append(loss(other))
        assert found[at] == pytest.approx((moved[0] - moved[1]) / 2e-5, rel=1e-3, abs=1e-8), name


def test_a_text_counts_the_same_wherever_it_stands(monkeypatch):
    rng = np.random.default_rng(4)
    texts = [bytes(rng.integers(97, 110, n, np.uint8)) for n in (0, 1, 2, 3, 511, 512, 513, 514, 1024, 9000)]
    alone = [next(quality.passage_patterns([t]))[0] for t in texts]
    assert [len(a) for a in alone] == [1, 1, 1, 1, 1, 1, 2, 2, 2, 18]
    assert [a[:, :quality.PATTERNS].sum() for a in alone] == [max(len(t) - 2, 0) for t in texts]
    monkeypatch.setattr(quality, "_PIECE", 4 * quality.PASSAGE)
    found = list(quality.passage_patterns(texts))
    assert len(found) > 3
    counts, owner = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    for number, want in enumerate(alone):
        assert (counts[owner == number] == want).all()


def words(rng, n):
    """Invented prose of made-up words."""
    return " ".join("".join(rng.choice(list("aeinorstl"), rng.integers(2, 9))) for _ in range(n))


def test_finds_a_bad_passage_inside_a_good_text(spark):
    rng, rows = np.random.default_rng(6), []
    for i in range(400):
        text = words(rng, int(rng.integers(20, 400)))
        if i % 4 == 0:  # junk made up for the test
            half = len(text) // 2
            text = text[:half] + " " + " ".join(f"{w}$$$" for w in words(rng, 60).split()) + text[half:]
        rows.append((i, text, int(i % 4 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(docs.filter("doc_id < 300"))
    scored = docs.withColumn("score", quality.score(F.col("text"), model)).filter("doc_id >= 300").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in scored]) >= 0.97


def test_texts_and_labels_that_are_missing(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 0), (3, "a b", None), (3, "a b", 1)],
                                 "doc_id long, text string, label int")
    assert quality.train(docs.filter("label is null")) is None
    for model in (None, quality.train(docs)):
        scores = [r[0] for r in docs.select(quality.score(F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and len(scores) == 4
