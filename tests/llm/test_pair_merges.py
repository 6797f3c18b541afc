"""Merging many pre-tokens at once against merging each alone, under vocabularies made up for the test."""

import base64
import random
import tempfile

import numpy as np

from finlake.llm import byte_bpe


def test_many_at_once_equal_one_by_one(monkeypatch):
    rng, merge = random.Random(3), byte_bpe.merge
    monkeypatch.setattr(byte_bpe, "merge", None)  # short pre-tokens do without it
    for _ in range(30):
        # Longer tokens may have lower ranks than the shorter ones they are made of.
        longer = {"".join(rng.choice("aab") for _ in range(rng.randint(2, 5))).encode() for _ in range(15)}
        tokens = [bytes([b]) for b in range(256)] + rng.sample(sorted(longer), len(longer))
        with tempfile.NamedTemporaryFile("wb") as file:
            file.writelines(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens))
            file.flush()
            encoder = byte_bpe.Encoder(file.name)
        words = ["".join(rng.choice("aaab") for _ in range(rng.randint(1, 20))) for _ in range(200)]
        for word, ids in zip(words, encoder.encode(words)):
            assert np.frombuffer(ids, "<u4").tolist() == merge(word.encode(), encoder.ranks)
