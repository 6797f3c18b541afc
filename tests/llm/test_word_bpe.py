"""Ids of words against the public library, on odd texts made up for the test."""

import os
import random

import numpy as np

from finlake.llm import word_bpe


def test_ids_equal_those_of_the_library(monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 500)  # so that words are forgotten and come back
    made = word_bpe.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(1)
    signs = "aAbBsStTrReEvVmMlLdDnio''''  \n\t019.,!-_é Éß½²ªÀ\xa0\x85\xad\x1c\x1fİıſ漢ǅ\0"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(4000)]
    texts += ["a" * n for n in range(80)] + ["ab" * n for n in range(40)] + ["<|endoftext|> x", "", " \n"]
    want = [np.array(e.ids, "<u4").tobytes()
            for e in made.library.encode_batch_fast(texts, add_special_tokens=False)]
    for start in range(0, len(texts), 300):
        assert made.encode([t.encode() for t in texts[start:start + 300]]) == want[start:start + 300]
    assert made.encode([None, b"", b"a"]) == [None, b"", want[4001]]


def test_letters_whose_lower_case_is_beyond_the_latin_ones():
    made = word_bpe.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Ɓa Ⱥb", "ŸŸ Ża2½x", "Ɏ"]
    want = [np.array(made.library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert made.encode([t.encode() for t in texts]) == want
