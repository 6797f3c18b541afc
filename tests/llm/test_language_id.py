"""Language identification by its accuracy on texts that it has not learnt from."""

import random

from pyspark.sql import functions as F

from finlake.llm.language_id import Identifier, predicted_languages, train


def test_held_out_documents_get_their_language(spark, sf001):
    found = predicted_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    assert found.filter("text is null and lang_pred <> 'und'").count() == 0
    right = found.filter("held_out and lang is not null and lang_pred <> 'und'").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_wrong_labels_do_not_let_other_languages_in():
    rng = random.Random(8)
    # Three made-up languages, each with syllables of its own from the same letters.
    syllables = [[a + b for a in "bdklmnrst" for b in "aeiou" if (ord(a) + ord(b)) % 3 == k] for k in range(3)]

    def text(language):
        return " ".join("".join(rng.choices(syllables[language], k=3)) for _ in range(rng.randint(20, 200)))

    learnt = {name: [text(k) for _ in range(150)] for k, name in enumerate("xy")}
    learnt["x"][10] = text(2)  # a wrong label among the texts that show what is usual
    learnt["y"][20] = text(0)
    identifier = Identifier(learnt)
    assert sum(identifier.identify([text(2) for _ in range(50)])[2]) == 0
    for k, name in enumerate("xy"):
        names, _, accepted = identifier.identify([text(k) for _ in range(50)])
        assert names == [name] * 50 and all(accepted)


def test_languages_with_only_long_texts_are_learnt(spark):
    rows = [(i, "some words " * 400 if i % 2 else "kurz", "long" if i % 2 else "short") for i in range(40)]
    identifier = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 8000)
    assert [m.name for m in identifier.models] == ["long", "short"]
