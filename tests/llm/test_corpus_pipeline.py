"""The stages from documents to training sequences: what they keep, shuffle and leave on disk."""

import os

import pytest

import corpus_pipeline
from finlake.llm.lines import remove_repeated_lines
from finlake.session import checkpoint_root

COLUMNS = "doc_id long, text string, lang string, source string"


def sentence(n: int) -> str:
    return " ".join(f"word{n}x{i}" for i in range(14))


@pytest.fixture
def joins_by_hint_only(spark):
    """Joins broadcast a side only where the library asks for it, as with large tables."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_keeps_ids_without_shuffling_texts(spark, joins_by_hint_only):
    docs = [(i, sentence(i), "en", "a") for i in range(20)]
    # An id stays with all its rows if one of them is good; rows without an id go.
    docs += [(3, "too short", "en", "a"), (30, "too short", "en", "a"), (31, None, "en", "a"),
             (None, sentence(32), "en", "a"), (33, sentence(33), "en", None)]
    kept = corpus_pipeline.good_quality(spark, spark.createDataFrame(docs, COLUMNS), "")
    assert "SortMergeJoin" not in plan(kept)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        (d for d in docs if d[0] in {*range(20), 33}), key=str)


def test_near_duplicates_go_without_shuffling_texts(spark, joins_by_hint_only):
    docs = [(i, sentence(i % 15), "en", "a") for i in range(20)] + [(None, sentence(40), "en", "a")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(docs, COLUMNS), "")
    assert "SortMergeJoin" not in plan(kept)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(docs[:15] + docs[20:], key=str)


def test_line_removal_leaves_only_the_tables_that_its_result_reads(spark):
    work = os.path.join(checkpoint_root(spark).removeprefix("file:"), "finlake-work")
    before = set(os.listdir(work)) if os.path.exists(work) else set()
    docs = spark.createDataFrame([(i, f"{sentence(i % 3)}\n{sentence(i)}x") for i in range(9)],
                                 "doc_id long, text string")
    left = remove_repeated_lines(docs)
    assert sorted(name.rsplit("-", 1)[0] for name in set(os.listdir(work)) - before) == [
        "similar-lines", "unique-lines"]
    assert left.filter("n_removed > 0").count() > 0
