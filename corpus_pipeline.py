"""From raw documents to packed training sequences.

Stages run in order, each on everything that the one before it kept.  All but the last take and
return the columns of the documents table; each result is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm import language_id, lines, packing, quality, simhash
from finlake.llm.common import few, materialize, materialize_last, read


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the labelled ones show."""
    found = language_id.identify(F.col("text"), language_id.train(docs))
    accepted = "_".join(["accepted", *docs.columns])  # a name that no column has
    return docs.withColumn(accepted, found["accepted"]).filter(F.col(accepted)).drop(accepted)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and whose source is not rejected."""
    return quality.good_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; documents with nothing else left go."""
    left = lines.remove_repeated_lines(docs)
    return left.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(
        "row.*", "text").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    copies = materialize_last(lambda: simhash.near_duplicates(docs).filter(
        "doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(few(copies), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all remaining documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
