"""Shared parameters and helpers of the jobs that run over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finlake.schemas import NUMERIC_FEEDS, TEXT_FEEDS
from finlake.session import ensure_semantics
from finlake.sources.tables import read_table

# The clock of a run.  Jobs take it as a parameter so that results are repeatable.
RUN_DATE = dt.date(2026, 1, 1)
RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_semantics(spark)
    return read_table(spark, base, name)


def numeric_feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The seven numeric feed tables of a folder."""
    return {name: table(spark, base, name) for name, _ in NUMERIC_FEEDS}


def text_feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Transcripts and news of a folder."""
    return {name: table(spark, base, name) for name, _ in TEXT_FEEDS}
