"""Folding typed feed tables into the two stores.

``financial_metrics`` holds one row per (symbol, date, metric_type) of the seven numeric
feeds with every measure of the row in ``metric_values MAP<STRING,DOUBLE>``;
``text_metrics`` holds one row per (symbol, date, metric_type) of transcripts and news.
The first arrival of a key wins; loading writes only keys the store does not hold yet,
so loading the same tables twice leaves the store as after the first load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.functions.columns import fiscal_quarter, year_end
from finlake.operators.keys import anti_join_keys, first_per_key
from finlake.schemas import (FINANCIAL_METRICS_DDL, NUMERIC_FEEDS, TEXT_FEEDS, TEXT_METRICS_DDL,
                             ddl_columns, struct_of)

STORE_KEY = ("symbol", "date", "metric_type")
FINANCIAL_COLUMNS = ddl_columns(FINANCIAL_METRICS_DDL)
TEXT_COLUMNS = ddl_columns(TEXT_METRICS_DDL)


def _or_null(df: DataFrame, name: str, dtype: str) -> Column:
    if name in df.columns:
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)


def measures_map(df: DataFrame) -> Column:
    """Every DOUBLE column of the frame by name, leaving out null and NaN values."""
    measures = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not measures:
        return F.create_map().cast("map<string,double>")
    pairs = []
    for m in measures:
        pairs += [F.lit(m), F.col(m)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull() & ~F.isnan(v))


def store_date(df: DataFrame, table: str) -> Column:
    """The store date of a feed row; a valuation row without a date takes 31 December of its year."""
    if table == "discounted_cash_flow":
        return F.coalesce(_or_null(df, "date", "date"), year_end(_or_null(df, "year", "string")))
    return _or_null(df, "date", "date")


def metric_rows(df: DataFrame, table: str, metric_type: str) -> DataFrame:
    """One feed table as store rows (before keeping the first row per key)."""
    return df.select(
        F.col("symbol"),
        store_date(df, table).alias("date"),
        F.lit(metric_type).alias("metric_type"),
        _or_null(df, "period", "string").alias("period"),
        _or_null(df, "fiscalyear", "int").alias("fiscalyear"),
        fiscal_quarter(_or_null(df, "period", "string")).alias("fiscalquarter"),
        _or_null(df, "reportedcurrency", "string").alias("reportedcurrency"),
        _or_null(df, "data_source", "string").alias("data_source"),
        measures_map(df).alias("metric_values"),
        F.col("ingest_seq"),
    )


def fold_metric_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Store rows of all numeric feeds present in ``tables``, with ``ingest_seq``, before the
    first-per-key rule."""
    parts = [metric_rows(tables[t], t, mt) for t, mt in NUMERIC_FEEDS if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_financial_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The numeric metric store computed from the feed tables: first arrival per key."""
    return first_per_key(fold_metric_rows(tables), STORE_KEY).select(*FINANCIAL_COLUMNS)


def _text_value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def metadata_map(df: DataFrame, excluded: set[str]) -> Column:
    """Every other column as text (dates as YYYY-MM-DD), leaving out null values."""
    names = [c for c in df.columns if c not in excluded]
    if not names:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for n in names:
        pairs += [F.lit(n), _text_value(df, n)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def text_rows(df: DataFrame, metric_type: str, run_date: dt.date) -> DataFrame:
    """Transcript or news rows as text-store rows (before keeping the first per key)."""
    run_day = F.lit(run_date).cast("date")
    if metric_type == "news":
        title, content = "title", "summary"
        raw_date = F.coalesce(_or_null(df, "publisheddate", "date"), _or_null(df, "date", "date"))
        excluded = {"ingest_seq", "symbol", "period", "fiscalyear", title, content,
                    "publisheddate", "date"}
    else:
        title, content = "title", "content"
        raw_date = _or_null(df, "date", "date")
        excluded = {"ingest_seq", "symbol", "period", "fiscalyear", title, content, "date"}
    day = F.coalesce(raw_date, run_day)
    return df.select(
        F.col("symbol"),
        day.alias("date"),
        F.lit(metric_type).alias("metric_type"),
        _or_null(df, "period", "string").alias("period"),
        F.coalesce(_or_null(df, "fiscalyear", "int"), F.year(day)).alias("fiscalyear"),
        fiscal_quarter(_or_null(df, "period", "string")).alias("fiscalquarter"),
        _or_null(df, title, "string").alias("title"),
        _or_null(df, content, "string").alias("content"),
        metadata_map(df, excluded).alias("metadata"),
        F.col("ingest_seq"),
    )


def fold_text_metrics(tables: Mapping[str, DataFrame], run_date: dt.date) -> DataFrame:
    """The text store computed from transcripts and news: first arrival per key.

    A row without a date takes ``run_date``, so at most one undated item per symbol and
    type survives.
    """
    parts = [text_rows(tables[t], mt, run_date) for t, mt in TEXT_FEEDS if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return first_per_key(out, STORE_KEY).select(*TEXT_COLUMNS)


def read_store(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A store written by :func:`append_new_keys`; empty with its schema if not written yet."""
    columns = ddl_columns(ddl)
    try:
        return spark.read.parquet(path).select(*columns)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], struct_of(ddl))


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, ddl: str,
                    keys=STORE_KEY, partition_by: str | None = "metric_type") -> None:
    """Append to the store at ``path`` the rows whose key it does not hold yet.

    Keys compare null-safe, so an undated key is also written once.  The store's file
    listing is fixed when the plan is built, so the append never reads its own output.
    """
    stored = read_store(spark, path, ddl)
    new_rows = anti_join_keys(rows, stored.select(*keys), keys)
    writer = new_rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
