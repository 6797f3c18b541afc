"""Load validation and data-quality reports: counts per table, fetch-batch checks,
repeated keys, restatements and missing fiscal periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.functions.columns import year_end
from finlake.operators.keys import first_per_key_counted
from finlake.sources.responses import body_kind, response_records

EXPECTED_YEARS = tuple(range(2020, 2026))
EXPECTED_PERIODS = ("Q1", "Q2", "Q3", "Q4", "FY")


def table_counts(spark: SparkSession, tables: Mapping[str, DataFrame],
                 names: Sequence[str]) -> DataFrame:
    """One row per named table with its row count; a missing table counts 0."""
    parts = []
    for name in names:
        df = tables.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "table_name STRING, row_count BIGINT"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def response_audit(responses: DataFrame) -> DataFrame:
    """Per (feed, batch_id): responses, ok, failed, empty and malformed bodies, records."""
    doc = F.try_parse_json(F.col("body"))
    object_elements = F.size(F.filter(
        F.try_variant_get(doc, "$", "array<variant>"),
        lambda e: F.schema_of_variant(e).startswith("OBJECT")))
    kind = body_kind(F.col("body"))
    empty = (kind == "scalar") | ((kind == "object") & (F.col("body").rlike(r"^\s*\{\s*\}\s*$")))
    empty = empty | ((kind == "array") & (object_elements == 0))
    kinds = responses.select(
        "response_id", "feed", "batch_id", (F.col("status") == 200).alias("_ok"),
        (kind == "malformed").alias("_malformed"), empty.alias("_empty"))
    records = response_records(responses).groupBy("response_id").agg(
        F.count(F.lit(1)).alias("_records"))
    j = kinds.join(records, "response_id", "left")
    ok = F.col("_ok")
    return j.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok"),
        F.count_if(~ok).alias("failed"),
        F.count_if(ok & F.col("_empty")).alias("empty"),
        F.count_if(ok & F.col("_malformed")).alias("malformed"),
        F.coalesce(F.sum(F.when(ok, F.col("_records"))), F.lit(0)).cast("bigint").alias("records"),
    )


def batches_without_ok(audit: DataFrame) -> DataFrame:
    """Fetch batches (per feed) in which no response succeeded."""
    return audit.filter(F.col("ok") == 0)


def _keyed(df: DataFrame, name: str) -> DataFrame:
    date = F.col("date")
    if name == "discounted_cash_flow":
        date = F.coalesce(F.col("date"), year_end(F.col("year")))
    return df.select("symbol", date.alias("date"), "ingest_seq")


def dedup_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and (symbol, date): the surviving first ingest_seq and the group size."""
    parts = []
    for name, df in tables.items():
        counted = first_per_key_counted(_keyed(df, name), ["symbol", "date"])
        parts.append(counted.select(F.lit(name).alias("table_name"), "symbol", "date",
                                    "ingest_seq", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restatement_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys (symbol, date) that arrived more than once, with the later arrivals whose
    measures differ from the first row (null equals null, NaN equals NaN).

    Two aggregations and no join: rows are first counted per (key, measure vector) --
    grouping treats null as null and NaN as NaN -- and then per key, where the vector
    group holding the first arrival gives the rows equal to it.
    """
    parts = []
    for name, df in tables.items():
        measures = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
        dated = df.filter(F.col("date").isNotNull())
        row = dated.select("symbol", "date", "ingest_seq",
                           F.array(*[F.col(m) for m in measures]).alias("_m"))
        by_vector = row.groupBy("symbol", "date", "_m").agg(
            F.min("ingest_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
        per_key = by_vector.groupBy("symbol", "date").agg(
            F.min("_first").alias("first_ingest_seq"),
            F.sum("_n").alias("rows"),
            F.min_by("_n", "_first").alias("_same"))
        per_key = per_key.filter(F.col("rows") >= 2)
        parts.append(per_key.select(
            F.lit(name).alias("table_name"), "symbol", "date", "first_ingest_seq",
            F.col("rows").cast("bigint"),
            (F.col("rows") - F.col("_same")).cast("bigint").alias("differing_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coverage_gaps(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Expected (fiscalyear, period) of 2020-2025 that a symbol's table does not hold."""
    grid = spark.createDataFrame([(y, p) for y in EXPECTED_YEARS for p in EXPECTED_PERIODS],
                                 "fiscalyear INT, period STRING")
    parts = []
    for name, df in tables.items():
        symbols = df.select("symbol").distinct()
        expected = symbols.crossJoin(F.broadcast(grid))
        present = df.select("symbol", "fiscalyear", "period").filter(
            F.col("fiscalyear").isNotNull() & F.col("period").isNotNull())
        missing = expected.join(present, ["symbol", "fiscalyear", "period"], "left_anti")
        parts.append(missing.select(F.lit(name).alias("table_name"), "symbol", "fiscalyear",
                                    "period"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
