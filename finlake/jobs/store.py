"""Jobs over the metric and text stores, each a function of (spark, tables folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.jobs.common import RUN_DATE, numeric_feeds, table, text_feeds
from finlake.operators import series
from finlake.operators.lookup import tiered_lookup
from finlake.operators.ratios import EV_FIELDS, enrich_metric_values, store_lookups
from finlake.operators.store import (FINANCIAL_COLUMNS, TEXT_COLUMNS, append_new_keys,
                                     fold_financial_metrics, fold_text_metrics, read_store)
from finlake.schemas import FINANCIAL_METRICS_DDL, NUMERIC_FEEDS, TEXT_METRICS_DDL
from finlake.session import work_dir
from finlake.sources.files import export_metric_store_csv, read_metric_store_csv
from finlake.operators.keys import first_per_key


def metric_store(spark: SparkSession, base: str) -> DataFrame:
    """The numeric metric store of the feed tables in ``base`` (computed, not written)."""
    return fold_financial_metrics(numeric_feeds(spark, base))


def load_financial_metrics(spark: SparkSession, base: str, store_path: str) -> DataFrame:
    """Fold the numeric feeds of ``base`` into the store at ``store_path``, partitioned by
    metric type, writing only keys it does not hold; returns the store."""
    append_new_keys(spark, metric_store(spark, base), store_path, FINANCIAL_METRICS_DDL)
    return read_store(spark, store_path, FINANCIAL_METRICS_DDL)


def fold_financial_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Fold the seven numeric feeds into a newly written metric store and return it."""
    return load_financial_metrics(spark, base, work_dir(spark, "financial_metrics"))


def load_text_metrics(spark: SparkSession, base: str, store_path: str,
                      run_date: dt.date = RUN_DATE) -> DataFrame:
    """Fold transcripts and news of ``base`` into the text store at ``store_path``."""
    rows = fold_text_metrics(text_feeds(spark, base), run_date)
    append_new_keys(spark, rows, store_path, TEXT_METRICS_DDL)
    return read_store(spark, store_path, TEXT_METRICS_DDL)


def fold_text_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Fold transcripts and news into a newly written text store and return it."""
    return load_text_metrics(spark, base, work_dir(spark, "text_metrics"))


def latest_metric(spark: SparkSession, base: str) -> DataFrame:
    """The most recent store row per symbol and metric type."""
    return series.latest_metric(metric_store(spark, base))


def companies(spark: SparkSession, base: str) -> DataFrame:
    """Distinct symbols of the numeric feeds, that is of the metric store."""
    parts = [table(spark, base, name).select("symbol") for name, _ in NUMERIC_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def metric_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct metric names per metric type with the number of store rows carrying each."""
    return series.metric_names(metric_store(spark, base))


def financials(spark: SparkSession, base: str, metric_type: str = "income", year: int = 2024,
               quarter: str | None = None) -> DataFrame:
    """Store rows of one metric type and fiscal year (optionally one period)."""
    return series.financials(metric_store(spark, base), metric_type, year, quarter)


def time_series(spark: SparkSession, base: str,
                metrics=("revenue", "netincome", "ebitda"), start_year: int = 2020,
                end_year: int = 2025, period: str = "quarter") -> DataFrame:
    """Quarterly points of chosen metrics per company, merging metric types on a date."""
    return series.time_series(metric_store(spark, base), metrics, start_year, end_year, period)


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The most recent value of every metric per symbol and metric type."""
    return series.latest_snapshot(metric_store(spark, base))


def metric_points(spark: SparkSession, base: str) -> DataFrame:
    """The metric store unpivoted into one row per metric value."""
    return series.metric_points(metric_store(spark, base))


def export_metric_store(spark: SparkSession, base: str) -> DataFrame:
    """Export the metric store as CSV with JSON-text maps and read it back."""
    folder = work_dir(spark, "metric_store_csv")
    export_metric_store_csv(metric_store(spark, base), folder)
    return read_metric_store_csv(spark, folder)


def _statement_probes(spark: SparkSession, base: str, name: str) -> DataFrame:
    t = table(spark, base, name).filter(F.col("date").isNotNull())
    return first_per_key(t, ["symbol", "date"])


def tiered_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """One enterprise-value row per income statement key: same day, month or year."""
    probes = _statement_probes(spark, base, "income_statements").select("symbol", "date")
    ev = table(spark, base, "enterprise_values")
    return tiered_lookup(probes, ev, ["enterprisevalue", "addtotaldebt", "marketcapitalization",
                                      "numberofshares"])


def valuation_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Enterprise value, debt, market value and share counts looked up for each statement
    and ratio row of the store, plus diluted shares from the valuation table."""
    store = metric_store(spark, base).filter(
        F.col("metric_type").isin("income", "balance", "cash_flow", "ratio")
        & F.col("date").isNotNull())
    looked = store_lookups(store.select("symbol", "date", "metric_type"),
                           table(spark, base, "enterprise_values"),
                           table(spark, base, "discounted_cash_flow"))
    return looked.select("symbol", "date", "metric_type", "enterprisevalue", "addtotaldebt",
                         "marketcapitalization", "numberofshares", "dilutedsharesoutstanding")


def enrich_financial_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The metric store with derived valuation, coverage and leverage metrics added to the
    income, balance, cash-flow and ratio rows."""
    return enrich_metric_values(metric_store(spark, base),
                                table(spark, base, "enterprise_values"),
                                table(spark, base, "discounted_cash_flow"))




# Reference SQL (DuckDB) for the distinct companies of the metric store.
COMPANIES_SQL = """
SELECT DISTINCT symbol FROM (
  SELECT symbol FROM income_statements UNION ALL SELECT symbol FROM balance_sheets
  UNION ALL SELECT symbol FROM cash_flow_statements UNION ALL SELECT symbol FROM financial_ratios
  UNION ALL SELECT symbol FROM analyst_estimates UNION ALL SELECT symbol FROM enterprise_values
  UNION ALL SELECT symbol FROM discounted_cash_flow)
"""

# Reference SQL (DuckDB) for the tiered enterprise-value lookup of income statements.
TIERED_LOOKUP_SQL = """
WITH p AS (
  SELECT symbol, date FROM (
    SELECT symbol, date, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) AS rn
    FROM income_statements WHERE date IS NOT NULL) WHERE rn = 1),
j AS (
  SELECT p.symbol, p.date, c.ingest_seq AS lookup_ingest_seq,
         (CASE WHEN lower(CAST(c.enterprisevalue AS VARCHAR)) = 'nan' THEN NULL ELSE c.enterprisevalue END) AS enterprisevalue,
         (CASE WHEN lower(CAST(c.addtotaldebt AS VARCHAR)) = 'nan' THEN NULL ELSE c.addtotaldebt END) AS addtotaldebt,
         (CASE WHEN lower(CAST(c.marketcapitalization AS VARCHAR)) = 'nan' THEN NULL ELSE c.marketcapitalization END) AS marketcapitalization,
         (CASE WHEN lower(CAST(c.numberofshares AS VARCHAR)) = 'nan' THEN NULL ELSE c.numberofshares END) AS numberofshares,
         CASE WHEN c.date IS NULL THEN 3 WHEN c.date = p.date THEN 0
              WHEN date_trunc('month', c.date) = date_trunc('month', p.date) THEN 1 ELSE 2 END
           AS tier_no
  FROM p LEFT JOIN enterprise_values c
    ON c.symbol = p.symbol AND c.date IS NOT NULL AND year(c.date) = year(p.date)),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                   ORDER BY tier_no, lookup_ingest_seq) AS rn FROM j)
SELECT symbol, date, ['day', 'month', 'year', 'none'][tier_no + 1] AS tier, lookup_ingest_seq,
       enterprisevalue, addtotaldebt, marketcapitalization, numberofshares
FROM r WHERE rn = 1
"""


def _points_sql(table_name: str, metric_type: str) -> str:
    from finlake.schemas import TABLE_DDL, ddl_types

    doubles = [c for c, kind in ddl_types(TABLE_DDL[table_name]).items() if kind == "DOUBLE"]
    day = "date"
    if table_name == "discounted_cash_flow":
        day = "coalesce(date, make_date(TRY_CAST(year AS INTEGER), 12, 31))"
    cols = ", ".join(doubles)
    return f"""
SELECT symbol, date, '{metric_type}' AS metric_type, metric, value FROM (
  UNPIVOT (SELECT symbol, date, {cols} FROM (
             SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) AS rn
             FROM (SELECT * EXCLUDE (date), {day} AS date FROM {table_name})) WHERE rn = 1)
  ON {cols} INTO NAME metric VALUE value)
WHERE lower(CAST(value AS VARCHAR)) <> 'nan'"""


# Reference SQL (DuckDB) for the metric store unpivoted into one row per metric value.
METRIC_POINTS_SQL = " UNION ALL ".join(_points_sql(t, mt) for t, mt in NUMERIC_FEEDS)

# Reference SQL (DuckDB) for the latest value of every metric.
LATEST_SNAPSHOT_SQL = f"""
WITH p AS ({METRIC_POINTS_SQL})
SELECT symbol, metric_type, metric, max(date) AS date, arg_max(value, date) AS value
FROM p WHERE date IS NOT NULL GROUP BY symbol, metric_type, metric
"""

# Reference SQL (DuckDB) for the metric names per metric type.
METRIC_NAMES_SQL = f"""
WITH p AS ({METRIC_POINTS_SQL})
SELECT metric_type, metric, count(*) AS rows FROM p GROUP BY metric_type, metric
"""
