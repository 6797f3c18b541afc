"""Validation and data-quality jobs, functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.columns import fiscal_quarter as quarter_of
from finlake.jobs.common import table
from finlake.operators import audit
from finlake.schemas import ALL_TABLES, NUMERIC_FEEDS, STATEMENT_TABLES, TEXT_FEEDS
from finlake.sources.tables import read_if_stored, table_path


def _existing(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    found = {name: read_if_stored(spark, table_path(base, name)) for name in names}
    return {name: df for name, df in found.items() if df is not None}


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every feed table, the peer graph and the response archive."""
    return audit.table_counts(spark, _existing(spark, base, ALL_TABLES), ALL_TABLES)


def response_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and fetch batch: responses, failures, empty and malformed bodies, records."""
    return audit.response_audit(table(spark, base, "api_responses"))


def check_fetch_batches(spark: SparkSession, base: str) -> DataFrame:
    """The response audit, failing when a fetch batch of a feed has no successful response."""
    report = response_audit(spark, base)
    bad = audit.batches_without_ok(report).limit(20).collect()
    if bad:
        listed = ", ".join(f"{r['feed']}/{r['batch_id']}" for r in bad)
        raise RuntimeError(f"fetch batches without a successful response: {listed}")
    return report


DEDUP_TABLES = tuple(t for t, _ in NUMERIC_FEEDS) + tuple(t for t, _ in TEXT_FEEDS)


def dedup_first(spark: SparkSession, base: str) -> DataFrame:
    """Per staged table and (symbol, date): the surviving first row and the group size."""
    return audit.dedup_report({t: table(spark, base, t) for t in DEDUP_TABLES})


def restatement_audit(spark: SparkSession, base: str) -> DataFrame:
    """Statement keys that arrived more than once and their differing later arrivals."""
    return audit.restatement_audit({t: table(spark, base, t) for t in STATEMENT_TABLES})


def coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Fiscal periods of 2020-2025 missing from each company's statement tables."""
    names = ("income_statements", "balance_sheets", "cash_flow_statements")
    return audit.coverage_gaps(spark, {t: table(spark, base, t) for t in names})


PERIOD_TABLES = ("income_statements", "balance_sheets", "cash_flow_statements",
                 "financial_ratios", "analyst_estimates", "earnings_transcripts")


def fiscal_quarter(spark: SparkSession, base: str) -> DataFrame:
    """Every period label of the staged feeds with its fiscal quarter and row count."""
    parts = [table(spark, base, t).select("period") for t in PERIOD_TABLES]
    labels = parts[0]
    for p in parts[1:]:
        labels = labels.unionByName(p)
    counted = labels.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("period", quarter_of("period").alias("fiscalquarter"), "rows")


# Reference SQL (DuckDB) for the period labels and their fiscal quarters.
FISCAL_QUARTER_SQL = """
SELECT period,
       CASE WHEN regexp_matches(period, '^Q[0-9]') THEN CAST(substr(period, 2, 1) AS INTEGER) END
         AS fiscalquarter,
       count(*) AS rows
FROM (SELECT period FROM income_statements UNION ALL SELECT period FROM balance_sheets
      UNION ALL SELECT period FROM cash_flow_statements UNION ALL SELECT period FROM financial_ratios
      UNION ALL SELECT period FROM analyst_estimates UNION ALL SELECT period FROM earnings_transcripts)
GROUP BY period
"""

# Reference SQL (DuckDB) for the first row per (symbol, date) of every staged table.
DEDUP_FIRST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, symbol, {d} AS date, min(ingest_seq) AS ingest_seq, "
    f"count(*) AS rows FROM {t} GROUP BY symbol, {d}"
    for t, d in [("income_statements", "date"), ("balance_sheets", "date"),
                 ("cash_flow_statements", "date"), ("financial_ratios", "date"),
                 ("analyst_estimates", "date"), ("enterprise_values", "date"),
                 ("discounted_cash_flow",
                  "coalesce(date, make_date(TRY_CAST(year AS INTEGER), 12, 31))"),
                 ("earnings_transcripts", "date"), ("company_news", "date")])

# Reference SQL (DuckDB) for the row counts of every table.
TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["income_statements", "balance_sheets", "cash_flow_statements", "financial_ratios",
              "analyst_estimates", "enterprise_values", "discounted_cash_flow",
              "earnings_transcripts", "company_news", "price_target_news", "stock_peers",
              "api_responses"])

# Reference SQL (DuckDB) for the fiscal periods missing from statement tables.
COVERAGE_GAPS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, s.symbol, y.fiscalyear, p.period
        FROM (SELECT DISTINCT symbol FROM {t}) s
        CROSS JOIN (SELECT CAST(range AS INTEGER) AS fiscalyear FROM range(2020, 2026)) y
        CROSS JOIN (VALUES ('Q1'), ('Q2'), ('Q3'), ('Q4'), ('FY')) p(period)
        WHERE NOT EXISTS (SELECT 1 FROM {t} x WHERE x.symbol = s.symbol
                          AND x.fiscalyear = y.fiscalyear AND x.period = p.period)"""
    for t in ["income_statements", "balance_sheets", "cash_flow_statements"])


def _restatement_sql(name: str) -> str:
    from finlake.schemas import TABLE_DDL, ddl_types

    measures = [c for c, kind in ddl_types(TABLE_DDL[name]).items() if kind == "DOUBLE"]
    differs = " OR ".join(f"t.{m} IS DISTINCT FROM f.{m}" for m in measures)
    return f"""
SELECT '{name}' AS table_name, f.symbol, f.date, f.ingest_seq AS first_ingest_seq, f.n AS rows,
       count(*) FILTER (WHERE t.ingest_seq <> f.ingest_seq AND ({differs})) AS differing_rows
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq)
                              AS rn,
                            count(*) OVER (PARTITION BY symbol, date) AS n
                     FROM {name} WHERE date IS NOT NULL) WHERE rn = 1 AND n >= 2) f
JOIN {name} t ON t.symbol = f.symbol AND t.date = f.date
GROUP BY f.symbol, f.date, f.ingest_seq, f.n"""


# Reference SQL (DuckDB) for repeated statement keys and their differing later arrivals.
RESTATEMENT_AUDIT_SQL = " UNION ALL ".join(_restatement_sql(t) for t in STATEMENT_TABLES)
