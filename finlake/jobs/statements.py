"""Jobs over loaded and fetched statements, functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.jobs.analytics import TRAILING_TWELVE_MONTHS_SQL
from finlake.jobs.common import table
from finlake.operators import statements


def statement_checks(spark: SparkSession, base: str) -> DataFrame:
    """Whether loaded statements balance, add up, and agree with their four quarters."""
    return statements.statement_checks(*(table(spark, base, name) for name in (
        "income_statements", "balance_sheets", "cash_flow_statements")))


def statement_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each fetched statement with the time it was current."""
    return statements.statement_versions(table(spark, base, "api_responses"))


def _first_sql(name: str, measures: str, only: str = "TRUE") -> str:
    numbers = ", ".join(f"CASE WHEN lower(CAST({m} AS VARCHAR)) <> 'nan' THEN {m} END AS {m}"
                        for m in measures.split())
    return f"""(SELECT symbol, date, {numbers} FROM {name} WHERE date IS NOT NULL AND {only}
                QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1)"""


# Reference SQL (DuckDB) for the checks of loaded statements.
STATEMENT_CHECKS_SQL = f"""
SELECT *, abs(reported - expected) <= 0.01 * abs(expected) AS passed FROM (
  SELECT 'balance' AS check_name, symbol, date, totalassets AS reported,
         totalliabilities + totalstockholdersequity AS expected
  FROM {_first_sql("balance_sheets", "totalassets totalliabilities totalstockholdersequity")}
  UNION ALL
  SELECT 'gross_profit', symbol, date, grossprofit, revenue - costofrevenue
  FROM {_first_sql("income_statements", "grossprofit revenue costofrevenue")}
  UNION ALL
  SELECT 'free_cash_flow', symbol, date, freecashflow, cashfromoperations + capitalexpenditure
  FROM {_first_sql("cash_flow_statements", "freecashflow cashfromoperations capitalexpenditure")}
  UNION ALL
  SELECT 'annual_revenue', y.symbol, y.date, y.revenue, q.ttm_revenue
  FROM {_first_sql("income_statements", "revenue", "period = 'FY'")} y
  LEFT JOIN ({TRAILING_TWELVE_MONTHS_SQL}) q ON q.symbol = y.symbol AND q.date = y.date)
"""
