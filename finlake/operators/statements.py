"""Fetched statements over time, and whether the figures of loaded ones agree with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.columns import nan_to_null
from finlake.operators.keys import first_per_key, previous_in_group, rank_in_group
from finlake.operators.loads import fetched_metrics
from finlake.operators.series import trailing_twelve_months
from finlake.sources.tables import write_once

TOLERANCE = 0.01  # share of the expected figure by which a reported one may differ

VERSIONED_FEEDS = ("income_statement", "balance_sheet_statement", "cash_flow_statement", "ratios")
STATEMENT = ("feed", "symbol", "date", "period")


def _first_dated(statements: DataFrame, *measures: str) -> DataFrame:
    """First arrival per (symbol, date) of the dated rows, NaN as null."""
    dated = statements.filter("date is not null").select("symbol", "date", "ingest_seq", *measures)
    return first_per_key(dated, ["symbol", "date"]).select(
        "symbol", "date", *(nan_to_null(m).alias(m) for m in measures))


def _check(rows: DataFrame, name: str, reported: str, expected: Column) -> DataFrame:
    return rows.select(F.lit(name).alias("check_name"), "symbol", "date", F.col(reported).alias("reported"),
                       expected.alias("expected"))


def statement_checks(income: DataFrame, balance: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """One row per statement and check: the ``reported`` figure, the one ``expected`` from the others,
    and whether they agree within ``TOLERANCE`` (null if either is missing).

    Balance sheets must balance, gross profit and free cash flow must follow from their parts, and a
    year's revenue must be that of its four quarters.
    """
    sheets = _first_dated(balance, "totalassets", "totalliabilities", "totalstockholdersequity")
    sales = _first_dated(income, "revenue", "costofrevenue", "grossprofit")
    cash = _first_dated(cash_flow, "freecashflow", "cashfromoperations", "capitalexpenditure")
    years = _first_dated(income.filter("period = 'FY'"), "revenue").join(
        trailing_twelve_months(income), ["symbol", "date"], "left")
    checks = reduce(DataFrame.unionByName, [
        _check(sheets, "balance", "totalassets", F.col("totalliabilities") + F.col("totalstockholdersequity")),
        _check(sales, "gross_profit", "grossprofit", F.col("revenue") - F.col("costofrevenue")),
        # Capital expenditure is stored as a negative number.
        _check(cash, "free_cash_flow", "freecashflow", F.col("cashfromoperations") + F.col("capitalexpenditure")),
        _check(years, "annual_revenue", "revenue", F.col("ttm_revenue"))])
    off = F.abs(F.col("reported") - F.col("expected"))
    return checks.withColumn("passed", off <= TOLERANCE * F.abs("expected"))


def statement_versions(responses: DataFrame) -> DataFrame:
    """Every version of each fetched statement with the time from which, and until which, it was current.

    A statement is one feed's figures for a company, day and period.  A record that repeats the figures
    of the one before makes no new version; a return to older figures does.  The current version has
    no ``valid_to``.  Records without a symbol or a day are left out.
    """
    fetched = responses.select("response_id", "feed", "fetched_at")
    order = ["fetched_at", "response_id", "pos"]
    records = fetched_metrics(responses, VERSIONED_FEEDS).join(fetched, "response_id").select(
        *STATEMENT, *order, "metric_values",
        # Maps can't be compared, but their sorted entries can.
        F.array_sort(F.map_entries("metric_values")).alias("figures"))
    held = previous_in_group(records, STATEMENT, order, ["figures"])
    changed = held.filter(F.col("previous").isNull() | ~F.col("previous.figures").eqNullSafe(F.col("figures")))
    starts = write_once(changed.select(*STATEMENT, "metric_values", F.col("fetched_at").alias("valid_from"),
                                       F.struct(*order).alias("place")), "versions")
    versions = write_once(rank_in_group(starts, STATEMENT, "place", "version", descending=False), "versions")
    following = versions.select(*(F.col(c).alias(f"_{c}") for c in STATEMENT),
                                (F.col("version") - 1).alias("_version"), F.col("valid_from").alias("valid_to"))
    same = [versions[c].eqNullSafe(following[f"_{c}"]) for c in (*STATEMENT, "version")]
    return versions.join(following, same, "left").select(*STATEMENT, "version", "valid_from", "valid_to",
                                                         "metric_values")
