"""Derived valuation, coverage and leverage metrics.

Each rule is a column expression over any wide frame, so callers may join statements
first.  A result is null (and left out of a metric map) when an input is missing or NaN
or the divisor is zero; negative values pass through and nothing is rounded.

Inputs resolve through alternative names, the first present one winning:
``sales`` = revenue, totalrevenue, sales; ``ebit`` = operatingincome, ebit;
``price`` = stockprice, price; ``ev`` = the looked-up enterprise value, else ebitda times
the enterprise-value multiple; ``debt`` = the looked-up total debt, else totaldebt.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.columns import nan_to_null, safe_ratio
from finlake.operators.lookup import tiered_lookup

# Lookup fields taken from the enterprise-value table and from the valuation table.
EV_FIELDS = ("enterprisevalue", "addtotaldebt", "marketcapitalization", "numberofshares",
             "stockprice")
DCF_FIELDS = ("dilutedsharesoutstanding",)

DERIVED_METRICS = (
    "sales",
    "ev_sales_ratio",
    "ev_ebit_ratio",
    "ebitda_interestexpense_ratio",
    "ebit_interestexpense_ratio",
    "ebitdalesscapex_interestexpense_ratio",
    "totaldebt_ev_ratio",
    "debt_to_equity_ratio",
    "pe_ratio",
    "free_cash_flow",
    "fcf_yield",
)


def first_present(values: Mapping[str, Column], *names: str) -> Column:
    """The first non-null, non-NaN value among alternative names (zero counts as present)."""
    cols = [nan_to_null(values[n]) for n in names if n in values]
    if not cols:
        return F.lit(None).cast("double")
    return F.coalesce(*cols) if len(cols) > 1 else cols[0]


def derived_metrics(values: Mapping[str, Column]) -> dict[str, Column]:
    """The derived metrics from named inputs; ``lookup_*`` names are the looked-up fields.

    ``pe_ratio`` divides a share price by total net income, not by earnings per share.
    """
    v = dict(values)
    sales = first_present(v, "revenue", "totalrevenue", "sales")
    ebit = first_present(v, "operatingincome", "ebit")
    ebitda = first_present(v, "ebitda")
    price = first_present(v, "lookup_stockprice", "stockprice", "price")
    multiple = first_present(v, "enterprisevaluemultiple", "enterprisevaluetoebitda")
    ev = F.coalesce(first_present(v, "lookup_enterprisevalue"), ebitda * multiple)
    debt = first_present(v, "lookup_addtotaldebt", "totaldebt")
    interest = first_present(v, "interestexpense")
    capex = first_present(v, "capitalexpenditure")
    fcf = first_present(v, "freecashflow")
    return {
        "sales": sales,
        "ev_sales_ratio": safe_ratio(ev, sales),
        "ev_ebit_ratio": safe_ratio(ev, ebit),
        "ebitda_interestexpense_ratio": safe_ratio(ebitda, interest),
        "ebit_interestexpense_ratio": safe_ratio(ebit, interest),
        "ebitdalesscapex_interestexpense_ratio": safe_ratio(ebitda - F.abs(capex), interest),
        "totaldebt_ev_ratio": safe_ratio(debt, ev),
        "debt_to_equity_ratio": safe_ratio(debt, first_present(v, "totalstockholdersequity")),
        "pe_ratio": safe_ratio(price, first_present(v, "netincome")),
        "free_cash_flow": fcf,
        "fcf_yield": safe_ratio(fcf, first_present(v, "lookup_marketcapitalization")),
    }


def store_lookups(store_rows: DataFrame, enterprise_values: DataFrame,
                  dcf: DataFrame) -> DataFrame:
    """Store rows with the tiered enterprise-value and valuation lookups attached.

    Rows need a symbol and a date.  Adds ``enterprisevalue, addtotaldebt,
    marketcapitalization, numberofshares, stockprice`` from enterprise values and
    ``dilutedsharesoutstanding`` from the valuation table (undated rows there take
    31 December of their year).
    """
    from finlake.functions.columns import year_end

    rows = store_rows.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    key = ["symbol", "date", "metric_type"]
    probes = rows.select(*key).distinct()
    ev = tiered_lookup(probes.select("symbol", "date").distinct(), enterprise_values,
                       EV_FIELDS, seq_name=None)
    dcf_dated = dcf.withColumn("date", F.coalesce(F.col("date"), year_end(F.col("year"))))
    dil = tiered_lookup(probes.select("symbol", "date").distinct(), dcf_dated, DCF_FIELDS,
                        seq_name=None)
    out = rows.join(ev.drop("tier"), ["symbol", "date"], "left")
    return out.join(dil.drop("tier"), ["symbol", "date"], "left")


def enrich_metric_values(store_rows: DataFrame, enterprise_values: DataFrame,
                         dcf: DataFrame,
                         types=("income", "balance", "cash_flow", "ratio")) -> DataFrame:
    """Store rows of the given types with derived metrics added to ``metric_values``.

    Each row is enriched from its own measures plus the two lookups; the looked-up share
    counts are added as ``numberofshares`` and ``dilutedsharesoutstanding`` when present.
    Other rows pass through unchanged.
    """
    target = store_rows.filter(F.col("metric_type").isin(list(types)) & F.col("date").isNotNull())
    rest = store_rows.filter(~F.col("metric_type").isin(list(types)) | F.col("date").isNull())
    looked = store_lookups(target, enterprise_values, dcf)
    names = ["revenue", "totalrevenue", "sales", "operatingincome", "ebit", "ebitda",
             "stockprice", "price", "enterprisevaluemultiple", "enterprisevaluetoebitda",
             "totaldebt", "interestexpense", "capitalexpenditure", "freecashflow",
             "totalstockholdersequity", "netincome"]
    values = {n: F.col("metric_values").getItem(n) for n in names}
    for f in EV_FIELDS:
        values[f"lookup_{f}"] = F.col(f)
    derived = derived_metrics(values)
    derived["numberofshares"] = nan_to_null("numberofshares")
    derived["dilutedsharesoutstanding"] = nan_to_null("dilutedsharesoutstanding")
    pairs = []
    for name, c in derived.items():
        pairs += [F.lit(name), c]
    added = F.map_filter(F.create_map(*pairs), lambda k, x: x.isNotNull())
    kept = F.map_filter("metric_values",
                        lambda k, x: ~k.isin(list(derived.keys())))
    enriched = looked.withColumn("metric_values", F.map_concat(kept, added))
    return enriched.select(*store_rows.columns).unionByName(rest)
