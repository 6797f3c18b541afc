"""Fixed schemas of the typed feed tables, the two stores and the raw response archive.

Every staged feed table carries ``ingest_seq``, a unique number in arrival order; the
"first row wins" rules of the loaders order by it.  Measures are DOUBLE, dates DATE and
event times TIMESTAMP_NTZ (wall-clock UTC).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column definitions of each typed table, in stored column order.
TABLE_DDL: dict[str, str] = {
    "income_statements": (
        "ingest_seq BIGINT, symbol STRING, date DATE, period STRING, reportedcurrency STRING, "
        "data_source STRING, cik STRING, calendaryear STRING, link STRING, finallink STRING, "
        "fillingdate DATE, accepteddate DATE, fiscalyear INT, year INT, quarter INT, revenue DOUBLE, "
        "costofrevenue DOUBLE, grossprofit DOUBLE, researchanddevelopmentexpenses DOUBLE, "
        "generalandadministrativeexpenses DOUBLE, sellingandmarketingexpenses DOUBLE, "
        "operatingexpenses DOUBLE, operatingincome DOUBLE, interestexpense DOUBLE, ebitda DOUBLE, "
        "ebitdaratio DOUBLE, netincome DOUBLE, eps DOUBLE, epsdiluted DOUBLE, "
        "weightedaverageshsout DOUBLE, weightedaverageshsoutdil DOUBLE, income_before_tax DOUBLE, "
        "income_tax_expense DOUBLE, gross_profit_ratio DOUBLE, "
        "comprehensive_income_net_of_tax DOUBLE, effective_tax_rate DOUBLE"
    ),
    "balance_sheets": (
        "ingest_seq BIGINT, symbol STRING, date DATE, period STRING, reportedcurrency STRING, "
        "data_source STRING, cik STRING, calendaryear STRING, link STRING, finallink STRING, "
        "fillingdate DATE, accepteddate DATE, fiscalyear INT, year INT, quarter INT, "
        "cashandcashequivalents DOUBLE, shortterminvestments DOUBLE, "
        "cashandshortterminvestments DOUBLE, netreceivables DOUBLE, inventory DOUBLE, "
        "totalcurrentassets DOUBLE, propertyplantequipmentnet DOUBLE, goodwill DOUBLE, "
        "intangibleassets DOUBLE, totalassets DOUBLE, accountspayable DOUBLE, shorttermdebt DOUBLE, "
        "totalcurrentliabilities DOUBLE, longtermdebt DOUBLE, totalliabilities DOUBLE, "
        "totalstockholdersequity DOUBLE, totaldebt DOUBLE, netdebt DOUBLE, "
        "other_current_assets DOUBLE, other_non_current_assets DOUBLE, deferred_revenue DOUBLE, "
        "deferred_tax_liabilities_non_current DOUBLE, preferred_stock DOUBLE, common_stock DOUBLE, "
        "retained_earnings DOUBLE, accumulated_other_comprehensive_income_loss DOUBLE, "
        "othertotalstockholdersequity DOUBLE, totalinvestments DOUBLE, "
        "totalliabilitiesandtotalequity DOUBLE"
    ),
    "cash_flow_statements": (
        "ingest_seq BIGINT, symbol STRING, date DATE, period STRING, reportedcurrency STRING, "
        "data_source STRING, cik STRING, calendaryear STRING, link STRING, finallink STRING, "
        "fillingdate DATE, accepteddate DATE, fiscalyear INT, year INT, quarter INT, "
        "netincome DOUBLE, depreciationandamortization DOUBLE, stockbasedcompensation DOUBLE, "
        "changeinworkingcapital DOUBLE, cashfromoperations DOUBLE, capitalexpenditure DOUBLE, "
        "acquisitionsnet DOUBLE, cashfrominvesting DOUBLE, debtrepayment DOUBLE, "
        "commonstockissued DOUBLE, commonstockrepurchased DOUBLE, dividendspaid DOUBLE, "
        "cashfromfinancing DOUBLE, freecashflow DOUBLE, operating_cash_flow DOUBLE, "
        "inventory_changes DOUBLE, accounts_receivables_changes DOUBLE, "
        "accounts_payables_changes DOUBLE, net_cash_used_provided_by_operating_activities DOUBLE, "
        "purchases_of_investments DOUBLE, sales_maturities_of_investments DOUBLE, "
        "payments_for_acquisition_of_business DOUBLE, effect_of_forex_changes_on_cash DOUBLE, "
        "net_change_in_cash DOUBLE"
    ),
    "financial_ratios": (
        "ingest_seq BIGINT, symbol STRING, date DATE, period STRING, reportedcurrency STRING, "
        "data_source STRING, fiscalyear INT, year INT, quarter INT, peratio DOUBLE, pegration DOUBLE, "
        "payoutratio DOUBLE, currentratio DOUBLE, quickratio DOUBLE, cashration DOUBLE, "
        "grosseprofitmargin DOUBLE, operatingprofitmargin DOUBLE, netprofitmargin DOUBLE, roe DOUBLE, "
        "roa DOUBLE, debtratio DOUBLE, debtequityratio DOUBLE, grossprofitmargin DOUBLE, "
        "dividendyield DOUBLE, dividendyielttm DOUBLE, dividendyieldpercentagettm DOUBLE, "
        "pbratiottm DOUBLE, ptbratiottm DOUBLE, evtorevenue DOUBLE, enterprisevalueoverebitda DOUBLE, "
        "evtocff DOUBLE, earningsyield DOUBLE, dividend DOUBLE, ebitmargin DOUBLE, "
        "ebitdamargin DOUBLE, pretaxprofitmargin DOUBLE, continuousoperationsprofitmargin DOUBLE"
    ),
    "analyst_estimates": (
        "ingest_seq BIGINT, symbol STRING, date DATE, period STRING, estimatetype STRING, "
        "data_source STRING, estimatedate DATE, fiscalyear INT, numberofanalysts INT, year INT, "
        "quarter INT, estimate DOUBLE, revenue DOUBLE, revenuelow DOUBLE, revenuehigh DOUBLE, "
        "revenueavg DOUBLE, ebitda DOUBLE, ebitdalow DOUBLE, ebitdahigh DOUBLE, ebitdaavg DOUBLE, "
        "netincome DOUBLE, netincomelow DOUBLE, netincomehigh DOUBLE, netincomeavg DOUBLE, "
        "eps DOUBLE, epslow DOUBLE, epshigh DOUBLE, epsavg DOUBLE, numanalystsrevenue INT"
    ),
    "enterprise_values": (
        "ingest_seq BIGINT, symbol STRING, data_source STRING, date DATE, stockprice DOUBLE, "
        "numberofshares DOUBLE, marketcapitalization DOUBLE, minuscashandcashequivalents DOUBLE, "
        "addtotaldebt DOUBLE, enterprisevalue DOUBLE"
    ),
    "discounted_cash_flow": (
        "ingest_seq BIGINT, symbol STRING, year STRING, data_source STRING, revenue DOUBLE, "
        "revenuepercentage DOUBLE, capitalexpenditure DOUBLE, capitalexpenditurepercentage DOUBLE, "
        "price DOUBLE, beta DOUBLE, dilutedsharesoutstanding DOUBLE, costofdebt DOUBLE, "
        "taxrate DOUBLE, aftertaxcostofdebt DOUBLE, riskfreerate DOUBLE, marketriskpremium DOUBLE, "
        "costofequity DOUBLE, totaldebt DOUBLE, totalequity DOUBLE, totalcapital DOUBLE, "
        "debtweighting DOUBLE, equityweighting DOUBLE, wacc DOUBLE, operatingcashflow DOUBLE, "
        "pvlfcf DOUBLE, sumpvlfcf DOUBLE, longtermgrowthrate DOUBLE, freecashflow DOUBLE, "
        "terminalvalue DOUBLE, presentterminalvalue DOUBLE, enterprisevalue DOUBLE, netdebt DOUBLE, "
        "equityvalue DOUBLE, equityvaluepershare DOUBLE, freecashflowt1 DOUBLE, "
        "operatingcashflowpercentage DOUBLE, date DATE"
    ),
    "earnings_transcripts": (
        "ingest_seq BIGINT, symbol STRING, period STRING, title STRING, content STRING, "
        "data_source STRING, date DATE, fiscalyear INT, fiscalquarter INT, year INT, quarter INT"
    ),
    "company_news": (
        "ingest_seq BIGINT, symbol STRING, title STRING, summary STRING, source STRING, url STRING, "
        "data_source STRING, category STRING, image STRING, publisher STRING, date DATE, "
        "publisheddate DATE"
    ),
    "price_target_news": (
        "ingest_seq BIGINT, symbol STRING, published_date TIMESTAMP_NTZ, news_url STRING, "
        "news_title STRING, analyst_name STRING, price_target DOUBLE, adj_price_target DOUBLE, "
        "price_when_posted DOUBLE, news_publisher STRING, news_base_url STRING, "
        "analyst_company STRING, data_source STRING"
    ),
    "stock_peers": "symbol STRING, peer_symbol STRING, company_name STRING, updated_at TIMESTAMP_NTZ",
    "api_responses": (
        "response_id BIGINT, batch_id BIGINT, feed STRING, symbol STRING, year INT, quarter INT, "
        "period STRING, request_key STRING, status INT, body STRING, error STRING, "
        "fetched_at TIMESTAMP_NTZ"
    ),
}

# The numeric metric store: one row per (symbol, date, metric_type), measures in a map.
FINANCIAL_METRICS_DDL = (
    "symbol STRING, date DATE, metric_type STRING, period STRING, fiscalyear INT, "
    "fiscalquarter INT, reportedcurrency STRING, data_source STRING, "
    "metric_values MAP<STRING, DOUBLE>"
)

# The text store: one row per (symbol, date, metric_type).
TEXT_METRICS_DDL = (
    "symbol STRING, date DATE, metric_type STRING, period STRING, fiscalyear INT, "
    "fiscalquarter INT, title STRING, content STRING, metadata MAP<STRING, STRING>"
)

# Price targets as the loader inserts them (no arrival number yet), with the bullish flag.
PRICE_TARGET_ROW_DDL = (
    "symbol STRING, published_date TIMESTAMP_NTZ, news_url STRING, news_title STRING, "
    "analyst_name STRING, price_target DOUBLE, adj_price_target DOUBLE, "
    "price_when_posted DOUBLE, news_publisher STRING, news_base_url STRING, "
    "analyst_company STRING, bullish INT"
)

STORE_DDL: dict[str, str] = {
    "financial_metrics": FINANCIAL_METRICS_DDL,
    "text_metrics": TEXT_METRICS_DDL,
}

# Feed tables folded into the numeric store, with their metric_type, in merge order.
NUMERIC_FEEDS: tuple[tuple[str, str], ...] = (
    ("income_statements", "income"),
    ("balance_sheets", "balance"),
    ("cash_flow_statements", "cash_flow"),
    ("financial_ratios", "ratio"),
    ("analyst_estimates", "analyst"),
    ("enterprise_values", "enterprise_value"),
    ("discounted_cash_flow", "dcf"),
)

# Feed tables folded into the text store.
TEXT_FEEDS: tuple[tuple[str, str], ...] = (
    ("earnings_transcripts", "transcript"),
    ("company_news", "news"),
)

STATEMENT_TABLES: tuple[str, ...] = (
    "income_statements",
    "balance_sheets",
    "cash_flow_statements",
    "financial_ratios",
)

FEED_TABLES: tuple[str, ...] = tuple(t for t, _ in NUMERIC_FEEDS) + tuple(t for t, _ in TEXT_FEEDS) + (
    "price_target_news",
)

ALL_TABLES: tuple[str, ...] = FEED_TABLES + ("stock_peers", "api_responses")


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a column-definition string, without needing a Spark session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            part = ddl[start:i].strip()
            if part:
                names.append(part.split()[0])
            start = i + 1
    return names


def ddl_types(ddl: str) -> dict[str, str]:
    """Column name to type text of a column-definition string, without a Spark session."""
    out, depth, start = {}, 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            part = ddl[start:i].strip()
            if part:
                name, _, kind = part.partition(" ")
                out[name] = kind.strip().upper()
            start = i + 1
    return out


def struct_of(ddl: str) -> T.StructType:
    """Parse a column-definition string into a StructType."""
    return T.StructType.fromDDL(ddl)


def table_schema(name: str) -> T.StructType:
    """Schema of a typed feed table, a store or the response archive."""
    if name in TABLE_DDL:
        return struct_of(TABLE_DDL[name])
    if name in STORE_DDL:
        return struct_of(STORE_DDL[name])
    raise KeyError(f"unknown table {name!r}")


def measure_columns(schema: T.StructType) -> list[str]:
    """The DOUBLE columns of a schema, in column order: the measures a row carries."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
