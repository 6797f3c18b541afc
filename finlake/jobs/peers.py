"""Jobs over the stored peer graph and peer-list responses, functions of (spark, tables folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finlake.jobs.analytics import TRAILING_TWELVE_MONTHS_SQL
from finlake.jobs.common import RUN_TS, table
from finlake.operators import peers
from finlake.session import work_dir
from finlake.sources.responses import response_records


def peer_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Every stored edge with its peer's latest seven margins and latest revenue."""
    return peers.peer_comparison(table(spark, base, "stock_peers"),
                                 table(spark, base, "financial_ratios"),
                                 table(spark, base, "income_statements"))


def peer_report(spark: SparkSession, base: str) -> DataFrame:
    """The peer comparison formatted for display."""
    return peers.peer_report(peer_comparison(spark, base))


def peer_list(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's stored peers in peer-symbol order with their update day."""
    return peers.peer_list(table(spark, base, "stock_peers"))


def peer_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Statement requests planned for one hop of peers."""
    return peers.backfill_requests(table(spark, base, "stock_peers"))


def peer_groups(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the undirected peer graph."""
    return peers.peer_groups(table(spark, base, "stock_peers"))


def peer_margin_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's latest net margin ranked among its stored peers."""
    return peers.peer_margin_ranks(table(spark, base, "stock_peers"),
                                   table(spark, base, "financial_ratios"))


def peer_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Each company valued at its peers' median sales multiple, against its share price."""
    return peers.peer_valuation(*(table(spark, base, name) for name in (
        "stock_peers", "income_statements", "enterprise_values")))


def peer_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edges parsed from every successful peer-list response."""
    records = response_records(table(spark, base, "api_responses"), feeds=["stock_peers"])
    return peers.parse_peer_edges(records)


def parse_peer_edges(spark: SparkSession, base: str) -> DataFrame:
    """Peer-list records as directed edges from the requested symbol."""
    return peer_edges(spark, base).select("response_id", "pos", "symbol", "peer_symbol",
                                          "company_name")


def upsert_peer_graph(spark: SparkSession, stored: DataFrame, responses: DataFrame,
                      out_path: str, run_ts: dt.datetime = RUN_TS) -> tuple[DataFrame, DataFrame]:
    """Apply peer-list responses to a stored graph by upsert; write the result to ``out_path``.

    Returns the written graph and the per-symbol inserted/updated/skipped counts.
    """
    records = response_records(responses, feeds=["stock_peers"])
    edges = peers.parse_peer_edges(records)
    merged = peers.upsert_peers(stored, edges, run_ts)
    merged.write.mode("errorifexists").parquet(out_path)
    audit = peers.peer_load_audit(stored, edges)
    return spark.read.parquet(out_path), audit


def refresh_peers_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The stored peer graph after upserting every peer-list response, written anew."""
    merged, _ = upsert_peer_graph(spark, table(spark, base, "stock_peers"),
                                  table(spark, base, "api_responses"),
                                  work_dir(spark, "stock_peers"))
    return merged


def peers_with_data(spark: SparkSession, base: str) -> DataFrame:
    """The peer comparison after refreshing the peer graph and loading the peers' statements, which
    the response archive answers."""
    from finlake.plans.loads import refresh_peers_with_data
    from finlake.sources.rest import from_archive

    responses = table(spark, base, "api_responses")
    return refresh_peers_with_data(spark, responses, from_archive(responses), work_dir(spark, "warehouse"), [base])


def peer_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, edges inserted, updated and skipped by a peer upsert."""
    records = response_records(table(spark, base, "api_responses"), feeds=["stock_peers"])
    return peers.peer_load_audit(table(spark, base, "stock_peers"),
                                 peers.parse_peer_edges(records))


def replace_peer_graph(spark: SparkSession, stored: DataFrame, responses: DataFrame,
                       out_path: str, run_ts: dt.datetime = RUN_TS) -> tuple[DataFrame, DataFrame]:
    """Replace each refreshed symbol's edges by its latest list; write to ``out_path``.

    Returns the written graph and the per-symbol deleted/inserted counts.
    """
    latest = peers.refreshed_lists(responses)
    records = response_records(responses, feeds=["stock_peers"])
    edges = peers.parse_peer_edges(records)
    result = peers.replace_peers(stored, latest, edges, run_ts)
    result.write.mode("errorifexists").parquet(out_path)
    written = spark.read.parquet(out_path)
    return written, peers.replace_audit(stored, latest, written)


def refresh_peers_replace(spark: SparkSession, base: str) -> DataFrame:
    """The stored peer graph after replacing refreshed symbols' edges, written anew."""
    written, _ = replace_peer_graph(spark, table(spark, base, "stock_peers"),
                                    table(spark, base, "api_responses"),
                                    work_dir(spark, "stock_peers"))
    return written



# Reference SQL (DuckDB) for the peer comparison over the same tables.
PEER_COMPARISON_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC NULLS LAST, ingest_seq) AS rn
  FROM financial_ratios),
i AS (
  SELECT symbol, revenue,
         row_number() OVER (PARTITION BY symbol ORDER BY date DESC NULLS LAST, ingest_seq) AS rn
  FROM income_statements)
SELECT e.symbol, e.peer_symbol, e.company_name, r.date,
       (CASE WHEN lower(CAST(r.grossprofitmargin AS VARCHAR)) = 'nan' THEN NULL ELSE r.grossprofitmargin END) AS grossprofitmargin,
       (CASE WHEN lower(CAST(r.ebitmargin AS VARCHAR)) = 'nan' THEN NULL ELSE r.ebitmargin END) AS ebitmargin,
       (CASE WHEN lower(CAST(r.ebitdamargin AS VARCHAR)) = 'nan' THEN NULL ELSE r.ebitdamargin END) AS ebitdamargin,
       (CASE WHEN lower(CAST(r.operatingprofitmargin AS VARCHAR)) = 'nan' THEN NULL ELSE r.operatingprofitmargin END) AS operatingprofitmargin,
       (CASE WHEN lower(CAST(r.pretaxprofitmargin AS VARCHAR)) = 'nan' THEN NULL ELSE r.pretaxprofitmargin END) AS pretaxprofitmargin,
       (CASE WHEN lower(CAST(r.continuousoperationsprofitmargin AS VARCHAR)) = 'nan' THEN NULL ELSE r.continuousoperationsprofitmargin END) AS continuousoperationsprofitmargin,
       (CASE WHEN lower(CAST(r.netprofitmargin AS VARCHAR)) = 'nan' THEN NULL ELSE r.netprofitmargin END) AS netprofitmargin,
       (CASE WHEN lower(CAST(i.revenue AS VARCHAR)) = 'nan' THEN NULL ELSE i.revenue END) AS revenue
FROM stock_peers e
JOIN r ON r.symbol = e.peer_symbol AND r.rn = 1
LEFT JOIN i ON i.symbol = e.peer_symbol AND i.rn = 1
"""

# Reference SQL (DuckDB) for the numbered peer list.
PEER_LIST_SQL = """
SELECT symbol, peer_symbol, company_name,
       coalesce(strftime(updated_at, '%Y-%m-%d'), 'N/A') AS updated_text,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY peer_symbol) AS INTEGER) AS position
FROM stock_peers
"""

# Reference SQL (DuckDB) for the one-hop backfill plan.
PEER_BACKFILL_SQL = """
WITH p AS (SELECT DISTINCT peer_symbol FROM stock_peers
           WHERE peer_symbol IS NOT NULL AND peer_symbol IS DISTINCT FROM symbol),
g(feed, period) AS (VALUES ('income_statement', 'annual'), ('income_statement', 'quarter'),
  ('balance_sheet_statement', 'annual'), ('balance_sheet_statement', 'quarter'),
  ('cash_flow_statement', 'annual'), ('cash_flow_statement', 'quarter'),
  ('ratios', 'annual'), ('ratios', 'quarter'))
SELECT peer_symbol, feed, period, feed || '_' || peer_symbol || '_' || period AS request_key
FROM p CROSS JOIN g
"""

# Reference SQL (DuckDB) for the net-margin ranks among peers.
PEER_MARGIN_RANKS_SQL = """
WITH r AS (
  SELECT symbol, (CASE WHEN lower(CAST(netprofitmargin AS VARCHAR)) = 'nan' THEN NULL ELSE netprofitmargin END) AS margin,
         row_number() OVER (PARTITION BY symbol ORDER BY date DESC NULLS LAST, ingest_seq) AS rn
  FROM financial_ratios),
m AS (SELECT symbol, margin FROM r WHERE rn = 1),
src AS (SELECT DISTINCT symbol FROM stock_peers),
members AS (SELECT DISTINCT symbol, peer_symbol AS member FROM stock_peers
            WHERE peer_symbol IS NOT NULL
            UNION SELECT symbol, symbol FROM src),
own AS (SELECT s.symbol, m.margin AS own_margin FROM src s LEFT JOIN m ON m.symbol = s.symbol)
SELECT o.symbol, o.own_margin, count(mm.margin) AS group_size,
       CASE WHEN o.own_margin IS NULL THEN NULL
            ELSE 1 + count(*) FILTER (WHERE mm.margin > o.own_margin) END AS margin_rank
FROM own o JOIN members x ON x.symbol = o.symbol LEFT JOIN m mm ON mm.symbol = x.member
GROUP BY o.symbol, o.own_margin
"""

# Reference SQL (DuckDB) for companies valued by their peers.
PEER_VALUATION_SQL = f"""
WITH s AS (SELECT symbol, arg_max(ttm_revenue, date) AS sales FROM ({TRAILING_TWELVE_MONTHS_SQL})
           WHERE ttm_revenue IS NOT NULL GROUP BY symbol),
q AS (SELECT symbol, {", ".join(f"CASE WHEN lower(CAST({c} AS VARCHAR)) <> 'nan' THEN {c} END AS {c}"
                               for c in peers.QUOTE)}
      FROM enterprise_values WHERE date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, ingest_seq) = 1),
m AS (SELECT symbol, enterprisevalue / sales AS multiple FROM s JOIN q USING (symbol)
      WHERE enterprisevalue > 0 AND sales > 0),
p AS (SELECT e.symbol, count(m.multiple) AS peers, median(m.multiple) AS peer_multiple
      FROM (SELECT DISTINCT symbol, peer_symbol FROM stock_peers) e
      LEFT JOIN m ON m.symbol = e.peer_symbol AND e.peer_symbol <> e.symbol GROUP BY e.symbol)
SELECT *, implied_price / nullif(stockprice, 0) - 1 AS upside FROM (
  SELECT p.symbol, peers, peer_multiple, stockprice,
         (peer_multiple * sales - addtotaldebt + minuscashandcashequivalents) / nullif(numberofshares, 0)
           AS implied_price
  FROM p LEFT JOIN s USING (symbol) LEFT JOIN q USING (symbol))
"""
