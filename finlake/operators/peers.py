"""The peer graph: directed edges ``symbol -> peer_symbol`` and the queries over it.

All operators work for every symbol at once.  Joins between edges and per-symbol
summaries are left to Catalyst and AQE, which broadcast the summary side only once its
materialised size is known to be small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.columns import day_text_or_na, fixed_text, nan_to_null, safe_ratio
from finlake.operators.keys import latest_per_key, rank_in_group
from finlake.operators.series import trailing_twelve_months

MARGINS = (
    "grossprofitmargin",
    "ebitmargin",
    "ebitdamargin",
    "operatingprofitmargin",
    "pretaxprofitmargin",
    "continuousoperationsprofitmargin",
    "netprofitmargin",
)

QUOTE = ("enterprisevalue", "addtotaldebt", "minuscashandcashequivalents", "numberofshares", "stockprice")

EDGE_COLUMNS = ("symbol", "peer_symbol", "company_name", "updated_at")

# Statement feeds planned for every peer, each annual and quarterly.
BACKFILL_FEEDS = ("income_statement", "balance_sheet_statement", "cash_flow_statement", "ratios")
BACKFILL_PERIODS = ("annual", "quarter")


def latest_rows(table: DataFrame, columns) -> DataFrame:
    """Per symbol the latest row's ``date`` and ``columns`` (NaN as null)."""
    picked = latest_per_key(table.select("symbol", "date", "ingest_seq", *columns), ["symbol"])
    return picked.select("symbol", "date", *[nan_to_null(c).alias(c) for c in columns])


def peer_comparison(edges: DataFrame, ratios: DataFrame, income: DataFrame) -> DataFrame:
    """For every edge, the peer's latest seven margins and latest revenue.

    The margins and their date come from the peer's latest ratio row (edges whose peer has
    none are dropped); revenue from its latest income row, chosen independently (null if
    the peer has no income row).
    """
    ratio = latest_rows(ratios, MARGINS).withColumnRenamed("symbol", "_r_symbol")
    revenue = latest_rows(income, ["revenue"]).select(
        F.col("symbol").alias("_i_symbol"), "revenue")
    e = edges.select("symbol", "peer_symbol", "company_name")
    out = e.join(ratio, e["peer_symbol"] == ratio["_r_symbol"], "inner")
    out = out.join(revenue, out["peer_symbol"] == revenue["_i_symbol"], "left")
    return out.select("symbol", "peer_symbol", "company_name", "date", *MARGINS, "revenue")


def peer_valuation(edges: DataFrame, income: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every symbol of the graph valued at the median sales multiple of its peers.

    Sales are those of the latest four quarters known in full; price, debt, cash and shares come from
    the latest dated quote.  A multiple needs an enterprise value and sales above zero, and a
    company's own never counts.  Output: ``symbol, peers`` (with a multiple), ``peer_multiple``,
    ``implied_price`` and ``upside`` over the share price, null where an input is missing.
    """
    sales = trailing_twelve_months(income).filter("ttm_revenue is not null").groupBy("symbol").agg(
        F.max_by("ttm_revenue", "date").alias("sales"))
    quote = latest_rows(quotes.filter("date is not null"), QUOTE).drop("date")
    companies = sales.join(quote, "symbol", "full")
    multiples = companies.filter("enterprisevalue > 0 and sales > 0").select(
        F.col("symbol").alias("peer_symbol"), (F.col("enterprisevalue") / F.col("sales")).alias("multiple"))
    pairs = edges.select("symbol", "peer_symbol").distinct()
    valued = (pairs.filter("symbol <> peer_symbol").join(multiples, "peer_symbol").groupBy("symbol")
              .agg(F.count("multiple").alias("peers"), F.median("multiple").alias("peer_multiple")))
    value = (F.col("peer_multiple") * F.col("sales") - F.col("addtotaldebt")
             + F.col("minuscashandcashequivalents"))
    return (pairs.select("symbol").distinct().join(valued, "symbol", "left").join(companies, "symbol", "left")
            .withColumn("implied_price", safe_ratio(value, "numberofshares"))
            .select("symbol", F.coalesce("peers", F.lit(0)).alias("peers"), "peer_multiple", "implied_price",
                    (safe_ratio("implied_price", "stockprice") - 1).alias("upside")))


def _money_millions(c) -> F.Column:
    v = nan_to_null(c)
    return F.when(v.isNull() | (v == 0), F.lit("N/A")).otherwise(
        F.concat(F.lit("$"), fixed_text(v / F.lit(1_000_000), 1), F.lit("M")))


def _percent(c) -> F.Column:
    v = nan_to_null(c)
    exact = v.try_cast("decimal(38,12)") * F.lit(100)
    return F.when(v.isNull() | (v == 0), F.lit("N/A")).otherwise(
        F.concat(fixed_text(exact, 1), F.lit("%")))


def peer_report(comparison: DataFrame) -> DataFrame:
    """Display columns of the peer comparison: revenue in millions, four margins in percent.

    Null, NaN and zero show as 'N/A'; names are cut to 29 characters.
    """
    return comparison.select(
        "symbol",
        "peer_symbol",
        F.coalesce(F.substring("company_name", 1, 29), F.lit("N/A")).alias("company"),
        _money_millions("revenue").alias("revenue_text"),
        _percent("grossprofitmargin").alias("gross_text"),
        _percent("ebitmargin").alias("ebit_text"),
        _percent("ebitdamargin").alias("ebitda_text"),
        _percent("netprofitmargin").alias("net_text"),
    )


def peer_list(edges: DataFrame) -> DataFrame:
    """Each symbol's edges numbered from 1 in binary order of ``peer_symbol``."""
    ranked = rank_in_group(edges.select("symbol", "peer_symbol", "company_name", "updated_at"),
                           ["symbol"], "peer_symbol", "position", descending=False)
    return ranked.select("symbol", "peer_symbol", "company_name",
                         day_text_or_na("updated_at").alias("updated_text"), "position")


def backfill_requests(edges: DataFrame) -> DataFrame:
    """One hop of statement requests for every distinct peer: four feeds, annual and quarterly."""
    spark = edges.sparkSession
    grid = spark.createDataFrame(
        [(f, p) for f in BACKFILL_FEEDS for p in BACKFILL_PERIODS], "feed STRING, period STRING")
    peers = (edges.filter(F.col("peer_symbol").isNotNull()
                          & ~F.col("peer_symbol").eqNullSafe(F.col("symbol")))
             .select("peer_symbol").distinct())
    planned = peers.crossJoin(F.broadcast(grid))
    return planned.select(
        "peer_symbol", "feed", "period",
        F.concat_ws("_", "feed", "peer_symbol", "period").alias("request_key"))


def peer_margin_ranks(edges: DataFrame, ratios: DataFrame) -> DataFrame:
    """Each symbol's latest net margin ranked among itself and its peers (each member once)."""
    margin = latest_rows(ratios, ["netprofitmargin"]).select(
        F.col("symbol").alias("member"), F.col("netprofitmargin").alias("margin"))
    sources = edges.select("symbol").distinct()
    members = (edges.select("symbol", F.col("peer_symbol").alias("member"))
               .filter(F.col("member").isNotNull())
               .unionByName(sources.select("symbol", F.col("symbol").alias("member")))
               .distinct())
    valued = members.join(margin, "member", "left")
    own = sources.join(margin, sources["symbol"] == margin["member"], "left").select(
        "symbol", F.col("margin").alias("own_margin"))
    scored = valued.join(own, "symbol")
    return scored.groupBy("symbol").agg(
        F.first("own_margin").alias("own_margin"),
        F.count("margin").alias("group_size"),
        F.when(F.first("own_margin").isNotNull(),
               F.lit(1) + F.count_if(F.col("margin") > F.col("own_margin"))).alias("margin_rank"),
    ).select("symbol", "own_margin", "group_size", F.col("margin_rank").cast("bigint"))


# ---------------------------------------------------------------------------------------
# Edges from peer-list responses, and the two ways of applying them to the stored graph.


def parse_peer_edges(records: DataFrame) -> DataFrame:
    """Edges from peer-list records: request symbol to the record's ``symbol``.

    Self-edges are dropped; repeats and null peers are kept (rejected later).
    """
    r = records.filter(F.col("feed") == "stock_peers")
    edges = r.select(
        "response_id", "pos", "symbol",
        F.col("record").getItem("symbol").alias("peer_symbol"),
        F.col("record").getItem("companyName").alias("company_name"))
    return edges.filter(~F.col("peer_symbol").eqNullSafe(F.col("symbol")))


def last_edge_per_pair(edges: DataFrame, keys=("symbol", "peer_symbol")) -> DataFrame:
    """The last record (highest response_id, then pos) per pair."""
    order = F.struct("response_id", "pos")
    return edges.groupBy(*keys).agg(F.max_by(F.col("company_name"), order).alias("company_name"))


def upsert_peers(stored: DataFrame, batch_edges: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stored edges not in the batch unchanged, plus every batch edge stamped ``run_ts``.

    Stored edges missing from a symbol's new list stay.
    """
    latest = last_edge_per_pair(batch_edges.filter(F.col("peer_symbol").isNotNull()))
    fresh = latest.select("symbol", "peer_symbol", "company_name",
                          F.lit(run_ts).cast("timestamp_ntz").alias("updated_at"))
    kept = stored.select(*EDGE_COLUMNS).join(
        fresh.select("symbol", "peer_symbol"), ["symbol", "peer_symbol"], "left_anti")
    return kept.unionByName(fresh)


def peer_load_audit(stored: DataFrame, batch_edges: DataFrame) -> DataFrame:
    """Per request symbol: pairs inserted, pairs updated, and repeats skipped within the batch."""
    counted = batch_edges.filter(F.col("peer_symbol").isNotNull())
    pairs = counted.groupBy("symbol", "peer_symbol").agg(F.count(F.lit(1)).alias("_n"))
    known = stored.select("symbol", "peer_symbol").distinct().withColumn("_known", F.lit(True))
    labelled = pairs.join(known, ["symbol", "peer_symbol"], "left")
    return labelled.groupBy("symbol").agg(
        F.count_if(F.col("_known").isNull()).alias("inserted"),
        F.count_if(F.col("_known").isNotNull()).alias("updated"),
        F.sum(F.col("_n") - 1).alias("skipped"),
    ).select("symbol", F.col("inserted").cast("bigint"), F.col("updated").cast("bigint"),
             F.col("skipped").cast("bigint"))


def refreshed_lists(responses: DataFrame) -> DataFrame:
    """Per symbol the latest successful peer-list response: ``symbol, response_id``.

    A response counts when its status is 200 and its body is a JSON array (even empty) or
    object; failed or unparseable responses leave the symbol alone.
    """
    from finlake.sources.responses import body_kind

    ok = responses.filter((F.col("feed") == "stock_peers") & (F.col("status") == 200))
    ok = ok.filter(body_kind(F.col("body")).isin("array", "object"))
    return ok.groupBy("symbol").agg(F.max("response_id").alias("response_id"))


def replace_peers(stored: DataFrame, latest_lists: DataFrame, edges: DataFrame,
                  run_ts: dt.datetime) -> DataFrame:
    """Stored edges of symbols not refreshed, plus the latest list of each refreshed symbol."""
    chosen = edges.join(latest_lists.select("response_id"), "response_id", "left_semi")
    chosen = chosen.filter(F.col("peer_symbol").isNotNull())
    fresh = last_edge_per_pair(chosen).select(
        "symbol", "peer_symbol", "company_name",
        F.lit(run_ts).cast("timestamp_ntz").alias("updated_at"))
    kept = stored.select(*EDGE_COLUMNS).join(latest_lists.select("symbol"), "symbol", "left_anti")
    return kept.unionByName(fresh)


def replace_audit(stored: DataFrame, latest_lists: DataFrame, result: DataFrame) -> DataFrame:
    """Per refreshed symbol: stored edges deleted and edges inserted by a replace."""
    deleted = stored.join(latest_lists.select("symbol"), "symbol", "left_semi").groupBy(
        "symbol").agg(F.count(F.lit(1)).alias("deleted"))
    inserted = result.join(latest_lists.select("symbol"), "symbol", "left_semi").groupBy(
        "symbol").agg(F.count(F.lit(1)).alias("inserted"))
    out = latest_lists.select("symbol").join(deleted, "symbol", "left").join(inserted, "symbol",
                                                                             "left")
    return out.select("symbol", F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
                      F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))


# ---------------------------------------------------------------------------------------
# Connected components of the undirected peer graph.


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    nb = _both_ways(e)
    low = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (nb.join(low, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    nb = _both_ways(e).filter(F.col("v") <= F.col("u"))
    low = nb.groupBy("u").agg(F.min("v").alias("m"))
    linked = nb.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def peer_groups(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Connected components of the peer graph taken as undirected.

    Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014): every round is a handful of
    aggregations and joins, and the number of rounds grows with the logarithm of the
    component size rather than its diameter.  Each round's edges are checkpointed to cut
    the lineage.  Output: ``symbol, group_symbol`` (the component's smallest symbol in
    binary order) and ``group_size``.
    """
    from finlake.session import checkpoint_root

    checkpoint_root(edges.sparkSession)
    nodes = (edges.select(F.col("symbol").alias("node"))
             .unionByName(edges.select(F.col("peer_symbol").alias("node")))
             .filter(F.col("node").isNotNull()).distinct())
    e = (edges.filter(F.col("symbol").isNotNull() & F.col("peer_symbol").isNotNull()
                      & (F.col("symbol") != F.col("peer_symbol")))
         .select(F.least("symbol", "peer_symbol").alias("v"),
                 F.greatest("symbol", "peer_symbol").alias("u"))
         .select("u", "v").distinct()).checkpoint()
    for _ in range(max_rounds):
        after_large = _large_star(e).checkpoint()
        after_small = _small_star(after_large).checkpoint()
        done = after_small.subtract(e).isEmpty() and e.subtract(after_small).isEmpty()
        e = after_small
        if done:
            break
    else:
        raise RuntimeError("peer components did not converge")
    parent = e.groupBy("u").agg(F.min("v").alias("root"))
    labelled = nodes.join(parent, nodes["node"] == parent["u"], "left").select(
        F.col("node").alias("symbol"), F.coalesce("root", "node").alias("group_symbol"))
    sizes = labelled.groupBy("group_symbol").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_symbol").select("symbol", "group_symbol", "group_size")
