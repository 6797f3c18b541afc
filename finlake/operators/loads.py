"""What a keyed load does with each fetched record: insert it, skip it or reject it.

Any number of fetch runs are judged in one pass.  The earliest record of a key, over all runs, is an
aggregation, and one anti-join holds those against the stored keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.feeds import FEEDS
from finlake.functions.columns import parse_day, year_end
from finlake.operators.keys import anti_join_keys
from finlake.operators.staging import number_values, typed_records
from finlake.operators.targets import TARGET_KEY, parse_price_targets, with_target_key
from finlake.schemas import NUMERIC_FEEDS, table_schema
from finlake.sources.responses import response_records

PLACE = ("batch_id", "response_id", "pos")  # order of arrival
LOADED_FEEDS = tuple(name for name in FEEDS if name != "stock_peers")
OUTCOMES = ("inserted", "updated", "skipped", "rejected", "ignored")


def load_day(table: str) -> Column:
    """The day that, with the symbol, identifies a row of a typed table, as in the stores:
    undated valuations count for the end of their year, and news for its day of publication."""
    if table == "discounted_cash_flow":
        return F.coalesce("date", year_end("year"))
    if table == "company_news":
        return F.coalesce("publisheddate", "date")
    return F.col("date")


def with_load_key(rows: DataFrame, table: str) -> tuple[DataFrame, tuple[str, ...]]:
    """Rows of a typed table with the columns that identify them, and those columns' names."""
    if table == "price_target_news":
        return with_target_key(rows), TARGET_KEY
    return rows.withColumn("_day", load_day(table)), ("symbol", "_day")


def fetched_records(responses: DataFrame) -> DataFrame:
    """Every record of the successful responses; field names become column names, except in
    price targets and peer lists, whose fields are known by their own names."""
    raw = F.col("feed").isin("price_target_news", "stock_peers")
    return response_records(responses.filter(~raw), normalize=True).unionByName(
        response_records(responses.filter(raw)))


def feed_rows(records: DataFrame, feed: str, read_day=parse_day) -> DataFrame:
    """The records of one feed as rows of its table, after their order of arrival."""
    own = records.filter(F.col("feed") == feed)
    if feed == "price_target_news":
        return parse_price_targets(own, PLACE).withColumn("data_source", F.lit(feed))
    return typed_records(own, table_schema(FEEDS[feed].table), feed, read_day=read_day, keep=PLACE)


def judge_records(records: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """Records with their ``outcome``: ``rejected`` without a symbol, ``inserted`` if neither a stored
    row nor an earlier record has their key, else ``skipped``.  Null parts of keys compare equal."""
    keyed, keys = with_load_key(records, table)
    known, _ = with_load_key(stored, table)
    first = keyed.filter("symbol is not null").groupBy(*keys).agg(F.min(F.struct(*PLACE)).alias("first"))
    new = anti_join_keys(first, known, keys).select("first.*", F.lit(True).alias("_new"))
    outcome = F.when(F.col("symbol").isNull(), "rejected").when(F.col("_new"), "inserted").otherwise("skipped")
    return records.join(new, list(PLACE), "left").withColumn("outcome", outcome).drop("_new")


def judge_edges(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Peer-list records with their ``outcome``.

    A record without a peer is ``rejected``, one that names the requested company itself is
    ``ignored``.  Of the others the last one per pair is ``updated`` or ``inserted``, depending on
    whether the pair is stored, and earlier ones are ``skipped``.
    """
    records = records.filter("feed = 'stock_peers'").select(
        *PLACE, "symbol", F.col("record").getItem("symbol").alias("peer_symbol"),
        F.col("record").getItem("companyName").alias("company_name"))
    pair = ["symbol", "peer_symbol"]
    last = records.filter("peer_symbol <> symbol").groupBy(*pair).agg(
        F.max(F.struct(*PLACE)).alias("last"))
    known = stored.select(*pair).distinct().withColumn("_known", F.lit("updated"))
    taken = last.join(known, pair, "left").select("last.*", F.coalesce("_known", F.lit("inserted")).alias("_taken"))
    outcome = (F.when(F.col("peer_symbol").isNull(), "rejected")
               .when(F.col("peer_symbol") == F.col("symbol"), "ignored")
               .otherwise(F.coalesce("_taken", F.lit("skipped"))))
    return records.join(taken, list(PLACE), "left").withColumn("outcome", outcome).drop("_taken")


def counts_by_run(responses: DataFrame, outcomes: DataFrame, failed: Sequence[str] = ()) -> DataFrame:
    """Per fetch run and loaded feed: records ``received, rejected, inserted, skipped``.

    Runs count even if they brought no record.  The counts of ``failed`` feeds are unknown.
    """
    runs = responses.filter(F.col("feed").isin(list(LOADED_FEEDS))).select("batch_id", "feed").distinct()
    found = outcomes.groupBy("batch_id", "feed").agg(
        F.count("*").alias("received"), *(F.count_if(F.col("outcome") == o).alias(o)
                                          for o in ("rejected", "inserted", "skipped")))
    known = ~F.col("feed").isin(list(failed)) if failed else F.lit(True)
    return runs.join(found, ["batch_id", "feed"], "left").select("batch_id", "feed", *(
        F.when(known, F.coalesce(c, F.lit(0))).alias(c) for c in ("received", "rejected", "inserted", "skipped")))


METRIC_TYPES = {name: kind for table, kind in NUMERIC_FEEDS for name, f in FEEDS.items() if f.table == table}


def fetched_metrics(responses: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Records of numeric feeds as rows of the metric store, with their ``response_id`` and ``pos``.

    All JSON numbers of a record are its measures.  Records without a symbol or a day are left out.
    """
    records = response_records(responses, feeds=list(feeds), with_numbers=True, normalize=True)
    own = F.col("record")
    kind = F.create_map(*(F.lit(x) for f in feeds for x in (f, METRIC_TYPES[f])))
    return records.select(
        "response_id", "pos", F.coalesce(own["symbol"], "symbol").alias("symbol"),
        parse_day(own["date"]).alias("date"), kind[F.col("feed")].alias("metric_type"),
        own["period"].alias("period"), number_values(F.col("numbers")).alias("metric_values")).filter(
        "symbol is not null and date is not null")
