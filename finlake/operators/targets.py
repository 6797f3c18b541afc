"""Analyst price targets: parsing payloads, keyed inserts, clean-up, listings and summaries.

A price target's identity is (symbol, published_date, analyst_name, price_target), where a
missing analyst name equals an empty one and null parts compare equal.  Every summary
here is an aggregation keyed by symbol (and analyst or month), combined map-side, so a
symbol holding a large share of all targets does not pin its rows to one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.columns import (bullish, day_text_or_na, fixed_text, nan_to_null,
                                       parse_utc_timestamp, plain_number, text_or_na)
from finlake.operators.keys import (anti_join_keys, first_per_key_counted, previous_in_group,
                                    rank_in_group)

TARGET_KEY = ("symbol", "published_date", "analyst_key", "price_target")

TARGET_COLUMNS = ("symbol", "published_date", "news_url", "news_title", "analyst_name",
                  "price_target", "adj_price_target", "price_when_posted", "news_publisher",
                  "news_base_url", "analyst_company")


def parse_price_targets(records: DataFrame, keep: Sequence[str] = ("response_id", "pos")) -> DataFrame:
    """Price-target payload records as the eleven typed columns, after the columns in ``keep``.

    Missing analyst name and company become ''; ``news_base_url`` becomes '' only when the
    key is absent.  Non-numeric prices and unreadable times become null.
    """
    r = records.filter(F.col("feed") == "price_target_news")
    rec = F.col("record")
    return r.select(
        *keep,
        rec.getItem("symbol").alias("symbol"),
        parse_utc_timestamp(rec.getItem("publishedDate")).alias("published_date"),
        rec.getItem("newsURL").alias("news_url"),
        rec.getItem("newsTitle").alias("news_title"),
        F.coalesce(rec.getItem("analystName"), F.lit("")).alias("analyst_name"),
        plain_number(rec.getItem("priceTarget")).alias("price_target"),
        plain_number(rec.getItem("adjPriceTarget")).alias("adj_price_target"),
        plain_number(rec.getItem("priceWhenPosted")).alias("price_when_posted"),
        rec.getItem("newsPublisher").alias("news_publisher"),
        F.when(F.map_contains_key(rec, F.lit("newsBaseURL")), rec.getItem("newsBaseURL"))
        .otherwise(F.lit("")).alias("news_base_url"),
        F.coalesce(rec.getItem("analystCompany"), F.lit("")).alias("analyst_company"),
    )


def with_target_key(df: DataFrame) -> DataFrame:
    """Adds ``analyst_key``: the analyst name with null read as ''."""
    return df.withColumn("analyst_key", F.coalesce(F.col("analyst_name"), F.lit("")))


def new_price_targets(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Targets of the batch whose key is not stored yet, first record per key, with ``bullish``.

    ``parsed`` rows need a symbol (rejected ones are removed before).  Only stored rows of
    the batch's symbols take part in the key check.
    """
    batch = with_target_key(parsed.filter(F.col("symbol").isNotNull()))
    order = F.struct("response_id", "pos")
    firsts = batch.groupBy(*TARGET_KEY).agg(
        F.min_by(F.struct(*[c for c in TARGET_COLUMNS if c not in ("symbol", "published_date",
                                                                     "price_target")]),
                 order).alias("_row"),
        F.min(order).alias("_order"))
    firsts = firsts.select(*TARGET_KEY, "_row.*", "_order")
    symbols = batch.select("symbol").distinct()
    stored_keys = with_target_key(stored.join(symbols, "symbol", "left_semi")).select(*TARGET_KEY)
    fresh = anti_join_keys(firsts, stored_keys, TARGET_KEY)
    return fresh.select(*TARGET_COLUMNS,
                        bullish("price_target", "price_when_posted").alias("bullish"), "_order")


def target_load_audit(parsed: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per symbol of the batch: records inserted, and records skipped (known or repeated)."""
    batch = parsed.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"))
    ins = inserted.groupBy("symbol").agg(F.count(F.lit(1)).alias("inserted"))
    out = batch.join(ins, "symbol", "left").select(
        "symbol", F.coalesce("inserted", F.lit(0)).alias("inserted"), "records")
    return out.select("symbol", F.col("inserted").cast("bigint"),
                      (F.col("records") - F.col("inserted")).cast("bigint").alias("skipped"))


def purge_duplicate_targets(stored: DataFrame) -> DataFrame:
    """Only the first-arrived row of each target key, with ``removed`` (the rows deleted).

    Nulls group together here, as do NaN prices.
    """
    keyed = with_target_key(stored)
    kept = first_per_key_counted(keyed, list(TARGET_KEY), count_name="_rows")
    return kept.withColumn("removed", F.col("_rows") - 1).drop("_rows", "analyst_key")


def price_target_history(stored: DataFrame) -> DataFrame:
    """Every stored target with ``recency_rank``: 1 plus the symbol's strictly later targets;
    undated targets come after all dated ones; equal times share a rank."""
    cols = ["ingest_seq", "symbol", "published_date", "news_title", "analyst_name",
            "price_target", "price_when_posted", "analyst_company"]
    return rank_in_group(stored.select(*cols), ["symbol"], "published_date", "recency_rank")


def _price_text(c) -> F.Column:
    v = fixed_text(c, 2)
    return F.when(v.isNull(), F.lit("N/A")).otherwise(F.concat(F.lit("$"), v))


def price_target_report(stored: DataFrame) -> DataFrame:
    """Display columns of the stored targets, 'N/A' for missing values."""
    return stored.select(
        "ingest_seq",
        "symbol",
        day_text_or_na("published_date").alias("date_text"),
        text_or_na("analyst_name").alias("analyst_text"),
        text_or_na("analyst_company").alias("company_text"),
        _price_text("price_target").alias("target_text"),
        _price_text("price_when_posted").alias("posted_text"),
        text_or_na("news_title").alias("title_text"),
    )


def consensus_targets(stored: DataFrame, as_of: dt.datetime, days: int = 365) -> DataFrame:
    """Each analyst's latest target in (as_of - days, as_of], summarised per symbol."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    t = stored.filter(
        F.col("published_date").isNotNull() & (F.col("published_date") > start)
        & (F.col("published_date") <= end)
        & nan_to_null("price_target").isNotNull()
        & F.col("analyst_name").isNotNull() & (F.col("analyst_name") != ""))
    per_analyst = t.groupBy("symbol", "analyst_name").agg(
        F.max_by(F.struct("price_target", "price_when_posted"),
                 F.struct("published_date", (-F.col("ingest_seq")).alias("_o"))).alias("_t"))
    per_analyst = per_analyst.select(
        "symbol", F.col("_t.price_target").alias("target"),
        bullish("_t.price_target", "_t.price_when_posted").alias("_bull"))
    return per_analyst.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("analysts"),
        F.avg("target").alias("mean_target"),
        F.min("target").alias("min_target"),
        F.max("target").alias("max_target"),
        F.avg("_bull").cast("double").alias("bullish_share"),
    )


def distinct_targets(stored: DataFrame) -> DataFrame:
    """Stored targets after the purge rule: first row per target key."""
    return purge_duplicate_targets(stored).drop("removed")


def bullish_share_monthly(stored: DataFrame) -> DataFrame:
    """Per symbol and calendar month: targets, bullish targets and their share."""
    t = distinct_targets(stored).filter(F.col("published_date").isNotNull())
    t = t.select("symbol", F.to_date(F.date_trunc("month", "published_date")).alias("month"),
                 bullish("price_target", "price_when_posted").alias("_bull"))
    out = t.groupBy("symbol", "month").agg(F.count(F.lit(1)).alias("targets"),
                                            F.sum("_bull").cast("bigint").alias("bullish"))
    return out.withColumn("bullish_share", F.col("bullish") / F.col("targets"))


def analyst_coverage_approx(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol and year: target rows and the HyperLogLog++ estimate of distinct analysts."""
    t = stored.filter(F.col("published_date").isNotNull() & F.col("analyst_name").isNotNull()
                      & (F.col("analyst_name") != ""))
    return t.groupBy("symbol", F.year("published_date").alias("year")).agg(
        F.count(F.lit(1)).alias("targets"),
        F.approx_count_distinct("analyst_name", rsd).cast("double").alias("approx_analysts"))


def target_quantiles_approx(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol: approximate quartiles of implied upside (target / posted price - 1)."""
    t = distinct_targets(stored)
    target, posted = nan_to_null("price_target"), nan_to_null("price_when_posted")
    t = t.filter(target.isNotNull() & posted.isNotNull() & (posted > 0)).select(
        "symbol", (target / posted - 1).alias("upside"))
    q = t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("upside", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("symbol", "n", F.col("_q")[0].alias("p25_upside"),
                    F.col("_q")[1].alias("p50_upside"), F.col("_q")[2].alias("p75_upside"))


def target_revisions(stored: DataFrame) -> DataFrame:
    """Each analyst's targets on a company in order of time, held against the one just before.

    Repeated events count once.  ``target`` is the split-adjusted price target; events without one,
    without a time or without an analyst are left out.  ``change`` is relative, and null without a
    previous target or after one of zero.
    """
    events = distinct_targets(stored).withColumn("target", nan_to_null("adj_price_target")).filter(
        "published_date is not null and analyst_name <> '' and target is not null").select(
        "ingest_seq", "symbol", "analyst_name", "published_date", "target")
    before = F.col("previous.target")
    direction = (F.when(before.isNull(), "initiated").when(F.col("target") > before, "raised")
                 .when(F.col("target") < before, "lowered").otherwise("maintained"))
    return previous_in_group(events, ["symbol", "analyst_name"], ["published_date", "ingest_seq"],
                             ["target"]).select(
        *events.columns, before.alias("previous_target"),
        F.when(before != 0, F.col("target") / before - 1).alias("change"), direction.alias("direction"))


def filed_quarters(quarters: DataFrame) -> DataFrame:
    """For every company the latest quarter known, by time: valid ``since`` a day and before ``until``.

    A quarter counts from the day after its ``fillingdate`` on.  One filed late does not replace a
    newer quarter.
    """
    steps = quarters.filter("fillingdate is not null").groupBy(
        "symbol", F.date_add("fillingdate", 1).alias("since")).agg(
        F.max(F.struct(*(["date"] + [c for c in quarters.columns if c not in ("symbol", "date")]))).alias("quarter"))
    time = Window.partitionBy("symbol").orderBy("since")  # at most one row a day
    return steps.select("symbol", "since", F.lead("since").over(time).alias("until"),
                        F.max("quarter").over(time).alias("quarter"))


def target_fundamentals(stored: DataFrame, quarters: DataFrame) -> DataFrame:
    """Every price target with the latest quarterly results filed before its day.

    ``quarters`` has one row per ``symbol`` and ``date`` with ``fillingdate`` and figures, which are
    null where no quarter was known.  The times for which a quarter was the latest are cut into
    months, so both sides meet by company and month, and a target meets exactly one of them.
    """
    day = F.to_date("published_date")
    span = stored.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    month = lambda d: F.trunc(d, "month")
    known = filed_quarters(quarters).crossJoin(F.broadcast(span)).withColumns({
        "_from": F.greatest("since", "first"),
        "_to": F.least(F.coalesce(F.date_sub("until", 1), "last"), "last")}).filter("_from <= _to")
    known = known.select(
        F.col("symbol").alias("_symbol"), "since", "until", "quarter",
        F.explode(F.sequence(month("_from"), month("_to"), F.expr("interval 1 month"))).alias("_month"))
    targets = stored.select("ingest_seq", "symbol", "published_date", "price_target", day.alias("_day"))
    met = ((F.col("symbol") == F.col("_symbol")) & (month("_day") == F.col("_month"))
           & (F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until"))))
    figures = [c for c in quarters.columns if c not in ("symbol", "date")]
    return targets.join(known, met, "left").select(
        "ingest_seq", "symbol", "published_date", "price_target", F.col("quarter.date").alias("statement_date"),
        *(F.col(f"quarter.{c}").alias(c) for c in figures))
