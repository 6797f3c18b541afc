"""Planning requests: which symbols a run works on, the request grid and its parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.feeds import FEEDS, STATEMENT_FEEDS, full_run_grid
from finlake.functions.columns import request_key

GRID_DDL = "feed STRING, year INT, quarter INT, period STRING"


def select_symbols(spark: SparkSession, default_symbols: DataFrame, symbols: str | None,
                   limit: int = 3) -> DataFrame:
    """The symbols of a run: the parts of a comma-separated list (trimmed, blanks dropped,
    each once at the index of its first occurrence), or else the first ``limit`` symbols of
    ``default_symbols`` in binary order.  Output: ``symbol, pos``."""
    if symbols is not None and any(p.strip() for p in symbols.split(",")):
        listed = spark.range(1).select(
            F.filter(F.transform(F.split(F.lit(symbols), ","),
                                 lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")),
                     lambda x: x != "").alias("_parts"))
        parts = listed.select(F.posexplode("_parts").alias("pos", "symbol"))
        return parts.groupBy("symbol").agg(F.min("pos").cast("int").alias("pos"))
    first = default_symbols.select("symbol").filter(F.col("symbol").isNotNull()).distinct()
    first = first.orderBy("symbol").limit(int(limit))
    # At most ``limit`` rows remain, so numbering them in one partition is cheap.
    numbered = first.withColumn("pos", F.row_number().over(Window.orderBy("symbol")) - 1)
    return numbered.select("symbol", F.col("pos").cast("int"))


def request_grid(symbols: DataFrame) -> DataFrame:
    """Every symbol expanded into the 33 requests of a full run, with its request key."""
    spark = symbols.sparkSession
    grid = spark.createDataFrame(full_run_grid(), GRID_DDL)
    planned = symbols.select("symbol").distinct().crossJoin(F.broadcast(grid))
    return planned.select(
        "symbol", "feed", "year", "quarter", "period",
        request_key("feed", "symbol", "year", "quarter", "period").alias("request_key"))


def _feed_is(names) -> Column:
    return F.col("feed").isin(list(names))


def request_params(requests: DataFrame) -> DataFrame:
    """Each request's query parameters as text, from its feed's rules and fixed extras."""
    uses_symbols = [f.name for f in FEEDS.values() if "symbols" in f.params]
    with_year = [*STATEMENT_FEEDS, "earning_call_transcript"]
    defaults = {f.name: f.default_period for f in FEEDS.values() if f.default_period}
    period = F.col("period")
    for feed, value in defaults.items():
        period = F.when((F.col("feed") == feed) & F.col("period").isNull(), F.lit(value)).otherwise(
            period)
    entries = [
        (F.lit("symbol"), F.when(~_feed_is(uses_symbols), F.col("symbol"))),
        (F.lit("symbols"), F.when(_feed_is(uses_symbols), F.col("symbol"))),
        (F.lit("year"), F.when(_feed_is(with_year), F.col("year").cast("string"))),
        (F.lit("quarter"), F.when(F.col("feed") == "earning_call_transcript",
                                  F.col("quarter").cast("string"))),
        (F.lit("period"), period),
    ]
    extra_keys = sorted({k for f in FEEDS.values() for k in f.extras})
    for key in extra_keys:
        value = F.lit(None).cast("string")
        for f in FEEDS.values():
            if key in f.extras:
                value = F.when(F.col("feed") == f.name, F.lit(f.extras[key])).otherwise(value)
        entries.append((F.lit(key), value))
    pairs = [c for kv in entries for c in kv]
    params = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return requests.select("request_key", "feed", "symbol", params.alias("params"))
