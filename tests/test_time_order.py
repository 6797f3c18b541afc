"""Ranks, previous rows and as-of lookups of large groups, against plain loops."""

import datetime as dt
import random

from pyspark.sql import functions as F

from finlake.operators.keys import in_ranges, previous_in_group, rank_in_group
from finlake.operators.targets import target_fundamentals


def hot_rows(spark):
    """One group holds nine rows in ten."""
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.9 else rng.choice(["a", None]), rng.choice([None, *range(50)]), i)
            for i in range(2000)]
    return rows, spark.createDataFrame(rows, "g string, t int, id int")


def test_ranks_do_not_depend_on_reused_exchanges(spark):
    rows, df = hot_rows(spark)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = {r["id"]: r["rank"] for r in rank_in_group(df, ["g"], "t", partitions=16).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    low = lambda t: -1 if t is None else t
    assert found == {i: 1 + sum(h == g and low(u) > low(t) for h, u, _ in rows) for g, t, i in rows}


def test_previous_rows_cross_ranges(spark):
    rows, df = hot_rows(spark)
    spread = in_ranges(df, [F.col("g"), F.col("t"), F.col("id")], 16).filter("g = 'hot'")
    assert spread.select("_pid").distinct().count() > 8
    found = {r["id"]: r["previous"] and r["previous"]["id"]
             for r in previous_in_group(df, ["g"], ["t", "id"], ["id"]).collect()}
    want, last = {}, {}
    for g, t, i in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0, r[2])):
        want[i], last[g] = last.get(g), i
    assert found == want


def test_fundamentals_never_look_ahead(spark):
    rng, day = random.Random(5), lambda n: dt.date(2022, 1, 1) + dt.timedelta(n)
    quarters = [(s, day(90 * i), rng.choice([None, day(90 * i + rng.randrange(10, 400))]), float(i))
                for s in "ab" for i in range(12)]
    at = lambda n: dt.datetime.combine(day(n), dt.time(rng.randrange(24)))
    targets = [(i, rng.choice("aaaaabc"), rng.choice([None] + [at(n) for n in range(-20, 1500, 7)]), 1.0)
               for i in range(600)]
    found = target_fundamentals(
        spark.createDataFrame(targets, "ingest_seq long, symbol string, published_date timestamp_ntz, price_target double"),
        spark.createDataFrame(quarters, "symbol string, date date, fillingdate date, eps double")).collect()
    want = {}
    for i, symbol, time, _ in targets:
        known = [q[1:] for q in quarters if time and q[0] == symbol and q[2] and q[2] < time.date()]
        want[i] = max(known, default=(None, None, None))
    assert len(found) == len(targets)
    assert {r["ingest_seq"]: (r["statement_date"], r["fillingdate"], r["eps"]) for r in found} == want
