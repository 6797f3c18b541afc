"""Loading fetch runs onto filled tables, against a plain loop over the same responses."""

import datetime as dt
import json
import re
from collections import Counter

from pyspark.sql import functions as F

from finlake.feeds import FEEDS
from finlake.jobs import ingest
from finlake.operators.loads import counts_by_run
from finlake.plans.loads import load_runs, refresh_peers_with_data
from finlake.session import work_dir
from finlake.sources.rest import from_service
from finlake.sources.tables import read_layers, read_table


def day(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?Z?)?", text or ""):
        try:
            return dt.date.fromisoformat(text[:10])
        except ValueError:
            pass


def number(value):
    try:
        return None if value is None or isinstance(value, bool) else float(value)
    except ValueError:
        return None


def time(text):
    try:
        return dt.datetime.fromisoformat(text.removesuffix("Z"))
    except (AttributeError, ValueError):
        return None


def year_end(year):
    return dt.date(int(year), 12, 31) if re.fullmatch(r"\d+", str(year)) else None


def records(response):
    try:
        body = json.loads(response["body"])
    except (TypeError, ValueError):
        return []
    items = enumerate(body) if isinstance(body, list) else [(0, body)]
    return [(pos, item) for pos, item in items if isinstance(item, dict) and item]


def key_of(feed, item, response, whole):
    if feed == "price_target_news":
        return item.get("symbol"), (time(item.get("publishedDate")), item.get("analystName") or "",
                                    number(item.get("priceTarget")))
    low = lambda record: {k.lower().replace(" ", "_").replace("-", "_"): v for k, v in record.items()}
    own, has = low(item), {k for _, record in whole for k in low(record)}
    field = lambda name: own.get(name) if name in has else response[name]
    if feed == "dcf":
        return field("symbol"), day(own.get("date")) or year_end(field("year"))
    return field("symbol"), feed == "news_press_releases" and day(own.get("publisheddate")) or day(own.get("date"))


def stored_keys(rows, feed):
    for r in rows:
        if feed == "price_target_news":
            yield r["symbol"], (r["published_date"], r["analyst_name"] or "", r["price_target"])
        elif feed == "dcf":
            yield r["symbol"], r["date"] or year_end(r["year"])
        else:
            yield r["symbol"], feed == "news_press_releases" and r["publisheddate"] or r["date"]


def plain_outcomes(spark, folder):
    responses = read_table(spark, folder, "api_responses").orderBy("batch_id", "response_id").collect()
    held = {feed: set(stored_keys(read_table(spark, folder, f.table).collect(), feed))
            for feed, f in FEEDS.items() if feed != "stock_peers"}
    edges = {(r["symbol"], r["peer_symbol"]) for r in read_table(spark, folder, "stock_peers").collect()}
    out, last = {}, {}
    for r in responses:
        whole = records(r) if r["status"] == 200 else []
        for pos, item in whole:
            place = r["response_id"], pos
            if r["feed"] == "stock_peers":
                pair = r["symbol"], item.get("symbol")
                if pair[1] is None or pair[0] == pair[1]:
                    out[place] = "ignored" if pair[1] else "rejected"
                    continue
                if pair in last:
                    out[last[pair]] = "skipped"
                last[pair], out[place] = place, "updated" if pair in edges else "inserted"
                continue
            key = key_of(r["feed"], item, r, whole)
            out[place] = "rejected" if key[0] is None else "skipped" if key in held[r["feed"]] else "inserted"
            held[r["feed"]].add(key)
    return out, responses


def test_every_record_has_the_outcome_of_a_plain_loop(spark, odd_dir):
    want, responses = plain_outcomes(spark, odd_dir)
    found = ingest.load_outcomes(spark, odd_dir).collect()
    assert len(found) == len(want) and {(r["response_id"], r["pos"]): r["outcome"] for r in found} == want
    assert all((r["reason"] is not None) == (r["outcome"] == "rejected") for r in found)
    run = {r["response_id"]: (r["batch_id"], r["feed"]) for r in responses}
    counts = Counter((*run[place[0]], outcome) for place, outcome in want.items())
    rows = ingest.incremental_refresh(spark, odd_dir).collect()
    assert {(r["batch_id"], r["feed"]) for r in rows} == {v for v in run.values() if v[1] != "stock_peers"}
    for r in rows:
        assert [r[o] for o in ("inserted", "skipped", "rejected")] == [
            counts[r["batch_id"], r["feed"], o] for o in ("inserted", "skipped", "rejected")]
        assert r["received"] == r["inserted"] + r["skipped"] + r["rejected"]


def test_a_second_load_inserts_nothing_and_a_broken_table_stops_no_other(spark, odd_dir):
    responses = read_table(spark, odd_dir, "api_responses")
    warehouse = work_dir(spark, "warehouse")
    before = read_table(spark, odd_dir, "income_statements").count()
    first = load_runs(spark, responses, warehouse, below=[odd_dir])
    new = first.inserted["income_statements"].count()
    both = read_layers(spark, [odd_dir, warehouse], "income_statements")
    assert new > 0 and both.count() == before + new == both.select("ingest_seq").distinct().count()
    stored = spark.read.parquet(f"{warehouse}/financial_metrics.parquet").count()
    again = load_runs(spark, responses, warehouse, below=[odd_dir])
    assert not again.failed and again.outcomes.filter("outcome = 'inserted'").isEmpty()
    assert spark.read.parquet(f"{warehouse}/financial_metrics.parquet").count() == stored

    broken = work_dir(spark, "broken")
    spark.range(3).write.parquet(f"{broken}/financial_ratios.parquet/id=x")  # no table of ratios
    spark.range(3).select(F.lit(1).alias("symbol"), F.array("id").alias("date")).write.parquet(
        f"{broken}/balance_sheets.parquet")
    partly = load_runs(spark, responses, work_dir(spark, "warehouse"), below=[odd_dir, broken])
    assert "balance_sheet_statement" in partly.failed and partly.inserted["income_statements"].count() == new
    counts = {r["feed"]: r["received"] for r in counts_by_run(responses, partly.outcomes, list(partly.failed)).collect()}
    assert counts["balance_sheet_statement"] is None and counts["income_statement"] is not None


def test_peers_get_their_statements_from_the_service(spark):
    edges = "symbol string, peer_symbol string, company_name string, updated_at timestamp_ntz"
    base = work_dir(spark, "tables")
    spark.createDataFrame([("AAA", "OLD", "Old", None)], edges).write.parquet(f"{base}/stock_peers.parquet")
    spark.createDataFrame([(1, "OLD", dt.date(2020, 1, 1), 0.1)], "ingest_seq long, symbol string, date date, "
                          "netprofitmargin double").write.parquet(f"{base}/financial_ratios.parquet")
    lists = spark.createDataFrame([(1, 1, "stock_peers", "AAA", 200, '[{"symbol": "NEW"}, {"symbol": "NONE"}]')],
                                  "response_id long, batch_id long, feed string, symbol string, status int, body string")

    def answer(feed, params):  # an invented service that knows one company
        if params["symbol"] != "NEW" or params["period"] != "annual":
            return 404, None, "unknown"
        number = {"ratios": "netProfitMargin", "income_statement": "revenue"}.get(feed, "other")
        return 200, json.dumps([{"date": "2024-12-31", number: 7}, {"date": "2023-12-31", number: 6}]), None

    fetch, warehouse = from_service(answer, 2, 1e6), work_dir(spark, "warehouse")
    first = refresh_peers_with_data(spark, lists, fetch, warehouse, [base])
    rows = {tuple(r) for r in first.select("symbol", "peer_symbol", "date", "netprofitmargin", "revenue").collect()}
    assert rows == {("AAA", "OLD", dt.date(2020, 1, 1), 0.1, None), ("AAA", "NEW", dt.date(2024, 12, 31), 7.0, 7.0)}
    again = refresh_peers_with_data(spark, lists, fetch, work_dir(spark, "warehouse"), [base, warehouse])
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
