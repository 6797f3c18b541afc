"""Worked examples and properties of the operators on small rows built here."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from finlake.functions.columns import (bullish, fiscal_quarter, fixed_text,
                                       parse_day, parse_utc_timestamp, request_key)
from finlake.operators import peers, targets
from finlake.operators.keys import first_per_key, latest_per_key, rank_in_group
from finlake.operators.lookup import tiered_lookup
from finlake.operators.ratios import derived_metrics
from finlake.operators.store import (append_new_keys, fold_financial_metrics, read_store)
from finlake.schemas import FINANCIAL_METRICS_DDL, table_schema
from finlake.sources.files import read_csv, write_csv
from finlake.sources.responses import json_records, response_records, stamp_metadata

RESPONSES_DDL = ("response_id BIGINT, batch_id BIGINT, feed STRING, symbol STRING, year INT, "
                 "quarter INT, period STRING, request_key STRING, status INT, body STRING, "
                 "error STRING, fetched_at TIMESTAMP_NTZ")
TS = dt.datetime(2024, 1, 1)


def responses(spark, rows):
    full = [(i, 0, feed, sym, year, None, None, f"k{i}", status, body, None, TS)
            for i, (feed, sym, year, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, RESPONSES_DDL)


def test_fiscal_quarter_labels(spark):
    df = spark.createDataFrame([("Q1",), ("Q10",), ("Q0",), ("Q",), ("FY",), ("q2",),
                                ("quarter",), (" Q3",), (None,)], "period STRING")
    got = [r[0] for r in df.select(fiscal_quarter("period")).collect()]
    assert got == [1, 1, 0, None, None, None, None, None, None]


def test_dates_and_timestamps(spark):
    df = spark.createDataFrame([("2024-03-31 17:00:00",), ("2024-02-30",), ("2024-13-01",),
                                ("2024-03-31T08:00:00.5Z",), ("31/03/2024",), ("2024-03-31",)],
                               "v STRING")
    got = [r[0] for r in df.select(parse_day("v")).collect()]
    assert got == [dt.date(2024, 3, 31), None, None, dt.date(2024, 3, 31), None,
                   dt.date(2024, 3, 31)]
    ts = spark.createDataFrame([("2023-10-03T08:58:43.000Z",), ("nonsense",)], "v STRING")
    got = [r[0] for r in ts.select(parse_utc_timestamp("v")).collect()]
    assert got == [dt.datetime(2023, 10, 3, 8, 58, 43), None]


def test_bullish_and_number_text(spark):
    df = spark.createDataFrame([(110.0, 100.0), (100.0, 100.0), (90.0, 100.0),
                                (float("nan"), 100.0), (None, 100.0)], "t DOUBLE, p DOUBLE")
    assert [r[0] for r in df.select(bullish("t", "p")).collect()] == [1, 1, 0, 0, 0]
    nums = spark.createDataFrame([(2.675,), (0.25,), (-1500.0,), (float("nan"),)], "x DOUBLE")
    assert [r[0] for r in nums.select(fixed_text("x", 1)).collect()] == ["2.7", "0.3", "-1500.0",
                                                                         None]


def test_json_records_shapes(spark):
    bodies = [("income_statement", "A", 2024, 200, '[{"a": 1}, {"b": "x"}]'),
              ("income_statement", "A", 2024, 200, '{"a": 1, "a": 2}'),
              ("income_statement", "A", 2024, 200, "[]"),
              ("income_statement", "A", 2024, 200, "{}"),
              ("income_statement", "A", 2024, 200, "12"),
              ("income_statement", "A", 2024, 200, '[{"a": 1'),
              ("income_statement", "A", 2024, 500, '[{"a": 1}]'),
              ("income_statement", "A", 2024, 200, '[3, {}, {"c": null}]')]
    recs = json_records(responses(spark, bodies)).collect()
    by_response = {}
    for r in recs:
        by_response.setdefault(r["response_id"], []).append(r)
    assert len(by_response[0]) == 2
    assert by_response[1][0]["record"] == {"a": "2"}
    assert set(by_response) == {0, 1, 7}
    assert by_response[7][0]["pos"] == 2 and by_response[7][0]["record"] == {"c": None}


def test_stamping_only_where_the_response_lacks_the_field(spark):
    bodies = [("income_statement", "A", 2024, 200, '[{"x": 1}, {"x": 2}]'),
              ("income_statement", "A", 2024, 200, '[{"year": 2023}, {"year": null}, {"x": 3}]')]
    got = sorted((r["response_id"], r["pos"], r["year"], r["data_source"])
                 for r in stamp_metadata(response_records(responses(spark, bodies))).collect())
    assert got == [(0, 0, 2024, "income_statement"), (0, 1, 2024, "income_statement"),
                   (1, 0, 2023, "income_statement"), (1, 1, None, "income_statement"),
                   (1, 2, None, "income_statement")]


def test_tiered_lookup_tiers(spark):
    lookup = spark.createDataFrame(
        [(1, "S", dt.date(2023, 12, 31), 100.0), (2, "S", dt.date(2023, 6, 15), 80.0),
         (3, "S", dt.date(2023, 6, 30), None)],
        "ingest_seq BIGINT, symbol STRING, date DATE, enterprisevalue DOUBLE")
    probes = spark.createDataFrame(
        [("S", dt.date(2023, 12, 31)), ("S", dt.date(2023, 6, 30)), ("S", dt.date(2023, 6, 29)),
         ("S", dt.date(2023, 3, 31)), ("S", dt.date(2024, 1, 1))], "symbol STRING, date DATE")
    got = {r["date"]: (r["tier"], r["enterprisevalue"])
           for r in tiered_lookup(probes, lookup, ["enterprisevalue"]).collect()}
    assert got == {dt.date(2023, 12, 31): ("day", 100.0), dt.date(2023, 6, 30): ("day", None),
                   dt.date(2023, 6, 29): ("month", 80.0), dt.date(2023, 3, 31): ("year", 100.0),
                   dt.date(2024, 1, 1): ("none", None)}


def test_derived_metrics_hit_and_miss(spark):
    row = {"revenue": 200.0, "ebitda": 60.0, "operatingincome": 40.0, "interestexpense": 10.0,
           "capitalexpenditure": -20.0, "totaldebt": 90.0, "totalstockholdersequity": 50.0,
           "netincome": 25.0, "price": 100.0, "freecashflow": 30.0,
           "enterprisevaluemultiple": 10.0}
    hit = dict(row, lookup_enterprisevalue=800.0, lookup_addtotaldebt=100.0,
               lookup_marketcapitalization=750.0)
    for values, want in [(hit, {"ev_sales_ratio": 4.0, "ev_ebit_ratio": 20.0,
                                "totaldebt_ev_ratio": 0.125, "debt_to_equity_ratio": 2.0,
                                "fcf_yield": 0.04, "pe_ratio": 4.0,
                                "ebitdalesscapex_interestexpense_ratio": 4.0}),
                         (row, {"ev_sales_ratio": 3.0, "ev_ebit_ratio": 15.0,
                                "totaldebt_ev_ratio": 0.15, "debt_to_equity_ratio": 1.8,
                                "fcf_yield": None, "pe_ratio": 4.0})]:
        cols = ", ".join(f"{k} DOUBLE" for k in values)
        df = spark.createDataFrame([tuple(values.values())], cols)
        d = derived_metrics({k: F.col(k) for k in values})
        got = df.select(*[d[k].alias(k) for k in want]).first().asDict()
        for k, v in want.items():
            assert (got[k] is None) if v is None else math.isclose(got[k], v), (k, got[k])
    zero = spark.createDataFrame([(60.0, 40.0, 0.0)], "ebitda DOUBLE, operatingincome DOUBLE, "
                                                     "interestexpense DOUBLE")
    d = derived_metrics({k: F.col(k) for k in zero.columns})
    assert zero.select(d["ebitda_interestexpense_ratio"]).first()[0] is None


def _edges(spark, rows):
    return spark.createDataFrame(rows, "symbol STRING, peer_symbol STRING, company_name STRING, "
                                       "updated_at TIMESTAMP_NTZ")


def test_peer_upsert_and_replace(spark):
    stored = _edges(spark, [("A", "B", "b", TS), ("A", "C", "c", TS)])
    peer_bodies = [("stock_peers", "A", None, 200,
                    '[{"symbol": "A", "companyName": "self"}, '
                    '{"symbol": "B", "companyName": "b2"}, {"symbol": "D", "companyName": "d"}]')]
    resp = responses(spark, peer_bodies)
    edges = peers.parse_peer_edges(response_records(resp, feeds=["stock_peers"]))
    run = dt.datetime(2026, 1, 1)
    up = {(r["peer_symbol"], r["company_name"]) for r in
          peers.upsert_peers(stored, edges, run).collect()}
    assert up == {("B", "b2"), ("C", "c"), ("D", "d")}
    audit = peers.peer_load_audit(stored, edges).first()
    assert (audit["inserted"], audit["updated"], audit["skipped"]) == (1, 1, 0)
    latest = peers.refreshed_lists(resp)
    rep = {(r["peer_symbol"], r["company_name"]) for r in
           peers.replace_peers(stored, latest, edges, run).collect()}
    assert rep == {("B", "b2"), ("D", "d")}
    empty = responses(spark, [("stock_peers", "A", None, 200, "[]")])
    empty_edges = peers.parse_peer_edges(response_records(empty, feeds=["stock_peers"]))
    cleared = peers.replace_peers(stored, peers.refreshed_lists(empty), empty_edges, run)
    assert cleared.count() == 0
    failed = responses(spark, [("stock_peers", "A", None, 500, None)])
    kept = peers.replace_peers(stored, peers.refreshed_lists(failed), empty_edges, run)
    assert kept.count() == 2


def test_price_target_key_treats_null_and_empty_analyst_alike(spark):
    stored = spark.createDataFrame([], table_schema("price_target_news"))
    # Two made-up payload records that differ only in a null versus an empty analyst name.
    body = ('[{"symbol": "S", "publishedDate": "2024-01-02T00:00:00.000Z", "priceTarget": 10, '
            '"priceWhenPosted": 9, "analystName": null}, {"symbol": "S", "publishedDate": '
            '"2024-01-02T00:00:00.000Z", "priceTarget": 10, "priceWhenPosted": 9, '
            '"analystName": ""}, {"publishedDate": "2024-01-03T00:00:00Z", "priceTarget": 5}]')
    resp = responses(spark, [("price_target_news", "S", None, 200, body)])
    parsed = targets.parse_price_targets(response_records(resp))
    fresh = targets.new_price_targets(stored, parsed).collect()
    assert len(fresh) == 1 and fresh[0]["bullish"] == 1 and fresh[0]["news_base_url"] == ""
    assert parsed.filter(F.col("symbol").isNull()).count() == 1


def test_first_latest_and_rank_against_brute_force(spark):
    rows = [(i, f"S{i % 3}", dt.date(2020 + i % 4, 1 + i % 12, 1) if i % 7 else None, float(i))
            for i in range(200)]
    df = spark.createDataFrame(rows, "ingest_seq BIGINT, symbol STRING, date DATE, v DOUBLE")
    first = {(r["symbol"], r["date"]): r["ingest_seq"]
             for r in first_per_key(df, ["symbol", "date"]).collect()}
    brute = {}
    for seq, sym, d, _ in rows:
        brute.setdefault((sym, d), seq)
    assert first == brute
    latest = {r["symbol"]: r["ingest_seq"] for r in latest_per_key(df, ["symbol"]).collect()}
    for sym in ("S0", "S1", "S2"):
        mine = [r for r in rows if r[1] == sym and r[2] is not None]
        top = max(r[2] for r in mine)
        assert latest[sym] == min(r[0] for r in mine if r[2] == top)
    ranked = rank_in_group(df, ["symbol"], "date", "rk", partitions=5)
    window = Window.partitionBy("symbol").orderBy(F.col("date").desc_nulls_last())
    expect = df.withColumn("rk", F.rank().over(window).cast("int"))
    assert sorted(ranked.collect()) == sorted(expect.collect())


def test_peer_groups_against_union_find(spark):
    pairs = [("A", "B"), ("B", "C"), ("D", "E"), ("F", "F"), ("G", "C"), ("H", "I"), ("I", "H"),
             ("J", "K"), ("K", "L"), ("L", "M"), ("M", "N")]
    df = _edges(spark, [(a, b, None, TS) for a, b in pairs])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = {r["symbol"]: (r["group_symbol"], r["group_size"])
           for r in peers.peer_groups(df).collect()}
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    assert got == want


def test_store_load_is_idempotent(spark, sf001):
    from finlake.jobs.common import numeric_feeds

    store_path = os.path.join(tempfile.mkdtemp(prefix="run-store-"), "financial_metrics")
    rows = fold_financial_metrics(numeric_feeds(spark, sf001))
    append_new_keys(spark, rows, store_path, FINANCIAL_METRICS_DDL)
    once = read_store(spark, store_path, FINANCIAL_METRICS_DDL).count()
    append_new_keys(spark, rows, store_path, FINANCIAL_METRICS_DDL)
    assert read_store(spark, store_path, FINANCIAL_METRICS_DDL).count() == once == rows.count()


def test_csv_round_trip_keeps_every_value(spark, odd_dir):
    from finlake.sources.tables import read_table

    t = read_table(spark, odd_dir, "price_target_news")
    # Made-up rows with the characters that break naive CSV handling.
    extra = spark.createDataFrame(
        [(1, "S", dt.datetime(2024, 1, 1, 1, 2, 3, 456789), 'a "quoted", text', "",
          None, float("nan"), None, 1.0, "$1,000", "line\nbreak", "  padded ü  ", "\\N"),
         (2, "\\\\N", None, "\\N\n", "\\", None, None, None, None, "N", None, None, "\\n")],
        table_schema("price_target_news"))
    src = t.unionByName(extra)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "out")
    write_csv(src, folder)
    with pytest.raises(AnalysisException):
        write_csv(src, folder)  # never replaces what a folder holds
    back = read_csv(spark, folder, table_schema("price_target_news"))
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
