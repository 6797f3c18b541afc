"""Response parsing and typed loads on rows built here and on the stored tables."""

import io
import json
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark.sql import functions as F
from finlake.operators.requests import select_symbols
from finlake.operators.targets import parse_price_targets
from finlake.sources.rest import HttpTransport
from finlake.sources.responses import response_records, stamp_metadata

RESPONSE = ("response_id long, batch_id long, feed string, symbol string, year int, quarter int, "
            "period string, request_key string, status int, body string")


def responses(spark, *bodies, feed="income_statement"):
    return spark.createDataFrame([(i, 1, feed, "ABC", 2024, None, "annual", f"k{i}", 200, body)
                                  for i, body in enumerate(bodies)], RESPONSE)


def test_text_after_the_value_makes_a_body_malformed(spark):
    good = ['{"a":1}', ' [{"a":1}] ', '[{"a":"]}"},{"a":2}]']
    bad = ['{"a":1} junk', '[{"a":1}]]', '{"a":1}{"b":2}', '[{"a":1}', '', None]
    found = response_records(responses(spark, *good, *bad)).groupBy("response_id").count().collect()
    assert {r["response_id"]: r["count"] for r in found} == {0: 1, 1: 1, 2: 2}


def test_one_large_response_is_parsed_and_stamped(spark):
    body = json.dumps([{"revenue": i, "date": "2024-01-31", "link": "x" * 150} for i in range(20_000)])
    rows = stamp_metadata(response_records(responses(spark, body)))
    assert rows.agg(F.count("*"), F.count_distinct("pos"), F.min("symbol")).first()[:] == (
        20_000, 20_000, "ABC")


def test_only_plain_numbers_are_prices(spark):
    values = [12.5, "12.5", "1e2", "NaN", "12d", "Infinity", "", None]
    body = json.dumps([{"symbol": "ABC", "priceTarget": v} for v in values])
    rows = parse_price_targets(response_records(responses(spark, body, feed="price_target_news")))
    assert [r["price_target"] for r in rows.orderBy("pos").collect()] == [
        12.5, 12.5, 100.0, None, None, None, None, None]


def test_listed_symbols_lose_only_white_space(spark):
    rows = select_symbols(spark, spark.range(0).select(F.lit("X").alias("symbol")), " 0AB1, MSFT\t,,0AB1")
    assert {(r["symbol"], r["pos"]) for r in rows.collect()} == {("0AB1", 0), ("MSFT", 1)}


def canned(feed, params):
    """Answers of an invented service: one statement a year, one price target, nothing else."""
    if feed == "income_statement":
        return 200, json.dumps([{"date": f"{params['year']}-12-31", "revenue": 5.0}]), None
    if feed == "price_target_news":
        return 200, json.dumps([{"symbol": "ABC", "publishedDate": "2024-05-01T10:00:00.000Z",
                                 "priceTarget": 12.0, "priceWhenPosted": 10.0}]), None
    return 200, "null", None


def test_requests_to_the_service(monkeypatch):
    asked = []

    class Answer(io.BytesIO):
        status = 200

    def answer(url, timeout):
        asked.append(url)
        if "year=2020" in url:
            raise urllib.error.HTTPError(url, 402, "payment required", {}, None)
        if "year=2021" in url:
            raise TimeoutError("too slow")
        return Answer("[é]".encode())

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    monkeypatch.setenv("SERVICE_KEY", "made-up")  # invented for the test
    call = HttpTransport("https://service.example/v1/", "SERVICE_KEY")
    assert call("income_statement", {"symbol": "A&B", "year": "2024"}) == (200, "[é]", None)
    assert asked == ["https://service.example/v1/income-statement?symbol=A%26B&year=2024&apikey=made-up"]
    assert call("income_statement", {"year": "2020"}) == (402, None, "payment required")
    assert call("income_statement", {"year": "2021"}) == (0, None, "TimeoutError: too slow")
