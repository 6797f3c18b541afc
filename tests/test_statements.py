"""Versions of fetched statements, the union of all records, and appends that fail."""

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from finlake.jobs.ingest import append_tables, union_of_records
from finlake.operators.statements import VERSIONED_FEEDS, statement_versions
from finlake.session import work_dir
from finlake.sources.tables import read_table
from tests.test_keyed_loads import day, records

RESPONSE = ("response_id long, batch_id string, feed string, symbol string, year int, quarter int, period string, "
            "request_key string, status int, fetched_at timestamp_ntz, body string")


def answers(spark, feed_bodies):
    """Responses made up for the test, an hour apart."""
    start = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([
        (i, "b", feed, "AAA", None, None, None, str(i), 200, start + dt.timedelta(hours=i), json.dumps(body))
        for i, (feed, body) in enumerate(feed_bodies)], RESPONSE)


def plain_versions(responses):
    held = defaultdict(list)
    for r in sorted(responses, key=lambda r: (r["fetched_at"], r["response_id"])):
        for _, item in records(r) if r["status"] == 200 and r["feed"] in VERSIONED_FEEDS else []:
            own = {k.lower().replace(" ", "_").replace("-", "_"): v for k, v in item.items()}
            symbol, date = own.get("symbol") or r["symbol"], day(own.get("date"))
            figures = {k: float(v) for k, v in own.items() if type(v) in (int, float)}
            versions = held[r["feed"], symbol, date, own.get("period")]
            if symbol and date and (not versions or versions[-1][1] != figures):
                versions.append((r["fetched_at"], figures))
    return {(*key, i + 1): (start, versions[i + 1][0] if i + 1 < len(versions) else None, figures)
            for key, versions in held.items() for i, (start, figures) in enumerate(versions)}


def found_versions(responses):
    rows = statement_versions(responses).collect()
    found = {tuple(r[:5]): tuple(r[5:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_versions_equal_a_plain_loop(spark, odd_dir):
    responses = read_table(spark, odd_dir, "api_responses")
    want = plain_versions(responses.collect())
    assert want and found_versions(responses) == want


def test_a_return_to_older_figures_is_a_version_and_a_repeat_is_not(spark):
    item = lambda revenue, **more: {"date": "2024-12-31", "period": "FY", "revenue": revenue, **more}
    responses = answers(spark, [("income_statement", body) for body in (
        [item(1)], [item(1), item(2)], [item(1)], [item(1, period=None)], [item(1, date="2024-13-01")])])
    found = found_versions(responses)
    assert found == plain_versions(responses.collect())
    year = [found["income_statement", "AAA", dt.date(2024, 12, 31), "FY", v] for v in (1, 2, 3)]
    assert [(f["revenue"], start.hour, end and end.hour) for start, end, f in year] == [
        (1, 0, 1), (2, 1, 2), (1, 2, None)]
    assert len(found) == 4 and found_versions(responses.limit(0)) == {}


def test_the_union_of_records_has_a_type_per_column(spark):
    union = union_of_records(answers(spark, [
        ("income_statement", [{"date": "2024-12-31", "cik": "0012", "netIncome": 5, "eps": 1, "mixed": 1, "final": True}]),
        ("ratios", {"Gross Margin": 0.5, "eps": 1.5, "mixed": "n/a", "nothing": None})]))
    types = dict(union.dtypes)
    assert union.columns[:8] == ["response_id", "pos", "data_source", "symbol", "year", "quarter", "period", "date"]
    assert [types[c] for c in ("cik", "netincome", "gross_margin", "eps", "mixed", "final", "nothing")] == [
        "string", "bigint", "double", "double", "string", "boolean", "string"]
    first, second = union.orderBy("response_id").collect()
    assert (first["cik"], first["netincome"], first["eps"], first["mixed"], first["final"]) == ("0012", 5, 1.0, "1", True)
    assert (second["gross_margin"], second["eps"], second["mixed"], second["cik"]) == (0.5, 1.5, "n/a", None)


def test_a_failed_append_says_why_and_leaves_every_table_whole(spark):
    target, rows = work_dir(spark, "appended"), spark.range(5)
    staged = {"kept": rows, "failing": rows, "changed": rows}
    assert {r["rows_written"] for r in append_tables(spark, staged, target).collect()} == {5}
    staged["failing"] = rows.select(F.when(F.col("id") < 4, F.col("id")).otherwise(
        F.raise_error(F.lit("unreadable row"))).alias("id"))
    staged["changed"] = rows.withColumnRenamed("id", "other")
    report = {r["table_name"]: r for r in append_tables(spark, staged, target).collect()}
    assert report["kept"]["rows_written"] == 10 and report["kept"]["error"] is None
    assert report["failing"]["rows_written"] is None and "unreadable row" in report["failing"]["error"]
    assert "columns differ" in report["changed"]["error"]
    assert spark.read.parquet(f"{target}/failing.parquet").count() == 5
    assert spark.read.parquet(f"{target}/changed.parquet").columns == ["id"]
