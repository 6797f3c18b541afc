"""Loading fetch runs into a warehouse of filled tables, with an outcome for every record.

A warehouse may lie on top of other folders of tables: it adds rows to theirs and leaves their files
alone.  For each feed the new rows go to its table, and only those are folded into the two stores.
Records that are rejected go to the ``rejected_records`` table.  ``load_outcomes`` keeps what became
of each record, so counts never need the load to run again.  Loading the same responses a second
time inserts nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.feeds import FEEDS
from finlake.functions.columns import parse_day, parse_leading_day
from finlake.jobs.common import RUN_DATE, RUN_TS
from finlake.jobs.peers import upsert_peer_graph
from finlake.operators import loads
from finlake.operators.peers import BACKFILL_FEEDS, backfill_requests, peer_comparison, upsert_peers
from finlake.operators.store import append_new_keys, fold_financial_metrics, fold_text_metrics
from finlake.schemas import (FINANCIAL_METRICS_DDL, NUMERIC_FEEDS, TEXT_FEEDS, TEXT_METRICS_DDL,
                             table_schema)
from finlake.sources.rest import as_archive_rows
from finlake.sources.tables import read_layers, read_top_layer, table_path, write_once


@dataclass
class Load:
    """Outcome of each record (``batch_id, response_id, pos, feed, outcome, reason``), the inserted
    rows by table, and why feeds failed."""

    outcomes: DataFrame
    inserted: dict[str, DataFrame] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)


def _append_new(spark: SparkSession, judged: DataFrame, stored: DataFrame, table: str,
                warehouse: str) -> DataFrame:
    """Append the inserted records to the warehouse's table, numbered after all stored rows."""
    last = stored.agg(F.max("ingest_seq")).first()[0] or 0
    rows = judged.filter("outcome = 'inserted'").orderBy(*loads.PLACE).withColumn(
        "ingest_seq", F.lit(last + 1) + F.monotonically_increasing_id())
    columns = table_schema(table).fieldNames()
    path = table_path(warehouse, table)
    rows.select(*columns).write.mode("append").parquet(path)
    return spark.read.schema(table_schema(table)).parquet(path).filter(F.col("ingest_seq") > last)


def _outcome_rows(judged: DataFrame, feed: str, missing: str) -> DataFrame:
    return judged.select(*loads.PLACE, F.lit(feed).alias("feed"), "outcome", F.when(
        F.col("outcome") == "rejected", F.lit(f"missing {missing}")).alias("reason"))


def load_runs(spark: SparkSession, responses: DataFrame, warehouse: str, below: Sequence[str] = (),
              feeds: Sequence[str] = loads.LOADED_FEEDS, read_day: Callable = parse_day,
              run_date: dt.date = RUN_DATE, run_ts: dt.datetime = RUN_TS, parallel_jobs: int = 4) -> Load:
    """Load all fetch runs in ``responses`` into the tables of ``warehouse``, in order.

    ``below`` names the folders that the warehouse lies on.  Feeds load as concurrent jobs; one that
    fails is reported with its reason, and the others go on.  Peer lists (feed ``stock_peers``)
    give a whole new table of edges, ``stock_peers`` in the warehouse, which must not have one yet.
    """
    layers = [*below, warehouse]
    records = write_once(loads.fetched_records(responses.filter(F.col("feed").isin(list(feeds)))),
                         "fetched-records", ["feed"])

    def load(feed: str) -> tuple[str, DataFrame | None, DataFrame | None, str | None]:
        table = FEEDS[feed].table
        try:
            if feed == "stock_peers":
                stored = read_top_layer(spark, layers, table)
                judged = write_once(loads.judge_edges(records, stored), f"judged-{feed}")
                upsert_peers(stored, judged.filter("outcome in ('inserted', 'updated')"), run_ts).write.mode(
                    "errorifexists").parquet(table_path(warehouse, table))
                return feed, judged, None, None
            stored = read_layers(spark, layers, table)
            judged = write_once(loads.judge_records(
                loads.feed_rows(records, feed, read_day), stored, table), f"judged-{feed}")
            return feed, judged, _append_new(spark, judged, stored, table, warehouse), None
        except Exception as error:
            return feed, None, None, f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(parallel_jobs) as pool:
        loaded = list(pool.map(load, feeds))
    outcomes = spark.createDataFrame([], "batch_id BIGINT, response_id BIGINT, pos INT, feed STRING, "
                                         "outcome STRING, reason STRING")
    rejected = None
    for feed, judged, _, _ in loaded:
        if judged is not None:
            rows = _outcome_rows(judged, feed, "peer_symbol" if feed == "stock_peers" else "symbol")
            outcomes = outcomes.unionByName(rows)
            bad = judged.filter("outcome = 'rejected'").select(
                *loads.PLACE, F.lit(feed).alias("feed"), F.to_json(F.struct("*")).alias("record"))
            rejected = bad if rejected is None else rejected.unionByName(bad)
    if rejected is not None:
        rejected.write.mode("append").parquet(table_path(warehouse, "rejected_records"))
    out = Load(write_once(outcomes, "load-outcomes"), {FEEDS[f].table: new for f, _, new, _ in loaded
                                                       if new is not None}, {f: e for f, _, _, e in loaded if e})
    out.outcomes.write.mode("append").parquet(table_path(warehouse, "load_outcomes"))
    numeric = {t: out.inserted[t] for t, _ in NUMERIC_FEEDS if t in out.inserted}
    if numeric:
        append_new_keys(spark, fold_financial_metrics(numeric), table_path(warehouse, "financial_metrics"),
                        FINANCIAL_METRICS_DDL)
    texts = {t: out.inserted[t] for t, _ in TEXT_FEEDS if t in out.inserted}
    if texts:
        append_new_keys(spark, fold_text_metrics(texts, run_date), table_path(warehouse, "text_metrics"),
                        TEXT_METRICS_DDL)
    return out


def refresh_peers_with_data(spark: SparkSession, peer_lists: DataFrame,
                            fetch: Callable[[DataFrame], DataFrame], warehouse: str,
                            below: Sequence[str] = (), run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Refresh the peer graph, fetch and load the statements of every peer, and compare the peers.

    ``fetch`` turns the planned requests into responses, as :func:`finlake.sources.rest.from_service`
    and :func:`finlake.sources.rest.from_archive` do.  The new graph is written to ``warehouse``,
    which must not have one yet.  Returns the comparison of :func:`peer_comparison`.
    """
    layers = [*below, warehouse]
    edges, _ = upsert_peer_graph(spark, read_top_layer(spark, layers, "stock_peers"), peer_lists,
                                 table_path(warehouse, "stock_peers"), run_ts)
    none = F.lit(None).cast("int")
    requests = backfill_requests(edges).select("request_key", "feed", F.col("peer_symbol").alias("symbol"),
                                               none.alias("year"), none.alias("quarter"), "period")
    answers = fetch(requests)
    if "response_id" not in answers.columns:
        answers = as_archive_rows(answers, 0)
    # One run: the first response wins, whatever run an archived one came from.
    answers = write_once(answers.withColumn("batch_id", F.lit(0).cast("long")), "peer-responses")
    done = load_runs(spark, answers, warehouse, below, BACKFILL_FEEDS, parse_leading_day)
    if done.failed:
        raise RuntimeError(f"peer statements did not load: {done.failed}")
    return peer_comparison(edges, read_layers(spark, layers, "financial_ratios"),
                           read_layers(spark, layers, "income_statements"))
