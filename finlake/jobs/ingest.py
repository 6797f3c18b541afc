"""Ingest jobs: planning requests, parsing and staging responses, typed loads and the
response archive; functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.feeds import FEEDS
from finlake.jobs.common import table
from finlake.operators import requests as plan
from finlake.operators import staging
from finlake.operators.keys import anti_join_keys
from finlake.operators.loads import counts_by_run, fetched_metrics
from finlake.operators.store import metric_rows
from finlake.schemas import FEED_TABLES, STORE_DDL, TABLE_DDL, ddl_columns, table_schema
from finlake.session import ensure_semantics, work_dir
from finlake.sources import files
from finlake.sources.responses import column_types, response_records
from finlake.sources.responses import json_records as records_of
from finlake.sources.responses import stamp_metadata as stamp
from finlake.sources.tables import read_if_stored, table_path


def select_symbols(spark: SparkSession, base: str, symbols: str | None = None,
                   limit: int = 3) -> DataFrame:
    """The symbols of a run: a given list, else the first ``limit`` companies with income
    statements in binary order."""
    return plan.select_symbols(spark, table(spark, base, "income_statements"), symbols, limit)


def tracked_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Every company with income statements."""
    return table(spark, base, "income_statements").select("symbol").distinct()


def request_grid(spark: SparkSession, base: str) -> DataFrame:
    """The 33 requests of a full run for every tracked company."""
    return plan.request_grid(tracked_symbols(spark, base))


def request_params(spark: SparkSession, base: str) -> DataFrame:
    """Each planned request's query parameters."""
    return plan.request_params(request_grid(spark, base))


def json_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every successful response as a text map."""
    return records_of(table(spark, base, "api_responses"))


def stamp_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Request metadata filled into records where the whole response lacks it."""
    return stamp(response_records(table(spark, base, "api_responses")))


def normalize_columns(spark: SparkSession, base: str) -> DataFrame:
    """Every raw payload key with the column name it maps to."""
    return staging.normalize_columns(response_records(table(spark, base, "api_responses")))


def route_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each response with the typed table its feed loads into."""
    return staging.route_feed(table(spark, base, "api_responses"))


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every raw date text of the payloads with the day it denotes."""
    return staging.normalize_dates(response_records(table(spark, base, "api_responses")))


def consolidated(responses: DataFrame) -> DataFrame:
    """All records of the responses as name-aligned text maps."""
    records = response_records(responses, flag_keys=("priceTarget", "priceWhenPosted"))
    return staging.consolidated_fields(records)


def consolidate_feed(spark: SparkSession, base: str) -> DataFrame:
    """Records of each feed stacked into one consolidated output per feed."""
    out = consolidated(table(spark, base, "api_responses"))
    folder = work_dir(spark, "consolidated")
    out.write.mode("errorifexists").partitionBy("feed").parquet(folder)
    return spark.read.parquet(folder).select("feed", "response_id", "pos", "fields")


def master_union(spark: SparkSession, base: str) -> DataFrame:
    """All feeds' records as one sparse table: normalised names, identifiers first."""
    return union_of_records(table(spark, base, "api_responses"))


def union_of_records(responses: DataFrame) -> DataFrame:
    """Every record of the responses in one table with a column for every name they use.

    A column of numbers or of truth values has their type; any other, and one whose values
    differ in type, is text.  So are identifiers, which requests may have filled in.
    """
    fields = staging.normalized_record(F.col("fields"))
    records = consolidated(responses).select("response_id", "pos", fields.alias("fields"))
    # The records' names and types are as few as the columns.
    types = {r["name"]: r["type"] for r in column_types(responses).collect()}
    types |= dict.fromkeys((*staging.IDENTIFIERS, "bullish"), "STRING")
    names = [*staging.IDENTIFIERS, *sorted(types.keys() - set(staging.IDENTIFIERS))]
    return records.select("response_id", "pos", *(
        F.col("fields").getItem(c).try_cast(types[c]).alias(c) for c in names))


def master_preview(spark: SparkSession, base: str, rows: int = 100,
                   extra_columns: int = 10) -> DataFrame:
    """The first ``rows`` rows of the union of all staged feed tables: identifier columns
    plus the next ``extra_columns``."""
    union = staging.sparse_union([table(spark, base, t) for t in FEED_TABLES])
    lead = [c for c in staging.IDENTIFIERS if c in union.columns]
    rest = [c for c in union.columns if c not in lead and c != "ingest_seq"]
    first = union.orderBy("ingest_seq").limit(rows)
    return first.select("ingest_seq", *lead, *rest[:extra_columns])


INCOME_COLUMNS = [c for c in ddl_columns(TABLE_DDL["income_statements"]) if c != "ingest_seq"]


def staged_income(responses: DataFrame) -> DataFrame:
    """Income-statement records conformed to the income table, keyed by (response_id, pos)."""
    records = response_records(responses, feeds=["income_statement"], normalize=True)
    return staging.typed_records(records, table_schema("income_statements"), "income_statement")


def load_income_responses(spark: SparkSession, stored: DataFrame, responses: DataFrame,
                          archive_path: str, target_path: str) -> dict[str, DataFrame]:
    """Archive the responses, stage their income records from the archive and append to
    ``target_path`` the rows whose (symbol, date) neither ``stored`` nor an earlier record
    holds.  Returns the inserted rows, the rejected records and the counts."""
    files.write_archive(responses.filter(F.col("feed") == "income_statement"), archive_path)
    archived = files.read_archive(spark, archive_path).withColumn("status", F.lit(200))
    batch = staged_income(archived)
    rejected = batch.filter(F.col("symbol").isNull())
    accepted = batch.filter(F.col("symbol").isNotNull())
    firsts = staging.first_arrivals(accepted, ["symbol", "date"], ["response_id", "pos"])
    fresh = anti_join_keys(firsts, stored.select("symbol", "date"), ["symbol", "date"])
    fresh.write.mode("append").parquet(target_path)
    inserted = spark.read.parquet(target_path)
    counts = accepted.groupBy().agg(F.count(F.lit(1)).alias("records")).crossJoin(
        inserted.groupBy().agg(F.count(F.lit(1)).alias("inserted"))).select(
        "inserted", (F.col("records") - F.col("inserted")).alias("skipped"))
    return {"inserted": inserted, "rejected": rejected, "counts": counts}


def load_statement_responses(spark: SparkSession, base: str) -> DataFrame:
    """Income-statement responses staged and inserted where the income table lacks the key."""
    out = load_income_responses(spark, table(spark, base, "income_statements"),
                                table(spark, base, "api_responses"),
                                work_dir(spark, "raw_archive"), work_dir(spark, "income_new"))
    return out["inserted"].select("response_id", "pos", *INCOME_COLUMNS)


def incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Load every fetch run of the response archive onto the filled feed tables; what each run and
    feed had inserted, skipped and rejected."""
    from finlake.plans.loads import load_runs

    responses = table(spark, base, "api_responses")
    done = load_runs(spark, responses, work_dir(spark, "warehouse"), below=[base])
    return counts_by_run(responses, done.outcomes, list(done.failed))


def load_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Load all feeds and peer lists of the response archive onto the filled tables; what became of
    every record."""
    from finlake.plans.loads import load_runs

    done = load_runs(spark, table(spark, base, "api_responses"), work_dir(spark, "warehouse"),
                     below=[base], feeds=list(FEEDS))
    return done.outcomes.select("response_id", "pos", "feed", "outcome", "reason")


def ratio_batch(responses: DataFrame) -> DataFrame:
    """Fetched ratio records as metric-store rows: last record per (symbol, date)."""
    last = fetched_metrics(responses, ["ratios"]).groupBy("symbol", "date", "metric_type").agg(
        F.max_by(F.struct("period", "metric_values"), F.struct("response_id", "pos")).alias("_r"))
    return last.select("symbol", "date", "metric_type", "_r.period", "_r.metric_values")


def upsert_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Ratio rows of the metric store replaced whole by freshly fetched ratio records."""
    target = metric_rows(table(spark, base, "financial_ratios"), "financial_ratios", "ratio")
    from finlake.operators.keys import first_per_key

    target = first_per_key(target, ["symbol", "date", "metric_type"]).select(
        "symbol", "date", "metric_type", "period", "metric_values")
    merged = staging.replace_rows(target, ratio_batch(table(spark, base, "api_responses")),
                                  ["symbol", "date"])
    path = work_dir(spark, "financial_metrics_ratio")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def raw_json_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive the non-empty responses by feed and batch; the latest copy per request."""
    folder = work_dir(spark, "raw_archive")
    files.write_archive(table(spark, base, "api_responses"), folder)
    latest = files.latest_archived(spark, folder)
    return latest.select("request_key", "response_id", "batch_id", "feed", "symbol", "body")


def append_tables(spark: SparkSession, staged: dict[str, DataFrame], target: str,
                  parallel_jobs: int = 4) -> DataFrame:
    """Append each staged table in full to the table of the same name under ``target``.

    The appends are independent Spark jobs and run concurrently.  A table that fails keeps the rows it
    had and does not stop the others; its ``rows_written`` is null, and ``error`` says why.
    Output: ``table_name, rows_written`` (rows the target holds afterwards), ``error``.
    """
    from concurrent.futures import ThreadPoolExecutor

    def append(name: str) -> tuple[str, int | None, str | None]:
        path = table_path(target, name)
        try:
            stored = read_if_stored(spark, path)
            if stored is not None and set(stored.dtypes) != set(staged[name].dtypes):
                raise ValueError(f"the columns differ from those stored in {path}")
            staged[name].write.mode("append").parquet(path)
            return name, spark.read.parquet(path).count(), None
        except Exception as exc:
            return name, None, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        report = list(pool.map(append, staged))
    return spark.createDataFrame(report, "table_name STRING, rows_written BIGINT, error STRING")


def append_feed_tables(spark: SparkSession, base: str) -> DataFrame:
    """Append the ten staged feed tables to empty targets and report rows per table."""
    staged = {name: table(spark, base, name) for name in FEED_TABLES}
    return append_tables(spark, staged, work_dir(spark, "feed_tables")).drop("error")


def ensure_tables(spark: SparkSession, base: str) -> DataFrame:
    """Declare every typed table and both stores in a new warehouse folder, then declare
    them again to show that existing tables are left untouched; reports the second pass."""
    warehouse = work_dir(spark, "warehouse")
    declare_tables(spark, warehouse)
    return declare_tables(spark, warehouse)


def declare_tables(spark: SparkSession, base: str) -> DataFrame:
    """Declare every typed table and both stores under ``base`` if missing; report each."""
    ensure_semantics(spark)
    report = []
    for name in (*FEED_TABLES, "stock_peers", "api_responses", *STORE_DDL):
        path = table_path(base, name)
        created = read_if_stored(spark, path) is None
        if created:
            spark.createDataFrame([], table_schema(name)).write.mode("errorifexists").parquet(path)
        report.append((name, path, created))
    return spark.createDataFrame(report, "table_name STRING, path STRING, created BOOLEAN")


def reload_staged(spark: SparkSession, base: str) -> DataFrame:
    """Load the staged feed tables of ``base`` into a new warehouse and fold both stores,
    without any request; returns the row count of every warehouse table."""
    from finlake.plans.refresh import reload_staged as run

    return run(spark, base, work_dir(spark, "warehouse"))
