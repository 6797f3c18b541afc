"""Tiered date lookup: attach to each probe one row of the same symbol from a lookup table.

The tiers are same day, else same calendar month, else same calendar year; a lookup
never crosses a year and may look ahead.  Within the best tier the lookup row that
arrived first wins, however far its date lies.  The whole lookup row is taken, nulls
included, so no field is ever filled from another candidate.

The tiers nest inside the calendar year, so one equi-join on (symbol, year) finds every
candidate.  Lookup rows are first cut to the first arrival per (symbol, date), which
keeps the result (the first of a month or a year is the first of its days' firsts) and
bounds the candidates per probe by the days of a year.  The best candidate is then an
aggregation grouped by the join key plus the probe date, so it needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.columns import nan_to_null
from finlake.operators.keys import first_per_key

TIER_NAMES = ("day", "month", "year")


def tiered_lookup(probes: DataFrame, lookup: DataFrame, payload: Sequence[str],
                  key: str = "symbol", date_col: str = "date", order: str = "ingest_seq",
                  prefix: str = "", seq_name: str | None = "lookup_ingest_seq") -> DataFrame:
    """Probes (unique on ``key``, ``date_col``) with ``tier`` and the chosen lookup row's
    ``payload`` columns (named ``prefix + column``; NaN read as null).

    ``tier`` is 'day', 'month', 'year' or 'none'; for 'none' the payload is null.  One
    output row per probe.
    """
    cand = lookup.filter(F.col(date_col).isNotNull()).select(
        F.col(key), F.col(date_col), F.col(order), *[F.col(p) for p in payload])
    cand = first_per_key(cand, [key, date_col], order)
    cand = cand.select(
        F.col(key).alias("_c_key"),
        F.year(date_col).alias("_c_year"),
        F.col(date_col).alias("_c_date"),
        F.struct(F.col(order).alias("_seq"),
                 *[nan_to_null(F.col(p)).alias(p) if dict(lookup.dtypes)[p] == "double"
                   else F.col(p) for p in payload]).alias("_c_row"),
    )
    probe_cols = probes.columns
    p = probes.withColumn("_p_year", F.year(date_col))
    joined = p.join(cand, (p[key] == cand["_c_key"]) & (p["_p_year"] == cand["_c_year"]), "left")
    tier = (
        F.when(F.col("_c_date") == F.col(date_col), F.lit(0))
        .when(F.trunc("_c_date", "month") == F.trunc(date_col, "month"), F.lit(1))
        .when(F.col("_c_date").isNotNull(), F.lit(2))
    )
    joined = joined.withColumn("_tier", tier)
    extra = [c for c in probe_cols if c not in (key, date_col)]
    aggs = [F.min_by(F.struct(F.col("_tier"), F.col("_c_row")),
                     F.struct(F.col("_tier"), F.col("_c_row._seq"))).alias("_best")]
    if extra:
        aggs.append(F.any_value(F.struct(*[F.col(c) for c in extra])).alias("_probe"))
    best = joined.groupBy(key, "_p_year", date_col).agg(*aggs)
    tier_name = F.lit("none")
    for number, name in reversed(list(enumerate(TIER_NAMES))):
        tier_name = F.when(F.col("_best._tier") == number, F.lit(name)).otherwise(tier_name)
    out = [
        *[F.col(c) if c in (key, date_col) else F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        tier_name.alias("tier"),
    ]
    if seq_name:
        out.append(F.col("_best._c_row._seq").alias(seq_name))
    out += [F.col(f"_best._c_row.{c}").alias(prefix + c) for c in payload]
    return best.select(*out)
