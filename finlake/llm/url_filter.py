"""URL filter lists as they stood when a page was fetched.

A list's dated entries become validity intervals, and each capture is held against the entries
that were active at its fetch time, for its host and every parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.llm.common import spread_join


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL without user, port and trailing dot; null if none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.+$", "")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which a domain is listed, from rows of ``domain, listed, since``.

    An entry holds until the next one for its domain.  Of entries with the same time, one that
    lists the domain wins.  Entries without a domain or time are ignored.
    """
    at = (entries.filter("domain is not null and since is not null")
          .groupBy(F.lower("domain").alias("domain"), "since")
          .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    order = Window.partitionBy("domain").orderBy("since")
    return at.withColumn("until", F.lead("since").over(order)).filter("listed").drop("listed")


def evaluate(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture (``page_id, url, fetched_at``) was listed when it was fetched.

    Returns one row per capture, repeated ones included: ``page_id, fetched_at, host, blocked``
    and, for a blocked one, the most specific ``domain`` and since when it had been listed.
    Captures without a host or fetch time are not blocked.
    """
    pages = captures.select("page_id", "fetched_at", host_of(F.col("url")).alias("host")
                            ).groupBy("page_id", "fetched_at", "host").agg(F.count("*").alias("copies"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    asked = pages.select("*", F.explode_outer(F.when(F.col("host").isNotNull(), parents))
                         .alias("domain"))
    active = (F.col("since") <= F.col("fetched_at")) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    best = F.max(F.when(active, F.struct(F.char_length("domain").alias("n"), "domain", "since")))
    return (spread_join(asked, validity(entries), "domain", "page_id")
            .groupBy("page_id", "fetched_at", "host").agg(best.alias("by"), F.first("copies").alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("page_id", "fetched_at", "host", F.col("by").isNotNull().alias("blocked"), "by.domain",
                    "by.since"))
