"""Quality rules on documents and on the hosts they come from.

Each document is measured by a few counts.  The more of a host's documents fail the rules, the
more strictly each of them is judged, and hosts whose documents mostly fail are rejected as a
whole.  A host with few documents is judged mostly by what is usual among all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import WHITE, few, join_lookup, materialize, read, text_or_empty

REPEAT_WINDOW = 5
HOST_LIMIT = 0.5  # share of failing documents, after shrinking, from which a host is rejected
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure(rows: DataFrame) -> DataFrame:
    """Replace column ``text`` of ``rows`` by the counts.

    Every step is a projection of its own: an array that later steps look into by position
    must be a column, or it would be built again for each element.
    """
    size = F.size
    other = [c for c in rows.columns if c != "text"]
    rows = rows.select(
        *other, F.array_remove(F.split("text", WHITE), "").alias("words"),
        F.char_length(F.regexp_replace("text", WHITE, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long")
        .alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        .alias("lines"))
    done = [*other, "word_chars", "n_symbols"]
    rows = rows.select(
        *done, size("words").cast("long").alias("n_words"),
        (size("lines") - size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(size("words") >= REPEAT_WINDOW, F.transform(
            F.sequence(F.lit(0), size("words") - REPEAT_WINDOW),
            lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(REPEAT_WINDOW)))))
        .alias("windows"))
    done += ["n_words", "n_dup_lines"]
    rows = rows.select(*done, F.when(
        size(F.array_distinct("windows")) < size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .alias("sorted"))
    rows = rows.select(*done, F.sort_array(F.transform(F.filter(
        "sorted", lambda w, k: (w["h"] == F.get("sorted", k - 1)["h"])
        | (w["h"] == F.get("sorted", k + 1)["h"])), lambda w: w["i"])).alias("starts"))
    # A repeated window adds the words up to the next one's start.
    return rows.select(*done, F.coalesce(F.aggregate(
        F.transform("starts", lambda s, k: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get("starts", k + 1) - s, F.lit(REPEAT_WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)).cast("long")
        .alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words stand in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rule_failed(leniency: Column | float = 0.0) -> Column:
    """The base rule, or too many symbols or repeated lines, or odd word lengths.

    With ``leniency`` 0 one symbol per ten words is too many.  With 1 it takes more than one per word,
    which tables with a separator between cells do not reach, and the other limits are wider too.
    """
    ease = F.lit(leniency) if isinstance(leniency, float) else leniency
    words, repeated = F.col("n_words"), F.col("n_dup_lines")
    return (base_failed() | (F.col("n_symbols") * 10 > words * (1 + 9 * ease))
            | (repeated > 10 * (1 + ease)) & (repeated * 30 > words * (1 + ease))
            | ~F.col("word_chars").between(words * (2 - 0.5 * ease), words * 15 * (1 + ease)))


def host_shares(measured: DataFrame) -> tuple[DataFrame, float]:
    """Every host's shrunk share of failing documents, and the share among all.

    A beta prior is fitted to the hosts by their mean share and its spread beyond chance.  Returns
    ``host`` and ``share``.  Rows without a host belong to none.
    """
    hosts = measured.filter("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(rule_failed()).alias("failed"))
    seen = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"),
                     F.count("*").alias("hosts"),
                     F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares")).first()
    mean = (seen["failed"] or 0) / max(seen["n"] or 0, 1)
    chance = mean * (1 - mean)
    strength = 1e6
    if seen["hosts"] > 1 and chance > 0:
        beyond = seen["squares"] / seen["n"] - mean ** 2 - chance * (seen["hosts"] - 1) / seen["n"]
        strength = min(max(chance / max(beyond, 1e-12) - 1, 2.0), 1e6)
    share = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", share.alias("share")), mean


def _counted(docs: DataFrame, host: str, keep: Sequence[str]) -> DataFrame:
    return _measure(docs.select(
        F.struct(*keep).alias("row"), F.col(host).alias("host"), text_or_empty().alias("text")))


def _verdicts(measured: DataFrame, shares: DataFrame, mean: float) -> DataFrame:
    judged = join_lookup(measured, shares, "host", "row.doc_id")
    leniency = F.greatest(1 - F.coalesce("share", F.lit(mean)) / HOST_LIMIT, F.lit(0.0))
    good_host = F.coalesce(F.col("share") < HOST_LIMIT, F.lit(True))
    return judged.select("row", *COUNTS, base_failed().alias("base_failed"),
                         (~rule_failed(leniency) & good_host).alias("kept"))


def judge(docs: DataFrame, host: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measure every document and reject those that fail the rules as strictly as their host is judged.

    Null texts count as empty and fail.  Documents without a host are judged like an average
    host's, but never rejected for the host alone.  Returns the columns ``keep`` of ``docs`` in a
    struct ``row``, the counts, ``base_failed`` and ``kept``.
    """
    measured = materialize(_counted(docs, host, keep), "measured")
    return _verdicts(measured, *host_shares(measured))


def good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` whose id ``judge`` keeps, for this row or another one with the same id.

    Once the hosts are known, texts are measured again where they are: to join them to verdicts
    found before, all of them would have to be shuffled.  Rows without an id are dropped.
    """
    measured = materialize(_counted(docs, host, ("doc_id",)), "measured")
    hosts = host_shares(measured)
    divided = materialize(_verdicts(measured, *hosts).groupBy("row.doc_id").agg(
        F.bool_or("kept").alias("kept_once"), F.bool_and("kept").alias("always")).filter(
        "kept_once and not always").select("doc_id", "kept_once"), "divided-verdicts")
    judged = _verdicts(_counted(docs.filter("doc_id is not null"), host, docs.columns), *hosts).select(
        "row", "kept")
    return judged.join(few(divided), F.col("row.doc_id") == divided["doc_id"], "left").filter(
        F.col("kept") | F.coalesce("kept_once", F.lit(False))).select("row.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document; its source stands for the host."""
    return judge(read(spark, folder, "documents")).select(
        "row.doc_id", *COUNTS, "base_failed", "kept")
