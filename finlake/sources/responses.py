"""Raw feed responses: JSON bodies parsed into one row per record.

A response body is parsed once into Spark's VARIANT type (JVM side, no Python).  An
array body gives one record per element that is a non-empty object, at its 0-based
position; a lone non-empty object gives one record at position 0; empty, scalar, null
and unparseable bodies give none.  Each record is a ``MAP<STRING,STRING>`` of its keys,
exactly as written, to their values as text (JSON null as a null value).

Whether a response carries a request field (``symbol``, ``year``, ...) anywhere is
decided per body before the explode, so stamping request values never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.columns import normalized_name_col
from finlake.session import ensure_semantics

REQUEST_COLUMNS = ("response_id", "batch_id", "feed", "symbol", "year", "quarter", "period",
                   "request_key")

# Request fields that a staged record receives from its request when the response lacks them.
STAMPED_FIELDS = ("symbol", "year", "quarter", "period")

_NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def parsed_body(body: Column) -> Column:
    """The body as VARIANT, null when it is null or not valid JSON.

    The parser ignores text after a value.  Such text breaks the body up when it stands inside
    an array or an object, so a valid body parses inside both.
    """
    inside = [F.try_parse_json(F.concat(F.lit(a), body, F.lit(b))).isNotNull()
              for a, b in (("[", "]"), ('{"b":', "}"))]
    return F.when(inside[0] & inside[1], F.try_parse_json(body))


def body_kind(body: Column) -> Column:
    """'array', 'object', 'scalar' or 'malformed' (null or unparseable) for a body text."""
    doc = parsed_body(body)
    return (
        F.when(doc.isNull(), F.lit("malformed"))
        .when(body.rlike(r"^\s*\["), F.lit("array"))
        .when(body.rlike(r"^\s*\{"), F.lit("object"))
        .otherwise(F.lit("scalar"))
    )


def _elements(body: Column) -> Column:
    """The body's top-level items as ARRAY<VARIANT>: the array's elements or the lone object."""
    doc = parsed_body(body)
    return (
        F.when(body.rlike(r"^\s*\["), F.try_variant_get(doc, "$", "array<variant>"))
        .when(body.rlike(r"^\s*\{") & doc.isNotNull(), F.array(doc))
    )


def _holds(key: str):
    def holds(m: Column) -> Column:
        return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))
    return holds


def _as_text_map(item: Column) -> Column:
    return F.try_variant_get(item, "$", "map<string,string>")


def response_records(responses: DataFrame, feeds: list[str] | tuple[str, ...] | None = None,
                     with_numbers: bool = False, ok_only: bool = True,
                     normalize: bool = False, flag_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of the status-200 responses (optionally of some feeds only).

    Columns: the request columns, ``pos``, ``record MAP<STRING,STRING>`` and, per stamped
    field ``f`` (and per key of ``flag_keys``), ``has_f`` telling whether any record of the
    same response holds key ``f``.  With ``normalize`` the record's keys are turned into
    column names first (see :func:`finlake.functions.columns.normalized_name`).  With
    ``with_numbers`` a ``numbers MAP<STRING,DOUBLE>`` holds the entries whose JSON value
    is a number.
    """
    ensure_semantics(responses.sparkSession)
    r = responses
    if ok_only:
        r = r.filter(F.col("status") == 200)
    if feeds is not None:
        r = r.filter(F.col("feed").isin(list(feeds)))
    keep = [c for c in REQUEST_COLUMNS if c in r.columns]
    items = r.select(*keep, _elements(F.col("body")).alias("_items"))
    items = items.withColumn("_maps", F.transform("_items", _as_text_map))
    if normalize:
        items = items.withColumn("_maps", F.transform("_maps", lambda m: F.transform_keys(
            m, lambda k, v: normalized_name_col(k))))
    flag_names = tuple(dict.fromkeys((*STAMPED_FIELDS, *flag_keys)))
    flags = [F.coalesce(F.exists("_maps", _holds(key)), F.lit(False)).alias(f"has_{key}")
             for key in flag_names]
    # The flags are settled per response first, so that no record carries the whole response along.
    parts = F.arrays_zip(F.col("_maps").alias("record"), F.col("_items").alias("item")) if (
        with_numbers) else F.transform("_maps", lambda m: F.struct(m.alias("record")))
    flagged = items.select(*keep, *flags, parts.alias("_parts"))
    exploded = flagged.select(*keep, *[f"has_{k}" for k in flag_names],
                              F.posexplode("_parts").alias("pos", "_part"))
    exploded = exploded.select("*", "_part.*").filter(
        F.col("record").isNotNull() & (F.size("record") > 0))
    out = [*keep, F.col("pos").cast("int").alias("pos"), "record",
           *[f"has_{k}" for k in flag_names]]
    if with_numbers:
        typed = F.try_variant_get(F.col("item"), "$", "map<string,variant>")
        numbers = F.transform_values(
            F.map_filter(typed, lambda k, v: F.schema_of_variant(v).rlike(_NUMBER_KIND)),
            lambda k, v: F.try_variant_get(v, "$", "double"),
        )
        out.append(numbers.alias("numbers"))
    return exploded.select(*out)


def column_types(responses: DataFrame) -> DataFrame:
    """Per column name of the successful responses' records, the type that holds all its values:
    ``BIGINT``, ``DOUBLE`` or ``BOOLEAN`` where every value is such, else ``STRING``.

    A number in quotes is text, so identifiers keep their leading zeros.
    """
    ensure_semantics(responses.sparkSession)
    items = responses.filter("status = 200").select(F.explode(_elements(F.col("body"))).alias("item"))
    values = items.select(F.explode(F.try_variant_get("item", "$", "map<string,variant>")).alias("key", "value"))
    kinds = values.groupBy(normalized_name_col("key").alias("name")).agg(
        F.schema_of_variant_agg("value").alias("kind"))
    kind = F.col("kind")
    return kinds.select("name", F.when(kind.isin("BIGINT", "BOOLEAN"), kind)
                        .when(kind.rlike(_NUMBER_KIND), "DOUBLE").otherwise("STRING").alias("type"))


def json_records(responses: DataFrame) -> DataFrame:
    """Records of every status-200 response: ``response_id, pos, feed, symbol, record``."""
    return response_records(responses).select("response_id", "pos", "feed", "symbol", "record")


def stamped(records: DataFrame, field: str, cast: str | None = None) -> Column:
    """A request field for a record: the record's own value when its response holds the key
    anywhere (null when this record lacks it), else the request's value."""
    own = F.col("record").getItem(field)
    if cast:
        own = own.try_cast(cast)
    request = F.col(field)
    if cast:
        request = request.cast(cast)
    return F.when(F.col(f"has_{field}"), own).otherwise(request)


def stamp_metadata(records: DataFrame) -> DataFrame:
    """Request metadata filled only where the whole response lacks the field, plus the feed.

    Output: ``response_id, pos, symbol, year, quarter, period, data_source``.
    """
    return records.select(
        "response_id",
        "pos",
        stamped(records, "symbol").alias("symbol"),
        stamped(records, "year", "int").alias("year"),
        stamped(records, "quarter", "int").alias("quarter"),
        stamped(records, "period").alias("period"),
        F.col("feed").alias("data_source"),
    )
