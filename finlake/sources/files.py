r"""File sources and sinks: CSV export and import, staged CSV folders, the raw JSON archive.

CSV is written so that reading it back gives the same values: RFC 4180 quoting (a quote
inside a field is doubled), white space kept, nulls written as ``\N`` and empty strings
as ``""`` (so the two stay distinct),
doubles in their shortest exact form and timestamps to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.sources.responses import parsed_body
from finlake.schemas import FINANCIAL_METRICS_DDL, struct_of
from finlake.session import work_dir

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}


# A file with line breaks inside fields is read by one task, so no file may grow with the table.
ROWS_PER_FILE = 100_000


def mark_texts(df: DataFrame) -> DataFrame:
    """Texts of backslashes and an ``N`` with one more backslash, so that none reads as null."""
    return df.select(*(F.regexp_replace(f.name, r"^(\\+N)\z", r"\\$1").alias(f.name) if isinstance(
        f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields))


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """A writer of CSV files with a header line; the caller chooses mode and folder."""
    return (mark_texts(df).write.format("csv").options(**CSV_OPTIONS)
            .option("maxRecordsPerFile", ROWS_PER_FILE))


def _unmarked(text: Column) -> Column:
    return F.regexp_replace(text, r"^\\(\\+N)\z", "$1")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a frame as CSV files into a new folder; one that exists is an error."""
    csv_writer(df).save(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with a known schema."""
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)
    return rows.select(*(_unmarked(F.col(f.name)).alias(f.name) if isinstance(
        f.dataType, T.StringType) else F.col(f.name) for f in schema.fields))


def export_metric_store_csv(store: DataFrame, folder: str) -> None:
    """Write the metric store as CSV; ``metric_values`` becomes JSON object text."""
    out = store.withColumn("metric_values", F.to_json("metric_values"))
    write_csv(out, folder)


def read_metric_store_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a metric store written by :func:`export_metric_store_csv`."""
    fields = []
    for f in struct_of(FINANCIAL_METRICS_DDL).fields:
        fields.append(T.StructField(f.name, T.StringType()) if f.name == "metric_values" else f)
    raw = read_csv(spark, folder, T.StructType(fields))
    return raw.withColumn("metric_values",
                          F.from_json("metric_values", "map<string,double>"))


# ---------------------------------------------------------------------------------------
# Folders of staged CSV files whose headers differ.


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Paths and sizes of the files in a folder matching ``pattern`` (contents not read)."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", "true").load(folder))
    return listing.select(F.col("_metadata.file_path").alias("path"), "length")


def _headers(spark: SparkSession, folder: str, options: dict[str, str]) -> DataFrame:
    """``path`` and column ``names`` of every CSV file in a folder that has a first row.

    The files are read as one column, so the parser hands over the text of wider rows.
    """
    rows = (spark.read.options(**{**options, "header": "false", "columnPruning": "false",
                                  "columnNameOfCorruptRecord": "_text"})
            .schema("_cell string, _text string").csv(folder))
    first = rows.select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("line"),
        F.struct("_cell", "_text").alias("row")).groupBy("path").agg(F.min_by("row", "line").alias("row"))
    cells = F.split(F.col("row._text"), r',(?=(?:[^"]*"[^"]*")*[^"]*\z)', -1)
    plain = F.transform(cells, lambda c: F.when(c.startswith('"'), F.replace(
        F.regexp_replace(c, r'(?s)^"(.*)"\z', "$1"), F.lit('""'), F.lit('"'))).otherwise(c))
    return first.select("path", F.coalesce(plain, F.array("row._cell")).alias("names"))


def scan_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                    source_column: str | None = "data_source") -> tuple[DataFrame, DataFrame]:
    """Read a folder of CSV files, each with its own header, aligning columns by name.

    One pass finds the header of every file; a second reads the data rows as positional text
    columns, as many as the widest header has, and takes each value from the place that its
    file's header gives.  Multi-line CSV files are not split, so one task reads a file.  Of
    columns with the same name the first counts, and those without a name are ignored.  Values
    are cast to ``schema``; a value that does not fit its type becomes null.  Where a file has no
    ``source_column`` it takes the file name without ``.csv``.

    Returns ``(rows, skipped)``: the aligned rows, and the paths of files that gave no header
    (unreadable or without a row).  Spark does not list files of no bytes at all.
    """
    options = {**CSV_OPTIONS, "mode": "PERMISSIVE", "ignoreCorruptFiles": "true",
               "pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
    place = lambda name: (F.array_position("names", name) - 1).cast("int").alias(name)
    path = work_dir(spark, "csv_headers")
    _headers(spark, folder, options).select(
        "path", F.size("names").alias("width"),
        F.struct(*(place(f.name) for f in schema.fields)).alias("places")).write.parquet(path)
    headers = spark.read.parquet(path)
    width = headers.agg(F.max("width")).first()[0] or 1
    positional = ", ".join(f"_c{i} string" for i in range(width))
    rows = spark.read.options(**options).schema(positional).csv(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.array(*(f"_c{i}" for i in range(width))).alias("cells")).join(headers, "path")
    out = []
    for f in schema.fields:
        text = F.get("cells", F.col(f"places.{f.name}"))
        if isinstance(f.dataType, T.StringType):
            value = _unmarked(text)
        elif isinstance(f.dataType, T.DateType):
            value = F.try_to_date(text, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.TimestampNTZType):
            value = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
        else:
            value = text.try_cast(f.dataType)
        if f.name == source_column:
            value = F.when(F.col(f"places.{f.name}") >= 0, value).otherwise(
                F.regexp_replace("file_name", r"\.csv$", ""))
        out.append(value.alias(f.name))
    skipped = list_files(spark, folder).join(headers, "path", "left_anti").select("path")
    return rows.select(*out), skipped


# ---------------------------------------------------------------------------------------
# The raw JSON archive of responses.

ARCHIVE_COLUMNS = ("request_key", "response_id", "batch_id", "feed", "symbol", "year", "quarter",
                   "period", "body", "fetched_at")


def archivable(responses: DataFrame) -> DataFrame:
    """Responses worth archiving: status 200 and a body that parses as JSON and is a
    non-empty array, a non-empty object or a scalar other than null, 0, false and ''."""
    doc = parsed_body(F.col("body"))
    kind = F.schema_of_variant(doc)
    empty_array = kind.startswith("ARRAY") & (
        F.size(F.try_variant_get(doc, "$", "array<variant>")) == 0)
    empty_object = kind == "OBJECT<>"
    empty_text = (kind == "VOID") | (kind == "STRING") & (F.try_variant_get(doc, "$", "string") == F.lit(""))
    false_value = (kind == "BOOLEAN") & ~F.try_variant_get(doc, "$", "boolean")
    zero = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)") & (
        F.try_variant_get(doc, "$", "double") == F.lit(0.0))
    empty = F.coalesce(empty_array | empty_object | empty_text | false_value | zero,
                       F.lit(False))
    return responses.filter((F.col("status") == 200) & doc.isNotNull() & ~empty)


def write_archive(responses: DataFrame, folder: str) -> None:
    """Append archivable responses as JSON lines, partitioned by feed and batch."""
    keep = archivable(responses).select(*ARCHIVE_COLUMNS)
    keep.write.mode("append").partitionBy("feed", "batch_id").json(folder)


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("period", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("feed", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived response (all copies)."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(folder)


def latest_archived(spark: SparkSession, folder: str) -> DataFrame:
    """Per request key the archived copy with the highest response id."""
    a = read_archive(spark, folder)
    cols = [c for c in a.columns if c != "request_key"]
    picked = a.groupBy("request_key").agg(
        F.max_by(F.struct(*cols), "response_id").alias("_r"))
    return picked.select("request_key", *[F.col(f"_r.{c}").alias(c) for c in cols])
