"""Reading stored tables from a folder of Parquet datasets.

A table ``name`` lives at ``{base}/{name}.parquet`` (a file or a folder of part files).
A missing table reads as an empty frame of its declared schema, so a load or fold over
a feed that was never fetched yields nothing instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from finlake.schemas import table_schema
from finlake.session import work_dir


def table_path(base: str, name: str) -> str:
    """Location of a stored table inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if nothing is stored there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return None


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table; a missing table gives an empty frame of its schema."""
    stored = read_if_stored(spark, table_path(base, name))
    return empty_table(spark, name) if stored is None else stored


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the declared schema of a table."""
    return spark.createDataFrame([], table_schema(name))


def read_layers(spark: SparkSession, folders: Sequence[str], name: str) -> DataFrame:
    """One table whose rows lie in several folders, so that a load can add rows to a table that it
    must not write to."""
    found = [read_if_stored(spark, table_path(folder, name)) for folder in folders]
    out = empty_table(spark, name)
    for part in found:
        if part is not None:
            out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_top_layer(spark: SparkSession, folders: Sequence[str], name: str) -> DataFrame:
    """A table that is always written as a whole, from the last of several folders that has it."""
    for folder in reversed(folders):
        found = read_if_stored(spark, table_path(folder, name))
        if found is not None:
            return found
    return empty_table(spark, name)


def write_once(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back, so that
    several readers see the same rows and none of them computes them again."""
    path = work_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    """Read several tables of one folder."""
    return {name: read_table(spark, base, name) for name in names}
