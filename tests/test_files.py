"""CSV folders with headers of any width, order and quoting."""

import csv
import os
import tempfile

from finlake.schemas import struct_of
from finlake.sources.files import read_csv, scan_csv_folder, write_csv

COLUMNS = "symbol string, year int, title string, data_source string"


def _write(folder, name, rows):
    with open(os.path.join(folder, name), "w", newline="") as out:
        csv.writer(out).writerows(rows)


def test_columns_are_found_by_name_in_headers_of_any_shape(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    wide = [f"x{i}" for i in range(200)]
    _write(folder, "wide.csv", [[*wide, "symbol", "year"], [*wide, "WIDE", 2021]])
    _write(folder, "blank.csv", [["", "symbol", "year"], [0, "BLNK", 2022]])
    _write(folder, "quoted.csv", [['a,"b"\nc', "title", "data_source", "symbol", "title"],
                                  ["-", "one\n\"two\", three", "given", "QUOT", "other"],
                                  ["-", "title", "data_source", "symbol", "title"]])
    _write(folder, "single.csv", [["symbol"], ["ONE"]])
    _write(folder, "header_only.csv", [["symbol", "year"]])
    _write(folder, "no_rows.csv", [[]])
    rows, skipped = scan_csv_folder(spark, folder, struct_of(COLUMNS))
    assert sorted(map(tuple, rows.collect())) == [
        ("BLNK", 2022, None, "blank"), ("ONE", None, None, "single"),
        ("QUOT", None, 'one\n"two", three', "given"), ("WIDE", 2021, None, "wide"),
        ("symbol", None, "title", "data_source")]
    assert [os.path.basename(r.path) for r in skipped.collect()] == ["no_rows.csv"]


def test_no_exported_file_grows_with_the_table(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "out")
    rows = spark.range(250_000).selectExpr("id", "'a\nb' AS text").coalesce(1)
    write_csv(rows, folder)
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(sizes) == 3 and max(sizes) < 0.5 * sum(sizes)
    assert read_csv(spark, folder, rows.schema).exceptAll(rows).isEmpty()
    assert read_csv(spark, folder, rows.schema).count() == 250_000
