"""Reading folders of ``.xlsx`` workbooks as DataFrames.

A *file frame* has the layout of Spark's ``binaryFile`` source
(``path, modification_time, length, content``), whether it came from
``read_workbook_files`` or from a table of stored files.  Workbooks cannot be
split, so parallelism comes from the number of files: each task decodes its
files with ``mapInPandas`` into a long table of cells, and everything after
that (header matching, pivoting, numbering, casting) is plain Spark.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.functions.names import file_stem
from comarca.session import ship_package
from comarca.sources import xlsx

CELL_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("col_idx", T.LongType()),
    T.StructField("header", T.StringType()),
    T.StructField("text_value", T.StringType()),
    T.StructField("num_value", T.DoubleType()),
])

SHEET_LIST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_workbook", T.BooleanType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
])

# Header text of the territorial sheets and the column each one becomes.
SHEET_HEADERS = {
    "Comuna del delito": "commune",
    "Ingresos": "admitted",
    "Personas atendidas": "served",
    "Atenciones": "attentions",
}
INDICATOR_COLUMNS = ("admitted", "served", "attentions")
TERRITORY_SHEET = "Totales"


def read_workbook_files(spark: SparkSession, folder: str, glob: str = "*.xlsx",
                        recursive: bool = True) -> DataFrame:
    """A file frame over a folder, with the path glob pushed into the listing."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", str(recursive).lower())
            .load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))


def workbook_paths(files: DataFrame) -> DataFrame:
    return files.filter(F.col("path").endswith(".xlsx"))


# Cells as they are decoded: header cells have row -1, and ``shown`` is the cell as text.
_DECODED = T.StructType([*CELL_SCHEMA.fields, T.StructField("shown", T.StringType())])


def _cells_of(sheet: str | int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    cells = list(xlsx.iter_cells(bytes(content), sheet))
                except xlsx.NotAWorkbook:
                    continue
                header_row = min((c.row for c in cells), default=0)
                shown = [c.text if c.text is not None else number_text(c.num) for c in cells]
                headers = {c.col: s for c, s in zip(cells, shown) if c.row == header_row}
                out += [(path, c.row - header_row - 1, c.col, headers.get(c.col), c.text, c.num, s)
                        for c, s in zip(cells, shown)]
            yield pd.DataFrame(out, columns=_DECODED.fieldNames())
    return decode


def number_text(num: float) -> str:
    """A number in its shortest decimal form, never with an exponent."""
    return np.format_float_positional(num, trim="-")


def _decoded(files: DataFrame, sheet: str | int) -> DataFrame:
    ship_package(files.sparkSession)
    return workbook_paths(files).select("path", "content").mapInPandas(_cells_of(sheet), _DECODED)


def scan_workbook_sheets(files: DataFrame, sheet: str | int = 0) -> DataFrame:
    """One row per non-empty cell below the header of one sheet of every workbook.

    ``sheet`` is a name or a position in workbook order.  The sheet's first row
    is the header; ``row_idx`` numbers data rows from 0 by sheet position, so
    empty rows still take a number.  Workbooks lacking the sheet add nothing.
    """
    return _decoded(files, sheet).filter("row_idx >= 0").drop("shown")


def _sheet_lists(sheet: str):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    names = xlsx.sheet_names(bytes(content)) if str(path).endswith(".xlsx") else None
                    if names is not None and sheet in names:
                        deque(xlsx.iter_cells(bytes(content), sheet), maxlen=0)  # fails if the sheet is damaged
                except xlsx.NotAWorkbook:
                    names = None
                out += [(path, True, i, n) for i, n in enumerate(names or ())] or [(path, names is not None, None, None)]
            yield pd.DataFrame(out, columns=SHEET_LIST_SCHEMA.fieldNames())
    return listed


def workbook_sheet_lists(files: DataFrame, sheet: str = TERRITORY_SHEET) -> DataFrame:
    """``path, is_workbook, sheet_idx, sheet_name`` for every file of the frame.

    A file in which ``sheet`` is damaged counts as no workbook.
    """
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_sheet_lists(sheet), SHEET_LIST_SCHEMA)


def _all_cells(depth: int):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = "/".join(path.split("/")[-depth:])
                yield pd.DataFrame(
                    [(name, i, sheet, f"{xlsx.column_letters(c.col)}{c.row}", "text" if c.num is None else "number",
                      c.text if c.num is None else number_text(c.num))
                     for i, sheet in enumerate(xlsx.sheet_names(bytes(content)))
                     for c in xlsx.iter_cells(bytes(content), i)],
                    columns=["path", "sheet_idx", "sheet", "cell", "cell_type", "value"])
    return listed


def list_cells(files: DataFrame, depth: int = 1) -> DataFrame:
    """Every non-empty cell of every sheet, with the last ``depth`` parts of the file's path.

    ``cell`` is the reference, such as ``B2``. Numbers are in plain decimal digits.
    """
    ship_package(files.sparkSession)
    return workbook_paths(files).select("path", "content").mapInPandas(
        _all_cells(depth), "path string, sheet_idx int, sheet string, cell string, cell_type string, value string")


def scan_territory_workbooks(files: DataFrame, sheet: str = TERRITORY_SHEET,
                             names: Sequence[str] | None = None) -> DataFrame:
    """Raw rows of one sheet of every territory workbook, keyed by file stem.

    ``region`` is the file name without folders and ``.xlsx``, as stored.  The
    four territorial columns are found by header text; cells are text, numbers in
    shortest decimal form.  ``row_idx`` counts non-empty data rows from 0 in sheet
    order.  When ``names`` is given only those stems are read, and a named stem
    without a file raises ``FileNotFoundError``.
    """
    wb = workbook_paths(files).withColumn("region", file_stem(F.col("path")))
    if names is not None:
        wb = wb.filter(F.col("region").isin(*names))
        found = {r["region"] for r in wb.select("region").distinct().collect()}
        missing = sorted(set(names) - found)
        if missing:
            raise FileNotFoundError(f"no workbook for {missing}")
    return territory_rows(_decoded(wb, sheet))


def territory_rows(cells: DataFrame) -> DataFrame:
    """Pivot decoded cells into ``region, row_idx, commune`` and the indicators, as text."""
    # A header that repeats uses its leftmost column.
    first_col = Window.partitionBy("source_file", "header")
    data = cells.withColumn("_first", F.min("col_idx").over(first_col)).filter("row_idx >= 0")
    rows = data.groupBy("source_file", "row_idx").agg(*[
        F.max(F.when((F.col("header") == h) & (F.col("col_idx") == F.col("_first")), F.col("shown"))).alias(c)
        for h, c in SHEET_HEADERS.items()])
    dense = Window.partitionBy("source_file").orderBy("row_idx")
    return rows.select(file_stem(F.col("source_file")).alias("region"),
                       (F.row_number().over(dense) - 1).cast("long").alias("row_idx"), *SHEET_HEADERS.values())


def project_indicators(files: DataFrame, sheet: str = TERRITORY_SHEET) -> DataFrame:
    """Commune and the three indicator cells, renamed, from files holding all four headers.

    A column counts by its header, whether or not it holds any value.
    """
    cells = _decoded(files, sheet)
    complete = (cells.filter((F.col("row_idx") == -1) & F.col("header").isin(*SHEET_HEADERS))
                .groupBy("source_file").agg(F.count_distinct("header").alias("n"))
                .filter(F.col("n") == len(SHEET_HEADERS)).select("source_file"))
    rows = territory_rows(cells.join(complete, "source_file", "left_semi"))
    return rows.select("region", "row_idx", "commune", *INDICATOR_COLUMNS)
