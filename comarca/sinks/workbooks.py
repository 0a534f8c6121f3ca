"""Writing territorial workbooks: one ``.xlsx`` per territory under a folder per level.

Rows are grouped by ``(level, territory)`` with ``applyInPandas``; a group is one
territory's sheets, bounded by the catalogue (its communes times four sheets),
never by the size of the facts.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.operators.indicators import SHEETS
from comarca.session import ship_package
from comarca.sinks.files import Folder, publish_manifest, reject_separators
from comarca.sources.xlsx import column_letters

LEVEL_FOLDERS = {
    "commune": "Comunas",
    "province": "Provincias",
    "region": "Regiones",
    "district": "Distritos electorales",
}
HEADER = ("Comuna del delito", "Ingresos", "Personas atendidas", "Atenciones")

MANIFEST_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("territory", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("sheets", T.ArrayType(T.StringType())),
    T.StructField("n_rows", T.LongType()),
])

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref: str, value) -> str:
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return f'<c r="{ref}"><v>{int(value)}</v></c>'


def _sheet_xml(rows: list[tuple]) -> str:
    lines = [HEADER] + rows
    body = []
    for r, values in enumerate(lines, start=1):
        cells = "".join(_cell(f"{column_letters(c)}{r}", v) for c, v in enumerate(values))
        body.append(f'<row r="{r}">{cells}</row>')
    return (f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>')


def xlsx_bytes(sheets: list[tuple[str, list[tuple]]]) -> bytes:
    """A minimal workbook: inline strings and numbers, sheets in the given order."""
    overrides = "".join(
        f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
        for i in range(1, len(sheets) + 1))
    content_types = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'{overrides}</Types>')
    package_rels = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_REL}/officeDocument" Target="xl/workbook.xml"/>'
        '</Relationships>')
    sheet_list = "".join(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, (name, _) in enumerate(sheets, start=1))
    workbook = (f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>{sheet_list}</sheets></workbook>')
    rels = "".join(f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    workbook_rels = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                     '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                     f'{rels}</Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", content_types)
        zf.writestr("_rels/.rels", package_rels)
        zf.writestr("xl/workbook.xml", workbook)
        zf.writestr("xl/_rels/workbook.xml.rels", workbook_rels)
        for i, (_, rows) in enumerate(sheets, start=1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows))
    return buf.getvalue()


def _writer(folder: str, run_id: str, sheet_order: tuple[str, ...]):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        level, territory = pdf["level"].iloc[0], pdf["territory"].iloc[0]
        sheets = []
        for name in sheet_order:
            part = pdf[pdf["sheet"] == name].sort_values("row_idx")
            rows = list(zip(part["commune"], part["admitted"], part["served"], part["attentions"]))
            sheets.append((name, rows))
        relative = f"{LEVEL_FOLDERS[level]}/{territory}.xlsx"
        Folder(folder).write(relative, xlsx_bytes(sheets), run_id)
        n_rows = len(sheets[0][1]) if sheets else 0
        return pd.DataFrame([(level, territory, f"{folder.rstrip('/')}/{relative}",
                              [n for n, _ in sheets], n_rows)], columns=MANIFEST_SCHEMA.fieldNames())
    return write


def write_territory_workbooks(sheet_rows: DataFrame, folder: str,
                              sheets: tuple[str, ...] = SHEETS) -> DataFrame:
    """Write the rows of ``indicators.territory_sheets`` as workbooks under ``folder``.

    Fails before writing anything when a territory name holds a path separator.
    Eager: files are written when this returns; the manifest has one row per
    territory and level.
    """
    spark = sheet_rows.sparkSession
    ship_package(spark)
    bad = (sheet_rows.select("territory").distinct()
           .filter(F.col("territory").contains("/") | F.col("territory").contains("\\"))
           .limit(5).collect())
    reject_separators([r["territory"] for r in bad], "territory name")
    run_id = uuid.uuid4().hex[:12]
    # The rows are few bytes but each territory is a file to encode and write, so
    # AQE would fold the grouping shuffle into one task.  A hash repartition with
    # a set count (bounded by the catalogue) keeps the writers parallel and
    # already satisfies the grouping, so no second shuffle is added.
    territories = sheet_rows.select("level", "territory").distinct().count()
    writers = max(1, min(territories, spark.sparkContext.defaultParallelism))
    manifest = (sheet_rows.repartition(writers, "level", "territory")
                .groupBy("level", "territory")
                .applyInPandas(_writer(folder, run_id, tuple(sheets)), MANIFEST_SCHEMA))
    return publish_manifest(manifest, folder, run_id)
