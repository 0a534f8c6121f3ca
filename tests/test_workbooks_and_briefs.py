"""Workbook decoding, typing and writing; brief rendering and documents."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from comarca.operators import briefs
from comarca.operators.indicators import territory_sheets
from comarca.schemas import WORKBOOK_FILES
from comarca.sinks.documents import read_docx_paragraphs, write_brief_documents
from comarca.sinks.workbooks import write_territory_workbooks
from comarca.sources import workbooks

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def handmade_workbook(rows_xml: str, strings: list[str]) -> bytes:
    """A workbook typed by hand: a cover sheet first, Totales second, shared strings."""
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook xmlns="{NS}" xmlns:r="{R}"><sheets>'
                           f'<sheet name="Portada" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Totales" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/cover.xml" Type="x"/>'
            '<Relationship Id="rId2" Target="worksheets/data.xml" Type="x"/></Relationships>',
        "xl/worksheets/cover.xml": f'<worksheet xmlns="{NS}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                   f'<is><t>Portada</t></is></c></row></sheetData></worksheet>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{NS}">{sst}</sst>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)
    return buf.getvalue()


HEADER = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
          '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>')
STRINGS = ["Comuna del delito", "Ingresos", "Personas atendidas", "Atenciones", "Observación", "Talca", "Total"]


def files_frame(spark, named: dict[str, bytes]):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, ts, len(c), bytearray(c)) for p, c in named.items()], WORKBOOK_FILES)


@pytest.fixture(scope="module")
def files(spark):
    good = handmade_workbook(
        HEADER
        + '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2"><v>3.7</v></c><c r="C2" t="inlineStr"><is><t> 12 </t></is></c>'
          '<c r="D2"><v>-3.7</v></c></row>'
        # an empty row 3 is skipped; row 4 leaves column C blank and puts a note in E
        + '<row r="4"><c r="A4" t="inlineStr"><is><t>Curicó</t></is></c><c r="B4"><v>5</v></c>'
          '<c r="C4" t="inlineStr"><is><t>1e1</t></is></c><c r="D4"><v>0</v></c>'
          '<c r="E4" t="s"><v>4</v></c></row>'
        + '<row r="5"><c r="A5" t="s"><v>6</v></c><c r="B5"><v>8.5</v></c><c r="C5"><v>22</v></c><c r="D5"><v>2</v></c></row>',
        STRINGS)
    bad = handmade_workbook(
        HEADER + '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2"><v>1</v></c>'
                 '<c r="C2" t="inlineStr"><is><t>n/a</t></is></c><c r="D2"><v>1</v></c></row>'
        + '<row r="3"><c r="A3" t="s"><v>6</v></c><c r="B3"><v>1</v></c><c r="D3"><v>1</v></c></row>',
        STRINGS)
    return files_frame(spark, {
        "Tablas/Regiones/Los Ríos.xlsx": good,
        "Tablas/Regiones/O'Higgins.xlsx": bad,
        "Tablas/Regiones/notas.txt": b"pendiente\n",
    })


def test_scan_finds_sheet_by_name_and_keys_by_stem(files):
    raw = {(r["region"], r["row_idx"]): r for r in workbooks.scan_territory_workbooks(files).collect()}
    assert set(k[0] for k in raw) == {"Los Ríos", "O'Higgins"}
    assert raw[("Los Ríos", 0)]["admitted"] == "3.7" and raw[("Los Ríos", 0)]["served"] == " 12 "
    assert raw[("Los Ríos", 1)]["commune"] == "Curicó" and raw[("Los Ríos", 1)]["served"] == "1e1"
    assert raw[("Los Ríos", 2)]["commune"] == "Total" and raw[("Los Ríos", 2)]["admitted"] == "8.5"


def test_long_cells_keep_positions(files):
    cells = workbooks.scan_workbook_sheets(files, "Totales").filter(F.col("source_file").contains("Los"))
    got = {(r["row_idx"], r["col_idx"]): (r["header"], r["text_value"], r["num_value"]) for r in cells.collect()}
    assert got[(2, 4)] == ("Observación", "Observación", None)   # empty row 3 keeps its number
    assert got[(0, 1)] == ("Ingresos", None, 3.7)
    first = workbooks.scan_workbook_sheets(files, 0).collect()
    assert first == []                                          # the cover sheet has no data rows


def test_named_stem_must_exist(files):
    with pytest.raises(FileNotFoundError):
        workbooks.scan_territory_workbooks(files, names=["Maule"])


def test_path_separator_is_rejected(spark):
    rows = spark.createDataFrame([("region", "A/B", "Totales", 0, "x", 1, 1, 1)],
                                 "level string, territory string, sheet string, row_idx long, commune string, "
                                 "admitted long, served long, attentions long")
    folder = tempfile.mkdtemp(prefix="workbooks-")
    with pytest.raises(ValueError):
        write_territory_workbooks(rows, folder)
    assert os.listdir(folder) == []


def template_docx(paragraphs: list[list[str]]) -> bytes:
    body = "".join("<w:p>" + "".join(f'<w:r><w:t xml:space="preserve">{run}</w:t></w:r>' for run in p) + "</w:p>"
                   for p in paragraphs)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("word/document.xml",
                    '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
                    f"<w:body>{body}</w:body></w:document>")
    return buf.getvalue()


def test_render_and_write_brief(spark):
    context = spark.createDataFrame(
        [("Los Ríos", "Región de Los Ríos",
          [(1, "CAVD Uno", "A & B <2>", 1, 1, 1, 1), (2, "CAVD Dos", None, 1, 1, 1, 1)],
          "Pendiente", "Abril", "2024", 7, 9, 11, [(0, "Valdivia", 3, 4, 5), (1, "Total", 7, 9, 11)])],
        "region string, region_label string, centres array<struct<slot:int,centre:string,address:string,"
        "coordinators:int,psychologists:int,social_workers:int,lawyers:int>>, ccp_cases string, month string, "
        "year string, admitted long, served long, attentions long, "
        "rows array<struct<row_idx:long,commune:string,admitted:long,served:long,attentions:long>>")
    template = template_docx([
        ["Minuta ", "{{ region }}"],
        ["Ingresaron {{ ingre", "sos }} de {{ atendidos }}"],
        ["{% for c in centros %}", "{{ c.slot }}:{{ c.nombre }} ({{ c.direccion }});", "{% endfor %}"],
        ["{% for f in tabla %}{{ f.comuna }}={{ f.atenciones }} {% endfor %}"],
    ])
    rendered = briefs.render_briefs(context, template)
    row = rendered.first()
    assert row["file_name"] == "Minuta Región de Los Ríos.docx"
    assert row["body"].split("\n") == [
        "Minuta Región de Los Ríos", "Ingresaron 7 de 9",
        "1:CAVD Uno (A & B <2>);2:CAVD Dos ();", "Valdivia=5 Total=11 "]
    folder = tempfile.mkdtemp(prefix="briefs-")
    manifest = write_brief_documents(rendered.unionByName(rendered), folder).collect()
    assert len(manifest) == 1 and manifest[0]["text"] == row["body"] and manifest[0]["paragraphs"] == 4
    with open(os.path.join(folder, row["file_name"]), "rb") as fh:
        assert read_docx_paragraphs(fh.read())[2] == "1:CAVD Uno (A & B <2>);2:CAVD Dos ();"


def test_unknown_template_field_fails_before_rendering():
    with pytest.raises(briefs.TemplateError):
        briefs.compile_template(template_docx([["Total: {{ total_general }}"]]))
