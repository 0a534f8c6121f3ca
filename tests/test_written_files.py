"""Files of stopped and repeated jobs, damaged workbooks, documents that keep their template's look."""

from __future__ import annotations

import io
import os
import re
import tempfile
import zipfile

from pyspark.sql import functions as F

from comarca.operators import briefs
from comarca.operators.history import END_MARKS, VersionedTable, merge_latest
from comarca.session import job_folder
from comarca.sinks.documents import docx_bytes, read_docx_paragraphs
from comarca.sources import workbooks

import pytest

STYLED = """<?xml version="1.0" encoding="UTF-8"?><w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">
<w:body><w:p><w:pPr><w:pStyle w:val="Title"/></w:pPr><w:r><w:rPr><w:b/></w:rPr><w:t>Minuta {{ reg</w:t></w:r><w:r><w:t>ion }} y m&amp;s</w:t></w:r></w:p>
<w:p><w:r><w:rPr><w:i/></w:rPr><w:t>{% for c in centros %}</w:t></w:r><w:r><w:rPr><w:u/></w:rPr><w:t>[{{ c.nombre }}]</w:t></w:r><w:r><w:t>{% endfor %} fin</w:t></w:r></w:p>
<w:p><w:r><w:drawing id="logo"/></w:r><w:r><w:t>{{ ingresos }}</w:t></w:r></w:p><w:sectPr><w:headerReference id="h1"/></w:sectPr></w:body></w:document>"""


def styled_template() -> bytes:
    """A template made up for the test, with styles, a header and an image."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as zf:
        for name, part in {"[Content_Types].xml": "<Types/>", "word/document.xml": STYLED, "word/styles.xml": "<styles/>",
                           "word/header1.xml": "<header/>", "word/media/logo.png": b"\x89PNG\x00"}.items():
            zf.writestr(name, part)
    return data.getvalue()


@pytest.mark.parametrize("names", [[], ["Uno & Dos"], ["A", "<B>"]])
def test_documents_keep_the_look_of_their_template(spark, names):
    context = spark.createDataFrame([("Región del Maule", [(n,) for n in names], 7)],
                                    "region_label string, centres array<struct<centre:string>>, admitted long")
    template = styled_template()
    row = context.select(briefs.compile_template(template).alias("body"), briefs.compile_document(template).alias("xml")).first()
    document = docx_bytes(row.xml, template)
    assert "\n".join(read_docx_paragraphs(document)) == row.body.replace("&amp;", "&")
    assert row.body.split("\n")[1] == "".join(f"[{n}]" for n in names) + " fin"
    for kept in ('<w:pStyle w:val="Title"/>', '<w:drawing id="logo"/>', '<w:headerReference id="h1"/>', "<w:b/>"):
        assert row.xml.count(kept) == 1
    underlined = re.findall(r"<w:u/></w:rPr><w:t[^>]*>\[", row.xml)
    assert len(underlined) == len(names)
    with zipfile.ZipFile(io.BytesIO(document)) as zf:
        assert zf.read("word/media/logo.png") == b"\x89PNG\x00" and zf.read("word/styles.xml") == b"<styles/>"


HEADERS = ("Comuna del delito", "Ingresos", "Personas atendidas", "Atenciones")


def damaged(content: bytes, part: str, change) -> bytes:
    """A workbook with one part changed, deliberately spoilt for the test."""
    data = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(data, "w") as new:
        for name in old.namelist():
            new.writestr(name, change(old.read(name)) if name == part else old.read(name))
    return data.getvalue()


def test_merges_keep_every_row_without_success_files(spark):
    conf, key = spark._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        table = VersionedTable(spark, job_folder(spark, "unmarked"))
        merge_latest(table, spark.range(100).selectExpr("id", "0 as t"), ["id"], "t")
        assert merge_latest(table, spark.range(1).selectExpr("id", "1 as t"), ["id"], "t").count() == 100
        other = VersionedTable(spark, job_folder(spark, "unmarked"))
        spark.range(100).selectExpr("id", "0 as t").write.parquet(f"{other.root}/version=0")  # as older writers left it
        with pytest.raises(ValueError, match=END_MARKS[0]):
            merge_latest(other, spark.range(1).selectExpr("id", "1 as t"), ["id"], "t")
        assert spark.read.parquet(f"{other.root}/version=0").count() == 100
    finally:
        conf.unset(key)


def test_suggestions_ignore_case_and_accents_only(spark):
    from comarca.operators.centres import centre_directory_issues
    names = [" BIOBIO ", "O’Higgins", "los  rios", "Los Rios"]
    rows = spark.createDataFrame([("c", "a", n, i) for i, n in enumerate(names)], "centre string, address string, region string, row_idx long")
    assert {r.region: r.suggestion for r in centre_directory_issues(rows).collect()} == {
        " BIOBIO ": "Biobío", "O’Higgins": None, "los  rios": None, "Los Rios": "Los Ríos"}


def test_small_groups_are_counted_exactly(spark):
    from comarca.operators.approx import approx_professional_reach
    contacts = spark.range(60_000).select((F.col("id") % 4000).alias("professional_id"), F.col("id").alias("episode_id"))
    assert {r.reach_estimate for r in approx_professional_reach(contacts).collect()} == {15.0}
