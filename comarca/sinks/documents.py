"""Writing rendered briefs as ``.docx`` files from executors.

The document's XML is built in Spark, from the template where there is one. The
Python task puts it into a copy of the template's package, which keeps styles,
headers and images, writes the file and reads it back for the manifest.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.functions.names import xml_escape
from comarca.session import ship_package
from comarca.sinks.files import Folder, publish_manifest, reject_separators

WORD_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"

CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/word/document.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.wordprocessingml.document.main+xml"/>'
    '</Types>')
PACKAGE_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="word/document.xml"/></Relationships>')

DOCUMENT_PART = "word/document.xml"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("paragraphs", T.LongType()),
    T.StructField("text", T.StringType()),
])


def document_xml(body: Column) -> Column:
    """A WordprocessingML body with one paragraph per line of ``body``."""
    paragraphs = F.transform(F.split(F.coalesce(body, F.lit("")), "\n"), lambda p: F.concat(
        F.lit('<w:p><w:r><w:t xml:space="preserve">'), xml_escape(p), F.lit("</w:t></w:r></w:p>")))
    return F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
              f'<w:document xmlns:w="{WORD_NS}"><w:body>'),
        F.array_join(paragraphs, ""),
        F.lit("</w:body></w:document>"))


def docx_bytes(xml: str, template: bytes | None = None) -> bytes:
    """A Word document with ``xml`` as its text, all else as in ``template``."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        if template is None:
            zf.writestr("[Content_Types].xml", CONTENT_TYPES)
            zf.writestr("_rels/.rels", PACKAGE_RELS)
            zf.writestr(DOCUMENT_PART, xml)
        else:
            with zipfile.ZipFile(io.BytesIO(template)) as source:
                for part in source.infolist():
                    zf.writestr(part.filename, xml if part.filename == DOCUMENT_PART else source.read(part))
    return buf.getvalue()


def read_docx_paragraphs(data: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        root = ET.fromstring(zf.read("word/document.xml"))
    return ["".join(t.text or "" for t in p.iter(f"{{{WORD_NS}}}t"))
            for p in root.iter(f"{{{WORD_NS}}}p")]


def _writer(folder: str, run_id: str, template: bytes | None):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target = Folder(folder)
        for batch in batches:
            out = []
            for region, name, xml in zip(batch["region"], batch["file_name"], batch["xml"]):
                target.write(name, docx_bytes(xml, template), run_id)
                paragraphs = read_docx_paragraphs(target.read(name))
                out.append((region, f"{folder.rstrip('/')}/{name}", len(paragraphs), "\n".join(paragraphs)))
            yield pd.DataFrame(out, columns=MANIFEST_SCHEMA.fieldNames())
    return write


def write_brief_documents(rendered: DataFrame, folder: str, manifest_path: str | None = None,
                          template: bytes | None = None) -> DataFrame:
    """Write one ``.docx`` per region of ``rendered`` (``region, file_name, body``).

    With a column ``xml``, as ``briefs.render_briefs`` adds it, and the
    ``template`` it was made from, documents look like the template; otherwise
    they hold the plain paragraphs of ``body``. Eager: the files are written when
    this returns. The manifest (``region, path, paragraphs, text``) is decoded
    from the written files.
    """
    spark = rendered.sparkSession
    ship_package(spark)
    one_per_region = rendered.dropDuplicates(["region"])
    names = [r["file_name"] for r in one_per_region.select("file_name").collect()]
    reject_separators(names, "brief file name")
    run_id = uuid.uuid4().hex[:12]
    xml = F.col("xml") if "xml" in rendered.columns and template is not None else document_xml(F.col("body"))
    staged = one_per_region.select("region", "file_name", xml.alias("xml"))
    manifest = staged.mapInPandas(_writer(folder, run_id, template), MANIFEST_SCHEMA)
    return publish_manifest(manifest, folder, run_id, manifest_path)
