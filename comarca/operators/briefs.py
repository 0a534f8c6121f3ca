"""Regional brief context and mail-merge rendering.

``brief_context`` assembles, per accepted region, every value a brief needs.
``render_briefs`` fills a Word template from that table: the template is parsed
once on the driver into a tree of literal text, ``{{ field }}`` references and
``{% for x in list %}`` blocks, and the tree is compiled into one Spark Column
(``concat`` / ``transform`` / ``array_join``), so rendering runs in the JVM
with no Python UDF.
"""

from __future__ import annotations

import io
import re
import zipfile
from dataclasses import dataclass, field
from xml.etree import ElementTree as ET

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.dates import spanish_month
from comarca.functions.names import DEFAULT_DOCUMENT_PREFIX, document_name, xml_escape
from comarca.functions.regions import region_label
from comarca.operators.centres import DEFAULT_TEAM, MAX_CENTRES, centre_count_gate
from comarca.operators.regions import validate_regions
from comarca.operators.sheets import last_row_totals, nest_commune_table

DEFAULT_AS_OF = "2024-04-05"
DEFAULT_TEMPLATE = "minuta_regional"
CCP_CASES_PLACEHOLDER = "Pendiente"

WORD_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"

# Template field names and the brief-context column each one reads.
TOP_FIELDS = {
    "region": "region_label",
    "mes": "month",
    "ano": "year",
    "ingresos": "admitted",
    "atendidos": "served",
    "atenciones": "attentions",
    "casos_ccp": "ccp_cases",
}
# Lists a template can repeat over, and the fields of their elements.
LIST_FIELDS = {
    "centros": ("centres", {
        "slot": "slot",
        "nombre": "centre",
        "direccion": "address",
        "coordinador": "coordinators",
        "psicologo": "psychologists",
        "trabsoc": "social_workers",
        "abogado": "lawyers",
    }),
    "tabla": ("rows", {
        "comuna": "commune",
        "ingresos": "admitted",
        "atendidos": "served",
        "atenciones": "attentions",
    }),
}


def brief_context(requests: DataFrame, centres: DataFrame, sheet: DataFrame,
                  as_of: str = DEFAULT_AS_OF, max_centres: int | None = MAX_CENTRES) -> DataFrame:
    """One row per validly requested region that passes the centre gate and has sheet rows.

    ``sheet`` is the typed Totales table (``operators.sheets.cast_indicators``).
    ``month`` and ``year`` are those of ``as_of`` (the run date), not of any
    reporting period.
    """
    requested = (validate_regions(requests).filter(F.col("is_valid"))
                 .select("region").distinct())
    allowed = centre_count_gate(centres, max_centres).filter(F.col("status") == "ok").select("region")
    slot = F.row_number().over(Window.partitionBy("region").orderBy("row_idx")).cast("int")
    staffed = centres.select("region", "row_idx", "centre", "address").withColumn("slot", slot)
    centre_struct = F.struct(
        F.col("slot"), F.col("centre"), F.col("address"),
        *[F.lit(n).cast("int").alias(role) for role, n in DEFAULT_TEAM.items()])
    centre_lists = (staffed.join(allowed, "region", "left_semi")
                    .groupBy("region").agg(F.sort_array(F.collect_list(centre_struct)).alias("centres")))
    as_of_date = F.lit(as_of).cast("date")
    return (requested.join(allowed, "region")
            .join(centre_lists, "region")
            .join(last_row_totals(sheet), "region")
            .join(nest_commune_table(sheet).drop("n_rows"), "region")
            .select("region", region_label(F.col("region")).alias("region_label"), "centres",
                    F.lit(CCP_CASES_PLACEHOLDER).alias("ccp_cases"),
                    spanish_month(as_of_date).alias("month"),
                    F.year(as_of_date).cast("string").alias("year"),
                    "admitted", "served", "attentions", "rows"))


# --- templates ----------------------------------------------------------------

@dataclass
class Text:
    value: str


@dataclass
class Field:
    name: str          # "ingresos" or "c.nombre"


@dataclass
class Loop:
    var: str
    source: str
    body: list = field(default_factory=list)


_TOKEN = re.compile(
    r"\{\{\s*(?P<field>[\w.]+)\s*\}\}"
    r"|\{%\s*for\s+(?P<var>\w+)\s+in\s+(?P<source>\w+)\s*%\}"
    r"|\{%\s*endfor\s*%\}")


class TemplateError(ValueError):
    """The template cannot be filled from the brief context."""


def template_paragraphs(docx: bytes) -> list[str]:
    """Paragraph texts of a ``.docx`` with each paragraph's runs joined, so a field
    split across runs reads whole."""
    with zipfile.ZipFile(io.BytesIO(docx)) as zf:
        root = ET.fromstring(zf.read("word/document.xml"))
    out = []
    for p in root.iter(f"{{{WORD_NS}}}p"):
        out.append("".join(t.text or "" for t in p.iter(f"{{{WORD_NS}}}t")))
    return out


def _plain(text: str) -> Text:
    """Text between tags; a tag of any other form is an error, never printed."""
    if "{{" in text or "{%" in text:
        raise TemplateError(f"unknown tag in {text!r}")
    return Text(text)


def parse_paragraph(text: str) -> list:
    """Parse one paragraph into a list of Text / Field / Loop nodes."""
    root: list = []
    stack: list[list] = [root]
    loops: list[Loop] = []
    pos = 0
    for m in _TOKEN.finditer(text):
        if m.start() > pos:
            stack[-1].append(_plain(text[pos:m.start()]))
        if m.group("field"):
            stack[-1].append(Field(m.group("field")))
        elif m.group("var"):
            loop = Loop(m.group("var"), m.group("source"))
            stack[-1].append(loop)
            stack.append(loop.body)
            loops.append(loop)
        else:
            if not loops:
                raise TemplateError(f"endfor without for in {text!r}")
            loops.pop()
            stack.pop()
        pos = m.end()
    if loops:
        raise TemplateError(f"for block not closed within its paragraph: {text!r}")
    if pos < len(text):
        stack[-1].append(_plain(text[pos:]))
    return root


def template_fields(paragraphs: list[list]) -> set[str]:
    names: set[str] = set()

    def walk(nodes):
        for n in nodes:
            if isinstance(n, Field):
                names.add(n.name)
            elif isinstance(n, Loop):
                names.add(f"for {n.var} in {n.source}")
                walk(n.body)
    for p in paragraphs:
        walk(p)
    return names


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def _as_xml(c: Column) -> Column:
    return xml_escape(_as_text(c))


def _compile(nodes: list, scope: dict[str, tuple[Column, dict[str, str]]], show=_as_text) -> Column:
    """One Column for a parsed text; ``show`` turns the value of a field into text."""
    parts: list[Column] = []
    for n in nodes:
        if isinstance(n, Text):
            parts.append(F.lit(n.value))
        elif isinstance(n, Field):
            if "." in n.name:
                var, attr = n.name.split(".", 1)
                if var not in scope or attr not in scope[var][1]:
                    raise TemplateError(f"unknown field {n.name!r}")
                element, attrs = scope[var]
                parts.append(show(element.getField(attrs[attr])))
            else:
                if n.name not in TOP_FIELDS:
                    raise TemplateError(f"unknown field {n.name!r}")
                parts.append(show(F.col(TOP_FIELDS[n.name])))
        elif isinstance(n, Loop):
            if n.source not in LIST_FIELDS:
                raise TemplateError(f"unknown list {n.source!r}")
            column, attrs = LIST_FIELDS[n.source]
            rendered = F.transform(F.coalesce(F.col(column), F.array()),
                                   _element_renderer(n.body, scope, n.var, attrs, show))
            parts.append(F.array_join(rendered, ""))
    return F.concat(*parts) if parts else F.lit("")


def _element_renderer(body: list, scope: dict, var: str, attrs: dict[str, str], show):
    def render(element: Column) -> Column:
        return _compile(body, {**scope, var: (element, attrs)}, show)
    return render


def compile_template(docx: bytes) -> Column:
    """One Column that renders a brief body (paragraphs joined by newline).

    Raises ``TemplateError`` for any field or list the brief context does not
    provide, before any row is processed.
    """
    paragraphs = [parse_paragraph(t) for t in template_paragraphs(docx)]
    return F.concat_ws("\n", *[_compile(p, {}) for p in paragraphs])


# Within the XML of a document: a paragraph, and the texts of its runs.
_PARAGRAPH = re.compile(r"<w:p[ >].*?</w:p>", re.DOTALL)
_TEXT = re.compile(r"<w:t(?: [^>]*)?>([^<]*)</w:t>")
_KEPT_TEXT = '<w:t xml:space="preserve">'


def _run_start(xml: str, at: int) -> str:
    """The start of a run formatted like the one around position ``at``."""
    run = re.split("<w:r[ >]", xml[:at])[-1]
    look = re.search("<w:rPr>.*?</w:rPr>", run, re.DOTALL)
    return f"<w:r>{look.group() if look else ''}{_KEPT_TEXT}"


def _paragraph_nodes(xml: str) -> list:
    """A paragraph's XML as Text, Field and Loop nodes, with the formatting of its runs.

    A tag that is split over several runs is moved into the first of them. Each
    turn of a loop begins with a run like that of its ``for`` tag, and the text
    after a loop continues in one like that of its ``endfor`` tag.
    """
    texts = list(_TEXT.finditer(xml))
    joined = "".join(t.group(1) for t in texts)
    parse_paragraph(joined)  # complains about tags that cannot be filled
    if "{{" not in joined and "{%" not in joined:
        return [Text(xml)]
    root: list = []
    stack, done, start = [root], 0, 0
    tokens = list(_TOKEN.finditer(joined))
    for text in texts:
        end = start + len(text.group(1))
        stack[-1].append(Text(xml[done:text.start()] + _KEPT_TEXT))
        at = start
        for token in tokens:
            if token.end() <= at or token.start() >= end:
                continue
            if token.start() >= start:
                stack[-1].append(Text(joined[at:token.start()]))
                again = Text("</w:t></w:r>" + _run_start(xml, text.start()))
                if token.group("field"):
                    stack[-1].append(Field(token.group("field")))
                elif token.group("var"):
                    loop = Loop(token.group("var"), token.group("source"), [again])
                    stack[-1].append(loop)
                    stack.append(loop.body)
                else:
                    stack.pop()
                    stack[-1].append(again)
            at = min(token.end(), end)
        stack[-1].append(Text(joined[at:end] + "</w:t>"))
        done, start = text.end(), end
    root.append(Text(xml[done:]))
    return root


def compile_document(docx: bytes) -> Column:
    """One Column that renders the XML of a whole document as its template formats it."""
    with zipfile.ZipFile(io.BytesIO(docx)) as zf:
        xml = zf.read("word/document.xml").decode("utf-8")
    nodes, done = [], 0
    for paragraph in _PARAGRAPH.finditer(xml):
        nodes += [Text(xml[done:paragraph.start()]), *_paragraph_nodes(paragraph.group())]
        done = paragraph.end()
    return _compile([*nodes, Text(xml[done:])], {}, _as_xml)


def latest_template(templates: DataFrame, name: str = DEFAULT_TEMPLATE) -> bytes:
    """Content of the highest version of a named template (a single small row)."""
    row = (templates.filter(F.col("template_name") == name)
           .orderBy(F.col("version").desc()).select("content").first())
    if row is None:
        raise TemplateError(f"no template named {name!r}")
    return bytes(row["content"])


def render_briefs(context: DataFrame, template: bytes, prefix: str = DEFAULT_DOCUMENT_PREFIX,
                  formatted: bool = False) -> DataFrame:
    """``region, file_name, body`` for every context row; ``formatted`` adds the document's ``xml``."""
    rendered = [compile_template(template).alias("body")]
    if formatted:
        rendered.append(compile_document(template).alias("xml"))
    return context.select("region", document_name(F.col("region"), prefix).alias("file_name"), *rendered)


def region_outcomes(centres: DataFrame, sheet_status: DataFrame, sheet: DataFrame,
                    max_centres: int | None = MAX_CENTRES) -> DataFrame:
    """Whether each region name gets a brief, and the figures and file name if so.

    ``status`` is the first that applies of ``no_centres``, ``too_many_centres``,
    ``no_sheet``, ``bad_sheet`` and ``ok``. ``sheet_status`` comes from
    ``operators.sheets.workbook_file_status``, ``sheet`` is the typed Totales table.
    """
    sheets_of = sheet_status.filter(F.col("region").isNotNull()).groupBy("region").agg(
        F.bool_or(F.col("status").isin("ok", "bad_cell")).alias("has_sheet"),
        F.bool_or(F.col("status") == "bad_cell").alias("bad_sheet"))
    gate = centre_count_gate(centres, max_centres).withColumnRenamed("status", "gate")
    status = (F.when(F.col("gate") != "ok", F.col("gate"))
              .when(~F.coalesce(F.col("has_sheet"), F.lit(False)), F.lit("no_sheet"))
              .when(F.col("bad_sheet"), F.lit("bad_sheet"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    return (gate.join(sheets_of, "region", "left").join(last_row_totals(sheet).drop("label"), "region", "left")
            .withColumn("status", status)
            .select("region", "n_centres", "status", F.when(ok, document_name(F.col("region"))).alias("file_name"),
                    *[F.when(ok, F.col(c)).alias(c) for c in ("admitted", "served", "attentions")]))
