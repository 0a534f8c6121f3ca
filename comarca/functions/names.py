"""File names of the workbooks and briefs a region produces, and text for their XML."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.regions import region_label

DEFAULT_DOCUMENT_PREFIX = "Minuta "


def workbook_name(region: Column) -> Column:
    """Workbook by region key, e.g. ``Maule.xlsx``."""
    return F.concat(region, F.lit(".xlsx"))


def document_name(region: Column, prefix: str = DEFAULT_DOCUMENT_PREFIX) -> Column:
    """Brief by display label, e.g. ``Minuta Región del Maule.docx``."""
    return F.concat(F.lit(prefix), region_label(region), F.lit(".docx"))


def artifact_names(region: Column, prefix: str = DEFAULT_DOCUMENT_PREFIX) -> Column:
    return F.struct(workbook_name(region).alias("workbook"),
                    document_name(region, prefix).alias("document"))


def file_stem(path: Column, extension: str = ".xlsx") -> Column:
    """File name without folders and without ``extension``, unencoded; null otherwise."""
    pattern = r"([^/\\]*)" + re.escape(extension) + "$"
    return F.when(path.endswith(extension), F.regexp_extract(path, pattern, 1))


def xml_escape(c: Column) -> Column:
    """Escape text for an XML text node (``&`` first, then ``<`` and ``>``)."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
