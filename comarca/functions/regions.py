"""Region names, display labels and lenient matching of typed region names.

All helpers return Spark Columns so they run inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 16 region names, exactly as the catalogue writes them (composed accents,
# straight apostrophe).
REGION_NAMES = (
    "Arica y Parinacota",
    "Tarapacá",
    "Antofagasta",
    "Atacama",
    "Coquimbo",
    "Valparaíso",
    "O'Higgins",
    "Maule",
    "Ñuble",
    "Biobío",
    "La Araucanía",
    "Los Ríos",
    "Los Lagos",
    "Aysén",
    "Magallanes",
    "Región Metropolitana",
)

# Regions whose label takes "Región del "; the metropolitan region keeps its
# name; every other value takes "Región de ".
LABEL_DEL = ("Maule", "Biobío")
LABEL_AS_IS = ("Región Metropolitana",)

# Short forms users type for the metropolitan region.
REGION_ALIASES = {"rm": "Región Metropolitana", "metropolitana": "Región Metropolitana"}

UNKNOWN_TERRITORY = "Sin información"

# Accented letters folded to their base letter when matching typed names.
_ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x1F00)) if unicodedata.normalize("NFD", c)[0].isascii())
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def regions_frame(spark: SparkSession) -> DataFrame:
    """The 16 names as a one-column DataFrame (``region``), in catalogue order."""
    schema = T.StructType([T.StructField("region", T.StringType(), False),
                           T.StructField("region_order", T.IntegerType(), False)])
    return spark.createDataFrame([(n, i) for i, n in enumerate(REGION_NAMES)], schema)


def is_region_name(c: Column) -> Column:
    """True when the text is exactly one of the 16 names; null text is false."""
    return F.coalesce(c.isin(*REGION_NAMES), F.lit(False))


def region_label(c: Column) -> Column:
    """Display label used in brief titles and file names."""
    return (F.when(c.isin(*LABEL_DEL), F.concat(F.lit("Región del "), c))
            .when(c.isin(*LABEL_AS_IS), c)
            .otherwise(F.concat(F.lit("Región de "), c)))


def fold_case_and_accents(c: Column) -> Column:
    """Trimmed text without case and accents, however these are written; all else stays."""
    return F.lower(F.trim(F.translate(F.regexp_replace(c, r"\p{M}+", ""), _ACCENTED, _PLAIN)))


def fold_text(c: Column) -> Column:
    """Normal form for lenient matching.

    Typographic apostrophes become straight ones, combining marks and accents
    are removed (so composed and decomposed text agree), white space is trimmed
    and collapsed, and case is folded.
    """
    s = F.regexp_replace(c, "’", "'")
    s = F.regexp_replace(s, r"\p{M}+", "")
    s = F.translate(s, _ACCENTED, _PLAIN)
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.lower(F.trim(s))


def folded_region_lookup(spark: SparkSession) -> DataFrame:
    """``(normal, suggestion)`` pairs: folded names and short forms to region names."""
    rows = [(n, n) for n in REGION_NAMES]
    frame = spark.createDataFrame(rows, "raw string, suggestion string")
    folded = frame.select(fold_text(F.col("raw")).alias("normal"), "suggestion")
    aliases = spark.createDataFrame(list(REGION_ALIASES.items()), "normal string, suggestion string")
    return folded.unionByName(aliases)
