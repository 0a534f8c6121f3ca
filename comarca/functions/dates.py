"""Spanish date formatting, independent of JVM locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capitalised Spanish month names, January to December.
SPANISH_MONTHS = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)


def spanish_month(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.month(d))


def spanish_date(d: Column) -> Column:
    """Struct ``day, month, year, long_date`` such as ``05 de Marzo de 2021``."""
    day = F.lpad(F.dayofmonth(d).cast("string"), 2, "0")
    month = spanish_month(d)
    year = F.year(d).cast("string")
    long_date = F.concat_ws(" de ", day, month, year)
    return F.struct(day.alias("day"), month.alias("month"), year.alias("year"),
                    F.when(d.isNotNull(), long_date).alias("long_date"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
