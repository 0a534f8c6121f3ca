"""The programme's three indicators per service and territory.

* admitted   - distinct people who entered a service in the period;
* served     - distinct people admitted in the period plus earlier entrants whose
               case was still open at its start;
* attentions - distinct sessions (SSR), calls (SIC) or cases attended (CCP) with a
               contact in the period.

Every indicator is defined once, in ``indicator_facts``: a long frame with one row
per (commune, service, indicator, unit), where the unit is the person for people
counts and the contact or case for attentions.  Counts at any grain are distinct
counts of units at that grain, never sums of finer rows, because one person can be
counted in several communes or services.

Plan shape: one scan per source table, a broadcast join to the (size-checked)
territory catalogue, an explode to the requested groupings and a single distinct
aggregate, which Spark plans as partial dedupe -> shuffle on (group, unit) ->
count.  Zero-filling and pivoting happen on the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.regions import UNKNOWN_TERRITORY
from comarca.operators.joins import broadcast_if_small

SERVICES = ("SSR", "SIC", "CCP")
INDICATORS = ("admitted", "served", "attentions")
LEVELS = ("commune", "province", "region", "district")
SHEETS = ("Totales",) + SERVICES
TOTAL_SHEET = "Totales"
TOTAL_ROW = "Total"
DEFAULT_PERIOD = ("2023-01-01", "2024-01-01")

# Units of people are shared by all services; attention units are only unique
# within their service, so they carry the service as a tag.
PEOPLE_TAG = "*"

Period = tuple[str, str]


def _bounds(period: Period) -> tuple[Column, Column]:
    start, end = period
    return F.lit(start).cast("date"), F.lit(end).cast("date")


def admitted_condition(period: Period = DEFAULT_PERIOD) -> Column:
    """``start <= admitted_on < end``."""
    start, end = _bounds(period)
    return (F.col("admitted_on") >= start) & (F.col("admitted_on") < end)


def served_condition(period: Period = DEFAULT_PERIOD) -> Column:
    """Admitted before the end, and admitted in the period or still open at its start.

    A null ``closed_on`` is open; a case closed on ``start`` counts.  The rule is
    applied as written, even where ``closed_on`` precedes ``admitted_on``.
    """
    start, end = _bounds(period)
    return (F.col("admitted_on") < end) & (
        (F.col("admitted_on") >= start) | F.col("closed_on").isNull() | (F.col("closed_on") >= start))


def contact_in_period(period: Period = DEFAULT_PERIOD) -> Column:
    start, end = _bounds(period)
    return (F.col("contact_on") >= start) & (F.col("contact_on") < end)


def attention_unit() -> Column:
    """What one attention is: the contact for SSR and SIC, the case for CCP."""
    return F.when(F.col("service") == "CCP", F.col("case_id")).otherwise(F.col("contact_id"))


def known_service() -> Column:
    return F.col("service").isin(*SERVICES)


def episode_facts(episodes: DataFrame, period: Period = DEFAULT_PERIOD, keep: Sequence[str] = ()) -> DataFrame:
    """People facts from one scan of episodes: an admitted row implies a served row."""
    flags = F.array_compact(F.array(
        F.when(admitted_condition(period), F.lit("admitted")),
        F.lit("served")))
    return (episodes
            .filter(known_service() & served_condition(period))
            .select("commune_id", "service", F.explode(flags).alias("indicator"),
                    F.lit(PEOPLE_TAG).alias("tag"), F.col("person_id").alias("unit"), *keep))


def contact_facts(contacts: DataFrame, period: Period = DEFAULT_PERIOD, keep: Sequence[str] = ()) -> DataFrame:
    """Attention facts: one row per contact row in the period, unit by service."""
    return (contacts
            .filter(known_service() & contact_in_period(period))
            .select("commune_id", "service", F.lit("attentions").alias("indicator"),
                    F.col("service").alias("tag"), attention_unit().alias("unit"), *keep)
            .filter(F.col("unit").isNotNull()))


def indicator_facts(episodes: DataFrame, contacts: DataFrame, period: Period = DEFAULT_PERIOD,
                    keep: Sequence[str] = ()) -> DataFrame:
    """``commune_id, service, indicator, tag, unit`` for all three indicators, and the columns ``keep``."""
    return episode_facts(episodes, period, keep).unionByName(contact_facts(contacts, period, keep))


def count_units() -> Column:
    return F.count_distinct("tag", "unit")


def widen(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot ``indicator, n`` into the three indicator columns (small input)."""
    return counts.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("indicator") == i, F.col("n"))), F.lit(0)).cast("long").alias(i)
        for i in INDICATORS])


def territory_columns(territories: DataFrame) -> DataFrame:
    return territories.select("commune_id", "commune", "province", "district", "region")


def attach_territory(df: DataFrame, territories: DataFrame) -> DataFrame:
    """Add the crime commune's commune, province, district and region.

    The catalogue is broadcast after a bounded size check; rows whose
    ``commune_id`` is null or uncatalogued get ``Sin información`` at every
    level.  ``commune_id`` is unique in the catalogue, so no row is lost or
    multiplied.
    """
    dims = broadcast_if_small(territory_columns(territories))
    joined = df.join(dims, "commune_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN_TERRITORY))
                               for c in ("commune", "province", "district", "region")})


def services_frame(df_like: DataFrame) -> DataFrame:
    spark = df_like.sparkSession
    return spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service"))


# --- per-commune counts ----------------------------------------------------

def admitted_people(episodes: DataFrame, period: Period = DEFAULT_PERIOD,
                    by: Sequence[str] = ("service", "commune_id")) -> DataFrame:
    """Distinct people admitted in the period, per ``by`` (null keys form a group)."""
    return (episodes.filter(known_service() & admitted_condition(period))
            .groupBy(*by).agg(F.count_distinct("person_id").alias("admitted")))


def served_people(episodes: DataFrame, period: Period = DEFAULT_PERIOD,
                  by: Sequence[str] = ("service", "commune_id")) -> DataFrame:
    """Distinct people served in the period, per ``by``.  No contact is required."""
    return (episodes.filter(known_service() & served_condition(period))
            .groupBy(*by).agg(F.count_distinct("person_id").alias("served")))


def _service_attentions(contacts: DataFrame, service: str, unit: str, name: str,
                        period: Period, by: Sequence[str]) -> DataFrame:
    return (contacts
            .filter((F.col("service") == service) & contact_in_period(period) & F.col(unit).isNotNull())
            .groupBy(*by).agg(F.count_distinct(unit).alias(name)))


def ssr_sessions(contacts: DataFrame, period: Period = DEFAULT_PERIOD,
                 by: Sequence[str] = ("commune_id",)) -> DataFrame:
    """Sessions: a session with several people or professionals counts once."""
    return _service_attentions(contacts, "SSR", "contact_id", "sessions", period, by)


def sic_calls(contacts: DataFrame, period: Period = DEFAULT_PERIOD,
              by: Sequence[str] = ("commune_id",)) -> DataFrame:
    """Calls made or received, calls from the public (null commune) included."""
    return _service_attentions(contacts, "SIC", "contact_id", "calls", period, by)


def ccp_cases(contacts: DataFrame, period: Period = DEFAULT_PERIOD,
              by: Sequence[str] = ("commune_id",)) -> DataFrame:
    """High-profile cases attended: cases, not visits or people."""
    return _service_attentions(contacts, "CCP", "case_id", "cases", period, by)


# --- programme-wide and territorial counts ----------------------------------

def indicators_by_service(episodes: DataFrame, contacts: DataFrame,
                          period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Exactly one row per service with its three indicators, zeros included."""
    counts = (indicator_facts(episodes, contacts, period)
              .groupBy("service", "indicator").agg(count_units().alias("n")))
    wide = widen(counts, ["service"])
    return (services_frame(episodes).join(wide, "service", "left")
            .fillna(0, list(INDICATORS))
            .select("service", *INDICATORS))


def level_entries(levels: Sequence[str]) -> Column:
    return F.array(*[F.struct(F.lit(lvl).alias("level"), F.col(lvl).alias("territory"))
                     for lvl in levels])


def territory_grid(territories: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Every catalogue territory per level plus ``Sin información`` per level."""
    catalogue = (territories.select(F.inline(level_entries(levels)))
                 .select("level", "territory"))
    unknown = territories.sparkSession.createDataFrame(
        [(lvl, UNKNOWN_TERRITORY) for lvl in levels], "level string, territory string")
    return catalogue.unionByName(unknown).distinct()


def indicators_by_territory(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                            period: Period = DEFAULT_PERIOD,
                            levels: Sequence[str] = LEVELS) -> DataFrame:
    """Three indicators per level, territory and service; inactive territories show zeros.

    Each level is counted from the facts at its own grain, so a person in two
    communes of one region counts once for the region.  Districts may cross
    provinces, so the levels are independent groupings rather than a rollup.
    """
    facts = attach_territory(indicator_facts(episodes, contacts, period), territories)
    counts = (facts.select("service", "indicator", "tag", "unit", F.inline(level_entries(levels)))
              .groupBy("level", "territory", "service", "indicator")
              .agg(count_units().alias("n")))
    wide = widen(counts, ["level", "territory", "service"])
    grid = territory_grid(territories, levels).select(
        "level", "territory", F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service"))
    return (grid.join(wide, ["level", "territory", "service"], "left")
            .fillna(0, list(INDICATORS))
            .select("level", "territory", "service", *INDICATORS))


def territory_sheets(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                     period: Period = DEFAULT_PERIOD, levels: Sequence[str] = LEVELS,
                     sheets: Sequence[str] = SHEETS) -> DataFrame:
    """Rows of every territory's sheets: catalogue communes by name, then ``Total``.

    Sheet ``Totales`` covers all services (people once, attentions summed over
    services through the service tag); the service sheets cover one service.
    Commune rows hold that commune's own counts; the Total row is counted from
    the territory's facts.  ``Sin información`` has the single commune row
    ``Sin información``.

    Columns: level, territory, sheet, row_idx, commune, admitted, served, attentions.
    """
    facts = attach_territory(indicator_facts(episodes, contacts, period), territories)
    sheet_list = F.filter(F.array(F.col("service"), F.lit(TOTAL_SHEET)),
                          lambda s: s.isin(*sheets))
    # One entry for the commune row (keyed by id, as names may repeat; null if
    # unknown) and one Total entry per requested level.
    no_id = F.lit(None).cast(territories.schema["commune_id"].dataType).alias("commune_id")
    entries = F.array(
        F.struct(F.lit("commune_row").alias("level"), F.col("region").alias("territory"),
                 F.when(F.col("region") != UNKNOWN_TERRITORY, F.col("commune_id")).alias("commune_id")),
        *[F.struct(F.lit(lvl).alias("level"), F.col(lvl).alias("territory"), no_id) for lvl in levels])
    counts = (facts
              .select("indicator", "tag", "unit", F.explode(sheet_list).alias("sheet"),
                      F.inline(entries))
              .groupBy("level", "territory", "commune_id", "sheet", "indicator")
              .agg(count_units().alias("n")))
    wide = widen(counts, ["level", "territory", "commune_id", "sheet"])

    # Every output row is a slot looking up one counted row: a member commune
    # reads its commune row (by region and id), a Total reads its
    # territory's row.  One join keeps the counts a single plan branch, so the
    # facts are scanned and shuffled once.
    spark = territories.sparkSession
    catalogue = territories.select("commune_id", "commune", "region", F.inline(level_entries(levels)))
    unknown = spark.createDataFrame(
        [(UNKNOWN_TERRITORY, UNKNOWN_TERRITORY, lvl, UNKNOWN_TERRITORY) for lvl in levels],
        "commune string, region string, level string, territory string").withColumn("commune_id", no_id)
    members = catalogue.unionByName(unknown).distinct()
    sheet_values = F.explode(F.array(*[F.lit(s) for s in sheets])).alias("sheet")
    member_slots = members.select(
        F.col("level").alias("out_level"), F.col("territory").alias("out_territory"),
        F.lit("commune_row").alias("level"), F.col("region").alias("territory"), "commune_id", "commune",
        sheet_values, F.lit(False).alias("is_total"))
    total_slots = members.select("level", "territory").distinct().select(
        F.col("level").alias("out_level"), F.col("territory").alias("out_territory"),
        "level", "territory", no_id, F.lit(None).cast("string").alias("commune"),
        sheet_values, F.lit(True).alias("is_total"))
    slots = member_slots.unionByName(total_slots)
    on = ((slots["level"] == wide["level"]) & (slots["territory"] == wide["territory"])
          & (slots["sheet"] == wide["sheet"]) & slots["commune_id"].eqNullSafe(wide["commune_id"]))
    filled = (slots.join(wide, on, "left")
              .select(F.col("out_level").alias("level"), F.col("out_territory").alias("territory"),
                      slots["sheet"], slots["commune_id"], F.coalesce(slots["commune"], F.lit(TOTAL_ROW)).alias("commune"),
                      "is_total", *[F.coalesce(wide[i], F.lit(0)).alias(i) for i in INDICATORS]))
    order = Window.partitionBy("level", "territory", "sheet").orderBy("is_total", "commune", "commune_id")
    return (filled
            .withColumn("row_idx", (F.row_number().over(order) - 1).cast("long"))
            .select("level", "territory", "sheet", "row_idx", "commune", *INDICATORS))


def totals_table(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                 period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Each region's ``Totales`` sheet: its communes by name, then the Total row."""
    rows = territory_sheets(episodes, contacts, territories, period,
                            levels=("region",), sheets=(TOTAL_SHEET,))
    return rows.select(F.col("territory").alias("region"), "row_idx", "commune", *INDICATORS)


def workbook_revisions(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                       period: Period = DEFAULT_PERIOD, published_at: str = "2024-01-05 00:00:00") -> DataFrame:
    """Which territorial workbooks, published with the rows loaded before ``published_at``, are outdated.

    Returns per level and territory the number of figures that differ over all
    sheets, and the total row of the sheet over all services before and now.
    Both states come from one pass: a unit counts as published if any of its rows
    in a place was loaded in time.

    All rows of a unit are brought together once. Each level then counts distinct
    units where they are, so no task holds a unit once per level and sheet.
    """
    moment = F.lit(published_at).cast("timestamp")
    facts = indicator_facts(episodes.withColumn("published", F.coalesce(F.col("loaded_at") < moment, F.lit(False))),
                            contacts.withColumn("published", F.coalesce(F.col("recorded_at") < moment, F.lit(False))),
                            period, ["published"])
    # A column per service: null if the unit has no row there, else whether it was published.
    units = (facts.groupBy("commune_id", "indicator", "tag", "unit")
             .agg(*[F.max(F.when(F.col("service") == s, F.col("published"))).alias(s) for s in SERVICES])
             .repartition("tag", "unit"))
    located = attach_territory(units, territories)
    tables = None
    for level in LEVELS:
        counts = _count_states(located.groupBy(F.col(level).alias("territory"), "indicator", "tag", "unit")
                               .agg(*[F.max(s).alias(s) for s in SERVICES]), "territory")
        counts = counts.withColumn("level", F.lit(level))
        tables = counts if tables is None else tables.unionByName(counts)
    figures = {f"{state}_{i}": F.sum(F.when(F.col("indicator") == i, F.col(state)))
               for i in INDICATORS for state in ("published", "current")}
    tables = tables.groupBy("level", "territory").agg(
        F.sum("changed").alias("changed"), *[figure.alias(name) for name, figure in figures.items()])
    # A workbook shows the rows of its communes and its total. That of unknown places has one row, equal to its total.
    communes = _count_states(units, "commune_id").groupBy("commune_id").agg(F.sum("changed").alias("changed"))
    members = territories.filter("commune_id IS NOT NULL").select(F.col("commune_id").alias("member"), F.inline(level_entries(LEVELS)))
    # Null-safe, as a plain equality would filter null communes from the facts on this side only and so read them twice.
    below = (members.join(communes, F.col("member").eqNullSafe(F.col("commune_id")))
             .groupBy("level", "territory").agg(F.sum("changed").alias("below")))
    rows = F.when(F.col("territory") == UNKNOWN_TERRITORY, F.col("changed")).otherwise(F.col("below"))
    return (territory_grid(territories).join(tables, ["level", "territory"], "left").join(below, ["level", "territory"], "left")
            .fillna(0, ["changed", "below", *figures])
            .select("level", "territory", (F.col("changed") + rows).alias("changed_cells"), *figures))


def _count_states(units: DataFrame, place: str) -> DataFrame:
    """Units per ``place`` and indicator, published and current, and the number of sheets on which the two differ."""
    published = F.greatest(*SERVICES)
    differ = [F.count(s) != F.count_if(s) for s in SERVICES] + [F.count(F.lit(1)) != F.count_if(published)]
    return units.groupBy(place, "indicator").agg(
        F.count(F.lit(1)).alias("current"), F.count_if(published).alias("published"),
        sum(d.cast("long") for d in differ).alias("changed"))
