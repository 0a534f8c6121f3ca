"""Trend, workload and caseload reports built on the shared indicator definitions.

All reports are aggregations with map-side partial aggregation; exact medians
use a per-value histogram (integer days) and a small window instead of buffering
a group's values, so a hot region or account never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.regions import UNKNOWN_TERRITORY
from comarca.operators.indicators import (
    DEFAULT_PERIOD,
    INDICATORS,
    PEOPLE_TAG,
    SERVICES,
    Period,
    admitted_condition,
    attach_territory,
    attention_unit,
    contact_in_period,
    count_units,
    known_service,
    served_condition,
    widen,
)
from comarca.operators.joins import broadcast_if_small

SPAN = ("2018-01-01", "2024-12-01")   # first days of the first and last month reported
YEARS = (2019, 2024)
DEFAULT_OPEN_AS_OF = "2024-01-01"
TOP_K = 5


def _services() -> Column:
    return F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service")


def months_to_date(episodes: DataFrame, first: str = SPAN[0]) -> tuple[str, str]:
    """From ``first`` to the month of the latest admission; dates still to come are slips."""
    last = episodes.filter(F.col("admitted_on").between(F.lit(first).cast("date"), F.current_date())).agg(
        F.trunc(F.max("admitted_on"), "month").cast("string").alias("last")).first()["last"]
    return first, last or first


def report_regions(territories: DataFrame) -> DataFrame:
    """Catalogue regions plus ``Sin información``."""
    unknown = territories.sparkSession.createDataFrame([(UNKNOWN_TERRITORY,)], "region string")
    return territories.select("region").unionByName(unknown).distinct()


def _month_grid(territories: DataFrame, span: tuple[str, str]) -> DataFrame:
    first, last = (F.lit(d).cast("date") for d in span)
    months = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    return report_regions(territories).select("region", _services(), months)


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def _month_of(index: Column) -> Column:
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def served_people_by_month(episodes: DataFrame, territories: DataFrame,
                           span: tuple[str, str] = SPAN) -> DataFrame:
    """Distinct people served per region, service and month, without one row per month.

    An episode is served in every month from its admission month through the
    month it closed (or the end of the span while open).  Rather than emitting a
    row per episode and month, each person's overlapping month ranges are merged
    (a window over ``region, service, person``, so no group is larger than one
    person's episodes), each merged range becomes a +1 at its first month and a
    -1 after its last, and a running sum over the small per-month deltas gives
    the count.  Work stays linear in episodes however long cases stay open.
    """
    first, last = (F.lit(d).cast("date") for d in span)
    adm_month = F.trunc("admitted_on", "month")
    end_month = F.when(F.col("closed_on").isNull(), last).otherwise(
        F.greatest(F.trunc("closed_on", "month"), adm_month))
    lo, hi = F.greatest(adm_month, first), F.least(end_month, last)
    ranges = (episodes.filter(known_service() & (lo <= hi))
              .select("commune_id", "service", "person_id",
                      _month_index(lo).alias("lo"), _month_index(hi).alias("hi")))
    ranges = attach_territory(ranges, territories).select("region", "service", "person_id", "lo", "hi")
    deltas = _range_deltas(ranges, ["region", "service"], "person_id")
    return (_running_count(_month_index_grid(territories, span), deltas, ["region", "service"])
            .select("region", "service", _month_of(F.col("m")).alias("month"),
                    F.lit("served").alias("indicator"), F.col("n").cast("long").alias("n")))


def _range_deltas(ranges: DataFrame, keys: list[str], unit: str) -> DataFrame:
    """Per ``keys`` and month index ``m``, the change in distinct ``unit``s covering ``m``.

    ``ranges`` holds ``keys``, ``unit`` and inclusive month ranges ``lo``..``hi``.
    Each unit's overlapping or adjacent ranges are merged first (a window over
    ``keys + unit``, so no window group is larger than one unit's rows), then
    every merged range gives +1 at its first month and -1 after its last.
    """
    unit_rows = Window.partitionBy(*keys, unit).orderBy("lo", "hi")
    reach_before = F.max("hi").over(unit_rows.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach_before.isNull() | (F.col("lo") > reach_before + 1), 1).otherwise(0)
    merged = (ranges.withColumn("_starts", starts)
              .withColumn("_run", F.sum("_starts").over(
                  unit_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy(*keys, unit, "_run")
              .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    return (merged.select(*keys, F.inline(F.array(
                F.struct(F.col("lo").alias("m"), F.lit(1).alias("d")),
                F.struct((F.col("hi") + 1).alias("m"), F.lit(-1).alias("d")))))
            .groupBy(*keys, "m").agg(F.sum("d").alias("d")))


def _month_index_grid(territories: DataFrame, span: tuple[str, str]) -> DataFrame:
    first, last = (F.lit(d).cast("date") for d in span)
    return report_regions(territories).select("region", _services(), F.explode(
        F.sequence(_month_index(first), _month_index(last))).alias("m"))


def _running_count(grid: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
    """``n`` per grid row: the running sum of ``deltas`` over month index ``m``.

    Window groups are one region and service: a few hundred months at most.
    """
    by_month = Window.partitionBy(*keys).orderBy("m").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (grid.join(deltas, [*keys, "m"], "left")
            .withColumn("n", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(by_month))
            .drop("d"))


def monthly_indicators(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                       span: tuple[str, str] = SPAN) -> DataFrame:
    """Three indicators per region, service and calendar month, zeros included.

    People admitted and attentions are distinct counts per month; people served
    apply the served rule month by month (see ``served_people_by_month``).
    """
    first, last = (F.lit(d).cast("date") for d in span)
    adm_month = F.trunc("admitted_on", "month")
    ep = episodes.filter(known_service())
    admitted = ep.select("commune_id", "service", F.lit("admitted").alias("indicator"),
                         F.lit(PEOPLE_TAG).alias("tag"), F.col("person_id").alias("unit"),
                         adm_month.alias("month")).filter(F.col("month").between(first, last))
    attentions = (contacts.filter(known_service())
                  .select("commune_id", "service", F.lit("attentions").alias("indicator"),
                          F.col("service").alias("tag"), attention_unit().alias("unit"),
                          F.trunc("contact_on", "month").alias("month"))
                  .filter(F.col("unit").isNotNull() & F.col("month").between(first, last)))
    facts = attach_territory(admitted.unionByName(attentions), territories)
    counts = (facts.groupBy("region", "service", "month", "indicator")
              .agg(count_units().alias("n"))
              .unionByName(served_people_by_month(episodes, territories, span)))
    wide = widen(counts, ["region", "service", "month"])
    return (_month_grid(territories, span).join(wide, ["region", "service", "month"], "left")
            .fillna(0, list(INDICATORS))
            .select("region", "service", "month", *INDICATORS))


def _period_facts(episodes: DataFrame, contacts: DataFrame, period: Period,
                  indicators=("admitted", "served", "attentions")) -> DataFrame:
    parts = []
    ep = episodes.filter(known_service())
    if "admitted" in indicators:
        parts.append(ep.filter(admitted_condition(period)).select(
            "commune_id", "service", F.lit("admitted").alias("indicator"),
            F.lit(PEOPLE_TAG).alias("tag"), F.col("person_id").alias("unit")))
    if "served" in indicators:
        parts.append(ep.filter(served_condition(period)).select(
            "commune_id", "service", F.lit("served").alias("indicator"),
            F.lit(PEOPLE_TAG).alias("tag"), F.col("person_id").alias("unit")))
    if "attentions" in indicators:
        parts.append(contacts.filter(known_service() & contact_in_period(period)).select(
            "commune_id", "service", F.lit("attentions").alias("indicator"),
            F.col("service").alias("tag"), attention_unit().alias("unit"))
            .filter(F.col("unit").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def indicator_rates_per_population(episodes: DataFrame, contacts: DataFrame,
                                   territories: DataFrame,
                                   period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Admitted people and attentions per 100,000 inhabitants, per catalogue commune and service."""
    dims = broadcast_if_small(territories.select("commune_id"))
    facts = _period_facts(episodes, contacts, period, ("admitted", "attentions")).join(dims, "commune_id")
    counts = facts.groupBy("commune_id", "service", "indicator").agg(count_units().alias("n"))
    wide = widen(counts, ["commune_id", "service"])
    grid = territories.select("commune_id", "population", _services())

    def rate(c: str) -> Column:
        return F.when(F.col("population") != 0, F.col(c) * 100000.0 / F.col("population"))
    return (grid.join(wide, ["commune_id", "service"], "left")
            .fillna(0, list(INDICATORS))
            .select("commune_id", "service", "population", "admitted", "attentions",
                    rate("admitted").alias("admitted_rate"), rate("attentions").alias("attention_rate")))


def year_over_year_indicators(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                              years: tuple[int, int] = YEARS) -> DataFrame:
    """Yearly admitted people and attentions per region and service against the year before."""
    first, last = years
    ep = episodes.filter(known_service())
    admitted = ep.select("commune_id", "service", F.lit("admitted").alias("indicator"),
                         F.lit(PEOPLE_TAG).alias("tag"), F.col("person_id").alias("unit"),
                         F.year("admitted_on").alias("year"))
    attentions = (contacts.filter(known_service())
                  .select("commune_id", "service", F.lit("attentions").alias("indicator"),
                          F.col("service").alias("tag"), attention_unit().alias("unit"),
                          F.year("contact_on").alias("year"))
                  .filter(F.col("unit").isNotNull()))
    facts = (attach_territory(admitted.unionByName(attentions), territories)
             .filter(F.col("year").between(first - 1, last)))
    counts = facts.groupBy("region", "service", "year", "indicator").agg(count_units().alias("n"))
    wide = widen(counts, ["region", "service", "year"])
    grid = report_regions(territories).select(
        "region", _services(), F.explode(F.sequence(F.lit(first - 1), F.lit(last))).alias("year"))
    order = Window.partitionBy("region", "service").orderBy("year")
    full = (grid.join(wide, ["region", "service", "year"], "left").fillna(0, list(INDICATORS))
            .withColumn("prev_admitted", F.lag("admitted").over(order))
            .withColumn("prev_attentions", F.lag("attentions").over(order)))

    def change(c: str, p: str) -> Column:
        return F.when(F.col(p) != 0, F.col(c) / F.col(p) - 1)
    return (full.filter(F.col("year") >= first)
            .select("region", "service", F.col("year").cast("int").alias("year"),
                    "admitted", "prev_admitted", change("admitted", "prev_admitted").alias("admitted_change"),
                    "attentions", "prev_attentions",
                    change("attentions", "prev_attentions").alias("attentions_change")))


def monthly_caseload_flow(episodes: DataFrame, territories: DataFrame,
                          span: tuple[str, str] | None = None) -> DataFrame:
    """Episodes opened, closed and still open at month end, per region, service and month.

    ``opened`` counts distinct episodes admitted in the month, ``closed`` those
    closed in it (closing on or after admission), and ``open_at_end`` those open
    on the month's last day: admitted by then and not closed by then, the rule of
    ``open_caseload_as_of`` applied at every month end.  Open counts come from
    +1/-1 month deltas of each episode's open months and a running sum, so work
    stays linear in episodes however long cases stay open; episodes admitted
    before the span and still open are counted from its first month.  Without a
    ``span`` the report runs to the month of the latest admission.
    """
    span = span or months_to_date(episodes)
    first, last = (F.lit(d).cast("date") for d in span)
    first_m, last_m = _month_index(first), _month_index(last)
    ep = attach_territory(
        episodes.filter(known_service()).select("commune_id", "service", "episode_id",
                                                "admitted_on", "closed_on"),
        territories).select("region", "service", "episode_id", "admitted_on", "closed_on")
    adm_m, close_m = _month_index(F.col("admitted_on")), _month_index(F.col("closed_on"))
    # Open at the end of month m: admitted in or before m, closed after m.
    lo = F.greatest(adm_m, first_m)
    hi = F.least(F.coalesce(close_m - 1, last_m), last_m)
    ranges = ep.select("region", "service", "episode_id", lo.alias("lo"), hi.alias("hi")).filter(
        F.col("lo") <= F.col("hi"))
    open_at_end = _running_count(_month_index_grid(territories, span),
                                 _range_deltas(ranges, ["region", "service"], "episode_id"),
                                 ["region", "service"])
    events = ep.select("region", "service", "episode_id", F.inline(F.array(
        F.struct(F.lit("opened").alias("kind"), adm_m.alias("m")),
        F.struct(F.lit("closed").alias("kind"),
                 F.when(F.col("closed_on") >= F.col("admitted_on"), close_m).alias("m")))))
    moves = (events.filter(F.col("m").between(first_m, last_m))
             .groupBy("region", "service", "m")
             .agg(*[F.count_distinct(F.when(F.col("kind") == k, F.col("episode_id"))).alias(k)
                    for k in ("opened", "closed")]))
    return (open_at_end.join(moves, ["region", "service", "m"], "left")
            .select("region", "service", _month_of(F.col("m")).alias("month"),
                    F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
                    F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
                    F.col("n").cast("long").alias("open_at_end")))


def open_caseload_as_of(episodes: DataFrame, territories: DataFrame,
                        as_of: str = DEFAULT_OPEN_AS_OF) -> DataFrame:
    """People, cases and episodes open on ``as_of`` per region and service."""
    day = F.lit(as_of).cast("date")
    is_open = (F.col("admitted_on") <= day) & (F.col("closed_on").isNull() | (F.col("closed_on") > day))
    opened = attach_territory(episodes.filter(is_open).select(
        "commune_id", "service", "person_id", "case_id", "episode_id"), territories)
    return opened.groupBy("region", "service").agg(
        F.count_distinct("person_id").alias("open_people"),
        F.count_distinct("case_id").alias("open_cases"),
        F.count_distinct("episode_id").alias("open_episodes"))


def time_to_first_contact(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                          period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Days from admission to the first contact on or after it, per region and service.

    Contacts are first reduced to distinct (episode, service, day), which bounds
    any one episode's join rows by the number of days in the data; each admitted
    episode then takes its first day on or after admission.  The episode
    counts and the exact lower median (the ceil(n/2)-th smallest) come from one
    small per-day histogram, so no group's values are ever buffered.
    """
    admitted = (episodes.filter(admitted_condition(period))
                .select("episode_id", "service", "admitted_on", "commune_id").distinct())
    start = F.lit(period[0]).cast("date")
    contact_days = (contacts.filter(F.col("episode_id").isNotNull() & (F.col("contact_on") >= start))
                    .select("episode_id", "service", "contact_on").distinct())
    after = F.when(F.col("contact_on") >= F.col("admitted_on"), F.col("contact_on"))
    firsts = (admitted.join(contact_days, ["episode_id", "service"], "left")
              .groupBy("episode_id", "service", "admitted_on", "commune_id")
              .agg(F.min(after).alias("first_contact")))
    days = attach_territory(firsts, territories).select(
        "region", "service", F.datediff("first_contact", "admitted_on").cast("long").alias("days"))
    hist = days.groupBy("region", "service", "days").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("region", "service")
    running = group.orderBy(F.col("days").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    contacted = F.when(F.col("days").isNotNull(), F.col("n")).otherwise(F.lit(0))
    ranked = (hist.withColumn("_episodes", F.sum("n").over(group))
              .withColumn("_with", F.sum(contacted).over(group))
              .withColumn("_cum", F.sum(contacted).over(running)))
    at_median = F.col("days").isNotNull() & (F.col("_cum") >= F.ceil(F.col("_with") / 2))
    return ranked.groupBy("region", "service").agg(
        F.max("_episodes").cast("long").alias("episodes"),
        F.max("_with").cast("long").alias("with_contact"),
        F.min(F.when(at_median, F.col("days"))).cast("long").alias("median_days"))


def contact_gap_days(contacts: DataFrame, territories: DataFrame,
                     period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Days between consecutive contact days of an episode, per region and service.

    Contacts with an episode and ``contact_on`` in the period are reduced to
    distinct (episode, service, day); a day's commune is its smallest
    ``commune_id``, which gives the gap its region.  Each day after an
    episode's first in the period opens one gap, the days since the previous
    contact day.  The lag window groups one episode's distinct days, so a group
    is bounded by the days in the period however many rows an episode has.
    Quantiles are exact (the ceil(q*n)-th smallest gap) and come from a per-day
    histogram, like the other medians here.
    """
    days = (contacts.filter(F.col("episode_id").isNotNull() & known_service()
                            & contact_in_period(period))
            .groupBy("episode_id", "service", "contact_on")
            .agg(F.min("commune_id").alias("commune_id")))
    episode_days = Window.partitionBy("episode_id", "service").orderBy("contact_on")
    gaps = (days.withColumn("gap", F.datediff("contact_on", F.lag("contact_on").over(episode_days)))
            .filter(F.col("gap").isNotNull()))
    gaps = attach_territory(gaps, territories).select(
        "region", "service", "episode_id", F.col("gap").cast("long").alias("gap"))
    totals = gaps.groupBy("region", "service").agg(
        F.count_distinct("episode_id").alias("episodes"), F.count(F.lit(1)).alias("gaps"),
        F.max("gap").alias("max_gap_days"))
    hist = gaps.groupBy("region", "service", "gap").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("region", "service")
    running = group.orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("_all", F.sum("n").over(group)).withColumn("_cum", F.sum("n").over(running))
    # ceil(n/2) and ceil(9n/10) in integer arithmetic
    median_rank = F.floor((F.col("_all") + 1) / 2)
    p90_rank = F.floor((F.col("_all") * 9 + 9) / 10)
    quantiles = ranked.groupBy("region", "service").agg(
        F.min(F.when(F.col("_cum") >= median_rank, F.col("gap"))).alias("median_gap_days"),
        F.min(F.when(F.col("_cum") >= p90_rank, F.col("gap"))).alias("p90_gap_days"))
    return (totals.join(quantiles, ["region", "service"])
            .select("region", "service", *[F.col(c).cast("long").alias(c) for c in (
                "episodes", "gaps", "median_gap_days", "p90_gap_days", "max_gap_days")]))


def service_pathways(episodes: DataFrame) -> DataFrame:
    """Moves between services: each person's consecutive admissions, as from/to pairs.

    Episodes are reduced to distinct (person, service, admission day) and ordered
    per person by day, then service (same-day entries in two services give a
    move of zero days).  Every entry after a person's first is one transition
    from the previous entry's service.  The lag window groups one person's
    distinct entries, bounded by services times days however many rows a
    person has; the lower median of days comes from a per-value histogram.
    """
    entries = (episodes.filter(known_service())
               .select("person_id", "service", "admitted_on").distinct())
    person = Window.partitionBy("person_id").orderBy("admitted_on", "service")
    moves = (entries.select("person_id", F.lag("service").over(person).alias("from_service"),
                            F.col("service").alias("to_service"),
                            F.datediff("admitted_on", F.lag("admitted_on").over(person))
                            .cast("long").alias("days"))
             .filter(F.col("from_service").isNotNull()))
    totals = moves.groupBy("from_service", "to_service").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("person_id").alias("people"))
    hist = moves.groupBy("from_service", "to_service", "days").agg(F.count(F.lit(1)).alias("n"))
    pair = Window.partitionBy("from_service", "to_service")
    running = pair.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("_all", F.sum("n").over(pair)).withColumn("_cum", F.sum("n").over(running))
    medians = ranked.groupBy("from_service", "to_service").agg(
        F.min(F.when(F.col("_cum") >= F.floor((F.col("_all") + 1) / 2), F.col("days")))
        .alias("median_days"))
    return (totals.join(medians, ["from_service", "to_service"])
            .select("from_service", "to_service",
                    *[F.col(c).cast("long").alias(c) for c in ("transitions", "people", "median_days")]))


READMISSION_DAYS = 365


def service_readmissions(episodes: DataFrame, territories: DataFrame,
                         period: Period = DEFAULT_PERIOD,
                         within_days: int = READMISSION_DAYS) -> DataFrame:
    """Admissions in a period that follow the same person's closed episode in that service.

    An episode admitted in the period is a readmission when the person closed
    another episode of the same service on one of the ``within_days`` days
    before the admission day (closings before their own admission are ignored).
    A person's distinct admission and closing days in one service form one
    event stream ordered by day, admissions first on a day, and a running
    maximum of earlier closing days flags each admission day, so episodes are
    never paired with one another.  The window groups at most two events per
    day of the data for one person and service, however many episodes a person
    has; the flag is then joined back to the admitted episodes on person,
    service and day.  Counts per region (of the admitted episode) and service.
    """
    # Repeated rows need no dedupe: events are distinct and the counts are distinct counts.
    rows = episodes.filter(known_service()).select(
        "episode_id", "person_id", "service", "commune_id", "admitted_on", "closed_on")
    keys = ["person_id", "service"]
    closing_days = (rows.filter(F.col("closed_on") >= F.col("admitted_on"))
                    .select(*keys, F.col("closed_on").alias("day"), F.lit(1).alias("kind")))
    admission_days = rows.select(*keys, F.col("admitted_on").alias("day"), F.lit(0).alias("kind"))
    events = closing_days.unionByName(admission_days).distinct()
    earlier = Window.partitionBy(*keys).orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, -1)
    last_close = F.max(F.when(F.col("kind") == 1, F.col("day"))).over(earlier)
    start, end = (F.lit(d).cast("date") for d in period)
    in_period = (F.col("day") >= start) & (F.col("day") < end)
    flags = (events.withColumn("_last_close", last_close)
             .filter((F.col("kind") == 0) & in_period)
             .select(*keys, F.col("day").alias("admitted_on"),
                     (F.col("_last_close") >= F.date_sub(F.col("day"), within_days)).alias("_readmitted")))
    admitted = (rows.filter(admitted_condition(period))
                .join(flags, [*keys, "admitted_on"]))
    return (attach_territory(admitted, territories)
            .groupBy("region", "service")
            .agg(F.count_distinct("episode_id").alias("admissions"),
                 F.count_distinct(F.when(F.col("_readmitted"), F.col("episode_id"))).alias("readmissions"),
                 F.count_distinct(F.when(F.col("_readmitted"), F.col("person_id"))).alias("people_readmitted"))
            .select("region", "service",
                    *[F.col(c).cast("long").alias(c) for c in ("admissions", "readmissions", "people_readmitted")]))


def closed_durations(episodes: DataFrame, period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """Distinct closed episodes (closed on or after admission) with ``duration`` in days."""
    rows = episodes.filter(F.col("closed_on") >= F.col("admitted_on"))
    if period is not None:
        rows = rows.filter(admitted_condition(period))
    return (rows.select("service", "episode_id", "admitted_on", "closed_on").distinct()
            .withColumn("duration", F.datediff("closed_on", "admitted_on").cast("long")))


def episode_duration_stats(episodes: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Count, mean, minimum and maximum duration of closed episodes per service."""
    return closed_durations(episodes, period).groupBy("service").agg(
        F.count(F.lit(1)).alias("closed"),
        F.avg("duration").cast("double").alias("mean_days"),
        F.min("duration").alias("min_days"),
        F.max("duration").alias("max_days"))


def professional_workload(contacts: DataFrame) -> DataFrame:
    """Contacts, episodes and services per professional and calendar month."""
    return (contacts.groupBy("professional_id", F.trunc("contact_on", "month").alias("month"))
            .agg(F.count_distinct("service", "contact_id").alias("contacts"),
                 F.count_distinct("episode_id").alias("episodes"),
                 F.count_distinct("service").alias("services")))


def contacts_by_channel(contacts: DataFrame) -> DataFrame:
    """Distinct contacts per service, channel and year of contact."""
    return (contacts.groupBy("service", "channel", F.year("contact_on").cast("int").alias("year"))
            .agg(F.count_distinct("contact_id").alias("contacts")))


def repeat_persons(episodes: DataFrame) -> DataFrame:
    """People per service, those with two or more cases, and the most cases of one person."""
    per_person = (episodes.groupBy("service", "person_id")
                  .agg(F.count_distinct("case_id").alias("cases")))
    return per_person.groupBy("service").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("cases") >= 2, 1)).alias("repeat_persons"),
        F.max("cases").alias("max_cases"))


def cross_service_persons(episodes: DataFrame) -> DataFrame:
    """People by the exact combination of services they entered (e.g. ``CCP+SSR``)."""
    combos = (episodes.groupBy("person_id")
              .agg(F.array_join(F.array_sort(F.collect_set("service")), "+").alias("services")))
    return combos.groupBy("services").agg(F.count(F.lit(1)).alias("persons"))


def referral_sources(episodes: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Distinct admitted people per service and referral source, taken as stored."""
    return (episodes.filter(admitted_condition(period))
            .groupBy("service", "referral").agg(F.count_distinct("person_id").alias("admitted")))


def served_without_contact(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                           period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Served people per region and service, and those with no contact in the period."""
    served = episodes.filter(served_condition(period)).select(
        "episode_id", "service", "person_id", "commune_id")
    touched = (contacts.filter(contact_in_period(period) & F.col("episode_id").isNotNull())
               .select("episode_id", "service").distinct().withColumn("has_contact", F.lit(True)))
    flagged = attach_territory(served.join(touched, ["episode_id", "service"], "left"), territories)
    per_person = (flagged.groupBy("region", "service", "person_id")
                  .agg(F.bool_or(F.coalesce("has_contact", F.lit(False))).alias("any_contact")))
    return per_person.groupBy("region", "service").agg(
        F.count(F.lit(1)).alias("served"),
        F.count(F.when(~F.col("any_contact"), 1)).alias("without_contact"))


def ccp_case_summary(episodes: DataFrame, contacts: DataFrame,
                     period: Period = DEFAULT_PERIOD) -> DataFrame:
    """People, visits, team and first and last contact of each CCP case active in the period."""
    visits = (contacts.filter((F.col("service") == "CCP") & contact_in_period(period)
                              & F.col("case_id").isNotNull())
              .groupBy("case_id").agg(
                  F.count_distinct("contact_id").alias("visits"),
                  F.count_distinct("professional_id").alias("team"),
                  F.min("contact_on").alias("first_contact"),
                  F.max("contact_on").alias("last_contact")))
    people = (episodes.filter(F.col("service") == "CCP")
              .groupBy("case_id").agg(F.count_distinct("person_id").alias("people")))
    return (visits.join(people, "case_id", "left")
            .select("case_id", F.coalesce("people", F.lit(0)).alias("people"),
                    "visits", "team", "first_contact", "last_contact"))


def top_communes_by_attentions(contacts: DataFrame, territories: DataFrame,
                               period: Period = DEFAULT_PERIOD, k: int = TOP_K) -> DataFrame:
    """The ``k`` catalogue communes with most attentions in each region."""
    dims = broadcast_if_small(territories.select("commune_id", "commune", "region"))
    per_service = (contacts.filter(known_service() & contact_in_period(period))
                   .select("commune_id", "service", attention_unit().alias("unit"))
                   .filter(F.col("unit").isNotNull())
                   .join(dims, "commune_id")
                   .groupBy("commune_id", "commune", "region", "service")
                   .agg(F.count_distinct("unit").alias("n")))
    per_commune = (per_service.groupBy("commune_id", "commune", "region")
                   .agg(F.sum("n").cast("long").alias("attentions"))
                   .filter(F.col("attentions") > 0))
    order = Window.partitionBy("region").orderBy(F.col("attentions").desc(), "commune", "commune_id")
    return (per_commune.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k)
            .select("region", "rank", "commune_id", "commune", "attentions"))
