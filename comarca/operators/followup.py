"""How long people are accompanied, and which open episodes need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.operators.indicators import attach_territory
from comarca.operators.quality import ingest_episodes

DEFAULT_AS_OF = "2024-01-01"
NO_END = "9999-12-31"


def _clean(episodes: DataFrame) -> DataFrame:
    return ingest_episodes(episodes).filter("issue is null")


def episode_closure_curve(episodes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The share of episodes still open after so many days, per service.

    The Kaplan-Meier estimate: episodes open on ``as_of`` count as at risk up to
    that day, so they are neither left out nor taken as closed. All windows run
    over a histogram of durations, never over episodes.
    """
    day = F.lit(as_of).cast("date")
    closed = F.col("closed_on") <= day
    durations = (_clean(episodes).filter(F.col("admitted_on") <= day)
                 .select("episode_id", "service", "admitted_on", "closed_on").distinct()
                 .select("service", F.coalesce(closed, F.lit(False)).alias("is_closed"),
                         F.datediff(F.when(closed, F.col("closed_on")).otherwise(day), "admitted_on").cast("long").alias("days")))
    by_days = durations.groupBy("service", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_closed").alias("closed"))
    service = Window.partitionBy("service")
    at_risk = by_days.withColumn("at_risk", F.sum("n").over(service.orderBy(F.desc("days"))))
    kept = F.product(1 - F.col("closed") / F.col("at_risk")).over(service.orderBy("days"))
    return at_risk.withColumn("still_open", kept).filter("closed > 0").select(
        "service", "days", "at_risk", "closed", "still_open")


def support_spells(episodes: DataFrame) -> DataFrame:
    """Each person's overlapping episodes, across services, joined into spells.

    Episodes that share a day belong together, also through others between them.
    A person's episodes are first reduced to one end per day of admission, so
    the window over a person is bounded by the days in the data.
    """
    clean = _clean(episodes).withColumn("end_on", F.coalesce("closed_on", F.lit(NO_END).cast("date")))
    starts = clean.groupBy("person_id", "admitted_on").agg(F.max("end_on").alias("end_on"))
    order = Window.partitionBy("person_id").orderBy("admitted_on")
    reached = F.max("end_on").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("admitted_on") > reached, F.lit(True))
    spells = (starts.withColumn("begin_on", F.when(begins, F.col("admitted_on")))
              .select("person_id", "admitted_on", F.max("begin_on").over(order).alias("started_on")))
    end = F.max("end_on")
    return (clean.select("person_id", "admitted_on", "end_on", "episode_id", "service")
            .join(spells, ["person_id", "admitted_on"])
            .groupBy("person_id", "started_on")
            .agg(F.when(end < F.lit(NO_END).cast("date"), end).alias("ended_on"),
                 F.count_distinct("episode_id").alias("episodes"),
                 F.array_sort(F.collect_set("service")).alias("services")))


def followup_worklist(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every episode open on ``as_of`` with its last contact day, who made it, and the days since.

    Contacts are reduced to one row per episode and day before the latest day is
    taken, and professionals are gathered for single days only.
    """
    day = F.lit(as_of).cast("date")
    is_open = (F.col("admitted_on") <= day) & (F.col("closed_on").isNull() | (F.col("closed_on") > day))
    opened = attach_territory(episodes.filter(is_open).select("episode_id", "service", "commune_id", "admitted_on"),
                              territories).select("episode_id", "service", "region", "admitted_on").distinct()
    latest = (contacts.filter(F.col("episode_id").isNotNull() & (F.col("contact_on") <= day))
              .groupBy("episode_id", "service", "contact_on").agg(F.collect_set("professional_id").alias("who"))
              .groupBy("episode_id", "service").agg(
                  F.max("contact_on").alias("last_contact"), F.array_sort(F.max_by("who", "contact_on")).alias("who")))
    return opened.join(latest, ["episode_id", "service"], "left").select(
        "episode_id", "service", "region", "admitted_on", "last_contact",
        F.coalesce("who", F.array().cast("array<bigint>")).alias("professionals"),
        F.datediff(day, F.greatest("admitted_on", "last_contact")).cast("long").alias("silent_days"))
