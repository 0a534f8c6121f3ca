"""Approximate aggregates for dashboards, each within a stated error.

Distinct counts use theta sketches of 2**14 hashes. They are exact below that
number, so small groups have no error; above it the standard error is 0.8%, and
the 5% bound holds at six standard errors. Sketches merge map-side, so a hot key
never ships its raw values.  ``percentile_approx``
keeps a bounded quantile summary per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.operators.analytics import closed_durations
from comarca.operators.indicators import DEFAULT_PERIOD, Period, attach_territory, known_service, served_condition

SKETCH_BITS = 14
QUANTILE_ACCURACY = 100_000


def _distinct(column: str, bits: int) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, bits)).cast("double")


def approx_served_people(episodes: DataFrame, territories: DataFrame,
                         period: Period = DEFAULT_PERIOD, bits: int = SKETCH_BITS) -> DataFrame:
    served = episodes.filter(known_service() & served_condition(period)).select(
        "commune_id", "service", "person_id")
    return (attach_territory(served, territories)
            .groupBy("region", "service")
            .agg(_distinct("person_id", bits).alias("served_estimate")))


def approx_duration_quantiles(episodes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    durations = closed_durations(episodes, period=None)
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (durations.groupBy("service").agg(q.alias("q"))
            .select("service", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def approx_professional_reach(contacts: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    return (contacts.filter(F.col("episode_id").isNotNull())
            .groupBy("professional_id")
            .agg(_distinct("episode_id", bits).alias("reach_estimate")))
