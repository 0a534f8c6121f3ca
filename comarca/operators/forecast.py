"""Monthly admissions forecast per region and service, for staffing plans.

The method is a seasonal profile scaled to the recent level: for each region
and service, the forecast for a future month is the mean of admissions in the
same calendar month over the history, multiplied by the ratio of the last twelve
months' mean to the whole history's mean.  Everything is an aggregate over the
monthly history (at most regions x services x months rows), computed in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.operators.analytics import months_to_date, report_regions
from comarca.operators.indicators import SERVICES, attach_territory, known_service

HORIZON_MONTHS = 6


def monthly_admissions(episodes: DataFrame, territories: DataFrame,
                       history: tuple[str, str]) -> DataFrame:
    """Distinct people admitted per region, service and month over the history, zeros included."""
    first, last = (F.lit(d).cast("date") for d in history)
    month = F.trunc("admitted_on", "month")
    admitted = (episodes.filter(known_service())
                .select("commune_id", "service", "person_id", month.alias("month"))
                .filter(F.col("month").between(first, last)))
    counts = (attach_territory(admitted, territories)
              .groupBy("region", "service", "month")
              .agg(F.count_distinct("person_id").alias("admitted")))
    grid = report_regions(territories).select(
        "region", F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service"),
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (grid.join(counts, ["region", "service", "month"], "left")
            .fillna(0, ["admitted"]))


def monthly_admissions_forecast(episodes: DataFrame, territories: DataFrame,
                                history: tuple[str, str] | None = None,
                                horizon: int = HORIZON_MONTHS) -> DataFrame:
    """``region, service, month, forecast, seasonal_mean, level_ratio`` for the next months.

    They follow ``history``, the first days of its first and last month, which
    by default ends with the month of the latest admission.
    """
    history = history or months_to_date(episodes)
    hist = monthly_admissions(episodes, territories, history)
    last = F.lit(history[1]).cast("date")
    recent = F.col("month") > F.add_months(last, -12)
    levels = hist.groupBy("region", "service").agg(
        F.avg("admitted").alias("overall_mean"),
        F.avg(F.when(recent, F.col("admitted"))).alias("recent_mean"))
    seasonal = (hist.groupBy("region", "service", F.month("month").alias("calendar_month"))
                .agg(F.avg("admitted").alias("seasonal_mean")))
    future = (levels.select("region", "service",
                            F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
              .withColumn("month", F.add_months(last, F.col("step")))
              .withColumn("calendar_month", F.month("month")))
    ratio = F.when(F.col("overall_mean") > 0, F.col("recent_mean") / F.col("overall_mean")).otherwise(F.lit(1.0))
    order = Window.partitionBy("region", "service").orderBy("month")
    return (future.join(seasonal, ["region", "service", "calendar_month"])
            .join(levels, ["region", "service"])
            .select("region", "service", "month",
                    (F.col("seasonal_mean") * ratio).cast("double").alias("forecast"),
                    F.col("seasonal_mean").cast("double").alias("seasonal_mean"),
                    ratio.cast("double").alias("level_ratio"),
                    F.row_number().over(order).cast("int").alias("step")))
