"""Runnable trend, caseload, workload, approximate and graph reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comarca.operators import analytics, approx, followup, forecast, graphs
from comarca.operators.indicators import DEFAULT_PERIOD, Period
from comarca.session import apply_job_conf
from comarca.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    apply_job_conf(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def monthly_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_indicators(*_read(spark, tables_dir, "episodes", "contacts", "territories"))


def indicator_rates_per_population(spark: SparkSession, tables_dir: str,
                                   period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analytics.indicator_rates_per_population(
        *_read(spark, tables_dir, "episodes", "contacts", "territories"), period)


def year_over_year_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.year_over_year_indicators(
        *_read(spark, tables_dir, "episodes", "contacts", "territories"))


def open_caseload_as_of(spark: SparkSession, tables_dir: str,
                        as_of: str = analytics.DEFAULT_OPEN_AS_OF) -> DataFrame:
    return analytics.open_caseload_as_of(*_read(spark, tables_dir, "episodes", "territories"), as_of)


def monthly_caseload_flow(spark: SparkSession, tables_dir: str,
                          span: tuple[str, str] | None = None) -> DataFrame:
    return analytics.monthly_caseload_flow(*_read(spark, tables_dir, "episodes", "territories"), span)


def time_to_first_contact(spark: SparkSession, tables_dir: str,
                          period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analytics.time_to_first_contact(
        *_read(spark, tables_dir, "episodes", "contacts", "territories"), period)


def contact_gap_days(spark: SparkSession, tables_dir: str,
                     period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analytics.contact_gap_days(*_read(spark, tables_dir, "contacts", "territories"), period)


def service_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.service_pathways(*_read(spark, tables_dir, "episodes"))


def service_readmissions(spark: SparkSession, tables_dir: str,
                         period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analytics.service_readmissions(*_read(spark, tables_dir, "episodes", "territories"), period)


def episode_duration_stats(spark: SparkSession, tables_dir: str,
                           period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analytics.episode_duration_stats(*_read(spark, tables_dir, "episodes"), period)


def professional_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.professional_workload(*_read(spark, tables_dir, "contacts"))


def contacts_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.contacts_by_channel(*_read(spark, tables_dir, "contacts"))


def repeat_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.repeat_persons(*_read(spark, tables_dir, "episodes"))


def cross_service_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cross_service_persons(*_read(spark, tables_dir, "episodes"))


def referral_sources(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analytics.referral_sources(*_read(spark, tables_dir, "episodes"), period)


def served_without_contact(spark: SparkSession, tables_dir: str,
                           period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analytics.served_without_contact(
        *_read(spark, tables_dir, "episodes", "contacts", "territories"), period)


def ccp_case_summary(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analytics.ccp_case_summary(*_read(spark, tables_dir, "episodes", "contacts"), period)


def top_communes_by_attentions(spark: SparkSession, tables_dir: str,
                               period: Period = DEFAULT_PERIOD, k: int = analytics.TOP_K) -> DataFrame:
    return analytics.top_communes_by_attentions(*_read(spark, tables_dir, "contacts", "territories"),
                                                period, k)


def approx_served_people(spark: SparkSession, tables_dir: str,
                         period: Period = DEFAULT_PERIOD) -> DataFrame:
    return approx.approx_served_people(*_read(spark, tables_dir, "episodes", "territories"), period)


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(*_read(spark, tables_dir, "episodes"))


def approx_professional_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_professional_reach(*_read(spark, tables_dir, "contacts"))


def linked_case_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.linked_case_groups(*_read(spark, tables_dir, "episodes"))


def professional_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.professional_teams(*_read(spark, tables_dir, "contacts"))


def monthly_admissions_forecast(spark: SparkSession, tables_dir: str,
                                horizon: int = forecast.HORIZON_MONTHS,
                                history: tuple[str, str] | None = None) -> DataFrame:
    return forecast.monthly_admissions_forecast(*_read(spark, tables_dir, "episodes", "territories"),
                                                history=history, horizon=horizon)


def episode_closure_curve(spark: SparkSession, tables_dir: str, as_of: str = followup.DEFAULT_AS_OF) -> DataFrame:
    return followup.episode_closure_curve(*_read(spark, tables_dir, "episodes"), as_of)


def support_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.support_spells(*_read(spark, tables_dir, "episodes"))


def followup_worklist(spark: SparkSession, tables_dir: str, as_of: str = followup.DEFAULT_AS_OF) -> DataFrame:
    return followup.followup_worklist(*_read(spark, tables_dir, "episodes", "contacts", "territories"), as_of)
