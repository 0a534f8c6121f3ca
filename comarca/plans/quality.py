"""Runnable ingest and data-quality jobs over a folder of programme tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comarca.operators import quality
from comarca.session import apply_job_conf, job_folder
from comarca.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, name)


def _ingest(spark: SparkSession, checked: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write clean rows and the quarantine; return every checked row with its issue.

    Both outputs are overwritten whole, so a rerun on the same extract gives
    the same tables.
    """
    folder = out_dir or job_folder(spark, job)
    checked.write.mode("overwrite").parquet(f"{folder}/checked")
    stored = spark.read.parquet(f"{folder}/checked")
    clean, quarantine = quality.split_issues(stored)
    clean.write.mode("overwrite").parquet(f"{folder}/clean")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return stored


def ingest_episodes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, quality.ingest_episodes(_read(spark, tables_dir, "episodes")),
                   "ingest_episodes", out_dir)


def ingest_contacts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, quality.ingest_contacts(_read(spark, tables_dir, "contacts")),
                   "ingest_contacts", out_dir)


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_summary(_read(spark, tables_dir, "episodes"),
                                        _read(spark, tables_dir, "contacts"))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(_read(spark, tables_dir, "episodes"),
                                         _read(spark, tables_dir, "contacts"))


def unmatched_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_communes(_read(spark, tables_dir, "episodes"),
                                      _read(spark, tables_dir, "contacts"),
                                      _read(spark, tables_dir, "territories"))


def contacts_before_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.contacts_before_admission(_read(spark, tables_dir, "episodes"),
                                             _read(spark, tables_dir, "contacts"))


def late_arrivals(spark: SparkSession, tables_dir: str,
                  threshold_days: int = quality.DEFAULT_LATE_THRESHOLD_DAYS) -> DataFrame:
    return quality.late_arrivals(_read(spark, tables_dir, "contacts"), threshold_days)


def closed_before_admitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.closed_before_admitted(_read(spark, tables_dir, "episodes"))


def orphan_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_contacts(_read(spark, tables_dir, "episodes"),
                                   _read(spark, tables_dir, "contacts"))


def territory_catalogue_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.territory_catalogue_check(_read(spark, tables_dir, "territories"))
