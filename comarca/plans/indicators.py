"""Runnable indicator jobs over a folder of programme tables.

Each function takes ``(spark, tables_dir)`` plus optional parameters, reads the
tables it needs with their explicit schemas and returns a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from comarca.operators import disclosure, history, indicators, reporting
from comarca.operators.indicators import DEFAULT_PERIOD, Period
from comarca.session import apply_job_conf, ensure_checkpoint_dir, job_folder
from comarca.sinks import workbooks as workbook_sink
from comarca.sinks.files import begin_run, finish_run
from comarca.sources.tables import read_table
from comarca.sources.workbooks import list_cells, read_workbook_files


def _facts(spark: SparkSession, tables_dir: str):
    apply_job_conf(spark)
    return (read_table(spark, tables_dir, "episodes"), read_table(spark, tables_dir, "contacts"),
            read_table(spark, tables_dir, "territories"))


def admitted_people(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    apply_job_conf(spark)
    return indicators.admitted_people(read_table(spark, tables_dir, "episodes"), period)


def served_people(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    apply_job_conf(spark)
    return indicators.served_people(read_table(spark, tables_dir, "episodes"), period)


def ssr_sessions(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    apply_job_conf(spark)
    return indicators.ssr_sessions(read_table(spark, tables_dir, "contacts"), period)


def sic_calls(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    apply_job_conf(spark)
    return indicators.sic_calls(read_table(spark, tables_dir, "contacts"), period)


def ccp_cases(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    apply_job_conf(spark)
    return indicators.ccp_cases(read_table(spark, tables_dir, "contacts"), period)


def indicators_by_service(spark: SparkSession, tables_dir: str,
                          period: Period = DEFAULT_PERIOD) -> DataFrame:
    episodes, contacts, _ = _facts(spark, tables_dir)
    return indicators.indicators_by_service(episodes, contacts, period)


def indicators_by_territory(spark: SparkSession, tables_dir: str,
                            period: Period = DEFAULT_PERIOD) -> DataFrame:
    return indicators.indicators_by_territory(*_facts(spark, tables_dir), period)


def totals_table(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return indicators.totals_table(*_facts(spark, tables_dir), period)


def attach_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every episode row with the commune, province, district and region of the crime."""
    apply_job_conf(spark)
    episodes = read_table(spark, tables_dir, "episodes").select("episode_id", "commune_id")
    located = indicators.attach_territory(episodes, read_table(spark, tables_dir, "territories"))
    return located.select("episode_id", "commune_id", "commune", "province", "district", "region")


def _write_workbooks(spark: SparkSession, tables_dir: str, period: Period,
                     out_dir: str | None) -> tuple[DataFrame, DataFrame, str]:
    """Write the territorial workbooks; returns their rows, the manifest and the run's folder.

    The rows are staged once as Parquet (cutting lineage) and the workbooks
    written from that table, so the rows are exactly those written.
    """
    folder = begin_run(out_dir or job_folder(spark, "territorial_workbooks"))
    rows = indicators.territory_sheets(*_facts(spark, tables_dir), period)
    rows.write.parquet(f"{folder}/_rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder}/_rows")
    manifest = workbook_sink.write_territory_workbooks(table, folder)
    finish_run(folder)
    return table, manifest, folder


def territorial_workbooks_job(spark: SparkSession, tables_dir: str,
                              period: Period = DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """Compute every territory's sheets, write one workbook per territory, return the rows."""
    return _write_workbooks(spark, tables_dir, period, out_dir)[0]


def write_territory_workbooks(spark: SparkSession, tables_dir: str,
                              period: Period = DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """Write the territorial workbooks and return their manifest."""
    return _write_workbooks(spark, tables_dir, period, out_dir)[1]


def territorial_workbooks_job_files(spark: SparkSession, tables_dir: str,
                                    period: Period = DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """Write the territorial workbooks, then list every cell found in the files."""
    folder = _write_workbooks(spark, tables_dir, period, out_dir)[2]
    return list_cells(read_workbook_files(spark, folder), depth=2)


def workbook_revisions(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD,
                       published_at: str = "2024-01-05 00:00:00") -> DataFrame:
    return indicators.workbook_revisions(*_facts(spark, tables_dir), period, published_at)


def public_indicators_release(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD,
                              smallest: int = disclosure.SMALLEST_SHOWN) -> DataFrame:
    """The territorial indicators with small counts, and what would give them away, hidden."""
    episodes, contacts, territories = _facts(spark, tables_dir)
    return disclosure.public_indicators(
        indicators.indicators_by_territory(episodes, contacts, territories, period), territories, smallest)


def reporting_database_job(spark: SparkSession, tables_dir: str, secret: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Store the minimal database behind the territorial workbooks, with opaque keys for ids.

    Extracts made with the same ``secret`` have the same keys. Without one, a
    random secret is drawn and forgotten, so nobody can trace these keys.
    """
    episodes, contacts, _ = _facts(spark, tables_dir)
    folder = begin_run(out_dir or job_folder(spark, "reporting_database"))
    database = reporting.reporting_database(episodes, contacts, secret or secrets.token_hex(32))
    database.write.parquet(f"{folder}/facts")
    finish_run(folder)
    return spark.read.schema(database.schema).parquet(f"{folder}/facts")


def build_territory_indicators(table_root: str, episodes: DataFrame, contacts: DataFrame,
                               territories: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Store the full territorial indicator table as the first version under ``table_root``."""
    spark = episodes.sparkSession
    apply_job_conf(spark)
    table = history.VersionedTable(spark, table_root)
    return table.write_version(indicators.indicators_by_territory(episodes, contacts, territories, period), 0)


def incremental_indicator_refresh(table_root: str, episodes: DataFrame, contacts: DataFrame,
                                  batch_episodes: DataFrame, batch_contacts: DataFrame,
                                  territories: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Refresh the stored territorial indicators after a batch, recounting only the
    territories the batch touches, and store the result as the next version.

    ``episodes`` and ``contacts`` are the source tables with the batch included;
    ``batch_episodes`` and ``batch_contacts`` are the new rows alone.
    """
    spark = episodes.sparkSession
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    table = history.VersionedTable(spark, table_root)
    stored = table.read()
    if stored is None:
        raise ValueError(f"no stored indicator table under {table_root}")
    refreshed = history.refresh_indicators(stored, episodes, contacts, batch_episodes, batch_contacts,
                                           territories, period)
    return table.write_version(refreshed, table.current_version() + 1)
