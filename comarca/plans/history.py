"""Runnable keyed merges into stored tables and point-in-time snapshots.

A stored table is a versioned Parquet folder (see ``operators.history``).  The
merges take a newer extract as a DataFrame and the folder of the stored table;
repeating a merge, or resuming it after a stop, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comarca.operators import history
from comarca.session import apply_job_conf
from comarca.sources.tables import read_table


def upsert(batch: DataFrame, table_root: str, keys, time_col: str) -> DataFrame:
    """Merge ``batch`` into the table at ``table_root``, latest ``time_col`` per key."""
    spark = batch.sparkSession
    apply_job_conf(spark)
    return history.merge_latest(history.VersionedTable(spark, table_root), batch, keys, time_col)


def episodes_upsert(batch: DataFrame, table_root: str) -> DataFrame:
    """Merge a newer episode extract into the episode table, one current row per episode_id."""
    return upsert(batch, table_root, history.EPISODE_KEY, "loaded_at")


def contacts_upsert(batch: DataFrame, table_root: str) -> DataFrame:
    """Merge newly recorded contacts into the contact table, one row per contact,
    person and professional."""
    return upsert(batch, table_root, history.CONTACT_KEY, "recorded_at")


def episodes_snapshot_as_of(spark: SparkSession, tables_dir: str,
                            as_of: str = "2023-01-01 00:00:00") -> DataFrame:
    apply_job_conf(spark)
    return history.episodes_snapshot_as_of(read_table(spark, tables_dir, "episodes"), as_of)
