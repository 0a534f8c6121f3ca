"""Keyed merges into stored tables, point-in-time snapshots and incremental refresh.

A stored table is a Parquet dataset partitioned by ``version``.  A merge reads
the current version, combines it with the batch and writes the result into the
next ``version=<n>`` folder.  A mark of its own ends each write, since clusters
may be set to leave no ``_SUCCESS`` file.  Readers pass over a version without
either, and a retry overwrites that one folder, so a merge stopped at any point
loses and doubles nothing.  The merge keeps, per key, the row with the greatest
load time (``max_by``, a partial aggregate), so repeating a batch, splitting it
into slices, or resuming after a stop all give the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from comarca.operators.indicators import (
    DEFAULT_PERIOD,
    INDICATORS,
    LEVELS,
    Period,
    SERVICES,
    attach_territory,
    count_units,
    indicator_facts,
    level_entries,
    territory_grid,
    widen,
)

EPISODE_KEY = ("episode_id",)
CONTACT_KEY = ("service", "contact_id", "episode_id", "professional_id")
# Files that end the write of a version: the table's own, and the one Spark leaves by default.
END_MARKS = ("_VERSION_SUCCESS", "_SUCCESS")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key (nulls equal), the one with the greatest ``order_col``."""
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*others), order_col)
    return df.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*").select(*df.columns)


class VersionedTable:
    """A Parquet table under ``root`` whose versions are ``version=<n>`` partitions.

    With a ``schema``, versions are read without a job that looks it up in their files.
    """

    def __init__(self, spark: SparkSession, root: str, schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _found(self, pattern: str) -> set[int]:
        """Versions that hold a file or folder matching ``pattern``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/version=*/{pattern}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return {int(f.getPath().getParent().getName().partition("=")[2]) for f in files or ()}

    def _finished(self) -> set[int]:
        return set().union(*[self._found(mark) for mark in END_MARKS])

    def has_unmarked_rows(self) -> bool:
        """Is there a version with files that no stopped write explains, although none has an end mark?"""
        return not self._finished() and bool(self._found("part-*") - self._found("_temporary"))

    def current_version(self, before: int | None = None) -> int | None:
        """Highest finished version, or the highest below ``before``."""
        return max((v for v in self._finished() if before is None or v < before), default=None)

    def read(self, before: int | None = None) -> DataFrame | None:
        v = self.current_version(before)
        if v is None:
            return None
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(f"{self.root}/version={v}")

    def write_version(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as version ``version`` (replacing a failed or repeated attempt)."""
        folder = f"{self.root}/version={version}"
        df.write.mode("overwrite").parquet(folder)
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{END_MARKS[0]}")
        mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(mark).close()
        return self.read()


def _null_safe_on(keys: Sequence[str]):
    """Key equality between aliases ``_cur`` and ``_key``, nulls equal."""
    cond = None
    for k in keys:
        c = F.col(f"_cur.{k}").eqNullSafe(F.col(f"_key.{k}"))
        cond = c if cond is None else cond & c
    return cond


def merge_rows(current: DataFrame, batch: DataFrame, keys: Sequence[str], order_col: str,
               max_broadcast_keys: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``current`` with ``batch`` merged in: the latest row per key (nulls equal).

    Rows of untouched keys pass through as they are, and only touched rows plus
    the batch go through the latest-per-key aggregate.  Batch keys of at most
    ``max_broadcast_keys`` rows are broadcast, so the stored table is split
    without a shuffle; more keys give the same rows by a shuffled join.
    """
    current = current.select(*batch.columns)
    batch_keys = batch.select(*keys).distinct()
    lookup = broadcast_if_small(batch_keys, max_broadcast_keys).alias("_key")
    stored = current.alias("_cur")
    on = _null_safe_on(keys)
    untouched = stored.join(lookup, on, "left_anti").select(*batch.columns)
    touched = stored.join(lookup, on, "left_semi").select(*batch.columns)
    return untouched.unionByName(latest_per_key(touched.unionByName(batch), keys, order_col))


def merge_latest(table: VersionedTable, batch: DataFrame, keys: Sequence[str],
                 order_col: str) -> DataFrame:
    """Merge ``batch`` into ``table`` keeping the latest row per key; returns the new table.

    Refuses to start a new table where rows are stored that carry no end mark.
    """
    if table.has_unmarked_rows():
        raise ValueError(f"{table.root} holds versions without an end mark; add the file {END_MARKS[0]} to the complete ones")
    current = table.read()
    merged = (latest_per_key(batch, keys, order_col) if current is None
              else merge_rows(current, batch, keys, order_col))
    version = 0 if current is None else table.current_version() + 1
    return table.write_version(merged, version)


def episodes_snapshot_as_of(episodes: DataFrame, as_of: str = "2023-01-01 00:00:00") -> DataFrame:
    """The episode table as it stood at ``as_of``: latest loaded row per episode."""
    loaded = episodes.filter(F.col("loaded_at") <= F.lit(as_of).cast("timestamp")).drop("referral")
    return latest_per_key(loaded, EPISODE_KEY, "loaded_at")


# --- incremental territorial indicators ---------------------------------------

def touched_territories(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                        period: Period = DEFAULT_PERIOD, levels: Sequence[str] = LEVELS) -> DataFrame:
    """``level, territory`` pairs whose counts a batch of rows can change."""
    facts = attach_territory(indicator_facts(episodes, contacts, period), territories)
    return facts.select(F.inline(level_entries(levels))).distinct()


def territory_counts(episodes: DataFrame, contacts: DataFrame, territories: DataFrame,
                     period: Period, levels: Sequence[str], only: DataFrame | None = None) -> DataFrame:
    """Indicator counts per level, territory and service, restricted to ``only`` pairs."""
    facts = attach_territory(indicator_facts(episodes, contacts, period), territories)
    exploded = facts.select("service", "indicator", "tag", "unit", F.inline(level_entries(levels)))
    if only is not None:
        exploded = exploded.join(broadcast_if_small(only), ["level", "territory"], "left_semi")
    counts = (exploded.groupBy("level", "territory", "service", "indicator")
              .agg(count_units().alias("n")))
    return widen(counts, ["level", "territory", "service"])


def refresh_indicators(stored: DataFrame, episodes: DataFrame, contacts: DataFrame,
                       batch_episodes: DataFrame, batch_contacts: DataFrame,
                       territories: DataFrame, period: Period = DEFAULT_PERIOD,
                       levels: Sequence[str] = LEVELS) -> DataFrame:
    """Recompute only the territories a batch touches and keep every other stored row.

    ``episodes`` and ``contacts`` are the full source tables after the batch was
    appended; distinct counts cannot be patched, so touched territories are
    recounted from all their facts.
    """
    touched = touched_territories(batch_episodes, batch_contacts, territories, period, levels)
    touched = touched.checkpoint()
    fresh = territory_counts(episodes, contacts, territories, period, levels, only=touched)
    grid = (territory_grid(territories, levels).join(broadcast_if_small(touched), ["level", "territory"], "left_semi")
            .select("level", "territory", F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service")))
    recomputed = (grid.join(fresh, ["level", "territory", "service"], "left")
                  .fillna(0, list(INDICATORS)).select("level", "territory", "service", *INDICATORS))
    kept = stored.join(broadcast_if_small(touched), ["level", "territory"], "left_anti")
    return kept.unionByName(recomputed)
