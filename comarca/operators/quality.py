"""Ingest checks and data-quality reports over the raw extracts.

Each check is a Column expression, so splitting clean rows from the quarantine
is one pass with no Python.  "Exact repeats" are whole-row duplicates; they are
collapsed with ``distinct()`` (nulls equal nulls), which Spark plans as a
partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.operators.indicators import SERVICES
from comarca.operators.joins import broadcast_if_small

VALID_ADMISSION_RANGE = ("2000-01-01", "2026-01-01")
DEFAULT_LATE_THRESHOLD_DAYS = 20

# Partitions over which join rows without a key are spread.
NULL_KEY_SPREAD = 1024


def episode_issue(valid_range: tuple[str, str] = VALID_ADMISSION_RANGE) -> Column:
    """The first failing check of an episode row, null when clean."""
    lo, hi = (F.lit(d).cast("date") for d in valid_range)
    admitted = F.col("admitted_on")
    return (F.when(~F.coalesce(F.col("service").isin(*SERVICES), F.lit(False)), F.lit("bad_service"))
            .when(admitted.isNull() | (admitted < lo) | (admitted >= hi), F.lit("bad_admitted_on"))
            .when(F.col("closed_on") < admitted, F.lit("closed_before_admitted")))


def contact_issue() -> Column:
    """The first failing check of a contact row, null when clean.

    A SIC row without case, episode and commune is a call from the public and
    is clean; late arrival is not an issue.
    """
    needs_case = F.col("service").isin("SSR", "CCP")
    return (F.when(~F.coalesce(F.col("service").isin(*SERVICES), F.lit(False)), F.lit("bad_service"))
            .when(needs_case & (F.col("case_id").isNull() | F.col("episode_id").isNull()),
                  F.lit("missing_case"))
            .when(F.to_date(F.col("recorded_at")) < F.col("contact_on"),
                  F.lit("recorded_before_contact")))


def ingest_episodes(episodes: DataFrame,
                    valid_range: tuple[str, str] = VALID_ADMISSION_RANGE) -> DataFrame:
    """Distinct episode rows with ``issue`` (null for clean rows)."""
    return episodes.distinct().withColumn("issue", episode_issue(valid_range))


def ingest_contacts(contacts: DataFrame) -> DataFrame:
    """Distinct contact rows with ``issue`` (null for clean rows)."""
    return contacts.distinct().withColumn("issue", contact_issue())


def split_issues(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (without the issue column) and the quarantine (with its reason)."""
    return (checked.filter(F.col("issue").isNull()).drop("issue"),
            checked.filter(F.col("issue").isNotNull()))


def data_quality_summary(episodes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Rows per table and first failing issue (``ok`` for clean rows)."""
    def summary(checked: DataFrame, name: str) -> DataFrame:
        return (checked.groupBy(F.coalesce(F.col("issue"), F.lit("ok")).alias("issue"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "issue", "rows"))
    return summary(ingest_episodes(episodes), "episodes").unionByName(
        summary(ingest_contacts(contacts), "contacts"))


def duplicate_rows_report(episodes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Total, distinct and repeated whole rows of each extract."""
    def report(df: DataFrame, name: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        return copies.agg(
            F.sum("copies").cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_rows"),
            F.coalesce(F.max("copies"), F.lit(1)).cast("long").alias("max_copies"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                 (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies"),
                 "repeated_rows", "max_copies")
    return report(episodes, "episodes").unionByName(report(contacts, "contacts"))


def unmatched_communes(episodes: DataFrame, contacts: DataFrame,
                       territories: DataFrame) -> DataFrame:
    """Commune codes missing from the catalogue (and null codes), with row counts."""
    ep = episodes.groupBy("commune_id").agg(F.count(F.lit(1)).alias("episode_rows"))
    co = contacts.groupBy("commune_id").agg(F.count(F.lit(1)).alias("contact_rows"))
    both = (ep.join(co, ep["commune_id"].eqNullSafe(co["commune_id"]), "full")
            .select(F.coalesce(ep["commune_id"], co["commune_id"]).alias("commune_id"),
                    F.coalesce("episode_rows", F.lit(0)).alias("episode_rows"),
                    F.coalesce("contact_rows", F.lit(0)).alias("contact_rows")))
    catalogue = broadcast_if_small(territories.select("commune_id"))
    return both.join(catalogue, "commune_id", "left_anti")


def contacts_before_admission(episodes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per service: matched contacts, those dated before admission, and the largest gap."""
    admission = episodes.groupBy("episode_id").agg(F.min("admitted_on").alias("admitted_on"))
    matched = (contacts.filter(F.col("episode_id").isNotNull()).distinct()
               .join(admission, "episode_id"))
    before = F.col("contact_on") < F.col("admitted_on")
    return matched.groupBy("service").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(before, 1)).alias("before_admission"),
        F.max(F.when(before, F.datediff("admitted_on", "contact_on"))).cast("long").alias("max_days_before"))


def late_arrivals(contacts: DataFrame, threshold_days: int = DEFAULT_LATE_THRESHOLD_DAYS) -> DataFrame:
    """Per service and year of contact: rows, late rows and the largest recording lag."""
    lag = F.datediff(F.to_date("recorded_at"), F.col("contact_on"))
    rows = contacts.distinct().withColumn("lag", lag)
    return (rows.groupBy("service", F.year("contact_on").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("lag") > threshold_days, 1)).alias("late_rows"),
                 F.max("lag").cast("long").alias("max_lag"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows")))


def closed_before_admitted(episodes: DataFrame) -> DataFrame:
    """Distinct episodes whose closing date precedes admission, with the gap in days."""
    return (episodes.filter(F.col("closed_on") < F.col("admitted_on"))
            .select("episode_id", "service", "admitted_on", "closed_on").distinct()
            .withColumn("days", F.datediff("admitted_on", "closed_on").cast("long")))


def orphan_contacts(episodes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per service: contacts with an episode, unknown episodes, case mismatches, no episode.

    Rows without an ``episode_id`` (calls from the public, possibly a large share
    of all contacts) would all hash to one partition of the join.  The join key
    carries a salt that is zero on the episode side and, for those rows only, a
    hash of the row, so they spread over the partitions and still match nothing.
    """
    cases = (episodes.groupBy("episode_id")
             .agg(F.collect_set("case_id").alias("episode_cases"))
             .withColumn("_salt", F.lit(0)))
    distinct_contacts = contacts.distinct()
    salt = F.when(F.col("episode_id").isNull(),
                  F.pmod(F.xxhash64(*distinct_contacts.columns), F.lit(NULL_KEY_SPREAD))).otherwise(0)
    rows = (distinct_contacts.withColumn("_salt", salt)
            .join(cases, ["episode_id", "_salt"], "left"))
    known = F.col("episode_cases").isNotNull()
    has_episode = F.col("episode_id").isNotNull()
    mismatch = known & ~F.coalesce(F.array_contains("episode_cases", F.col("case_id")), F.lit(False))
    return rows.groupBy("service").agg(
        F.count(F.when(has_episode, 1)).alias("with_episode"),
        F.count(F.when(has_episode & ~known, 1)).alias("orphan_episode"),
        F.count(F.when(has_episode & mismatch, 1)).alias("case_mismatch"),
        F.count(F.when(~has_episode, 1)).alias("no_episode"))


def territory_catalogue_check(territories: DataFrame) -> DataFrame:
    """Names per level with their catalogue rows and distinct parents."""
    parents = {
        "commune": F.count_distinct("province", "region"),
        "province": F.count_distinct("region"),
        "district": F.count_distinct("region"),
        "region": F.lit(1).cast("long"),
    }
    parts = [territories.groupBy(F.col(level).alias("name"))
             .agg(F.count(F.lit(1)).alias("communes"), p.alias("parents"))
             .select(F.lit(level).alias("level"), "name", "communes", "parents")
             for level, p in parents.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ambiguous", F.col("parents") > 1)
