"""The directory of local support centres, as used by the regional briefs.

The directory is a sheet: column order and row order carry meaning, so
``row_idx`` (the sheet row) orders centres and columns are picked by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.regions import fold_case_and_accents, is_region_name, regions_frame

# Default team every centre gets in a brief; these are defaults, not head counts.
DEFAULT_TEAM = {"coordinators": 1, "psychologists": 1, "social_workers": 1, "lawyers": 1}
MAX_CENTRES = 3

# Sheet column order of the directory.
DIRECTORY_COLUMNS = ("centre", "centre_code", "opened_on", "phone", "address", "region", "row_idx")


def project_centres(centres: DataFrame, name_pos: int = 0, address_pos: int = 4) -> DataFrame:
    """Centre name and address picked by sheet column position, unchanged."""
    cols = centres.columns
    return centres.select("row_idx", "region", F.col(cols[name_pos]).alias("centre"),
                          F.col(cols[address_pos]).alias("address"))


def default_staffing(centres: DataFrame) -> DataFrame:
    """Every centre row with the default team of one per role."""
    return centres.select("row_idx", "centre", "region",
                          *[F.lit(n).cast("int").alias(role) for role, n in DEFAULT_TEAM.items()])


def number_centres(centres: DataFrame) -> DataFrame:
    """``slot`` from 1 within each region as written, in sheet row order."""
    order = Window.partitionBy("region").orderBy("row_idx")
    return centres.select("row_idx", "region", "centre",
                          F.row_number().over(order).cast("int").alias("slot"))


def centre_count_gate(centres: DataFrame, max_centres: int | None = MAX_CENTRES) -> DataFrame:
    """Centres per region name (exact match, repeats counted) and whether a brief may proceed."""
    counts = centres.groupBy("region").agg(F.count(F.lit(1)).alias("n_centres"))
    status = F.when(F.col("n_centres") == 0, F.lit("no_centres"))
    if max_centres is not None:
        status = status.when(F.col("n_centres") > max_centres, F.lit("too_many_centres"))
    status = status.otherwise(F.lit("ok"))
    return (regions_frame(centres.sparkSession).join(counts, "region", "left")
            .select("region", F.coalesce(F.col("n_centres"), F.lit(0)).cast("long").alias("n_centres"))
            .withColumn("status", status))


def centre_slots(centres: DataFrame, slots: int = MAX_CENTRES) -> DataFrame:
    """Each region's first ``slots`` centres spread into ``centre_k, address_k`` columns."""
    numbered = (centres.filter(is_region_name(F.col("region")))
                .withColumn("slot", F.row_number().over(
                    Window.partitionBy("region").orderBy("row_idx"))))
    fields = []
    for k in range(1, slots + 1):
        fields.append(F.max(F.when(F.col("slot") == k, F.col("centre"))).alias(f"centre_{k}"))
        fields.append(F.max(F.when(F.col("slot") == k, F.col("address"))).alias(f"address_{k}"))
    return numbered.groupBy("region").agg(*fields)


def _duplicate_source(centres: DataFrame) -> DataFrame:
    others = [c for c in centres.columns if c != "row_idx"]
    first = F.min("row_idx").over(Window.partitionBy(*others))
    return centres.withColumn("_first_idx", first)


def _suggestion(centres: DataFrame) -> DataFrame:
    spark = centres.sparkSession
    names = regions_frame(spark).select(fold_case_and_accents(F.col("region")).alias("_normal"),
                                        F.col("region").alias("suggestion"))
    return (centres.withColumn("_normal", fold_case_and_accents(F.col("region")))
            .join(F.broadcast(names), "_normal", "left").drop("_normal"))


def centre_directory_issues(centres: DataFrame) -> DataFrame:
    """Centres that briefs would lose or double-count, with the reason(s)."""
    flagged = _suggestion(_duplicate_source(centres))
    unknown = ~is_region_name(F.col("region"))
    duplicate_of = F.when(F.col("_first_idx") < F.col("row_idx"), F.col("_first_idx"))
    missing = F.col("address").isNull() | (F.trim(F.col("address")) == "")
    return (flagged.select("row_idx", "region", unknown.alias("unknown_region"), "suggestion",
                           duplicate_of.alias("duplicate_of"), missing.alias("missing_address"))
            .filter(F.col("unknown_region") | F.col("duplicate_of").isNotNull()
                    | F.col("missing_address")))


def ingest_centres_directory(centres: DataFrame) -> DataFrame:
    """The directory in row order with ``region_ok`` and ``duplicate`` flags."""
    flagged = _duplicate_source(centres)
    return (flagged.select("row_idx", "centre", "address", "region",
                           is_region_name(F.col("region")).alias("region_ok"),
                           (F.col("_first_idx") < F.col("row_idx")).alias("duplicate"))
            .orderBy("row_idx"))
