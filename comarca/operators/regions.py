"""Region requests, region-scoped selections and the per-region naming columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.dates import spanish_date
from comarca.functions.names import DEFAULT_DOCUMENT_PREFIX, document_name, workbook_name
from comarca.functions.regions import (
    REGION_NAMES,
    fold_text,
    folded_region_lookup,
    is_region_name,
    region_label,
)


def validate_regions(requests: DataFrame) -> DataFrame:
    """Flag requests whose typed text is exactly a region name (case, accents,
    spaces, apostrophe form and Unicode composition all matter)."""
    valid = is_region_name(F.col("region_text"))
    return requests.select("request_id", "region_text", valid.alias("is_valid"),
                           F.when(valid, F.col("region_text")).alias("region"))


def split_requests(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected requests, to be written apart."""
    return validated.filter(F.col("is_valid")), validated.filter(~F.col("is_valid"))


def request_region_matching(requests: DataFrame) -> DataFrame:
    """Suggest the intended region for each request by folded-text match."""
    lookup = F.broadcast(folded_region_lookup(requests.sparkSession))
    normal = requests.withColumn("_normal", fold_text(F.col("region_text")))
    return (normal.join(lookup, normal["_normal"] == lookup["normal"], "left")
            .select("request_id", "region_text",
                    F.when(F.col("_normal") != "", F.col("suggestion")).alias("suggestion"),
                    is_region_name(F.col("region_text")).alias("exact")))


def filter_by_region(territories: DataFrame, centres: DataFrame,
                     regions: Sequence[str] = REGION_NAMES) -> DataFrame:
    """Catalogue communes and directory centres whose region is exactly a listed name."""
    wanted = F.col("region").isin(*regions) if regions else F.lit(False)
    communes = territories.filter(wanted).select(
        F.lit("territories").alias("source"), F.col("commune_id").alias("row_id"),
        "region", F.col("commune").alias("name"))
    directory = centres.filter(wanted).select(
        F.lit("centres").alias("source"), F.col("row_idx").alias("row_id"),
        "region", F.col("centre").alias("name"))
    return communes.unionByName(directory)


def region_labels(territories: DataFrame) -> DataFrame:
    regions = territories.select("region").distinct()
    return regions.select("region", region_label(F.col("region")).alias("label"))


def artifact_names(territories: DataFrame, prefix: str = DEFAULT_DOCUMENT_PREFIX) -> DataFrame:
    regions = territories.select("region").distinct()
    return regions.select("region", workbook_name(F.col("region")).alias("workbook"),
                          document_name(F.col("region"), prefix).alias("document"))


def spanish_dates(episodes: DataFrame, column: str = "admitted_on") -> DataFrame:
    dates = episodes.select(column).filter(F.col(column).isNotNull()).distinct()
    return dates.select(column, spanish_date(F.col(column)).alias("d")).select(column, "d.*")
