"""Explicit schemas of the programme's source tables.

Every reader passes one of these to ``spark.read.schema(...)`` so nothing is
inferred and a drifting extract fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

TERRITORIES = T.StructType([
    T.StructField("commune_id", T.LongType()),
    T.StructField("commune", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("population", T.LongType()),
])

CENTRES = T.StructType([
    T.StructField("centre", T.StringType()),
    T.StructField("centre_code", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("row_idx", T.LongType()),
])

# Same layout as Spark's binaryFile source, with snake_case names.
WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

BRIEF_TEMPLATES = T.StructType([
    T.StructField("template_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

EPISODES = T.StructType([
    T.StructField("episode_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("commune_id", T.LongType()),
    T.StructField("admitted_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("referral", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CONTACTS = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("commune_id", T.LongType()),
    T.StructField("episode_id", T.LongType()),
    T.StructField("professional_id", T.LongType()),
    T.StructField("contact_on", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

BRIEF_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("region_text", T.StringType()),
])

TABLES = {
    "territories": TERRITORIES,
    "centres": CENTRES,
    "workbook_files": WORKBOOK_FILES,
    "brief_templates": BRIEF_TEMPLATES,
    "episodes": EPISODES,
    "contacts": CONTACTS,
    "brief_requests": BRIEF_REQUESTS,
}
