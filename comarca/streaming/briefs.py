"""Answering brief requests as they arrive, writing each region's brief once.

The static side (directory, workbooks, template) is resolved once into a small
per-region table: status, figures and file name for each of the 16 names.  Each
micro-batch then only joins its requests to that table, renders the briefs of
accepted regions not written by an earlier epoch, and records its answers as
``answers/epoch=<id>``; a replayed epoch rewrites the same answers and the same
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators import briefs, regions
from comarca.operators.centres import MAX_CENTRES
from comarca.sinks.documents import write_brief_documents


def answer_sink(folder: str, outcomes: DataFrame, centre_rows: DataFrame, sheet: DataFrame,
                template: bytes, as_of: str, max_centres: int | None = MAX_CENTRES):
    """``foreachBatch`` function: answer the batch's requests and write new briefs."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        validated = regions.validate_regions(batch)
        answers = (validated.join(batch.select("request_id", "requested_at"), "request_id")
                   .join(outcomes, "region", "left")
                   .select("request_id", "requested_at", "region",
                           F.coalesce("status", F.lit("invalid_region")).alias("status"), "file_name"))
        wanted = answers.filter(F.col("status") == "ok").select("region").distinct()
        try:
            written = spark.read.parquet(f"{folder}/_documents").filter(F.col("epoch") < epoch_id)
            wanted = wanted.join(written.select("region"), "region", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        requests = batch.join(wanted.withColumnRenamed("region", "region_text"), "region_text", "left_semi")
        context = briefs.brief_context(requests, centre_rows, sheet, as_of, max_centres)
        write_brief_documents(briefs.render_briefs(context, template, formatted=True), f"{folder}/documents",
                              manifest_path=f"{folder}/_documents/epoch={epoch_id}", template=template)
        answers.write.mode("overwrite").parquet(f"{folder}/_answers/epoch={epoch_id}")
    return sink


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    stored = spark.read.parquet(f"{folder}/_answers")
    return stored.dropDuplicates(["request_id"]).select("request_id", "region", "status", "file_name")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents written so far: region, file, the region's first accepted request and the epoch.

    Each epoch's list is saved after its files are complete. A replayed epoch
    sees only the lists of earlier ones and so saves the same list again.
    """
    written = spark.read.parquet(f"{folder}/_documents").select(
        "region", F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("epoch").cast("long").alias("epoch"))
    first = (spark.read.parquet(f"{folder}/_answers").filter("status = 'ok'")
             .groupBy("region").agg(F.min("requested_at").alias("first_requested_at")))
    return written.join(first, "region").select("region", "file_name", "first_requested_at", "epoch")
