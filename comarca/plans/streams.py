"""Runnable streaming jobs over a feed folder where extract files arrive.

Each job reads the folder with ``readStream`` (explicit schema, a bounded
number of files per micro-batch), runs until the files present are processed
(``availableNow``) and returns the maintained result.  Progress lives in
``<out_dir>/checkpoint``, so running a job again, after a stop or after new
files arrive, processes each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comarca.operators import briefs, sheets
from comarca.operators.centres import MAX_CENTRES
from comarca.operators.history import VersionedTable
from comarca.operators.joins import broadcast_if_small
from comarca.schemas import BRIEF_REQUESTS, CONTACTS, EPISODES
from comarca.session import apply_job_conf, ensure_checkpoint_dir
from comarca.sources import workbooks
from comarca.streaming import briefs as brief_stream
from comarca.streaming import streams


def contacts_stream_attentions(spark: SparkSession, feed_dir: str, out_dir: str,
                               files_per_trigger: int = 1) -> DataFrame:
    """Daily attentions per service and commune, maintained from the contacts feed."""
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    query = streams.start_count_query(
        streams.attention_units(streams.read_feed(spark, feed_dir, CONTACTS, files_per_trigger)),
        streams.ATTENTION_KEYS, "unit", "attentions", f"{out_dir}/result", f"{out_dir}/checkpoint")
    streams.run_to_end(query)
    return VersionedTable(spark, f"{out_dir}/result").read().select(
        "service", "contact_on", "commune_id", "attentions")


def episodes_stream_admissions(spark: SparkSession, feed_dir: str, territories: DataFrame,
                               out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Monthly admitted people per region and service, maintained from the episodes feed."""
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    query = streams.start_count_query(
        streams.admitted_people(streams.read_feed(spark, feed_dir, EPISODES, files_per_trigger), territories),
        streams.ADMISSION_KEYS, "*", "admitted", f"{out_dir}/result", f"{out_dir}/checkpoint")
    streams.run_to_end(query)
    return VersionedTable(spark, f"{out_dir}/result").read().select(
        "region", "service", "month", "admitted")


def brief_requests_stream(spark: SparkSession, feed_dir: str, centre_rows: DataFrame,
                          files: DataFrame, templates: DataFrame, out_dir: str,
                          as_of: str = briefs.DEFAULT_AS_OF, max_centres: int | None = MAX_CENTRES,
                          files_per_trigger: int = 1) -> DataFrame:
    """Answer brief requests from the request feed, writing each accepted region's brief once."""
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    folder = out_dir
    template = briefs.latest_template(templates)
    briefs.compile_template(template)
    raw = workbooks.scan_territory_workbooks(files)
    sheets.cast_indicators(raw).write.mode("overwrite").parquet(f"{folder}/_sheet")
    sheet = spark.read.parquet(f"{folder}/_sheet")
    status = sheets.workbook_file_status(workbooks.workbook_sheet_lists(files), raw)
    briefs.region_outcomes(centre_rows, status, sheet, max_centres).write.mode("overwrite").parquet(f"{folder}/_regions")
    outcomes = broadcast_if_small(spark.read.parquet(f"{folder}/_regions"))
    query = (streams.read_feed(spark, feed_dir, BRIEF_REQUESTS, files_per_trigger).writeStream
             .option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(brief_stream.answer_sink(folder, outcomes, centre_rows, sheet, template, as_of, max_centres))
             .trigger(availableNow=True).start())
    streams.run_to_end(query)
    return brief_stream.read_answers(spark, folder)


def brief_requests_stream_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The documents that the request stream with this output folder has written, one row per region."""
    return brief_stream.read_documents(spark, out_dir)
