"""Runnable jobs around the regional briefs: requests, centres, workbooks and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.names import DEFAULT_DOCUMENT_PREFIX
from comarca.functions.regions import REGION_NAMES, is_region_name, regions_frame
from comarca.operators import briefs, centres, regions, sheets
from comarca.operators.indicators import DEFAULT_PERIOD, Period, territory_sheets, totals_table
from comarca.session import apply_job_conf, job_folder
from comarca.sinks.documents import write_brief_documents as write_documents
from comarca.sinks.files import begin_run, finish_run
from comarca.sinks.workbooks import LEVEL_FOLDERS, write_territory_workbooks
from comarca.sources import workbooks
from comarca.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, name)


# --- requests, labels and names --------------------------------------------------

def validate_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.validate_regions(_read(spark, tables_dir, "brief_requests"))


def request_region_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.request_region_matching(_read(spark, tables_dir, "brief_requests"))


def filter_by_region(spark: SparkSession, tables_dir: str,
                     names: tuple[str, ...] = REGION_NAMES) -> DataFrame:
    return regions.filter_by_region(_read(spark, tables_dir, "territories"),
                                    _read(spark, tables_dir, "centres"), names)


def region_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_labels(_read(spark, tables_dir, "territories"))


def artifact_names(spark: SparkSession, tables_dir: str,
                   prefix: str = DEFAULT_DOCUMENT_PREFIX) -> DataFrame:
    return regions.artifact_names(_read(spark, tables_dir, "territories"), prefix)


def spanish_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.spanish_dates(_read(spark, tables_dir, "episodes"))


# --- centre directory ---------------------------------------------------------------

def project_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.project_centres(_read(spark, tables_dir, "centres"))


def default_staffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.default_staffing(_read(spark, tables_dir, "centres"))


def number_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.number_centres(_read(spark, tables_dir, "centres"))


def centre_count_gate(spark: SparkSession, tables_dir: str,
                      max_centres: int | None = centres.MAX_CENTRES) -> DataFrame:
    return centres.centre_count_gate(_read(spark, tables_dir, "centres"), max_centres)


def centre_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.centre_slots(_read(spark, tables_dir, "centres"))


def centre_directory_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres.centre_directory_issues(_read(spark, tables_dir, "centres"))


def ingest_centres_directory(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Flag the directory rows and write the rows with an unknown region to a quarantine."""
    flagged = centres.ingest_centres_directory(_read(spark, tables_dir, "centres"))
    folder = out_dir or job_folder(spark, "centres_directory")
    (flagged.filter(~F.col("region_ok")).withColumn("reason", F.lit("unknown_region"))
     .write.mode("overwrite").parquet(f"{folder}/quarantine"))
    flagged.write.mode("overwrite").parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/directory").orderBy("row_idx")


# --- regional workbooks --------------------------------------------------------------

def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "workbook_files")


def scan_workbook_sheets(spark: SparkSession, tables_dir: str, sheet: str | int = 0) -> DataFrame:
    return workbooks.scan_workbook_sheets(_files(spark, tables_dir), sheet)


def scan_territory_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.scan_territory_workbooks(_files(spark, tables_dir))


def project_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.project_indicators(_files(spark, tables_dir))


def _typed_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.cast_indicators(workbooks.scan_territory_workbooks(_files(spark, tables_dir)))


def cast_indicators(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed Totales rows; regions rejected for a bad cell are reported in ``<folder>/rejected``."""
    folder = begin_run(out_dir or job_folder(spark, "cast_indicators"))
    raw = _stored(workbooks.scan_territory_workbooks(_files(spark, tables_dir)), f"{folder}/raw")
    sheets.rejected_regions(raw).write.parquet(f"{folder}/rejected")
    finish_run(folder)
    return sheets.cast_indicators(raw)


def ingest_territory_workbooks(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Typed Totales rows of every readable workbook; rejected files go to a quarantine."""
    files = _files(spark, tables_dir)
    raw = workbooks.scan_territory_workbooks(files)
    folder = out_dir or job_folder(spark, "territory_workbooks_ingest")
    status = sheets.workbook_file_status(workbooks.workbook_sheet_lists(files), raw)
    (status.filter(F.col("status") != "ok")
     .select("path", F.col("status").alias("reason"), "bad_row_idx", "bad_column")
     .write.mode("overwrite").parquet(f"{folder}/quarantine"))
    sheets.cast_indicators(raw).write.mode("overwrite").parquet(f"{folder}/sheet")
    return spark.read.parquet(f"{folder}/sheet")


def last_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.last_row_totals(_typed_sheet(spark, tables_dir))


def nest_commune_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.nest_commune_table(_typed_sheet(spark, tables_dir))


def sheet_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.sheet_total_check(_typed_sheet(spark, tables_dir))


def workbook_reconciliation(spark: SparkSession, tables_dir: str,
                            period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Workbook figures against the same sheet recomputed from the facts."""
    wb = _typed_sheet(spark, tables_dir).filter(is_region_name(F.col("region")))
    last = F.max_by(F.struct("admitted", "served", "attentions"), "row_idx")
    wb = (wb.groupBy("region", "commune").agg(last.alias("w"))
          .select("region", "commune", *[F.col(f"w.{c}").alias(f"wb_{c}")
                                         for c in ("admitted", "served", "attentions")]))
    calc = totals_table(_read(spark, tables_dir, "episodes"), _read(spark, tables_dir, "contacts"),
                        _read(spark, tables_dir, "territories"), period)
    calc = (calc.filter(is_region_name(F.col("region")))
            .join(wb.select("region").distinct(), "region", "left_semi")
            .groupBy("region", "commune")
            .agg(F.max_by(F.struct("admitted", "served", "attentions"), "row_idx").alias("c"))
            .select("region", "commune", *[F.col(f"c.{c}").alias(f"calc_{c}")
                                           for c in ("admitted", "served", "attentions")]))
    both = wb.join(calc, ["region", "commune"], "full")
    differs = F.lit(False)
    for c in ("admitted", "served", "attentions"):
        differs = differs | ~F.col(f"wb_{c}").eqNullSafe(F.col(f"calc_{c}"))
        differs = differs | F.col(f"wb_{c}").isNull() | F.col(f"calc_{c}").isNull()
    return both.select("region", "commune", "wb_admitted", "calc_admitted", "wb_served",
                       "calc_served", "wb_attentions", "calc_attentions", differs.alias("differs"))


# --- briefs ----------------------------------------------------------------------------

def brief_context(spark: SparkSession, tables_dir: str,
                  as_of: str = briefs.DEFAULT_AS_OF) -> DataFrame:
    return briefs.brief_context(_read(spark, tables_dir, "brief_requests"),
                                _read(spark, tables_dir, "centres"),
                                _typed_sheet(spark, tables_dir), as_of)


def render_briefs(spark: SparkSession, tables_dir: str, as_of: str = briefs.DEFAULT_AS_OF,
                  template_name: str = briefs.DEFAULT_TEMPLATE) -> DataFrame:
    template = briefs.latest_template(_read(spark, tables_dir, "brief_templates"), template_name)
    return briefs.render_briefs(brief_context(spark, tables_dir, as_of), template)


def write_brief_documents(spark: SparkSession, tables_dir: str, as_of: str = briefs.DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Write the brief of every region of the brief context and return the manifest."""
    template = briefs.latest_template(_read(spark, tables_dir, "brief_templates"))
    rendered = briefs.render_briefs(brief_context(spark, tables_dir, as_of), template, formatted=True)
    folder = begin_run(out_dir or job_folder(spark, "briefs"))
    manifest = write_documents(rendered, folder, template=template)
    finish_run(folder)
    return manifest


def request_statuses(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per request: region (when valid), status and, for accepted ones, figures and file name."""
    return (regions.validate_regions(requests).join(outcomes, "region", "left")
            .select("request_id", "region", F.coalesce("status", F.lit("invalid_region")).alias("status"),
                    "file_name", "admitted", "served", "attentions"))


def regional_briefs_job(spark: SparkSession, tables_dir: str, as_of: str = briefs.DEFAULT_AS_OF,
                        template_name: str = briefs.DEFAULT_TEMPLATE, out_dir: str | None = None,
                        max_centres: int | None = centres.MAX_CENTRES) -> DataFrame:
    """Answer every request and write one brief per accepted region, once.

    Rejected requests are recorded with their status next to the documents.
    Regions with more than ``max_centres`` centres are rejected; None takes all.
    """
    requests = _read(spark, tables_dir, "brief_requests")
    centre_rows = _read(spark, tables_dir, "centres")
    files = _files(spark, tables_dir)
    folder = begin_run(out_dir or job_folder(spark, "regional_briefs"))
    template = briefs.latest_template(_read(spark, tables_dir, "brief_templates"), template_name)
    raw = _stored(workbooks.scan_territory_workbooks(files), f"{folder}/_raw")
    sheet = sheets.cast_indicators(raw)
    status = sheets.workbook_file_status(workbooks.workbook_sheet_lists(files), raw)
    context = briefs.brief_context(requests, centre_rows, sheet, as_of, max_centres)
    write_documents(briefs.render_briefs(context, template, formatted=True), folder, template=template)
    outcomes = briefs.region_outcomes(centre_rows, status, sheet, max_centres)
    stored = _stored(request_statuses(requests, outcomes), f"{folder}/_answers")
    stored.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{folder}/_rejected")
    finish_run(folder)
    return stored


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def records_to_briefs_job(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD,
                          as_of: str = briefs.DEFAULT_AS_OF, template_name: str = briefs.DEFAULT_TEMPLATE,
                          max_centres: int | None = None, workbooks_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """From case records to each region's brief, by way of its workbook.

    Writes the period's regional workbooks and reads the briefs' figures back
    from them, or from the workbooks in ``workbooks_dir`` where that is given.
    Each brief lists all centres of its region and the high-profile cases from
    the workbook's sheet of that service. Returns one row per region name; those
    without a brief carry the reason in ``status``.
    """
    folder = begin_run(out_dir or job_folder(spark, "records_to_briefs"))
    if workbooks_dir is None:
        rows = territory_sheets(_read(spark, tables_dir, "episodes"), _read(spark, tables_dir, "contacts"),
                                _read(spark, tables_dir, "territories"), period, levels=("region",))
        write_territory_workbooks(_stored(rows, f"{folder}/_rows"), f"{folder}/workbooks")
        workbooks_dir = f"{folder}/workbooks/{LEVEL_FOLDERS['region']}"
    files = workbooks.read_workbook_files(spark, workbooks_dir)
    raw = _stored(workbooks.scan_territory_workbooks(files), f"{folder}/_raw")
    sheet = sheets.cast_indicators(raw)
    cases = sheets.last_row_totals(sheets.cast_indicators(workbooks.scan_territory_workbooks(files, "CCP"))).select(
        "region", F.col("attentions").alias("ccp_cases"))
    cases = _stored(cases, f"{folder}/_cases")
    centre_rows = _read(spark, tables_dir, "centres")
    template = briefs.latest_template(_read(spark, tables_dir, "brief_templates"), template_name)
    everyone = regions_frame(spark).select(F.col("region_order").alias("request_id"), F.col("region").alias("region_text"))
    context = (briefs.brief_context(everyone, centre_rows, sheet, as_of, max_centres).drop("ccp_cases")
               .join(cases, "region", "left"))
    written = write_documents(briefs.render_briefs(context, template, formatted=True), f"{folder}/briefs",
                              template=template)
    status = sheets.workbook_file_status(workbooks.workbook_sheet_lists(files), raw)
    outcomes = briefs.region_outcomes(centre_rows, status, sheet, max_centres)
    result = _stored(outcomes.join(cases, "region", "left").join(written.select("region", "text"), "region", "left")
                     .select("region", "n_centres", "status", "file_name", "admitted", "served", "attentions",
                             F.when(F.col("status") == "ok", F.col("ccp_cases")).alias("ccp_cases"),
                             F.col("text").alias("body")), f"{folder}/_result")
    finish_run(folder)
    return result
