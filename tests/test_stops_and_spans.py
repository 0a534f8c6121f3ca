"""Merges after a stop, merges of any batch size, and reports that follow the data."""

from __future__ import annotations

import datetime
import io
import os
import zipfile

import pytest

from comarca.operators import analytics, forecast
from comarca.operators.history import VersionedTable, merge_latest, merge_rows
from comarca.session import job_folder, local_path
from comarca.sources import xlsx


def test_a_version_without_its_end_mark_is_passed_over(spark):
    root = job_folder(spark, "stopped-merge")
    table = VersionedTable(spark, root)
    merge_latest(table, spark.range(100).selectExpr("id", "0 as t"), ["id"], "t")
    merge_latest(table, spark.range(1).selectExpr("id", "1 as t"), ["id"], "t")
    newest = os.path.join(local_path(root), "version=1")
    for name in os.listdir(newest):  # the test's own files: imitates a merge stopped half way
        if "SUCCESS" in name or name.startswith("part-"):
            os.remove(os.path.join(newest, name))
    assert table.current_version() == 0
    merged = merge_latest(table, spark.createDataFrame([(200, 2)], "id long, t int"), ["id"], "t")
    assert merged.count() == 101


def test_merges_give_the_same_rows_for_any_batch_size(spark):
    stored = spark.createDataFrame([(1, 0, "a"), (1, 1, "b"), (2, 0, "c"), (None, 0, "d")], "id long, t int, v string")
    batch = spark.createDataFrame([(2, 1, "e"), (None, 2, "f"), (3, 0, "g")], "id long, t int, v string")
    small, large = ([tuple(r) for r in merge_rows(stored, batch, ["id"], "t", n).collect()] for n in (100, 0))
    assert sorted(small, key=str) == sorted(large, key=str) and len(small) == 5


def test_reports_run_to_the_latest_admission(spark):
    day = datetime.date
    episodes = spark.createDataFrame(
        [(1, 1, 1, "SSR", 1101, day(2025, 3, 9), None), (2, 2, 2, "SSR", 1101, day(2225, 1, 1), None)],
        "episode_id long, person_id long, case_id long, service string, commune_id long, admitted_on date, closed_on date")
    places = spark.createDataFrame([(1101, "Iquique", "Iquique", "D1", "Tarapacá", 5)],
                                   "commune_id long, commune string, province string, district string, region string, population long")
    flow = analytics.monthly_caseload_flow(episodes, places)
    assert flow.agg({"month": "max"}).first()[0] == day(2025, 3, 1)
    assert flow.filter("opened = 1").count() == 1
    ahead = forecast.monthly_admissions_forecast(episodes, places)
    assert ahead.agg({"month": "min"}).first()[0] == day(2025, 4, 1)


def test_malformed_parts_make_a_file_no_workbook():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as zf:
        zf.writestr("xl/workbook.xml", "<workbook><sheets>")  # deliberately cut short
    with zipfile.ZipFile(data) as zf, pytest.raises(xlsx.NotAWorkbook):
        xlsx._sheet_targets(zf)
