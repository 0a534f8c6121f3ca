"""Region names, labels, Spanish dates, request matching and the centre directory."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from comarca.functions.dates import SPANISH_MONTHS, spanish_date
from comarca.functions.regions import REGION_NAMES, region_label
from comarca.operators import centres, regions
from comarca.schemas import BRIEF_REQUESTS, CENTRES

NOW = dt.datetime(2024, 1, 1)


def test_all_sixteen_labels(spark):
    df = spark.createDataFrame([(n,) for n in REGION_NAMES], "region string")
    labels = {r["region"]: r["l"] for r in df.select("region", region_label(F.col("region")).alias("l")).collect()}
    assert labels["Maule"] == "Región del Maule"
    assert labels["Biobío"] == "Región del Biobío"
    assert labels["Región Metropolitana"] == "Región Metropolitana"
    assert labels["Ñuble"] == "Región de Ñuble"
    assert labels["O'Higgins"] == "Región de O'Higgins"
    assert sum(v.startswith("Región de ") for v in labels.values()) == 13


def test_spanish_dates_every_month(spark):
    days = [(dt.date(2021, m, 5),) for m in range(1, 13)] + [(dt.date(2223, 9, 14),), (dt.date(1900, 1, 1),)]
    df = spark.createDataFrame(days, "d date").select("d", spanish_date(F.col("d")).alias("s"))
    got = {r["d"]: r["s"] for r in df.collect()}
    assert [got[dt.date(2021, m, 5)]["month"] for m in range(1, 13)] == list(SPANISH_MONTHS)
    assert got[dt.date(2021, 4, 5)]["long_date"] == "05 de Abril de 2021"
    assert got[dt.date(2223, 9, 14)]["long_date"] == "14 de Septiembre de 2223"
    assert got[dt.date(1900, 1, 1)]["year"] == "1900"


def _requests(spark, texts):
    return spark.createDataFrame([(i, NOW, t) for i, t in enumerate(texts)], BRIEF_REQUESTS)


def test_validation_is_exact(spark):
    decomposed = unicodedata.normalize("NFD", "Ñuble")
    texts = ["Maule", "maule", "Biobio", "Metropolitana", "Maule ", None, "", "O’Higgins", decomposed, "Ñuble"]
    got = {r["request_id"]: (r["is_valid"], r["region"])
           for r in regions.validate_regions(_requests(spark, texts)).collect()}
    assert got[0] == (True, "Maule") and got[9] == (True, "Ñuble")
    assert all(got[i] == (False, None) for i in range(1, 9))


def test_matching_suggests_intended_region(spark):
    decomposed = unicodedata.normalize("NFD", "Los Ríos")
    texts = ["  los   rios ", "BIOBIO", "rm", "Metropolitana", "O’Higgins", decomposed, "", None, "Narnia"]
    got = {r["request_id"]: (r["suggestion"], r["exact"])
           for r in regions.request_region_matching(_requests(spark, texts)).collect()}
    assert got[0] == ("Los Ríos", False)
    assert got[1] == ("Biobío", False)
    assert got[2] == ("Región Metropolitana", False)
    assert got[3] == ("Región Metropolitana", False)
    assert got[4] == ("O'Higgins", False)
    assert got[5] == ("Los Ríos", False)
    assert got[6] == (None, False) and got[7] == (None, False) and got[8] == (None, False)


def _directory(spark, rows):
    return spark.createDataFrame(
        [(name, f"C-{i}", dt.date(2010, 1, 1), None, address, region, idx)
         for i, (name, address, region, idx) in enumerate(rows)], CENTRES)


def test_centre_gate_and_slots(spark):
    # Centres and addresses made up for the test.
    rows = [("Sur", "Calle 1", "Maule", 0), ("Norte", None, "Maule", 1)]
    rows += [(f"C{k}", "x", "Atacama", 10 + k) for k in range(4)]
    rows += [("Solo", "y", "Ñuble", 20), ("Mal", "z", "maule", 21)]
    directory = _directory(spark, rows)
    gate = {r["region"]: (r["n_centres"], r["status"]) for r in centres.centre_count_gate(directory).collect()}
    assert gate["Maule"] == (2, "ok") and gate["Ñuble"] == (1, "ok")
    assert gate["Atacama"] == (4, "too_many_centres") and gate["Biobío"] == (0, "no_centres")
    assert len(gate) == 16
    slots = {r["region"]: r for r in centres.centre_slots(directory).collect()}
    assert slots["Maule"]["centre_1"] == "Sur" and slots["Maule"]["centre_2"] == "Norte"
    assert slots["Maule"]["address_2"] is None and slots["Maule"]["centre_3"] is None
    assert "maule" not in slots
    staffing = centres.default_staffing(directory).collect()
    assert all((r["coordinators"], r["psychologists"], r["social_workers"], r["lawyers"]) == (1, 1, 1, 1)
               for r in staffing)


def test_directory_issues(spark):
    # Made-up directory rows: a repeat, a blank address, a misspelt region with a trailing space.
    rows = [("A", "Calle 1", "Maule", 0), ("A", "Calle 1", "Maule", 1), ("B", " ", "Biobio", 2),
            ("C", "A & B <2>", "Los Ríos ", 3)]
    directory = _directory(spark, rows).withColumn("centre_code", F.lit("same"))
    got = {r["row_idx"]: r for r in centres.centre_directory_issues(directory).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["duplicate_of"] == 0 and not got[1]["unknown_region"]
    assert got[2]["suggestion"] == "Biobío" and got[2]["missing_address"]
    assert got[3]["suggestion"] == "Los Ríos" and got[3]["unknown_region"]
