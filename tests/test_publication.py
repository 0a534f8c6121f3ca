"""Published indicators against an attacker, and the reporting database against the raw tables."""

from __future__ import annotations

import datetime
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from comarca.operators.disclosure import derivations, hide, public_indicators
from comarca.operators.indicators import INDICATORS, indicators_by_territory, territory_sheets, workbook_revisions
from comarca.operators.reporting import as_extracts, opaque_key, reporting_database
from comarca.schemas import CONTACTS, EPISODES
from comarca.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return [read_table(spark, sf_dir, name) for name in ("episodes", "contacts", "territories")]


def determined(equations: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Hidden figures with one possible value: no solution of the equations moves them."""
    _, sizes, directions = np.linalg.svd(equations[:, hidden])
    free = directions[(sizes > 1e-9).sum():]
    return np.abs(free).max(axis=0, initial=0) < 1e-9


def test_no_small_count_follows_from_the_published_ones(spark, tables):
    episodes, contacts, territories = tables
    counts = indicators_by_territory(episodes, contacts, territories).toPandas()
    released = public_indicators(spark.createDataFrame(counts), territories).toPandas()
    both = counts.merge(released, on=["level", "territory", "service"], suffixes=("", "_public"))
    assert len(both) == len(counts) == len(released)
    communes = territories.toPandas()
    for service, rows in both.groupby("service"):
        rows = rows.reset_index(drop=True)
        place = {k: i for i, k in enumerate(zip(rows.level, rows.territory))}
        sums = np.zeros((0, len(rows)))
        for level in ("province", "region", "district"):
            for name, members in communes.groupby(level):
                row = np.zeros((1, len(rows)))
                row[0, place[level, name]] = 1
                row[0, [place["commune", c] for c in members.commune]] = -1
                sums = np.vstack([sums, row])
        for i in INDICATORS:
            shown = rows[f"{i}_public"].dropna()
            assert (shown == rows.loc[shown.index, i]).all() and not shown.between(1, 4).any()
        hidden = rows.attentions_public.isna().to_numpy()
        assert not (determined(sums, hidden) & (rows.attentions[hidden] > 0) & (rows.attentions[hidden] < 5)).any()
        # Served people are those admitted and those who entered earlier.
        one, none = np.eye(len(rows)), np.zeros_like(sums)
        people = np.vstack([np.hstack([one, -one, -one]), np.hstack([sums, none, none]), np.hstack([none, sums, none]),
                            np.hstack([none, none, sums])])
        values = np.concatenate([rows.served, rows.admitted, rows.served - rows.admitted])
        hidden = np.concatenate([rows.served_public.isna(), rows.admitted_public.isna(), np.ones(len(rows), bool)])
        small = (values[hidden] > 0) & (values[hidden] < 5)
        assert small.any() and not (determined(people, hidden) & small).any(), service
    assert released[["served", "attentions"]].notna().mean().min() > 0.3  # most of it stays useful


def test_hiding_reaches_over_overlapping_totals():
    # Two communes of one province and two of another; the first of each shares a district.
    totals = np.array([[-1, -1, 0, 0, 1, 0, 0, 0], [0, 0, -1, -1, 0, 1, 0, 0],
                       [-1, 0, -1, 0, 0, 0, 1, 0], [0, -1, 0, -1, 0, 0, 0, 1]], float)
    for parts in itertools.product([0, 2, 9, 30], repeat=4):
        values = np.array([*parts, parts[0] + parts[1], parts[2] + parts[3], parts[0] + parts[2], parts[1] + parts[3]])
        hidden = hide(values, totals, np.ones(8, bool), 5)
        small = (values > 0) & (values < 5)
        assert hidden[small].all()
        assert not (determined(totals, hidden) & small[hidden]).any()
        found = [int(np.flatnonzero((row != 0) & hidden)[0]) for row in derivations(totals, hidden)]
        assert sorted(found) == np.flatnonzero(hidden)[determined(totals, hidden)].tolist()


def test_reporting_database_gives_the_same_workbooks(spark, tables):
    episodes, contacts, territories = tables
    database = reporting_database(episodes, contacts, "made up for the test")
    period = ("2022-03-01", "2022-09-01")
    expected = territory_sheets(episodes, contacts, territories, period)
    got = territory_sheets(*as_extracts(database), territories, period)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert database.columns == ["kind", "service", "commune_id", "unit_key", "from_on", "to_on"]


def test_keys_are_one_to_one_and_need_the_secret(spark):
    ids = spark.range(-50, 5000).union(spark.sql("select explode(array(9223372036854775807, -9223372036854775807 - 1)) as id"))
    keys = ids.select("id", *[opaque_key(F.lit(k), F.col("id"), s).alias(k + s) for k in "Ps" for s in ("one", "two")]).toPandas()
    found = keys.drop(columns="id").to_numpy().ravel()
    assert len(set(found)) == len(found) == 4 * 5052 and all(len(k) == 32 for k in found)
    with pytest.raises(ValueError):
        reporting_database(spark.range(0), spark.range(0), "")


def differences_of_workbooks(episodes, contacts, territories, moment):
    early = territory_sheets(episodes.filter(F.col("loaded_at") < moment), contacts.filter(F.col("recorded_at") < moment), territories)
    keys = ["level", "territory", "sheet", "row_idx", "commune"]
    both = territory_sheets(episodes, contacts, territories).toPandas().merge(early.toPandas(), on=keys, suffixes=("", "_old"))
    expected = {}
    for key, rows in both.groupby(["level", "territory"]):
        total = rows[rows.sheet == "Totales"].sort_values("row_idx").iloc[-1]
        expected[key] = (sum(int((rows[i] != rows[f"{i}_old"]).sum()) for i in INDICATORS),
                         *[int(total[i + end]) for i in INDICATORS for end in ("_old", "")])
    return expected


def test_revisions_are_the_differences_of_two_sets_of_workbooks(spark, tables):
    episodes, contacts, territories = tables
    episodes, contacts = episodes.unionAll(episodes.withColumn("loaded_at", F.lit("2025-01-01").cast("timestamp"))), contacts
    moment = "2023-11-05 00:00:00"
    expected = differences_of_workbooks(episodes, contacts, territories, moment)
    got = {tuple(r[:2]): tuple(r[2:]) for r in workbook_revisions(episodes, contacts, territories, published_at=moment).collect()}
    assert got == expected and any(v[0] for v in got.values())


def test_revisions_count_people_of_several_services_and_unknown_places_once(spark, tables):
    day, early, late = datetime.date(2023, 5, 1), datetime.datetime(2023, 6, 1), datetime.datetime(2024, 6, 1)
    near, other = (r.commune_id for r in tables[2].filter("region = 'Tarapacá'").orderBy("commune_id").limit(2).collect())
    people = [(1, "SSR", near, early), (1, "CCP", near, late), (1, "SSR", other, late), (2, "SIC", None, late),
              (2, "SIC", 99999, early), (3, "SSR", near, None), (3, "SSR", near, None)]
    episodes = spark.createDataFrame([(i, p, i, s, c, day, None, None, t) for i, (p, s, c, t) in enumerate(people)], EPISODES)
    visits = [(7, "SSR", near, early), (7, "SIC", near, late), (7, "SSR", other, late), (8, "SSR", None, None)]
    contacts = spark.createDataFrame([(i, s, i, c, None, 5, day, "presencial", t) for i, s, c, t in visits], CONTACTS)
    moment = "2024-01-05 00:00:00"
    revisions = workbook_revisions(episodes, contacts, tables[2], published_at=moment)
    got = {tuple(r[:2]): tuple(r[2:]) for r in revisions.collect()}
    assert got == differences_of_workbooks(episodes, contacts, tables[2], moment)
    assert got["region", "Tarapacá"][1:] == (1, 2, 1, 2, 1, 2)
    # Units are shuffled as they are, not once per level and sheet.
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", revisions._jdf.queryExecution().executedPlan().toString())
    by_unit = {re.sub(r"#\d+L?", "", keys) for keys in shuffles if "unit#" in keys}
    assert by_unit == {"commune_id, indicator, tag, unit", "tag, unit"}
