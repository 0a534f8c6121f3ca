"""Hand-computed indicator cases: period bounds, shared sessions, reused ids, unknown communes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comarca.operators import indicators
from comarca.schemas import CONTACTS, EPISODES, TERRITORIES
from comarca.streaming.streams import daily_attentions

PERIOD = ("2021-01-01", "2022-01-01")
D = dt.date.fromisoformat
LOADED = dt.datetime(2022, 2, 1)


@pytest.fixture(scope="module")
def maule(spark):
    territories = spark.createDataFrame([
        (1, "Talca", "Provincia de Talca", "Distrito 1", "Maule", 1000),
        (2, "Curicó", "Provincia de Curicó", "Distrito 1", "Maule", 2000),
        (3, "Linares", "Provincia de Linares", "Distrito 2", "Maule", 0),
    ], TERRITORIES)
    episodes = spark.createDataFrame([
        (1, 1, 10, "SSR", 1, D("2021-01-01"), None, None, LOADED),           # start is included
        (2, 2, 10, "SSR", 1, D("2021-03-01"), D("2021-04-01"), None, LOADED),
        (3, 3, 11, "SSR", 1, D("2020-06-01"), D("2021-01-01"), None, LOADED),  # served, no contact
        (4, 4, 12, "SSR", 1, D("2020-06-01"), D("2020-12-31"), None, LOADED),  # closed before start
        (5, 1, 13, "SIC", 2, D("2021-12-31"), None, None, LOADED),           # same person, other commune
        (6, 5, 14, "SIC", 2, D("2022-01-01"), None, None, LOADED),           # end is excluded
        (7, 6, 15, "CCP", 2, D("2020-12-01"), None, None, LOADED),           # carried over
    ], EPISODES)
    contacts = spark.createDataFrame([
        (100, "SSR", 10, 1, 1, 1, D("2021-03-02"), "presencial", LOADED),
        (100, "SSR", 10, 1, 1, 2, D("2021-03-02"), "presencial", LOADED),   # second professional
        (100, "SSR", 10, 1, 2, 1, D("2021-03-02"), "presencial", LOADED),   # second victim
        (101, "SSR", 10, 1, 1, 1, D("2022-01-01"), "presencial", LOADED),   # outside the period
        (100, "SIC", 13, 2, 5, 3, D("2021-12-31"), "saliente", LOADED),     # id reused by another service
        (201, "SIC", 13, 2, 5, 3, D("2021-12-31"), "entrante", LOADED),
        (202, "SIC", None, None, None, 3, D("2021-06-01"), "entrante", LOADED),  # caller with no episode
        (300, "CCP", 15, 2, 7, 4, D("2021-01-05"), "terreno", LOADED),
        (301, "CCP", 15, 2, 7, 4, D("2021-01-09"), "terreno", LOADED),      # second visit, same case
    ], CONTACTS)
    return episodes, contacts, territories


def rows(df, *cols):
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    assert len(out) == len(set(out))
    return set(out)


def test_totals_table(maule):
    got = rows(indicators.totals_table(*maule, PERIOD), "region", "row_idx", "commune",
               "admitted", "served", "attentions")
    assert got == {
        ("Maule", 0, "Curicó", 1, 2, 3),
        ("Maule", 1, "Linares", 0, 0, 0),
        ("Maule", 2, "Talca", 2, 3, 1),
        ("Maule", 3, "Total", 2, 4, 4),
        ("Sin información", 0, "Sin información", 0, 0, 1),
        ("Sin información", 1, "Total", 0, 0, 1),
    }


def test_per_commune_counts(maule):
    episodes, contacts, _ = maule
    assert rows(indicators.admitted_people(episodes, PERIOD), "service", "commune_id", "admitted") == {
        ("SIC", 2, 1), ("SSR", 1, 2)}
    assert rows(indicators.served_people(episodes, PERIOD), "service", "commune_id", "served") == {
        ("CCP", 2, 1), ("SIC", 2, 1), ("SSR", 1, 3)}
    assert rows(indicators.ssr_sessions(contacts, PERIOD), "commune_id", "sessions") == {(1, 1)}
    assert rows(indicators.sic_calls(contacts, PERIOD), "commune_id", "calls") == {(2, 2), (None, 1)}
    assert rows(indicators.ccp_cases(contacts, PERIOD), "commune_id", "cases") == {(2, 1)}


def test_indicators_by_service(maule):
    episodes, contacts, _ = maule
    got = rows(indicators.indicators_by_service(episodes, contacts, PERIOD),
               "service", "admitted", "served", "attentions")
    assert got == {("CCP", 0, 1, 1), ("SIC", 1, 1, 3), ("SSR", 2, 3, 1)}


def test_region_counts_people_once(maule):
    got = indicators.indicators_by_territory(*maule, PERIOD)
    region = {(r["service"]): (r["admitted"], r["served"], r["attentions"])
              for r in got.filter("level = 'region' AND territory = 'Maule'").collect()}
    assert region == {"SSR": (2, 3, 1), "SIC": (1, 1, 2), "CCP": (0, 1, 1)}
    # every catalogue territory appears, inactive ones with zeros
    linares = got.filter("level = 'commune' AND territory = 'Linares'").collect()
    assert len(linares) == 3 and all(r["served"] == 0 for r in linares)


def test_repeats_and_partitioning_change_nothing(maule):
    episodes, contacts, territories = maule
    base = rows(indicators.indicators_by_territory(episodes, contacts, territories, PERIOD),
                "level", "territory", "service", "admitted", "served", "attentions")
    doubled = rows(indicators.indicators_by_territory(
        episodes.unionByName(episodes).repartition(5), contacts.unionByName(contacts).repartition(3),
        territories, PERIOD), "level", "territory", "service", "admitted", "served", "attentions")
    assert base == doubled


def test_admitted_never_exceeds_served(spark, sf_dir):
    from comarca.sources.tables import read_table
    got = indicators.indicators_by_territory(read_table(spark, sf_dir, "episodes"),
                                             read_table(spark, sf_dir, "contacts"),
                                             read_table(spark, sf_dir, "territories"))
    assert got.filter("admitted > served").count() == 0
    # a parent is never below its largest child and never above the sum of its children
    communes = got.filter("level = 'commune'")
    regions = got.filter("level = 'region'")
    assert regions.agg({"served": "sum"}).first()[0] <= communes.agg({"served": "sum"}).first()[0]


def test_communes_that_share_a_name_keep_their_rows(maule):
    episodes, contacts, territories = maule
    renamed = territories.replace("Curicó", "Talca", "commune")
    rows = indicators.totals_table(episodes, contacts, renamed, PERIOD).filter("region = 'Maule'").orderBy("row_idx").collect()
    first = indicators.totals_table(episodes, contacts, territories, PERIOD).filter("region = 'Maule'").collect()
    counts = {r.commune: tuple(r)[3:] for r in first}
    assert [(r.commune, tuple(r)[3:]) for r in rows] == [
        ("Linares", counts["Linares"]), ("Talca", counts["Talca"]), ("Talca", counts["Curicó"]), ("Total", counts["Total"])]


def test_daily_attentions_shows_groups_without_a_case(maule):
    contacts = maule[1].filter("contact_id = 300")
    caseless = contacts.withColumn("case_id", F.lit(None).cast("long"))
    assert [r.attentions for r in daily_attentions(caseless).collect()] == [0]
    assert [r.attentions for r in daily_attentions(caseless.unionByName(contacts)).collect()] == [1]
