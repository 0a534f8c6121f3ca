"""Monthly caseload flow: hand-computed months, odd rows, and every month end against the as-of count."""

from __future__ import annotations

import calendar
import datetime as dt

from comarca.operators import analytics
from comarca.sources.tables import read_table
from comarca.schemas import EPISODES, TERRITORIES

D = dt.date.fromisoformat
LOADED = dt.datetime(2022, 2, 1)
SPAN = ("2021-01-01", "2021-04-01")


def test_flow_by_hand(spark):
    territories = spark.createDataFrame([
        (1, "Talca", "Provincia de Talca", "Distrito 1", "Maule", 1000),
    ], TERRITORIES)
    episodes = spark.createDataFrame([
        (1, 1, 10, "SSR", 1, D("2020-11-15"), None, None, LOADED),            # open before the span
        (2, 2, 11, "SSR", 1, D("2021-01-10"), D("2021-01-20"), None, LOADED),  # opened and closed in January
        (3, 3, 12, "SSR", 1, D("2021-02-01"), D("2021-03-31"), None, LOADED),  # closes on a month's last day
        (3, 3, 12, "SSR", 1, D("2021-02-01"), D("2021-03-31"), None, LOADED),  # exact repeat
        (4, 4, 13, "SSR", 1, D("2021-02-05"), D("2021-01-05"), None, LOADED),  # closed before admitted
        (5, 5, 14, "SSR", 99, D("2021-03-03"), None, None, LOADED),           # commune not in the catalogue
        (6, 6, 15, "XYZ", 1, D("2021-03-03"), None, None, LOADED),            # unknown service
        (7, 7, 16, "SSR", 1, D("1900-01-01"), D("2021-02-10"), None, LOADED),  # implausible admission date
    ], EPISODES)
    got = {(r["region"], r["month"].isoformat()[:7]): (r["opened"], r["closed"], r["open_at_end"])
           for r in analytics.monthly_caseload_flow(episodes, territories, SPAN)
           .filter("service = 'SSR'").collect()}
    assert got == {
        ("Maule", "2021-01"): (1, 1, 2),
        ("Maule", "2021-02"): (2, 1, 2),
        ("Maule", "2021-03"): (0, 1, 1),
        ("Maule", "2021-04"): (0, 0, 1),
        ("Sin información", "2021-01"): (0, 0, 0),
        ("Sin información", "2021-02"): (0, 0, 0),
        ("Sin información", "2021-03"): (1, 0, 1),
        ("Sin información", "2021-04"): (0, 0, 1),
    }
    services = {r["service"] for r in analytics.monthly_caseload_flow(episodes, territories, SPAN).collect()}
    assert services == {"SSR", "SIC", "CCP"}


def test_month_ends_match_open_caseload(spark, sf_dir):
    episodes = read_table(spark, sf_dir, "episodes")
    territories = read_table(spark, sf_dir, "territories")
    flow = analytics.monthly_caseload_flow(episodes, territories).cache()
    for year, month in [(2018, 1), (2020, 2), (2022, 12), (2024, 12)]:
        last = dt.date(year, month, calendar.monthrange(year, month)[1])
        expected = {(r["region"], r["service"]): r["open_episodes"]
                    for r in analytics.open_caseload_as_of(episodes, territories, last.isoformat()).collect()}
        got = {(r["region"], r["service"]): r["open_at_end"]
               for r in flow.filter(flow.month == dt.date(year, month, 1)).collect() if r["open_at_end"]}
        assert got == expected
    flow.unpersist()
