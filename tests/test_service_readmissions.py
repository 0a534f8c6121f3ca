"""Readmissions by hand: window edges, same-day closings, other services, open and dirty episodes."""

from __future__ import annotations

import datetime as dt

from comarca.operators import analytics
from comarca.schemas import EPISODES, TERRITORIES

D = dt.date.fromisoformat
T = dt.datetime(2024, 2, 1)


def test_readmissions_by_hand(spark):
    territories = spark.createDataFrame([
        (1, "Talca", "Provincia de Talca", "Distrito 1", "Maule", 1000),
    ], TERRITORIES)
    episodes = spark.createDataFrame([
        (1, 1, 10, "SSR", 1, D("2022-01-01"), D("2022-06-01"), None, T),
        (2, 1, 11, "SSR", 1, D("2023-06-01"), None, None, T),          # 365 days after a closing: readmitted
        (2, 1, 11, "SSR", 1, D("2023-06-01"), None, None, T),          # exact repeat
        (3, 2, 12, "SSR", 1, D("2022-01-01"), D("2022-06-01"), None, T),
        (4, 2, 13, "SSR", 1, D("2023-06-02"), None, None, T),          # 366 days after: not readmitted
        (5, 3, 14, "SSR", 1, D("2023-02-01"), D("2023-03-01"), None, T),
        (6, 3, 15, "SSR", 1, D("2023-03-01"), D("2023-03-01"), None, T),  # same day as the closing: not readmitted
        (7, 3, 16, "SSR", 1, D("2023-03-02"), None, None, T),          # day after two closings: readmitted
        (8, 4, 17, "SIC", 1, D("2022-12-01"), D("2022-12-02"), None, T),
        (9, 4, 18, "SSR", 1, D("2023-01-05"), None, None, T),          # earlier closing in another service
        (10, 5, 19, "SSR", 1, D("2022-12-10"), D("2022-12-01"), None, T),  # closed before admitted: ignored
        (11, 5, 20, "SSR", 99, D("2023-01-10"), None, None, T),         # commune not in the catalogue
    ], EPISODES)
    got = {(r["region"], r["service"]): (r["admissions"], r["readmissions"], r["people_readmitted"])
           for r in analytics.service_readmissions(episodes, territories).collect()}
    assert got == {
        ("Maule", "SSR"): (6, 2, 2),
        ("Sin información", "SSR"): (1, 0, 0),
    }
