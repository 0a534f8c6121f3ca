"""Gaps between contact days: repeats, shared days, period bounds and unknown communes by hand."""

from __future__ import annotations

import datetime as dt

from comarca.operators import analytics
from comarca.schemas import CONTACTS, TERRITORIES

D = dt.date.fromisoformat
T = dt.datetime(2024, 2, 1)


def test_gaps_by_hand(spark):
    territories = spark.createDataFrame([
        (1, "Talca", "Provincia de Talca", "Distrito 1", "Maule", 1000),
    ], TERRITORIES)
    contacts = spark.createDataFrame([
        (10, "SSR", 5, 1, 1, 7, D("2022-12-25"), "presencial", T),   # before the period
        (11, "SSR", 5, 1, 1, 7, D("2023-01-01"), "presencial", T),
        (12, "SSR", 5, 1, 1, 7, D("2023-01-03"), "presencial", T),
        (12, "SSR", 5, 1, 1, 8, D("2023-01-03"), "presencial", T),   # second professional, same day
        (12, "SSR", 5, 1, 1, 8, D("2023-01-03"), "presencial", T),   # exact repeat
        (13, "SSR", 5, 1, 1, 7, D("2023-01-13"), "remota", T),
        (14, "SSR", 5, 1, 1, 7, D("2024-01-02"), "presencial", T),   # after the period
        (20, "SSR", 6, 1, 2, 7, D("2023-02-01"), "presencial", T),
        (21, "SSR", 6, 1, 2, 7, D("2023-02-02"), "presencial", T),
        (30, "SSR", 7, 1, 3, 7, D("2023-03-01"), "presencial", T),   # one day: no gap
        (40, "SIC", None, None, None, 9, D("2023-03-01"), "entrante", T),  # public call, no episode
        (41, "SIC", None, None, None, 9, D("2023-03-09"), "entrante", T),
        (50, "CCP", 8, 99, 4, 7, D("2023-05-01"), "terreno", T),     # commune not in the catalogue
        (51, "CCP", 8, 99, 4, 7, D("2023-05-31"), "terreno", T),
    ], CONTACTS)
    got = {(r["region"], r["service"]): (r["episodes"], r["gaps"], r["median_gap_days"],
                                         r["p90_gap_days"], r["max_gap_days"])
           for r in analytics.contact_gap_days(contacts, territories).collect()}
    assert got == {
        ("Maule", "SSR"): (2, 3, 2, 10, 10),
        ("Sin información", "CCP"): (1, 1, 30, 30, 30),
    }
