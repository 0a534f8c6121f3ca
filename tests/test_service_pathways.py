"""Moves between services by hand: repeats, same-day entries, unknown services and single entries."""

from __future__ import annotations

import datetime as dt

from comarca.operators import analytics
from comarca.schemas import EPISODES

D = dt.date.fromisoformat
T = dt.datetime(2024, 2, 1)


def test_pathways_by_hand(spark):
    episodes = spark.createDataFrame([
        (1, 1, 10, "SIC", 1, D("2023-01-01"), None, None, T),
        (2, 1, 10, "SSR", 1, D("2023-01-11"), None, None, T),   # phone line, then sessions 10 days later
        (2, 1, 10, "SSR", 1, D("2023-01-11"), None, None, T),   # exact repeat
        (3, 1, 11, "SSR", 1, D("2023-01-11"), None, None, T),   # second case, same service and day
        (4, 2, 12, "SSR", 1, D("2023-03-01"), None, None, T),
        (5, 2, 12, "CCP", 1, D("2023-03-01"), None, None, T),   # same day: CCP sorts before SSR
        (6, 2, 13, "SIC", 1, D("2023-03-05"), None, None, T),
        (7, 3, 14, "SIC", 1, D("2023-04-01"), None, None, T),
        (8, 3, 15, "SSR", 1, D("2023-04-21"), None, None, T),   # phone line, then sessions 20 days later
        (9, 3, 16, "XYZ", 1, D("2023-04-10"), None, None, T),   # unknown service
        (10, 4, 17, "CCP", 1, D("2023-05-01"), None, None, T),  # one entry: no move
    ], EPISODES)
    got = {(r["from_service"], r["to_service"]): (r["transitions"], r["people"], r["median_days"])
           for r in analytics.service_pathways(episodes).collect()}
    assert got == {
        ("SIC", "SSR"): (2, 2, 10),
        ("CCP", "SSR"): (1, 1, 0),
        ("SSR", "SIC"): (1, 1, 4),
    }
