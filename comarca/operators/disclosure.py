"""Territorial indicators with small counts hidden, fit for publication.

Figures overlap: a region's count is the sum of its provinces, of its districts and
of its communes, and the people served are those admitted plus those who entered
before the period. Hiding a small count alone is no protection where it follows from
the others by subtraction, so further figures are hidden until none does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.indicators import INDICATORS, LEVELS, SERVICES
from comarca.session import ship_package

SMALLEST_SHOWN = 5

SCHEMA = "level string, territory string, service string, admitted long, served long, attentions long"


def derivations(equations: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """All hidden figures that the published ones determine, each with the sum that gives it away.

    Each row of ``equations`` sums to zero over all figures, and so does each
    returned row, in which a single hidden figure is left. Eliminating the hidden
    figures leaves such a row exactly for those that are determined.
    """
    rows, done = equations.astype(float), 0
    for column in np.flatnonzero(hidden):
        if done == len(rows):
            break
        pivot = done + int(np.abs(rows[done:, column]).argmax())
        if abs(rows[pivot, column]) < 1e-9:
            continue
        rows[[done, pivot]] = rows[[pivot, done]]
        rows[done] /= rows[done, column]
        others = np.flatnonzero(np.abs(rows[:, column]) > 1e-9)
        others = others[others != done]
        rows[others] -= rows[others, column][:, None] * rows[done]
        done += 1
    rows = np.where(np.abs(rows[:done]) > 1e-9, rows[:done], 0)
    return rows[(rows[:, hidden] != 0).sum(axis=1) == 1]


def hide(values: np.ndarray, equations: np.ndarray, public: np.ndarray, smallest: int) -> np.ndarray:
    """Which figures to hide so that no count from 1 to below ``smallest`` can be derived.

    ``public`` marks the figures that would be published. Of every sum that gives
    a small count away, the smallest published part is hidden, too. So it is in a
    sum whose hidden parts together are a small count, as they single out few people.
    """
    small = (values > 0) & (values < smallest)
    hidden = ~public | small
    while True:
        exposed = [row for row in derivations(equations, hidden) if small[(row != 0) & hidden].any()]
        for row in equations:
            if not hidden[row > 0].any() and 0 < values[(row < 0) & hidden].sum() < smallest:
                exposed.append(row)
        more = set()
        for row in exposed:
            shown = np.flatnonzero((row != 0) & ~hidden)
            if len(shown):
                more.add(min(shown, key=lambda i: (values[i] == 0, values[i], i)))
        if not more:
            return hidden
        hidden[list(more)] = True


def sums(counts: pd.DataFrame, members: pd.DataFrame) -> np.ndarray:
    """Equations between the rows of ``counts``: every territory is the sum of its communes."""
    place = {key: i for i, key in enumerate(zip(counts.level, counts.territory))}
    rows = []
    for level in LEVELS[1:]:
        for territory, communes in members.groupby(level).commune:
            row = np.zeros(len(counts))
            row[place[level, territory]] = 1
            for commune in set(communes):
                row[place["commune", commune]] -= 1
            rows.append(row)
    for names in members[["province", "region"]].drop_duplicates().groupby("region"):
        row = np.zeros(len(counts))
        row[place["region", names[0]]] = 1
        for province in names[1].province:
            row[place["province", province]] -= 1
        rows.append(row)
    return np.array(rows) if rows else np.zeros((0, len(counts)))


def _release(smallest: int):
    def release(counts: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values(["level", "territory"], ignore_index=True)
        territorial, n = sums(counts, members), len(counts)
        shown = counts.astype({i: "Int64" for i in INDICATORS})
        attentions = counts.attentions.to_numpy()
        shown.loc[hide(attentions, territorial, np.ones(n, bool), smallest), "attentions"] = pd.NA
        # Served, admitted and, never published but implied, those who entered earlier.
        served, admitted = counts.served.to_numpy(), counts.admitted.to_numpy()
        one, none = np.eye(n), np.zeros_like(territorial)
        equations = np.vstack([np.hstack([one, -one, -one]), np.hstack([territorial, none, none]),
                               np.hstack([none, territorial, none]), np.hstack([none, none, territorial])])
        hidden = hide(np.concatenate([served, admitted, served - admitted]), equations, np.arange(3 * n) < 2 * n, smallest)
        shown.loc[hidden[:n], "served"] = pd.NA
        shown.loc[hidden[n:2 * n], "admitted"] = pd.NA
        return shown[["level", "territory", "service", *INDICATORS]]
    return release


def public_indicators(counts: DataFrame, territories: DataFrame, smallest: int = SMALLEST_SHOWN) -> DataFrame:
    """The rows of ``indicators_by_territory`` with figures hidden, as nulls, where few people stand behind them.

    Counts from 1 to below ``smallest`` are hidden, and as many others as it
    takes that no such count follows from the published ones; zeros are shown.
    One task handles one service: its figures number a few per territory of the
    catalogue, however many facts they count. Territories of one level are told
    apart by name.
    """
    ship_package(counts.sparkSession)
    members = territories.select("commune", "province", "district", "region").distinct().withColumn(
        "service", F.explode(F.array(*[F.lit(s) for s in SERVICES])))
    return counts.groupBy("service").cogroup(members.groupBy("service")).applyInPandas(_release(smallest), SCHEMA)
