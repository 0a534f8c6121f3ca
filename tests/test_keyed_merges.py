"""Keyed merges keep one latest row per key, and repeating a batch changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from comarca.plans import history
from comarca.schemas import CONTACTS, EPISODES
from conftest import _scalar, duck_views

D = dt.date(2023, 3, 1)


def t(hour):
    return dt.datetime(2023, 3, 1, hour)


def episode(eid, person, commune, loaded):
    return (eid, person, 900 + eid, "SSR", commune, D, None, "fiscalía", loaded)


def test_episode_merge_keeps_latest_and_is_repeatable(spark):
    stored = spark.createDataFrame([
        episode(1, 10, 8101, t(1)),
        episode(2, 20, 8101, t(1)),
        episode(2, 20, 8101, t(1)),                 # an exact repeat
        episode(3, 30, None, t(1)),                 # a null commune
    ], EPISODES)
    batch = spark.createDataFrame([
        episode(1, 10, 8102, t(5)),                 # newer: replaces the stored row
        episode(2, 21, 8101, t(0)),                 # older than the stored row: ignored
        episode(4, 40, 8103, t(5)),                 # a new key
    ], EPISODES)
    root = tempfile.mkdtemp(prefix="episodes-table-")
    history.episodes_upsert(stored, root)
    once = history.episodes_upsert(batch, root)
    twice = history.episodes_upsert(batch, root)    # the same batch again, as after a stop
    for got in (once, twice):
        rows = {r["episode_id"]: (r["person_id"], r["commune_id"]) for r in got.collect()}
        assert rows == {1: (10, 8102), 2: (20, 8101), 3: (30, None), 4: (40, 8103)}
        assert got.count() == 4


def test_contact_merge_treats_null_keys_as_equal(spark):
    def contact(cid, episode_id, channel, recorded):
        return (cid, "SIC", None, None, episode_id, 7, D, channel, recorded)
    root = tempfile.mkdtemp(prefix="contacts-table-")
    history.contacts_upsert(spark.createDataFrame([contact(1, None, "entrante", t(1))], CONTACTS), root)
    got = history.contacts_upsert(spark.createDataFrame(
        [contact(1, None, "saliente", t(2)), contact(2, 5, "entrante", t(2))], CONTACTS), root)
    rows = {(r["contact_id"], r["episode_id"]): r["channel"] for r in got.collect()}
    assert rows == {(1, None): "saliente", (2, 5): "entrante"}


def test_snapshot_keeps_one_latest_row_per_key(spark):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        got = history.episodes_snapshot_as_of(spark, tables)
        cols = got.columns
        con = duck_views(tables)
        cond = "WHERE loaded_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00'"
        candidates = con.sql(
            f"SELECT DISTINCT {', '.join(cols)} FROM episodes {cond} "
            "QUALIFY rank() OVER (PARTITION BY episode_id ORDER BY loaded_at DESC) = 1").df()
        n_keys = con.sql(f"SELECT count(DISTINCT episode_id) FROM episodes {cond}").fetchall()[0][0]
        rows = got.toPandas()
        assert len(rows) == n_keys == rows["episode_id"].nunique()

        def canon(df):
            return {tuple(_scalar(v) for v in r)
                    for r in df[cols].astype(object).itertuples(index=False, name=None)}
        assert canon(rows) <= canon(candidates)


def test_merging_in_slices_equals_one_merge(spark):
    rows = [episode(k % 5, 100 + k, 8100 + k, t(k % 7)) for k in range(35)]   # no ties on key and time
    rows += [rows[3], rows[11]]                       # exact repeats across slices
    batch = spark.createDataFrame(rows, EPISODES)
    whole = history.episodes_upsert(batch, tempfile.mkdtemp(prefix="episodes-whole-"))
    root = tempfile.mkdtemp(prefix="episodes-slices-")
    for lo, hi in ((0, 2), (2, 5), (5, 7)):          # slices in loaded_at order
        sliced = history.episodes_upsert(
            batch.filter((batch.loaded_at >= t(lo)) & (batch.loaded_at < t(hi))), root)
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, whole.collect()))
