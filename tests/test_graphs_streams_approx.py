"""Connected components against union-find, streams against batch, estimates within bounds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from comarca.operators import approx, graphs, history, indicators
from comarca.operators.history import VersionedTable
from comarca.plans import streams as jobs
from comarca.schemas import CONTACTS, EPISODES
from comarca.sources.tables import read_table
from comarca.streaming import streams

D = dt.date(2023, 1, 1)
T = dt.datetime(2023, 1, 2)
CUTOFF = "2022-01-01 00:00:00"   # rows loaded before it are stored; the rest form the batch


def arrival_files(df, order_col, folder, files):
    """Replay a table as Parquet files over consecutive ranges of arrival time."""
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    return folder


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for person, case in pairs:
        a, b = find(("p", person)), find(("c", case))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        cases = sorted(c for kind, c in members if kind == "c")
        people = [p for kind, p in members if kind == "p"]
        for p in people:
            out[p] = (cases[0], len(people), len(cases))
    return out


def test_components_small_graph(spark):
    # a chain 1-10-2-11-3-12, a star around case 20, an isolated edge, a repeated row
    pairs = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 20), (5, 20), (6, 20), (7, 30), (7, 30)]
    episodes = spark.createDataFrame(
        [(i, p, c, "CCP", None, D, None, None, T) for i, (p, c) in enumerate(pairs)], EPISODES)
    got = {r["person_id"]: (r["group_id"], r["group_people"], r["group_cases"])
           for r in graphs.linked_case_groups(episodes).collect()}
    assert got == union_find_groups(pairs)


def test_components_without_multi_case_people(spark):
    # no person has two cases, so every component is one case and its people
    pairs = [(1, 10), (2, 10), (3, 11), (3, 11), (4, 12)]
    episodes = spark.createDataFrame(
        [(i, p, c, "SIC", None, D, None, None, T) for i, (p, c) in enumerate(pairs)], EPISODES)
    got = {r["person_id"]: (r["group_id"], r["group_people"], r["group_cases"])
           for r in graphs.linked_case_groups(episodes).collect()}
    assert got == union_find_groups(pairs)


def test_components_match_union_find(spark, sf_dir):
    episodes = read_table(spark, sf_dir, "episodes")
    pairs = [(r["person_id"], r["case_id"]) for r in episodes.select("person_id", "case_id").collect()]
    got = {r["person_id"]: (r["group_id"], r["group_people"], r["group_cases"])
           for r in graphs.linked_case_groups(episodes).collect()}
    assert got == union_find_groups(pairs)


def test_professional_teams(spark):
    rows = [(1, 101), (1, 102), (2, 102), (2, 103), (3, 104), (4, 105), (4, 104)]
    contacts = spark.createDataFrame(
        [(cid, "CCP", 500 + cid, 1, 1, prof, D, "terreno", T) for cid, prof in rows]
        + [(9, "SSR", 9, 1, 1, 101, D, "presencial", T)], CONTACTS)
    got = {r["professional_id"]: (r["team_id"], r["team_size"], r["team_cases"])
           for r in graphs.professional_teams(contacts).collect()}
    assert got == {101: (101, 3, 2), 102: (101, 3, 2), 103: (101, 3, 2), 104: (104, 2, 2), 105: (104, 2, 2)}


def test_attention_stream_survives_restart(spark, sf_dir):
    contacts = read_table(spark, sf_dir, "contacts")
    work = tempfile.mkdtemp(prefix="stream-")
    feed = arrival_files(contacts, "recorded_at", f"{work}/all", 6)
    import glob
    import shutil
    files = sorted(glob.glob(f"{feed}/part-*.parquet"))
    live = f"{work}/live"
    os.makedirs(live)
    for f in files[:3]:
        shutil.copy(f, live)
    for f in files[:1]:                                    # a repeated file of rows
        shutil.copy(f, os.path.join(live, "again-" + os.path.basename(f)))
    def run():
        q = streams.start_upsert_query(streams.daily_attentions(streams.read_feed(spark, live, CONTACTS)),
                                       streams.ATTENTION_KEYS, f"{work}/result", f"{work}/ckpt")
        streams.run_to_end(q)
    run()
    for f in files[3:]:                                    # more rows arrive after a stop
        shutil.copy(f, live)
    run()
    got = VersionedTable(spark, f"{work}/result").read()
    expected = (contacts.filter(indicators.known_service())
                .select("service", "contact_on", "commune_id", indicators.attention_unit().alias("u"))
                .filter("u IS NOT NULL").groupBy("service", "contact_on", "commune_id")
                .agg(F.count_distinct("u").alias("attentions")))
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select(*expected.columns)).count() == 0


def test_admission_stream_keeps_only_people_in_its_state(spark, sf_dir, tmp_path):
    episodes, territories = read_table(spark, sf_dir, "episodes"), read_table(spark, sf_dir, "territories")
    work = str(tmp_path)
    early = episodes.filter(F.col("loaded_at") < CUTOFF)
    arrival_files(early, "loaded_at", f"{work}/live", 2)
    jobs.episodes_stream_admissions(spark, f"{work}/live", territories, f"{work}/out")
    # After a stop, more rows arrive, some of them for the second time.
    episodes.filter(F.col("loaded_at") >= "2021-06-01").write.mode("append").parquet(f"{work}/live")
    got = jobs.episodes_stream_admissions(spark, f"{work}/live", territories, f"{work}/out")
    expected = streams.monthly_admissions(episodes, territories).select(*got.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # The people seen are the only state; the counts are in the result.
    assert os.listdir(f"{work}/out/checkpoint/state") == ["0"]


def test_counts_grow_by_each_micro_batch_in_one_shuffle(spark, tmp_path, monkeypatch):
    plans, write = [], VersionedTable.write_version

    def noted(table, df, version):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(table, df, version)

    monkeypatch.setattr(VersionedTable, "write_version", noted)
    batches = ([("a", 1), ("a", None), (None, 2), ("b", None)], [("a", 3), (None, 4), (None, None), ("c", 5)], [])
    expected = {"unit": {"a": 2, None: 2, "b": 0, "c": 1}, "*": {"a": 3, None: 3, "b": 1, "c": 1}}
    for k, (counted, counts) in enumerate(expected.items()):
        sink = streams.counting_sink(f"{tmp_path}/{k}", ["key"], counted, "n")
        for epoch in (0, 1, 1, 2):  # the second batch comes again, as after a stop
            sink(spark.createDataFrame(batches[epoch], "key string, unit long"), epoch)
        rows = VersionedTable(spark, f"{tmp_path}/{k}").read().collect()
        assert {r["key"]: r["n"] for r in rows} == counts and len(rows) == len(counts)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1] * 8


def test_estimates_within_five_percent(spark, sf_dir):
    episodes, territories = read_table(spark, sf_dir, "episodes"), read_table(spark, sf_dir, "territories")
    est = approx.approx_served_people(episodes, territories)
    exact = (indicators.attach_territory(episodes.filter(indicators.served_condition()), territories)
             .groupBy("region", "service").agg(F.count_distinct("person_id").alias("exact")))
    joined = exact.join(est, ["region", "service"], "full").collect()
    assert all(r["served_estimate"] is not None and r["exact"] is not None for r in joined)
    assert all(abs(r["served_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    q = {r["service"]: r for r in approx.approx_duration_quantiles(episodes).collect()}
    durations = (episodes.filter("closed_on >= admitted_on")
                 .select("service", "episode_id", "admitted_on", "closed_on").distinct()
                 .select("service", F.datediff("closed_on", "admitted_on").alias("d")).toPandas())
    for service, group in durations.groupby("service"):
        values = sorted(group["d"])
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            k = max(1, -(-int(p * len(values) * 1000) // 1000))
            exact_q = values[min(len(values), k) - 1]
            assert abs(q[service][col] - exact_q) <= 0.05 * exact_q


def test_refresh_twice_changes_nothing(spark, sf_dir):
    e, c, t = (read_table(spark, sf_dir, n) for n in ("episodes", "contacts", "territories"))
    cut = F.lit(CUTOFF).cast("timestamp")
    old_e, new_e = e.filter(F.col("loaded_at") < cut), e.filter(F.col("loaded_at") >= cut)
    old_c, new_c = c.filter(F.col("recorded_at") < cut), c.filter(F.col("recorded_at") >= cut)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="refresh-"))
    stored = table.write_version(indicators.indicators_by_territory(old_e, old_c, t), 0)
    once = table.write_version(history.refresh_indicators(stored, e, c, new_e, new_c, t), 1)
    twice = history.refresh_indicators(once, e.unionByName(new_e), c.unionByName(new_c), new_e, new_c, t)
    full = indicators.indicators_by_territory(e, c, t)
    for df in (once, twice):
        assert df.exceptAll(full).count() == 0 and full.exceptAll(df).count() == 0
