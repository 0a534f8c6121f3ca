"""Merkle manifests, prefix tries and nearest vectors against plain Python; all rows are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from comarca.llm import prefix_trie as trie
from comarca.llm.merkle import fold, merkle_manifest, record_digest, witness_digest
from comarca.llm.routing import balanced_parts, best_matches, nearest_vectors, neighbour_graph
from comarca.llm.vectors import near_vectors


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_root(level: list[str]) -> str:
    while len(level) > 1:
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0]


COLUMNS = ["doc_id", "lang", "text"]
RECORDS = ([(i, "en", f"text {i}", 0) for i in range(37)] + [(i, None, "né " * i, 0) for i in range(40, 45)]
           + [(50, "é", None, 0), (51, "z", "", 0), (None, "z", "no id", 0), (52, "z", "twice", 0), (52, "z", "twice", 0),
              (52, "z", "other", 0), (60, "long", "w " * 200_000, 0)])


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest(spark, levels):
    docs = spark.createDataFrame(RECORDS, "doc_id long, lang string, text string, tree int")
    got = merkle_manifest(docs, COLUMNS, keep=["text", "tree"], levels=levels)
    assert got.columns == ["doc_id", "text", "tree", "leaf", "subroot", "root", "witness"]

    def leaf(r):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]))
    trees = {}
    for lang in sorted({r[1] for r in RECORDS}, key=lambda v: (v is not None, (v or "").encode())):
        mine = [r for r in RECORDS if r[1] == lang]
        trees[lang] = tree_root([leaf(r) for r in sorted(mine, key=lambda r: (r[0] is not None, r[0], leaf(r)))])
    root = tree_root(list(trees.values()))
    rows = got.withColumns({"folded": fold(F.col("leaf"), F.col("witness")),
                            "forged": fold(F.sha2(F.lit("forged"), 256), F.col("witness")),
                            "proof": witness_digest(F.col("witness"))}).collect()
    expected = sorted((leaf(r), trees[r[1]]) for r in RECORDS)
    assert sorted((r.leaf, r.subroot) for r in rows) == expected
    assert all(r.root == r.folded == root != r.forged for r in rows)
    assert all(r.proof == sha("".join(s[1:] for s in r.witness)) for r in rows)


def test_manifest_of_few_records(spark):
    docs = spark.createDataFrame([(1, "en", "x")], "doc_id long, lang string, text string")
    row = merkle_manifest(docs, COLUMNS).first()
    assert row.leaf == row.subroot == row.root == docs.select(record_digest(*COLUMNS)).first()[0] and row.witness == []
    assert merkle_manifest(docs.limit(0), COLUMNS).count() == 0


def expected_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = sorted(c for c in ids if len(conversations[c]) == len(prefix))
        rows.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                     sum(len(p) == len(prefix) + 1 for p in below),
                     sum(not any(q[:-1] == p for q in below if q) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     sha(",".join(map(str, ends)))))
    return rows


@pytest.mark.parametrize("block", [2, 5, 1024])
def test_trie(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    rng = random.Random(block)
    talks = {c: [("user" if d % 2 else "", rng.choice(["é", "b", "long " * 9])) for d in range(rng.randrange(6))]
             for c in range(60)}
    talks |= {100 + c: talks[3] + [("user", "same")] for c in range(30)}  # many equal ones
    talks[200] = [("user", str(i)) for i in range(300)]  # a long one
    rows = [(c, None if d == 0 else d, role or None, text, 0) for c, turns in talks.items() for d, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "of no conversation", 0), (999, 0, "user", "not listed", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    listed = spark.createDataFrame([(c,) for c in [*talks, *talks, None]], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(turns, listed).collect()]
    assert sorted(got, key=str) == sorted(expected_trie(talks), key=str)


def test_trie_of_odd_tables(spark):
    turns = spark.createDataFrame([(1, 0, None, None), (1, 0, None, None)], "conv_id long, turn long, role string, text string")
    assert {r.depth: r.n_convs for r in trie.prefix_trie(turns).collect()} == {0: 1, 1: 1, 2: 1}
    assert trie.prefix_trie(turns.limit(0)).count() == 0
    alone = trie.prefix_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert [(r.conv_id, r.depth, r.n_leaves, r.n_children) for r in alone] == [(1, 0, 1, 0)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[500:1500] = vectors[500]  # a third are copies of one vector
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5001, None, 1), (5002, [0.0] * 16, 1), (5003, [float("nan")] * 16, 1), (5004, [None] * 16, 1),
           (5005, [1.0, 2.0], 1), (5006, [2.0, 4.0], 1), (None, vectors[0].tolist(), 1), (7, vectors[7].tolist(), 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part int")
    got = nearest_vectors(df, df.filter("vec_id % 30 = 0 or vec_id > 5000"), k=5).toPandas()
    lists = {q: g.sort_values("rank") for q, g in got.groupby("query_id")}
    assert set(lists) == {*range(0, 3000, 30), 5005, 5006}
    assert lists[5005].vec_id.tolist() == [5006] and lists[5006].vec_id.tolist() == [5005]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 30):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        best = np.lexsort((np.arange(3000), -cosine))[:5]
        assert lists[q]["rank"].tolist() == [1, 2, 3, 4, 5] and q not in set(lists[q].vec_id)
        assert np.allclose(lists[q].score, cosine[lists[q].vec_id], atol=1e-9)
        hits += len(set(best) & set(lists[q].vec_id))
        if 500 <= q < 1500:  # ties go to the smallest ids
            assert lists[q].vec_id.tolist() == best.tolist()
    assert hits / 500 >= 0.9


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "vec_id long, embedding array<double>")
    assert nearest_vectors(df, df.filter("vec_id = 0")).select("vec_id", "rank").collect() == [(1, 1), (2, 2)]
    assert nearest_vectors(df, df.limit(0)).count() == 0 and nearest_vectors(df.limit(0), df).count() == 0


def test_parts_are_balanced_and_matches_exact():
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(1000, 8))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = neighbour_graph(rows)
    part = balanced_parts(near, 8)
    assert np.bincount(part).tolist() == [125] * 8 and (part[near] == part[:, None]).mean() > 0.4
    query, found, score = best_matches(np.arange(3), rows[:3], np.arange(1000), rows, 4)
    for q in range(3):
        cosine = rows @ rows[q]
        cosine[q] = -2
        assert found[query == q].tolist() == np.argsort(-cosine)[:4].tolist()


def test_vectors_link_within_their_length(spark):
    rng = np.random.default_rng(7)
    rows = []
    for width, first in ((12, 0), (5, 1000), (1, 2000)):
        found = rng.normal(size=(300, width))
        found[100:150] = found[:50] + 0.05 * rng.normal(size=(50, width))
        rows += [(first + i, v.tolist(), 3, 4) for i, v in enumerate(found)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int, v int")
    got = {r.vec_id: r.n_links for r in near_vectors(df).collect()}
    expected, correct = 0, 0
    for i, v, *_ in rows:
        same = [(j, np.array(w)) for j, w, *_ in rows if len(w) == len(v) and j != i]
        links = sum(np.dot(v, w) >= 0.9 * np.linalg.norm(v) * np.linalg.norm(w) for _, w in same)
        assert got[i] <= links
        expected, correct = expected + links, correct + got[i]
    assert correct >= 0.99 * expected > 0
