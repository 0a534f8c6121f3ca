"""Learnt operators on held-out rows; pages and vectors against plain Python."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from comarca.llm.language import fit_languages, identify_language
from comarca.llm.quality import fit_quality, score_quality
from comarca.llm.staging import Staging
from comarca.llm.url_filter import filter_urls, split_url
from comarca.llm.vectors import near_vectors
from comarca.llm.warc import archived_pages, read_archives, write_archives
from llm.support import by_id, documents

SYLLABLES = {"aa": ["ko", "ra", "mi", "to"], "bb": ["schl", "ung", "ich", "ver"]}  # made-up languages


def sentence(rng: random.Random, lang: str, n: int = 30) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_language(spark):
    rng = random.Random(1)
    train = [(lang, sentence(rng, lang)) for lang in SYLLABLES for _ in range(40)] + [(None, "x"), ("aa", None)]
    model = fit_languages(spark.createDataFrame(train, "lang string, text string"))
    rows = [(i, sentence(rng, "ab"[i % 2] * 2)) for i in range(40)] + [(90, None), (91, ""), (92, "12 !"), (93, "жщъ " * 9)]
    got = by_id(identify_language(documents(spark, rows), model), "lang_pred", "score", "rejected")
    assert all(got[i][0] == "ab"[i % 2] * 2 and not got[i][2] and 0 <= got[i][1] <= 1 for i in range(40))
    assert all(got[i] == ("und", 0.0, True) for i in (90, 91, 92)) and got[93][2]
    nothing = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert by_id(identify_language(documents(spark, rows), nothing), "lang_pred")[0] == "und"
    assert identify_language(documents(spark, rows).limit(0), model).count() == 0


def test_unseen_languages_are_rejected_despite_odd_training_texts(spark):
    # Made-up training texts; six per language are not in it.
    rng = random.Random(7)
    english = ("the of and to in that it was for on are with they this have from one had word but not what all were when "
               "your can said there use each which she how their will other about out many then them these some her would").split()
    german = ("der die und das nicht ist von sich mit dem dass er es ein auf so eine auch als an nach wie im für man aber "
              "aus durch wenn nur war noch werden bei hat wir was wird sein einen welche sind oder zur um haben einer").split()
    train = [(lang, " ".join(rng.choices(known, k=60))) for lang, known in (("en", english), ("de", german)) for _ in range(100)]
    train += [(lang, f"{2 * sign} {3 * sign} {4 * sign}") for lang in ("en", "de") for sign in "qxzjvy"]
    model = fit_languages(spark.createDataFrame(train, "lang string, text string"))
    unseen = ["Hallitus päätti eilen, että uudet toimenpiteet otetaan käyttöön vasta ensi vuonna, koska monet kunnat eivät ole valmiita.",
              "Hükümet dün yeni önlemlerin ancak gelecek yıl uygulanmasına karar verdi, çünkü birçok belediye henüz hazır değil.",
              "De regering heeft gisteren besloten dat de nieuwe maatregelen pas volgend jaar worden ingevoerd, omdat veel gemeenten nog niet klaar zijn."]
    known = ["they said that it was not for her", "what is this", "aber das ist nicht für die", "wir sind noch"]
    got = by_id(identify_language(documents(spark, list(enumerate(unseen + known))), model), "rejected", "lang_pred")
    assert [got[i][0] for i in range(7)] == [True] * 3 + [False] * 4
    assert [got[i][1] for i in range(3, 7)] == ["en", "en", "de", "de"]


def test_quality(spark):
    rng = random.Random(2)

    def text(good: int) -> str:
        plain = sentence(rng, "aa")
        return plain if good else plain.replace(" ", "%% ")
    rows = [(i, text(i % 2)) for i in range(400)] + [(900, None), (901, ""), (902, "a " * 50_000)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None), (6, 7)], "doc_id long, label int")
    got = by_id(score_quality(docs, fit_quality(docs, labels)), "score", "predicted")
    assert all(got[i][1] == i % 2 for i in range(300, 400)) and all(0 <= got[i][0] <= 1 for i in got)
    assert by_id(score_quality(docs, fit_quality(docs, labels.limit(0))), "score")[901] == 0.5


def test_urls(spark):
    assert split_url("HTTP://A.Org:80/x?y") == ("a.org:80", "/x") and split_url("http://a.org?b/c") == ("a.org", "")
    rows = [(1, "http://M.example.org/es/1"), (2, "http://example.org/en/12"), (3, "http://example.org/fr/"),
            (4, "http://notexample.com/de/1"), (5, "http://x.net/porn"), (6, "http://x.net/pornographic"),
            (7, "http://x.net/ads/casino"), (8, "http://x.net/ads?ads"), (9, None), (10, "no address"), (11, "http://org")]
    got = by_id(filter_urls(spark.createDataFrame(rows, "page_id long, url string")), "rule", "verdict")
    assert got == {1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"), 3: ("org/", "allow"),
                   4: ("com/de/", "block"), 5: (None, "block"), 6: (None, "allow"), 7: (None, "block"),
                   8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow"), 11: (None, "allow")}


def test_archives_round_trip(spark):
    # Payloads that hold whole records and lone record marks, written for the test.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(i, f"http://x/{i}", f"é{i} " * (i * 7 % 90) + inner * (i % 3) + "WARC/1.1\r\n" * (i % 2)) for i in range(24)]
    rows += [(60, None, None), (61, "u\r\nx", ""), (62, "u", "same"), (63, "u", "same"), (63, "u", "same")]
    staging = Staging(spark, "t")
    path = f"{staging.folder}/warc"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path, staging)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # files are read in several splits
    try:
        found = archived_pages(read_archives(spark, path, staging)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert len(found) == len(rows)
    last = {(html or "").encode(): i for i, _, html in rows}
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in found:
        data = html[r.page_id]
        first = last[data]
        assert tuple(r)[1:] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                *(("response", None) if first == r.page_id else ("revisit", first)))


def test_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.05 * (i % 3)).tolist()) for i in range(400)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0])]
    df = spark.createDataFrame(rows + odd + [rows[0]], "vec_id long, embedding array<double>")
    got = by_id(near_vectors(df), "n_links", "component_id", "kept")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [got[i][0] for i in range(400)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i][1] == min(np.flatnonzero(linked[i])) for i in range(400))
    assert all(got[i] == (0, i, True) for i, _ in odd)
    assert near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("pairs", [500, 10])
def test_links_are_found_beside_a_large_group_of_copies(spark, pairs):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(5000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows = np.vstack([rows, rows[:pairs] + rng.normal(size=(pairs, 32)) * 0.07, np.repeat(rows[-1:], 2500, axis=0)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = by_id(near_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")),
                "n_links")
    few = [i for i in range(len(rows)) if 0 < links[i] < 100]
    assert len(few) > pairs and sum(got[i] for i in few) >= 0.99 * links[few].sum()
    assert got[4999] == links[4999] == 2500
