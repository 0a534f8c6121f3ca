"""Benchmark passages in documents, found through a positional inverted index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.staging import Staging
from comarca.operators.joins import broadcast_if_small

# Everything in ASCII that is neither a digit nor a lower-case letter.
WORD_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased and nothing else; null has none."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, WORD_GAPS), "")


def build_index(docs: DataFrame, terms: DataFrame, staging: Staging) -> DataFrame:
    """Postings ``(row_key, doc_id, pos, term)`` of the given terms in all documents.

    An empty term marks each document's end, so its position is the number of
    words. Rows with equal id and text share a ``row_key``.
    """
    wanted = terms.select("term").union(terms.sparkSession.sql("select '' as term")).distinct()
    tokens = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                         F.posexplode(F.array_append(text_words(F.col("text")), "")).alias("pos", "term"))
    return staging.save(tokens.join(broadcast_if_small(wanted), "term")
                        .select("row_key", "doc_id", "pos", "term"), "postings")


def _alignments(index: DataFrame, item_terms: DataFrame, window: int, anchors: int) -> DataFrame:
    """Where items may lie in documents: ``(row_key, item, shift)``.

    Each window of an item is looked up by its ``anchors`` rarest terms. Their
    postings, moved back by the terms' places in the item, must agree.
    """
    counts = index.groupBy("term").count()
    placed = item_terms.join(broadcast_if_small(counts), "term", "left").selectExpr(
        "item", "at", "term", "size", "coalesce(count, 0) as found",
        f"explode(sequence(greatest(at - {window} + 1, 0), least(at, greatest(size - {window}, 0)))) as first")
    seeds = (placed.groupBy("item", "first")
             .agg(F.min("found").alias("least"), F.array_sort(F.collect_list(F.struct("found", "at", "term"))).alias("t"))
             .filter("least > 0").selectExpr("item", f"array_sort(transform(slice(t, 1, {anchors}), "
                                             "x -> struct(x.at, x.term))) as seed").distinct()
             .selectExpr("item", "xxhash64(item, seed) as seed_id", "size(seed) as needed", "posexplode(seed) as (nth, s)")
             .selectExpr("item", "seed_id", "needed", "nth", "s.at", "s.term"))
    return (index.join(broadcast_if_small(seeds), "term")
            .groupBy("row_key", "item", "seed_id", F.expr("pos - at").alias("shift"))
            .agg(F.expr("bit_or(shiftleft(1, nth))").alias("seen"), F.max("needed").alias("needed"))
            .filter("seen = shiftleft(1, needed) - 1").select("row_key", "item", "shift").distinct())


def find_passages(index: DataFrame, item_terms: DataFrame, window: int, staging: Staging,
                  slack: int = 0) -> DataFrame:
    """Runs of at least ``window`` consecutive item words in documents.

    Returns ``(row_key, item, first, last)``, the word positions in the document
    that a run covers. An item with fewer words than ``window`` must occur whole.
    With ``slack``, a proximity search: each word may lie up to that many places
    from where the passage has it.
    """
    spots = staging.save(_alignments(index, item_terms, window, 1 if slack else 2), "alignments")
    expected = spots.join(broadcast_if_small(item_terms), "item").selectExpr(
        "row_key", "item", "shift", "at", "size", "term", "shift + at as pos")
    if slack:
        expected = expected.withColumn("pos", F.explode(F.expr(f"sequence(pos - {slack}, pos + {slack})")))
    nearby = index.join(broadcast_if_small(spots.select("row_key").distinct()), "row_key", "left_semi")
    found = (expected.join(nearby.select("row_key", "pos", "term"), ["row_key", "pos", "term"])
             .groupBy("row_key", "item", "shift", "size", "at")
             .agg(F.min("pos").alias("low"), F.max("pos").alias("high")))
    return (found.selectExpr("*", "at - row_number() over (partition by row_key, item, shift order by at) as run")
            .groupBy("row_key", "item", "shift", "size", "run")
            .agg(F.min("low").alias("first"), F.max("high").alias("last"), F.count(F.lit(1)).alias("words"))
            .filter(f"words >= least({window}, size)").select("row_key", "item", "first", "last"))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0,
                  id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document repeats passages of benchmark items.

    A document word is hit when it lies in a run of ``window`` consecutive words
    of an item, or in a whole shorter item. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (distinct ids of the items
    found), ``items_sha256`` (of those ids as sorted strings, comma-joined; of
    the empty string for none) and ``contaminated`` (was any word hit?).

    Null and empty texts have no words, and items without words are never found.
    Items that repeat an id count as one; hits of items with a null id count, but
    the item does not. Rows that repeat an id are judged each by its own text.
    """
    staging = Staging(docs.sparkSession, "decontamination")
    words = items.select(F.col(item_id_col).cast("string").alias("item_id"),
                         text_words(F.col(item_text_col)).alias("words"))
    passages = staging.save(words.filter("size(words) > 0").distinct()
                            .withColumn("item", F.xxhash64("item_id", "words")), "items")
    terms = staging.save(passages.selectExpr("item", "size(words) as size", "posexplode(words) as (at, term)"), "terms")
    index = build_index(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                        terms, staging)
    found = staging.save(find_passages(index, terms, window, staging, slack), "found")
    hits = (found.selectExpr("row_key", "explode(sequence(first, last)) as pos").distinct()
            .groupBy("row_key").agg(F.count(F.lit(1)).alias("n_hit")))
    named = (found.select("row_key", "item").distinct()
             .join(broadcast_if_small(passages.select("item", "item_id")), "item")
             .groupBy("row_key").agg(F.array_sort(F.collect_set("item_id")).alias("ids")))
    by_row = staging.save(hits.join(named, "row_key"), "by-row")
    return (index.filter("term = ''").join(broadcast_if_small(by_row), "row_key", "left")
            .selectExpr("doc_id", "bigint(pos) as n_words", "coalesce(n_hit, 0L) as n_hit",
                        "bigint(coalesce(size(ids), 0)) as n_items",
                        "sha2(coalesce(array_join(ids, ','), ''), 256) as items_sha256",
                        "n_hit is not null as contaminated"))
