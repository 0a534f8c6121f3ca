"""Near-duplicate documents: MinHash candidates, confirmed links, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from comarca.llm.components import star_components
from comarca.llm.shingles import MinHash, shingle_set
from comarca.llm.staging import Staging
from comarca.operators.joins import broadcast_if_small
from comarca.session import ship_package

# 40 bands of 7 minima: a pair at similarity 0.8 shares a band with probability
# 0.9999, one at 0.3 with probability 0.009.
BANDS, ROWS = 40, 7
# Texts compared within one group of a task, by number and by shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 400, 2_000_000


def _sketcher(shingle_words: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(bands, rows)
        for batch in batches:
            sizes, classes, keys = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = shingle_set(text, shingle_words)
                sizes.append(len(found))
                classes.append(np.uint64(xxh3_64_intdigest(found.tobytes())).view(np.int64))
                keys.append(minhash.band_keys(minhash.signature(found)) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()),
                 pa.array(classes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "row_key", "n_shingles", "text_class", "bands"])
    return sketch


def link_texts(classes: list[int], texts: list[bytes], sides: list[int], shingle_words: int,
               percent: int, minhash: MinHash) -> list[tuple[int, int]]:
    """Links among ``texts`` that join all pairs with enough shared shingles.

    Signatures are compared first; pairs whose estimate lies over five standard
    errors below the threshold are passed over. The others are confirmed on
    their full shingle sets, the likeliest first, unless earlier links already
    join them. With two ``sides``, only pairs across the sides are compared.
    """
    sets = [shingle_set(t, shingle_words) for t in texts]
    signatures = np.stack([minhash.signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    side = np.array(sides)
    share = percent / 100
    least = share - 5 * np.sqrt(share * (1 - share) / signatures.shape[1])
    found = []
    for i in range(len(sets) - 1):
        later = slice(i + 1, None)
        fits = (np.minimum(sizes[i], sizes[later]) * 100 >= percent * np.maximum(sizes[i], sizes[later]))
        if side[0] != side[-1]:
            fits &= side[later] != side[i]
        at = np.flatnonzero(fits) + i + 1
        alike = (signatures[at] == signatures[i]).mean(axis=1)
        keep = alike >= least
        found.append(np.stack([alike[keep], np.full(keep.sum(), i), at[keep]]))
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    pairs = np.concatenate(found, axis=1) if found else np.empty((3, 0))
    order = np.argsort(-pairs[0], kind="stable")
    for i, j in pairs[1:, order].T.astype(int).tolist():
        a, b = root(i), root(j)
        if a != b:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                parent[a] = b
                links.append((classes[i], classes[j]))
    return links


def _linker(shingle_words: int, percent: int, bands: int, rows: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        minhash = MinHash(bands, rows)
        links = []
        for _, family in group.drop_duplicates(["family", "text_class", "side"]).groupby("family", sort=False):
            family = family.sort_values(["side", "text_class"])
            links += link_texts(family.text_class.tolist(), [t.encode() for t in family.text],
                                family.side.tolist(), shingle_words, percent, minhash)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return link


def _dealt(members: DataFrame) -> DataFrame:
    """Deal each family to groups of bounded size in which all its pairs meet.

    A small family goes to one group, together with others. A large one is
    split into blocks, and each pair of blocks is a group of its own.
    """
    bundles = max(1, members.count() // BLOCK_TEXTS)
    blocks = members.groupBy("family").agg(F.expr(
        f"int(greatest(ceil(count(*) / {BLOCK_TEXTS}), ceil(sum(n_shingles) / {BLOCK_SHINGLES})))").alias("n"))
    return (members.join(blocks, "family")
            .selectExpr("*", "int(pmod(xxhash64(text_class), n)) as own", "explode(sequence(0, n - 1)) as other")
            .selectExpr("row_key", "family", "text_class", "int(own > other) as side",
                        f"if(n = 1, pmod(xxhash64(family), {bundles}), "
                        "xxhash64(family, least(own, other), greatest(own, other))) as bundle"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents linked by near-equal texts.

    Two texts are linked when their sets of ``shingle_words``-word shingles have
    ``100 * intersection >= percent * union``. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links, its own included), ``kept`` (is that id its own?) and ``text_class``
    (equal for rows with equal shingle sets).

    Texts without words, and null texts, are linked with nothing. Rows that
    repeat an id are judged each by its own text. A row with a null id can join
    others but never represents them. Other columns are ignored.

    Equal texts count as one throughout. Texts that share a band of MinHash
    values form candidate families; within a family every pair is compared in
    blocks of bounded size, and only links that join something new leave a task,
    so a family of n texts gives fewer than n links per block pair.
    """
    spark = docs.sparkSession
    ship_package(spark)
    staging = Staging(spark, "near-duplicates")
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("row_key"))
    sketches = staging.save(keyed.mapInArrow(
        _sketcher(shingle_words, bands, rows),
        "doc_id long, row_key long, n_shingles long, text_class long, bands array<long>"), "sketches")
    worded = sketches.filter("n_shingles > 0")

    banded = worded.selectExpr("text_class", "explode(bands) as band")
    buckets = staging.save(
        banded.groupBy("band").agg(F.min("text_class").alias("hub"), F.max("text_class").alias("last"))
        .filter("hub != last").select("band", "hub"), "buckets")
    candidates = banded.join(buckets, "band").filter("text_class != hub")
    families = star_components(candidates, "text_class", "hub", staging).toDF("text_class", "family")

    members = staging.save(
        worded.join(broadcast_if_small(families), "text_class").groupBy("family", "text_class")
        .agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles")), "members")
    links = (keyed.select("row_key", "text").join(broadcast_if_small(_dealt(members)), "row_key")
             .groupBy("bundle").applyInPandas(_linker(shingle_words, percent, bands, rows), "a long, b long"))
    linked = star_components(links, "a", "b", staging).toDF("text_class", "root")

    classes = worded.groupBy("text_class").agg(F.min("doc_id").alias("first_id"))
    lowest = linked.join(classes, "text_class").groupBy("root").agg(F.min("first_id").alias("lowest"))
    labels = staging.save(
        classes.join(linked.join(lowest, "root"), "text_class", "left")
        .selectExpr("text_class", "coalesce(lowest, first_id) as component_id"), "labels")
    return (sketches.drop("bands").join(labels, "text_class", "left")
            .selectExpr("doc_id", "n_shingles", "text_class",
                        "if(n_shingles = 0, doc_id, component_id) as component_id")
            .selectExpr("doc_id", "n_shingles", "component_id", "doc_id <=> component_id as kept", "text_class"))
