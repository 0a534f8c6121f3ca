"""Nearest vectors through learnt partitions.

The neighbour graph of a sample is cut into parts of equal size with few
neighbours apart. A linear classifier learns which parts hold the neighbours of a
vector. It assigns every vector to its most probable part, and sends a query to
its several most probable ones, where the query is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.staging import Staging
from comarca.llm.vectors import unit_vectors
from comarca.session import ship_package

PARTS = 64
SAMPLE = 10_000  # vectors that the partitions are learnt from
TRIALS = 500  # queries that tell how many parts to search
NEIGHBOURS = 10  # per vector in the graph
BLOCK, QUERY_BLOCK = 8192, 2048  # vectors and queries compared at once


def neighbour_graph(rows: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """For each unit row the places of its nearest others."""
    count = min(count, len(rows) - 1)
    near = np.empty((len(rows), count), int)
    for start in range(0, len(rows), 1000):
        cosine = rows[start:start + 1000] @ rows.T
        cosine[np.arange(len(cosine)), np.arange(start, start + len(cosine))] = -2
        near[start:start + 1000] = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
    return near


def balanced_parts(near: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size.

    Each part is halved in turn. A random value per vector is averaged over its
    neighbours in the part, again and again, until close vectors have close
    values; the median then cuts where few neighbours are apart.
    """
    count, part, halves = len(near), np.zeros(len(near), int), 1
    rng = np.random.default_rng(1)
    while halves < parts:
        together = (part[near] == part[:, None]).astype(float)
        links = 1 + together.sum(axis=1) + np.bincount(near.ravel(), together.ravel(), count)
        sizes = np.bincount(part, minlength=halves)
        value = rng.normal(size=count)
        for _ in range(rounds):
            value = (value + (together * value[near]).sum(axis=1)
                     + np.bincount(near.ravel(), (together * value[:, None]).ravel(), count)) / links
            value -= (np.bincount(part, value, halves) / np.maximum(sizes, 1))[part]
            value /= np.sqrt(np.bincount(part, value**2, halves) + 1e-300)[part]
        order = np.lexsort((value, part))
        place = np.empty(count, int)
        place[order] = np.arange(count) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = part * 2 + (2 * place >= sizes[part])
        halves *= 2
    return part


class Router:
    """A linear classifier of unit vectors, fitted by gradient descent on shares of parts."""

    def __init__(self, rows: np.ndarray, shares: np.ndarray, epochs: int = 20, batch: int = 256, rate: float = 3e-3):
        rng = np.random.default_rng(2)
        rows = np.hstack([rows * np.sqrt(rows.shape[1]), np.ones((len(rows), 1))])
        weights = np.zeros((rows.shape[1], shares.shape[1]))
        mean, spread, step = np.zeros_like(weights), np.zeros_like(weights), 0
        for epoch in range(epochs):
            for chosen in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                x = rows[chosen]
                guess = np.exp((z := x @ weights) - z.max(axis=1, keepdims=True))
                slope = x.T @ (guess / guess.sum(axis=1, keepdims=True) - shares[chosen]) / len(x)
                step += 1
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope**2 - spread)
                weights -= (rate * (1 - epoch / epochs) * (mean / (1 - 0.9**step))
                            / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8))
        self.weights = weights

    def order(self, rows: np.ndarray) -> np.ndarray:
        """For each unit row all parts, the most probable first."""
        scores = rows @ self.weights[:-1] * np.sqrt(rows.shape[1]) + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")


def fit_router(rows: np.ndarray, parts: int) -> Router:
    near = neighbour_graph(rows)
    part = balanced_parts(near, parts)
    one = np.eye(parts)[part]
    return Router(rows, (one + one[near].sum(axis=1)) / (1 + near.shape[1]))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """The ``k`` nearest of ``rows`` to each query but the query itself: query ids, ids and cosines.

    Candidates come from one matrix product. Its rounding depends on its shape,
    so they are ranked by cosines that are summed anew for each pair.
    """
    cosine = queries @ rows.T
    cosine[query_ids[:, None] == ids[None]] = -2
    least = np.partition(cosine, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -1.5)
    query, row = np.nonzero(cosine >= np.maximum(least - 1e-9, -1.5)[:, None])
    exact = np.concatenate([(queries[query[s:s + 10_000]] * rows[row[s:s + 10_000]]).sum(axis=1)
                            for s in range(0, max(1, len(query)), 10_000)])
    order = np.lexsort((ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[kept]], ids[row[kept]], exact[kept]


def _matched(block: pa.Table, k: int) -> pa.Table:
    ids = block.column("vec_id").to_numpy()
    rows, side = unit_vectors(block.column("v").to_pylist()), block.column("side").to_numpy()
    asked, there = side == 1, side == 0
    found = best_matches(ids[asked], rows[asked], ids[there], rows[there], k) if asked.any() and there.any() else ([],) * 3
    return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                     "score": pa.array(found[2], pa.float64())})


def _nearest(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _compare(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ``vectors(part, vec_id, v)`` of each of ``queries`` in the same part.

    A large part is split into blocks, and each block of queries meets each block of vectors.
    """
    blocks = (vectors.groupBy("part").agg(F.expr(f"int(ceil(count(*) / {BLOCK}))").alias("blocks"))
              .join(queries.groupBy("part").agg(F.expr(f"int(ceil(count(*) / {QUERY_BLOCK}))").alias("query_blocks")), "part"))
    def dealt(df: DataFrame, side: int, own: str, other: str) -> DataFrame:
        return df.join(F.broadcast(blocks), "part").select(
            "part", "vec_id", "v", F.lit(side).alias("side"), F.expr(f"int(pmod(xxhash64(vec_id), {own}))").alias(own),
            F.explode(F.expr(f"sequence(0, {other} - 1)")).alias(other))
    both = dealt(vectors, 0, "blocks", "query_blocks").unionByName(dealt(queries, 1, "query_blocks", "blocks"))
    found = both.groupBy("part", "blocks", "query_blocks").applyInArrow(
        lambda block: _matched(block, k), "query_id long, vec_id long, score double")
    return _nearest(found, k)


def _search(vectors: DataFrame, queries: DataFrame, k: int, parts: int, recall: float, staging: Staging) -> DataFrame:
    """``nearest_vectors`` for vectors of one length, equal ones at most ``k + 1`` times."""
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample = unit_vectors(drawn.column("v").to_pylist())
    while parts > 1 and len(sample) < parts * 2 * NEIGHBOURS:
        parts //= 2
    router = fit_router(sample, parts) if parts > 1 else None

    def route(probes: int):
        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(s, BLOCK) for b in batches for s in range(0, b.num_rows, BLOCK)):
                rows = unit_vectors(batch.column("v").to_pylist())
                order = router.order(rows)[:, :probes] if router else np.zeros((len(rows), 1), int)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("v"), pa.array(order.tolist(), pa.list_(pa.int32()))],
                    names=["vec_id", "v", "parts"])
        return routed

    schema = f"vec_id long, v {dict(vectors.dtypes)['v']}, parts array<int>"
    placed = staging.save(vectors.mapInArrow(route(1), schema).selectExpr("vec_id", "v", "parts[0] as part"), "placed")
    probes = parts
    if router:
        # Some vectors are compared with all others, to see how many parts hold their true neighbours.
        trials = placed.join(F.broadcast(placed.sparkSession.createDataFrame(
            [(i,) for i in drawn.column("vec_id").to_pylist()[:TRIALS]], "vec_id long")), "vec_id")
        true = (_compare(placed.withColumn("part", F.lit(0)), trials.withColumn("part", F.lit(0)), k)
                .join(placed.select("vec_id", "part"), "vec_id").select("query_id", "part")
                .join(trials.selectExpr("vec_id as query_id", "v"), "query_id").toArrow())
        order = router.order(unit_vectors(true.column("v").to_pylist()))
        needed = 1 + (order == true.column("part").to_numpy()[:, None]).argmax(axis=1)
        probes = int(np.quantile(needed, recall, method="higher"))
    asked = staging.save(queries.mapInArrow(route(probes), schema)
                         .selectExpr("vec_id", "v", "explode(parts) as part"), "asked")
    return _compare(placed, asked, k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, parts: int = PARTS, recall: float = 0.96,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine, in double precision.

    ``queries`` has the columns of ``vectors``; a vector with the query's own id
    is no match. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties in order of ids, and all matches if there are fewer than ``k``.

    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do null ids; vectors of different length don't match. Of rows that
    repeat an id, the smallest value counts. Other columns are ignored.

    The ``parts`` (a power of two, fewer for small tables) are learnt from
    ``SAMPLE`` vectors and index all of them. ``TRIALS`` vectors are compared
    with the whole table, and each query searches as many parts as hold the share
    ``recall`` of their true neighbours. Among equal vectors only those with the
    smallest ids can be matches, so a large group of copies is not compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    staging = Staging(spark, "nearest-vectors")

    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
                .filter("vec_id is not null and size(v) > 0 and not exists(v, x -> x is null or isnan(x) "
                        "or abs(x) = double('infinity')) and exists(v, x -> x != 0)")
                .groupBy("vec_id").agg(F.min("v").alias("v")))

    copies = Window.partitionBy("v").orderBy("vec_id")
    indexed = staging.save(usable(vectors).withColumn("copy", F.row_number().over(copies))
                           .filter(F.col("copy") <= k + 1).drop("copy"), "distinct")
    asked = staging.save(usable(queries), "queries")
    found = [_search(indexed.filter(F.size("v") == n), asked.filter(F.size("v") == n), k, parts, recall, staging)
             for (n,) in asked.select(F.size("v")).distinct().collect()]
    result = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for part in found:
        result = result.unionByName(part.select("query_id", "rank", "vec_id", "score"))
    return result
