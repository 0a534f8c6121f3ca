"""Near-duplicate vectors through an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.components import star_components
from comarca.llm.staging import Staging
from comarca.session import ship_package

# Vectors that fit the codebooks, queries that set how far to search, vectors compared at once.
SAMPLE, QUERIES, BLOCK = 10_000, 5000, 1000
FEW = 100  # with fewer linked queries than this, made-up partners also set how far to search
CELL_VECTORS = 200  # aimed at per cell of the grid
STEPS = 4  # per doubling of the number of cells, in which ranks are counted


def unit_vectors(values: list) -> np.ndarray:
    """Rows of length 1 in double precision; all NaN where a vector has no direction."""
    width = max((len(v) for v in values if v is not None), default=0)
    rows = np.full((len(values), width), np.nan)
    for i, v in enumerate(values):
        if v is not None and len(v) == width:
            rows[i] = np.array(v, float)
    with np.errstate(all="ignore"):
        rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)  # huge components would overflow
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[~np.isfinite(rows).all(axis=1)] = np.nan
    return rows


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """``unit_vectors`` for lists of one length that all have a direction."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of the rows by Lloyd's method."""
    rng = np.random.default_rng(1)
    centres = rows[rng.choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(rounds):
        near = nearest(rows, centres)
        centres = np.stack([rows[near == c].mean(axis=0) for c in np.unique(near)])
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def unlinked(rows: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of which no two are linked: the first of each group of near copies."""
    kept = np.ones(len(rows), bool)
    for i in range(len(rows)):
        if kept[i]:
            kept[i + 1:] &= rows[i + 1:] @ rows[i] < cosine
    return rows[kept]


def partners(rows: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit row another one in a random direction, at exactly ``cosine``."""
    aside = np.random.default_rng(2).normal(size=rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return cosine * rows + np.sqrt(max(0.0, 1 - cosine**2)) * aside


class Grid:
    """Cells made of one centre for each half of a vector."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.halves = (first, second)

    def gaps(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances from the halves of each row to all centres."""
        cut = self.halves[0].shape[1]
        return tuple(((h**2).sum(axis=1) - 2 * part @ h.T + (part**2).sum(axis=1, keepdims=True))
                     for h, part in zip(self.halves, (rows[:, :cut], rows[:, cut:])))

    def cell(self, gaps: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return gaps[0].argmin(axis=1) * len(self.halves[1]) + gaps[1].argmin(axis=1)

    def gap(self, gaps: tuple[np.ndarray, np.ndarray], rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How far given rows lie from given cells."""
        n = len(self.halves[1])
        return gaps[0][rows, cells // n] + gaps[1][rows, cells % n]

    def ranks(self, gaps: tuple[np.ndarray, np.ndarray], rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells are nearer to a row than a given one."""
        least = self.gap(gaps, rows, cells)
        return np.array([np.searchsorted(np.sort(gaps[1][i]), g - gaps[0][i] - 1e-12).sum() for i, g in zip(rows, least)], int)

    def visit(self, first: np.ndarray, second: np.ndarray, count: int) -> tuple[list[int], float]:
        """The ``count`` cells nearest to a vector, and the distance of the last: a multi-sequence traversal.

        ``first`` and ``second`` are its distances to the centres of either half.
        """
        order_a, order_b = first.argsort(kind="stable"), second.argsort(kind="stable")
        a, b = first[order_a].tolist(), second[order_b].tolist()
        queue, found, gap = [(a[0] + b[0], 0, 0)], [], 0.0
        while queue and len(found) < count:
            gap, x, y = heapq.heappop(queue)
            found.append(int(order_a[x] * len(b) + order_b[y]))
            # Each cell is reached once: along a row, and from a row's start to the next row.
            if y + 1 < len(b):
                heapq.heappush(queue, (a[x] + b[y + 1], x, y + 1))
            if y == 0 and x + 1 < len(a):
                heapq.heappush(queue, (a[x + 1] + b[0], x + 1, 0))
        return found, gap


def linked(alike: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """For each linked vector of a block, its links and the smallest id it reaches in the block.

    ``alike`` tells which vectors of the ids ``left`` are linked with which of ``right``.
    """
    far = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        low_b = np.minimum(b, np.where(alike, a[:, None], far).min(axis=0, initial=far))
        low_a = np.minimum(a, np.where(alike, low_b[None], far).min(axis=1, initial=far))
        if (low_a == a).all() and (low_b == b).all():
            break
        a, b = low_a, low_b
    links = np.concatenate([alike.sum(axis=1), alike.sum(axis=0)])
    found = links > 0
    return pa.table({"vec_id": np.concatenate([left, right])[found], "links": links[found].astype(np.int64),
                     "root": np.concatenate([a, b])[found]})


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.999,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (is it its own?). Vectors that are null, zero, or hold a null or
    non-finite component link with nothing; so do null ids. Vectors link only
    with others of their length. Rows that repeat an id count as one vector, that
    of the smallest value.

    Codebooks for the vectors' halves are fitted on ``SAMPLE`` rows; their
    product is a grid of cells that indexes every row. Each vector is compared
    with those in the cells nearest to it. How many cells that takes is learnt
    from up to ``QUERIES`` rows, one of each group of near copies, compared with
    all others: as many as find the share ``recall`` of their links, from either
    end. Every query weighs the same and equal vectors count once, so a large
    group does not hide the links of others. If fewer than ``FEW`` queries have
    links, partners made up at the least cosine count as well. Comparisons run in
    blocks of bounded size, which return counts and one root per vector, never
    pairs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    staging = Staging(spark, "near-vectors")
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
    usable = staging.save(
        source.filter("vec_id is not null and size(v) > 0 and not exists(v, x -> x is null or isnan(x) "
                      "or abs(x) = double('infinity')) and exists(v, x -> x != 0)")
        .groupBy("vec_id").agg(F.min("v").alias("v")), "usable")
    links = spark.createDataFrame([], "vec_id long, links long, root long")
    for (width,) in usable.select(F.size("v")).distinct().collect():
        links = links.unionByName(_links(usable.filter(F.size("v") == width), cosine, recall, staging))
    groups = star_components(links, "vec_id", "root", staging).toDF("vec_id", "component_id")
    labels = links.groupBy("vec_id").agg(F.sum("links").alias("n_links")).join(groups, "vec_id")
    return (source.select("vec_id").join(labels, "vec_id", "left")
            .selectExpr("vec_id", "coalesce(n_links, 0L) as n_links", "coalesce(component_id, vec_id) as component_id",
                        "coalesce(component_id = vec_id, true) as kept"))


def _links(usable: DataFrame, cosine: float, recall: float, staging: Staging) -> DataFrame:
    """Counts of links, and a root within reach, of vectors of one length, in parts to be summed."""
    sample = unit_rows(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().column("v"))
    size = max(1, int(np.sqrt(usable.count() / CELL_VECTORS)))
    cut = max(1, sample.shape[1] // 2)
    grid = Grid(codebook(sample[:, :cut], size), codebook(sample[:, cut:], size))
    queries = unlinked(sample[:QUERIES], cosine)
    query_gaps = grid.gaps(queries)
    query_cells = grid.cell(query_gaps)
    kind = dict(usable.dtypes)["v"]

    def nearer(gaps, cells, rows, query):
        """Steps in the number of cells to visit until one end of a pair finds the other."""
        ranks = np.minimum(grid.ranks(gaps, rows, query_cells[query]), grid.ranks(query_gaps, query, cells[rows]))
        return np.ceil(STEPS * np.log2(ranks + 1)).astype(int)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, BLOCK) for b in batches for start in range(0, b.num_rows, BLOCK)):
            rows = unit_rows(batch.column("v"))
            gaps = grid.gaps(rows)
            cells, near = grid.cell(gaps), rows @ queries.T
            # Vectors equal to the query, itself among them, are in its cell and tell nothing.
            row, query = np.nonzero((near >= cosine) & (near < 1 - 1e-12))
            steps = [[] for _ in range(len(rows))]
            for i, q, step in zip(row.tolist(), query.tolist(), nearer(gaps, cells, row, query).tolist()):
                steps[i].append(q * 1000 + step)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(cells, pa.int64()), pa.array(steps, pa.list_(pa.int32()))],
                names=["vec_id", "v", "cell", "steps"])

    placed = staging.save(usable.mapInArrow(place, f"vec_id long, v {kind}, cell long, steps array<int>"), "placed")
    found = (placed.selectExpr("explode(steps) as step", "xxhash64(v) as value").distinct()
             .groupBy("step").count().toPandas())
    found["query"], found["step"] = found.step // 1000, found.step % 1000
    found["weight"] = found["count"] / found.groupby("query")["count"].transform("sum")
    found = found.sort_values("step")
    share = found.weight.cumsum() / max(1, found.weight.sum())
    step = int(found.step[share >= min(recall, share.max())].min()) if len(found) else 0
    if found["query"].nunique() < FEW:
        made_up = grid.gaps(partners(sample, cosine))
        own, each = grid.gaps(sample), np.arange(len(sample))
        ranks = np.minimum(grid.ranks(own, each, grid.cell(made_up)), grid.ranks(made_up, each, grid.cell(own)))
        step = max(step, int(np.ceil(STEPS * np.log2(np.quantile(ranks, recall, method="higher") + 1))))
    count = int(np.ceil(2 ** (step / STEPS)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, BLOCK) for b in batches for start in range(0, b.num_rows, BLOCK)):
            gaps = grid.gaps(unit_rows(batch.column("v")))
            visits = [grid.visit(a, b, count) for a, b in zip(*gaps)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), batch.column("cell"),
                 pa.array([cells for cells, _ in visits], pa.list_(pa.int64())), pa.array([gap for _, gap in visits], pa.float64())],
                names=["vec_id", "v", "own", "cells", "reach"])

    # A resident is at home in a cell, a visitor comes from another one.
    stays = (placed.select("vec_id", "v", "cell").mapInArrow(visit, f"vec_id long, v {kind}, own long, cells array<long>, reach double")
             .selectExpr("vec_id", "v", "own", "reach", "explode(cells) as cell")
             .withColumn("visits", F.expr("cell != own")))
    stays = staging.save(stays, "stays")
    blocks = stays.groupBy("cell").agg(F.expr(f"int(ceil(count_if(not visits) / {BLOCK}))").alias("homes"),
                                       F.expr(f"int(ceil(count_if(visits) / {BLOCK}))").alias("guests"))
    # Residents meet all others of their cell, block by block, and each block of visitors meets each of residents.
    meetings = (stays.join(blocks, "cell").withColumn("home", F.expr("int(pmod(xxhash64(vec_id), greatest(homes, 1)))"))
                .withColumn("guest", F.expr("int(pmod(xxhash64(vec_id), greatest(guests, 1)))"))
                .selectExpr("vec_id", "v", "own", "reach", "cell", """inline(if(visits,
                    transform(filter(sequence(0, homes), x -> x < homes), x -> struct(true as mixed, guest as i, x as j, 1 as side)),
                    concat(transform(filter(sequence(0, guests), x -> x < guests), x -> struct(true as mixed, x as i, home as j, 0 as side)),
                           transform(sequence(0, homes - 1), x -> struct(false as mixed, least(x, home) as i, greatest(x, home) as j,
                                                                        int(x < home) as side)))))"""))

    def compare(block: pa.Table) -> pa.Table:
        ids, side = block.column("vec_id").to_numpy(), block.column("side").to_numpy()
        rows, mixed = unit_rows(block.column("v")), block.column("mixed")[0].as_py()
        if not mixed and block.column("i")[0] == block.column("j")[0]:  # one block of residents with itself
            alike = np.triu(rows @ rows.T >= cosine, 1)
            return linked(alike, ids, ids)
        left, right = np.flatnonzero(side == 1), np.flatnonzero(side == 0)
        alike = rows[left] @ rows[right].T >= cosine
        if mixed:
            # If the resident also visits the visitor's cell, the pair counts only where the visitor has the larger id.
            a, b = np.nonzero(alike)
            own, reach = block.column("own").to_numpy(), block.column("reach").to_numpy()
            back = grid.gap(grid.gaps(rows[right]), b, own[left[a]]) <= reach[right[b]] + 1e-9
            alike[a, b] = ~back | (ids[left[a]] > ids[right[b]])
        return linked(alike, ids[left], ids[right])

    return staging.save(meetings.groupBy("cell", "mixed", "i", "j").applyInArrow(compare, "vec_id long, links long, root long"), "links")
