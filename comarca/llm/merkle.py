"""A Merkle tree over the records of a dataset, with a proof for every record.

Records are appended in order. An append joins complete subtrees of equal height,
and each time a subtree gets its sibling, the proofs of all records below grow by
one digest. Blocks of records are appended in parallel tasks; the roots of the
blocks are then appended to a tree above in the same way, and so on.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.places import with_places
from comarca.llm.staging import Staging
from comarca.operators.joins import broadcast_if_small
from comarca.session import ship_package

LEVELS = 10  # of the tree that one task builds, over up to 2**LEVELS records


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of all values, each after its length in bytes, so that no two records are written alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


class GrowingTree:
    """A tree that grows by appended digests; each gets a witness, its path to the root.

    A witness lists a step per level: ``>`` and the digest of the sibling to the
    right, ``<`` and that of the one to the left, or nothing where there is none.
    """

    def __init__(self):
        self._open: list[tuple[int, str, list[list[str]]]] = []  # height, digest, witnesses below

    def append(self, leaf: str) -> list[str]:
        witness: list[str] = []
        self._push(0, leaf, [witness])
        return witness

    def _push(self, height: int, node: str, below: list[list[str]]) -> None:
        while self._open and self._open[-1][0] == height:
            _, left, left_below = self._open.pop()
            for witness in left_below:
                witness.append(">" + node)
            for witness in below:
                witness.append("<" + left)
            height, node, below = height + 1, digest(left + node), left_below + below
        self._open.append((height, node, below))

    def close(self, height: int | None = None) -> str:
        """The root, once no digest follows; at least ``height`` levels above the leaves, if given."""
        while len(self._open) > 1 or self._open[0][0] < (height or 0):
            low, node, below = self._open.pop()
            for witness in below:
                witness.append("")
            self._push(low + 1, digest(node), below)
        return self._open[0][1]


def _grow(block: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("place")
    tree = GrowingTree()
    witnesses = [tree.append(leaf) for leaf in block.column("leaf").to_pylist()]
    top = tree.close(levels if block.column("size")[0].as_py() > 2**levels else None)
    return (block.append_column("witness", pa.array(witnesses, pa.list_(pa.string())))
            .append_column("top", pa.array([top] * len(witnesses), pa.string())))


def _with_witnesses(leaves: DataFrame, levels: int, staging: Staging) -> DataFrame:
    """Add ``witness`` and ``top``, the root, to ``leaves(tree, place, size, leaf, ...)``.

    ``place`` counts the leaves of a tree from 0 and ``size`` is their number.
    """
    block = 2**levels
    schema = f"{', '.join(f'`{c}` {t}' for c, t in leaves.dtypes)}, witness array<string>, top string"
    grown = staging.save(leaves.groupBy("tree", F.expr(f"place div {block}")).applyInArrow(
        lambda rows: _grow(rows, levels), schema), "witnesses")
    tops = grown.filter(f"size > {block} and place % {block} = 0").selectExpr(
        "tree", f"place div {block} as place", f"bigint(ceil(size / {block})) as size", "top as leaf")
    if tops.isEmpty():
        return grown
    above = _with_witnesses(tops, levels, staging).selectExpr(
        "tree", "place as block", "witness as witness_above", "top as top_above")
    return (grown.withColumn("block", F.expr(f"if(size > {block}, place div {block}, null)"))
            .join(broadcast_if_small(above), ["tree", "block"], "left")
            .withColumns({"witness": F.expr("concat(witness, coalesce(witness_above, array()))"),
                          "top": F.coalesce("top_above", "top")})
            .drop("block", "witness_above", "top_above"))


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a record's digest leads to along a witness."""
    def step(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.concat(F.when(sibling.startswith("<"), other).otherwise(""), node,
                               F.when(sibling.startswith(">"), other).otherwise("")), 256)
    return F.aggregate(witness, leaf, step)


def witness_digest(witness: Column) -> Column:
    """One SHA-256 over the siblings of a witness, from the record to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.substring(s, 2, 64)), ""), 256)


def merkle_manifest(records: DataFrame, columns: list[str], tree_col: str = "lang", id_col: str = "doc_id",
                    keep: list[str] = (), levels: int = LEVELS) -> DataFrame:
    """The Merkle tree of a dataset: a digest and a witness for every record.

    Records with equal ``tree_col`` form a tree, in ascending order of
    ``id_col``; the roots of these trees, in order of that value's bytes, are
    the leaves of a tree on top. Nulls come first in both. At each level two
    nodes following each other are hashed into one, and a last odd one alone.

    Returns per record the columns ``keep``, ``id_col``, ``leaf`` (the digest of
    the values of ``columns``), ``subroot``, ``root`` and ``witness``, which
    ``fold`` leads from the leaf to the root. Rows that repeat an id stand in
    order of their digests, and equal rows are leaves of their own. An empty
    table gives no rows. A task builds ``levels`` levels of a tree at a time.
    """
    spark = records.sparkSession
    ship_package(spark)
    staging = Staging(spark, "merkle")
    # Trees in order of their names; null has no letter in front and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    kept = F.struct(F.col(id_col), *[F.col(c) for c in keep if c != id_col])
    leaves = staging.save(records.select(tree.alias("tree"), kept.alias("record"),
                                         record_digest(*columns).alias("leaf"))
                          .withColumn("row", F.monotonically_increasing_id()), "leaves")
    placed = with_places(leaves.withColumn("id", F.col(f"record.{id_col}")), ["tree", "id", "leaf", "row"],
                         staging).select("tree", "place", "record", "leaf")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    placed = placed.join(broadcast_if_small(staging.save(trees, "trees")), "tree").selectExpr(
        "tree", "place - first as place", "size", "leaf", "record")
    grown = _with_witnesses(placed, levels, staging)
    roots = grown.filter("place = 0").selectExpr("tree as name", "top as leaf")
    roots = staging.save(with_places(roots, ["name"], staging), "roots")
    on_top = _with_witnesses(roots.selectExpr("'' as tree", "place", f"{roots.count()}L as size", "leaf", "name"),
                             levels, staging)
    on_top = on_top.selectExpr("name as tree", "witness as witness_on_top", "top as root")
    return grown.join(broadcast_if_small(on_top), "tree").selectExpr(
        "record.*", "leaf", "top as subroot", "root", "concat(witness, witness_on_top) as witness")
