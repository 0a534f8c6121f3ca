"""The trie of conversations that begin with the same turns.

Conversations are sorted by their turns, so that those sharing a prefix are
neighbours. Two neighbours are linked at the depth up to which they agree, and
joining the links from the deepest to the shallowest builds the trie bottom-up:
every merge of two groups is a branching node. Blocks of neighbours are joined in
parallel tasks; nodes that reach over the edge of a block are then merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.places import with_places
from comarca.llm.staging import Staging
from comarca.operators.joins import broadcast_if_small
from comarca.session import ship_package

BLOCK = 1024  # conversations joined in one go
WIDTH = 16  # bytes that stand for a turn

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, ends string, node binary, parent binary, block long")


def agreement(a: bytes, b: bytes) -> int:
    """How many turns two conversations share from the start."""
    most = min(len(a), len(b)) // WIDTH
    if a[:most * WIDTH] == b[:most * WIDTH]:
        return most
    return next(d for d in range(most) if a[d * WIDTH:(d + 1) * WIDTH] != b[d * WIDTH:(d + 1) * WIDTH])


def prefix_names(turns: bytes, depth: int) -> list[bytes]:
    """A name for each prefix of up to ``depth`` turns, the same in every block."""
    names = [b"\0" * WIDTH]
    for d in range(depth):
        names.append(hashlib.blake2b(names[-1] + turns[d * WIDTH:(d + 1) * WIDTH], digest_size=WIDTH).digest())
    return names


@dataclass
class Group:
    """Neighbouring conversations that share ``depth`` turns; the node there is not written yet."""
    first: int
    last: int
    depth: int
    lowest: int
    leaves: int
    convs: int = 1
    saved: int = 0
    children: int = 0
    below: list[int] = field(default_factory=list)  # written nodes whose parent is this one

    def absorb(self, other: Group) -> None:
        self.last = other.last
        self.lowest = min(self.lowest, other.lowest)
        self.leaves += other.leaves
        self.convs += other.convs
        self.saved += other.saved
        self.children += other.children
        self.below += other.below


def trie_nodes(ids: list[int], turns: list[bytes], tokens: list[list[int]],
               before: bytes | None, after: bytes | None, block: int) -> list[list]:
    """The nodes of a block of sorted conversations, as rows of ``NODES``.

    ``before`` and ``after`` are the neighbours outside. A node that one of them
    shares is named and holds only this block's part of its figures. It counts
    as a child, and its own tokens as saved, in the block where it begins.
    """
    shared = [agreement(a, b) for a, b in zip(turns, turns[1:])]
    left = -1 if before is None else agreement(before, turns[0])
    right = -1 if after is None else agreement(turns[-1], after)
    left_names, right_names = prefix_names(turns[0], left), prefix_names(turns[-1], right)
    last = len(ids) - 1
    # A conversation ends in a node without children if the next one doesn't go on from there.
    groups = [Group(i, i, len(t) // WIDTH, c, int(d < len(t) // WIDTH))
              for i, (c, t, d) in enumerate(zip(ids, turns, [*shared, right]))]
    nodes: list[list] = []

    def write(group: Group, depth: int) -> None:
        """Write the group's nodes that are deeper than ``depth``."""
        while group.depth > depth:
            d = group.depth
            begun = group.first == 0 and d <= left
            name = (left_names[d] if begun else
                    right_names[d] if group.last == last and d <= right else None)
            own = tokens[group.first][d - 1] if d else 0
            group.saved += group.convs * own - (0 if begun else own)
            end = group.first
            while end <= group.last and len(turns[end]) == d * WIDTH:
                end += 1
            ends = ",".join(map(str, ids[group.first:end]))
            for child in group.below:
                nodes[child][2], nodes[child][10] = (group.lowest, None) if name is None else (None, name)
            nodes.append([group.lowest, d, None, group.convs, group.children, group.leaves, group.saved,
                          hashlib.sha256(ends.encode()).hexdigest() if name is None else None,
                          None if name is None else ends, name, None, block])
            group.below, group.children, group.depth = [len(nodes) - 1], int(not begun), d - 1

    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in sorted(range(last), key=lambda i: -shared[i]):
        a, b = find(i), i + 1  # the group to the right still begins at i + 1
        for group in (groups[a], groups[b]):
            write(group, shared[i])
        groups[a].absorb(groups[b])
        root[b] = a
    write(groups[0], -1)
    return nodes


def _block_nodes(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    side, turns = rows.column("side").to_pylist(), rows.column("turns").to_pylist()
    own = [i for i, s in enumerate(side) if s == 0]
    nodes = [] if not own else trie_nodes(
        [rows.column("conv_id")[i].as_py() for i in own], [turns[i] for i in own],
        [rows.column("tokens")[i].as_py() for i in own],
        turns[0] if side[0] < 0 else None, turns[-1] if side[-1] > 0 else None, rows.column("block")[0].as_py())
    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                        for name, kind in (c.split() for c in NODES.split(", "))])
    return pa.Table.from_pylist([dict(zip(schema.names, n)) for n in nodes], schema)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined lists, which follow each other in order."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [hashed.hexdigest()]})

    node, hashed = None, None
    for batch in batches:
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                if node is not None:
                    yield row()
                node, hashed = name, hashlib.sha256(ends.encode())
            else:
                hashed.update(b"," + ends.encode())
    if node is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations, as the nodes of a trie.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. A conversation
    is its turns in ascending order, null first, ties by role and text; a null
    role or text counts as empty, and rows without ``conv_id`` are left out.
    ``conversations``, if given, lists the ``conv_id`` of those to take, also of
    ones without any turn.

    Returns one row per node, the sequence of the first ``depth`` turns of its
    member conversations: ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (that of the node one turn shorter; null at the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children
    in its subtree, itself included), ``saved_tokens`` (bytes that need no second
    reading: over the subtree, those of a node's last turn for all members but
    one) and ``ends_sha256`` (of the ascending, comma-joined ids of members that
    end here). Without conversations there are no nodes.

    A conversation is held as 16 bytes a turn; no task holds more than a block
    of them. Turns are compared by 128-bit hashes.
    """
    spark = turns.sparkSession
    ship_package(spark)
    staging = Staging(spark, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").isNotNull(), "turn", role, F.md5(F.concat_ws(":", F.octet_length(role), role, text)).alias("name"),
        F.octet_length(text).cast("long").alias("tokens")).alias("t"), F.lit(conversations is None).alias("listed"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(True).alias("listed")), allowMissingColumns=True)
    sequences = (rows.filter("conv_id is not null").groupBy("conv_id")
                 .agg(F.sort_array(F.collect_list("t")).alias("ts"), F.max("listed").alias("listed")).filter("listed")
                 .selectExpr("bigint(conv_id) as conv_id", "unhex(array_join(ts.name, '')) as turns", "ts.tokens as tokens"))
    # The first and the last of a block also go to the block beside it.
    sides = F.expr(f"""filter(array(
        struct(place div {BLOCK} as block, 0 as side),
        struct(if(place % {BLOCK} = 0, place div {BLOCK} - 1, -1) as block, 1 as side),
        struct(if(place % {BLOCK} = {BLOCK - 1}, place div {BLOCK} + 1, -1) as block, -1 as side)), x -> x.block >= 0)""")
    dealt = (with_places(staging.save(sequences, "sequences"), ["turns", "conv_id"], staging)
             .select("conv_id", "turns", "tokens", "place", F.inline(sides)))
    nodes = staging.save(dealt.groupBy("block").applyInArrow(_block_nodes, NODES), "nodes")

    parts = nodes.filter("node is not null")
    hashed = (parts.filter("ends != ''").select("node", "block", "ends").repartition("node")
              .sortWithinPartitions("node", "block").drop("block").mapInArrow(_hash_lists, "node binary, ends_sha256 string"))
    merged = staging.save(
        parts.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        .join(hashed, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "merged")
    parents = merged.selectExpr("node as parent", "conv_id as merged_parent")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return (nodes.filter("node is null").select(*columns, "parent")
            .unionByName(merged.drop("node"), allowMissingColumns=True)
            .join(broadcast_if_small(parents), "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_parent")).select(*columns))
