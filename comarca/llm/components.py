"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comarca.llm.staging import Staging


def _is_stars(edges: DataFrame) -> bool:
    """Does every larger end ``u`` have one link, to a node that has no smaller neighbour?"""
    ends = edges.selectExpr("stack(2, u, 1, v, 0) as (node, larger)")
    return ends.groupBy("node").agg({"larger": "sum", "*": "count"}).filter(
        "`sum(larger)` > 1 or (`sum(larger)` = 1 and `count(1)` > 1)").isEmpty()


def star_components(links: DataFrame, a: str, b: str, staging: Staging) -> DataFrame:
    """Components by alternating large-star and small-star steps.

    ``links`` holds undirected links between the values of columns ``a`` and
    ``b``. Returns ``(node, root)`` for every linked node, where ``root`` is the
    smallest node that it can reach. Nulls and links of a node with itself are
    ignored; an empty table gives an empty result.

    A large-star step ties every larger neighbour of a node to the smallest
    node next to it; a small-star step does the same for the smaller
    neighbours. Both keep components whole, and the links end as one star per
    component after a number of rounds that grows with the logarithm of the
    longest path. Only nodes with a smaller neighbour hand links on; they are
    stored first, so that Spark can split the links of a hub over many tasks.
    """
    edges = staging.save(links.selectExpr(f"greatest({a}, {b}) as u", f"least({a}, {b}) as v")
                         .filter(f"u != v and {a} is not null and {b} is not null").distinct(), "links")
    while not _is_stars(edges):
        lowest = staging.save(edges.groupBy("u").agg({"v": "min"}).toDF("v", "low"), "lowest")
        large = (edges.join(lowest, "v", "left")
                 .selectExpr("u", "coalesce(low, v) as v").distinct())
        low = large.groupBy("u").agg({"v": "min"}).toDF("u", "low")
        small = (large.join(low, "u").selectExpr("stack(2, u, low, v, low) as (u, v)")
                 .filter("u != v").distinct())
        finished = edges, lowest
        edges = staging.save(small, "stars")
        staging.drop(*finished)
    return edges.toDF("node", "root").union(edges.select("v", "v").distinct())


def union_find(links: DataFrame, a: str, b: str, staging: Staging) -> DataFrame:
    """Components by a distributed union-find.

    Takes and returns what ``star_components`` does. Each round, every root
    with a link to a smaller root is hung below the smallest one, the trees are
    flattened by pointer jumping, and links are rewritten to join roots; links
    within a tree disappear. Every tree with a smaller neighbour merges, so the
    number of trees at least halves from round to round.
    """
    open_links = staging.save(links.selectExpr(f"greatest({a}, {b}) as u", f"least({a}, {b}) as v")
                              .filter(f"u != v and {a} is not null and {b} is not null").distinct(), "links")
    parents = staging.save(open_links.selectExpr("stack(2, u, v) as node").distinct()
                           .selectExpr("node", "node as root"), "nodes")
    while not open_links.isEmpty():
        hung = staging.save(open_links.groupBy("u").agg({"v": "min"}).toDF("root", "up"), "hung")
        while not (above := hung.toDF("up", "top")).join(hung, "up", "left_semi").isEmpty():
            higher = staging.save(hung.join(above, "up", "left").selectExpr("root", "coalesce(top, up) as up"), "flat")
            staging.drop(hung)
            hung = higher
        moved = staging.save(parents.join(hung, "root", "left")
                             .selectExpr("node", "coalesce(up, root) as root"), "parents")
        staging.drop(parents)
        parents = moved
        ends = (open_links.join(hung.toDF("u", "top_u"), "u", "left").join(hung.toDF("v", "top_v"), "v", "left")
                .selectExpr("coalesce(top_u, u) as x", "coalesce(top_v, v) as y"))
        left = staging.save(ends.filter("x != y").selectExpr("greatest(x, y) as u", "least(x, y) as v")
                            .distinct(), "links")
        staging.drop(open_links, hung)
        open_links = left
    return parents
