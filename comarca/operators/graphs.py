"""Connected components of bipartite link tables, as iterated DataFrame joins.

A component is labelled by the smallest id on the *labelled* side.  Each round
propagates labels across the edges in both directions (two joins and two
min-aggregations) and then jumps each label to its own label ("pointer
jumping"), which roughly halves the remaining depth.  The loop stops when no
label changes.  Labels are checkpointed to ``spark.checkpoint.dir`` every round,
so the lineage stays one round long and a lost executor only repeats a round.

Unlabelled nodes with a single neighbour cannot join two labelled nodes, so
their edges are left out of the loop: each such node simply takes its
neighbour's final label.  In the episode graph this drops about half of the
edges from every round.
"""

from __future__ import annotations

import logging
import time
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.session import job_folder

log = logging.getLogger(__name__)


JUMPS_PER_ROUND = 4


def _stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` and read it back: a hard lineage cut that also drops the old plan."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _jump(labels: DataFrame, times: int) -> DataFrame:
    """Replace each label by its own label ``times`` times (pointer jumping).

    Columns other than ``r`` and ``label`` are carried through unchanged.
    """
    carried = [c for c in labels.columns if c not in ("r", "label")]
    out = labels
    for _ in range(times):
        hop = labels.select(F.col("r").alias("label"), F.col("label").alias("hop"))
        out = (out.join(hop, "label", "left")
               .select("r", *carried, F.least("label", F.coalesce("hop", "label")).alias("label")))
    return out


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component labels for both sides of ``edges(left, right)``.

    Returns ``(right_labels, left_labels)`` as ``(<right>, label)`` and
    ``(<left>, label)``, where ``label`` is the smallest ``right`` id in the
    component.
    """
    spark = edges.sparkSession
    work = job_folder(spark, "components")
    pairs = (edges.select(F.col(left).alias("l"), F.col(right).alias("r"))
             .filter(F.col("l").isNotNull() & F.col("r").isNotNull()).distinct())
    # Degree by a partial aggregate joined back, not a window, so a hot left
    # node is pre-counted map-side and its edges can be split by skew handling.
    degree = pairs.groupBy("l").agg(F.count(F.lit(1)).alias("degree"))
    links = _stage(pairs.join(degree, "l"), f"{work}/links")
    every_right = links.select("r").distinct()
    # Only left nodes with two or more neighbours can merge components.
    core = links.filter(F.col("degree") > 1).select("l", "r")
    labels = _stage(core.select("r").distinct().withColumn("label", F.col("r")), f"{work}/labels-0")
    for round_no in count(1):
        started = time.monotonic()
        edge_labels = core.join(labels, "r")
        left_min = edge_labels.groupBy("l").agg(F.min("label").alias("m"))
        # Each edge offers its left node's smallest label to the right node and
        # to that node's current root, so whole trees move at once (hooking).
        offers = edge_labels.join(left_min, "l").select(
            F.explode(F.array("r", "label")).alias("r"), "m")
        spread = offers.groupBy("r").agg(F.min("m").alias("spread"))
        merged = (labels.join(spread, "r", "left")
                  .select("r", F.col("label").alias("old"),
                          F.least("label", F.coalesce("spread", "label")).alias("label")))
        staged = _stage(merged, f"{work}/merged-{round_no}")
        # The round's starting label rides along, so counting changes is a scan.
        jumped = _stage(_jump(staged, JUMPS_PER_ROUND), f"{work}/round-{round_no}")
        changed = jumped.filter(F.col("label") != F.col("old")).count()
        jumped = jumped.select("r", "label")
        log.info("components round %d: %d labels changed in %.1fs", round_no, changed,
                 time.monotonic() - started)
        labels = jumped
        if changed == 0:
            break
    # Right nodes reached only through single-neighbour left nodes are their own component.
    labels = (every_right.join(labels, "r", "left")
              .select("r", F.coalesce("label", "r").alias("label")))
    labels = _stage(labels, f"{work}/labels")
    left_labels = links.join(labels, "r").groupBy("l").agg(F.min("label").alias("label"))
    return (labels.withColumnRenamed("r", right),
            left_labels.withColumnRenamed("l", left))


def linked_case_groups(episodes: DataFrame) -> DataFrame:
    """Each person's group of people and cases linked through shared episodes."""
    cases, people = bipartite_components(episodes.select("person_id", "case_id"),
                                         "person_id", "case_id")
    sizes_people = people.groupBy("label").agg(F.count(F.lit(1)).alias("group_people"))
    sizes_cases = cases.groupBy("label").agg(F.count(F.lit(1)).alias("group_cases"))
    # Sizes are stored first: one join of plain tables, which Spark can split where one group is huge.
    sizes = _stage(sizes_people.join(sizes_cases, "label"),
                   f"{job_folder(episodes.sparkSession, 'components')}/sizes")
    return (people.join(sizes, "label")
            .select("person_id", F.col("label").alias("group_id"), "group_people", "group_cases"))


def professional_teams(contacts: DataFrame) -> DataFrame:
    """Teams of professionals linked by shared high-profile case visits."""
    ccp = contacts.filter(F.col("service") == "CCP")
    members, _ = bipartite_components(ccp.select("contact_id", "professional_id"),
                                      "contact_id", "professional_id")
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("team_size"))
    cases = (ccp.filter(F.col("case_id").isNotNull()).select("professional_id", "case_id")
             .join(members, "professional_id")
             .groupBy("label").agg(F.count_distinct("case_id").alias("team_cases")))
    sizes = _stage(sizes.join(cases, "label", "left"),
                   f"{job_folder(contacts.sparkSession, 'components')}/sizes")
    return (members.join(sizes, "label")
            .select("professional_id", F.col("label").alias("team_id"), "team_size",
                    F.coalesce("team_cases", F.lit(0)).alias("team_cases")))
