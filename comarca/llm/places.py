"""Places of rows in an order over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.staging import Staging


def with_places(df: DataFrame, order: list[str], staging: Staging) -> DataFrame:
    """Add ``place``: each row's number, from 0, in ascending order of the columns ``order``.

    Rows are sorted by ranges, so no task holds more than its share however
    often one value of a leading column occurs; only the row counts of the
    ranges meet in one task. Rows equal in all of ``order`` may stand either way.
    """
    ordered = staging.save(df.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("at", F.monotonically_increasing_id()), "ordered")
    # The upper bits of ``at`` number the ranges, the lower 33 the rows of each.
    ranges = ordered.groupBy(F.shiftright("at", 33).alias("range")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (ordered.withColumn("range", F.shiftright("at", 33)).join(F.broadcast(starts), "range")
            .withColumn("place", F.expr("start + at - shiftleft(range, 33)")).drop("range", "start", "at"))
