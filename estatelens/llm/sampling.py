"""Samples of labelled rows that models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPARE = 100


def drawn(rows: DataFrame, group: str, size: int) -> DataFrame:
    """``size`` rows of each group (all, if it has fewer), chosen by a hash of ``key`` and numbered by ``turn``.

    Groups are few.  Each is thinned out to about twice the size before its
    rows meet in one task, so the task stays small however large the group is.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_size"))
    draw = F.xxhash64("key")
    place = (draw / F.lit(2.0 ** 64) + 0.5) * F.col("_size")
    turn = F.row_number().over(Window.partitionBy(group).orderBy(draw, "key"))
    return (rows.join(F.broadcast(sizes), group).where(place <= 2 * size + SPARE).drop("_size")
            .withColumn("turn", turn).where(F.col("turn") <= size))
