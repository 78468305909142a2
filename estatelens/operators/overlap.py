"""How much of one layer's polygons lies in another's, as a join of trapezoids.

Each polygon becomes rows of trapezoids, whose number grows with its vertices.
Rows of both layers meet in grid cells, and Spark adds up the areas that each
two of them share, so no task holds two whole polygons.
"""

from __future__ import annotations

from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.geometry import wkb
from estatelens.geometry.trapezoids import trapezoids
from estatelens.operators.spatial import single_srid

SIDES = ("x1", "x2", "low1", "low2", "high1", "high2")
LEAST_SHARE = 1e-6


def pieces(layer: DataFrame, key: str) -> DataFrame:
    """One row (key, piece) per trapezoid of each polygon in ``geometry``."""
    @F.pandas_udf(f"array<struct<{','.join(f'{side}:double' for side in SIDES)}>>")
    def cut(geometry: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(SIDES, row)) for row in trapezoids(wkb.read(g)[1]).tolist()] if g is not None else []
                          for g in geometry], dtype=object)

    return layer.select(key, F.explode(cut("geometry")).alias("piece"))


def piece_area(piece: str) -> Column:
    side = lambda name: F.col(f"{piece}.{name}")
    return (side("x2") - side("x1")) * (side("high1") - side("low1") + side("high2") - side("low2")) / 2


def in_cells(rows: DataFrame, piece: str, cell: float) -> DataFrame:
    """Each row once for every grid cell (cx, cy) that its piece's box touches."""
    side = lambda name: F.col(f"{piece}.{name}")
    numbers = lambda low, high: F.sequence(F.floor(low / cell), F.floor(high / cell))
    return (rows.withColumns({f"{piece}_bottom": F.least(side("low1"), side("low2")), f"{piece}_top": F.greatest(side("high1"), side("high2"))})
            .withColumn("cx", F.explode(numbers(side("x1"), side("x2"))))
            .withColumn("cy", F.explode(numbers(F.col(f"{piece}_bottom"), F.col(f"{piece}_top")))))


def with_shared_area(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``shared``, the area that two pieces have in common.

    Between the places where their edges cross, the height of the common part
    changes evenly; places are counted from 0 to 1 along the common width.
    """
    side = lambda piece, name: F.col(f"{piece}.{name}")
    left, right = F.greatest(side(a, "x1"), side(b, "x1")), F.least(side(a, "x2"), side(b, "x2"))
    lines = {}
    for piece in (a, b):
        for edge in ("low", "high"):
            first, last = side(piece, f"{edge}1"), side(piece, f"{edge}2")
            at = lambda x: first + (last - first) * (x - side(piece, "x1")) / (side(piece, "x2") - side(piece, "x1"))
            lines |= {f"{piece}_{edge}_from": at(F.col("left")), f"{piece}_{edge}_to": at(F.col("right"))}
    pairs = pairs.withColumns({"left": left, "right": right}).withColumns(lines)

    def crossing(one: str, other: str) -> Column:
        begin, end = F.col(f"{one}_from") - F.col(f"{other}_from"), F.col(f"{one}_to") - F.col(f"{other}_to")
        return F.when(begin * end < 0, begin / (begin - end)).otherwise(0.0)

    lows, highs = (f"{a}_low", f"{b}_low"), (f"{a}_high", f"{b}_high")
    places = F.array(F.lit(0.0), F.lit(1.0), crossing(*lows), crossing(*highs), crossing(lows[0], highs[1]), crossing(lows[1], highs[0]))
    height = lambda line, t: F.col(f"{line}_from") + (F.col(f"{line}_to") - F.col(f"{line}_from")) * t
    common = lambda t: F.greatest(F.lit(0.0), F.least(*[height(h, t) for h in highs]) - F.greatest(*[height(low, t) for low in lows]))
    strip = lambda i, j: (F.get("places", F.lit(j)) - F.get("places", F.lit(i))) * (F.get("heights", F.lit(i)) + F.get("heights", F.lit(j))) / 2
    area = sum((strip(i, j) for i, j in pairwise(range(6))), F.lit(0.0)) * (F.col("right") - F.col("left"))
    return (pairs.withColumn("places", F.array_sort(places)).withColumn("heights", F.transform("places", common))
            .withColumn("shared", area).drop("left", "right", "places", "heights", *lines))


def shares(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """The share of each inner polygon that lies in each outer one: (inner, outer, share, outer_area).

    Layers are (inner, srid, geometry) and (outer, srid, geometry) in one
    coordinate system, else the job fails.  Shares up to a millionth are left
    out, as are polygons without area.
    """
    single_srid(inner, outer)
    a, b = pieces(inner, "inner").withColumnRenamed("piece", "a"), pieces(outer, "outer").withColumnRenamed("piece", "b")
    inner_areas = a.groupBy("inner").agg(F.sum(piece_area("a")).alias("inner_area"), (F.max("a.x2") - F.min("a.x1")).alias("width"))
    outer_areas = b.groupBy("outer").agg(F.sum(piece_area("b")).alias("outer_area"))
    cell = inner_areas.agg(F.percentile_approx("width", 0.5)).first()[0] or 1.0  # most inner polygons then touch few cells
    meet = F.greatest("a.x1", "b.x1"), F.greatest("a_bottom", "b_bottom")  # one cell alone holds the corner where both boxes begin
    pairs = (in_cells(a, "a", cell).join(in_cells(b, "b", cell), ["cx", "cy"])
             .where((F.floor(meet[0] / cell) == F.col("cx")) & (F.floor(meet[1] / cell) == F.col("cy"))
                    & (meet[0] < F.least("a.x2", "b.x2")) & (meet[1] < F.least("a_top", "b_top"))))
    common = with_shared_area(pairs, "a", "b").groupBy("inner", "outer").agg(F.sum("shared").alias("shared"))
    return (common.join(inner_areas, "inner").join(outer_areas, "outer")
            .withColumn("share", F.try_divide("shared", "inner_area")).where(F.col("share") > LEAST_SHARE)
            .select("inner", "outer", "share", "outer_area"))
