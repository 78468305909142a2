"""Polygon operators on WKB columns.

Spark has no area, projection, validity or containment predicate, so those
run as Arrow-batched pandas UDFs over the per-row helpers in
``estatelens.geometry``.  Everything around them (candidate generation,
filters, joins, aggregates) is native Spark: the containment join is an
equi-join on grid cells followed by a bounding-box filter, so the exact test
only sees pairs whose boxes nest.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from estatelens.geometry import planar, projection, wkb

BOUNDS_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])
DEFECT_TYPE = T.StructType([T.StructField("reason", T.StringType()), T.StructField("x", T.DoubleType()),
                            T.StructField("y", T.DoubleType())])


@pandas_udf(BOUNDS_TYPE)
def geometry_bounds(geom: pd.Series) -> pd.DataFrame:
    rows = [wkb.bounds(wkb.read(g)[1]) if g is not None else (np.nan,) * 4 for g in geom]
    return pd.DataFrame(rows, columns=["xmin", "ymin", "xmax", "ymax"])


@pandas_udf(T.DoubleType())
def geometry_area(geom: pd.Series) -> pd.Series:
    """Region area in the layer's units squared (even-odd per polygon, parts united)."""
    return pd.Series([planar.area(wkb.read(g)[1]) if g is not None else None for g in geom], dtype="float64")


@pandas_udf(DEFECT_TYPE)
def geometry_defect(geom: pd.Series) -> pd.DataFrame:
    """First validity defect (reason, x, y); reason is null for a valid geometry."""
    out = []
    for g in geom:
        d = planar.invalidity(wkb.read(g)[1]) if g is not None else ("empty", None, None)
        out.append(d if d is not None else (None, None, None))
    return pd.DataFrame(out, columns=["reason", "x", "y"])


@pandas_udf(T.BinaryType())
def repaired_geometry(geom: pd.Series) -> pd.Series:
    """Valid geometries unchanged; invalid ones rebuilt from the boundary of their region."""
    out = []
    for g in geom:
        kind, parts = wkb.read(g)
        if planar.invalidity(parts) is None:
            out.append(bytes(g))
            continue
        polys = planar.repair(parts)
        out.append(wkb.write(wkb.POLYGON if len(polys) == 1 else wkb.MULTIPOLYGON, polys))
    return pd.Series(out, dtype="object")


@pandas_udf(T.BinaryType())
def grid_to_wgs84_geometry(geom: pd.Series) -> pd.Series:
    """Every vertex moved from British National Grid metres to WGS84 longitude and latitude."""
    out = []
    for g in geom:
        if g is None:
            out.append(None)
            continue
        kind, parts = wkb.read(g)
        out.append(wkb.write(kind, projection.reproject_parts(parts)))
    return pd.Series(out, dtype="object")


@pandas_udf(T.StringType())
def geojson_geometry(geom: pd.Series) -> pd.Series:
    """GeoJSON Polygon or MultiPolygon text of a WKB geometry, rings and order kept."""
    out = []
    for g in geom:
        if g is None:
            out.append(None)
            continue
        kind, parts = wkb.read(g)
        coords = [[r.tolist() for r in p] for p in parts]
        if kind == wkb.POLYGON:
            out.append(json.dumps({"type": "Polygon", "coordinates": coords[0]}))
        else:
            out.append(json.dumps({"type": "MultiPolygon", "coordinates": coords}))
    return pd.Series(out, dtype="object")


@pandas_udf(T.BooleanType())
def geometry_within(inner: pd.Series, outer: pd.Series) -> pd.Series:
    """True when the inner region lies wholly in the outer region (boundary contact allowed)."""
    return pd.Series([planar.within(wkb.read(a)[1], wkb.read(b)[1]) for a, b in zip(inner, outer)],
                     dtype="bool")


def require_srid(srid: Column, expected: int, geometry: Column) -> Column:
    """The geometry, or a job failure naming the unexpected srid."""
    message = F.concat(F.lit(f"geometry srid must be {expected}, found "), F.coalesce(srid.cast("string"), F.lit("null")))
    return F.when(srid.eqNullSafe(F.lit(expected)), geometry).otherwise(F.raise_error(message).cast(T.BinaryType()))


def with_bounds(df: DataFrame, geometry: str = "geometry", prefix: str = "") -> DataFrame:
    b = geometry_bounds(F.col(geometry))
    return df.withColumn("_bounds", b).withColumns({
        f"{prefix}xmin": F.col("_bounds.xmin"), f"{prefix}ymin": F.col("_bounds.ymin"),
        f"{prefix}xmax": F.col("_bounds.xmax"), f"{prefix}ymax": F.col("_bounds.ymax"),
    }).drop("_bounds")


def single_srid(*layers: DataFrame) -> int:
    """The one srid shared by all layers; fails when they differ."""
    found = set()
    for layer in layers:
        found |= {r.srid for r in layer.select("srid").distinct().limit(2).collect()}
    if len(found) != 1:
        raise ValueError(f"layers must share one srid, found {sorted(map(str, found))}")
    return found.pop()


def default_cell_size(outer: DataFrame) -> float:
    """The median box width of the outer layer: most outer polygons then span about four cells."""
    w = outer.select(F.percentile_approx(F.col("xmax") - F.col("xmin"), 0.5).alias("w")).first().w
    return float(w) if w and w > 0 else 1.0


def containment_pairs(inner: DataFrame, outer: DataFrame, inner_key: str, outer_cols: list[str],
                      cell_size: float | None = None, tol: float = 1e-6) -> DataFrame:
    """Pairs (inner row, outer row) where the inner region lies wholly within the outer one.

    Each outer polygon is listed under every grid cell its box touches and
    each inner polygon under the one cell of its box's lower-left corner; a
    containing polygon's box holds that corner, so every pair meets exactly
    once.  Boxes are then compared natively and only nesting boxes reach the
    exact test.
    """
    single_srid(inner, outer)
    o = with_bounds(outer.select(*outer_cols, F.col("geometry").alias("_og")), "_og", "o_")
    i = with_bounds(inner.select(inner_key, F.col("geometry").alias("_ig")), "_ig", "i_")
    o = o.where(F.col("o_xmin").isNotNull())
    if cell_size is None:
        cell_size = default_cell_size(o.select(F.col("o_xmin").alias("xmin"), F.col("o_xmax").alias("xmax")))
    cell = F.lit(float(cell_size))
    o_cells = o.withColumn("_cx", F.explode(F.sequence(F.floor(F.col("o_xmin") / cell), F.floor(F.col("o_xmax") / cell)))) \
               .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("o_ymin") / cell), F.floor(F.col("o_ymax") / cell))))
    i_cells = i.withColumns({"_cx": F.floor(F.col("i_xmin") / cell), "_cy": F.floor(F.col("i_ymin") / cell)})
    boxed = (F.col("i_xmin") >= F.col("o_xmin") - tol) & (F.col("i_ymin") >= F.col("o_ymin") - tol) \
        & (F.col("i_xmax") <= F.col("o_xmax") + tol) & (F.col("i_ymax") <= F.col("o_ymax") + tol)
    cand = i_cells.join(o_cells, ["_cx", "_cy"]).where(boxed)
    return cand.where(geometry_within(F.col("_ig"), F.col("_og"))).select(inner_key, *outer_cols)
