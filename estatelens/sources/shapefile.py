"""Polygon layers from shapefile sets (.shp geometry, .shx index, .dbf attributes).

The files come as rows with their bytes, from a table or from any folder that
Spark can read.  Each set is cut into records through its own index and
attribute header, whose fields may differ in order, width and number.  The
records are then dealt to all tasks, which turn shapes into WKB.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.geometry import planar, wkb
from estatelens.sources.tables import table_path
from estatelens.workspace import ship_package

HEADER_BYTES = 100
FIELD_BYTES = 32
SHAPE_POLYGON = 5
RECORDS = 10_000  # in one batch
DELETED = b"*"


def shapefile_folder(spark: SparkSession, path: str) -> DataFrame:
    """The files of all sets under ``path`` as rows (set_name, extension, content); a set's files share their path but for the extension."""
    name = F.regexp_extract("path", r"^(.*)\.([^./]+)$", 1)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select(name.alias("set_name"), F.regexp_extract("path", r"\.([^./]+)$", 1).alias("extension"), "content"))


def table_fields(header: bytes) -> list[tuple[str, str, int, int]]:
    """(name, kind, width, decimals) of each field, from the part of an attribute file that describes them."""
    fields = []
    for start in range(0, len(header) - FIELD_BYTES + 1, FIELD_BYTES):
        own = header[start:start + FIELD_BYTES]
        if own[:1] == b"\r":
            break
        fields.append((own[:11].split(b"\0")[0].decode("ascii"), chr(own[11]), own[16], own[17]))
    return fields


def typed(name: str, kinds: set[tuple[str, bool]]) -> Column:
    """An attribute's text as the type that its field has in all sets; text that doesn't fit is null."""
    letters = {kind for kind, _ in kinds}
    if letters <= {"N", "F"}:
        whole = letters == {"N"} and not any(decimals for _, decimals in kinds)
        return F.col(name).try_cast("long" if whole else "double").alias(name)
    if letters == {"D"}:
        return F.try_to_date(name, "yyyyMMdd").alias(name)
    if letters == {"L"}:
        return F.when(F.col(name).isin("Y", "y", "T", "t"), True).when(F.col(name).isin("N", "n", "F", "f"), False).alias(name)
    return F.col(name)


def _signed_area(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def polygon_wkb(parts_idx, points: np.ndarray) -> bytes:
    """WKB of a shapefile polygon record: clockwise rings are shells, the others holes."""
    bounds = list(parts_idx) + [len(points)]
    rings = [points[bounds[i]:bounds[i + 1]] for i in range(len(parts_idx))]
    shells = [r for r in rings if _signed_area(r) < 0]
    holes = [r for r in rings if _signed_area(r) >= 0]
    polys = [[s] for s in shells]
    for h in holes:
        owners = [p for p in polys if planar.point_in_ring(h[0][0], h[0][1], p[0])
                  or planar.point_in_ring(*h.mean(axis=0), p[0])]
        if owners:
            min(owners, key=lambda p: abs(_signed_area(p[0]))).append(h)
        else:
            polys.append([h])
    return wkb.write(wkb.POLYGON if len(polys) == 1 else wkb.MULTIPOLYGON, polys)


def shape_wkb(content: bytes) -> bytes | None:
    """The WKB of one shape; a null shape has none."""
    if len(content) < 44 or struct.unpack_from("<i", content)[0] != SHAPE_POLYGON:
        return None
    rings, points = struct.unpack_from("<ii", content, 36)
    starts = struct.unpack_from(f"<{rings}i", content, 44)
    table = np.frombuffer(content, "<f8", 2 * points, 44 + 4 * rings).reshape(points, 2).astype(float)
    return polygon_wkb(starts, table)


def set_records(shp: bytes, shx: bytes, dbf: bytes, names: list[str]) -> Iterator[dict[str, pa.Array]]:
    """The records of one set that aren't deleted: their number from 1, attributes as text, and shape."""
    start, width = struct.unpack_from("<HH", dbf, 8)
    places = np.frombuffer(shx, ">i4", offset=HEADER_BYTES).reshape(-1, 2).astype(np.int64) * 2
    rows = np.frombuffer(dbf, f"S{width}", len(places), start)
    layout, at = {}, 1
    for name, _, size, _ in table_fields(dbf[FIELD_BYTES:start]):
        layout[name] = at, size
        at += size
    kept = np.flatnonzero(rows.astype("S1") != DELETED)
    for first in range(0, len(kept), RECORDS):
        own = kept[first:first + RECORDS]
        batch = {"record": pa.array(own + 1)}
        for name in names:
            begin, size = layout.get(name, (0, 0))
            texts = [dbf[row + begin:row + begin + size].decode("ascii", "replace").strip(" \0") or None
                     for row in (start + own * width).tolist()]
            batch[name] = pa.array(texts, pa.string())
        batch["shape"] = pa.array([shp[offset + 8:offset + 8 + size] for offset, size in places[own].tolist()], pa.binary())
        yield batch


def read_shapefiles(files: DataFrame) -> DataFrame:
    """All records of the sets in ``files`` (set_name, extension, content), without deleted ones.

    The columns are set_name, record, the attributes that any set has, and WKB
    geometry.  Blank attributes, those a set lacks, and null shapes are null.
    A set without one of its three files fails the read.
    """
    ship_package(files.sparkSession)
    kind = F.lower("extension")
    size = F.conv(F.hex(F.reverse(F.substring("content", 9, 2))), 16, 10).cast("int")  # of the header, low byte first
    described = files.where(kind == "dbf").select(F.substring("content", F.lit(FIELD_BYTES + 1), size - FIELD_BYTES).alias("fields"))
    kinds: dict[str, set[tuple[str, bool]]] = {}
    for row in described.distinct().collect():  # one row per different header
        for name, letter, _, decimals in table_fields(bytes(row.fields)):
            kinds.setdefault(name, set()).add((letter, decimals > 0))
    names = sorted(kinds)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, *contents in zip(*(column.to_pylist() for column in batch.columns)):
                for records in set_records(*contents, names):
                    yield pa.record_batch({"set_name": pa.array([name] * len(records["record"]), pa.string()), **records})

    @F.pandas_udf("binary")
    def geometry(shapes: pd.Series) -> pd.Series:
        return shapes.map(shape_wkb)

    part = lambda extension: F.any_value(F.when(kind == extension, F.col("content")), ignoreNulls=True)
    whole = lambda extension: F.coalesce(extension, F.raise_error(F.concat(F.lit(f"no {extension} file in set "), "set_name")).cast("binary")).alias(extension)
    sets = (files.groupBy("set_name").agg(*[part(e).alias(e) for e in ("shp", "shx", "dbf")])
            .select("set_name", *[whole(e) for e in ("shp", "shx", "dbf")]))
    schema = ", ".join(["set_name string", "record long", *[f"`{name}` string" for name in names], "shape binary"])
    records = sets.mapInArrow(cut, schema).repartition("set_name", "record")
    return records.select("set_name", "record", *[typed(name, kinds[name]) for name in names], geometry("shape").alias("geometry"))


def shapefile_layer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district layer from its shapefile sets, stored file by file in the table ``shapefile_files``."""
    return read_shapefiles(spark.read.parquet(table_path(data_dir, "shapefile_files")))
