"""Shapefile sets written here by their published layout, with made-up districts."""

import datetime
import struct

import numpy as np
import pytest

from estatelens.geometry import wkb
from estatelens.sources import shapefile

SQUARE = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]  # clockwise: a shell
HOLE = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]
AWAY = [(9, 9), (9, 10), (10, 10), (9, 9)]


def shape(*rings):
    if not rings:
        return struct.pack("<i", 0)
    points = [p for ring in rings for p in ring]
    starts = np.cumsum([0, *map(len, rings[:-1])]).tolist()
    return struct.pack(f"<i4d2i{len(rings)}i", 5, 0, 0, 10, 10, len(rings), len(points), *starts) + np.array(points, "<f8").tobytes()


def file_set(fields, records):
    """The bytes of a set's three files; a record is (deleted, attribute texts, shape)."""
    shp, shx = b"\0" * 100, b"\0" * 100
    for number, (_, _, content) in enumerate(records, 1):
        shx += struct.pack(">2i", len(shp) // 2, len(content) // 2)
        shp += struct.pack(">2i", number, len(content) // 2) + content
    described = b"".join(struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), width, places) for name, kind, width, places in fields)
    start, width = 33 + len(described), 1 + sum(f[2] for f in fields)
    rows = b"".join((b"*" if deleted else b" ") + b"".join(t.encode().ljust(f[2]) for t, f in zip(texts, fields)) for deleted, texts, _ in records)
    return {"shp": shp, "shx": shx, "dbf": struct.pack("<4BiHH20x", 3, 124, 1, 1, len(records), start, width) + described + b"\r" + rows + b"\x1a"}


SETS = {
    "one": file_set([("ID", "N", 5, 0), ("Name", "C", 8, 0), ("Seen", "D", 8, 0)], [
        (False, ["7", "E3", "20210504"], shape(SQUARE, HOLE, AWAY)), (True, ["8", "gone", ""], shape(SQUARE)), (False, ["", "", "2021"], shape())]),
    "two": file_set([("Name", "C", 3, 0), ("Height", "N", 9, 2), ("ID", "N", 9, 0)], [(False, ["N1", "-1.25", "9"], shape(SQUARE))]),
}


def test_sets_with_fields_of_their_own(spark):
    rows = [(name, extension.upper(), bytearray(content)) for name, own in SETS.items() for extension, content in own.items()]
    files = spark.createDataFrame(rows, "set_name string, extension string, content binary")
    df = shapefile.read_shapefiles(files)
    assert dict(df.dtypes) == {"set_name": "string", "record": "bigint", "ID": "bigint", "Name": "string", "Seen": "date",
                               "Height": "double", "geometry": "binary"}
    first, blank, other = df.orderBy("set_name", "record").collect()
    assert (first.record, first.ID, first.Name, first.Seen, first.Height) == (1, 7, "E3", datetime.date(2021, 5, 4), None)
    assert [[ring.tolist() for ring in part] for part in wkb.read(first.geometry)[1]] == [[[list(p) for p in r] for r in part] for part in ([SQUARE, HOLE], [AWAY])]
    assert (blank.record, blank.ID, blank.Name, blank.Seen, blank.geometry) == (3, None, None, None, None)
    assert (other.ID, other.Name, other.Height) == (9, "N1", -1.25) and wkb.read(other.geometry)[0] == wkb.POLYGON
    with pytest.raises(Exception, match="no shx file in set one"):
        shapefile.read_shapefiles(files.where("set_name != 'one' or extension != 'SHX'")).collect()


def test_sets_from_a_folder(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for extension, content in SETS["two"].items():
        (tmp_path / "deep" / f"two.{extension}").write_bytes(content)
    row = shapefile.read_shapefiles(shapefile.shapefile_folder(spark, str(tmp_path))).first()
    assert row.set_name.endswith("deep/two") and row.Name == "N1"


def test_stored_sets_hold_districts_with_their_attributes(spark, sf001):
    rows = shapefile.shapefile_layer_ingest(spark, sf001).collect()
    assert len({r.set_name for r in rows}) > 1 and len(rows) > 10
    assert {"DistID", "PostDist", "PostArea", "Locale", "MeanElev", "Surveyed"} <= set(rows[0].asDict())
    assert any(r.geometry is None for r in rows) or all(wkb.read(r.geometry)[1] for r in rows)
    assert sum(isinstance(r.MeanElev, float) for r in rows) > len(rows) / 2
