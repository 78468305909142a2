"""Map windows over stored layers against plain box tests."""

import pyarrow.parquet as pq

from estatelens.geometry import wkb
from estatelens.plans import map_layers


def boxes(data_dir):
    for layer, table, key in (("district", "postal_districts", "PostDist"), ("small_area", "small_areas", "lsoa11cd")):
        for row in pq.read_table(f"{data_dir}/{table}.parquet", columns=[key, "srid", "geometry"]).to_pylist():
            yield layer, row[key], row["srid"], *wkb.bounds(wkb.read(row["geometry"])[1])


def test_window_shows_every_feature_that_touches_it(spark, sf001):
    everything = list(boxes(sf001))
    folder = map_layers.store_map_layers(spark, sf001)
    for districts in (["E3"], ["E3", "N1"], [], ["none such"]):
        own = [b[3:] for b in everything if b[0] == "district" and b[1] in districts]
        expected = []
        if own:
            xmin, ymin, xmax, ymax = (f(column) for f, column in zip((min, min, max, max), zip(*own)))
            expected = [b for b in everything if b[3] <= xmax and b[5] >= xmin and b[4] <= ymax and b[6] >= ymin]
        found = map_layers.map_view_features(spark, sf001, districts, folder).collect()
        assert sorted(map(tuple, found)) == sorted(expected)
        assert bool(expected) == ("E3" in districts)


def test_the_window_reaches_the_scan(spark, sf001, capsys):
    map_layers.map_view(spark, map_layers.store_map_layers(spark, sf001), ["E3"]).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters"))
    assert all(f"{test}(" + side in pushed for test, side in (
        ("LessThanOrEqual", "xmin"), ("GreaterThanOrEqual", "xmax"), ("LessThanOrEqual", "ymin"), ("GreaterThanOrEqual", "ymax")))


def test_neighbours_are_close_on_the_curve(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(0.0, 0.0), (32.0, 0.0), (0.0, 32.0), (32.0, 32.0), (64.0, 0.0)], "x double, y double")
    assert [r[0] for r in rows.select(map_layers.curve_place(F.col("x"), F.col("y"))).collect()] == [0, 1, 2, 3, 4]
