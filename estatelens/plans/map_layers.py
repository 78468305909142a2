"""Map layers stored with bounding boxes, and the features that a map window shows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import spatial as sp
from estatelens.sources.tables import read_districts, read_small_areas
from estatelens.workspace import output_path

BOX = ("xmin", "ymin", "xmax", "ymax")
CELL = 32.0  # metres; places are ordered by cells of this size
FEATURE_SCHEMA = "layer string, id string, srid int, xmin double, ymin double, xmax double, ymax double, geometry binary"
ROW_GROUP_BYTES = 8 << 20


def curve_place(x: Column, y: Column) -> Column:
    """The place of a point on a curve that keeps neighbours together: the bits of both cell numbers in turn."""
    def spread(value: Column) -> Column:
        bits = F.floor(value / CELL).cast("long").bitwiseAND(F.lit(0xFFFF))
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return spread(x).bitwiseOR(F.shiftleft(spread(y), 1))


def store_layer(features: DataFrame, name: str, folder: str) -> None:
    """Write features (id, srid, geometry) with their boxes, close ones in the same row group.

    The statistics that Parquet keeps per row group then let a window query
    skip most of a large layer.
    """
    boxed = sp.with_bounds(features.select(F.col("id").cast("string"), "srid", "geometry"))
    middle = curve_place((F.col("xmin") + F.col("xmax")) / 2, (F.col("ymin") + F.col("ymax")) / 2)
    (boxed.withColumn("place", middle).repartitionByRange("place").sortWithinPartitions("place")
     .select("id", "srid", *BOX, "geometry")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{folder}/layer={name}"))


def store_map_layers(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Store districts and small areas as map layers and return their folder."""
    folder = folder or output_path(spark, "map_layers")
    store_layer(read_districts(spark, data_dir).withColumn("id", F.col("PostDist")), "district", folder)
    store_layer(read_small_areas(spark, data_dir).withColumn("id", F.col("lsoa11cd")), "small_area", folder)
    return folder


def features_in_window(layers: DataFrame, window: Sequence[float]) -> DataFrame:
    """Features whose box has a point in common with the window (xmin, ymin, xmax, ymax)."""
    xmin, ymin, xmax, ymax = window
    return layers.where((F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin))


def map_view(spark: SparkSession, folder: str, districts: Sequence[str]) -> DataFrame:
    """All features, with geometry, that a map framed on the chosen districts shows; none if no district matches."""
    layers = spark.read.schema(FEATURE_SCHEMA).parquet(folder)
    chosen = layers.where((F.col("layer") == "district") & F.col("id").isin(*districts) & ~F.isnan("xmin"))
    window = chosen.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    return layers.where(F.lit(False)) if window[0] is None else features_in_window(layers, window)


def map_view_features(spark: SparkSession, data_dir: str, districts: Sequence[str] = ("E3",), folder: str | None = None) -> DataFrame:
    """Boxes of all features on a map of the chosen districts, from layers stored in ``folder`` or stored first."""
    found = map_view(spark, folder or store_map_layers(spark, data_dir), districts)
    return found.select("layer", "id", "srid", *BOX)
