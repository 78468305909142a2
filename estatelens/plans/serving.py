"""Parameterised queries over the district profile and small-area layers, for dashboards.

Queries over the profile take a stored one (``profile``), such as the output of
``profile.district_profile``, so that a dashboard never recomputes it.  Without
one they compute it from the tables in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.config import CENTRAL_LONDON, GREATER_LONDON, INDICATOR_EXPANSIONS
from estatelens.functions.names import display_name, rename_all
from estatelens.plans import profile as pf
from estatelens.sources.tables import read_districts, read_small_areas
from estatelens.workspace import output_path

DEFAULT_METRICS = ("avg_price", "median_price", "growth_5y_pct", "num_transactions", "population_density",
                   "crime_avg")


def _in(col: str, values):
    return F.col(col).isin(*values) if values else F.lit(False)


def compare_districts(spark: SparkSession, data_dir: str, zones: Sequence[str] = (GREATER_LONDON,),
                      districts: Sequence[str] = ("E3",), threshold: int = 0,
                      metrics: Sequence[str] = DEFAULT_METRICS, profile: DataFrame | None = None) -> DataFrame:
    """Anchor-year metrics for chosen zones and districts, hiding districts at or below a sales threshold."""
    p = profile if profile is not None else pf.profile_frame(spark, data_dir)
    fewest = F.min("num_transactions").over(Window.partitionBy("postcode_district"))
    kept = p.where(_in("postcode_district", districts)).withColumn("_fewest", fewest).where(F.col("_fewest") > threshold)
    return kept.where(_in("zone", zones)).select(
        "postcode_district", "zone", *metrics)


def score_column(name: str) -> str:
    """Stored score column of a readable score name, e.g. 'crime_score' -> 'CriScore'."""
    for short, long in INDICATOR_EXPANSIONS:
        snake = "".join("_" + ch.lower() if ch.isupper() else ch for ch in long).lstrip("_")
        if f"{snake}_score" == name:
            return f"{short}Score"
    raise ValueError(f"unknown score {name!r}")


def small_area_drilldown(spark: SparkSession, data_dir: str, districts: Sequence[str] = ("E3",),
                         scores: Sequence[str] = ("crime_score", "environment_score",
                                                  "outdoor_living_score")) -> DataFrame:
    """Small areas inside chosen districts with chosen deprivation scores."""
    small = read_small_areas(spark, data_dir)
    pairs = pf.pairs_from_layers(small, read_districts(spark, data_dir)).where(_in("PostDist", districts))
    j = pairs.join(small, "lsoa11cd")
    return j.select("lsoa11cd", "PostDist", F.col("lsoa11nmw").alias("area_name"),
                    *[F.col(score_column(s)).alias(s) for s in scores])


def metric_pairs(spark: SparkSession, data_dir: str, x: str = "crime_avg", y: str = "avg_price",
                 zones: Sequence[str] | None = None, x_range: tuple | None = None,
                 y_range: tuple | None = None, profile: DataFrame | None = None) -> DataFrame:
    """Two chosen metrics per profile row, optionally limited to zones and closed value ranges."""
    p = profile if profile is not None else pf.profile_frame(spark, data_dir)
    out = p.select("postcode_district", "zone", F.col(x).cast("double").alias("x_value"),
                   F.col(y).cast("double").alias("y_value"))
    if zones is not None:
        out = out.where(_in("zone", zones))
    if x_range is not None:
        out = out.where(F.col("x_value").between(*x_range))
    if y_range is not None:
        out = out.where(F.col("y_value").between(*y_range))
    return out


def regional_extract(spark: SparkSession, data_dir: str,
                     zones: Sequence[str] = (CENTRAL_LONDON, GREATER_LONDON),
                     out_dir: str | None = None, profile: DataFrame | None = None) -> DataFrame:
    """London-only profile and small-area layers; returns the small-area layer.

    Both layers are written: the profile rows of the chosen zones, and the
    small areas inside those districts tagged with their district.
    """
    out = out_dir or output_path(spark, "regional_extract")
    small, districts = read_small_areas(spark, data_dir), read_districts(spark, data_dir)
    p = profile if profile is not None else pf.profile_frame(spark, data_dir)
    p.where(_in("zone", zones)).write.mode("overwrite").parquet(f"{out}/district_profile")
    chosen = spark.read.parquet(f"{out}/district_profile").select(
        F.col("postcode_district").alias("PostDist")).distinct()
    tagged = pf.tag_small_areas(small, pf.pairs_from_layers(small, districts)).join(chosen, "PostDist", "left_semi")
    layer = tagged.select("lsoa11cd", F.col("PostDist").alias("postcode_district"), "area_name",
                          "overall_score", "crime_score", "total_population", "geometry")
    layer.write.mode("overwrite").parquet(f"{out}/small_areas")
    return spark.read.parquet(f"{out}/small_areas").drop("geometry")


def metric_scale(spark: SparkSession, data_dir: str, metric: str = "avg_price", classes: int = 9,
                 profile: DataFrame | None = None) -> DataFrame:
    """A metric placed linearly between its profile-wide minimum and maximum, with a colour band.

    The range is one aggregated row joined back on a constant key; its size
    is fixed, so it is broadcast.
    """
    p = profile if profile is not None else pf.stored_profile(spark, data_dir)
    p = p.select("postcode_district", "zone", F.col(metric).cast("double").alias("value"))
    rng = p.agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).withColumn("_k", F.lit(1))
    j = p.withColumn("_k", F.lit(1)).join(F.broadcast(rng), "_k")
    scaled = (F.when(F.col("value").isNull(), F.lit(None).cast("double"))
              .when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
              .otherwise((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))))
    j = j.withColumn("scaled", scaled)
    band = F.least(F.lit(classes), F.floor(F.col("scaled") * classes).cast("int") + 1)
    return j.select("postcode_district", "zone", "value", "scaled", band.alias("band"))


def district_metrics_long(spark: SparkSession, data_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Numeric profile columns as long (district, zone, metric, value) rows."""
    p = profile if profile is not None else pf.profile_frame(spark, data_dir)
    numeric = sorted(f.name for f in p.schema.fields if isinstance(f.dataType, T.NumericType))
    wide = p.select("postcode_district", "zone", *[F.col(c).cast("double").alias(c) for c in numeric])
    return wide.unpivot(["postcode_district", "zone"], numeric, "metric", "value")


def profile_display_names(spark: SparkSession, data_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """The district profile with display column names."""
    shown = rename_all(profile if profile is not None else pf.profile_frame(spark, data_dir), display_name)
    return shown.select("PostcodeDistrict", "Zone", "Year", "NumTransactions", "AvgPrice", "Growth5YPct",
                        "CrimeAvg", "geometry")
