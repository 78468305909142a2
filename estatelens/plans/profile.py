"""District profile: small areas placed in districts, rolled up, joined to prices.

The containment pairs are stored once per run and reused by the roll-up and
the tagged small-area layer, so the exact geometric test runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.config import ANCHOR_YEAR, BRITISH_NATIONAL_GRID, ROLLUP_INDICATORS, UNKNOWN
from estatelens.operators import overlap
from estatelens.operators import spatial as sp
from estatelens.plans import reports
from estatelens.sources.tables import read_districts, read_small_areas
from estatelens.workspace import output_path

SMALL_AREA_TAG_COLUMNS = ("lsoa11cd", "area_name", "LADnm", "overall_score", "income_score", "crime_score",
                          "education_score", "total_population", "pop_60_plus", "DistID", "PostDist")
PROFILE_REPORT_COLUMNS = ("postcode_district", "postcode_area", "zone", "property_type", "year",
                          "num_transactions", "avg_price", "median_price", "growth_5y_pct")
PROFILE_ROLLUP_COLUMNS = ("area_name", "locale", "area_km2", "count_small_areas", "population",
                          "population_density") + tuple(f"{n}_avg" for n, _, _ in ROLLUP_INDICATORS)


def pairs_from_layers(small: DataFrame, districts: DataFrame) -> DataFrame:
    """(lsoa11cd, DistID, PostDist) for every district that wholly contains a small area."""
    return sp.containment_pairs(small, districts, "lsoa11cd", ["DistID", "PostDist"])


def small_area_district_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_from_layers(read_small_areas(spark, data_dir), read_districts(spark, data_dir))


def unmatched_small_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small areas inside no district, which drop out of the roll-up."""
    small = read_small_areas(spark, data_dir)
    pairs = pairs_from_layers(small, read_districts(spark, data_dir))
    return small.join(pairs.select("lsoa11cd"), "lsoa11cd", "left_anti").select("lsoa11cd", "LADnm", "TotPop")


def rollup(small: DataFrame, districts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Population and deprivation indicators of the small areas in each district."""
    attrs = ["lsoa11cd", "LADnm", "TotPop", "Pop16_59", "Pop60plus"]
    for _, score, rank in ROLLUP_INDICATORS:
        attrs += [score, rank]
    d = districts.select("DistID", "Locale", (sp.geometry_area(F.col("geometry")) / 1e6).alias("_km2"))
    j = pairs.join(small.select(*attrs), "lsoa11cd").join(d, "DistID")
    aggs = [
        F.min_by("LADnm", "lsoa11cd").alias("area_name"),
        F.min_by("Locale", "DistID").alias("locale"),
        F.min_by("_km2", "DistID").alias("area_km2"),
        F.count(F.lit(1)).alias("count_small_areas"),
        F.sum("TotPop").alias("population"),
        F.sum("Pop16_59").alias("_p16"),
        F.sum("Pop60plus").alias("_p60"),
    ]
    for name, score, rank in ROLLUP_INDICATORS:
        aggs += [F.bround(F.avg(score), 2).alias(f"{name}_avg"),
                 F.bround(F.median(score), 2).alias(f"{name}_median"),
                 F.bround(F.min(score), 2).alias(f"{name}_min"),
                 F.bround(F.max(score), 2).alias(f"{name}_max"),
                 F.bround(F.avg(rank), 2).alias(f"{name}_rank_avg")]
    g = j.groupBy("PostDist").agg(*aggs)
    pop = F.col("population")
    g = g.withColumns({
        "pop_16_59_pct": F.bround(F.try_divide(F.col("_p16") * 100, pop), 2),
        "pop_60_plus_pct": F.bround(F.try_divide(F.col("_p60") * 100, pop), 2),
        "population_density": F.bround(F.try_divide(pop, F.col("area_km2")), 2),
    })
    stats = [c for n, _, _ in ROLLUP_INDICATORS
             for c in (f"{n}_avg", f"{n}_median", f"{n}_min", f"{n}_max", f"{n}_rank_avg")]
    return g.select("PostDist", "area_name", "locale", "area_km2", "count_small_areas", "population",
                    "pop_16_59_pct", "pop_60_plus_pct", "population_density", *stats)


def district_deprivation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    small, districts = read_small_areas(spark, data_dir), read_districts(spark, data_dir)
    return rollup(small, districts, pairs_from_layers(small, districts))


def district_population_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and deprivation per district, with each small area shared out by how much of it lies in a district.

    ``population_within`` counts only the areas that lie wholly inside, as the roll-up does.
    """
    small, districts = read_small_areas(spark, data_dir), read_districts(spark, data_dir)
    shares = overlap.shares(small.withColumnRenamed("lsoa11cd", "inner"), districts.withColumnRenamed("DistID", "outer"))
    weight = F.col("TotPop") * F.col("share")
    found = (shares.join(small.select(F.col("lsoa11cd").alias("inner"), "TotPop", "IMDScore"), "inner")
             .groupBy(F.col("outer").alias("DistID"))
             .agg(F.count("*").alias("count_small_areas"), F.sum(weight).alias("population"), F.max("outer_area").alias("area"),
                  F.try_divide(F.sum(F.col("IMDScore") * weight), F.sum(weight)).alias("overall_avg")))
    within = (pairs_from_layers(small, districts).join(small.select("lsoa11cd", "TotPop"), "lsoa11cd")
              .groupBy("DistID").agg(F.sum("TotPop").alias("population_within")))
    density = F.try_divide("population", F.col("area") / 1e6)
    return (found.join(districts.select("DistID", "PostDist"), "DistID").join(within, "DistID", "left")
            .select("DistID", "PostDist", "count_small_areas", "population", density.alias("population_density"), "overall_avg",
                    F.coalesce("population_within", F.lit(0)).alias("population_within")))


def tag_small_areas(small: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every small area with each district containing it, or null district columns when none does."""
    tagged = small.join(pairs, "lsoa11cd", "left")
    return tagged.select(
        "lsoa11cd", F.col("lsoa11nmw").alias("area_name"), "LADnm",
        F.col("IMDScore").alias("overall_score"), F.col("IncScore").alias("income_score"),
        F.col("CriScore").alias("crime_score"), F.col("EduScore").alias("education_score"),
        F.col("TotPop").alias("total_population"), F.col("Pop60plus").alias("pop_60_plus"),
        "DistID", "PostDist", "geometry")


def small_areas_by_district(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Small areas tagged with their district, written as a geometry layer."""
    small, districts = read_small_areas(spark, data_dir), read_districts(spark, data_dir)
    out = out_dir or output_path(spark, "small_areas_by_district")
    tag_small_areas(small, pairs_from_layers(small, districts)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*SMALL_AREA_TAG_COLUMNS)


def profile_from(report_anchor: DataFrame, roll: DataFrame, districts: DataFrame) -> DataFrame:
    """Anchor-year report rows joined to the roll-up and the district polygon in WGS84."""
    j = report_anchor.join(roll, report_anchor["postcode_district"] == roll["PostDist"], "left")
    j = j.where(F.col("PostDist").isNotNull() & (F.col("PostDist") != UNKNOWN))
    wgs = districts.select("PostDist", "DistID", sp.grid_to_wgs84_geometry(
        sp.require_srid(F.col("srid"), BRITISH_NATIONAL_GRID, F.col("geometry"))).alias("geometry"))
    wgs = wgs.groupBy("PostDist").agg(F.min_by("geometry", "DistID").alias("geometry"))
    return j.join(wgs, "PostDist", "left").select(*PROFILE_REPORT_COLUMNS, *PROFILE_ROLLUP_COLUMNS, "geometry")


def profile_frame(spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """The district profile as a lazy plan (nothing written)."""
    small, districts = read_small_areas(spark, data_dir), read_districts(spark, data_dir)
    roll = rollup(small, districts, pairs_from_layers(small, districts))
    report = reports.report_rows(spark, data_dir).where(F.col("year") == anchor_year)
    return profile_from(report, roll, districts)


def stored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district profile computed once and stored, for queries that read it several times."""
    out = output_path(spark, "profile")
    profile_frame(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


def district_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """Anchor-year flat prices and growth per district with deprivation and WGS84 polygon.

    The containment pairs are computed once and stored; the profile and the
    tagged small-area layer are both written from them.
    """
    out = out_dir or output_path(spark, "district_profile")
    small, districts = read_small_areas(spark, data_dir), read_districts(spark, data_dir)
    pairs = pairs_from_layers(small, districts)
    pairs.write.mode("overwrite").parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    report = reports.report_rows(spark, data_dir).where(F.col("year") == anchor_year)
    profile_from(report, rollup(small, districts, pairs), districts).write.mode("overwrite").parquet(
        f"{out}/district_profile")
    tag_small_areas(small, pairs).write.mode("overwrite").parquet(f"{out}/small_areas_by_district")
    return spark.read.parquet(f"{out}/district_profile")


def district_geojson_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            profile: DataFrame | None = None) -> DataFrame:
    """Profile rows as one-line GeoJSON features, written as text files.

    ``profile`` is a stored district profile; without one it is computed.
    """
    p = profile if profile is not None else profile_frame(spark, data_dir)
    props = F.to_json(F.struct("postcode_district", "avg_price", "median_price", "growth_5y_pct", "crime_avg",
                               "population_density"), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type": "Feature", "geometry": '),
                       F.coalesce(sp.geojson_geometry(F.col("geometry")), F.lit("null")),
                       F.lit(', "properties": '), props, F.lit("}"))
    out = out_dir or output_path(spark, "district_geojson_export")
    feats = p.select("postcode_district", "zone", feature.alias("feature"))
    feats.write.mode("overwrite").parquet(f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    stored.select("feature").write.mode("overwrite").text(f"{out}/geojson")
    return stored
