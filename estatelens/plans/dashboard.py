"""The district dashboard: profiles of all property types, correlations, and fact sheets from stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.config import ANCHOR_YEAR, ROLLUP_INDICATORS, ThinScreen
from estatelens.functions.postcodes import decode_property_type, district_letters
from estatelens.operators import pricestats as ps
from estatelens.plans import profile, reports
from estatelens.plans.sales import all_sales_with_postcode
from estatelens.plans.trends import DISTRICT_KEYS
from estatelens.sources.tables import read_districts, read_small_areas
from estatelens.workspace import output_path

MEASURES = ("avg_price", "growth_5y_pct")
BUCKETS = 16


def report_of_all_types(sales: DataFrame, screen: ThinScreen = ThinScreen(), anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """Anchor-year statistics and growth per district and property type; each type drops its own thin districts."""
    stats = ps.price_statistics(sales, list(DISTRICT_KEYS))
    thin = (F.col("year") >= screen.from_year) & (F.col("num_transactions") <= screen.max_transactions)
    own = Window.partitionBy("postcode_district", "property_type")
    return (stats.withColumn("thin", F.bool_or(thin).over(own)).where(~F.col("thin") & (F.col("year") == anchor_year))
            .withColumns({"property_type": decode_property_type(F.col("property_type")),
                          "postcode_area": district_letters(F.col("postcode_district")),
                          "growth_5y_pct": F.col("roll_median_pct_5_year")})
            .where("property_type is not null").select(*profile.PROFILE_REPORT_COLUMNS))


def district_profile_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and growth of every property type with the district's deprivation and polygon, stored as a geometry layer."""
    small, districts = read_small_areas(spark, data_dir), read_districts(spark, data_dir)
    roll = profile.rollup(small, districts, profile.pairs_from_layers(small, districts))
    rows = profile.profile_from(report_of_all_types(all_sales_with_postcode(spark, data_dir)), roll, districts)
    folder = output_path(spark, "district_profile_all_types")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def correlations(rows: DataFrame, group: str, measures: Sequence[str], indicators: Sequence[str]) -> DataFrame:
    """Pearson and rank correlation of each measure with each indicator per group.

    Equal values share their mean rank.  With fewer than two rows, or if either
    side is constant, both correlations are null.
    """
    number = lambda name: F.col(name).cast("double")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(i).alias("indicator"), number(m).alias("x"), number(i).alias("y"))
        for m in measures for i in indicators]))
    keys = [group, "measure", "indicator"]
    both = F.col("x").isNotNull() & F.col("y").isNotNull()

    def mean_rank(value: str) -> Column:
        own = Window.partitionBy(*keys, both)
        return F.rank().over(own.orderBy(value)) + (F.count("*").over(Window.partitionBy(*keys, both, value)) - 1) / 2

    ranked = (rows.select(group, pairs.alias("pair")).select(group, "pair.*")
              .withColumns({"x_rank": mean_rank("x"), "y_rank": mean_rank("y")}))
    used = lambda name: F.when(both, F.col(name))
    varied = (F.min(used("x")) < F.max(used("x"))) & (F.min(used("y")) < F.max(used("y")))

    def together(x: str, y: str) -> Column:  # corr() fails on a constant side
        found = F.try_divide(F.covar_pop(used(x), used(y)), F.stddev_pop(used(x)) * F.stddev_pop(used(y)))
        return F.when(varied, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), found)))

    return ranked.groupBy(*keys).agg(F.count_if(both).alias("num_districts"), together("x", "y").alias("correlation"),
                                     together("x_rank", "y_rank").alias("rank_correlation"))


def price_deprivation_correlation(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """How prices and growth go with each deprivation indicator, per property type.

    ``stored`` is a stored profile of all types; without one it is computed.
    """
    rows = stored if stored is not None else district_profile_all_types(spark, data_dir)
    found = correlations(rows, "property_type", MEASURES, [f"{name}_avg" for name, _, _ in ROLLUP_INDICATORS])
    return found.withColumn("indicator", F.regexp_replace("indicator", "_avg$", ""))


def store_table(rows: DataFrame, name: str, district: str) -> None:
    """Store rows bucketed by district, and let the view ``name`` show them in place of those of an earlier run."""
    spark = rows.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    rows.write.bucketBy(BUCKETS, district).sortBy(district).option("path", output_path(spark, name)).saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")


def store_dashboard(spark: SparkSession, data_dir: str, prefix: str = "dashboard") -> None:
    """Store the dashboard's four tables, in place of those of an earlier run."""
    sales = all_sales_with_postcode(spark, data_dir)
    small, districts = read_small_areas(spark, data_dir), read_districts(spark, data_dir)
    folder = output_path(spark, f"{prefix}_inputs")
    profile.pairs_from_layers(small, districts).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    reports.report_from_trends(ps.price_statistics(sales, list(DISTRICT_KEYS))).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    anchor = report.where(F.col("year") == ANCHOR_YEAR)
    profiles = profile.profile_from(anchor, profile.rollup(small, districts, pairs), districts)
    store_table(profiles, f"{prefix}_profile", "postcode_district")
    store_table(reports.history_from_report(report), f"{prefix}_price_history", "postcode_district")
    store_table(reports.type_mix(sales), f"{prefix}_type_mix", "postcode_district")
    store_table(profile.tag_small_areas(small, pairs), f"{prefix}_small_areas", "PostDist")


def fact_sheets(spark: SparkSession, prefix: str = "dashboard") -> DataFrame:
    """One sheet per row of the stored profile, from the four stored tables; all are bucketed by district, so none is shuffled."""
    listed = lambda *columns: F.array_sort(F.collect_list(F.struct(*columns)))
    years = ("year", "num_transactions", "avg_price", "median_price")
    history = (spark.table(f"{prefix}_price_history").groupBy("postcode_district")
               .agg(listed(*years, F.col("zone").alias("own_zone")).alias("history")))
    mix = (spark.table(f"{prefix}_type_mix").groupBy("postcode_district")
           .agg(listed("property_type", "num_transactions").alias("type_mix")))
    areas = (spark.table(f"{prefix}_small_areas").where("PostDist is not null").groupBy(F.col("PostDist").alias("postcode_district"))
             .agg(F.count("*").alias("count_small_areas"),
                  F.min_by("lsoa11cd", F.struct(-F.col("overall_score"), "lsoa11cd")).alias("most_deprived_area")))
    own = spark.table(f"{prefix}_profile").select(
        "postcode_district", "zone", "num_transactions", "avg_price", "median_price", "growth_5y_pct", "population", "crime_avg")
    in_zone = F.filter("history", lambda row: row["own_zone"] == F.col("zone"))
    return (own.join(history, "postcode_district", "left").join(mix, "postcode_district", "left")
            .join(areas, "postcode_district", "left")
            .select(*own.columns, F.transform(in_zone, lambda row: F.struct(*[row[name].alias(name) for name in years])).alias("price_history"),
                    "type_mix", "count_small_areas", "most_deprived_area"))


def district_fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard's tables and serve one sheet per district from them."""
    store_dashboard(spark, data_dir)
    return fact_sheets(spark)
