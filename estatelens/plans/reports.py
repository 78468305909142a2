"""Growth report and its side outputs: screens, anchor-year growth, history and type mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.config import ANCHOR_YEAR, PROPERTY_TYPE_LABELS, ThinScreen
from estatelens.functions.dates import year_start
from estatelens.functions.postcodes import decode_property_type, district_letters
from estatelens.plans import trends
from estatelens.plans.sales import sales_with_postcode
from estatelens.workspace import output_path

REPORT_COLUMNS = (
    "postcode_district", "postcode_area", "zone", "property_type", "year", "num_transactions",
    "avg_price", "stddev_price", "p25_price", "median_price", "p75_price", "p90_price", "p95_price",
    "skewness_price", "kurtosis_price", "roll_median_pct_5_year", "growth_5y_pct",
)
HISTORY_COLUMNS = ("postcode_district", "zone", "property_type", "year", "year_start",
                   "num_transactions", "avg_price", "median_price")


def report_order():
    """Growth descending, district ascending, year descending."""
    return (F.col("growth_5y_pct").desc_nulls_last(), F.col("postcode_district").asc_nulls_last(),
            F.col("year").desc_nulls_last())


def is_thin(screen: ThinScreen) -> Column:
    """Whether a row is of the screened property type, recent enough, and has too few sales."""
    return ((F.col("property_type") == screen.property_type) & (F.col("year") >= screen.from_year)
            & (F.col("num_transactions") <= screen.max_transactions))


def without_thin_districts(stats: DataFrame, screen: ThinScreen) -> DataFrame:
    """Drop every row of a district that has a thin row."""
    thin = F.coalesce(is_thin(screen), F.lit(False))
    flagged = stats.withColumn("_thin", F.max(thin).over(Window.partitionBy("postcode_district")))
    return flagged.where(~F.col("_thin")).drop("_thin")


def attach_anchor_growth(series_rows: DataFrame, keys: Sequence[str], anchor_year: int) -> DataFrame:
    """Copy each series' anchor-year five-year growth to all its years; series without one drop out."""
    series = Window.partitionBy(*keys)
    anchor = F.col("year") == anchor_year
    return series_rows.withColumns({
        "growth_5y_pct": F.max(F.when(anchor, F.col("roll_median_pct_5_year"))).over(series),
        "_anchored": F.max(F.coalesce(anchor, F.lit(False))).over(series),
    }).where("_anchored").drop("_anchored")


def report_from_trends(district_trends: DataFrame, screen: ThinScreen = ThinScreen(),
                       anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """District series of one property type without thin districts, with anchor growth attached.

    Both steps are windows over the aggregated rows, so the trends are computed once.
    """
    rows = district_trends.where(F.col("property_type") == screen.property_type)
    rows = without_thin_districts(rows, screen)
    rows = attach_anchor_growth(rows, ["postcode_district", "zone"], anchor_year)
    label = PROPERTY_TYPE_LABELS.get(screen.property_type, screen.property_type)
    return rows.withColumns({
        "postcode_area": district_letters(F.col("postcode_district")),
        "property_type": F.lit(label),
    }).select(*REPORT_COLUMNS)


def history_from_report(report: DataFrame) -> DataFrame:
    return report.withColumn("year_start", year_start(F.col("year"))).select(*HISTORY_COLUMNS)


def type_mix(enriched: DataFrame, year: int = ANCHOR_YEAR) -> DataFrame:
    """Sales of one year per district and decoded property type, unknown codes and districts dropped."""
    decoded = enriched.where(F.col("year") == year).select(
        "postcode_district", decode_property_type(F.col("property_type")).alias("property_type"))
    decoded = decoded.dropna(subset=["postcode_district", "property_type"])
    return decoded.groupBy("postcode_district", "property_type").agg(
        F.count(F.lit(1)).alias("num_transactions"))


def growth_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  screen: ThinScreen = ThinScreen(), anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """District flat-price series ranked by anchor-year growth, thin districts removed.

    Runs the trends job, reads its district output back as CSV with the
    declared schema, writes the ordered report as one header CSV and the price
    history and property-type mix beside it.  The report holds one row per
    district, zone and year, so a single output file stays small at any scale.
    """
    out = out_dir or output_path(spark, "growth_report")
    enriched = sales_with_postcode(spark, data_dir)
    trends.write_trends(trends.trends_from_sales(enriched), f"{out}/trends")
    district = trends.read_trends(spark, f"{out}/trends", "district")
    report = report_from_trends(district, screen, anchor_year)
    report.repartition(1).sortWithinPartitions(*report_order()).write.mode("overwrite").option("header", True).csv(
        f"{out}/growth_report")
    stored = (spark.read.schema(report.schema).option("header", True).csv(f"{out}/growth_report"))
    history_from_report(stored).write.mode("overwrite").parquet(f"{out}/district_price_history")
    type_mix(enriched, anchor_year).write.mode("overwrite").parquet(f"{out}/property_type_mix")
    return stored.orderBy(*report_order())


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth report's rows as a lazy plan, from the district statistics alone."""
    return report_from_trends(trends.price_stats_exact(spark, data_dir))


def district_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slim yearly flat-price history per district, zone and year, for charts."""
    return history_from_report(report_rows(spark, data_dir))


def property_type_mix(spark: SparkSession, data_dir: str, year: int = ANCHOR_YEAR) -> DataFrame:
    """Anchor-year sales per district and property type, before any screen."""
    return type_mix(sales_with_postcode(spark, data_dir), year)


def price_history_for_districts(spark: SparkSession, data_dir: str,
                                districts: Sequence[str] = ("E3",)) -> DataFrame:
    """Yearly average and median flat price with counts for chosen districts."""
    hist = district_price_history(spark, data_dir)
    return hist.where(F.col("postcode_district").isin(*districts) if districts else F.lit(False)).select(
        "postcode_district", "zone", "year", "year_start", "num_transactions", "avg_price", "median_price")


def type_mix_for_districts(spark: SparkSession, data_dir: str,
                           districts: Sequence[str] = ("E3",)) -> DataFrame:
    mix = property_type_mix(spark, data_dir)
    return mix.where(F.col("postcode_district").isin(*districts) if districts else F.lit(False))


def thin_districts(spark: SparkSession, data_dir: str, screen: ThinScreen = ThinScreen()) -> DataFrame:
    """Districts whose recent sales of one type are too few, with how many rows fail."""
    stats = trends.price_stats_exact(spark, data_dir)
    return stats.where(is_thin(screen)).groupBy("postcode_district").agg(
        F.count(F.lit(1)).alias("thin_years"), F.min("num_transactions").alias("min_transactions"))


def anchor_growth(spark: SparkSession, data_dir: str, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """Rolling median growth at the anchor year per district, zone and property type."""
    stats = trends.price_stats_exact(spark, data_dir)
    return stats.where(F.col("year") == anchor_year).select(
        "postcode_district", "zone", "property_type",
        F.col("roll_median_pct_5_year").alias("growth_5y_pct"),
        F.col("roll_median_pct_2_year").alias("growth_2y_pct"),
        "median_price", "num_transactions")


def top_growth_districts(spark: SparkSession, data_dir: str, k: int = 10,
                         screen: ThinScreen = ThinScreen(), anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """The k districts with the highest anchor-year growth of one type, thin districts excluded."""
    stats = trends.price_stats_exact(spark, data_dir)
    typed = stats.where(F.col("property_type") == screen.property_type)
    cand = without_thin_districts(typed, screen).where(F.col("year") == anchor_year)
    order = [F.col("roll_median_pct_5_year").desc_nulls_last(), F.col("postcode_district").asc_nulls_last(),
             F.col("zone").asc_nulls_last()]
    # A global top-k: Spark keeps k rows per partition and merges them (TakeOrderedAndProject).
    top = cand.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "postcode_district", "zone",
                         F.col("roll_median_pct_5_year").alias("growth_5y_pct"), "median_price")


def _stats_sql():
    return trends.PRICE_STATS_EXACT_SQL


# DuckDB SQL stating what the screens and the type mix return, over views named after the tables.
THIN_DISTRICTS_SQL = f"""
SELECT postcode_district, count(*) AS thin_years, min(num_transactions) AS min_transactions
FROM ({_stats_sql()}) WHERE property_type = 'F' AND year >= 2018 AND num_transactions <= 60
GROUP BY postcode_district"""

ANCHOR_GROWTH_SQL = f"""
SELECT postcode_district, zone, property_type, roll_median_pct_5_year AS growth_5y_pct,
  roll_median_pct_2_year AS growth_2y_pct, median_price, num_transactions
FROM ({_stats_sql()}) WHERE year = 2023"""


def _type_mix_sql() -> str:
    from estatelens.plans.sales import enriched_sales_sql
    labels = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PROPERTY_TYPE_LABELS.items())
    return f"""
SELECT postcode_district, property_type, count(*) AS num_transactions FROM (
  SELECT postcode_district, CASE property_type {labels} END AS property_type
  FROM ({enriched_sales_sql()}) WHERE postcode IS NOT NULL AND year = 2023)
WHERE property_type IS NOT NULL AND postcode_district IS NOT NULL
GROUP BY ALL"""


PROPERTY_TYPE_MIX_SQL = _type_mix_sql()
