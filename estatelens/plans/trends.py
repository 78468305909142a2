"""Price-trend jobs: yearly statistics and growth at area, district and sector level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.config import TRENDS_QUALITY, QualityLimits
from estatelens.operators import pricestats as ps
from estatelens.plans.sales import sales_with_postcode
from estatelens.workspace import output_path

LEVEL_KEYS = ("level", "postcode_area", "postcode_district", "postcode_sector", "zone",
              "property_type", "year")
SECTOR_COLUMNS = LEVEL_KEYS[1:]
DISTRICT_KEYS = ("postcode_district", "zone", "property_type", "year")
ZONE_KEYS = ("zone", "property_type", "year")

_FIELD_TYPES = {"level": T.StringType(), "year": T.IntegerType(), "num_transactions": T.LongType(),
                "is_good_sample": T.BooleanType()}
_LONG_STATS = {"p25_price", "median_price", "p75_price", "p90_price", "p95_price", "iqr",
               "lag_median_price"}


def _field(name: str) -> T.StructField:
    if name in _FIELD_TYPES:
        return T.StructField(name, _FIELD_TYPES[name])
    if name in _LONG_STATS:
        return T.StructField(name, T.LongType())
    if name.startswith("postcode_") or name in ("zone", "property_type"):
        return T.StructField(name, T.StringType())
    return T.StructField(name, T.DoubleType())


TREND_COLUMNS = LEVEL_KEYS + ps.STAT_COLUMNS + ps.GROWTH_COLUMNS + ("is_good_sample",)
TREND_SCHEMA = T.StructType([_field(c) for c in TREND_COLUMNS])
# Schema of one stored level (the level is the folder name, not a column).
TREND_LEVEL_SCHEMA = T.StructType([f for f in TREND_SCHEMA.fields if f.name != "level"])


def level_counts(enriched: DataFrame) -> DataFrame:
    """Rows per (level group, price) for all three levels from one scan.

    Sales are counted per sector and price first; the coarser levels add up those counts.
    """
    return summed_by_level(enriched.groupBy(*SECTOR_COLUMNS, "price").agg(F.count(F.lit(1)).alias("_rows")))


def summed_by_level(sectors: DataFrame, *more: str) -> DataFrame:
    """Add up ``_rows`` per sector group and price for all three levels, apart for each value of the columns ``more``."""
    area, district = ["postcode_area"], ["postcode_area", "postcode_district"]
    series = ["zone", "property_type", "year", "price", *more]
    cols = [*SECTOR_COLUMNS, "price", *more]
    grouped = sectors.groupingSets([area + series, district + series, cols], *cols).agg(
        F.sum("_rows").alias("_rows"),
        F.grouping("postcode_district").alias("_gd"),
        F.grouping("postcode_sector").alias("_gs"),
    )
    level = (F.when(F.col("_gd") == 1, F.lit("area"))
             .when(F.col("_gs") == 1, F.lit("district")).otherwise(F.lit("sector")))
    return grouped.select(level.alias("level"), *cols, "_rows")


def trends_from_sales(enriched: DataFrame, limits: QualityLimits = TRENDS_QUALITY) -> DataFrame:
    """The three-level trends table, one row per level and group."""
    keys = list(LEVEL_KEYS)
    counts = level_counts(enriched)
    stats = ps.with_dispersion(ps.group_statistics(counts, keys))
    out = ps.with_growth(stats, [k for k in keys if k != "year"])
    out = ps.zero_fill(out.select(*keys, *ps.STAT_COLUMNS, *ps.GROWTH_COLUMNS))
    return out.withColumn("is_good_sample", ps.is_good_sample(limits))


def write_trends(trends: DataFrame, out_dir: str) -> None:
    """One header CSV output per level (``level=area`` and so on), overwriting."""
    trends.write.mode("overwrite").partitionBy("level").option("header", True).csv(out_dir)


def read_trends(spark: SparkSession, out_dir: str, level: str | None = None) -> DataFrame:
    """Read stored trends back with the declared schema; one level or all three."""
    if level is not None:
        return (spark.read.schema(TREND_LEVEL_SCHEMA).option("header", True)
                .csv(f"{out_dir}/level={level}").withColumn("level", F.lit(level)))
    schema = T.StructType(TREND_LEVEL_SCHEMA.fields + [T.StructField("level", T.StringType())])
    return spark.read.schema(schema).option("header", True).csv(out_dir)


def price_trends(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly price statistics, growth and quality flag per postcode area, district and sector."""
    out = out_dir or output_path(spark, "price_trends")
    write_trends(trends_from_sales(sales_with_postcode(spark, data_dir)), out)
    return read_trends(spark, out).select(*TREND_COLUMNS)


def price_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact statistics and median growth per district, zone, property type and year."""
    return ps.price_statistics(sales_with_postcode(spark, data_dir), list(DISTRICT_KEYS))


def calendar_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median growth per district, zone and property type over calendar years; undated sales take no part."""
    keys = list(DISTRICT_KEYS)
    sales = sales_with_postcode(spark, data_dir).where(F.col("year").isNotNull())
    medians = ps.group_statistics(ps.price_counts(sales, keys), keys).select(*keys, "num_transactions", "median_price")
    return ps.with_calendar_growth(medians, keys[:-1])


def zone_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics per London zone and property type: a coarse market view."""
    return ps.price_statistics(sales_with_postcode(spark, data_dir), list(ZONE_KEYS))


def trend_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of groups and of sales at each trends level."""
    enriched = sales_with_postcode(spark, data_dir)
    cols = ["postcode_area", "postcode_district", "postcode_sector", "zone", "property_type", "year"]
    per_group = enriched.groupingSets(
        [cols[:1] + cols[3:], cols[:2] + cols[3:], cols], *cols
    ).agg(F.count(F.lit(1)).alias("_rows"), F.grouping("postcode_district").alias("_gd"),
          F.grouping("postcode_sector").alias("_gs"))
    level = (F.when(F.col("_gd") == 1, F.lit("area"))
             .when(F.col("_gs") == 1, F.lit("district")).otherwise(F.lit("sector")))
    return per_group.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("num_groups"), F.sum("_rows").alias("num_sales"))


def good_sample_groups(spark: SparkSession, data_dir: str, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """District, type and year groups whose sample passes the quality limits."""
    stats = price_stats_exact(spark, data_dir)
    return stats.where(ps.is_good_sample(limits)).select(
        *DISTRICT_KEYS, "num_transactions", "coef_var", "median_mean_diff_pct", "iqr_pct")


def trend_segment(spark: SparkSession, data_dir: str, property_type: str = "F",
                  first_year: int = 2018, last_year: int = 2023,
                  excluded_zone: str = "Outside London") -> DataFrame:
    """District statistics for one property type, a year range and London zones only."""
    stats = price_stats_exact(spark, data_dir)
    keep = ((F.col("property_type") == property_type) & F.col("year").between(first_year, last_year)
            & ~F.col("zone").eqNullSafe(excluded_zone))
    return stats.where(keep).select(*DISTRICT_KEYS, "num_transactions", "avg_price", "median_price",
                                    "roll_median_pct_5_year")


def _round_sql(expr: str, places: int) -> str:
    # round half away from zero on the shortest decimal text of the double
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"


def price_stats_sql(keys=DISTRICT_KEYS) -> str:
    """DuckDB SQL for exact price statistics per ``keys`` (brute force: every sale ranked in its group)."""
    from estatelens.plans.sales import enriched_sales_sql

    k = ", ".join(keys)
    series = ", ".join(c for c in keys if c != "year")
    r = _round_sql
    quant = ",\n    ".join(f"min(CASE WHEN rn * 100 >= n * {pct} THEN price END) AS {name}"
                            for name, pct in (("p25_price", 25), ("median_price", 50), ("p75_price", 75),
                                              ("p90_price", 90), ("p95_price", 95)))
    return f"""
WITH e AS ({enriched_sales_sql()}),
s AS (SELECT * FROM e WHERE postcode IS NOT NULL),
rk AS (SELECT {k}, price,
         row_number() OVER (PARTITION BY {k} ORDER BY price) AS rn,
         count(*) OVER (PARTITION BY {k}) AS n,
         avg(price) OVER (PARTITION BY {k}) AS mu
       FROM s),
g AS (SELECT {k}, count(*) AS num_transactions, avg(price) AS a, stddev_samp(price) AS sd,
    {quant},
    CASE WHEN sum((price - mu) ^ 2) > 0 THEN sqrt(count(*)) * sum((price - mu) ^ 3) / sum((price - mu) ^ 2) ^ 1.5 END AS sk,
    CASE WHEN sum((price - mu) ^ 2) > 0 THEN count(*) * sum((price - mu) ^ 4) / (sum((price - mu) ^ 2) ^ 2) - 3 END AS ku
  FROM rk GROUP BY ALL),
d AS (SELECT *, {r('a', 1)} AS avg_price, {r('sd', 1)} AS stddev_price,
    {r('sk', 2)} AS skewness_price, {r('ku', 2)} AS kurtosis_price FROM g),
q AS (SELECT *, {r('stddev_price * 100 / nullif(avg_price, 0)', 1)} AS coef_var,
    p75_price - p25_price AS iqr,
    {r('median_price - avg_price', 1)} AS median_mean_diff FROM d),
q2 AS (SELECT *, {r('abs(median_mean_diff * 100 / nullif(median_price, 0))', 1)} AS median_mean_diff_pct,
    {r('iqr * 100.0 / nullif(median_price, 0)', 1)} AS iqr_pct,
    lag(median_price) OVER (PARTITION BY {series} ORDER BY year NULLS FIRST) AS lag_median_price FROM q),
q3 AS (SELECT *, (median_price - lag_median_price) * 100.0 / nullif(lag_median_price, 0) AS ch FROM q2),
q4 AS (SELECT *, {r('ch', 1)} AS median_pct_change_1_year,
    {r(f'avg(ch) OVER (PARTITION BY {series} ORDER BY year NULLS FIRST ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)', 1)} AS roll_median_pct_2_year,
    {r(f'avg(ch) OVER (PARTITION BY {series} ORDER BY year NULLS FIRST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)', 1)} AS roll_median_pct_5_year
  FROM q3)
SELECT {", ".join(c if c != "year" else "coalesce(year, 0) AS year" for c in keys)},
  num_transactions, coalesce(avg_price, 0) AS avg_price, coalesce(stddev_price, 0) AS stddev_price,
  coalesce(p25_price, 0) AS p25_price, coalesce(median_price, 0) AS median_price, coalesce(p75_price, 0) AS p75_price,
  coalesce(p90_price, 0) AS p90_price, coalesce(p95_price, 0) AS p95_price,
  coalesce(skewness_price, 0) AS skewness_price, coalesce(kurtosis_price, 0) AS kurtosis_price,
  coalesce(coef_var, 0) AS coef_var, coalesce(iqr, 0) AS iqr, coalesce(median_mean_diff, 0) AS median_mean_diff,
  coalesce(median_mean_diff_pct, 0) AS median_mean_diff_pct, coalesce(iqr_pct, 0) AS iqr_pct,
  coalesce(lag_median_price, 0) AS lag_median_price, coalesce(median_pct_change_1_year, 0) AS median_pct_change_1_year,
  coalesce(roll_median_pct_2_year, 0) AS roll_median_pct_2_year, coalesce(roll_median_pct_5_year, 0) AS roll_median_pct_5_year
FROM q4"""


PRICE_STATS_EXACT_SQL = price_stats_sql(DISTRICT_KEYS)
ZONE_PRICE_TRENDS_SQL = price_stats_sql(ZONE_KEYS)

CALENDAR_YEAR_GROWTH_SQL = f"""
WITH g AS (SELECT postcode_district, zone, property_type, year, num_transactions, median_price
           FROM ({PRICE_STATS_EXACT_SQL}) WHERE year > 0),
c AS (SELECT g.*, (g.median_price - b.median_price) * 100.0 / nullif(b.median_price, 0) AS ch
      FROM g LEFT JOIN g AS b ON g.postcode_district = b.postcode_district AND g.zone = b.zone
        AND g.property_type = b.property_type AND g.year = b.year + 1),
r AS (SELECT c.postcode_district, c.zone, c.property_type, c.year, c.num_transactions, c.median_price, c.ch,
        avg(o.ch) FILTER (o.year >= c.year - 1) AS two, avg(o.ch) AS five
      FROM c JOIN c AS o ON c.postcode_district = o.postcode_district AND c.zone = o.zone
        AND c.property_type = o.property_type AND o.year BETWEEN c.year - 4 AND c.year
      GROUP BY ALL)
SELECT postcode_district, zone, property_type, year, num_transactions, median_price,
  {_round_sql('ch', 1)} AS median_pct_change_1_year, {_round_sql('two', 1)} AS roll_median_pct_2_year,
  {_round_sql('five', 1)} AS roll_median_pct_5_year
FROM r"""


def _trend_level_counts_sql() -> str:
    from estatelens.plans.sales import enriched_sales_sql
    grouped = ("postcode_area, zone, property_type, year",
               "postcode_area, postcode_district, zone, property_type, year",
               "postcode_area, postcode_district, postcode_sector, zone, property_type, year")
    parts = [f"SELECT '{lvl}' AS level, count(*) AS num_groups, CAST(sum(n) AS BIGINT) AS num_sales FROM "
             f"(SELECT {g}, count(*) AS n FROM s GROUP BY ALL)"
             for lvl, g in zip(("area", "district", "sector"), grouped)]
    return f"WITH s AS (SELECT * FROM ({enriched_sales_sql()}) WHERE postcode IS NOT NULL)\n" + \
        "\nUNION ALL\n".join(parts)


TREND_LEVEL_COUNTS_SQL = _trend_level_counts_sql()

GOOD_SAMPLE_GROUPS_SQL = f"""
SELECT postcode_district, zone, property_type, year, num_transactions, coef_var, median_mean_diff_pct, iqr_pct
FROM ({PRICE_STATS_EXACT_SQL})
WHERE num_transactions >= 30 AND coef_var <= 50 AND median_mean_diff_pct <= 30 AND iqr_pct <= 25"""

TREND_SEGMENT_SQL = f"""
SELECT postcode_district, zone, property_type, year, num_transactions, avg_price, median_price, roll_median_pct_5_year
FROM ({PRICE_STATS_EXACT_SQL})
WHERE property_type = 'F' AND year BETWEEN 2018 AND 2023 AND zone IS DISTINCT FROM 'Outside London'"""
