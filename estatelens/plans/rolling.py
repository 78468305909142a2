"""Price quantiles of any period from stored monthly summaries.

A month of sales in a district is kept as one quantile sketch per property
type.  Sketches merge, so a period of any length is answered from a few small
rows, without reading the sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.config import PRICE_QUANTILES
from estatelens.functions.dates import parse_sale_date
from estatelens.plans.sales import all_sales_with_postcode
from estatelens.workspace import output_path

SKETCH_SIZE = 2000  # ranks are off by about 0.2 % of the sales at most, and exact up to this many sales
PERIOD = 12  # months
STEP = 3  # months between the ends of two periods


def monthly_summaries(sales: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One price sketch per district, property type and month; ``month`` counts months since the year 0."""
    day = parse_sale_date(F.col("date_transfer"))
    return (sales.select("postcode_district", "property_type", "price", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
            .where("month is not null").groupBy("postcode_district", "property_type", "month")
            .agg(F.count("*").alias("num_transactions"), F.kll_sketch_agg_bigint("price", size).alias("prices")))


def rolling_quantiles(summaries: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Price quantiles over the PERIOD months up to every STEP-th month, for periods that the summaries cover whole."""
    first, last = summaries.agg(F.min("month"), F.max("month")).first()
    if first is None:
        first, last = 0, -1
    nearest = F.col("month") + (STEP - 1) - F.col("month") % STEP
    ends = F.filter(F.sequence(nearest, nearest + PERIOD - STEP, F.lit(STEP)),
                    lambda end: (end - (PERIOD - 1) >= first) & (end <= last))
    merged = (summaries.withColumn("end", F.explode(ends)).groupBy("postcode_district", "property_type", "end")
              .agg(F.sum("num_transactions").alias("num_transactions"), F.kll_merge_agg_bigint("prices", size).alias("prices")))
    day = F.last_day(F.make_date(F.floor(F.col("end") / 12).cast("int"), (F.col("end") % 12 + 1).cast("int"), F.lit(1)))
    return merged.select("postcode_district", "property_type", day.alias("period_end"), "num_transactions", *[
        F.kll_sketch_get_quantile_bigint("prices", F.lit(percent / 100)).alias(name) for name, percent in PRICE_QUANTILES])


def rolling_year_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve-month price quantiles per district and property type at every quarter end."""
    out = out_dir or output_path(spark, "monthly_price_summaries")
    summaries = monthly_summaries(all_sales_with_postcode(spark, data_dir))
    summaries.write.mode("overwrite").parquet(out)
    return rolling_quantiles(spark.read.schema(summaries.schema).parquet(out))
