"""Yearly sale-price statistics, dispersion ratios, median growth and quality flags.

Statistics are computed in three steps that all stay inside Spark:

1. count the sales per (group, price): a hash aggregate with map-side
   combine, so a hot group (one district can hold a large share of all
   sales) shrinks to its distinct prices before the only shuffle of raw data;
2. a window over each group, ordered by price, gives running counts and the
   group mean; quantiles are the smallest prices whose running count reaches
   the exact rank, and the central moments use the exact mean (two-pass,
   numerically stable);
3. an aggregate per group, which reuses the window's partitioning.

Quantiles are exact: ``pQ`` is the smallest price with at least q * n prices at
or below it.  Growth is a window over a series (the group keys without year)
ordered by year, which only touches aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.config import PRICE_QUANTILES, QualityLimits

STAT_COLUMNS = (
    "num_transactions", "avg_price", "stddev_price", "p25_price", "median_price", "p75_price",
    "p90_price", "p95_price", "skewness_price", "kurtosis_price", "coef_var", "iqr",
    "median_mean_diff", "median_mean_diff_pct", "iqr_pct",
)
GROWTH_COLUMNS = ("lag_median_price", "median_pct_change_1_year", "roll_median_pct_2_year",
                  "roll_median_pct_5_year")


def price_counts(sales: DataFrame, keys: Sequence[str], price: str = "price") -> DataFrame:
    """Number of rows per (group, price); the pre-aggregation behind every statistic."""
    return sales.groupBy(*keys, price).agg(F.count(F.lit(1)).alias("_rows"))


def group_statistics(counts: DataFrame, keys: Sequence[str], price: str = "price") -> DataFrame:
    """Exact count, mean, deviation, quantiles, skewness and kurtosis per group.

    ``counts`` holds one row per (group, price) with the row count ``_rows``;
    a null price counts towards ``num_transactions`` only.
    """
    p = F.col(price)
    valid = F.when(p.isNotNull(), F.col("_rows")).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    running = group.orderBy(F.col(price).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    w = counts.select(
        *keys, price, "_rows",
        F.sum(valid).over(running).alias("_cum"),
        F.sum(valid).over(group).alias("_n"),
        F.try_divide(F.sum(p * F.col("_rows")).over(group), F.sum(valid).over(group)).alias("_mean"),
    )
    dev = p - F.col("_mean")
    c = F.col("_rows").cast("double")
    aggs = [
        F.sum("_rows").alias("num_transactions"),
        F.max("_n").alias("_n"),
        F.max("_mean").alias("_mean"),
        F.sum(c * dev * dev).alias("_m2"),
        F.sum(c * dev * dev * dev).alias("_m3"),
        F.sum(c * dev * dev * dev * dev).alias("_m4"),
    ]
    for name, pct in PRICE_QUANTILES:
        # exact rank test in integers: cum >= pct/100 * n  <=>  100 * cum >= pct * n
        reached = (F.col("_cum") * 100 >= F.col("_n") * pct) & p.isNotNull()
        aggs.append(F.min(F.when(reached, p)).alias(name))
    g = w.groupBy(*keys).agg(*aggs)
    n = F.col("_n").cast("double")
    m2 = F.col("_m2")
    spread = m2 > 0
    return g.select(
        *keys,
        "num_transactions",
        F.when(F.col("_n") > 0, F.col("_mean")).alias("avg_price"),
        F.when(F.col("_n") > 1, F.sqrt(m2 / (n - 1))).alias("stddev_price"),
        *[name for name, _ in PRICE_QUANTILES],
        F.when(spread, F.sqrt(n) * F.col("_m3") / F.pow(m2, 1.5)).alias("skewness_price"),
        F.when(spread, n * F.col("_m4") / (m2 * m2) - 3.0).alias("kurtosis_price"),
    )


def with_dispersion(stats: DataFrame) -> DataFrame:
    """Round the statistics and add the dispersion ratios, computed from the rounded values.

    Percentages multiply before dividing, so the quotient is rounded once and
    a value such as 90.65 rounds half away from zero as its decimal reads.
    """
    avg = F.round("avg_price", 1)
    sd = F.round("stddev_price", 1)
    median = F.col("median_price")
    diff = F.round(median - avg, 1)
    iqr = F.col("p75_price") - F.col("p25_price")
    return stats.withColumns({
        "avg_price": avg,
        "stddev_price": sd,
        "skewness_price": F.round("skewness_price", 2),
        "kurtosis_price": F.round("kurtosis_price", 2),
        "coef_var": F.round(F.try_divide(sd * 100, avg), 1),
        "iqr": iqr,
        "median_mean_diff": diff,
        "median_mean_diff_pct": F.round(F.abs(F.try_divide(diff * 100, median)), 1),
        "iqr_pct": F.round(F.try_divide(iqr * 100, median), 1),
    })


def with_growth(stats: DataFrame, series: Sequence[str], year: str = "year") -> DataFrame:
    """Previous median, yearly change and 2- and 5-row rolling mean change per series.

    Rows are ordered by year with a null year first; frames count rows, so a
    gap of several years counts as one step.  Rolling means use the unrounded
    changes and skip nulls.
    """
    order = Window.partitionBy(*series).orderBy(F.col(year).asc_nulls_first())
    lag = F.lag("median_price").over(order)
    change = F.try_divide((F.col("median_price") - F.col("lag_median_price")) * 100,
                          F.col("lag_median_price"))
    step = stats.withColumn("lag_median_price", lag).withColumn("_change", change)
    return step.withColumns({
        "median_pct_change_1_year": F.round("_change", 1),
        "roll_median_pct_2_year": F.round(F.avg("_change").over(order.rowsBetween(-1, 0)), 1),
        "roll_median_pct_5_year": F.round(F.avg("_change").over(order.rowsBetween(-4, 0)), 1),
    }).drop("_change")


def with_calendar_growth(stats: DataFrame, series: Sequence[str], year: str = "year") -> DataFrame:
    """Yearly change of the median and its mean over 2 and 5 calendar years per series.

    Frames reach back by years, not by rows, so a change across a gap is null
    and rolling means skip missing years.
    """
    order = Window.partitionBy(*series).orderBy(year)
    before = F.max("median_price").over(order.rangeBetween(-1, -1))
    step = stats.withColumn("_before", before).withColumn(
        "_change", F.try_divide((F.col("median_price") - F.col("_before")) * 100, F.col("_before")))
    return step.withColumns({
        "median_pct_change_1_year": F.round("_change", 1),
        "roll_median_pct_2_year": F.round(F.avg("_change").over(order.rangeBetween(-1, 0)), 1),
        "roll_median_pct_5_year": F.round(F.avg("_change").over(order.rangeBetween(-4, 0)), 1),
    }).drop("_before", "_change")


def zero_fill(df: DataFrame) -> DataFrame:
    """Replace null in every numeric column with 0."""
    return df.na.fill(0)


def is_good_sample(limits: QualityLimits) -> Column:
    return (
        (F.col("num_transactions") >= limits.min_transactions)
        & (F.col("coef_var") <= limits.max_coef_var)
        & (F.col("median_mean_diff_pct") <= limits.max_median_mean_diff_pct)
        & (F.col("iqr_pct") <= limits.max_iqr_pct)
    )


def price_statistics(sales: DataFrame, keys: Sequence[str], year: str = "year",
                     fill: bool = True) -> DataFrame:
    """Statistics, ratios and growth per group; series are the keys without ``year``."""
    series = [k for k in keys if k != year]
    stats = with_dispersion(group_statistics(price_counts(sales, keys), keys))
    out = with_growth(stats, series, year)
    out = out.select(*keys, *STAT_COLUMNS, *GROWTH_COLUMNS)
    return zero_fill(out) if fill else out
