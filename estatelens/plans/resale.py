"""Price index from repeated sales of the same property."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.config import ANCHOR_YEAR
from estatelens.plans.sales import with_sale_date
from estatelens.sources.tables import read_sales

PROPERTY = ("property_type", "paon", "saon", "street", "town_city", "district")


def resale_pairs(sales: DataFrame) -> DataFrame:
    """Each two neighbouring sales of a property in different years: type, both years and the log of the price ratio.

    Sales for value with a price, a valid date and an address count.  The
    postcode isn't part of the address, as postcodes get reallocated.  A
    repeated row is a sale of the same day and so changes no pair.
    """
    used = with_sale_date(sales.where("ppd_category = 'A' and price > 0 and paon != '' and street != ''")).where("sale_date is not null")
    order = Window.partitionBy(*PROPERTY).orderBy("sale_date", "transaction_id")
    return (used.select(*PROPERTY[:2], F.coalesce("saon", F.lit("")).alias("saon"), *PROPERTY[3:], "sale_date", "transaction_id", "year", "price")
            .withColumns({"first_year": F.lag("year").over(order), "first_price": F.lag("price").over(order)})
            .where("first_year < year")
            .select("property_type", "first_year", "year", F.ln(F.col("price") / F.col("first_price")).alias("growth")))


def index_from_pairs(pairs: DataFrame, base_year: int = ANCHOR_YEAR) -> DataFrame:
    """The yearly index (``base_year`` is 100) that fits the growth of all pairs best, per property type.

    Spark adds up the pairs of each two years; what is left per type is one
    equation for each year.  Years that no chain of pairs links to the base
    year have no index.
    """
    sums = pairs.groupBy("property_type", "first_year", "year").agg(F.count("*").alias("number"), F.sum("growth").alias("growth"))

    def fitted(own: pd.DataFrame) -> pd.DataFrame:
        linked, before = {base_year}, set()
        while linked != before:
            before = set(linked)
            near = own[own["first_year"].isin(linked) | own["year"].isin(linked)]
            linked.update(near["first_year"], near["year"])
        near = own[own["year"].isin(linked)]
        years = sorted(linked)
        first, last = np.searchsorted(years, near["first_year"]), np.searchsorted(years, near["year"])
        number, growth = near["number"].to_numpy(float), near["growth"].to_numpy()
        weights, change, uses = np.zeros((len(years),) * 2), np.zeros(len(years)), np.zeros(len(years), int)
        for a, b, sign in ((first, last, -1), (last, first, 1)):
            np.add.at(weights, (a, a), number)
            np.add.at(weights, (a, b), -number)
            np.add.at(change, a, sign * growth)
            np.add.at(uses, a, near["number"].to_numpy())
        free = np.array(years) != base_year
        level = np.zeros(len(years))
        level[free] = np.linalg.solve(weights[np.ix_(free, free)], change[free])
        found = pd.DataFrame({"property_type": own["property_type"].iloc[0], "year": years, "index": 100 * np.exp(level), "num_pairs": uses})
        return found[found["num_pairs"] > 0]

    return sums.groupBy("property_type").applyInPandas(fitted, "property_type string, year int, index double, num_pairs long")


def resale_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price index per property type over both deliveries of sales."""
    sales = read_sales(spark, data_dir).unionByName(read_sales(spark, data_dir, "price_paid_recent"))
    return index_from_pairs(resale_pairs(sales))
