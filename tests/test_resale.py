"""The resale index against a plain least-squares fit."""

import math

import numpy as np
import pytest

from estatelens.plans import resale
from estatelens.sources.tables import SALES_SCHEMA, read_sales


def sale(ident, price, date, kind="F", paon="1", street="HIGH ST", saon=None, category="A"):
    row = dict.fromkeys(SALES_SCHEMA.names, "x")
    return row | {"transaction_id": ident, "price": price, "date_transfer": date, "property_type": kind, "paon": paon,
                  "street": street, "saon": saon, "ppd_category": category}


def index(spark, rows):
    pairs = resale.resale_pairs(spark.createDataFrame([tuple(r[n] for n in SALES_SCHEMA.names) for r in rows], SALES_SCHEMA))
    return {(r.property_type, r.year): (r["index"], r.num_pairs) for r in resale.index_from_pairs(pairs).collect()}


def test_index_of_made_up_sales(spark):
    found = index(spark, [
        sale("a", 100, "2021-01-05 00:00"), sale("b", 150, "2022-03-01 00:00"), sale("c", 300, "2023-07-01 00:00"),
        sale("c", 300, "2023-07-01 00:00"),  # the same sale on two rows
        sale("d", 100, "2022-01-01 00:00", paon="2", saon=""), sale("e", 50, "2023-01-01 00:00", paon="2"),  # null saon equals an empty one
        sale("f", 9, "2020-01-01 00:00", paon="3", category="B"), sale("g", 10, "2023-01-01 00:00", paon="3"),
        sale("h", 9, "31/12/2019", paon="4"), sale("i", 10, "2023-01-01 00:00", paon="4"),
        sale("j", 9, "2001-01-01 00:00", paon="5"), sale("k", 10, "2002-01-01 00:00", paon="5"),  # not linked to 2023
        sale("l", 9, "2001-01-01 00:00", kind="O"), sale("m", 10, "2002-01-01 00:00", kind="O")])
    # growth to 2023 was 2 and 1/2, so it cancels out; 2021 lies a factor of 1.5 below 2022
    assert set(found) == {("F", 2021), ("F", 2022), ("F", 2023)}
    assert found["F", 2023] == (100, 2)
    assert found["F", 2022] == (pytest.approx(100), 3) and found["F", 2021] == (pytest.approx(100 / 1.5), 1)


def test_index_equals_least_squares_over_all_pairs(spark, sf001):
    sales = read_sales(spark, sf001).unionByName(read_sales(spark, sf001, "price_paid_recent"))
    pairs = resale.resale_pairs(sales).where("property_type = 'T'").toPandas()
    found = {r.year: r["index"] for r in resale.resale_price_index(spark, sf001).where("property_type = 'T'").collect()}
    years = sorted(found)
    pairs = pairs[pairs.year.isin(years)]
    table = np.zeros((len(pairs), len(years)))
    table[np.arange(len(pairs)), np.searchsorted(years, pairs.year)] += 1
    table[np.arange(len(pairs)), np.searchsorted(years, pairs.first_year)] -= 1
    free = [y != 2023 for y in years]
    level = np.linalg.lstsq(table[:, free], pairs.growth, rcond=None)[0]
    assert len(years) > 20
    for year, value in zip(np.array(years)[free], level):
        assert found[year] == pytest.approx(100 * math.exp(value))
