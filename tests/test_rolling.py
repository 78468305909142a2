"""Quantiles from merged monthly sketches against sorted prices."""

import bisect
import datetime
from collections import defaultdict

from estatelens.config import PRICE_QUANTILES
from estatelens.functions.dates import parse_sale_date
from estatelens.plans import rolling
from estatelens.plans.sales import all_sales_with_postcode


def compare(found, sales):
    """``sales`` are (district, type, date, price); returns the largest error of a rank as a share of the sales."""
    months = [d.year * 12 + d.month - 1 for _, _, d, _ in sales]
    first, final = min(months), max(months)
    groups = defaultdict(list)
    for (district, kind, _, price), month in zip(sales, months):
        for end in range(month, month + 12):
            if end % 3 == 2 and end - 11 >= first and end <= final:
                last = datetime.date((end + 1) // 12, (end + 1) % 12 + 1, 1) - datetime.timedelta(1)
                groups[district, kind, last].append(price)
    assert {tuple(r[:3]): r.num_transactions for r in found} == {key: len(prices) for key, prices in groups.items()}
    worst = 0
    for r in found:
        prices = sorted(groups[tuple(r[:3])])
        for name, percent in PRICE_QUANTILES:
            rank = -(-percent * len(prices) // 100)
            low, high = bisect.bisect_left(prices, r[name]) + 1, bisect.bisect_right(prices, r[name])
            assert low <= high  # it is one of the prices
            error = max(low - rank, rank - high, 0)
            assert not error or len(prices) >= 100
            worst = max(worst, error / len(prices))
    return worst


def test_quantiles_of_stored_sales(spark, sf001):
    sales = all_sales_with_postcode(spark, sf001)
    rows = sales.select("postcode_district", "property_type", parse_sale_date(sales.date_transfer), "price").collect()
    assert compare(rolling.rolling_year_prices(spark, sf001).collect(), [r for r in rows if r[2]]) <= 0.01


def test_large_groups_stay_within_the_error(spark):
    # made-up prices; small sketches, so that they have to drop values
    rows = [("E1", "F", f"2020-{i % 12 + 1:02}-15", i * 7919 % 100_003) for i in range(60_000)]
    sales = spark.createDataFrame(rows, "postcode_district string, property_type string, date_transfer string, price long")
    found = rolling.rolling_quantiles(rolling.monthly_summaries(sales)).collect()
    assert 0 < compare(found, [(d, k, datetime.date.fromisoformat(day), p) for d, k, day, p in rows]) < 0.005


def test_no_sales(spark):
    none = spark.createDataFrame([], "postcode_district string, property_type string, date_transfer string, price long")
    assert rolling.rolling_quantiles(rolling.monthly_summaries(none)).count() == 0
