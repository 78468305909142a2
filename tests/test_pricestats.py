from estatelens.operators import pricestats as ps


def _stats(spark, rows, keys=("k", "year")):
    df = spark.createDataFrame(rows, "k string, year int, price bigint")
    return {(r.k, r.year): r for r in ps.price_statistics(df, list(keys)).collect()}


def test_statistics_of_four_prices(spark):
    r = _stats(spark, [("a", 2020, p) for p in (100, 200, 300, 1000)])[("a", 2020)]
    assert r.num_transactions == 4 and r.avg_price == 400.0 and r.stddev_price == 408.2
    assert (r.p25_price, r.median_price, r.p75_price, r.p90_price, r.p95_price) == (100, 200, 300, 1000, 1000)
    assert r.skewness_price == 1.02 and r.kurtosis_price == -0.77
    assert r.iqr == 200 and r.median_mean_diff == -200.0
    assert r.median_mean_diff_pct == 100.0 and r.iqr_pct == 100.0


def test_coefficient_of_variation_and_single_price(spark):
    got = _stats(spark, [("b", 2020, p) for p in (100, 200, 300)] + [("c", 2020, 500)])
    assert got[("b", 2020)].coef_var == 50.0
    single = got[("c", 2020)]
    # nulls are filled with zero at the end
    assert single.stddev_price == 0 and single.skewness_price == 0 and single.coef_var == 0


def test_quantile_is_smallest_price_reaching_the_rank(spark):
    rows = [("q", 2020, p) for p in range(1, 21)]
    r = _stats(spark, rows)[("q", 2020)]
    assert (r.p25_price, r.median_price, r.p75_price, r.p90_price, r.p95_price) == (5, 10, 15, 18, 19)


def test_growth_counts_rows_not_years(spark):
    medians = [(2016, 100), (2017, 110), (2019, 132), (2020, 99), (2021, 198), (2022, 198), (2023, 297)]
    got = _stats(spark, [("g", y, m) for y, m in medians])
    expect = {2016: (0, 0.0, 0.0, 0.0), 2017: (100, 10.0, 10.0, 10.0), 2019: (110, 20.0, 15.0, 15.0),
              2020: (132, -25.0, -2.5, 1.7), 2021: (99, 100.0, 37.5, 26.3), 2022: (198, 0.0, 50.0, 21.0),
              2023: (198, 50.0, 25.0, 29.0)}
    for y, (lag, ch, r2, r5) in expect.items():
        r = got[("g", y)]
        assert (r.lag_median_price, r.median_pct_change_1_year, r.roll_median_pct_2_year,
                r.roll_median_pct_5_year) == (lag, ch, r2, r5), y


def test_null_year_is_its_own_first_group(spark):
    got = _stats(spark, [("n", None, 100), ("n", 2020, 200)])
    assert got[("n", 0)].num_transactions == 1
    assert got[("n", 2020)].lag_median_price == 100


def test_growth_over_calendar_years_skips_gaps(spark):
    rows = [("s", 2010, 100), ("s", 2011, 110), ("s", 2014, 220), ("s", 2015, 110), ("t", 2012, 0), ("t", 2013, 5)]
    stats = spark.createDataFrame(rows, "series string, year int, median_price long")
    found = ps.with_calendar_growth(stats, ["series"]).orderBy("series", "year").collect()
    assert [tuple(r)[3:] for r in found] == [
        (None, None, None), (10.0, 10.0, 10.0), (None, None, 10.0), (-50.0, -50.0, -20.0), (None, None, None), (None, None, None)]
