"""Profiles of all property types, correlations and fact sheets; made-up rows unless read from the stored tables."""

import random

import pandas as pd
import pytest

from estatelens.plans import dashboard


def test_each_type_drops_its_own_thin_districts(spark):
    # 61 sales are enough, 60 aren't; years before 2018 don't count
    groups = [("E3", "F", 2023, 61), ("E3", "F", 2017, 1), ("E3", "D", 2023, 61), ("E3", "D", 2018, 60), ("N1", "X", 2023, 99), ("N1", "O", 2022, 99)]
    rows = [(district, "Greater London", kind, year, 100 + i) for district, kind, year, n in groups for i in range(n)]
    sales = spark.createDataFrame(rows, "postcode_district string, zone string, property_type string, year int, price long")
    found = dashboard.report_of_all_types(sales).collect()
    assert [(r.postcode_district, r.postcode_area, r.property_type, r.num_transactions, r.median_price) for r in found] == [("E3", "E", "Flat", 61, 130)]


def test_correlations_equal_those_of_pandas(spark):
    rng = random.Random(3)
    rows = [("many", rng.randrange(6), rng.choice([None, 1.5, 2.5, 9.0]), rng.random()) for _ in range(60)]
    rows += [("constant", 5, float(i), 1.0) for i in range(4)] + [("single", 1, 2.0, 3.0), ("two", 1, 2.0, 3.0), ("two", 2, 1.0, 8.0)]
    table = pd.DataFrame(rows, columns=["kind", "price", "growth", "crime"])
    df = spark.createDataFrame(rows, "kind string, price long, growth double, crime double")
    found = dashboard.correlations(df, "kind", ["price", "growth"], ["crime"]).collect()
    assert len(found) == 8
    for r in found:
        own = table[table.kind == r.kind][[r.measure, "crime"]].dropna()
        assert r.num_districts == len(own)
        if own.nunique().min() < 2:
            assert r.correlation is None and r.rank_correlation is None
        else:
            assert r.correlation == pytest.approx(own.corr().iloc[0, 1])
            assert r.rank_correlation == pytest.approx(own.rank().corr().iloc[0, 1])


def test_sheets_show_the_stored_tables_and_a_second_run_replaces_them(spark, sf001):
    sheets = lambda: sorted(map(tuple, dashboard.fact_sheets(spark, "sheets_test").collect()))
    dashboard.store_dashboard(spark, sf001, "sheets_test")
    first = sheets()
    tables = {name: spark.table(f"sheets_test_{name}").drop("geometry", "year_start").toPandas() for name in ("profile", "price_history", "type_mix", "small_areas")}
    assert len(first) == len(tables["profile"]) > 0
    for district, zone, *_, history, mix, areas, worst in first:
        own = tables["price_history"].query("postcode_district == @district and zone == @zone").sort_values("year")
        assert [tuple(h) for h in history] == list(own[["year", "num_transactions", "avg_price", "median_price"]].itertuples(index=False, name=None))
        own = tables["type_mix"].query("postcode_district == @district").sort_values("property_type")
        assert [tuple(m) for m in mix] == list(own[["property_type", "num_transactions"]].itertuples(index=False, name=None))
        own = tables["small_areas"].query("PostDist == @district").sort_values(["overall_score", "lsoa11cd"], ascending=[False, True])
        assert (areas, worst) == (len(own), own.lsoa11cd.iloc[0])
    dashboard.store_dashboard(spark, sf001, "sheets_test")
    assert sheets() == first


def test_sheets_join_without_a_shuffle(spark, sf001, capsys):
    dashboard.store_dashboard(spark, sf001, "shuffle_test")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        dashboard.fact_sheets(spark, "shuffle_test").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
