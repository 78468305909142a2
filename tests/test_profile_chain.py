"""Reports, profile and serving queries over a small made-up data set, against values worked out by hand.

Flats in three districts sell at one price a year: E3 with a rising market, M1 at a
constant price, SW4 without a polygon.  N5 has exactly 60 sales in one year, and E8 none
in the anchor year.
"""

import datetime

import numpy as np
import pytest

from estatelens.geometry import wkb
from estatelens.plans import  profile, reports, serving
from estatelens.sources.tables import DISTRICT_SCHEMA, SALES_SCHEMA, SMALL_AREA_SCHEMA

YEARS = range(2018, 2024)
E3_PRICES = dict(zip(YEARS, (100_000, 110_000, 121_000, 121_000, 242_000, 121_000)))


def square(x, y, size):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return wkb.write(wkb.POLYGON, [[np.array(corners, float)]])


def sales(postcode, year, price, number, kind="F"):
    return [{"transaction_id": f"{postcode}-{year}-{kind}-{i}", "price": price, "postcode": postcode,
             "date_transfer": f"{year}-03-01 00:00", "property_type": kind} for i in range(number)]


def small_area(code, x, y, size, population, crime):
    return {"lsoa11cd": code, "lsoa11nmw": f"Area {code}", "LADnm": "Town", "TotPop": population,
            "Pop16_59": population // 2, "Pop60plus": population // 4, "CriScore": crime, "srid": 27700,
            "geometry": square(x, y, size)}


def write(spark, rows, schema, path):
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(path)


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("town"))
    rows = sales("E3 4AB", 2023, 400_000, 2, "D") + sales("E3 4AB", 2023, 1, 1, "?")
    for year in YEARS:
        rows += sales("E3 4AB", year, E3_PRICES[year], 61) + sales("M1 1AA", year, 300_000, 61)
        rows += sales("SW4 1AA", year, 200_000, 61) + sales("N5 1AA", year, 500_000, 60 if year == 2020 else 61)
        rows += sales("E8 1AA", year, 250_000, 61 if year < 2023 else 0)
    write(spark, rows, SALES_SCHEMA, f"{folder}/price_paid.parquet")
    places = [(1, "E3", "E", 530_000), (2, "N5", "N", 531_000), (3, "M1", "M", 540_000)]
    write(spark, [{"DistID": i, "PostDist": d, "PostArea": a, "Locale": "Here", "srid": 27700,
                   "geometry": square(x, 180_000, 1000)} for i, d, a, x in places],
          DISTRICT_SCHEMA, f"{folder}/postal_districts.parquet")
    write(spark, [small_area("a1", 530_100, 180_100, 100, 100, 1.0), small_area("a2", 530_500, 180_500, 200, 300, 2.0),
                  small_area("border", 530_950, 180_100, 100, 999, 9.0),  # half in E3, half in N5
                  small_area("m1", 540_100, 180_100, 100, 50, 4.0)],
          SMALL_AREA_SCHEMA, f"{folder}/small_areas.parquet")
    return folder


@pytest.fixture(scope="module")
def stored(spark, town):
    return profile.district_profile(spark, town)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_report_ranks_by_growth_without_thin_and_unanchored_districts(spark, town):
    report = reports.growth_report(spark, town).select("postcode_district", "year", "growth_5y_pct").collect()
    # E3 changes by 10, 10, 0, 100 and -50 per cent: 14 on average
    growth = [("E3", 14.0), ("M1", 0.0), ("SW4", 0.0)]
    assert [tuple(r) for r in report] == [(d, y, g) for d, g in growth for y in reversed(YEARS)]


def test_screens_and_growth_of_single_districts(spark, town):
    assert rows(reports.thin_districts(spark, town), "postcode_district", "thin_years", "min_transactions") == [("N5", 1, 60)]
    assert rows(reports.top_growth_districts(spark, town, k=2), "rank", "postcode_district", "growth_5y_pct") == [
        (1, "E3", 14.0), (2, "M1", 0.0)]


def test_history_and_type_mix(spark, town):
    assert rows(reports.price_history_for_districts(spark, town), "year_start", "num_transactions", "median_price") == [
        (datetime.date(y, 1, 1), 61, E3_PRICES[y]) for y in YEARS]
    assert reports.price_history_for_districts(spark, town, []).count() == 0
    assert rows(reports.type_mix_for_districts(spark, town), "property_type", "num_transactions") == [
        ("Detached", 2), ("Flat", 61)]


def test_profile_joins_prices_to_the_small_areas_wholly_inside(stored):
    assert rows(stored, "postcode_district", "zone", "year", "median_price", "growth_5y_pct", "count_small_areas",
                "population", "population_density", "crime_avg") == [
        ("E3", "Greater London", 2023, 121_000, 14.0, 2, 400, 400.0, 1.5),
        ("M1", "Outside London", 2023, 300_000, 0.0, 1, 50, 50.0, 4.0)]


def test_small_areas_on_a_border_belong_nowhere(spark, town):
    assert rows(profile.unmatched_small_areas(spark, town), "lsoa11cd") == [("border",)]
    assert rows(serving.small_area_drilldown(spark, town, scores=["crime_score"]), "lsoa11cd", "crime_score") == [
        ("a1", 1.0), ("a2", 2.0)]


@pytest.mark.parametrize("from_store", [True, False])
def test_serving_queries(spark, town, stored, from_store):
    given = {"profile": stored} if from_store else {}
    compare = serving.compare_districts(spark, town, metrics=["avg_price"], **given)
    assert rows(compare, "postcode_district", "avg_price") == [("E3", 121_000.0)]
    assert serving.compare_districts(spark, town, threshold=61, **given).count() == 0
    assert rows(serving.metric_scale(spark, town, **given), "postcode_district", "scaled", "band") == [
        ("E3", 0.0, 1), ("M1", 1.0, 9)]
    pairs = serving.metric_pairs(spark, town, x_range=(1.5, 3), **given)
    assert rows(pairs, "postcode_district", "x_value", "y_value") == [("E3", 1.5, 121_000.0)]
    assert rows(serving.regional_extract(spark, town, **given), "lsoa11cd", "postcode_district") == [("a1", "E3"), ("a2", "E3")]


def test_long_metrics_display_names_and_features(spark, town, stored):
    long = serving.district_metrics_long(spark, town, profile=stored)
    assert rows(long.where("metric = 'population'"), "postcode_district", "value") == [("E3", 400.0), ("M1", 50.0)]
    shown = serving.profile_display_names(spark, town, profile=stored)
    assert rows(shown, "PostcodeDistrict", "Growth5YPct") == [("E3", 14.0), ("M1", 0.0)]
    feature = profile.district_geojson_export(spark, town, profile=stored).where("postcode_district = 'E3'").selectExpr(
        "get_json_object(feature, '$.properties.median_price')", "get_json_object(feature, '$.geometry.type')").first()
    assert tuple(feature) == ("121000", "Polygon")


def test_plans_read_sales_once(spark, town):
    for query in (reports.district_price_history, reports.top_growth_districts, profile.profile_frame,
                  serving.compare_districts, serving.metric_pairs):
        plan = query(spark, town)._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Relation" in line and "transaction_id#" in line for line in plan.splitlines()) == 1
