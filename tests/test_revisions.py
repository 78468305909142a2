"""The log of revised groups against groups collected again after every file."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from estatelens.operators.changes import apply_operations, one_row_per_id
from estatelens.plans import feed as plans
from estatelens.plans import revisions
from estatelens.plans.sales import enrich
from estatelens.sources import feed
from estatelens.sources.tables import read_sales


def collected(sales):
    """All prices of each group at the three levels."""
    groups = defaultdict(list)
    for r in enrich(sales.where("postcode is not null")).collect():
        parts = (r.postcode_area, r.postcode_district, r.postcode_sector)
        for i, level in enumerate(("area", "district", "sector"), 1):
            groups[level, *parts[:i], *[None] * (3 - i), r.zone, r.property_type, r.year or 0].append(r.price)
    return {key: sorted(prices) for key, prices in groups.items()}


def test_revisions_equal_groups_collected_after_each_file(spark, sf0001):
    base = one_row_per_id(read_sales(spark, sf0001))
    parsed = plans.parsed_lines(spark, sf0001).cache()
    operations = feed.records(feed.valid(parsed))
    months = sorted(r.month for r in parsed.select("month").distinct().collect())
    expected, before = {}, collected(base)
    for month in months:
        after = collected(apply_operations(base, operations.where(F.col("month") <= month)))
        for key in before.keys() | after.keys():
            prices = after.get(key, [])
            if prices != before.get(key, []):
                mean = math.floor(sum(prices) / len(prices) * 10 + 0.5) / 10 if prices else None
                expected[month, *key] = (len(prices), mean, prices[(len(prices) - 1) // 2] if prices else None)
        before = after
    found = {tuple(r[:8]): tuple(r[8:]) for r in revisions.trend_revisions(spark, sf0001).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    for key, (number, mean, median) in expected.items():
        assert found[key] == (number, mean if mean is None else pytest.approx(mean, abs=1e-6), median)


def test_months_applied_one_by_one_or_again_change_nothing(spark, sf0001, tmp_path):
    parsed = plans.parsed_lines(spark, sf0001)
    whole = sorted(revisions.trend_revisions(spark, sf0001, str(tmp_path / "whole")).select(*revisions.trends.LEVEL_KEYS, "month", "num_transactions", "median_price").collect(), key=str)
    root = str(tmp_path / "parts")
    revisions.start(read_sales(spark, sf0001), root)
    revisions.apply_files(parsed.where("month <= '2024-02'"), root)
    # a run that stopped before it recorded its month: its partitions are there, the month isn't
    spark.createDataFrame([(revisions.START,), ("2024-01",)], "month string").write.mode("overwrite").parquet(f"{root}/applied")
    revisions.apply_files(parsed.where("month <= '2024-04'"), root)
    revisions.apply_files(parsed, root)
    log = revisions.apply_files(parsed, root)
    assert sorted(log.select(*revisions.trends.LEVEL_KEYS, "month", "num_transactions", "median_price").collect(), key=str) == whole
    late = parsed.where("month = '2024-01'").withColumn("month", F.lit("2023-12"))
    with pytest.raises(ValueError, match="2023-12"):
        revisions.apply_files(late, root)


def test_no_sales_and_no_lines(spark, sf0001, tmp_path):
    root = str(tmp_path)
    revisions.start(read_sales(spark, sf0001).where("false"), root)
    parsed = plans.parsed_lines(spark, sf0001)
    assert revisions.apply_files(parsed.where("reason is not null"), root).count() == 0


def test_more_counts_are_shared_by_more_tasks(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path)
    log = sorted(map(repr, revisions.trend_revisions(spark, sf0001, root).collect()))
    counts = revisions.read(spark, root, "counts")
    months = sorted(r.month for r in counts.select("month").distinct().collect())[1:]
    monkeypatch.setattr(revisions, "ROWS_PER_TASK", 500)
    found = revisions.revised(counts, months)
    assert found.rdd.getNumPartitions() >= 3 * counts.count() // 500
    columns = ["month", *revisions.trends.LEVEL_KEYS, "num_transactions", "avg_price", "median_price"]
    assert sorted(map(repr, found.select(columns).collect())) == log
