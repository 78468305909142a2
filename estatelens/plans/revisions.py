"""Price trends kept current file by file, with a log of every revised group.

Sales are stored as counts per sector group and price, which add up to those of
districts and areas.  A monthly file adds signed counts: what its lines put in,
less what they replace.  Only groups with such a change are computed again.
Steps that sort or hash many rows are dealt out by number of rows, so a task
needs no more memory when there are more sales.

``root`` holds plain tables, each partitioned by month; the sales before any
file have the month ``START``:

- ``records``: what a month leaves of each sale that it touches;
- ``counts``: signed numbers of sales per sector group and price;
- ``revisions``: the new statistics of the groups that changed;
- ``applied``: the months that are done, written last.

A stopped run leaves its month out of ``applied``.  The next run computes it
again from the same lines and replaces its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.operators import pricestats as ps
from estatelens.operators.changes import one_row_per_id
from estatelens.plans import trends
from estatelens.plans.feed import parsed_lines
from estatelens.plans.sales import enrich
from estatelens.sources import feed
from estatelens.sources.tables import read_sales
from estatelens.workspace import output_path

START = "0000-00"
ROWS_PER_TASK = 250_000
UNBUFFERED = 200  # a shuffle to at most so many partitions keeps no rows in memory
GROUP = "postcode_area string, postcode_district string, postcode_sector string, zone string, property_type string, year int"
SCHEMAS = {
    "records": f"transaction_id string, counted boolean, price long, {GROUP}, month string",
    "counts": f"{GROUP}, price long, _rows long, month string",
    "revisions": f"level string, {GROUP}, num_transactions long, avg_price double, median_price long, month string",
    "applied": "month string",
}


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}")


def write(df: DataFrame, root: str, table: str) -> None:
    """Replace the partitions of the months in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{root}/{table}")


def write_start(df: DataFrame, root: str, table: str) -> None:
    """Replace the partition of the sales before any file; with one partition there is nothing to sort by month."""
    df.drop("month").write.mode("overwrite").parquet(f"{root}/{table}/month={START}")


def tasks(spark: SparkSession, rows: int) -> int:
    """How many tasks share ``rows`` rows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def as_records(sales: DataFrame) -> DataFrame:
    """Sales with ``month`` and ``record_status`` as records; those deleted or without a postcode count in no group."""
    counted = F.col("postcode").isNotNull() & (F.col("record_status") != "D")
    return enrich(sales).select("transaction_id", F.coalesce(counted, F.lit(False)).alias("counted"), "price",
                                *trends.SECTOR_COLUMNS[:-1], F.coalesce("year", F.lit(0)).alias("year"), "month")


def start(sales: DataFrame, root: str) -> None:
    """Store the sales, one per transaction_id, as they are before any monthly file."""
    spark = sales.sparkSession
    number = tasks(spark, sales.count())
    used = sales.select("transaction_id", "price", "postcode", "property_type", "date_transfer").repartition(number, "transaction_id")
    write_start(as_records(one_row_per_id(used).withColumns({"record_status": F.lit("A"), "month": F.lit(START)})), root, "records")
    groups = read(spark, root, "records").where("counted").repartition(number, "postcode_sector", "property_type", "year", "price")
    write_start(groups.groupBy(*trends.SECTOR_COLUMNS, "price").agg(F.count("*").alias("_rows")), root, "counts")
    spark.createDataFrame([(START,)], SCHEMAS["applied"]).write.mode("overwrite").parquet(f"{root}/applied")


def signed_counts(records: DataFrame) -> DataFrame:
    """What each month after the start changes, per sector group and price, from all records of the sales that it touches."""
    fields = [*trends.SECTOR_COLUMNS, "price"]
    before = F.lag(F.struct("counted", *fields)).over(Window.partitionBy("transaction_id").orderBy("month"))
    entry = lambda source, sign: F.struct(*[source(c).alias(c) for c in ["counted", *fields]], F.lit(sign).alias("_rows"))
    both = records.withColumn("_before", before).select("month", F.explode(F.array(
        entry(F.col, 1), entry(lambda c: F.col(f"_before.{c}"), -1))).alias("_entry"))
    return (both.where(f"month > '{START}' and _entry.counted").select("month", "_entry.*")
            .groupBy(*fields, "month").agg(F.sum("_rows").alias("_rows")).where("_rows != 0"))


def by_level(counts: DataFrame) -> DataFrame:
    """Each count once for its area, its district and its sector, with the keys of that group as ``_group``."""
    parts = trends.SECTOR_COLUMNS[:3]
    groups = [F.struct(F.lit(level).alias("level"),
                       *[(F.col(p) if i <= depth else F.lit(None).cast("string")).alias(p) for i, p in enumerate(parts)],
                       *trends.SECTOR_COLUMNS[3:]) for depth, level in enumerate(("area", "district", "sector"))]
    return counts.select(F.explode(F.array(*groups)).alias("_group"), "price", "_rows", "month")


def revised(counts: DataFrame, months: Sequence[str]) -> DataFrame:
    """Statistics after each of ``months`` for the groups that the month changes; an emptied group has 0 sales."""
    number = tasks(counts.sparkSession, 3 * (len(months) + 1) * counts.count())  # a count is used for each level and month
    # stored counts take few bytes, so one task may read millions; they are dealt out before they are tripled
    even = lambda rows: rows.repartition(min(number, UNBUFFERED), "postcode_sector", "property_type", "year", "price")
    dealt = lambda rows: by_level(even(rows)).repartition(number, "_group")
    # sales that move within a district or an area leave it as it is
    changes = dealt(counts.where(F.col("month").isin(list(months)))).groupBy("_group", "price", "month").agg(
        F.sum("_rows").alias("_rows")).where("_rows != 0")
    touched = changes.groupBy("_group").agg(F.collect_set("month").alias("_months"))
    after = (dealt(counts).join(touched, "_group")
             .select("_group", "price", "_rows", F.explode(F.filter("_months", lambda m: m >= F.col("month"))).alias("month"))
             .groupBy("month", "_group", "price").agg(F.sum("_rows").alias("_rows")))
    found = ps.group_statistics(after, ["month", "_group"])
    return found.select("_group.*", "num_transactions", F.round("avg_price", 1).alias("avg_price"),
                        F.when(F.col("num_transactions") > 0, F.col("median_price")).alias("median_price"), "month")


def apply_files(parsed: DataFrame, root: str) -> DataFrame:
    """Apply the months of parsed feed lines that aren't applied yet and return the whole log of revisions.

    Months are applied in their order; one that comes after a later month has been applied is an error.
    """
    spark = parsed.sparkSession
    done = [r.month for r in read(spark, root, "applied").distinct().collect()]  # one row per month
    pending = parsed.where(~F.col("month").isin(done))
    months = sorted(r.month for r in pending.select("month").distinct().collect())
    if months and months[0] < max(done):
        raise ValueError(f"month {months[0]} comes after {max(done)} has been applied")
    if months:
        lines = feed.records(feed.valid(pending))
        fields = ["record_status", "price", "postcode", "property_type", "date_transfer"]
        last = lines.groupBy("transaction_id", "month").agg(F.max(F.struct("line_no", *fields)).alias("_last"))
        write(as_records(last.select("transaction_id", "month", *[f"_last.{f}" for f in fields])), root, "records")
        records = read(spark, root, "records").where(F.col("month").isin(done + months))
        number = tasks(spark, records.count())
        ids = records.where(F.col("month").isin(months)).select("transaction_id").repartition(number, "transaction_id").distinct()
        changes = signed_counts(records.repartition(number, "transaction_id").join(ids, "transaction_id", "left_semi"))
        write(changes.where(F.col("month").isin(months)), root, "counts")
        counts = read(spark, root, "counts").where(F.col("month").isin(done + months))
        write(revised(counts, months), root, "revisions")
        spark.createDataFrame([(m,) for m in months], SCHEMAS["applied"]).coalesce(1).write.mode("append").parquet(f"{root}/applied")
    return read(spark, root, "revisions")


def trend_revisions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every group that a monthly file changes, with its number of sales, mean and median price after the file."""
    root = root or output_path(spark, "trend_revisions")
    start(read_sales(spark, data_dir), root)
    return apply_files(parsed_lines(spark, data_dir), root).select("month", *trends.LEVEL_KEYS, "num_transactions", "avg_price", "median_price")
