"""Monthly change feed: quarantine, merge, per-file summary and restated statistics."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.dates import parse_sale_date
from estatelens.functions.postcodes import postcode_parts
from estatelens.operators.changes import SALES_NAMES, apply_operations, one_row_per_id
from estatelens.plans import trends
from estatelens.plans.sales import enrich
from estatelens.sources import feed
from estatelens.sources.tables import SALES_SCHEMA, read_feed_lines, read_sales
from estatelens.workspace import output_path

COMMIT_SCHEMA = T.StructType([T.StructField("files", T.ArrayType(T.StringType())),
                              T.StructField("version", T.LongType())])


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_lines(read_feed_lines(spark, data_dir))


def monthly_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be applied, with the reason, as stored beside the merged sales."""
    state_dir = output_path(spark, "monthly_feed_quarantine")
    apply_monthly_changes(spark, data_dir, state_dir)
    return FeedState(spark, state_dir).quarantine()


class FeedState:
    """The applied change operations of a sales table, stored per version in one folder.

    ``ops/version=N`` holds the valid records of the files applied by version
    N, ``quarantine/version=N`` their invalid lines and ``commits/version=N``
    the list of all files applied up to N.  A commit is written last, so a
    stopped run restarts from the last commit, and rewriting version N from
    the same input gives the same state.  The current table is merged on
    read: each id takes its latest operation, so a new version costs only
    its own lines, never a rewrite of the whole table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> dict[int, set[str]]:
        path = f"{self.root}/commits"
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(path).collect()
        except Exception as err:  # a missing folder means nothing was committed yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return {}
            raise
        return {r.version: set(r.files) for r in rows}

    def latest(self) -> tuple[int, set[str]]:
        commits = self.commits()
        if not commits:
            return 0, set()
        version = max(commits)
        return version, commits[version]

    def write_version(self, version: int, parsed: DataFrame, applied_before: set[str]) -> set[str]:
        """Store the operations and quarantine of ``parsed`` as ``version``, then commit it."""
        files = {r.file_name for r in parsed.select("file_name").distinct().collect()}
        feed.records(feed.valid(parsed)).write.mode("overwrite").parquet(f"{self.root}/ops/version={version}")
        feed.quarantine(parsed).write.mode("overwrite").parquet(f"{self.root}/quarantine/version={version}")
        self.commit(version, applied_before | files)
        return files

    def commit(self, version: int, files: set[str]) -> None:
        record = json.dumps({"files": sorted(files)})
        self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode(
            "overwrite").text(f"{self.root}/commits/version={version}")

    def operations(self, version: int) -> DataFrame:
        ops = self.spark.read.parquet(f"{self.root}/ops")
        return ops.where(F.col("version") <= version).drop("version")

    def quarantine(self, version: int | None = None) -> DataFrame:
        """Lines that could not be applied up to ``version`` (default: all)."""
        lines = self.spark.read.parquet(f"{self.root}/quarantine")
        return (lines if version is None else lines.where(F.col("version") <= version)).drop("version")

    def current(self, base: DataFrame, version: int | None = None) -> DataFrame:
        """The sales table at ``version`` (default: the last commit)."""
        if version is None:
            version, _ = self.latest()
        table = one_row_per_id(base)
        return apply_operations(table, self.operations(version)) if version else table.select(*SALES_NAMES)


def apply_feed(spark: SparkSession, base: DataFrame, parsed: DataFrame, state_dir: str) -> DataFrame:
    """Apply every not-yet-applied line of ``parsed`` and return the current sales table.

    ``base`` is the sales table before any monthly file.  Lines are told apart
    by file and line number, as a month can arrive in several parts.
    """
    state = FeedState(spark, state_dir)
    version, applied = state.latest()
    pending = parsed
    if version:
        place = ["file_name", "line_no"]
        done = state.operations(version).select(*place).union(state.quarantine(version).select(*place))
        pending = parsed.join(done, place, "left_anti")
    if pending.limit(1).count():
        state.write_version(version + 1, pending, applied)
    return state.current(base)


def apply_monthly_changes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current sales table after applying the monthly files in month order.

    The merged table is written beside the stored operations and read back.
    """
    state_dir = state_dir or output_path(spark, "apply_monthly_changes")
    merged = apply_feed(spark, read_sales(spark, data_dir), parsed_lines(spark, data_dir), state_dir)
    merged.write.mode("overwrite").parquet(f"{state_dir}/sales")
    return spark.read.schema(SALES_SCHEMA).parquet(f"{state_dir}/sales")


def monthly_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, adds, changes, deletes, rejects, re-sent lines and late registrations.

    The first month of each trimmed text is an aggregate (combined map-side,
    so thousands of blank lines cost one row each per task) joined back to
    the valid lines only.
    """
    p = parsed_lines(spark, data_dir).withColumn("_text", feed.line_text(F.col("line")))
    first = p.groupBy("_text").agg(F.min("month").alias("_first"))
    ok = F.col("reason").isNull()
    status = F.get("fields", feed.FEED_FIELD_COUNT - 1)
    month_start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    late = ok & (status == "A") & (F.datediff(month_start, F.to_date(parse_sale_date(F.get("fields", 2)))) > 365)
    flagged = p.withColumns({"_late": F.coalesce(late, F.lit(False)), "_status": status})
    valid = flagged.where(ok).join(first, "_text", "left").withColumn("_resent", F.col("_first") < F.col("month"))
    invalid = flagged.where(~ok).withColumn("_resent", F.lit(False))
    rows = valid.drop("_first").unionByName(invalid)
    is_ok = F.col("reason").isNull()
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_ok & (F.col("_status") == "A")).alias("added"),
        F.count_if(is_ok & (F.col("_status") == "C")).alias("changed"),
        F.count_if(is_ok & (F.col("_status") == "D")).alias("deleted"),
        F.count_if(~is_ok).alias("rejected"),
        F.count_if(F.col("_resent")).alias("resent"),
        F.count_if(F.col("_late")).alias("late_added"),
    )


def added_lines(parsed: DataFrame) -> DataFrame:
    """Valid add lines counted per text and month; a digest stands for the text."""
    adds = feed.valid(parsed).where(F.get("fields", feed.FEED_FIELD_COUNT - 1) == "A")
    district = postcode_parts(F.get("fields", 3)).getField("postcode_district")
    return adds.groupBy(
        F.md5(feed.line_text(F.col("line")).cast("binary")).alias("digest"), "month",
        district.alias("postcode_district"), F.get("fields", 1).cast("bigint").alias("price"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def new_sales_per_month(added: DataFrame) -> DataFrame:
    """New sales per file month and district from ``added_lines``.

    A line sent again in a later month counts in its first month only; repeats
    within that month count each.
    """
    per_month = added.groupBy("digest", "month", "postcode_district", "price").agg(F.sum("lines").alias("lines"))
    first = per_month.groupBy("digest").agg(
        F.min(F.struct("month", "postcode_district", "price", "lines")).alias("_f")).select("_f.*")
    return first.groupBy("month", "postcode_district").agg(
        F.sum("lines").alias("num_added"), F.sum(F.col("price") * F.col("lines")).alias("total_price"))


def new_sales_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_sales_per_month(added_lines(parsed_lines(spark, data_dir)))


def restated_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """District groups whose sale count or median price differs between two sales tables.

    Both tables are counted per group and price in one aggregate; running counts
    then give both medians, so no other statistic is computed.
    """
    keys = list(trends.DISTRICT_KEYS)

    def counted(sales: DataFrame, is_before: int) -> DataFrame:
        return enrich(sales.where(F.col("postcode").isNotNull())).select(
            *keys, "price", F.lit(is_before).alias("_before"), F.lit(1 - is_before).alias("_after"))

    prices = counted(before, 1).unionByName(counted(after, 0)).groupBy(*keys, "price").agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(F.col("price").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    has_price = F.col("price").isNotNull()
    sides = ("before", "after")
    priced = {side: F.when(has_price, F.col(f"_{side}")).otherwise(0) for side in sides}
    ranked = prices.select("*", *[F.sum(priced[side]).over(running).alias(f"_upto_{side}") for side in sides],
                           *[F.sum(priced[side]).over(group).alias(f"_all_{side}") for side in sides])
    middle = {side: has_price & (F.col(f"_{side}") > 0) & (F.col(f"_upto_{side}") * 2 >= F.col(f"_all_{side}"))
              for side in sides}
    found = ranked.groupBy(*keys).agg(
        *[F.sum(f"_{side}").alias(f"count_{side}") for side in sides],
        *[F.min(F.when(middle[side], F.col("price"))).alias(f"median_{side}") for side in sides])
    # as in the price statistics, a group with sales but no price has a median of 0, and an unknown year is 0
    found = found.withColumns({f"median_{side}": F.when(F.col(f"count_{side}") > 0, F.coalesce(f"median_{side}", F.lit(0)))
                               for side in sides}).na.fill(0, ["year"])
    return found.where((F.col("count_before") != F.col("count_after"))
                       | ~F.col("median_before").eqNullSafe(F.col("median_after")))


def restated_district_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose sale count or median changed once the monthly files are applied."""
    return restated_groups(one_row_per_id(read_sales(spark, data_dir)), apply_monthly_changes(spark, data_dir))


def price_trends_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-level trends over the sales table after the monthly changes."""
    after = apply_monthly_changes(spark, data_dir)
    t = trends.trends_from_sales(enrich(after.where(F.col("postcode").isNotNull())))
    return t.select(*trends.LEVEL_KEYS, "num_transactions", "avg_price", "median_price",
                    "roll_median_pct_5_year", "is_good_sample")
