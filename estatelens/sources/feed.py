"""Parsing and validation of monthly change-file lines.

Each line is one CSV record of the 16 sales fields, the last being the
record status (A add, C change, D delete).  Parsing is pure regular
expressions inside the JVM; a line that cannot be applied gets the first
reason that fits, in this order: empty, malformed, header, field_count,
bad_id, bad_price, bad_status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.sources.tables import SALES_COLUMNS

_FIELD = r'"(?:[^"]|"")*+"|[^",]*+'
WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
# A comma outside quotes is followed by an even number of quote characters.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
GUID = r"^\{[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\}$"
FILE_MONTH = r"([0-9]{4}-[0-9]{2})"
FEED_FIELD_COUNT = len(SALES_COLUMNS)


def _unquote(f: Column) -> Column:
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(f.startswith('"'), inner).otherwise(f)


def line_text(line: Column) -> Column:
    """A line without trailing white space: what counts when lines are compared or split."""
    return F.regexp_replace(line, r"(?U)\s+$", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``month``, ``fields`` (unquoted, empty as null), ``reason`` (null when valid) to feed lines."""
    raw = F.split(F.col("_text"), FIELD_SEPARATOR, -1)
    fields = F.transform(raw, lambda f: F.nullif(_unquote(f), F.lit("")))
    df = lines.withColumn("_text", line_text(F.col("line"))).withColumn("fields", fields)
    first, price, status = F.get("fields", 0), F.get("fields", 1), F.get("fields", FEED_FIELD_COUNT - 1)
    price_ok = price.rlike("^[0-9]+$") & (price.try_cast("bigint") > 0)
    reason = (
        F.when(F.col("_text") == "", F.lit("empty"))
        .when(~F.col("_text").rlike(WELL_FORMED), F.lit("malformed"))
        .when(first.eqNullSafe(F.lit("transaction_id")), F.lit("header"))
        .when(F.size("fields") != FEED_FIELD_COUNT, F.lit("field_count"))
        .when(~F.coalesce(first.rlike(GUID), F.lit(False)), F.lit("bad_id"))
        .when(~F.coalesce(price_ok, F.lit(False)), F.lit("bad_price"))
        .when(~F.coalesce(status.isin("A", "C", "D"), F.lit(False)), F.lit("bad_status"))
    )
    month = F.regexp_extract(F.col("file_name"), FILE_MONTH, 1)
    return df.withColumn("reason", reason).withColumn("month", month).drop("_text")


def records(parsed_valid: DataFrame) -> DataFrame:
    """The 16 typed sales columns of valid lines, with ``month`` and ``line_no`` for ordering."""
    cols = []
    for i, (name, dtype) in enumerate(SALES_COLUMNS):
        v = F.get("fields", i)
        cols.append((v.cast(dtype) if name == "price" else v).alias(name))
    return parsed_valid.select("month", "file_name", "line_no", *cols)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())
