"""Declared schemas of the input tables and checked readers.

Every input is read with a declared schema after its stored schema has been
checked, so a wrong file fails before any row is processed and the Parquet
scan reads only the columns a job uses.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.workspace import ship_package


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BinaryType()

SALES_COLUMNS = (
    ("transaction_id", S), ("price", L), ("date_transfer", S), ("postcode", S),
    ("property_type", S), ("old_new", S), ("duration", S), ("paon", S), ("saon", S),
    ("street", S), ("locality", S), ("town_city", S), ("district", S), ("county", S),
    ("ppd_category", S), ("record_status", S),
)
SALES_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SALES_COLUMNS])
SALES_REQUIRED = ("transaction_id", "price", "date_transfer", "postcode", "property_type")

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", L), T.StructField("file_name", S),
    T.StructField("line_no", I), T.StructField("line", S),
])

DISTRICT_SCHEMA = T.StructType([
    T.StructField("DistID", L), T.StructField("PostDist", S), T.StructField("PostArea", S),
    T.StructField("Locale", S), T.StructField("srid", I), T.StructField("geometry", B),
])

# Small-area indicator prefixes in stored column order; IMD uses Rank0 and Dec0.
INDICATOR_PREFIXES = ("IMD", "Inc", "Emp", "Edu", "HDD", "Cri", "BHS", "Env", "IDC", "IDO",
                      "CYP", "AS", "GB", "WB", "Ind", "Out")


def _small_area_fields():
    fields = [T.StructField("lsoa11cd", S), T.StructField("lsoa11nm", S), T.StructField("lsoa11nmw", S)]
    for p in INDICATOR_PREFIXES:
        suffix = "0" if p == "IMD" else ""
        fields += [T.StructField(f"{p}Score", D), T.StructField(f"{p}Rank{suffix}", L),
                   T.StructField(f"{p}Dec{suffix}", L)]
    fields += [T.StructField(n, L) for n in ("TotPop", "DepChi", "Pop16_59", "Pop60plus", "WorkPop")]
    fields += [T.StructField("LADcd", S), T.StructField("LADnm", S), T.StructField("srid", I),
               T.StructField("geometry", B)]
    return fields


SMALL_AREA_SCHEMA = T.StructType(_small_area_fields())


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it with another type."""


def check_columns(actual: T.StructType, expected: T.StructType, required=None) -> None:
    """Fail if a required column is missing or typed differently from ``expected``."""
    have = {f.name: f.dataType for f in actual.fields}
    names = required if required is not None else [f.name for f in expected.fields]
    want = {f.name: f.dataType for f in expected.fields}
    problems = []
    for name in names:
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != want[name]:
            problems.append(f"column {name} is {have[name].simpleString()}, expected {want[name].simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_checked(spark: SparkSession, path: str, schema: T.StructType, required=None,
                 fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` after checking the stored schema (a metadata-only step)."""
    ship_package(spark)
    stored = spark.read.format(fmt).load(path).schema
    check_columns(stored, schema, required)
    present = {f.name for f in stored.fields}
    declared = T.StructType([f for f in schema.fields if f.name in present])
    return spark.read.format(fmt).schema(declared).load(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_sales(spark: SparkSession, data_dir: str, table: str = "price_paid") -> DataFrame:
    """A raw sales table with its 16 declared columns."""
    df = read_checked(spark, table_path(data_dir, table), SALES_SCHEMA, SALES_REQUIRED)
    missing = [n for n, _ in SALES_COLUMNS if n not in df.columns]
    if missing:
        df = df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(t).alias(n) for n, t in SALES_COLUMNS])
    return df


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` by the column names in their first line.

    Spark reads one line of each file, in small jobs side by side.
    """
    files = [unquote(name) for name in spark.read.text(path).inputFiles()]

    def header(name: str) -> tuple[str, ...]:
        line = spark.read.text(name).first()
        return tuple(next(csv.reader([line.value.removeprefix("\ufeff")]), ())) if line else ()

    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for name, columns in zip(files, pool.map(header, files)):
            groups.setdefault(columns, []).append(name)
    return groups


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str]) -> DataFrame:
    """CSV files whose first line names the columns, which may be others or in another order in each file.

    The result has the columns of ``schema``; one that a file lacks is null
    there, but a file without a ``required`` one fails the read before any row
    is processed.  Text is kept as it is, only empty text is null.
    """
    declared = {field.name: field for field in schema.fields}
    parts = []
    for columns, files in csv_headers(spark, path).items():
        missing = [name for name in required if name not in columns]
        if missing:
            raise SchemaMismatch(f"missing column {', '.join(missing)} in {files[0]}")
        stored = T.StructType([declared.get(name, T.StructField(name, S)) for name in columns])
        rows = (spark.read.schema(stored).option("header", True).option("escape", '"').option("mode", "FAILFAST")
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(files))
        parts.append(rows.select(*[
            F.lit(None).cast(f.dataType).alias(f.name) if f.name not in columns
            else F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == S else F.col(f.name) for f in schema.fields]))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.union, parts)


def read_sales_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Published sales files: comma-separated, quotes doubled inside quoted text.

    With a header, columns are found by name; without one, all 16 stand in
    their published order.  A line whose price is no number fails the read.
    """
    if header:
        return read_csv_by_name(spark, path, SALES_SCHEMA, SALES_REQUIRED)
    return spark.read.schema(SALES_SCHEMA).option("escape", '"').option("mode", "FAILFAST").csv(path)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "ppd_monthly_lines"), FEED_SCHEMA)


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "postal_districts"), DISTRICT_SCHEMA)


def read_small_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "small_areas"), SMALL_AREA_SCHEMA)
