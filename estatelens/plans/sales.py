"""Loading and enriching the raw sales: the first step of every sales job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.dates import parse_sale_date
from estatelens.functions.postcodes import london_zone, postcode_parts
from estatelens.sources.tables import SALES_SCHEMA, read_sales
from estatelens.workspace import output_path

ENRICHED_COLUMNS = ("transaction_id", "price", "property_type", "postcode", "postcode_area",
                    "postcode_district", "postcode_sector", "zone", "year")


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Add ``sale_date`` (timestamp without zone, null when unparseable) and its ``year``."""
    sale_date = parse_sale_date(F.col("date_transfer"))
    return sales.withColumn("sale_date", sale_date).withColumn("year", F.year("sale_date").cast("int"))


def enrich(sales: DataFrame, leading_area: bool = False) -> DataFrame:
    """Add postcode area, district and sector, London zone and sale year.

    ``leading_area`` takes the area from the leading letters only, which places ``SW1A`` in London.
    """
    parts = postcode_parts(F.col("postcode"), leading_area=leading_area)
    df = sales.withColumn("_parts", parts).select("*", "_parts.*").drop("_parts")
    return df.withColumns({
        "zone": london_zone(F.col("postcode_area"), F.col("postcode_district")),
        "year": F.year(parse_sale_date(F.col("date_transfer"))).cast("int"),
    })


def sales_with_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales with null postcodes dropped (blank ones stay, as 'Unknown')."""
    return enrich(read_sales(spark, data_dir).where(F.col("postcode").isNotNull()))


def all_sales_with_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched sales of both deliveries, null postcodes dropped."""
    sales = read_sales(spark, data_dir).unionByName(read_sales(spark, data_dir, "price_paid_recent"))
    return enrich(sales.where(F.col("postcode").isNotNull()))


def sales_typed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed sales table: all input columns plus ``sale_date`` and ``year``, stored by year.

    The stored schema is checked before any row is read.
    """
    typed = with_sale_date(read_sales(spark, data_dir))
    out = out_dir or output_path(spark, "sales_typed_load")
    typed.write.mode("overwrite").partitionBy("year").parquet(out)
    schema = T.StructType(SALES_SCHEMA.fields + [T.StructField("sale_date", T.TimestampNTZType()),
                                                T.StructField("year", T.IntegerType())])
    return spark.read.schema(schema).parquet(out)


def sales_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sale with postcode parts, zone and year, stored by year for reuse by aggregates."""
    enriched = enrich(read_sales(spark, data_dir)).select(*ENRICHED_COLUMNS)
    out = out_dir or output_path(spark, "sales_enriched")
    enriched.write.mode("overwrite").partitionBy("year").parquet(out)
    return spark.read.schema(enriched.schema).parquet(out).select(*ENRICHED_COLUMNS)


def split_postcode_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postcode split that keeps punctuation in the district, one row per sale."""
    sales = read_sales(spark, data_dir)
    parts = postcode_parts(F.col("postcode"), keep_punctuation=True)
    return sales.select("transaction_id", "postcode", parts.alias("_p")).select(
        "transaction_id", "postcode", "_p.*")


def _sql_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def enriched_sales_sql(source: str = "price_paid") -> str:
    """DuckDB SQL for the enriched sales (postcode parts, zone, year) over a ``price_paid`` view."""
    from estatelens import config as C

    return f"""
SELECT *,
  CASE WHEN postcode_area IN ({_sql_list(C.CENTRAL_LONDON_AREAS)})
         OR postcode_district IN ({_sql_list(C.CENTRAL_LONDON_DISTRICTS)}) THEN 'Central London'
       WHEN postcode_area IN ({_sql_list(C.GREATER_LONDON_AREAS)}) THEN 'Greater London'
       ELSE 'Outside London' END AS zone
FROM (
  SELECT *,
    CASE WHEN _blank THEN 'Unknown' ELSE regexp_replace(_tok[1], '[^A-Za-z]', '', 'g') END AS postcode_area,
    CASE WHEN _blank THEN 'Unknown' ELSE regexp_replace(_tok[1], '[^A-Za-z0-9]', '', 'g') END AS postcode_district,
    CASE WHEN _blank OR len(_tok) < 2 OR _tok[2] = '' THEN 'Unknown'
         ELSE regexp_replace(_tok[1], '[^A-Za-z0-9]', '', 'g') || '-' || substr(_tok[2], 1, 1) END AS postcode_sector,
    CASE WHEN regexp_full_match(date_transfer, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?')
         THEN CAST(year(try_strptime(date_transfer, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])) AS INTEGER)
         END AS year
  FROM (SELECT *, postcode IS NULL OR regexp_replace(postcode, '^\\s+|\\s+$', '', 'g') = '' AS _blank,
               string_split_regex(regexp_replace(postcode, '^\\s+|\\s+$', '', 'g'), '\\s+') AS _tok
        FROM {source})
)"""
