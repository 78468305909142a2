import pytest
from pyspark.sql import functions as F

from estatelens.functions.postcodes import inner_outer_zone, london_zone, postcode_parts
from estatelens.sources.tables import read_sales_csv

CASES = [
    ("BT7 3AP", "BT", "BT7", "BT7-3", "Outside London"),
    ("N1 9GU", "N", "N1", "N1-9", "Central London"),
    ("BR1 2AB", "BR", "BR1", "BR1-2", "Greater London"),
    ("SW1A 1AA", "SWA", "SW1A", "SW1A-1", "Outside London"),
    ("WC1A 1AY", "WCA", "WC1A", "WC1A-1", "Outside London"),
    ("EC1A 1BB", "ECA", "EC1A", "EC1A-1", "Central London"),
    ("W1D 3QU", "WD", "W1D", "W1D-3", "Greater London"),
    ("e3 4ab", "e", "e3", "e3-4", "Outside London"),
    ("E3, 4AB", "E", "E3", "E3-4", "Greater London"),
    ("UNKNOWN", "UNKNOWN", "UNKNOWN", "Unknown", "Outside London"),
    (None, "Unknown", "Unknown", "Unknown", "Outside London"),
    ("   ", "Unknown", "Unknown", "Unknown", "Outside London"),
    ("  SE1   7PB ", "SE", "SE1", "SE1-7", "Central London"),
    ("E14\t0AE", "E", "E14", "E14-0", "Greater London"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "postcode string")
    p = df.select("postcode", postcode_parts(F.col("postcode")).alias("p")).select("postcode", "p.*")
    return p.withColumn("zone", london_zone(F.col("postcode_area"), F.col("postcode_district"))).collect()


def test_postcode_parts_and_zone(parsed):
    got = {r.postcode: (r.postcode_area, r.postcode_district, r.postcode_sector, r.zone) for r in parsed}
    for pc, area, district, sector, zone in CASES:
        assert got[pc] == (area, district, sector, zone), pc


def test_raw_split_keeps_punctuation(spark):
    df = spark.createDataFrame([("E3, 4AB",), ("N1",)], "postcode string")
    rows = df.select(postcode_parts(F.col("postcode"), keep_punctuation=True).alias("p")).select("p.*").collect()
    assert tuple(rows[0]) == ("E", "E3,", "E3-4")
    assert tuple(rows[1]) == ("N", "N1", "Unknown")


def test_inner_outer_zone(spark):
    df = spark.createDataFrame([("SE15 1AA",), ("HA1 2BB",), ("ME1 1AA",), (None,), ("",)], "postcode string")
    area = postcode_parts(F.col("postcode")).getField("postcode_area")
    got = [r.z for r in df.select(inner_outer_zone(F.col("postcode"), area).alias("z")).collect()]
    assert got == ["Inner London", "Outer London", "Outside London", "Unknown", "Unknown"]


def test_area_from_leading_letters_only(spark):
    df = spark.createDataFrame([("SW1A 1AA",), ("WC1A 1AY",), ("E3 4AB",), (None,)], "postcode string")
    parts = df.select(postcode_parts(F.col("postcode"), leading_area=True).alias("p")).select("p.*")
    assert [r.postcode_area for r in parts.collect()] == ["SW", "WC", "E", "Unknown"]


def test_sales_from_csv(spark, tmp_path):
    # made-up sale with a comma and a doubled quote inside quoted text
    (tmp_path / "sales.csv").write_text(
        '"{A}","250000","2021-05-04 00:00","E3 4AB","F","N","L","FLAT 1, ""THE MILL""","","HIGH ST","","LONDON","","","A","A"\n')
    sale = read_sales_csv(spark, str(tmp_path)).first()
    assert (sale.price, sale.postcode, sale.paon) == (250000, "E3 4AB", 'FLAT 1, "THE MILL"')
