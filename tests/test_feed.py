from pyspark.sql import functions as F

from estatelens.operators.changes import apply_operations
from estatelens.sources import feed
from estatelens.sources.tables import FEED_SCHEMA, SALES_COLUMNS, SALES_SCHEMA

# Made-up sale ids and records for the tests.
ID1 = "{00000000-0000-0000-0000-000000000001}"
ID2 = "{00000000-0000-0000-0000-000000000002}"
ID3 = "{00000000-0000-0000-0000-000000000003}"


def line(tid, price="100000", status="A", postcode="E3 4AB"):
    fields = [tid, price, "2023-05-01 00:00", postcode, "F", "N", "L", "1", "", "HIGH STREET", "",
              "TOWN", "DISTRICT", "COUNTY", "A", status]
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_reasons_in_order(spark):
    rows = [
        (1, "pp-monthly-update-2024-01.csv", 1, "   "),
        (2, "pp-monthly-update-2024-01.csv", 2, line(ID1).rsplit(",", 1)[0] + ',X"'),
        (3, "pp-monthly-update-2024-01.csv", 3, "transaction_id,price,date_transfer"),
        (4, "pp-monthly-update-2024-01.csv", 4, ",".join(line(ID1).split(",")[:10])),
        (5, "pp-monthly-update-2024-01.csv", 5, line("{not-a-guid}")),
        (6, "pp-monthly-update-2024-01.csv", 6, line(ID1, price="PRICE ON APPLICATION")),
        (7, "pp-monthly-update-2024-01.csv", 7, line(ID1, price="0")),
        (8, "pp-monthly-update-2024-01.csv", 8, line(ID1, status="X")),
        (9, "pp-monthly-update-2024-01.csv", 9, line(ID1) + "   "),
        (10, "pp-monthly-update-2024-01.csv", 10, line(ID1, postcode='SAY "HI", 1')),
    ]
    parsed = {r.line_id: r for r in feed.parse_lines(lines_df(spark, rows)).collect()}
    reasons = [parsed[i].reason for i in range(1, 11)]
    assert reasons == ["empty", "malformed", "header", "field_count", "bad_id", "bad_price", "bad_price",
                       "bad_status", None, None]
    assert parsed[10].fields[3] == 'SAY "HI", 1'
    assert parsed[9].fields[8] is None


def test_last_operation_wins_in_month_and_line_order(spark):
    base = spark.createDataFrame(
        [tuple([ID1, 5] + ["x"] * 14), tuple([ID2, 6] + ["x"] * 14)], SALES_SCHEMA)
    rows = [
        (1, "pp-monthly-update-2024-02.csv", 2, line(ID1, price="300", status="C")),
        (2, "pp-monthly-update-2024-02.csv", 1, line(ID1, price="200", status="C")),
        (3, "pp-monthly-update-2024-01.csv", 9, line(ID2, status="D")),
        (4, "pp-monthly-update-2024-01.csv", 1, line(ID3, price="700")),
        (5, "pp-monthly-update-2024-03.csv", 1, line(ID3, status="D")),
        (6, "pp-monthly-update-2024-03.csv", 2, line(ID3, price="900", status="A")),
    ]
    ops = feed.records(feed.valid(feed.parse_lines(lines_df(spark, rows))))
    got = {r.transaction_id: (r.price, r.record_status) for r in apply_operations(base, ops).collect()}
    assert got == {ID1: (300, "C"), ID3: (900, "A")}


def test_records_have_the_sales_columns(spark):
    rows = [(1, "pp-monthly-update-2024-01.csv", 1, line(ID1))]
    rec = feed.records(feed.valid(feed.parse_lines(lines_df(spark, rows))))
    assert rec.columns[3:] == [n for n, _ in SALES_COLUMNS]
    assert rec.select(F.col("price")).first().price == 100000
