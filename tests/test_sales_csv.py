"""Sales read from CSV files whose header names the columns; all sales are made up."""

import pytest

from estatelens.sources.tables import SALES_COLUMNS, SchemaMismatch, read_sales, read_sales_csv

NAMES = [name for name, _ in SALES_COLUMNS]


def write(path, columns, *lines):
    path.write_text("\n".join([",".join(columns), *lines]) + "\n")


def test_columns_are_found_by_name_in_each_file(spark, tmp_path):
    write(tmp_path / "a b.csv", ["price", "postcode", "transaction_id", "property_type", "date_transfer", "paon", "note"],
          '5,"E3 4AB","{A}",F,2021-05-04 00:00,"  FLAT 1, ""THE  MILL"" \\ ",x')
    write(tmp_path / "b.csv", NAMES, '"{B}","7","N/A","","D","N","F","1","","","","","","","A","A"')
    write(tmp_path / "c.csv", NAMES)
    a, b = read_sales_csv(spark, str(tmp_path), header=True).orderBy("transaction_id").collect()
    assert list(a.asDict()) == NAMES
    assert (a.transaction_id, a.price, a.postcode, a.date_transfer) == ("{A}", 5, "E3 4AB", "2021-05-04 00:00")
    assert a.paon == '  FLAT 1, "THE  MILL" \\ ' and a.county is None
    assert (b.price, b.date_transfer, b.postcode, b.saon, b.paon) == (7, "N/A", None, None, "1")


def test_a_file_without_a_required_column_fails(spark, tmp_path):
    write(tmp_path / "good.csv", NAMES)
    write(tmp_path / "bad.csv", [n for n in NAMES if n != "postcode"])
    with pytest.raises(SchemaMismatch, match="postcode.*bad.csv"):
        read_sales_csv(spark, str(tmp_path), header=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_sales_come_back(spark, data_root, tmp_path, folder):
    sales = read_sales(spark, f"{data_root}/{folder}")
    (sales.select(*reversed(sales.columns)).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/sales"))
    back = read_sales_csv(spark, f"{tmp_path}/sales", header=True)
    plain = lambda df: sorted((tuple(v or None if isinstance(v, str) else v for v in r) for r in df.collect()), key=repr)
    assert plain(back) == plain(sales)
