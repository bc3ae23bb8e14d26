"""The CSV landing source feeding the cleaning steps, through real files."""

import os

from ledgerline.plans.layers import clean_raw
from ledgerline.sources.daily_csv import read_daily_csv
from tests.fixtures import GOLDEN_LINES

HEADER = "order_id,order_date,geo_id,product_id,quantity,unit_price"


def _write(folder, name, header, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for cells in lines:
            fh.write(",".join("" if c is None else c for c in cells) + "\n")


def test_golden_csv_files(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    (f1, l1), (f2, l2) = GOLDEN_LINES.items()
    _write(folder, "sales_20250101.csv", HEADER, l1)
    # The second file delivers its columns in another order plus an extra column.
    reordered = "unit_price,quantity,product_id,geo_id,order_date,order_id,note"
    _write(folder, "sales_20250102.csv", reordered, [(*reversed(c), "x") for c in l2])
    _write(folder, "sales_2025.csv", HEADER, l1)
    _write(folder, "notes.csv", HEADER, l1)
    raw = read_daily_csv(spark, folder)
    assert sorted(os.path.basename(r[0]) for r in raw.select("source_file").distinct().collect()) == [
        "sales_20250101.csv", "sales_20250102.csv"]
    first = raw.filter(raw.source_file.endswith("sales_20250101.csv")).orderBy("line_no").collect()
    assert [r.line_no for r in first] == list(range(1, 14))
    assert first[6].geo_id is None or first[6].geo_id == ""
    result = clean_raw(raw)
    silver = result.silver.collect()
    assert len(silver) == 9 and sum(r.revenue_jpy for r in silver) == 8850
    assert result.quarantine.count() == 6
    assert set(result.quarantine.columns) >= {"note", "_bad_reason"}


def test_quoted_cells_keep_separators(spark, scratch):
    # Made-up lines for the test, one with a quoted note holding the separator.
    folder = os.path.join(scratch, "quoted")
    os.makedirs(folder)
    with open(os.path.join(folder, "sales_20250101.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER + ",note\n")
        fh.write('A1,20250101,GEO01,P001, 3,1980.0,"RMA 1, returned"\n')
        fh.write("A2,20250101,,P001,1,100.0\n")
    rows = {r.order_id: r for r in read_daily_csv(spark, folder).collect()}
    assert rows["A1"].note == "RMA 1, returned" and rows["A1"].quantity == " 3"
    assert rows["A2"].note is None and rows["A2"].geo_id in (None, "")


def test_line_numbers_across_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    lines = [(f"O{i}", "20250101", "GEO01", "P001", "1", "100.0") for i in range(20000)]
    _write(folder, "sales_20250101.csv", HEADER, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = read_daily_csv(spark, folder)
        got = raw.select("line_no", "order_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20000
    assert all(r.order_id == f"O{r.line_no - 1}" for r in got)


def test_typed_csv_and_union_readers(spark, scratch):
    # Made-up tables for the test.
    from ledgerline.sources.tables import read_csv_typed, read_union

    empty = read_csv_typed(spark, os.path.join(scratch, "nothing", "*.csv"), "product_id string, n long")
    assert empty.count() == 0 and empty.columns == ["product_id", "n"]
    folder = os.path.join(scratch, "q")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("product_id,n\nP1,3\nP2,4\n")
    typed = read_csv_typed(spark, os.path.join(folder, "*.csv"), "product_id string, n long")
    assert dict(typed.dtypes)["n"] == "int" and typed.count() == 2
    a, b = os.path.join(scratch, "t1"), os.path.join(scratch, "t2")
    spark.createDataFrame([(1, "x")], "k long, a string").write.parquet(a)
    spark.createDataFrame([(2, 5.0)], "k long, b double").write.parquet(b)
    both = read_union(spark, [a, b, os.path.join(scratch, "missing")])
    assert sorted(both.columns) == ["a", "b", "k"] and both.count() == 2


def test_unnamed_and_many_columns_and_blank_lines(spark, scratch):
    # Made-up file with an unnamed row index, thirty further columns before the price and a blank line.
    folder = os.path.join(scratch, "wide")
    os.makedirs(folder)
    extra = [f"x{i}" for i in range(30)]
    with open(os.path.join(folder, "sales_20250101.csv"), "w", encoding="utf-8") as fh:
        fh.write("," + ",".join(["order_id", "order_date", "geo_id", "product_id", "quantity", *extra, "unit_price"]) + "\n\n")
        fh.write("0," + ",".join(["A1", "20250101", "GEO01", "P001", "3", *["e"] * 30, "100.0"]) + "\n")
    (row,) = read_daily_csv(spark, folder).collect()
    assert (row.order_id, row.quantity, row.unit_price, row.x29) == ("A1", "3", "100.0", "e")
