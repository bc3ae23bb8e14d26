"""Small hand-written delivered files for unit tests; all values are made up."""

import datetime as dt

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("delivered_at", T.TimestampType(), False),
    T.StructField("line_no", T.LongType(), False),
    *[T.StructField(c, T.StringType(), True) for c in
      ("order_id", "order_date", "geo_id", "product_id", "quantity", "unit_price", "note")],
])

GOLD_SCHEMA = ("order_id string, order_date date, geo_id string, product_id string, quantity bigint, "
               "unit_price double, revenue_jpy double, processed_at date")

T0 = dt.datetime(2025, 1, 1, 21, 0, 0)
T1 = dt.datetime(2025, 1, 2, 21, 0, 0)

FILE_1 = "landing/feed_0001/sales_20250101.csv"
FILE_2 = "landing/feed_0001/sales_20250102.csv"

# Two daily files: exact copies, a repeated order id, each rule failing, an
# empty quantity, a fractional quantity and a late row.
GOLDEN_LINES = {
    FILE_1: [
        ("K1", "20250101", "GEO01", "P001", "2", "100.0"),
        ("K1", "20250101", "GEO01", "P001", "2", "100.0"),
        ("K2", "20250101", "GEO01", "P001", "3", "200.0"),
        ("K3", "20250101", "GEO02", "P002", "1", "500.0"),
        ("K3", "20250101", "GEO02", "P003", "4", "150.0"),
        ("K4", "20251535", "GEO01", "P001", "1", "100.0"),
        ("K5", "20250101", "", "P002", "1", "100.0"),
        ("K6", "20250101", "GEO03", "P003", "-2", "300.0"),
        ("K6", "20250101", "GEO03", "P003", "2", "300.0"),
        ("K7", "20250101", "GEO03", "P001", "1", "0.0"),
        ("K8", "20250229", "NA", "P003", "abc", "-1"),
        ("K9", "20250101", "GEO04", "P004", "", "250.0"),
        ("K10", "20250101", "GEO05", "P005", "2.7", "100.0"),
    ],
    FILE_2: [
        ("L1", "20250102", "GEO01", "P001", "5", "1000.0"),
        ("L2", "20250101", "GEO02", "P002", "2", "800.0"),
        ("K1", "20250102", "GEO02", "P002", "1", "150.0"),
        ("L3", "20250102", "GEO01", "P002", "0", "100.0"),
    ],
}


def raw_rows(files: dict, delivered=T0, note=None) -> list[tuple]:
    rows = []
    for path, lines in files.items():
        for i, cells in enumerate(lines, start=1):
            rows.append((path, delivered, i, *cells, note))
    return rows


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
