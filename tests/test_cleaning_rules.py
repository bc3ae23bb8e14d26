import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.cells import delivered_text, missing_to_null, packed_codes, unpacked_code
from ledgerline.functions.dates import parse_date8
from ledgerline.functions.files import file_day
from ledgerline.functions.numbers import parse_number, round_half_up
from ledgerline.operators import clean
from ledgerline.operators.clean import clean_lines, silver_from_tagged
from ledgerline.plans.layers import clean_raw
from tests.fixtures import FILE_1, FILE_2, GOLDEN_LINES, T0, T1, raw_frame, raw_rows


def golden(spark):
    return clean_raw(raw_frame(spark, raw_rows(GOLDEN_LINES)))


def test_golden_silver_rows_and_revenue(spark):
    silver = golden(spark).silver
    rows = {(r.source_file, r.order_id): r for r in silver.collect()}
    assert len(rows) == 9
    assert sum(r.revenue_jpy for r in rows.values()) == 8850
    assert rows[(FILE_1, "K3")].line_no == 4
    assert rows[(FILE_1, "K6")].quantity == 2
    assert rows[(FILE_1, "K9")].quantity == 0 and rows[(FILE_1, "K9")].revenue_jpy == 0
    assert rows[(FILE_1, "K10")].quantity == 2
    assert rows[(FILE_2, "L2")].order_date == dt.date(2025, 1, 1)
    assert rows[(FILE_2, "L2")].processed_at == dt.date(2025, 1, 2)


def test_golden_quarantine_reasons(spark):
    q = {r.order_id: r._bad_reason for r in golden(spark).quarantine.collect()}
    assert q == {
        "K4": "bad_date",
        "K5": "missing_geo",
        "K6": "neg_or_zero_qty",
        "K7": "neg_or_zero_price",
        "K8": "bad_date,missing_geo,neg_or_zero_qty,neg_or_zero_price",
        "L3": "neg_or_zero_qty",
    }


def test_quarantine_keeps_delivered_text(spark):
    rows = golden(spark).quarantine.filter(F.col("order_id") == "K8").collect()
    assert rows[0].geo_id == "NA" and rows[0].quantity == "abc"


def test_ignored_file_names(spark):
    lines = {
        "landing/feed_0001/sales_2025.csv": [("X1", "20250101", "GEO01", "P001", "1", "1.0")],
        "landing/feed_0001/notes.csv": [("X2", "20250101", "GEO01", "P001", "1", "1.0")],
        "landing/feed_0001/SALES_20250101.csv": [("X3", "20250101", "GEO01", "P001", "1", "1.0")],
        "landing/feed_0001/sales_20250101_v2.csv": [("X4", "20250101", "GEO01", "P001", "1", "1.0")],
        "landing/feed_0001/sales_20250101.csv.tmp": [("X5", "20250101", "GEO01", "P001", "1", "1.0")],
        "sales_20250103.csv": [("X6", "20250103", "GEO01", "P001", "1", "1.0")],
    }
    silver = clean_raw(raw_frame(spark, raw_rows(lines))).silver
    assert [r.order_id for r in silver.collect()] == ["X6"]


@pytest.mark.parametrize("geo", ["\t", "　", " ", "null", "", "n/a", None])
def test_blank_or_missing_geo(spark, geo):
    lines = {FILE_1: [("A", "20250101", geo, "P001", "1", "1.0")]}
    q = clean_raw(raw_frame(spark, raw_rows(lines))).quarantine.collect()
    assert [r._bad_reason for r in q] == ["missing_geo"]


@pytest.mark.parametrize("text,valid", [
    ("20240229", True), ("20250229", False), ("2025111", False), (" 20250101", False),
    ("2025-01-07", False), ("2025O101", False), ("00000101", False), ("00010101", True), (None, False),
])
def test_date_rule(spark, text, valid):
    got = spark.createDataFrame([(text,)], "d string").select(parse_date8(F.col("d")).isNotNull()).first()[0]
    assert got is valid


@pytest.mark.parametrize("text,value", [
    ("3", 3.0), (" 3", 3.0), ("2.7", 2.7), ("1e3", 1000.0), ("-1", -1.0), (".5", 0.5), ("1.", 1.0),
    ("1,000", None), ("abc", None), ("¥1,200", None), ("1d", None), ("0x1p3", None), ("NAN", None), ("inf", None),
])
def test_number_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "x string").select(parse_number(F.col("x"))).first()[0]
    assert got == value


def test_fraction_quantity_passes_and_truncates(spark):
    lines = {FILE_1: [("A", "20250101", "GEO01", "P001", "0.5", "100.0")]}
    silver = clean_raw(raw_frame(spark, raw_rows(lines))).silver.collect()
    assert silver[0].quantity == 0 and silver[0].revenue_jpy == 0.0


def test_null_order_ids_collapse_to_first(spark):
    lines = {FILE_1: [(None, "20250101", "GEO01", "P001", "1", "1.0"),
                      ("NA", "20250101", "GEO02", "P001", "1", "1.0")]}
    silver = clean_raw(raw_frame(spark, raw_rows(lines))).silver.collect()
    assert [(r.line_no, r.order_id) for r in silver] == [(1, None)]


def test_missing_equals_missing_for_copies(spark):
    lines = {FILE_1: [("A", "20250101", "GEO01", "P001", "1", "100"),
                      ("A", "20250101", "GEO01", "P001", "1", "100.0"),
                      ("B", "20250101", "GEO01", "P001", "1", None),
                      ("B", "20250101", "GEO01", "P001", "1", "NA")]}
    tagged = clean_raw(raw_frame(spark, raw_rows(lines))).tagged
    assert sorted(r.line_no for r in tagged.collect()) == [1, 2, 3]


def test_redelivery_replaces_and_replay_counts_once(spark):
    old = raw_rows({FILE_1: [("A", "20250101", "GEO01", "P001", "-1", "1.0")]}, delivered=T0)
    new = raw_rows({FILE_1: [("A", "20250101", "GEO01", "P001", "1", "1.0")]}, delivered=T1)
    result = clean_raw(raw_frame(spark, old + new + new))
    assert result.quarantine.count() == 0
    assert result.silver.count() == 1


def test_absent_quantity_column_fails_every_line(spark):
    df = raw_frame(spark, raw_rows(GOLDEN_LINES)).drop("quantity")
    result = clean_raw(df)
    assert result.silver.count() == 0
    reasons = [r._bad_reason for r in result.quarantine.collect()]
    assert all("neg_or_zero_qty" in r for r in reasons)


def test_round_half_up(spark):
    row = spark.createDataFrame([(24.95,), (2.5,), (0.125,)], "x double").select(
        F.collect_list(round_half_up(F.col("x") * 10, 0))).first()[0]
    assert row == [250.0, 25.0, 1.0]


def test_counts_do_not_depend_on_partitioning(spark):
    raw = raw_frame(spark, raw_rows(GOLDEN_LINES))
    a = clean_raw(raw).silver.orderBy("source_file", "line_no").collect()
    b = clean_raw(raw.repartition(7)).silver.orderBy("source_file", "line_no").collect()
    assert a == b


def test_numbers_beyond_their_type_go_to_quarantine(spark):
    # Made-up cells: a quantity beyond 64 bits and a price beyond a double.
    lines = {FILE_1: [("B1", "20250101", "GEO01", "P001", "1e19", "1.0"), ("B2", "20250101", "GEO01", "P001", "1", "1e400"),
                      ("B3", "20250101", "GEO01", "P001", "9000000000000000000", "1.0")]}
    cleaned = clean_raw(raw_frame(spark, raw_rows(lines)))
    assert {r.order_id: r._bad_reason for r in cleaned.quarantine.collect()} == {
        "B1": "neg_or_zero_qty", "B2": "neg_or_zero_price"}
    assert [r.quantity for r in cleaned.silver.collect()] == [9_000_000_000_000_000_000]


def test_cleaning_tasks_follow_the_size_of_the_input(spark, scratch, monkeypatch):
    """Lines stay in as many partitions as the stored input needs, also under a folder name with a space."""
    raw_frame(spark, raw_rows(GOLDEN_LINES)).write.parquet(f"{scratch}/two words")
    stored = spark.read.parquet(f"{scratch}/two words")
    monkeypatch.setattr(clean, "TASK_BYTES", 1)
    tagged, _ = clean_lines(stored)
    assert tagged.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert silver_from_tagged(tagged).count() == golden(spark).silver.count()


def test_token_codes_of_many_cells_come_back(spark):
    texts = ["NA", None, "7", "", "-1.#QNAN", "null", "x"] * 4
    names = [f"c{i}" for i in range(len(texts))]
    row = spark.createDataFrame([texts], ", ".join(f"{n} string" for n in names))
    packed = row.select("*", *[pack.alias(f"_codes_{i}") for i, pack in enumerate(packed_codes(names))])
    back = packed.select(*[delivered_text(missing_to_null(F.col(n)), unpacked_code(i)).alias(n) for i, n in enumerate(names)])
    assert list(back.first()) == texts


def test_file_day_is_cut_out_without_searching_the_path(spark):
    days = {"landing/feed_1/sales_20250103.csv": dt.date(2025, 1, 3), "sales_20240229.csv": dt.date(2024, 2, 29),
            "sales_20250101.csv/sales_20250102.csv": dt.date(2025, 1, 2), "old_sales_20250101.csv": None, "sales_20250230.csv": None,
            "sales_20250101.csv.tmp": None, "sales_20250101.csv/notes.csv": None, "": None, None: None}
    found = spark.createDataFrame([(name,) for name in days], "name string").select("name", file_day(F.col("name")).alias("day"))
    assert {r["name"]: r["day"] for r in found.collect()} == days
    assert "regexp_extract" not in found._jdf.queryExecution().optimizedPlan().toString()
