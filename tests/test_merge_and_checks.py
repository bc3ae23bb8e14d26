import datetime as dt

import pytest
from ledgerline.operators.merge import last_row_per_key, merge_audit, upsert_gold
from ledgerline.plans.gold import date_sort_key, sort_by_first_date, upsert_by_resolved_key
from ledgerline.plans.layers import clean_raw
from ledgerline.plans.quality import QualityGateError, enforce_suite, gold_check_suite
from tests.fixtures import FILE_1, GOLD_SCHEMA, GOLDEN_LINES, raw_frame, raw_rows

D1 = dt.date(2025, 1, 1)


def golden_silver(spark):
    return clean_raw(raw_frame(spark, raw_rows(GOLDEN_LINES))).silver


def test_first_load_keeps_last_row_per_key(spark):
    gold = last_row_per_key(golden_silver(spark))
    rows = {(r.order_date, r.geo_id, r.product_id): r for r in gold.collect()}
    assert len(rows) == 7
    assert sum(r.revenue_jpy for r in rows.values()) == 8150
    assert rows[(D1, "GEO01", "P001")].order_id == "K2"
    assert rows[(D1, "GEO02", "P002")].order_id == "L2"
    assert rows[(D1, "GEO03", "P003")].order_id == "K6"


def test_upsert_keeps_untouched_prior_and_resolves_prior_repeats(spark):
    # Made-up prior gold rows: one overlapping key, one untouched, one key twice.
    prior = spark.createDataFrame([
        ("OLD", D1, "GEO01", "P001", 9, 9.0, 81.0, D1),
        ("KEEP", dt.date(2024, 12, 1), "GEO09", "P009", 1, 1.0, 1.0, dt.date(2024, 12, 1)),
        ("A", dt.date(2024, 12, 2), None, "P009", 1, 1.0, 1.0, None),
        ("B", dt.date(2024, 12, 2), None, "P009", 1, 1.0, 2.0, dt.date(2024, 12, 2)),
    ], GOLD_SCHEMA)
    gold = upsert_gold(prior, golden_silver(spark))
    rows = {(r.order_date, r.geo_id, r.product_id): r for r in gold.collect()}
    assert len(rows) == 9
    assert rows[(D1, "GEO01", "P001")].order_id == "K2"
    assert rows[(dt.date(2024, 12, 1), "GEO09", "P009")].order_id == "KEEP"
    assert rows[(dt.date(2024, 12, 2), None, "P009")].order_id == "B"


def test_upsert_is_idempotent(spark):
    prior = spark.createDataFrame([("OLD", D1, "GEO01", "P001", 9, 9.0, 81.0, D1)], GOLD_SCHEMA)
    silver = golden_silver(spark)
    once = upsert_gold(prior, silver)
    twice = upsert_gold(once, silver)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_upsert_requires_key_columns(spark):
    prior = spark.createDataFrame([("OLD", D1, "P001")], "order_id string, order_date date, product_id string")
    with pytest.raises(ValueError):
        upsert_gold(prior, golden_silver(spark))


def test_merge_audit_actions(spark):
    # Made-up prior gold rows, one per action.
    prior = spark.createDataFrame([
        ("K2", D1, "GEO01", "P001", 3, 200.0, 600.0, D1),
        ("X", D1, "GEO04", "P004", 1, 1.0, 1.0, D1),
        ("Z", dt.date(2024, 1, 1), "GEO09", "P009", 1, 1.0, 1.0, None),
    ], GOLD_SCHEMA)
    audit = {(r.order_date, r.geo_id, r.product_id): r.action
             for r in merge_audit(prior, golden_silver(spark)).collect()}
    assert audit[(D1, "GEO01", "P001")] == "unchanged"
    assert audit[(D1, "GEO04", "P004")] == "replaced"
    assert audit[(dt.date(2024, 1, 1), "GEO09", "P009")] == "kept"
    assert audit[(D1, "GEO05", "P005")] == "inserted"


def test_missing_key_or_revenue_inputs_error(spark):
    with pytest.raises(ValueError):
        upsert_by_resolved_key(spark.createDataFrame([(1, "x")], "line_id long, a string"), "line_id")
    df = spark.createDataFrame([(1, "20250101", "S1", "A")], "line_id long, yyyymmdd string, store_id string, product_id string")
    with pytest.raises(ValueError):
        upsert_by_resolved_key(df, "line_id")


def test_numeric_ts_sort_and_positions(spark):
    df = spark.createDataFrame([(3, "20250103", "S", "A"), (1, "bad", "S", "A"), (2, "20250101", "S", "B")],
                               "line_id long, yyyymmdd string, store_id string, product_id string")
    out = sort_by_first_date(df, ["yyyymmdd", "store_id", "product_id", "line_id"]).collect()
    assert [(r.position, r.line_id) for r in out] == [(1, 2), (2, 3), (3, 1)]


def test_check_suite_shape(spark):
    silver = golden_silver(spark)
    gold = last_row_per_key(silver)
    q = clean_raw(raw_frame(spark, raw_rows(GOLDEN_LINES))).quarantine
    rows = {r.check_name: r for r in gold_check_suite(gold, q).collect()}
    assert rows["row_count_check"].passed is False  # seven rows, below the minimum of ten
    assert rows["quarantine_rate_gate"].value == pytest.approx(46.2)
    assert rows["key_surplus_count"].passed is True
    assert set(rows) == {"row_count_check", "fact_shape_check", "non_negative_revenue", "key_surplus_count",
                         "date_parse_rate", "date_range_check", "quarantine_rate_gate"}


def test_epoch_ts_units_follow_the_column_maximum(spark):
    ms = spark.createDataFrame([(1_700_000_000_000, "b"), (1_600_000_000_000, "a")], "ts long, k string")
    s = spark.createDataFrame([(1_700_000_000, "b"), (1_600_000_000, "a")], "ts long, k string")
    for df in (ms, s):
        got = df.select(date_sort_key(df, "ts").alias("t")).orderBy("t").collect()
        assert got[0].t.year == 2020 and got[1].t.year == 2023


def test_failed_gold_check_stops_the_job(spark):
    report = spark.createDataFrame([("row_count_check", 3.0, False), ("date_range_check", 0.0, True)],
                                   "check_name string, value double, passed boolean")
    with pytest.raises(QualityGateError, match="row_count_check"):
        enforce_suite(report)
    enforce_suite(report.filter("passed"))


def test_upsert_keeps_further_columns_of_untouched_keys(spark):
    # Made-up prior gold with one column more than silver fills.
    prior = spark.createDataFrame(
        [("A", dt.date(2025, 1, 1), "GEO01", "P001", 1, 1.0, 1.0, dt.date(2025, 1, 1), "x"),
         ("B", dt.date(2025, 1, 1), "GEO02", "P001", 1, 1.0, 1.0, dt.date(2025, 1, 1), "y")],
        GOLD_SCHEMA + ", campaign string")
    silver = clean_raw(raw_frame(spark, raw_rows({FILE_1: [("C", "20250101", "GEO01", "P001", "2", "5.0")]}))).silver
    got = upsert_gold(prior, silver)
    assert {(r.order_id, r.campaign) for r in got.collect()} == {("C", None), ("B", "y")}
    assert upsert_gold(got, silver).exceptAll(got).count() == 0
