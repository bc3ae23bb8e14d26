"""Sketches, sampling, the classifier and the forecast against brute-force answers."""

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.operators import classify as CL
from ledgerline.plans import models as M
from ledgerline.plans.layers import clean_raw
from tests.conftest import data_root

TABLES = ["sf0.001", "odd"]


def _silver(spark, d):
    return clean_raw(spark.read.parquet(os.path.join(d, "raw_sales.parquet"))).silver


def test_approx_distinct_within_bounds(spark):
    for name in TABLES:
        d = os.path.join(data_root(), name)
        got = M.approx_distinct_orders_by_geo(spark, d).toPandas()
        exact = (_silver(spark, d).filter(F.col("order_id").isNotNull()).groupBy("geo_id")
                 .agg(F.count_distinct("order_id").alias("n")).toPandas())
        j = got.merge(exact, on="geo_id", how="outer")
        assert len(j) == len(exact) == len(got)
        for row in j.itertuples():
            if row.n >= 1000:
                assert abs(row.approx_orders - row.n) <= 0.05 * row.n
            else:
                assert abs(row.approx_orders - row.n) <= 2


def test_heavy_hitters_bounds(spark):
    for name in TABLES:
        d = os.path.join(data_root(), name)
        silver = _silver(spark, d)
        n = silver.count()
        exact = {r.product_id: r["count"] for r in silver.groupBy("product_id").count().collect()}
        got = {r.product_id: r.est_lines for r in M.approx_top_products(spark, d).collect()}
        assert len(got) == M.approx_top_products(spark, d).count()
        for item, count in exact.items():
            if count > 0.01 * n:
                assert item in got
            if count <= 0.005 * n:
                assert item not in got
        for item, est in got.items():
            assert est <= exact[item] and exact[item] - est <= 0.005 * n


def test_percentiles_are_values_near_exact_rank(spark):
    d = os.path.join(data_root(), "odd")
    got = M.approx_revenue_percentiles(spark, d).toPandas()
    products = spark.read.parquet(os.path.join(d, "products.parquet")).select("product_id", "category")
    values = _silver(spark, d).join(products, "product_id", "left").select("category", "revenue_jpy").toPandas()
    for row in got.itertuples():
        group = values[values.category.isna()] if row.category is None else values[values.category == row.category]
        v = sorted(group.revenue_jpy.tolist())
        assert row.lines == len(v)
        for p, x in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(v))


def test_review_sample_is_reproducible_and_binomial(spark):
    d = os.path.join(data_root(), "odd")
    a = M.quarantine_review_sample(spark, d, 0.2, seed=7)
    b = M.quarantine_review_sample(spark, d, 0.2, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = clean_raw(spark.read.parquet(os.path.join(d, "raw_sales.parquet"))).quarantine.count()
    k = a.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


def test_classifier_beats_majority_on_held_out_fifth(spark):
    d = os.path.join(data_root(), "sf0.01")
    acc, majority = CL.holdout_accuracy(M.labelled_lines(spark, d))
    assert acc >= majority + 0.05


def test_classifier_scores_every_negative_quantity_line(spark):
    d = os.path.join(data_root(), "sf0.001")
    scored = M.return_vs_error_classifier(spark, d)
    lines = M.negative_quantity_lines(spark, d)
    assert scored.count() == lines.count()
    assert scored.filter((F.col("p_return") < 0) | (F.col("p_return") > 1)).count() == 0


def test_classifier_finds_its_reviewed_lines_once(spark, monkeypatch):
    # Made-up lines: returns carry a note, entry errors a large quantity.
    rows = [("landing/sales_20250101.csv", n, "-1" if n % 2 else "-90", "100.0", "customer return" if n % 2 else None,
             "return" if n % 2 else "entry_error") for n in range(60)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, quantity string, unit_price string, "
                                        "note string, verdict string")
    found = spark.sparkContext.accumulator(0)

    def counted(row):
        found.add(1)
        return row

    monkeypatch.setattr(M, "labelled_lines", lambda *_: spark.createDataFrame(lines.rdd.map(counted), lines.schema))
    monkeypatch.setattr(M, "negative_quantity_lines", lambda *_: lines.drop("verdict"))
    scored = {r.line_no: r.predicted for r in M.return_vs_error_classifier(spark, "").collect()}
    assert scored == {r[1]: r[5] for r in rows} and found.value == len(rows)


def test_forecast_matches_weekday_means(spark):
    d = os.path.join(data_root(), "sf0.001")
    silver = _silver(spark, d).toPandas()
    got = M.revenue_forecast(spark, d).toPandas()
    # History runs from the first to the last file day, in whole weeks.
    last = silver.processed_at.max()
    weeks = ((last - silver.processed_at.min()).days + 7) // 7
    start = last - pd.Timedelta(days=7 * weeks - 1)
    recent = silver[(silver.order_date >= start) & (silver.order_date <= last)]
    for row in got.sample(min(30, len(got)), random_state=1).itertuples():
        same = recent[(recent.geo_id == row.geo_id) &
                      (pd.to_datetime(recent.order_date).dt.weekday == pd.Timestamp(row.forecast_date).weekday())]
        assert abs(same.revenue_jpy.sum() / weeks - row.forecast_revenue_jpy) < 1e-6
    assert len(got) == 7 * silver.geo_id.nunique(dropna=False)
