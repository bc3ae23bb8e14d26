"""The physical plans have the shape the design relies on at scale."""

import contextlib
import io
import os

import pytest

from ledgerline.plans import gold, quality
from ledgerline.session import require_shared
from tests.conftest import data_root


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tables():
    return os.path.join(data_root(), "sf0.001")


def test_upsert_is_one_aggregate_without_joins(spark):
    plan = plan_of(gold.gold_upsert(spark, tables()))
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert "partial_max(" in plan


def test_top_k_is_bounded(spark):
    plan = plan_of(gold.top_geo_revenue(spark, tables()))
    assert "TakeOrderedAndProject" in plan


def test_checks_read_only_their_columns(spark):
    plan = plan_of(quality.non_negative_revenue(spark, tables()))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<revenue_jpy:double>"]
    plan = plan_of(quality.date_range_check(spark, tables()))
    assert "ReadSchema: struct<order_date:date>" in plan


def test_a_cluster_needs_a_shared_work_folder():
    require_shared("local[8]", "file")
    require_shared("yarn", "hdfs")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        require_shared("yarn", "file")
