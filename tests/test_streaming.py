"""The incremental load against the batch load on hand-made landed files."""

import datetime as dt
import os

import pytest

from ledgerline.operators.merge import upsert_gold
from ledgerline.plans.layers import clean_raw
from ledgerline.sources import sinks
from tests.fixtures import  raw_frame


def _land(spark, rows, landing, seq):
    out = os.path.join(landing, f"_tmp_{seq}")
    raw_frame(spark, rows).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            target = os.path.join(landing, f"landed_{seq:03d}.parquet")
            os.rename(os.path.join(out, name), target)
            os.utime(target, (1_700_000_000 + seq * 60,) * 2)


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _equals_batch(spark, load, rows, prior):
    want = clean_raw(raw_frame(spark, rows))
    assert _same(want.silver, load.silver())
    assert _same(want.quarantine, load.quarantine())
    assert _same(upsert_gold(prior, want.silver), load.gold())


def test_staged_rows_are_published_without_a_second_shuffle(spark, scratch, monkeypatch):
    gathered, by_partition = [], sinks.by_partition
    monkeypatch.setattr(sinks, "by_partition", lambda df, column: gathered.append(column) or by_partition(df, column))
    path, staging = os.path.join(scratch, "table"), os.path.join(scratch, "_staging")
    rows = [(i, f"d{i % 3}" if i % 4 else None) for i in range(40)]
    sinks.staged_replace(spark, spark.createDataFrame(rows, "n long, day string"), path, "day", staging)
    sinks.staged_replace(spark, spark.createDataFrame([(99, "d1")], "n long, day string"), path, "day", staging)
    assert gathered == ["day", "day"]
    stored = {tuple(r) for r in sinks.read_table_dir(spark, path).collect()}
    assert stored == {r for r in rows if r[1] != "d1"} | {(99, "d1")}
