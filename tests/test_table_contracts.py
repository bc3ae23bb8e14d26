"""Declared JSON contracts against a plain check of every row."""

import datetime as dt
import json
import os
import re
from collections import Counter

import duckdb
import pytest

from ledgerline.functions.cells import MISSING_TOKENS
from ledgerline.plans.quality import table_contract_audit
from tests.conftest import data_root

NUMBER = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def plain_value(cell, spec):
    dtype = spec.get("dtype", "string")
    if dtype == "date" and isinstance(cell, str):
        try:
            found = dt.datetime.strptime(cell, spec.get("format", "%Y%m%d"))
            return found if found.strftime(spec.get("format", "%Y%m%d")).zfill(8) == cell else None
        except ValueError:
            return None
    if dtype in ("string", "date"):
        return cell
    if isinstance(cell, str):
        cell = float(cell) if re.fullmatch(NUMBER, cell, re.ASCII) else None
    return None if cell is None or dtype == "int" and cell != int(cell) else cell


def plain_violations(name, spec, columns, rows):
    fields = spec["fields"]
    fields = fields if isinstance(fields, dict) else {f["name"]: f for f in fields}
    absent = [c for c in spec["required"] if c not in columns]
    if absent:
        return {(name, c, "missing_column", 1) for c in absent}
    rows = [{c: None if isinstance(v, str) and v in MISSING_TOKENS else v for c, v in zip(columns, row)} for row in rows]
    found = Counter()
    for column, field in fields.items():
        for row in rows if column in columns else ():
            cell = row[column]
            if cell is None:
                found[column, "required"] += column in spec["required"]
                continue
            value = plain_value(cell, field)
            found[column, "type"] += value is None
            found[column, "min"] += value is not None and "min" in field and value < field["min"]
            found[column, "max"] += value is not None and "max" in field and value > field["max"]
    key = [c for c in spec["primaryKey"] if c in columns]
    sizes = Counter(tuple(row[c] for c in key) for row in rows)
    found[",".join(key), "primary_key"] = sum(n for n in sizes.values() if n > 1)
    return {(name, *where, n) for where, n in found.items() if n}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_audit_equals_the_plain_check(spark, tables):
    folder, want = os.path.join(data_root(), tables), set()
    for name, table, text in duckdb.sql(f"select contract_name, table_name, contract from '{folder}/table_contracts.parquet'").fetchall():
        found = duckdb.sql(f"select * from '{folder}/{table}.parquet'")
        want |= plain_violations(name, json.loads(text), found.columns, found.fetchall())
    got = table_contract_audit(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
