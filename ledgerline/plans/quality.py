"""Validation and quality-gate jobs over a folder of project tables."""

from __future__ import annotations

import functools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.cells import is_missing
from ledgerline.operators import checks as C
from ledgerline.operators.contracts import (
    GOLD_CONTRACT, SALES_CELLS_CONTRACT, SILVER_CONTRACT, Contract, coercion_checks, contract_findings,
    contract_report, contract_violations, duplicate_key_rows, summarize_findings,
)
from ledgerline.plans.gold import layers_of
from ledgerline.plans.layers import clean_raw, report_over_layers
from ledgerline.session import WorkTables
from ledgerline.sources.tables import read_table


class QualityGateError(RuntimeError):
    """A gate that must stop the load failed."""


def validate_silver_layer(silver: DataFrame, files: DataFrame, contract: Contract = SILVER_CONTRACT) -> DataFrame:
    """Contract check per silver file (files with empty silver included), summarised.

    ``files`` lists the checked files (column ``source_file``).  Per-file
    findings are aggregates grouped by file; only the ten first messages are
    gathered.
    """
    missing = [c for c in contract.required if c not in silver.columns]
    pk = [c for c in contract.primary_key if c in silver.columns]
    if missing:
        msgs = files.select("source_file", F.explode(F.array(*[
            F.lit(f"Missing required column: {c}") for c in missing])).alias("message"))
    elif pk:
        dups = duplicate_key_rows(silver, pk, group_by=["source_file"]).filter(F.col("pk_duplicates") > 0)
        msgs = dups.select("source_file", F.concat(F.lit("Primary key duplicates: "),
                                                   F.col("pk_duplicates").cast("string")).alias("message"))
    else:
        msgs = files.select("source_file", F.lit(None).cast("string").alias("message")).filter(F.lit(False))
    lines = msgs.select(F.concat(F.col("source_file"), F.lit(": "), F.col("message")).alias("message"))
    samples = lines.orderBy("message").limit(10).agg(F.sort_array(F.collect_list("message")).alias("error_samples"))
    failing = msgs.agg(F.count_distinct("source_file").alias("silver_errors"))
    n_files = files.agg(F.count(F.lit(1)).alias("silver_files"))
    n_rows = silver.agg(F.count(F.lit(1)).alias("silver_rows_total"))
    return n_files.crossJoin(n_rows).crossJoin(failing).crossJoin(samples).select(
        "silver_files", "silver_rows_total", F.col("silver_errors").cast("long"), "error_samples"
    )


def validate_gold_layer(spark: SparkSession, gold: DataFrame, contract: Contract = GOLD_CONTRACT) -> DataFrame:
    """One row: gold_rows, pk_duplicates, errors and the first ten messages."""
    findings = contract_findings(gold, contract)
    values = {item: value for item, value, _ in findings if item != "error"}
    errors, samples = summarize_findings(findings)
    schema = "gold_rows bigint, pk_duplicates bigint, errors bigint, error_samples array<string>"
    return spark.createDataFrame([(values["rows"], values.get("pk_duplicates", 0), errors, samples)], schema)


def enforce_gold(summary: DataFrame) -> None:
    row = summary.first()
    if row["errors"] > 0:
        raise QualityGateError(f"gold validation failed: {list(row['error_samples'])}")


def validate_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_over_layers(spark, tables_dir, lambda layers: validate_silver_layer(
        layers.work.save(layers.silver.select("source_file", *SILVER_CONTRACT.required), "silver"),
        layers.lines.select("source_file").distinct()))


def validate_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = WorkTables(spark, "gold-for-validation")
    gold = work.save(layers_of(spark, tables_dir).gold, "gold")
    summary = validate_gold_layer(spark, gold)  # counted here, so the copy has served
    work.drop(gold)
    return summary


def contract_validation(spark: SparkSession, tables_dir: str, contract: Contract = GOLD_CONTRACT) -> DataFrame:
    return contract_report(spark, read_table(spark, tables_dir, "fact_sales_prior"), contract)


def required_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prior = read_table(spark, tables_dir, "fact_sales_prior")
    return C.required_null_counts(prior, GOLD_CONTRACT.required)


def primary_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.primary_key_duplicates(read_table(spark, tables_dir, "fact_sales_prior"))


def key_surplus_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.key_surplus_count(read_table(spark, tables_dir, "fact_sales_prior"))


def row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.row_count_check(layers_of(spark, tables_dir).gold)


def fact_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = [C.fact_shape(name, read_table(spark, tables_dir, name).columns)
            for name in ("fact_sales_prior", "store_sales_legacy")]
    return spark.createDataFrame(rows, C.FACT_SHAPE_SCHEMA)


def non_negative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.non_negative_revenue(read_table(spark, tables_dir, "fact_sales_prior"))


def date_parse_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.date_parse_rate(read_table(spark, tables_dir, "store_sales_legacy"))


def date_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.date_range_check(read_table(spark, tables_dir, "fact_sales_prior"))


def quarantine_rate_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_over_layers(spark, tables_dir, lambda layers: C.quarantine_rate_gate(layers.gold, layers.quarantine))


def gold_check_suite(gold: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The gold gates in one report: (check_name, value, passed) per check.

    Gold feeds six checks, so it should be a stored table."""
    shape = C.fact_shape("gold", gold.columns)
    sources = [
        C.row_count_check(gold).select(F.col("row_count").alias("rc"), F.col("passed").alias("rc_ok")),
        C.non_negative_revenue(gold).select(F.col("negative_rows").alias("nn"), F.col("passed").alias("nn_ok")),
        C.key_surplus_count(gold).select(F.col("surplus_rows").alias("ks"), F.col("passed").alias("ks_ok")),
        C.date_parse_rate(gold, "order_date").select(F.col("parse_rate").alias("dp"), F.col("passed").alias("dp_ok")),
        C.date_range_check(gold).select(F.col("out_of_range").alias("dr"), F.col("passed").alias("dr_ok")),
        C.quarantine_rate_gate(gold, quarantine).select(F.col("rate_pct").alias("qr"), F.col("passed").alias("qr_ok")),
    ]
    checks = [
        ("row_count_check", F.col("rc"), F.col("rc_ok")),
        ("fact_shape_check", F.lit(1.0 if shape[3] else 0.0), F.lit(shape[3])),
        ("non_negative_revenue", F.col("nn"), F.col("nn_ok")),
        ("key_surplus_count", F.col("ks"), F.col("ks_ok")),
        ("date_parse_rate", F.col("dp"), F.col("dp_ok")),
        ("date_range_check", F.col("dr"), F.col("dr_ok")),
        ("quarantine_rate_gate", F.col("qr"), F.col("qr_ok")),
    ]
    return C.check_suite_rows(checks, sources)


def enforce_suite(report: DataFrame) -> None:
    failed = [r["check_name"] for r in report.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityGateError(f"quality checks failed: {sorted(failed)}")


def quality_check_suite(spark: SparkSession, tables_dir: str, stop_on_failure: bool = False) -> DataFrame:
    """The gold checks of a load over these tables, one row per check.

    With ``stop_on_failure`` a failed check raises ``QualityGateError``, which
    fails a scheduled job; without it the caller reads the report.
    """
    report = report_over_layers(spark, tables_dir, lambda layers: gold_check_suite(
        layers.work.save(layers.gold, "gold"), layers.quarantine))
    if stop_on_failure:
        enforce_suite(report)
    return report


def range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.range_check(clean_raw(read_table(spark, tables_dir, "raw_sales")).silver)


def unknown_product_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = clean_raw(read_table(spark, tables_dir, "raw_sales")).silver
    return C.unknown_codes(silver, read_table(spark, tables_dir, "products"), "product_id")


def unknown_geo_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = clean_raw(read_table(spark, tables_dir, "raw_sales")).silver
    return C.unknown_codes(silver, read_table(spark, tables_dir, "geo_areas"), "geo_id")


def table_contract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table against the JSON contracts declared for it: rows that break a rule, per column and rule.

    The contracts are configuration, a few rows that the job's driver reads;
    their columns, types, formats and limits become the checks.
    """
    declared: dict[str, dict[str, Contract]] = {}
    for row in read_table(spark, tables_dir, "table_contracts").collect():
        declared.setdefault(row["table_name"], {})[row["contract_name"]] = Contract.from_dict(json.loads(row["contract"]))
    audits = [contract_violations(read_table(spark, tables_dir, table), contracts) for table, contracts in sorted(declared.items())]
    none = spark.createDataFrame([], "contract_name string, column_name string, rule string, violations bigint")
    return functools.reduce(DataFrame.unionByName, audits, none)


def coerce_to_contract(spark: SparkSession, tables_dir: str, contract: Contract = SALES_CELLS_CONTRACT) -> DataFrame:
    """Per raw column: present cells, cells that convert to the contract's type, and lost ones."""
    raw = read_table(spark, tables_dir, "raw_sales")
    aggs, rows = [], []
    for name, convert in coercion_checks(contract):
        c = F.col(name)
        present = ~is_missing(c)
        aggs += [F.count_if(present).alias(f"{name}__p"),
                 F.count_if(present & convert(c).isNotNull()).alias(f"{name}__c")]
        rows.append(F.struct(F.lit(name).alias("column_name"), F.col(f"{name}__p").alias("present"),
                             F.col(f"{name}__c").alias("coerced"),
                             (F.col(f"{name}__p") - F.col(f"{name}__c")).alias("lost")))
    return raw.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
