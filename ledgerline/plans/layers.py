"""Building the silver, quarantine, gold and returns layers from raw tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.cells import EXPECTED_COLUMNS
from ledgerline.operators.clean import (
    META_COLUMNS, clean_lines, quarantine_from_tagged, rejected_lines, silver_from_tagged,
)
from ledgerline.operators.deliveries import current_lines
from ledgerline.operators.merge import upsert_gold
from ledgerline.operators.reports import returns_of
from ledgerline.session import WorkTables, materialize
from ledgerline.sources.tables import read_table


@dataclass
class CleanResult:
    tagged: DataFrame
    cells: list
    silver: DataFrame
    quarantine: DataFrame


def clean_raw(raw: DataFrame, spark: SparkSession | None = None) -> CleanResult:
    """Silver and quarantine of the accepted files' latest deliveries.

    Both layers derive from one tagged-line DataFrame.  When ``spark`` is
    given, the tagged lines are written once to the shared folder so that
    jobs using several layers do not repeat the cleaning shuffles.
    """
    tagged, cells = clean_lines(current_lines(raw))
    if spark is not None:
        tagged = materialize(spark, tagged, "tagged-lines")
    return CleanResult(tagged, cells, silver_from_tagged(tagged), quarantine_from_tagged(tagged, cells))


@dataclass
class Layers:
    silver: DataFrame
    quarantine: DataFrame
    gold: DataFrame
    returns: DataFrame
    prior: DataFrame


def build_layers(raw: DataFrame, prior: DataFrame, spark: SparkSession | None = None) -> Layers:
    """All four layers of one load: silver, quarantine, upserted gold, returns.

    With ``spark`` given the tagged lines are materialised once (see ``clean_raw``).
    """
    cleaned = clean_raw(raw, spark)
    gold = upsert_gold(prior, cleaned.silver)
    return Layers(cleaned.silver, cleaned.quarantine, gold, returns_of(cleaned.quarantine), prior)


@dataclass
class ReportLayers(Layers):
    """Layers for reports: rejected lines keep only the expected cells, missing tokens as null."""

    lines: DataFrame
    work: WorkTables


def report_over_layers(spark: SparkSession, tables_dir: str, report: Callable[[ReportLayers], DataFrame]) -> DataFrame:
    """The result of a report that reads the load's layers several times.

    The tagged lines are stored once, without their delivered texts and further
    columns; the stored lines, and all that ``report`` saves in ``work``, are
    removed as soon as the result is written.
    """
    work = WorkTables(spark, "report")
    tagged, _ = clean_lines(current_lines(read_table(spark, tables_dir, "raw_sales")))
    lines = work.save(tagged.select(*META_COLUMNS, *EXPECTED_COLUMNS, "_bad_reason", "_order_place"), "lines")
    prior = read_table(spark, tables_dir, "fact_sales_prior")
    silver, rejected = silver_from_tagged(lines), rejected_lines(lines)
    layers = ReportLayers(silver, rejected, upsert_gold(prior, silver), returns_of(rejected), prior, lines, work)
    return work.finish(report(layers))
