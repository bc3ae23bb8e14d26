"""Ad hoc SQL over the load's layers, registered as views by name.

Views: silver, quarantine, gold, returns, trend (the stored trend table with
tonight's snapshot appended when its date is new) and prior_gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.monitor import append_if_absent, trend_snapshot
from ledgerline.plans.gold import layers_of
from ledgerline.plans.insights import default_run_date
from ledgerline.sources.tables import read_table

# A layer overview: rows per layer and the newest trend entry.
LAYER_OVERVIEW_SQL = """
SELECT 'silver' AS layer, count(*) AS row_count, sum(revenue_jpy) AS revenue_jpy FROM silver
UNION ALL SELECT 'quarantine', count(*), NULL FROM quarantine
UNION ALL SELECT 'gold', count(*), sum(revenue_jpy) FROM gold
UNION ALL SELECT 'returns', count(*), NULL FROM returns
UNION ALL SELECT 'trend', count(*), NULL FROM trend
"""


def register_layers(spark: SparkSession, tables_dir: str) -> list[str]:
    layers = layers_of(spark, tables_dir, shared=True)
    raw = read_table(spark, tables_dir, "raw_sales")
    history = read_table(spark, tables_dir, "trend_history")
    trend = append_if_absent(history, trend_snapshot(layers.gold, layers.quarantine, default_run_date(raw)))
    views = {"silver": layers.silver, "quarantine": layers.quarantine, "gold": layers.gold,
             "returns": layers.returns, "trend": trend, "prior_gold": layers.prior}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_over_layers(spark: SparkSession, tables_dir: str, sql: str = LAYER_OVERVIEW_SQL) -> DataFrame:
    register_layers(spark, tables_dir)
    return spark.sql(sql)
