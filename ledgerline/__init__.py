"""Daily sales loading and data-quality checks on Spark.

Raw delivered sales lines are cleaned into a typed silver table, rejected lines
go to quarantine with their reasons, silver is upserted into a gold fact table
keyed by (order_date, geo_id, product_id), and a set of reports, gates and
monitors run over the layers.  Everything is expressed with DataFrames so that
Catalyst plans the work and it scales out with the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
