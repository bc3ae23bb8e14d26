"""Next-week revenue forecast per area from the delivered silver history.

Seasonal mean: the forecast for a date is the mean revenue of the same weekday
over the delivered history, with days without sales counted as zero.  History
runs from the first to the last file day, so a mistyped order date moves nothing.  Everything is an aggregate per (area, weekday); each
area's seven forecast dates are generated and joined to its means on the weekday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def weekday_means(silver: DataFrame, last_day: dt.date, weeks: int) -> DataFrame:
    start = last_day - dt.timedelta(days=7 * weeks - 1)
    recent = silver.filter(F.col("order_date").between(F.lit(start), F.lit(last_day)))
    return recent.groupBy("geo_id", F.dayofweek("order_date").alias("weekday")).agg(
        (F.sum("revenue_jpy") / F.lit(float(weeks))).alias("forecast_revenue_jpy"),
        F.count(F.lit(1)).alias("history_lines"),
    )


def forecast_next_week(spark: SparkSession, silver: DataFrame, last_day: dt.date | None = None,
                       weeks: int | None = None) -> DataFrame:
    """(geo_id, forecast_date, weekday, forecast_revenue_jpy) for the 7 days after ``last_day``
    (default: the last file day), from the last ``weeks`` weeks (default: all since the first file day)."""
    first_file, last_file = silver.agg(F.min("processed_at"), F.max("processed_at")).first()
    last_day = last_day or last_file
    if last_day is None:
        return spark.createDataFrame([], "geo_id string, forecast_date date, weekday int, forecast_revenue_jpy double")
    weeks = weeks or max(1, ((last_day - (first_file or last_day)).days + 7) // 7)
    days = F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=7)))
    grid = silver.select("geo_id").distinct().select("geo_id", F.explode(days).alias("forecast_date"))
    grid = grid.withColumn("weekday", F.dayofweek("forecast_date"))
    means = weekday_means(silver, last_day, weeks)
    return grid.join(means, ["geo_id", "weekday"], "left").select(
        "geo_id", "forecast_date", "weekday",
        F.coalesce("forecast_revenue_jpy", F.lit(0.0)).alias("forecast_revenue_jpy"),
    )
