"""Silver to gold: keep one row per natural key, newest row wins whole.

All "winner per key" steps are ``max`` over a struct whose leading fields are
the ordering; Spark aggregates that in two phases, so a hot key is reduced
map-side.  Keys compare null-safe because grouping treats nulls as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOLD_KEY = ("order_date", "geo_id", "product_id")
GOLD_COLUMNS = (
    "order_id", "order_date", "geo_id", "product_id",
    "quantity", "unit_price", "revenue_jpy", "processed_at",
)
_PAYLOAD = tuple(c for c in GOLD_COLUMNS if c not in GOLD_KEY)


def _check_key(df: DataFrame, key: Sequence[str], what: str) -> None:
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks key column(s) {missing}")


def further_columns(prior: DataFrame) -> list[str]:
    """Columns that a gold table has gained beyond the usual ones."""
    return [c for c in prior.columns if c not in GOLD_COLUMNS]


def last_row_per_key(silver: DataFrame, key: Sequence[str] = GOLD_KEY) -> DataFrame:
    """The newest silver row per key: greatest (processed_at, source_file, line_no)."""
    key = list(key)
    payload = [c for c in GOLD_COLUMNS if c not in key]
    best = silver.groupBy(*key).agg(
        F.max(F.struct("processed_at", "source_file", "line_no", *[F.col(c).alias(f"_{c}") for c in payload])).alias("_w")
    )
    return best.select(*[F.col(f"_w._{c}").alias(c) if c in payload else F.col(c) for c in GOLD_COLUMNS])


def prior_winners(prior: DataFrame, key: Sequence[str] = GOLD_KEY) -> DataFrame:
    """One prior row per key: greatest processed_at, then order_id, then revenue (nulls lowest)."""
    key = list(key)
    columns = [*GOLD_COLUMNS, *further_columns(prior)]
    payload = [c for c in columns if c not in key]
    best = prior.groupBy(*key).agg(
        F.max(F.struct("processed_at", "order_id", "revenue_jpy", *[F.col(c).alias(f"_{c}") for c in payload])).alias("_w")
    )
    return best.select(*[F.col(f"_w._{c}").alias(c) if c in payload else F.col(c) for c in columns])


def ranked_rows(prior: DataFrame, silver: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Prior and new rows in one frame with a comparable rank struct.

    New rows (``_new`` = 1) outrank every prior row.  Among new rows the rank is
    (processed_at, source_file, line_no); among prior rows (processed_at,
    order_id, revenue_jpy).  Both fit one struct shape, so a single ``max``
    per key decides the winner.  Further columns of prior gold are null in new rows.
    ``also`` names silver columns to keep beside the rank, null for prior rows.
    """
    payload = [F.col(c).alias(f"_{c}") for c in _PAYLOAD]
    further = further_columns(prior)
    kept = [F.col(c).alias(f"_{c}") for c in further]
    absent = [F.lit(None).cast(prior.schema[c].dataType).alias(f"_{c}") for c in further]
    old = prior.select(
        *GOLD_KEY,
        F.struct(
            F.lit(0).alias("_new"), F.col("processed_at").alias("_at"), F.col("order_id").alias("_t"),
            F.lit(None).cast("long").alias("_line"), F.col("revenue_jpy").alias("_rev"), *payload, *kept,
        ).alias("_r"), *[F.lit(None).cast(silver.schema[c].dataType).alias(c) for c in also],
    )
    new = silver.select(
        *GOLD_KEY,
        F.struct(
            F.lit(1).alias("_new"), F.col("processed_at").alias("_at"), F.col("source_file").alias("_t"),
            F.col("line_no").alias("_line"), F.lit(None).cast("double").alias("_rev"), *payload, *absent,
        ).alias("_r"), *also,
    )
    return old.unionByName(new)


def upsert_gold(prior: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold after upserting all silver rows into prior gold.

    A key present in silver takes its newest silver row whole; a prior key
    absent from silver keeps its best prior row, further columns included;
    nothing is deleted or summed.
    """
    _check_key(prior, GOLD_KEY, "prior gold")
    best = ranked_rows(prior, silver).groupBy(*GOLD_KEY).agg(F.max("_r").alias("_w"))
    columns = [*GOLD_COLUMNS, *further_columns(prior)]
    return best.select(*[F.col(c) if c in GOLD_KEY else F.col(f"_w._{c}").alias(c) for c in columns])


def merge_audit(prior: DataFrame, silver: DataFrame) -> DataFrame:
    """Per key in prior or silver: what the upsert does (inserted, kept,
    unchanged or replaced) and how many prior rows had the key."""
    _check_key(prior, GOLD_KEY, "prior gold")
    ranked = ranked_rows(prior, silver)
    per_key = ranked.groupBy(*GOLD_KEY).agg(
        F.count(F.when(F.col("_r._new") == 0, 1)).alias("prior_rows"),
        F.max(F.when(F.col("_r._new") == 0, F.col("_r"))).alias("_old"),
        F.max(F.when(F.col("_r._new") == 1, F.col("_r"))).alias("_neww"),
    )
    same = F.lit(True)
    for c in _PAYLOAD:
        same = same & F.col(f"_old._{c}").eqNullSafe(F.col(f"_neww._{c}"))
    action = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_neww").isNull(), F.lit("kept"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return per_key.select(*GOLD_KEY, action.alias("action"), F.col("prior_rows").cast("long").alias("prior_rows"))


def distinct_keys_per_date(df: DataFrame, name: str) -> DataFrame:
    """Distinct (geo_id, product_id) per order_date, nulls counted as a value."""
    return (
        df.groupBy(*GOLD_KEY).agg(F.lit(1).alias("_k"))
        .groupBy("order_date").agg(F.count(F.lit(1)).alias(name))
    )


def touched_dates(prior: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Order dates present in silver with distinct new, prior and resulting keys."""
    new = distinct_keys_per_date(silver, "new_keys")
    old = distinct_keys_per_date(prior.join(new.select("order_date"), "order_date", "left_semi"), "prior_keys")
    after = distinct_keys_per_date(gold.join(new.select("order_date"), "order_date", "left_semi"), "gold_keys")
    return (
        new.join(old, "order_date", "left").join(after, "order_date", "left")
        .select(
            "order_date",
            F.col("new_keys").cast("long").alias("new_keys"),
            F.coalesce("prior_keys", F.lit(0)).cast("long").alias("prior_keys"),
            F.coalesce("gold_keys", F.lit(0)).cast("long").alias("gold_keys"),
        )
    )
