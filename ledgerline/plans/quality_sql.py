"""Expected results, as DuckDB SQL, of the validation and quality-gate jobs."""

from ledgerline.plans.cleaning_sql import _TOKENS, _date8, _num
from ledgerline.plans.gold_sql import GOLD_CTES

VALIDATE_SILVER_SQL = f"""WITH {GOLD_CTES},
dup AS (
  SELECT source_file, sum(n) AS d FROM (
    SELECT source_file, order_id, count(*) AS n FROM silver GROUP BY source_file, order_id HAVING count(*) > 1)
  GROUP BY source_file),
msgs AS (SELECT source_file || ': Primary key duplicates: ' || CAST(d AS VARCHAR) AS m FROM dup)
SELECT (SELECT count(*) FROM files) AS silver_files,
       (SELECT count(*) FROM silver) AS silver_rows_total,
       (SELECT count(*) FROM dup) AS silver_errors,
       coalesce((SELECT list(m ORDER BY m) FROM (SELECT m FROM msgs ORDER BY m LIMIT 10)), []) AS error_samples"""

VALIDATE_GOLD_SQL = f"""WITH {GOLD_CTES},
dup AS (SELECT coalesce(sum(n), 0) AS d FROM (
  SELECT count(*) AS n FROM gold GROUP BY order_date, geo_id, product_id HAVING count(*) > 1))
SELECT (SELECT count(*) FROM gold) AS gold_rows, d::BIGINT AS pk_duplicates,
       CASE WHEN d > 0 THEN 1 ELSE 0 END AS errors,
       CASE WHEN d > 0 THEN ['Primary key duplicates: ' || CAST(d::BIGINT AS VARCHAR)] ELSE [] END AS error_samples
FROM dup"""

_PRIOR_DUP = """(SELECT coalesce(sum(n), 0)::BIGINT FROM (
  SELECT count(*) AS n FROM fact_sales_prior GROUP BY order_date, geo_id, product_id HAVING count(*) > 1))"""

_REQUIRED = ("order_id", "order_date", "geo_id", "product_id", "revenue_jpy")

CONTRACT_REPORT_SQL = f"""
WITH items AS (
  SELECT 'rows' AS item, count(*) AS value, NULL AS message FROM fact_sales_prior
  {"".join(f" UNION ALL SELECT '{c}_nulls', count(*) FILTER (WHERE {c} IS NULL), NULL FROM fact_sales_prior" for c in _REQUIRED)}
  UNION ALL SELECT 'pk_duplicates', {_PRIOR_DUP}, NULL
  UNION ALL SELECT 'error', 1, 'Primary key duplicates: ' || CAST({_PRIOR_DUP} AS VARCHAR) WHERE {_PRIOR_DUP} > 0)
SELECT item, value, message FROM items WHERE NOT (item LIKE '%\\_nulls' ESCAPE '\\' AND value = 0)"""

REQUIRED_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM fact_sales_prior "
    f"HAVING count(*) FILTER (WHERE {c} IS NULL) > 0" for c in _REQUIRED)

PK_DUPLICATES_SQL = f"SELECT {_PRIOR_DUP} AS pk_duplicates"

KEY_SURPLUS_SQL = """
SELECT coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows, coalesce(sum(n - 1), 0) = 0 AS passed FROM (
  SELECT count(*) AS n FROM fact_sales_prior GROUP BY order_date, geo_id, product_id)"""

ROW_COUNT_SQL = f"""WITH {GOLD_CTES}
SELECT count(*) AS row_count, count(*) BETWEEN 10 AND 1000000 AS passed FROM gold"""

NON_NEGATIVE_SQL = """
SELECT count(*) FILTER (WHERE revenue_jpy < 0) AS negative_rows,
       count(*) FILTER (WHERE revenue_jpy < 0) = 0 AS passed FROM fact_sales_prior"""

DATE_PARSE_RATE_SQL = f"""
WITH c AS (SELECT count(*) AS rows, count({_date8("yyyymmdd")}) AS parsed FROM store_sales_legacy)
SELECT rows, parsed, CASE WHEN rows = 0 THEN 0.0 ELSE parsed / rows END AS parse_rate,
       CASE WHEN rows = 0 THEN 0.0 ELSE parsed / rows END > 0.95 AS passed FROM c"""

DATE_RANGE_SQL = """
SELECT count(*) FILTER (WHERE order_date < DATE '2020-01-01' OR order_date > DATE '2030-12-31') AS out_of_range,
       count(*) FILTER (WHERE order_date < DATE '2020-01-01' OR order_date > DATE '2030-12-31') = 0 AS passed
FROM fact_sales_prior"""

QUARANTINE_GATE_SQL = f"""WITH {GOLD_CTES},
c AS (SELECT (SELECT count(*) FROM gold) AS g, (SELECT count(*) FROM quarantine) AS q),
r AS (SELECT g, q, CASE WHEN g + q = 0 THEN 0.0 ELSE floor(q * 100.0 / (g + q) * 10 + 0.5) / 10 END AS rate FROM c)
SELECT g AS gold_rows, q AS quarantined_rows, rate AS rate_pct, rate < 25 AS passed FROM r"""

RANGE_CHECK_SQL = f"""WITH {GOLD_CTES}
SELECT 'quantity' AS column_name, 0.0 AS lo, 10000.0 AS hi,
       count(*) FILTER (WHERE quantity < 0 OR quantity > 10000) AS outside FROM silver
UNION ALL SELECT 'unit_price', 0.0, 100000.0, count(*) FILTER (WHERE unit_price < 0 OR unit_price > 100000) FROM silver
UNION ALL SELECT 'revenue_jpy', 0.0, 100000000.0,
       count(*) FILTER (WHERE revenue_jpy < 0 OR revenue_jpy > 100000000) FROM silver"""

UNKNOWN_PRODUCTS_SQL = f"""WITH {GOLD_CTES}
SELECT product_id, count(*) AS rows FROM silver
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id"""

UNKNOWN_GEOS_SQL = f"""WITH {GOLD_CTES}
SELECT geo_id, count(*) AS rows FROM silver
WHERE geo_id IS NOT NULL AND geo_id NOT IN (SELECT geo_id FROM geo_areas)
GROUP BY geo_id"""


def _coerce(c: str, conv: str) -> str:
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_TOKENS})) AS present, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_TOKENS}) AND ({conv}) IS NOT NULL) AS coerced "
            f"FROM raw_sales")


COERCE_SQL = "SELECT column_name, present, coerced, present - coerced AS lost FROM (" + " UNION ALL ".join([
    _coerce("order_id", "order_id"),
    _coerce("order_date", _date8("order_date")),
    _coerce("geo_id", "geo_id"),
    _coerce("product_id", "product_id"),
    _coerce("quantity", f"CASE WHEN {_num('quantity')} = floor({_num('quantity')}) THEN 1 END"),
    _coerce("unit_price", _num("unit_price")),
]) + ")"

QUALITY_SUITE_SQL = f"""WITH {GOLD_CTES},
c AS (SELECT (SELECT count(*) FROM gold) AS g, (SELECT count(*) FROM quarantine) AS q),
qr AS (SELECT CASE WHEN g + q = 0 THEN 0.0 ELSE floor(q * 100.0 / (g + q) * 10 + 0.5) / 10 END AS rate FROM c),
ks AS (SELECT coalesce(sum(n - 1), 0) AS s FROM (SELECT count(*) AS n FROM gold GROUP BY order_date, geo_id, product_id)),
dp AS (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE count(order_date) / count(*) END AS r FROM gold),
dr AS (SELECT count(*) FILTER (WHERE order_date < DATE '2020-01-01' OR order_date > DATE '2030-12-31') AS n FROM gold),
nn AS (SELECT count(*) FILTER (WHERE revenue_jpy < 0) AS n FROM gold)
SELECT 'row_count_check' AS check_name, CAST(g AS DOUBLE) AS value, g BETWEEN 10 AND 1000000 AS passed FROM c
UNION ALL SELECT 'fact_shape_check', 1.0, true
UNION ALL SELECT 'non_negative_revenue', CAST(n AS DOUBLE), n = 0 FROM nn
UNION ALL SELECT 'key_surplus_count', CAST(s AS DOUBLE), s = 0 FROM ks
UNION ALL SELECT 'date_parse_rate', r, r > 0.95 FROM dp
UNION ALL SELECT 'date_range_check', CAST(n AS DOUBLE), n = 0 FROM dr
UNION ALL SELECT 'quarantine_rate_gate', rate, rate < 25 FROM qr"""
