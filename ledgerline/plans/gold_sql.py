"""Expected results, as DuckDB SQL, of the gold jobs and the reports over gold."""

from ledgerline.plans.cleaning_sql import CLEAN_CTES

_GOLD = "order_id, order_date, geo_id, product_id, quantity, unit_price, revenue_jpy, processed_at"
_SAME_KEY = ("{a}.order_date IS NOT DISTINCT FROM {b}.order_date AND {a}.geo_id IS NOT DISTINCT FROM {b}.geo_id "
             "AND {a}.product_id IS NOT DISTINCT FROM {b}.product_id")

GOLD_CTES = f"""{CLEAN_CTES},
newbest AS (
  SELECT * FROM silver
  QUALIFY row_number() OVER (PARTITION BY order_date, geo_id, product_id
                             ORDER BY processed_at DESC, source_file DESC, line_no DESC) = 1),
priorbest AS (
  SELECT * FROM fact_sales_prior
  QUALIFY row_number() OVER (PARTITION BY order_date, geo_id, product_id
                             ORDER BY processed_at DESC NULLS LAST, order_id DESC NULLS LAST,
                                      revenue_jpy DESC NULLS LAST) = 1),
gold AS (
  SELECT {_GOLD} FROM newbest
  UNION ALL
  SELECT {_GOLD} FROM priorbest p
  WHERE NOT EXISTS (SELECT 1 FROM newbest n WHERE {_SAME_KEY.format(a="n", b="p")})),
returns AS (
  SELECT * FROM quarantine WHERE _bad_reason LIKE '%neg_or_zero_qty%')
"""

GOLD_ROWS_SQL = f"WITH {GOLD_CTES} SELECT * FROM gold"

LAST_ROW_PER_KEY_SQL = f"WITH {CLEAN_CTES}, nb AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY order_date, geo_id, product_id ORDER BY processed_at DESC, source_file DESC, line_no DESC) = 1) SELECT {_GOLD} FROM nb"

RETURNS_ROWS_SQL = f"WITH {GOLD_CTES} SELECT * FROM returns"

MERGE_AUDIT_SQL = f"""WITH {GOLD_CTES},
keys AS (
  SELECT order_date, geo_id, product_id FROM fact_sales_prior
  UNION SELECT order_date, geo_id, product_id FROM silver),
counted AS (
  SELECT k.*, (SELECT count(*) FROM fact_sales_prior p WHERE {_SAME_KEY.format(a="p", b="k")}) AS prior_rows
  FROM keys k)
SELECT c.order_date, c.geo_id, c.product_id,
  CASE WHEN c.prior_rows = 0 THEN 'inserted'
       WHEN n.source_file IS NULL THEN 'kept'
       WHEN n.order_id IS NOT DISTINCT FROM p.order_id AND n.quantity IS NOT DISTINCT FROM p.quantity
        AND n.unit_price IS NOT DISTINCT FROM p.unit_price AND n.revenue_jpy IS NOT DISTINCT FROM p.revenue_jpy
        AND n.processed_at IS NOT DISTINCT FROM p.processed_at THEN 'unchanged'
       ELSE 'replaced' END AS action,
  c.prior_rows
FROM counted c
LEFT JOIN newbest n ON {_SAME_KEY.format(a="n", b="c")}
LEFT JOIN priorbest p ON {_SAME_KEY.format(a="p", b="c")}"""

TOUCHED_DATES_SQL = f"""WITH {GOLD_CTES},
d AS (SELECT DISTINCT order_date FROM silver)
SELECT d.order_date,
  (SELECT count(*) FROM (SELECT DISTINCT geo_id, product_id FROM silver s WHERE s.order_date = d.order_date)) AS new_keys,
  (SELECT count(*) FROM (SELECT DISTINCT geo_id, product_id FROM fact_sales_prior p WHERE p.order_date = d.order_date)) AS prior_keys,
  (SELECT count(*) FROM (SELECT DISTINCT geo_id, product_id FROM gold g WHERE g.order_date = d.order_date)) AS gold_keys
FROM d"""

COMPOSITE_KEY_SQL = """
SELECT order_date, geo_id, product_id, order_id,
  concat_ws('|', coalesce(CAST(order_date AS VARCHAR), ''), coalesce(geo_id, ''), coalesce(product_id, '')) AS nk
FROM fact_sales_prior"""

LEGACY_LAST_LINE_SQL = """
SELECT yyyymmdd, store_id, product_id, units, price,
       coalesce(units, 0) * coalesce(price, 0.0) AS revenue_jpy, line_id
FROM store_sales_legacy
QUALIFY row_number() OVER (PARTITION BY yyyymmdd, store_id, product_id ORDER BY line_id DESC) = 1"""

LEGACY_DATE_ORDER_SQL = """
SELECT row_number() OVER (
         ORDER BY CASE WHEN regexp_full_match(yyyymmdd, '[0-9]{8}') AND substr(yyyymmdd, 1, 4) <> '0000'
                       THEN try_strptime(yyyymmdd, '%Y%m%d') END ASC NULLS LAST,
                  yyyymmdd, store_id, product_id, line_id) AS position,
       line_id, yyyymmdd, store_id, product_id, units, price
FROM store_sales_legacy"""

GOLD_PREVIEW_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM gold ORDER BY order_date NULLS LAST, geo_id NULLS LAST, product_id NULLS LAST LIMIT 5"""

GOLD_EXPORT_SQL = f"""WITH {GOLD_CTES}
SELECT order_id, strftime(order_date, '%Y%m%d') AS order_date, geo_id, product_id, quantity, unit_price,
       revenue_jpy, strftime(processed_at, '%Y%m%d') AS processed_at
FROM gold ORDER BY gold.order_date NULLS LAST, geo_id NULLS LAST, product_id NULLS LAST"""

TOP_GEO_REVENUE_SQL = f"""WITH {GOLD_CTES}
SELECT geo_id, sum(revenue_jpy) AS rev_jpy FROM gold GROUP BY geo_id
ORDER BY rev_jpy DESC NULLS LAST, geo_id NULLS LAST LIMIT 5"""

DAILY_REVENUE_SQL = f"""WITH {GOLD_CTES}
SELECT CAST(order_date AS TIMESTAMP) AS date, sum(revenue_jpy) AS rev_jpy FROM gold
WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date LIMIT 10"""

OVERALL_METRICS_SQL = f"""WITH {GOLD_CTES},
c AS (SELECT (SELECT count(*) FROM gold) AS g, (SELECT count(*) FROM quarantine) AS q)
SELECT g AS total_gold_records, q AS quarantined_records,
       CASE WHEN g + q = 0 THEN NULL ELSE floor(g * 100.0 / (g + q) * 100 + 0.5) / 100 END AS pass_rate_pct
FROM c"""

TOP_PRODUCTS_SQL = f"""WITH {GOLD_CTES}
SELECT product_id, sum(revenue_jpy) AS total_revenue, count(*) AS order_count,
       floor(avg(revenue_jpy) * 100 + 0.5) / 100 AS avg_revenue
FROM gold GROUP BY product_id ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST LIMIT 5"""

GEO_PERFORMANCE_SQL = f"""WITH {GOLD_CTES}
SELECT geo_id, count(DISTINCT order_date) AS active_days, count(*) AS total_orders,
       sum(revenue_jpy) AS total_revenue
FROM gold GROUP BY geo_id"""

ISSUES_BY_PRODUCT_SQL = f"""WITH {GOLD_CTES}
SELECT product_id, count(*) AS issue_count,
       array_to_string(list_sort(list_distinct(list(_bad_reason))), ', ') AS issue_types
FROM quarantine GROUP BY product_id"""

RETURNS_COUNT_SQL = f"WITH {GOLD_CTES} SELECT count(*) AS returns_rows FROM returns"

TOP_RETURNED_PRODUCTS_SQL = f"""WITH {GOLD_CTES}
SELECT product_id, count(*) AS return_rows FROM returns WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY return_rows DESC, product_id LIMIT 3"""
