"""Expected results, as DuckDB SQL, of the jobs that trace lines through the load."""

from ledgerline.plans.cleaning_sql import CLEAN_CTES, FILE_DAY
from ledgerline.plans.gold_sql import GOLD_CTES

FEED_LATENESS_SQL = f"""
WITH f AS (
  SELECT source_file, {FILE_DAY} AS day, min(timezone('UTC', delivered_at)) + INTERVAL 9 HOUR AS first_at
  FROM raw_sales GROUP BY source_file)
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS feed, count(*) AS files,
       min(first_at::DATE - day) AS min_days_late, avg(first_at::DATE - day) AS mean_days_late,
       max(first_at::DATE - day) AS max_days_late
FROM f WHERE day IS NOT NULL GROUP BY 1"""

KEY_HISTORY_SQL = f"""WITH {CLEAN_CTES},
wins AS (
  SELECT * FROM silver
  QUALIFY row_number() OVER (PARTITION BY order_date, geo_id, product_id, processed_at
                             ORDER BY source_file DESC, line_no DESC) = 1)
SELECT order_date, geo_id, product_id, processed_at, source_file, line_no, order_id, quantity, unit_price, revenue_jpy,
       row_number() OVER (PARTITION BY order_date, geo_id, product_id ORDER BY processed_at NULLS FIRST) AS win_no,
       row_number() OVER (PARTITION BY order_date, geo_id, product_id ORDER BY processed_at DESC NULLS LAST) = 1 AS is_current
FROM wins"""

RECONCILIATION_SQL = f"""WITH {GOLD_CTES},
parts AS (
  SELECT order_date, revenue_jpy AS sales, 0 AS overwritten, 0 AS in_gold, 0 AS lines FROM silver
  UNION ALL SELECT order_date, 0, revenue_jpy, 0, 1 FROM (
    SELECT * FROM silver
    QUALIFY row_number() OVER (PARTITION BY order_date, geo_id, product_id
                               ORDER BY processed_at DESC, source_file DESC, line_no DESC) > 1)
  UNION ALL SELECT order_date, 0, 0, revenue_jpy, 0 FROM gold)
SELECT date_trunc('month', order_date)::DATE AS month, sum(sales) AS sales_jpy, sum(overwritten) AS overwritten_jpy,
       sum(in_gold) - sum(sales) + sum(overwritten) AS carried_jpy, sum(in_gold) AS gold_jpy,
       sum(lines)::BIGINT AS overwritten_lines
FROM parts GROUP BY 1"""

LINE_FATES_SQL = f"""WITH {GOLD_CTES},
stored AS (SELECT DISTINCT source_file, delivered_at, line_no FROM raw_sales),
firsts AS (
  SELECT source_file, line_no, min(line_no) OVER (
    PARTITION BY source_file, n_order_id, n_order_date, n_geo_id, n_product_id, n_quantity, n_unit_price, n_note) AS first_line
  FROM normed),
orders AS (
  SELECT source_file, line_no, min(line_no) OVER (PARTITION BY source_file, n_order_id) AS kept_line
  FROM tagged WHERE reasons = ''),
won AS (
  SELECT source_file, line_no, first_value(source_file) OVER k AS by_file, first_value(line_no) OVER k AS by_line
  FROM silver WINDOW k AS (PARTITION BY order_date, geo_id, product_id
                           ORDER BY processed_at DESC, source_file DESC, line_no DESC)),
fates AS (
  SELECT s.*, CASE
      WHEN f.source_file IS NULL THEN 'skipped_file'
      WHEN s.delivered_at <> f.delivered_at THEN 'superseded'
      WHEN c.first_line < s.line_no THEN 'exact_copy'
      WHEN o.line_no IS NULL THEN 'quarantined'
      WHEN o.kept_line < s.line_no THEN 'repeated_order'
      WHEN w.by_file <> s.source_file OR w.by_line <> s.line_no THEN 'overwritten'
      ELSE 'in_gold' END AS fate,
    c.first_line, o.kept_line, w.by_file AS won_file, w.by_line AS won_line
  FROM stored s LEFT JOIN files f USING (source_file)
  LEFT JOIN firsts c ON c.source_file = s.source_file AND c.line_no = s.line_no
  LEFT JOIN orders o ON o.source_file = s.source_file AND o.line_no = s.line_no
  LEFT JOIN won w ON w.source_file = s.source_file AND w.line_no = s.line_no)
SELECT source_file, timezone('UTC', delivered_at) AS delivered_at, line_no, fate,
  CASE fate WHEN 'overwritten' THEN won_file WHEN 'exact_copy' THEN source_file WHEN 'repeated_order' THEN source_file END AS by_file,
  CASE fate WHEN 'overwritten' THEN won_line WHEN 'exact_copy' THEN first_line WHEN 'repeated_order' THEN kept_line END AS by_line_no
FROM fates"""

RETURNS_MATCHED_SQL = f"""WITH {CLEAN_CTES},
returned AS (
  SELECT source_file, line_no, abs(trunc(qty_num))::BIGINT AS returned_units, n_geo_id, n_product_id, d8
  FROM tagged WHERE reasons = 'neg_or_zero_qty' AND qty_num <= -1)
SELECT r.source_file, r.line_no, r.returned_units, s.source_file AS sale_file, s.line_no AS sale_line_no,
       r.d8 - s.order_date AS days_since_sale, r.returned_units * s.unit_price AS refund_jpy
FROM returned r LEFT JOIN silver s ON s.geo_id = r.n_geo_id AND s.product_id = r.n_product_id AND s.order_date <= r.d8
QUALIFY row_number() OVER (PARTITION BY r.source_file, r.line_no
  ORDER BY s.order_date DESC NULLS LAST, s.processed_at DESC NULLS LAST, s.source_file DESC, s.line_no DESC) = 1"""
