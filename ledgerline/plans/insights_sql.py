"""Expected results, as DuckDB SQL, of the analytics, delivery and monitoring jobs."""

from ledgerline.plans.cleaning_sql import CLEAN_CTES, FILE_DAY, _CELLS, _TOKENS
from ledgerline.plans.gold_sql import GOLD_CTES

SILVER_BY_GEO_DAY_SQL = f"""WITH {CLEAN_CTES}
SELECT order_date, geo_id, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(revenue_jpy) AS revenue_jpy
FROM silver GROUP BY order_date, geo_id"""

LATE_ROWS_SQL = f"""WITH {CLEAN_CTES}
SELECT processed_at, CAST(processed_at - order_date AS INTEGER) AS lag_days, count(*) AS rows,
       sum(revenue_jpy) AS revenue_jpy
FROM silver GROUP BY 1, 2"""

REASONS_BY_DAY_SQL = f"""WITH {CLEAN_CTES},
x AS (SELECT {FILE_DAY} AS file_day, unnest(string_split(_bad_reason, ',')) AS reason FROM quarantine)
SELECT file_day, reason, count(*) AS rows FROM x GROUP BY 1, 2"""

_DAILY = "daily AS (SELECT geo_id, order_date, sum(revenue_jpy) AS day_revenue FROM silver GROUP BY 1, 2)"

ROLLING_7D_SQL = f"""WITH {CLEAN_CTES}, {_DAILY}
SELECT a.geo_id, a.order_date, a.day_revenue,
  (SELECT sum(b.day_revenue) FROM daily b WHERE b.geo_id IS NOT DISTINCT FROM a.geo_id
     AND b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date) AS revenue_7d
FROM daily a"""

MTD_SQL = f"""WITH {CLEAN_CTES}, {_DAILY}
SELECT a.geo_id, a.order_date, a.day_revenue,
  (SELECT sum(b.day_revenue) FROM daily b WHERE b.geo_id IS NOT DISTINCT FROM a.geo_id
     AND b.order_date BETWEEN date_trunc('month', a.order_date) AND a.order_date) AS mtd_revenue
FROM daily a"""

TOP_PRODUCTS_PER_GEO_SQL = f"""WITH {CLEAN_CTES},
p AS (SELECT geo_id, product_id, sum(revenue_jpy) AS revenue_jpy FROM silver GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY geo_id ORDER BY revenue_jpy DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank FROM p)
SELECT geo_id, rank, product_id, revenue_jpy FROM r WHERE rank <= 3"""

ORDER_ID_REUSE_SQL = f"""WITH {CLEAN_CTES}
SELECT order_id, count(DISTINCT source_file) AS files, min(processed_at) AS first_day, max(processed_at) AS last_day
FROM silver WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT source_file) >= 2"""

CATEGORY_REVENUE_SQL = f"""WITH {CLEAN_CTES}
SELECT date_trunc('month', s.order_date)::DATE AS month, p.category, count(*) AS lines, sum(s.revenue_jpy) AS revenue_jpy
FROM silver s LEFT JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2"""

AREA_GROUP_REVENUE_SQL = f"""WITH {CLEAN_CTES}
SELECT date_trunc('week', s.order_date)::DATE AS week, g.area_group, count(*) AS lines, sum(s.revenue_jpy) AS revenue_jpy
FROM silver s LEFT JOIN geo_areas g ON s.geo_id = g.geo_id GROUP BY 1, 2"""

_PER_FILE = """per_file AS (
  SELECT f.source_file,
         (SELECT count(*) FROM silver s WHERE s.source_file = f.source_file) AS good,
         (SELECT count(*) FROM quarantine q WHERE q.source_file = f.source_file) AS bad
  FROM files f)"""

RATE_BY_FEED_SQL = f"""WITH {CLEAN_CTES}, {_PER_FILE}
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS feed, count(*) AS files, sum(good)::BIGINT AS good,
       sum(bad)::BIGINT AS bad, CASE WHEN sum(good) + sum(bad) = 0 THEN NULL ELSE sum(bad) / (sum(good) + sum(bad)) END AS rate
FROM per_file GROUP BY 1"""

DUPLICATE_RATE_SQL = f"""WITH {CLEAN_CTES},
before AS (SELECT source_file, count(DISTINCT line_no) AS lines FROM cur GROUP BY 1),
kept_n AS (SELECT source_file, count(*) AS kept FROM kept GROUP BY 1),
reps AS (SELECT source_file, count(*) AS id_repeats FROM (
   SELECT source_file, row_number() OVER (PARTITION BY source_file, n_order_id ORDER BY line_no) AS rn
   FROM tagged WHERE reasons = '') WHERE rn > 1 GROUP BY 1)
SELECT b.source_file, b.lines, b.lines - k.kept AS copies, coalesce(r.id_repeats, 0) AS id_repeats,
       (b.lines - k.kept + coalesce(r.id_repeats, 0)) / b.lines AS dup_share
FROM before b JOIN kept_n k USING (source_file) LEFT JOIN reps r USING (source_file)"""

JST_DAY_SQL = f"""
WITH v AS (
  SELECT source_file, delivered_at, count(DISTINCT line_no) AS lines FROM raw_sales
  WHERE regexp_matches(source_file, '(^|/)sales_[0-9]{{8}}\\.csv$') GROUP BY 1, 2)
SELECT source_file, delivered_at, {FILE_DAY} AS file_day,
       CAST(timezone('UTC', delivered_at) + INTERVAL 9 HOUR AS DATE) AS jst_day,
       CAST(CAST(timezone('UTC', delivered_at) + INTERVAL 9 HOUR AS DATE) - {FILE_DAY} AS INTEGER) AS days_late,
       lines
FROM v"""

_NORM_EQ = " AND ".join(
    f"(CASE WHEN a.{c} IN ({_TOKENS}) THEN NULL ELSE a.{c} END) IS NOT DISTINCT FROM "
    f"(CASE WHEN b.{c} IN ({_TOKENS}) THEN NULL ELSE b.{c} END)" for c in _CELLS)

REDELIVERY_DIFF_SQL = f"""
WITH acc AS (SELECT DISTINCT * FROM raw_sales WHERE regexp_matches(source_file, '(^|/)sales_[0-9]{{8}}\\.csv$')),
vers AS (SELECT source_file, delivered_at, row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC) AS rk,
                count(*) OVER (PARTITION BY source_file) AS n
         FROM (SELECT DISTINCT source_file, delivered_at FROM acc)),
last AS (SELECT a.* FROM acc a JOIN vers v USING (source_file, delivered_at) WHERE v.n >= 2 AND v.rk = 1),
prev AS (SELECT a.* FROM acc a JOIN vers v USING (source_file, delivered_at) WHERE v.n >= 2 AND v.rk = 2),
fl AS (SELECT DISTINCT source_file FROM last)
SELECT fl.source_file,
  (SELECT count(*) FROM prev p WHERE p.source_file = fl.source_file) AS lines_prev,
  (SELECT count(*) FROM last l WHERE l.source_file = fl.source_file) AS lines_last,
  (SELECT count(*) FROM last a JOIN prev b USING (source_file, line_no) WHERE a.source_file = fl.source_file AND NOT ({_NORM_EQ})) AS changed,
  (SELECT count(*) FROM last a WHERE a.source_file = fl.source_file AND NOT EXISTS (SELECT 1 FROM prev b WHERE b.source_file = a.source_file AND b.line_no = a.line_no)) AS added,
  (SELECT count(*) FROM prev b WHERE b.source_file = fl.source_file AND NOT EXISTS (SELECT 1 FROM last a WHERE b.source_file = a.source_file AND b.line_no = a.line_no)) AS removed
FROM fl"""

LAYER_METRICS_SQL = f"""WITH {GOLD_CTES},
c AS (SELECT (SELECT count(*) FROM silver) AS s, (SELECT count(*) FROM quarantine) AS q,
             (SELECT count(*) FROM gold) AS g, (SELECT count(*) FROM returns) AS r)
SELECT s AS silver_rows, q AS quarantine_rows, g AS gold_rows, r AS returns_rows,
  CASE WHEN s + q = 0 THEN 0.0 ELSE floor(s * 100.0 / (s + q) * 10 + 0.5) / 10 END AS pass_rate_pct,
  CASE WHEN s + q = 0 THEN 0.0 ELSE floor(q * 100.0 / (s + q) * 10 + 0.5) / 10 END AS quarantine_rate_pct
FROM c"""

_RUN_DATE = f"(SELECT max({FILE_DAY}) FROM files)"

TREND_SNAPSHOT_SQL = f"""WITH {GOLD_CTES},
c AS (SELECT (SELECT count(*) FROM gold) AS g, (SELECT count(*) FROM quarantine) AS q)
SELECT {_RUN_DATE} AS run_date, g + q AS total, g AS good, q AS bad,
       printf('%.1f', CASE WHEN g + q = 0 THEN 0.0 ELSE floor(q * 100.0 / (g + q) * 10 + 0.5) / 10 END) || '%' AS rate
FROM c"""

TREND_UPDATE_SQL = f"""WITH {GOLD_CTES},
c AS (SELECT (SELECT count(*) FROM gold) AS g, (SELECT count(*) FROM quarantine) AS q),
snap AS (SELECT {_RUN_DATE} AS run_date, g + q AS total, g AS good, q AS bad,
       printf('%.1f', CASE WHEN g + q = 0 THEN 0.0 ELSE floor(q * 100.0 / (g + q) * 10 + 0.5) / 10 END) || '%' AS rate
FROM c)
SELECT run_date, total, good, bad, rate FROM trend_history
UNION ALL SELECT * FROM snap WHERE run_date NOT IN (SELECT run_date FROM trend_history)"""

TREND_DELTAS_SQL = """
WITH one AS (SELECT * FROM trend_history QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY total, good) = 1),
r AS (SELECT run_date, total, bad, bad * 100.0 / total AS rate_value FROM one)
SELECT run_date, total, bad, rate_value,
       bad - lag(bad) OVER (ORDER BY run_date) AS delta_bad,
       rate_value - lag(rate_value) OVER (ORDER BY run_date) AS delta_rate
FROM r"""

_DAY_COUNTS = f"""day_counts AS (
  SELECT file_day, sum(g)::BIGINT AS good, sum(b)::BIGINT AS bad FROM (
    SELECT processed_at AS file_day, 1 AS g, 0 AS b FROM silver
    UNION ALL SELECT {FILE_DAY}, 0, 1 FROM quarantine) GROUP BY 1)"""

DAILY_RATE_SQL = f"""WITH {CLEAN_CTES}, {_DAY_COUNTS}
SELECT file_day, good, bad, floor(bad * 100.0 / (good + bad) * 10 + 0.5) / 10 AS rate_pct FROM day_counts"""

RATE_ANOMALIES_SQL = f"""WITH {CLEAN_CTES}, {_DAY_COUNTS},
s AS (SELECT file_day, bad / (good + bad) AS rate FROM day_counts),
w AS (SELECT file_day, rate,
        count(rate) OVER (ORDER BY file_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS n,
        avg(rate) OVER (ORDER BY file_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS mean_14,
        stddev_pop(rate) OVER (ORDER BY file_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS sd_14
      FROM s)
SELECT file_day, rate, mean_14, sd_14, (rate - mean_14) / sd_14 AS z, abs((rate - mean_14) / sd_14) > 3 AS flagged
FROM w WHERE n >= 7 AND sd_14 > 0"""

TREND_BACKFILL_SQL = f"""WITH {GOLD_CTES},
days AS (SELECT DISTINCT processed_at AS d FROM silver UNION SELECT DISTINCT {FILE_DAY} FROM quarantine),
snap AS (
  SELECT d AS run_date,
    (SELECT count(*) FROM (SELECT order_date, geo_id, product_id FROM fact_sales_prior
                           UNION SELECT order_date, geo_id, product_id FROM silver WHERE processed_at <= d)) AS good,
    (SELECT count(*) FROM quarantine WHERE {FILE_DAY} <= d) AS bad
  FROM days),
fmt AS (SELECT run_date, good + bad AS total, good, bad,
   printf('%.1f', CASE WHEN good + bad = 0 THEN 0.0 ELSE floor(bad * 100.0 / (good + bad) * 10 + 0.5) / 10 END) || '%' AS rate
   FROM snap)
SELECT run_date, total, good, bad, rate FROM trend_history
UNION ALL SELECT * FROM fmt WHERE run_date NOT IN (SELECT run_date FROM trend_history)"""

OFF_CATALOG_SQL = f"""WITH {CLEAN_CTES}
SELECT s.product_id, date_trunc('month', s.order_date)::DATE AS month,
       CASE WHEN s.order_date < p.launched_on THEN 'before_launch' ELSE 'after_discontinuation' END AS status,
       count(*) AS lines, sum(s.revenue_jpy) AS revenue_jpy
FROM silver s JOIN products p ON s.product_id = p.product_id
WHERE s.order_date < p.launched_on OR (p.discontinued_on IS NOT NULL AND s.order_date > p.discontinued_on)
GROUP BY 1, 2, 3"""

PRICE_VS_LIST_SQL = f"""WITH {CLEAN_CTES}
SELECT s.product_id, any_value(p.list_price_jpy) AS list_price_jpy, count(*) AS lines,
       count(*) FILTER (WHERE abs(s.unit_price - p.list_price_jpy) > 0.5 * p.list_price_jpy) AS deviating_lines,
       count(*) FILTER (WHERE abs(s.unit_price - p.list_price_jpy) > 0.5 * p.list_price_jpy) / count(*) AS deviating_share
FROM silver s JOIN products p ON s.product_id = p.product_id GROUP BY s.product_id"""

AREA_BEFORE_OPENING_SQL = f"""WITH {CLEAN_CTES}
SELECT s.geo_id, g.opened_on, count(*) AS lines, min(s.order_date) AS first_date, max(s.order_date) AS last_date
FROM silver s JOIN geo_areas g ON s.geo_id = g.geo_id WHERE s.order_date < g.opened_on GROUP BY 1, 2"""
