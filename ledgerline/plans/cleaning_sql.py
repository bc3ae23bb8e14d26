"""Expected results, as DuckDB SQL, of the cleaning jobs, used as an
independent statement of their results in tests.

Each constant is a full query over tables registered under their own names.
``CLEAN_CTES`` states the shared steps once: accepted files, latest delivery,
stored repeats once, missing tokens, exact copies and reason tags.
"""

from ledgerline.functions.cells import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
WHITE_SPACE = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
_NUMBER = WHITE_SPACE + r"*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + WHITE_SPACE + "*"
_CELLS = ("order_id", "order_date", "geo_id", "product_id", "quantity", "unit_price", "note")


def _norm(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS n_{c}"


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') "
            f"THEN TRY_CAST(regexp_replace({c}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS DOUBLE) END")


def _date8(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') AND substr({c}, 1, 4) <> '0000' "
            f"THEN try_strptime({c}, '%Y%m%d')::DATE END")


_REASONS = f"""concat_ws(',',
    CASE WHEN d8 IS NULL THEN 'bad_date' END,
    CASE WHEN n_geo_id IS NULL OR regexp_full_match(n_geo_id, '{WHITE_SPACE}*') THEN 'missing_geo' END,
    CASE WHEN n_quantity IS NOT NULL AND coalesce(qty_num <= 0, true) THEN 'neg_or_zero_qty' END,
    CASE WHEN n_unit_price IS NOT NULL AND coalesce(price_num <= 0, true) THEN 'neg_or_zero_price' END)"""

FILE_DAY = _date8("regexp_extract(source_file, '(^|/)sales_([0-9]{8})\\.csv$', 2)")

CLEAN_CTES = f"""
files AS (
  SELECT source_file, max(delivered_at) AS delivered_at, count(DISTINCT delivered_at) AS versions
  FROM raw_sales
  WHERE regexp_matches(source_file, '(^|/)sales_[0-9]{{8}}\\.csv$')
  GROUP BY source_file),
cur AS (
  SELECT DISTINCT r.source_file, r.delivered_at, r.line_no, {", ".join("r." + c for c in _CELLS)}
  FROM raw_sales r JOIN files f ON r.source_file = f.source_file AND r.delivered_at = f.delivered_at),
normed AS (
  SELECT *, {", ".join(_norm(c) for c in _CELLS)} FROM cur),
kept AS (
  SELECT * FROM normed
  QUALIFY row_number() OVER (PARTITION BY source_file, {", ".join("n_" + c for c in _CELLS)} ORDER BY line_no) = 1),
parsed AS (
  SELECT *, {_date8("n_order_date")} AS d8, {_num("n_quantity")} AS qty_num, {_num("n_unit_price")} AS price_num
  FROM kept),
tagged AS (
  SELECT *, {_REASONS} AS reasons
  FROM parsed),
all_parsed AS (
  SELECT *, {_date8("n_order_date")} AS d8, {_num("n_quantity")} AS qty_num, {_num("n_unit_price")} AS price_num
  FROM normed),
all_tagged AS (
  SELECT *, {_REASONS} AS reasons
  FROM all_parsed),
silver AS (
  SELECT source_file, line_no, n_order_id AS order_id, d8 AS order_date, n_geo_id AS geo_id,
         n_product_id AS product_id,
         coalesce(trunc(qty_num)::BIGINT, 0) AS quantity,
         coalesce(price_num, 0.0) AS unit_price,
         coalesce(trunc(qty_num)::BIGINT, 0) * coalesce(price_num, 0.0) AS revenue_jpy,
         {FILE_DAY} AS processed_at
  FROM tagged WHERE reasons = ''
  QUALIFY row_number() OVER (PARTITION BY source_file, n_order_id ORDER BY line_no) = 1),
quarantine AS (
  SELECT source_file, line_no, {", ".join(_CELLS)}, reasons AS _bad_reason
  FROM tagged WHERE reasons <> '')
"""

SILVER_ROWS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM silver"

QUARANTINE_ROWS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM quarantine"

REASON_TAGS_SQL = f"WITH {CLEAN_CTES} SELECT DISTINCT source_file, line_no, reasons FROM all_tagged"

CONFORMED_LINES_SQL = f"""WITH {CLEAN_CTES}
SELECT DISTINCT source_file, line_no, {", ".join(_CELLS)} FROM cur"""

COPIES_PER_FILE_SQL = f"""WITH {CLEAN_CTES}
SELECT c.source_file, c.lines, c.lines - k.kept AS copies_dropped, k.kept AS lines_kept
FROM (SELECT source_file, count(DISTINCT line_no) AS lines FROM cur GROUP BY 1) c
JOIN (SELECT source_file, count(*) AS kept FROM kept GROUP BY 1) k USING (source_file)"""

ORDER_ID_LOSERS_SQL = f"""WITH {CLEAN_CTES},
ranked AS (
  SELECT source_file, line_no, order_id, n_order_id,
         first_value(line_no) OVER (PARTITION BY source_file, n_order_id ORDER BY line_no) AS kept_line_no
  FROM tagged WHERE reasons = '')
SELECT source_file, line_no, n_order_id AS order_id, kept_line_no FROM ranked WHERE line_no <> kept_line_no"""

FILE_COUNTS_SQL = f"""WITH {CLEAN_CTES},
per_file AS (
  SELECT f.source_file, {FILE_DAY} AS file_day,
         (SELECT count(*) FROM silver s WHERE s.source_file = f.source_file) AS good,
         (SELECT count(*) FROM quarantine q WHERE q.source_file = f.source_file) AS bad
  FROM files f)
SELECT source_file, file_day, good, bad FROM per_file
UNION ALL
SELECT NULL, NULL, sum(good)::BIGINT, sum(bad)::BIGINT FROM per_file"""

SCANNED_FILES_SQL = f"""
WITH v AS (
  SELECT source_file, count(DISTINCT delivered_at) AS versions, max(delivered_at) AS latest
  FROM raw_sales GROUP BY source_file),
acc AS (
  SELECT *, regexp_matches(source_file, '(^|/)sales_[0-9]{{8}}\\.csv$') AS accepted FROM v)
SELECT a.source_file, a.accepted,
       CASE WHEN a.accepted THEN {FILE_DAY.replace("source_file", "a.source_file")} END AS file_day,
       a.versions,
       (SELECT count(DISTINCT line_no) FROM raw_sales r
        WHERE r.source_file = a.source_file AND r.delivered_at = a.latest) AS lines
FROM acc a"""
