"""The data-quality checks and menu reports stated in portable SQL (DuckDB
dialect); each constant gives the same rows as the function of the same
name in :mod:`curbside.plans.quality` or :mod:`curbside.plans.menu`."""

from curbside.plans.order_view_sql import parsed_ts

_WS = "[ \\t\\n\\v\\f\\r]"


def _code(c: str) -> str:
    return f"upper(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, sum(price) AS line_total
           FROM (SELECT DISTINCT * FROM order_detail
                 WHERE menu_item_id IS NOT NULL AND price IS NOT NULL) GROUP BY order_id),
p AS (SELECT DISTINCT order_id, order_amount FROM order_header),
j AS (SELECT p.order_id, p.order_amount,
             CAST(coalesce(l.line_total, 0) AS DECIMAL(38,4)) AS line_total
      FROM p LEFT JOIN l ON l.order_id = p.order_id)
SELECT order_id, order_amount, line_total,
       CAST(order_amount - line_total AS DECIMAL(38,4)) AS difference
FROM j WHERE order_amount IS DISTINCT FROM line_total
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_detail d
WHERE d.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = d.order_id)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, count(*) AS header_rows FROM order_header h
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_detail d WHERE d.order_id = h.order_id)
GROUP BY order_id
"""


def _unknown(fact: str, col: str, dim: str, key: str) -> str:
    return f"""
SELECT '{fact}.{col}' AS reference,
       CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN
            (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN
            (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)) AS BIGINT) AS unknown_keys
FROM {fact}"""


UNKNOWN_DIMENSION_KEYS_SQL = " UNION ALL ".join([
    _unknown("order_header", "truck_id", "truck", "truck_id"),
    _unknown("order_header", "location_id", "truck_location", "location_id"),
    _unknown("order_header", "customer_id", "customer_loyalty", "customer_id"),
    _unknown("order_detail", "menu_item_id", "menu", "menu_item_id"),
])


def _dups(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, k.{key} AS key_value, k.rows, d.distinct_rows
FROM (SELECT {key}, count(*) AS rows FROM {table} WHERE {key} IS NOT NULL
      GROUP BY {key} HAVING count(*) >= 2) k
JOIN (SELECT {key}, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL) GROUP BY {key}) d
  ON d.{key} = k.{key}"""


DUPLICATE_DIMENSION_KEYS_SQL = " UNION ALL ".join([
    _dups("truck", "truck_id"), _dups("truck_location", "location_id"),
    _dups("customer_loyalty", "customer_id"), _dups("menu", "menu_id"),
    _dups("franchise", "franchise_id"), _dups("country", "city_id"),
])

DEDUPLICATE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_detail"

_HEADER_COLS = ["truck_id", "location_id", "customer_id", "discount_id", "shift_id",
                "shift_start_time", "shift_end_time", "order_channel", "order_ts", "served_ts",
                "order_currency", "order_amount", "order_tax_amount", "order_discount_amount",
                "order_total"]

CONFLICTING_ORDER_VERSIONS_SQL = f"""
SELECT order_id, count(*) AS rows, count(DISTINCT ({', '.join(['order_id'] + _HEADER_COLS)})) AS versions,
       list_sort(list_filter([{', '.join(
           f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
           f"THEN '{c}' END" for c in _HEADER_COLS)}], lambda x: x IS NOT NULL)) AS differing_columns
FROM order_header WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT ({', '.join(['order_id'] + _HEADER_COLS)})) > 1
"""

PRICE_DEVIATION_SQL = """
WITH p AS (SELECT menu_item_id, unit_price, count(*) AS lines FROM order_detail
           WHERE menu_item_id IS NOT NULL GROUP BY ALL),
m AS (SELECT menu_item_id, list(DISTINCT sale_price_usd) AS prices,
             min(sale_price_usd) AS menu_price FROM menu GROUP BY menu_item_id)
SELECT p.menu_item_id, p.unit_price, m.menu_price, p.lines
FROM p LEFT JOIN m ON m.menu_item_id = p.menu_item_id
WHERE m.prices IS NULL OR NOT list_contains(m.prices, p.unit_price)
"""

CURRENCY_CONSISTENCY_SQL = f"""
WITH e AS (SELECT t.truck_id, list_sort(list(DISTINCT {_code('c.iso_currency')})) AS expected
           FROM (SELECT DISTINCT truck_id, country FROM truck) t
           JOIN country c ON c.country = t.country
           WHERE {_code('c.iso_currency')} IS NOT NULL
           GROUP BY t.truck_id),
o AS (SELECT DISTINCT order_id, truck_id, order_currency FROM order_header)
SELECT o.order_id, o.truck_id, o.order_currency, e.expected
FROM o JOIN e ON e.truck_id = o.truck_id
WHERE {_code('o.order_currency')} IS NULL
   OR NOT list_contains(e.expected, {_code('o.order_currency')})
"""

_TS = parsed_ts("order_ts")

DISCOUNT_USAGE_SQL = f"""
WITH h AS (SELECT *, CAST(date_trunc('month', {_TS}) AS DATE) AS month
           FROM (SELECT DISTINCT * FROM order_header)),
hh AS (SELECT month,
              count(DISTINCT CASE WHEN discount_id IS NOT NULL THEN order_id END) AS discounted_orders,
              CAST(sum(TRY_CAST(trim(order_discount_amount) AS DECIMAL(38,4))) AS DECIMAL(38,4))
                  AS order_discount
       FROM h WHERE month IS NOT NULL GROUP BY month),
om AS (SELECT DISTINCT order_id, month FROM h WHERE month IS NOT NULL),
ll AS (SELECT om.month, count(d.discount_id) AS discounted_lines,
              CAST(sum(TRY_CAST(trim(d.order_item_discount_amount) AS DECIMAL(38,4)))
                   AS DECIMAL(38,4)) AS line_discount
       FROM (SELECT DISTINCT * FROM order_detail) d JOIN om ON om.order_id = d.order_id
       GROUP BY om.month)
SELECT hh.month, discounted_orders, order_discount,
       CAST(coalesce(discounted_lines, 0) AS BIGINT) AS discounted_lines, line_discount
FROM hh LEFT JOIN ll ON ll.month = hh.month
"""

_H = "CAST(menu_item_health_metrics_obj AS VARCHAR)"


def _flag(name: str) -> str:
    return (f"CASE json_extract_string(TRY_CAST({_H} AS JSON), '$.health[0].{name}') "
            f"WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END")


MENU_HEALTH_METRICS_SQL = f"""
SELECT menu_id, menu_item_id,
       CASE WHEN {_H} IS NULL THEN NULL ELSE json_valid({_H}) END AS valid_json,
       {_flag('healthy')} AS is_healthy, {_flag('gluten_free')} AS is_gluten_free,
       {_flag('dairy_free')} AS is_dairy_free, {_flag('nut_free')} AS is_nut_free,
       CAST(CASE WHEN json_type(TRY_CAST({_H} AS JSON), '$.health[0].contains') = 'ARRAY'
                 THEN json_array_length(TRY_CAST({_H} AS JSON), '$.health[0].contains') END
            AS INTEGER) AS ingredient_count
FROM menu
"""

HEALTH_FLAG_SALES_SQL = f"""
WITH sl AS (SELECT DISTINCT * FROM order_detail
            WHERE order_id IN (SELECT order_id FROM order_header)),
pi AS (SELECT menu_item_id, sum(quantity) AS units, sum(price) AS revenue FROM sl
       WHERE menu_item_id IS NOT NULL GROUP BY menu_item_id),
f AS (SELECT DISTINCT menu_item_id, is_healthy, is_gluten_free FROM ({MENU_HEALTH_METRICS_SQL}))
SELECT is_healthy, is_gluten_free, count(DISTINCT pi.menu_item_id) AS items,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
FROM pi LEFT JOIN f ON f.menu_item_id = pi.menu_item_id
GROUP BY is_healthy, is_gluten_free
"""

CITY_REFERENCE_CLEAN_SQL = f"""
SELECT DISTINCT city_id, country_id, country, {_code('iso_currency')} AS iso_currency,
       {_code('iso_country')} AS iso_country, city,
       CASE WHEN regexp_full_match(regexp_replace(city_population, '[, ]', '', 'g'), '[0-9]+')
            THEN TRY_CAST(regexp_replace(city_population, '[, ]', '', 'g') AS BIGINT) END
           AS city_population
FROM country
"""


def _profile(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_text in cols:
        blank = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '{_WS}*'))"
                 if is_text else "0")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                     f"CAST({blank} AS BIGINT) AS blank_values FROM {table}")
    return " UNION ALL ".join(parts)


def _source_columns() -> dict[str, list[tuple[str, bool]]]:
    from curbside.schemas import ALL_TABLES
    # In the stored tables the order time and the health object are text too.
    text_kinds = {"string", "time", "json"}
    out = {}
    for name, spec in ALL_TABLES.items():
        out[name] = [(c.name, c.warehouse in text_kinds or c.name == "order_ts") for c in spec.columns]
    return out


DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile(t, cols) for t, cols in _source_columns().items())


def _reject(table: str, col: str, row_id: str, bad: str) -> str:
    v = f"CAST({col} AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"CAST({row_id} AS BIGINT) AS row_id, {v} AS bad_value FROM {table} "
            f"WHERE {v} IS NOT NULL AND {v} <> '' AND NOT coalesce({bad}, FALSE)")


_TS_OK = f"({parsed_ts('order_ts')}) IS NOT NULL"

TYPED_CAST_REJECTS_SQL = " UNION ALL ".join([
    _reject("order_header", "order_ts", "order_id", _TS_OK),
    _reject("order_header", "order_currency", "order_id", "char_length(order_currency) <= 3"),
    _reject("order_header", "order_tax_amount", "order_id",
            "regexp_full_match(order_tax_amount, '-?[0-9]+(\\.[0-9]+)?')"),
    _reject("order_header", "order_discount_amount", "order_id",
            "regexp_full_match(order_discount_amount, '-?[0-9]+(\\.[0-9]+)?')"),
    _reject("order_detail", "quantity", "order_detail_id", "quantity BETWEEN -99999 AND 99999"),
    _reject("menu", "menu_item_health_metrics_obj", "menu_id", "json_valid(menu_item_health_metrics_obj)"),
    _reject("country", "city_population", "country_id", "regexp_full_match(city_population, '[0-9]+')"),
    _reject("country", "iso_currency", "country_id", "char_length(iso_currency) <= 3"),
])
