"""The order view and its building blocks stated in portable SQL.

Each constant computes, over tables registered under their own names, the
same rows as the DataFrame function of the same name. The statements use
the DuckDB dialect so tests can check the Spark plans against an
independent engine. Averages of exact decimals are stated as exact sums
divided once, and the warehouse price mean is rounded half up to 8 places
with integer arithmetic, so the two engines agree to the last digit.
"""

# Accepted order-time layout, as in curbside.functions.timestamps.
_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:"
       "[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') THEN TRY_CAST({c} AS TIMESTAMP) END")


def parsed_ts(c: str) -> str:
    """SQL for the parsed order time of text column ``c``."""
    return _TS.format(c=c)


TRUCK_DIM_LAKE_SQL = """
SELECT truck_id, primary_city, region AS truck_region,
       replace(make, '_', '') AS truck_make,
       CASE WHEN year < 1990 THEN 'bronze'
            WHEN year > 1990 AND year <= 2005 THEN 'silver'
            WHEN year > 2005 THEN 'gold' ELSE 'unclass' END AS truck_class
FROM truck
"""

TRUCK_DIM_WAREHOUSE_SQL = """
SELECT DISTINCT truck_id, primary_city AS truck_primary_city, region AS truck_region,
       replace(make, '_', '') AS make,
       CASE WHEN year < 1990 THEN 'bronze'
            WHEN year > 1990 AND year <= 2004 THEN 'silver'
            WHEN year > 2004 THEN 'gold' END AS year_class
FROM truck
"""

LOCATION_DIM_LAKE_SQL = """
SELECT location_id, regexp_replace(location, '[ \\t\\n\\r\\f\\v]+', ' ', 'g') AS location,
       city AS location_city, country AS location_country
FROM (SELECT DISTINCT location_id, location, city, country FROM truck_location)
"""

LOCATION_DIM_WAREHOUSE_SQL = """
SELECT DISTINCT location_id, location, city AS location_city, country AS location_country
FROM truck_location
"""

CUSTOMER_DIM_LAKE_SQL = """
SELECT customer_id, concat_ws(' ', first_name, last_name) AS customer_full_name,
       gender, e_mail, phone_number,
       CAST(birthday_date AS VARCHAR) AS birthday_date,
       CAST(sign_up_date AS VARCHAR) AS customer_sign_date,
       favourite_brand AS customer_favorite_brand,
       postal_code AS customer_postal_code, country AS customer_country
FROM (SELECT DISTINCT customer_id, first_name, last_name, gender, e_mail, phone_number,
             birthday_date, sign_up_date, favourite_brand, postal_code, country
      FROM customer_loyalty)
"""

CUSTOMER_DIM_WAREHOUSE_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS customer_name,
       gender, e_mail, phone_number, birthday_date, sign_up_date,
       favourite_brand AS customer_favourite_brand,
       postal_code AS customer_postal_code, country AS customer_country
FROM customer_loyalty
"""

IDENTIFIED_ORDERS_LAKE_SQL = f"""
SELECT order_id, truck_id, location_id, customer_id,
       {parsed_ts('order_ts')} AS order_date,
       CAST(order_total AS DOUBLE) AS order_total
FROM order_header WHERE customer_id IS NOT NULL
"""

IDENTIFIED_ORDERS_WAREHOUSE_SQL = f"""
SELECT order_id, truck_id, CAST(location_id AS DOUBLE) AS location_id, customer_id,
       {parsed_ts('order_ts')} AS order_ts, order_total
FROM order_header WHERE customer_id IS NOT NULL
"""

# Exact decimal mean of unit_price rounded half up to 8 places, via integers.
_MEAN8 = """
CAST(CASE WHEN n = 0 THEN NULL ELSE
  (CASE WHEN s4 < 0 THEN -1 ELSE 1 END)
  * ((2 * abs(s4) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0))
  * CAST(0.00000001 AS DECIMAL(38,8))
"""

ORDER_METRICS_SQL = """
SELECT order_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(quantity) AS avg_quantity,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_unit_price,
       count(DISTINCT menu_item_id) AS total_quantity_unique_items
FROM order_detail
WHERE order_id IN (SELECT order_id FROM order_header WHERE customer_id IS NOT NULL)
GROUP BY order_id
"""

_WAREHOUSE_METRICS = f"""
SELECT order_id, total_quantity, avg_quantity, {_MEAN8} AS avg_unit_price,
       total_quantity_unique_items
FROM (SELECT order_id,
             CAST(sum(quantity) AS BIGINT) AS total_quantity,
             avg(quantity) AS avg_quantity,
             CAST(sum(unit_price * 10000) AS HUGEINT) AS s4,
             count(unit_price) AS n,
             count(DISTINCT menu_item_id) AS total_quantity_unique_items
      FROM order_detail
      WHERE order_id IN (SELECT order_id FROM order_header WHERE customer_id IS NOT NULL)
      GROUP BY order_id)
"""

ORDER_VIEW_LAKE_SQL = f"""
SELECT o.customer_id, o.location_id, o.truck_id, o.order_id,
       d.total_quantity, d.avg_quantity, d.avg_unit_price, d.total_quantity_unique_items,
       o.order_date, o.order_total,
       t.primary_city, t.truck_region, t.truck_make, t.truck_class,
       l.location, l.location_city, l.location_country,
       c.customer_full_name, c.gender, c.e_mail, c.phone_number, c.birthday_date,
       c.customer_sign_date, c.customer_favorite_brand, c.customer_postal_code,
       c.customer_country
FROM ({ORDER_METRICS_SQL}) d
JOIN ({IDENTIFIED_ORDERS_LAKE_SQL}) o USING (order_id)
LEFT JOIN ({TRUCK_DIM_LAKE_SQL}) t ON t.truck_id = o.truck_id
LEFT JOIN ({LOCATION_DIM_LAKE_SQL}) l ON l.location_id = o.location_id
LEFT JOIN ({CUSTOMER_DIM_LAKE_SQL}) c ON c.customer_id = o.customer_id
"""

ORDER_VIEW_WAREHOUSE_SQL = f"""
SELECT o.order_id, o.truck_id, o.location_id, o.customer_id, o.order_ts, o.order_total,
       d.total_quantity, d.avg_quantity, d.avg_unit_price, d.total_quantity_unique_items,
       t.make, t.year_class, t.truck_primary_city, t.truck_region,
       l.location, l.location_city, l.location_country,
       c.customer_name, c.gender, c.e_mail, c.phone_number, c.birthday_date, c.sign_up_date,
       c.customer_favourite_brand, c.customer_postal_code, c.customer_country
FROM ({_WAREHOUSE_METRICS}) d
JOIN ({IDENTIFIED_ORDERS_WAREHOUSE_SQL}) o USING (order_id)
LEFT JOIN ({TRUCK_DIM_WAREHOUSE_SQL}) t ON t.truck_id = o.truck_id
LEFT JOIN ({LOCATION_DIM_WAREHOUSE_SQL}) l ON CAST(l.location_id AS DOUBLE) = o.location_id
LEFT JOIN ({CUSTOMER_DIM_WAREHOUSE_SQL}) c ON c.customer_id = o.customer_id
"""

ORDER_VIEW_PROFILE_DIFF_SQL = f"""
WITH lake AS (
    SELECT order_id, count(*) AS lake_rows,
           list_sort(list_distinct(list(CASE WHEN truck_class <> 'unclass' THEN truck_class END))) AS lc,
           list_sort(list_distinct(list(CASE WHEN customer_full_name <> '' THEN customer_full_name END))) AS ln,
           list_sort(list_distinct(list(location))) AS ll
    FROM ({ORDER_VIEW_LAKE_SQL}) GROUP BY order_id),
wh AS (
    SELECT order_id, count(*) AS warehouse_rows,
           list_sort(list_distinct(list(year_class))) AS wc,
           list_sort(list_distinct(list(customer_name))) AS wn,
           list_sort(list_distinct(list(location))) AS wl
    FROM ({ORDER_VIEW_WAREHOUSE_SQL}) GROUP BY order_id)
SELECT coalesce(lake.order_id, wh.order_id) AS order_id,
       coalesce(lake_rows, 0) AS lake_rows, coalesce(warehouse_rows, 0) AS warehouse_rows,
       coalesce(lc, []) <> coalesce(wc, []) AS class_differs,
       coalesce(ln, []) <> coalesce(wn, []) AS name_differs,
       coalesce(ll, []) <> coalesce(wl, []) AS location_differs
FROM lake FULL OUTER JOIN wh ON lake.order_id = wh.order_id
"""


ORDER_VIEW_FANOUT_SQL = f"""
WITH o AS (SELECT order_id, truck_id, location_id, customer_id FROM order_header
           WHERE customer_id IS NOT NULL),
w AS (SELECT DISTINCT order_id FROM order_detail WHERE order_id IN (SELECT order_id FROM o)),
t AS (SELECT truck_id, count(*) AS n FROM ({TRUCK_DIM_LAKE_SQL}) GROUP BY 1),
l AS (SELECT location_id, count(*) AS n FROM ({LOCATION_DIM_LAKE_SQL}) GROUP BY 1),
c AS (SELECT customer_id, count(*) AS n FROM ({CUSTOMER_DIM_LAKE_SQL}) GROUP BY 1)
SELECT o.order_id, count(*) AS header_rows,
       max(coalesce(t.n, 1)) AS truck_rows, max(coalesce(l.n, 1)) AS location_rows,
       max(coalesce(c.n, 1)) AS customer_rows,
       CAST(sum(coalesce(t.n, 1) * coalesce(l.n, 1) * coalesce(c.n, 1)) AS BIGINT) AS view_rows
FROM o JOIN w USING (order_id)
LEFT JOIN t USING (truck_id) LEFT JOIN l USING (location_id) LEFT JOIN c USING (customer_id)
GROUP BY 1
"""
