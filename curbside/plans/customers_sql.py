"""The customer analytics stated in portable SQL (DuckDB dialect); each
constant gives the same rows as the function of the same name in
:mod:`curbside.plans.customers`."""

from curbside.plans.sales_sql import BASE

_REV = "CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4))"
_WS = "[ \\t\\n\\v\\f\\r]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


CHURN_RISK_CUSTOMERS_SQL = BASE + """
, p AS (SELECT customer_id, max(day) AS last_order_date, count(DISTINCT order_id) AS orders
        FROM h WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
          AND customer_id IN (SELECT customer_id FROM customer_loyalty)
        GROUP BY customer_id),
r AS (SELECT max(day) AS ref_day FROM h)
SELECT customer_id, last_order_date, CAST(ref_day - last_order_date AS INTEGER) AS days_since, orders
FROM p, r WHERE ref_day - last_order_date > 90
"""

TOP_CUSTOMERS_PER_CITY_SQL = BASE + f"""
, g AS (SELECT DISTINCT c.order_id, t.primary_city, c.customer_id
        FROM (SELECT DISTINCT order_id, customer_id, truck_id FROM order_header
              WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND truck_id IS NOT NULL) c
        JOIN (SELECT DISTINCT truck_id, primary_city FROM truck) t ON t.truck_id = c.truck_id),
r AS (SELECT primary_city, customer_id, {_REV} AS revenue
      FROM g LEFT JOIN ot USING (order_id) GROUP BY ALL)
SELECT primary_city, CAST(rk AS INTEGER) AS customer_rank, customer_id, revenue
FROM (SELECT *, row_number() OVER (PARTITION BY primary_city
                                   ORDER BY revenue DESC, customer_id) AS rk FROM r)
WHERE rk <= 10
"""

CUSTOMER_LIFETIME_VALUE_SQL = BASE + f"""
, r AS (SELECT customer_id, count(*) AS orders, {_REV} AS revenue
        FROM (SELECT DISTINCT order_id, customer_id FROM order_header
              WHERE customer_id IS NOT NULL) d
        LEFT JOIN ot USING (order_id) GROUP BY customer_id),
s AS (SELECT customer_id, min(order_time) AS first_order, max(order_time) AS last_order
      FROM h WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, orders, revenue, first_order, last_order FROM r JOIN s USING (customer_id)
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS ({CUSTOMER_LIFETIME_VALUE_SQL}),
b AS (SELECT customer_id,
             CAST(DATE '2024-01-01' - CAST(last_order AS DATE) AS INTEGER) AS recency_days,
             orders AS frequency, revenue AS monetary
      FROM c WHERE last_order IS NOT NULL)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM b
"""

CUSTOMER_COHORT_RETENTION_SQL = BASE + """
, co AS (SELECT customer_id, CAST(date_trunc('month', min(sign_up_date)) AS DATE) AS cohort
         FROM customer_loyalty WHERE sign_up_date IS NOT NULL GROUP BY customer_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY cohort),
a AS (SELECT DISTINCT customer_id, month AS order_month FROM h
      WHERE customer_id IS NOT NULL AND month IS NOT NULL),
j AS (SELECT co.cohort, a.order_month, count(*) AS active
      FROM a JOIN co USING (customer_id) GROUP BY ALL)
SELECT j.cohort, order_month,
       CAST((year(order_month) * 12 + month(order_month)) - (year(j.cohort) * 12 + month(j.cohort))
            AS INTEGER) AS months_since,
       active, cohort_size, active / cohort_size AS retention
FROM j JOIN sz ON sz.cohort = j.cohort
"""

CUSTOMER_ORDER_GAPS_SQL = BASE + """
, p AS (SELECT DISTINCT customer_id, order_id, order_time FROM h
        WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL)
SELECT customer_id, order_id, order_time,
       lag(order_id) OVER w AS previous_order_id,
       CAST(floor((epoch_us(order_time) - epoch_us(lag(order_time) OVER w)) / 1000000) AS BIGINT)
           AS gap_seconds
FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY order_time, order_id)
"""

NEW_VS_RETURNING_ORDERS_SQL = BASE + """
, p AS (SELECT DISTINCT order_id, customer_id, order_time, month FROM h
        WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_time IS NOT NULL),
f AS (SELECT customer_id, arg_min(order_id, (order_time, order_id)) AS first_id,
             min(order_time) AS first_time
      FROM p GROUP BY customer_id),
j AS (SELECT p.*, (p.order_id = f.first_id AND p.order_time = f.first_time) AS is_first
      FROM p JOIN f USING (customer_id))
SELECT month,
       count(DISTINCT CASE WHEN is_first THEN order_id END) AS new_orders,
       count(DISTINCT CASE WHEN NOT is_first THEN order_id END) AS returning_orders,
       count(DISTINCT customer_id) AS customers
FROM j GROUP BY month
"""

LOYALTY_SHARE_BY_CITY_SQL = """
WITH i AS (SELECT order_id, max(CAST(customer_id IS NOT NULL AS INTEGER)) AS ident
           FROM order_header GROUP BY order_id),
g AS (SELECT DISTINCT p.order_id, t.primary_city
      FROM (SELECT DISTINCT order_id, truck_id FROM order_header) p
      JOIN (SELECT DISTINCT truck_id, primary_city FROM truck) t ON t.truck_id = p.truck_id)
SELECT primary_city, count(*) AS orders, CAST(sum(ident) AS BIGINT) AS identified_orders,
       sum(ident) / count(*) AS identified_share
FROM g JOIN i ON i.order_id IS NOT DISTINCT FROM g.order_id GROUP BY primary_city
"""

_GENDER = (f"CASE WHEN lower({_strip('gender')}) IS NULL THEN 'unknown' "
           f"WHEN lower({_strip('gender')}) = 'm' THEN 'male' "
           f"WHEN lower({_strip('gender')}) = 'f' THEN 'female' "
           f"ELSE lower({_strip('gender')}) END")

_AGE = ("(year(order_time) - year(birthday_date) - CASE WHEN month(order_time) < month(birthday_date) "
        "OR (month(order_time) = month(birthday_date) AND day(order_time) < day(birthday_date)) "
        "THEN 1 ELSE 0 END)")

_BAND = (f"CASE WHEN {_AGE} IS NULL THEN 'unknown' WHEN {_AGE} < 25 THEN '<25' "
         f"WHEN {_AGE} < 35 THEN '25-34' WHEN {_AGE} < 45 THEN '35-44' "
         f"WHEN {_AGE} < 55 THEN '45-54' WHEN {_AGE} < 65 THEN '55-64' ELSE '65+' END")

CUSTOMER_DEMOGRAPHICS_SALES_SQL = BASE + f"""
, j AS (SELECT DISTINCT o.order_id, {_GENDER} AS gender, {_BAND} AS age_band
        FROM (SELECT DISTINCT order_id, customer_id, order_time FROM h) o
        JOIN (SELECT DISTINCT customer_id, gender, birthday_date FROM customer_loyalty) c
          ON c.customer_id = o.customer_id)
SELECT gender, age_band, count(*) AS orders, {_REV} AS revenue
FROM j LEFT JOIN ot USING (order_id) GROUP BY gender, age_band
"""

_BRAND_TB = f"""
tb AS (SELECT DISTINCT t.truck_id, lower({_strip('m.truck_brand_name')}) AS brand
       FROM (SELECT DISTINCT truck_id, menu_type_id FROM truck) t
       JOIN menu m ON m.menu_type_id = t.menu_type_id
       WHERE m.truck_brand_name IS NOT NULL)
"""

FAVOURITE_BRAND_MATCH_SQL = f"""
WITH c AS (SELECT DISTINCT order_id, truck_id, customer_id FROM order_header
           WHERE order_id IS NOT NULL AND truck_id IS NOT NULL AND customer_id IS NOT NULL
             AND customer_id IN (SELECT customer_id FROM customer_loyalty)),
{_BRAND_TB},
fv AS (SELECT DISTINCT customer_id, lower({_strip('favourite_brand')}) AS brand
       FROM customer_loyalty WHERE favourite_brand IS NOT NULL),
mt AS (SELECT c.customer_id, count(DISTINCT c.order_id) AS fo
       FROM c JOIN tb ON tb.truck_id = c.truck_id
       JOIN fv ON fv.customer_id = c.customer_id AND fv.brand = tb.brand
       GROUP BY c.customer_id),
o AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM c GROUP BY customer_id)
SELECT o.customer_id, orders, coalesce(fo, 0) AS favourite_orders,
       coalesce(fo, 0) / orders AS favourite_share
FROM o LEFT JOIN mt ON mt.customer_id = o.customer_id
"""

CUSTOMER_EMAIL_DUPLICATES_SQL = f"""
WITH p AS (SELECT DISTINCT lower({_strip('e_mail')}) AS email_key, customer_id
           FROM customer_loyalty
           WHERE customer_id IS NOT NULL AND lower({_strip('e_mail')}) <> '')
SELECT email_key, list_sort(list(customer_id)) AS customer_ids, CAST(count(*) AS INTEGER) AS accounts
FROM p GROUP BY email_key HAVING count(*) >= 2
"""

REPEAT_PURCHASE_RATE_BY_BRAND_SQL = """
WITH c AS (SELECT DISTINCT order_id, truck_id, customer_id FROM order_header
           WHERE order_id IS NOT NULL AND truck_id IS NOT NULL AND customer_id IS NOT NULL),
bo AS (SELECT DISTINCT m.truck_brand_name, c.customer_id, c.order_id
       FROM c JOIN (SELECT DISTINCT truck_id, menu_type_id FROM truck) t ON t.truck_id = c.truck_id
       JOIN (SELECT DISTINCT menu_type_id, truck_brand_name FROM menu) m
         ON m.menu_type_id = t.menu_type_id),
pc AS (SELECT truck_brand_name, customer_id, count(*) AS n FROM bo GROUP BY ALL)
SELECT truck_brand_name, count(*) AS customers,
       CAST(sum(CAST(n >= 2 AS INTEGER)) AS BIGINT) AS repeat_customers,
       sum(CAST(n >= 2 AS INTEGER)) / count(*) AS repeat_rate
FROM pc GROUP BY truck_brand_name
"""
