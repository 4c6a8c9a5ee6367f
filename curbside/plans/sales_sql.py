"""The sales reports stated in portable SQL (DuckDB dialect).

Each constant computes the same rows as the function of the same name in
:mod:`curbside.plans.sales`, over tables registered under their own names,
and is used by the tests to check the Spark plans against an independent
engine.
"""

from curbside.plans.order_view_sql import parsed_ts

_TS = parsed_ts("order_ts")

# Shared relations: header with parsed time, sales lines, per-order totals.
BASE = f"""
WITH h AS (
    SELECT *, {_TS} AS order_time, CAST({_TS} AS DATE) AS day,
           CAST(date_trunc('month', {_TS}) AS DATE) AS month
    FROM order_header),
sl AS (SELECT DISTINCT * FROM order_detail
       WHERE order_id IN (SELECT order_id FROM order_header)),
ot AS (SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
              sum(price) AS revenue
       FROM sl GROUP BY order_id)
"""

_REV = "CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4))"

DAILY_TRUCK_SALES_SQL = BASE + f"""
SELECT truck_id, day, count(*) AS orders, CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
       CASE WHEN coalesce(sum(lines), 0) = 0 THEN 0 ELSE CAST(sum(units) AS BIGINT) END AS units, {_REV} AS revenue
FROM (SELECT DISTINCT order_id, truck_id, day FROM h
      WHERE truck_id IS NOT NULL AND day IS NOT NULL) c
LEFT JOIN ot USING (order_id)
GROUP BY truck_id, day
"""

MONTHLY_CITY_REVENUE_SQL = BASE + f"""
SELECT city, month, count(*) AS orders, {_REV} AS revenue
FROM (SELECT DISTINCT c.order_id, l.city, c.month
      FROM (SELECT DISTINCT order_id, location_id, month FROM h WHERE month IS NOT NULL) c
      JOIN (SELECT DISTINCT location_id, city FROM truck_location) l
        ON l.location_id = c.location_id) g
LEFT JOIN ot USING (order_id)
GROUP BY city, month
"""

MENU_ITEM_SALES_SQL = BASE + """
SELECT menu_item_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(price) AS revenue
FROM sl WHERE menu_item_id IS NOT NULL
GROUP BY menu_item_id
"""

TOP_ITEMS_PER_TRUCK_SQL = BASE + """
, u AS (
    SELECT p.truck_id, s.menu_item_id, CAST(sum(s.quantity) AS BIGINT) AS units
    FROM sl s
    JOIN (SELECT DISTINCT order_id, truck_id FROM order_header WHERE truck_id IS NOT NULL) p
      ON p.order_id = s.order_id
    WHERE s.menu_item_id IS NOT NULL AND s.quantity IS NOT NULL
    GROUP BY p.truck_id, s.menu_item_id)
SELECT truck_id, CAST(item_rank AS INTEGER) AS item_rank, menu_item_id, units
FROM (SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY units DESC, menu_item_id)
             AS item_rank FROM u)
WHERE item_rank <= 3
"""

BASKET_SIZE_HISTOGRAM_SQL = BASE + """
SELECT CAST(coalesce(n, 0) AS BIGINT) AS line_count, count(*) AS orders
FROM (SELECT DISTINCT order_id FROM order_header WHERE order_id IS NOT NULL) o
LEFT JOIN (SELECT order_id, count(*) AS n FROM sl GROUP BY order_id) c USING (order_id)
GROUP BY 1
"""

HOURLY_DEMAND_PROFILE_SQL = BASE + """
, p AS (SELECT DISTINCT order_id, order_time FROM h
        WHERE order_id IS NOT NULL AND order_time IS NOT NULL)
SELECT CAST(isodow(order_time) AS INTEGER) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM p) AS share
FROM p GROUP BY 1, 2
"""

_CHANNEL = ("lower(regexp_replace(order_channel, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g'))")

CHANNEL_MIX_BY_MONTH_SQL = BASE + f"""
, c AS (SELECT DISTINCT order_id,
               CASE WHEN {_CHANNEL} IS NULL OR {_CHANNEL} = '' THEN 'unknown' ELSE {_CHANNEL} END
                   AS channel,
               month
        FROM h WHERE order_id IS NOT NULL AND month IS NOT NULL),
m AS (SELECT month, count(DISTINCT order_id) AS n FROM c GROUP BY month)
SELECT c.month, channel, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / any_value(m.n) AS share
FROM c JOIN m ON m.month = c.month
GROUP BY c.month, channel
"""

LOCATION_RANK_IN_CITY_SQL = BASE + f"""
, r AS (
    SELECT city, location_id, {_REV} AS revenue
    FROM (SELECT DISTINCT p.order_id, l.city, p.location_id
          FROM (SELECT DISTINCT order_id, location_id FROM order_header) p
          JOIN (SELECT DISTINCT location_id, city FROM truck_location) l
            ON l.location_id = p.location_id) g
    LEFT JOIN ot USING (order_id)
    GROUP BY city, location_id)
SELECT city, location_id, revenue,
       CAST(dense_rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM r
"""

REVENUE_ROLLUP_GEO_SQL = BASE + f"""
, g AS (
    SELECT DISTINCT p.order_id, t.region, t.country, t.primary_city AS city
    FROM (SELECT DISTINCT order_id, truck_id FROM order_header) p
    JOIN (SELECT DISTINCT truck_id, region, country, primary_city FROM truck) t
      ON t.truck_id = p.truck_id)
SELECT region, country, city,
       CASE grouping(region, country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country'
            WHEN 3 THEN 'region' ELSE 'total' END AS level,
       {_REV} AS revenue
FROM g LEFT JOIN ot USING (order_id)
GROUP BY ROLLUP (region, country, city)
"""

FRANCHISE_REVENUE_SQL = BASE + f"""
, rws AS (
    SELECT c.order_id, c.truck_id, c.month, t.franchise_id, o.owner
    FROM (SELECT DISTINCT order_id, truck_id, month FROM h WHERE month IS NOT NULL) c
    JOIN (SELECT DISTINCT truck_id, franchise_id FROM truck) t ON t.truck_id = c.truck_id
    LEFT JOIN (SELECT DISTINCT franchise_id, concat_ws(' ', first_name, last_name) AS owner
               FROM franchise) o ON o.franchise_id = t.franchise_id),
a AS (SELECT franchise_id, owner, month, count(DISTINCT truck_id) AS trucks
      FROM rws GROUP BY ALL),
r AS (SELECT franchise_id, owner, month, {_REV} AS revenue
      FROM (SELECT DISTINCT order_id, franchise_id, owner, month FROM rws) d
      LEFT JOIN ot USING (order_id) GROUP BY ALL)
SELECT a.franchise_id, a.owner, a.month, a.trucks, r.revenue
FROM a JOIN r ON a.franchise_id IS NOT DISTINCT FROM r.franchise_id
             AND a.owner IS NOT DISTINCT FROM r.owner AND a.month = r.month
"""

TRUCK_UTILIZATION_SQL = BASE + """
SELECT truck_id, count(DISTINCT day) AS active_days, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / count(DISTINCT day) AS orders_per_active_day
FROM h WHERE order_id IS NOT NULL AND truck_id IS NOT NULL AND day IS NOT NULL
GROUP BY truck_id
"""

SHIFT_PERFORMANCE_SQL = BASE + f"""
, c AS (SELECT DISTINCT order_id, shift_id, truck_id, shift_start_time, shift_end_time
        FROM order_header WHERE shift_id IS NOT NULL),
tm AS (SELECT order_id, min(order_time) AS t0, max(order_time) AS t1 FROM h GROUP BY order_id)
SELECT shift_id, truck_id, shift_start_time, shift_end_time, count(*) AS orders,
       {_REV} AS revenue, min(t0) AS first_order, max(t1) AS last_order
FROM c LEFT JOIN ot USING (order_id) LEFT JOIN tm USING (order_id)
GROUP BY shift_id, truck_id, shift_start_time, shift_end_time
"""

SERVICE_TIME_PERCENTILES_SQL = f"""
WITH w AS (
    SELECT DISTINCT order_id, truck_id,
           (epoch_us({parsed_ts('served_ts')}) - epoch_us({_TS})) / 1000000.0 AS wait
    FROM order_header)
SELECT truck_id, count(*) AS served_orders,
       quantile_cont(CAST(wait AS DOUBLE), 0.5) AS median_wait,
       quantile_cont(CAST(wait AS DOUBLE), 0.9) AS p90_wait
FROM w WHERE order_id IS NOT NULL AND truck_id IS NOT NULL AND wait IS NOT NULL
GROUP BY truck_id
"""

ORDER_VALUE_PERCENTILES_SQL = """
WITH v AS (
    SELECT c.*, t.primary_city
    FROM (SELECT DISTINCT order_id, truck_id, order_total FROM order_header
          WHERE order_id IS NOT NULL AND truck_id IS NOT NULL AND order_total IS NOT NULL) c
    JOIN (SELECT DISTINCT truck_id, primary_city FROM truck) t ON t.truck_id = c.truck_id)
SELECT primary_city, count(*) AS orders,
       quantile_cont(CAST(order_total AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(order_total AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(order_total AS DOUBLE), 0.75) AS p75,
       quantile_cont(CAST(order_total AS DOUBLE), 0.99) AS p99
FROM v GROUP BY primary_city
"""

RUNNING_REVENUE_PER_TRUCK_SQL = f"""
WITH d AS ({DAILY_TRUCK_SALES_SQL})
SELECT truck_id, day, revenue,
       CAST(sum(revenue) OVER (PARTITION BY truck_id ORDER BY day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,4)) AS cumulative_revenue,
       CAST(row_number() OVER (PARTITION BY truck_id ORDER BY day) AS INTEGER) AS day_index
FROM d
"""

YOY_TRUCK_GROWTH_SQL = f"""
WITH d AS ({DAILY_TRUCK_SALES_SQL}),
y AS (SELECT truck_id, CAST(year(day) AS INTEGER) AS year, sum(revenue) AS revenue
      FROM d GROUP BY ALL)
SELECT y.truck_id, y.year, y.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(y.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM y LEFT JOIN y p ON p.truck_id = y.truck_id AND p.year = y.year - 1
"""

_TRUCK_CLASS = ("CASE WHEN year < 1990 THEN 'bronze' WHEN year > 1990 AND year <= 2005 THEN 'silver' "
                "WHEN year > 2005 THEN 'gold' ELSE 'unclass' END")

TRUCK_CLASS_REVENUE_SQL = BASE + f"""
, j AS (
    SELECT p.order_id, p.truck_id, coalesce(c.truck_class, 'unknown') AS truck_class
    FROM (SELECT DISTINCT order_id, truck_id FROM order_header) p
    LEFT JOIN (SELECT DISTINCT truck_id, {_TRUCK_CLASS} AS truck_class FROM truck) c
      ON c.truck_id = p.truck_id),
tr AS (SELECT truck_class, count(DISTINCT truck_id) AS trucks FROM j GROUP BY 1),
r AS (SELECT truck_class, count(*) AS orders, {_REV} AS revenue
      FROM (SELECT DISTINCT order_id, truck_class FROM j) d LEFT JOIN ot USING (order_id)
      GROUP BY 1)
SELECT truck_class, trucks, orders, revenue FROM tr JOIN r USING (truck_class)
"""

EV_FLEET_SHARE_SQL = BASE + """
, po AS (
    SELECT c.order_id, t.region, c.year, max(CAST(t.ev_flag = 1 AS INTEGER)) AS is_ev
    FROM (SELECT DISTINCT order_id, truck_id, year(order_time) AS year FROM h
          WHERE order_time IS NOT NULL) c
    JOIN (SELECT DISTINCT truck_id, region, ev_flag FROM truck) t ON t.truck_id = c.truck_id
    GROUP BY ALL),
r AS (SELECT region, year, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS revenue,
             CAST(coalesce(sum(CASE WHEN is_ev = 1 THEN revenue END), 0) AS DECIMAL(38,4))
                 AS ev_revenue
      FROM po LEFT JOIN ot USING (order_id) GROUP BY ALL)
SELECT region, CAST(year AS INTEGER) AS year, revenue, ev_revenue,
       CASE WHEN revenue = 0 THEN NULL
            ELSE CAST(ev_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS ev_share
FROM r
"""

MENU_MARGIN_SQL = BASE + """
, s AS (SELECT menu_item_id, CAST(sum(quantity) AS BIGINT) AS units, sum(price) AS revenue
        FROM sl WHERE menu_item_id IS NOT NULL GROUP BY 1),
c AS (SELECT menu_item_id, max(cost_of_goods_usd) AS unit_cost FROM menu GROUP BY 1
      HAVING max(cost_of_goods_usd) IS NOT NULL),
j AS (SELECT s.*, CAST(CAST(units AS DECIMAL(20,0)) * unit_cost AS DECIMAL(38,4)) AS cost
      FROM s JOIN c USING (menu_item_id))
SELECT menu_item_id, units, revenue, cost, CAST(revenue - cost AS DECIMAL(38,4)) AS margin,
       CASE WHEN revenue = 0 THEN NULL
            ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_share
FROM j
"""

ITEM_PAIR_COOCCURRENCE_SQL = BASE + """
, b AS (SELECT DISTINCT order_id, menu_item_id FROM sl WHERE menu_item_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
ic AS (SELECT menu_item_id, count(*) AS cnt FROM b GROUP BY 1),
pr AS (SELECT x.menu_item_id AS item_a, y.menu_item_id AS item_b, count(*) AS together
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.menu_item_id < y.menu_item_id
       GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT item_a, item_b, together, together / n.n AS support,
       together / a.cnt AS confidence_ab, together / c.cnt AS confidence_ba,
       (together / n.n) / ((a.cnt / n.n) * (c.cnt / n.n)) AS lift
FROM pr JOIN ic a ON a.menu_item_id = item_a JOIN ic c ON c.menu_item_id = item_b, n
"""

CITY_CHANNEL_REVENUE_PIVOT_SQL = BASE + f"""
, c AS (SELECT DISTINCT order_id, truck_id,
               CASE {_CHANNEL} WHEN 'in-person' THEN 'in_person' WHEN 'mobile app' THEN 'mobile_app'
                               WHEN 'web' THEN 'web' ELSE 'other' END AS bucket
        FROM order_header),
g AS (SELECT DISTINCT c.order_id, t.primary_city, c.bucket
      FROM c JOIN (SELECT DISTINCT truck_id, primary_city FROM truck) t
        ON t.truck_id = c.truck_id),
r AS (SELECT primary_city, bucket, coalesce(sum(revenue), 0) AS revenue
      FROM g LEFT JOIN ot USING (order_id) GROUP BY ALL),
p AS (SELECT primary_city,
             CAST(coalesce(sum(CASE WHEN bucket = 'in_person' THEN revenue END), 0) AS DECIMAL(38,4)) AS in_person,
             CAST(coalesce(sum(CASE WHEN bucket = 'mobile_app' THEN revenue END), 0) AS DECIMAL(38,4)) AS mobile_app,
             CAST(coalesce(sum(CASE WHEN bucket = 'web' THEN revenue END), 0) AS DECIMAL(38,4)) AS web,
             CAST(coalesce(sum(CASE WHEN bucket = 'other' THEN revenue END), 0) AS DECIMAL(38,4)) AS other
      FROM r GROUP BY primary_city)
SELECT *, CAST(in_person + mobile_app + web + other AS DECIMAL(38,4)) AS total FROM p
"""

LOCATION_TRUCK_VISITS_SQL = BASE + """
, v AS (SELECT DISTINCT location_id, truck_id, day FROM h
        WHERE location_id IS NOT NULL AND truck_id IS NOT NULL AND day IS NOT NULL)
SELECT location_id,
       location_id IN (SELECT location_id FROM truck_location) AS known,
       count(DISTINCT truck_id) AS trucks, count(DISTINCT day) AS visit_days,
       count(*) AS truck_days, min(day) AS first_day, max(day) AS last_day
FROM v GROUP BY location_id
"""

ORDER_LINE_VIEW_SQL = BASE + f"""
, c AS (SELECT DISTINCT order_id, truck_id, location_id, order_ts FROM order_header),
tb AS (SELECT DISTINCT t.truck_id, t.primary_city, m.truck_brand_name AS truck_brand
       FROM (SELECT DISTINCT truck_id, primary_city, menu_type_id FROM truck) t
       LEFT JOIN (SELECT DISTINCT menu_type_id, truck_brand_name FROM menu) m
         ON m.menu_type_id = t.menu_type_id),
l AS (SELECT DISTINCT location_id, city AS location_city FROM truck_location),
i AS (SELECT DISTINCT menu_item_id, menu_item_name, item_category FROM menu)
SELECT s.order_detail_id, s.order_id, s.line_number, s.menu_item_id, s.quantity, s.unit_price,
       s.price, {parsed_ts('c.order_ts')} AS order_time, c.truck_id, tb.primary_city,
       tb.truck_brand, c.location_id, l.location_city, i.menu_item_name, i.item_category
FROM sl s
LEFT JOIN c ON c.order_id = s.order_id
LEFT JOIN tb ON tb.truck_id = c.truck_id
LEFT JOIN l ON l.location_id = c.location_id
LEFT JOIN i ON i.menu_item_id = s.menu_item_id
"""

TRUCK_FLEET_SUMMARY_SQL = """
WITH tr AS (SELECT DISTINCT * FROM truck),
y AS (SELECT region, avg(year) AS avg_model_year
      FROM (SELECT DISTINCT region, truck_id, year FROM tr WHERE year IS NOT NULL) GROUP BY region)
SELECT b.region, trucks, ev_trucks, franchised_trucks, y.avg_model_year, first_opening
FROM (SELECT region, count(DISTINCT truck_id) AS trucks,
             count(DISTINCT CASE WHEN ev_flag = 1 THEN truck_id END) AS ev_trucks,
             count(DISTINCT CASE WHEN CAST(franchise_flag AS BIGINT) = 1 THEN truck_id END)
                 AS franchised_trucks,
             min(CAST(truck_opening_date AS DATE)) AS first_opening
      FROM tr GROUP BY region) b
LEFT JOIN y ON y.region IS NOT DISTINCT FROM b.region
"""

TRUCK_MENU_CATALOG_SQL = """
SELECT DISTINCT t.truck_id, m.menu_item_id, m.menu_item_name, m.sale_price_usd
FROM truck t JOIN menu m ON m.menu_type_id = t.menu_type_id OR m.menu_type_id = 0
"""

FRANCHISE_TRUCK_COUNTS_SQL = """
WITH c AS (SELECT franchise_id, count(DISTINCT truck_id) AS trucks,
                  count(DISTINCT CASE WHEN truck_id IN (SELECT truck_id FROM truck WHERE ev_flag = 1)
                                      THEN truck_id END) AS ev_trucks
           FROM truck WHERE franchise_id IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT * FROM franchise)
SELECT coalesce(o.franchise_id, c.franchise_id) AS franchise_id, o.first_name, o.last_name,
       o.e_mail, coalesce(c.trucks, 0) AS trucks, coalesce(c.ev_trucks, 0) AS ev_trucks
FROM o FULL OUTER JOIN c ON c.franchise_id = o.franchise_id
"""
