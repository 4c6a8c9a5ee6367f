"""Who buys from which brand, how long customers stay, and which accounts
belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.sales import with_scalars, with_time
from curbside.plans.customers import customer_lifetime_value
from curbside.plans.customers_sql import CUSTOMER_LIFETIME_VALUE_SQL
from curbside.tables import Tables

# Base-2 logarithm of the hashes that a sketch keeps: up to 65,536 customers
# are counted exactly, and larger audiences within about 0.4%.
SKETCH_BITS = 16


def brand_audience_overlap(t: Tables) -> DataFrame:
    """For every two brands: the customers of each, of both and of at least
    one, estimated from one sketch of customers per brand. A sketch has a fixed
    size, so customers are never joined with each other."""
    orders = (t["order_header"].where("order_id is not null and truck_id is not null and customer_id is not null")
              .select("truck_id", "customer_id"))
    trucks = t["truck"].select("truck_id", "menu_type_id").distinct()
    brands = t["menu"].where("truck_brand_name is not null").select("menu_type_id", F.col("truck_brand_name").alias("brand")).distinct()
    sketches = (orders.join(trucks.join(brands, "menu_type_id").select("truck_id", "brand").distinct(), "truck_id")
                .groupBy("brand").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("audience")).checkpoint())
    a, b = (sketches.select(F.col("brand").alias(f"brand_{x}"), F.col("audience").alias(x)) for x in "ab")

    def size(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    # One row for each pair of brands is the result itself.
    return a.join(b, F.col("brand_a") < F.col("brand_b")).select(
        "brand_a", "brand_b", size("a").alias("audience_a"), size("b").alias("audience_b"),
        size(F.theta_intersection("a", "b")).alias("shared"), size(F.theta_union("a", "b", SKETCH_BITS)).alias("either"))


def customer_survival(t: Tables, quiet_days: int = 90) -> DataFrame:
    """How long customers keep ordering, by year of sign-up, as a product-limit
    estimate. A customer without an order in the last ``quiet_days`` days of
    the data has left. The others count as staying up to their last order, and
    no longer as known after it."""
    orders = with_time(t["order_header"]).select("customer_id", "day").where("day is not null")
    members = t["customer_loyalty"].groupBy("customer_id").agg(F.year(F.min("sign_up_date")).alias("sign_up_year"))
    stays = orders.groupBy("customer_id").agg(F.min("day").alias("first"), F.max("day").alias("last")).join(members, "customer_id")
    stays = with_scalars(stays, orders.agg(F.max("day").alias("latest")))
    lengths = stays.groupBy("sign_up_year", F.datediff("last", "first").alias("days")).agg(
        F.count("*").alias("customers"), F.count_if(F.datediff("latest", "last") > quiet_days).alias("left_customers"))
    # One row per year and length of stay, so few rows whatever the customers.
    year = Window.partitionBy("sign_up_year")
    at_risk = F.sum("customers").over(year.orderBy(F.desc("days")))
    kept = F.product(1 - F.col("left_customers") / F.col("at_risk")).over(year.orderBy("days"))
    return (lengths.withColumn("at_risk", at_risk).withColumn("staying", kept).where("left_customers > 0")
            .select("sign_up_year", "days", "at_risk", "left_customers", "staying"))


CUSTOMER_SURVIVAL_SQL = """
WITH o AS (
    SELECT customer_id, CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
                             THEN CAST(TRY_CAST(order_ts AS TIMESTAMP) AS DATE) END AS day
    FROM order_header),
s AS (SELECT customer_id, max(day) - min(day) AS days, max(day) < (SELECT max(day) FROM o) - 90 AS gone
      FROM o WHERE day IS NOT NULL GROUP BY 1),
m AS (SELECT customer_id, year(min(sign_up_date)) AS sign_up_year FROM customer_loyalty GROUP BY 1),
c AS (SELECT * FROM s JOIN m USING (customer_id)),
r AS (SELECT e.sign_up_year, e.days, count(*) AS at_risk,
             count(*) FILTER (WHERE c.gone AND c.days = e.days) AS left_customers
      FROM (SELECT DISTINCT sign_up_year, days FROM c WHERE gone) e
      JOIN c ON c.sign_up_year = e.sign_up_year AND c.days >= e.days GROUP BY 1, 2)
SELECT CAST(sign_up_year AS INT) AS sign_up_year, CAST(days AS INT) AS days, at_risk, left_customers,
       (SELECT product(1 - p.left_customers / p.at_risk) FROM r p WHERE p.sign_up_year = r.sign_up_year AND p.days <= r.days) AS staying
FROM r
"""


def shortened(texts: DataFrame) -> DataFrame:
    """``key``, the hash of a text without none, one or two of its characters,
    for every choice of them, and the ``id`` of the text."""

    def without(text: str, at: str) -> Column:
        """``text`` without the character in that place; 0 leaves it whole."""
        return F.concat(F.substring(text, F.lit(1), F.col(at) - 1), F.substring(text, F.col(at) + 1, F.length(text)))

    last = texts.select("id", "text", F.explode(F.sequence(F.lit(0), F.length("text"))).alias("last")).select(
        "id", "last", without("text", "last").alias("rest"))
    return (last.select("id", "rest", F.explode(F.sequence(F.lit(0), F.greatest(F.col("last") - 1, F.lit(0)))).alias("first"))
            .select("id", F.xxhash64(without("rest", "first")).alias("key")))


def near_texts(texts: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``errors`` for every two different ``text`` rows that at
    most two insertions, deletions or replacements turn into each other.

    Such texts are equal once up to two characters are taken out of each, so
    only texts that meet in this way are compared. Parts of a text, such as a
    common first name, bring none together.

    Tables are joined by sorting: the shortened texts are some hundred times
    the size that Spark expects of them, too much to send to every task."""
    spread = texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    known = spread.select("text", F.monotonically_increasing_id().alias("id")).checkpoint()
    keys = shortened(known)
    a, b = (keys.select("key", F.col("id").alias(f"id_{x}")) for x in "ab")
    pairs = a.hint("merge").join(b.hint("merge"), "key").where("id_a < id_b").select("id_a", "id_b").distinct()
    for x in "ab":
        pairs = pairs.join(known.select(F.col("id").alias(f"id_{x}"), F.col("text").alias(x)).hint("merge"), f"id_{x}")
    return pairs.select("a", "b", F.levenshtein("a", "b", 2).alias("errors")).where("errors between 0 and 2")


def fuzzy_customer_matches(t: Tables) -> DataFrame:
    """Accounts whose names and birthday differ by at most two typing errors,
    and by how many."""
    name = [F.trim(F.lower(c)) for c in ("first_name", "last_name")]
    people = (t["customer_loyalty"].where((name[0] != "") & (name[1] != "") & F.col("birthday_date").isNotNull())
              .select("customer_id", F.concat_ws(" ", *name, F.date_format("birthday_date", "yyyyMMdd")).alias("text"))
              .distinct().checkpoint())
    texts = people.select("text").distinct()
    near = near_texts(texts).unionByName(texts.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(0).alias("errors")))
    a, b = (people.select(F.col("customer_id").alias(f"customer_{x}"), F.col("text").alias(x)) for x in "ab")
    ids = F.col("customer_a"), F.col("customer_b")
    return (near.join(a.hint("merge"), "a").join(b.hint("merge"), "b").where(ids[0] != ids[1])
            .groupBy(F.least(*ids).alias("customer_a"), F.greatest(*ids).alias("customer_b")).agg(F.min("errors").alias("errors")))


FUZZY_CUSTOMER_MATCHES_SQL = """
WITH p AS (SELECT DISTINCT customer_id, trim(lower(first_name)) || ' ' || trim(lower(last_name)) || ' '
                  || strftime(birthday_date, '%Y%m%d') AS text
           FROM customer_loyalty WHERE trim(first_name) <> '' AND trim(last_name) <> '')
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, CAST(min(levenshtein(a.text, b.text)) AS INT) AS errors
FROM p a JOIN p b ON a.customer_id < b.customer_id AND abs(length(a.text) - length(b.text)) <= 2
WHERE levenshtein(a.text, b.text) <= 2 GROUP BY 1, 2
"""


# What customers are grouped by at each level besides the country: so many
# characters of the postal code, and the decade of birth or not.
SHARED_LEVELS = [(2, True), (1, True), (0, True), (0, False)]


def anonymous_customer_sales(t: Tables, least: int = 20) -> DataFrame:
    """Orders and revenue of loyalty customers by traits, for partners. Groups
    of fewer than ``least`` customers are merged into coarser ones, level by
    level, and what stays too small is not published."""
    born = F.year(F.min("birthday_date"))
    traits = t["customer_loyalty"].groupBy("customer_id").agg(
        F.min("country").alias("country"), F.min("postal_code").alias("postal"), (born - born % 10).alias("decade"))
    sums = [F.sum(c).alias(c) for c in ("customers", "orders", "revenue")]
    rest = (customer_lifetime_value(t).join(traits, "customer_id").withColumn("customers", F.lit(1))
            .groupBy("country", F.substring("postal", 1, 2).alias("postal"), "decade").agg(*sums).checkpoint())
    published = []
    for level, (characters, by_decade) in enumerate(SHARED_LEVELS):
        # Groups are merged as a whole, so customers are read only once.
        prefix = F.substring("postal", 1, characters) if characters else F.lit(None).cast("string")
        decade = F.col("decade") if by_decade else F.lit(None).cast("int")
        rest = rest.withColumns({"postal_prefix": prefix, "birth_decade": decade})
        keys = ["country", "postal_prefix", "birth_decade"]
        rest = rest.withColumn("together", F.sum("customers").over(Window.partitionBy(*keys)))
        published.append(rest.where(F.col("together") >= least).groupBy(*keys).agg(*sums).select(
            F.lit(level).alias("level"), *keys, "customers", "orders", F.col("revenue").cast("decimal(38,4)").alias("revenue")))
        rest = rest.where(F.col("together") < least)
    return reduce(DataFrame.unionByName, published)


def _level_sql(level: int, prefix: str, decade: str) -> str:
    return f"""
g{level} AS (SELECT country, {prefix} AS postal_prefix, {decade} AS birth_decade, count(*) AS customers,
             sum(orders) AS orders, sum(revenue) AS revenue FROM c{level} GROUP BY 1, 2, 3 HAVING count(*) >= 20),
c{level + 1} AS (SELECT * FROM c{level} c WHERE NOT EXISTS (
    SELECT 1 FROM g{level} g WHERE g.country IS NOT DISTINCT FROM c.country
    AND g.postal_prefix IS NOT DISTINCT FROM {prefix} AND g.birth_decade IS NOT DISTINCT FROM {decade}))"""


ANONYMOUS_CUSTOMER_SALES_SQL = f"""
WITH v AS ({CUSTOMER_LIFETIME_VALUE_SQL}),
t AS (SELECT customer_id, min(country) AS country, min(postal_code) AS postal, CAST(year(min(birthday_date)) // 10 * 10 AS INT) AS decade
      FROM customer_loyalty GROUP BY 1),
c0 AS (SELECT * FROM v JOIN t USING (customer_id)),
{_level_sql(0, "left(postal, 2)", "decade")},
{_level_sql(1, "left(postal, 1)", "decade")},
{_level_sql(2, "CAST(NULL AS VARCHAR)", "decade")},
{_level_sql(3, "CAST(NULL AS VARCHAR)", "CAST(NULL AS INT)")}
SELECT level, country, postal_prefix, birth_decade, customers, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(38,4)) AS revenue
FROM (SELECT 0 AS level, * FROM g0 UNION ALL SELECT 1, * FROM g1 UNION ALL SELECT 2, * FROM g2 UNION ALL SELECT 3, * FROM g3)
"""
