"""People behind loyalty accounts: which accounts are one person's, and
erasing a person from every table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.components import connected_components
from curbside.plans.order_view import order_view_lake
from curbside.tables import Tables


def customer_identity_groups(t: Tables) -> DataFrame:
    """``person_id`` (the lowest account of the group) and number of
    ``accounts`` for each loyalty account. Accounts that ever used the same
    e-mail address, apart from case and outer spaces, are one person's, and
    so are accounts linked through others."""
    records = t["customer_record"].where(F.col("customer_id").isNotNull())
    used = records.select("customer_id", F.lower(F.trim("e_mail")).alias("address")).where("address <> ''").distinct()
    # Every account is linked to the lowest one with its address, never to all others.
    lowest = used.groupBy("address").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = used.join(lowest, "address").select(F.col("customer_id").alias("a"), "b")
    groups = connected_components(t.spark, links).withColumnRenamed("id", "customer_id")
    people = (records.select("customer_id").distinct().join(groups, "customer_id", "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select(
        "customer_id", "person_id", "accounts")


def without_customers(t: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """The customer tables without the rows of the requested ``customer_id``
    values, and all order headers with those values set to NULL."""
    asked = requests.select("customer_id").dropna().distinct()
    header = t["order_header"]
    # Anonymous orders, most of all, need no look-up.
    named = header.where(F.col("customer_id").isNotNull()).join(asked.withColumn("_asked", F.lit(True)), "customer_id", "left")
    named = named.withColumn("customer_id", F.when(F.col("_asked").isNull(), F.col("customer_id")))
    return {
        "customer_loyalty": t["customer_loyalty"].join(asked, "customer_id", "left_anti"),
        "customer_record": t["customer_record"].join(asked, "customer_id", "left_anti"),
        "order_header": named.select(header.columns).unionByName(header.where(F.col("customer_id").isNull())),
    }


def erase_customers(spark: SparkSession, t: Tables, requests: DataFrame, folder: str) -> DataFrame:
    """Write the customer tables, order headers and order view without the
    requested customers as new tables in ``folder``, and report per table the
    rows before and after and the rows erased.

    Orders stay, without their customer, so sales figures do not change. The
    given tables are left as they are.
    """
    clean, before = t, {n: t[n] for n in ("customer_loyalty", "customer_record", "order_header")}
    before["order_view"] = order_view_lake(t)
    for name, rows in without_customers(t, requests).items():
        rows.write.parquet(f"{folder}/{name}.parquet")
        clean = clean.with_table(name, spark.read.parquet(f"{folder}/{name}.parquet"))
    order_view_lake(clean).write.parquet(f"{folder}/order_view.parquet")
    clean = clean.with_table("order_view", spark.read.parquet(f"{folder}/order_view.parquet"))

    def counted(name: str, rows: DataFrame, sign: int) -> DataFrame:
        held = F.count("customer_id" if name == "order_header" else F.lit(1))
        return rows.agg(F.count(F.lit(1)).alias("n"), (held * sign).alias("held")).select(
            F.lit(name).alias("table_name"), F.lit(sign).alias("sign"), "n", "held")

    counts = reduce(DataFrame.unionByName, [counted(n, x, s) for n in before for x, s in ((before[n], 1), (clean[n], -1))])
    return counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("sign") > 0, F.col("n"))).alias("rows_before"),
        F.sum(F.when(F.col("sign") < 0, F.col("n"))).alias("rows_after"), F.sum("held").alias("rows_erased"))
