"""The published order view follows its source folders and leaves other
catalog tables alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from curbside import jobs
from curbside.operators.quantiles import exact_percentiles
from curbside.plans.order_view import VIEW_TABLES
from curbside.plans.sales import franchise_truck_counts
from curbside.sources.sinks import new_scratch_path
from curbside.tables import Tables


def test_added_files_appear(spark, small_dir):
    folder = new_scratch_path(spark, "tables")
    for name in VIEW_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS raw_pos")
    spark.sql("CREATE OR REPLACE TEMP VIEW five AS SELECT 5 AS n")
    spark.sql("DROP TABLE IF EXISTS raw_pos.truck")
    spark.sql("CREATE TABLE raw_pos.truck USING parquet AS SELECT * FROM five")
    before = jobs.order_view_warehouse(spark, folder, view="followed").count()
    spark.read.parquet(f"{small_dir}/order_header.parquet").write.mode("append").parquet(f"{folder}/order_header.parquet")
    assert before > 0
    assert spark.table("analytics.followed").count() == 2 * before
    assert spark.table("raw_pos.truck").collect() == [(5,)]
    spark.sql("DROP TABLE raw_pos.truck")


def test_percentiles_without_reused_exchanges(spark):
    rows = spark.range(20_000).select((F.col("id") % 3).alias("k"), F.hash("id").alias("v"))
    expected = {r.k: r.m for r in rows.groupBy("k").agg(F.percentile("v", 0.5).alias("m")).collect()}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.k: r.m for r in exact_percentiles(rows, ["k"], "v", {"m": 0.5}).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == expected


def test_electric_trucks(spark):
    truck = spark.createDataFrame([(1, 7, 0), (1, 8, 1), (2, 7, 0)], "truck_id long, franchise_id long, ev_flag long")
    franchise = spark.createDataFrame([(7, "A", "B", "a@b"), (8, "C", "D", "c@d")],
                                      "franchise_id long, first_name string, last_name string, e_mail string")
    got = franchise_truck_counts(Tables.from_frames(spark, {"truck": truck, "franchise": franchise})).collect()
    assert {(r.franchise_id, r.trucks, r.ev_trucks) for r in got} == {(7, 2, 1), (8, 1, 1)}
