"""Keeping the curated order view current as order files land.

The curated view is stored partitioned by ``order_bucket``, a range of
``order_id`` values (:mod:`curbside.operators.buckets`). Each micro-batch
of newly landed header or line rows names the orders it touches; only the
buckets holding those orders are recomputed from the raw tables (with the
touched id range as a filter the Parquet scans can use) and rewritten with
dynamic partition overwrite. Other buckets are not read or written, and a
batch replayed after a failure just rewrites the same buckets again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.buckets import BUCKET, DEFAULT_WIDTH, order_bucket, touched
from curbside.plans import order_view as ov
from curbside.tables import Tables


def rebuild_buckets(spark: SparkSession, raw: Tables, curated: str, width: int,
                    changed: DataFrame | None) -> None:
    """Recompute the lake view for the buckets of the ``changed`` order ids
    (all buckets when ``changed`` is None) and overwrite just those
    partitions of ``curated``."""
    header, detail = raw["order_header"], raw["order_detail"]
    if changed is not None:
        hit = touched(changed, width)
        if hit.count == 0:
            return
        header, detail = hit.restrict(header), hit.restrict(detail)
    view = ov.order_view_lake_frame(header, detail, raw["truck"], raw["truck_location"],
                                    raw["customer_loyalty"])
    # One writer per bucket (a bounded id range): one file each.
    (view.withColumn(BUCKET, order_bucket(F.col("order_id"), width)).repartition(F.col(BUCKET))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(curated))


def start_view_updates(spark: SparkSession, raw_root: str, curated: str, checkpoint: str,
                       bucket_width: int = DEFAULT_WIDTH, trigger: dict | None = None):
    """Stream the order ids of newly landed raw header and line files and
    refresh the affected buckets of the curated view after each batch."""
    raw_root = raw_root.rstrip("/")
    h_schema = spark.read.parquet(f"{raw_root}/order_header").schema
    d_schema = spark.read.parquet(f"{raw_root}/order_detail").schema
    ids = (spark.readStream.schema(h_schema).parquet(f"{raw_root}/order_header").select("order_id")
           .unionByName(spark.readStream.schema(d_schema).parquet(f"{raw_root}/order_detail")
                        .select("order_id")))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        raw = Tables.from_frames(spark, {
            n: spark.read.parquet(f"{raw_root}/{n}")
            for n in ("order_header", "order_detail", "truck", "truck_location", "customer_loyalty")})
        rebuild_buckets(spark, raw, curated, bucket_width, batch)

    return (ids.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_view(spark: SparkSession, curated: str) -> DataFrame:
    """The curated view without its storage bucket column."""
    return spark.read.parquet(curated).drop(BUCKET).select(*ov.LAKE_VIEW_COLUMNS)
