"""Loading landing folders: the lake ingest (CSV to raw Parquet) and the
warehouse load (CSV to typed catalog tables)."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.schemas import ALL_TABLES, LAKE_TABLES, TableSpec
from curbside.sources.catalog import replace_table
from curbside.sources.csv import csv_scan, strict_typed, text_scan


def landing_path(landing_root: str, spec: TableSpec) -> str:
    return f"{landing_root.rstrip('/')}/{spec.folder}"


def raw_path(raw_root: str, spec: TableSpec) -> str:
    return f"{raw_root.rstrip('/')}/{spec.name}"


def ingest_lake(spark: SparkSession, landing_root: str, raw_root: str,
                tables: dict[str, TableSpec] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Convert each lake table's landing folder to a raw Parquet table.

    Files are read by position with the lake schema (permissive) and each
    raw table is replaced, so running the job twice gives the same tables.
    Tables commit one after another; an exception stops the job. Returns
    one row per table with the records written.

    A gzip file is read by one task, so a landing folder of a few large
    files scans narrowly; ``partitions`` spreads the rows over that many
    tasks (and output files) before the write.
    """
    rows = []
    for name, spec in (tables or LAKE_TABLES).items():
        df = csv_scan(spark, landing_path(landing_root, spec), spec.lake_schema())
        if partitions:
            df = df.repartition(partitions)
        out = raw_path(raw_root, spec)
        df.write.mode("overwrite").parquet(out)
        # Row counts come from the Parquet footers, not a second CSV pass.
        rows.append((name, spark.read.parquet(out).count()))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def load_typed_table(spark: SparkSession, spec: TableSpec, landing_root: str,
                     warehouse_root: str) -> tuple[str, int]:
    """Re-create the typed table of ``spec`` (empty, in a new folder) and
    load every CSV file under its landing prefix. Validation runs inside the insert; if any record is
    bad the insert aborts and the table stays empty."""
    # A fresh folder per load: re-creating the table never picks up the
    # files of an earlier load, and nothing under the root is deleted.
    location = f"{warehouse_root.rstrip('/')}/{spec.namespace}/{spec.name}/load-{uuid.uuid4().hex}"
    name = replace_table(spark, spec, location)
    typed = strict_typed(text_scan(spark, landing_path(landing_root, spec), spec), spec)
    try:
        typed.write.insertInto(name)
    except Exception as exc:  # the load of this table failed; others go on
        if "bad record" not in str(exc) and "raise_error" not in str(exc).lower() \
                and "USER_RAISED_EXCEPTION" not in str(exc):
            raise
        return "failed", 0
    spark.sql(f"REFRESH TABLE {name}")
    return "loaded", spark.table(name).count()


def ingest_warehouse(spark: SparkSession, landing_root: str, warehouse_root: str,
                     tables: dict[str, TableSpec] | None = None) -> DataFrame:
    """Recreate and load the eight typed tables; report status per table."""
    rows = []
    for name, spec in (tables or ALL_TABLES).items():
        status, n = load_typed_table(spark, spec, landing_root, warehouse_root)
        rows.append((name, status, n))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("status", T.StringType()),
                           T.StructField("rows_loaded", T.LongType())])
    return spark.createDataFrame(rows, schema)


def stage_listing(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every file at any depth below the landing root with its table folder
    and size. Only file metadata is read; hidden files and folders (names
    starting with '.' or '_') are skipped."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(landing_root).select("path", "length"))
    root = landing_root.rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")
    parts = F.split(rel, "/")
    hidden = F.exists(parts, lambda p: p.startswith(".") | p.startswith("_"))
    return files.where(~hidden).select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -2).alias("table_name"),
        F.col("length").cast("bigint").alias("size"))


def _escape(s: str) -> str:
    return re.escape(s)


def load_audit(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Data files holding rows, rows, distinct and NULL values of the first
    column, per table. File counts come from the ``_metadata.file_path``
    column Spark exposes for file sources."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(df.select(F.col(first).alias("_k"), F.col("_metadata.file_path").alias("_f")).agg(
            F.count_distinct("_f").alias("files"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_k").alias("distinct_first"),
            F.sum(F.col("_k").isNull().cast("bigint")).alias("null_first"),
        ).select(F.lit(name).alias("table_name"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("files", "rows", "distinct_first", "null_first")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
