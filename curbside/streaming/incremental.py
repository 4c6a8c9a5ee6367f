"""Incremental file ingest: newly landed CSV files appended to raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.schemas import LAKE_TABLES
from curbside.sources.csv import CSV_OPTIONS

SOURCE_FILE = "source_file"


def csv_stream(spark: SparkSession, folder: str, schema: T.StructType,
               max_files: int | None = None) -> DataFrame:
    """New CSV files of ``folder`` as a stream, read by position, each
    record tagged with the file it came from. ``max_files`` bounds the files
    per micro-batch, so a large backlog is loaded in several commits (an
    ``availableNow`` run still drains it all)."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(folder).withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def start_append(df: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Append a stream to a Parquet folder; the checkpoint records which
    files were committed, so a restart resumes exactly after them."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start(target))


def incremental_ingest(spark: SparkSession, landing: dict[str, str], raw_root: str,
                       checkpoint_root: str, trigger: dict | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Load new files of each landing folder (``table -> folder``) into
    ``<raw_root>/<table>``, all tables at the same time, and wait for the runs
    to finish. Returns records and distinct source files now held by each raw
    table. If one table fails the others stop, and go on from their checkpoints
    in the next run."""
    raw_root, checkpoint_root = raw_root.rstrip("/"), checkpoint_root.rstrip("/")
    running = []
    try:
        for name, folder in landing.items():
            running.append(start_append(csv_stream(spark, folder, LAKE_TABLES[name].lake_schema(), max_files),
                                        f"{raw_root}/{name}", f"{checkpoint_root}/{name}", trigger))
        for q in running:
            q.awaitTermination()
    finally:
        for q in running:
            q.stop()
    return raw_table_summary(spark, raw_root, list(landing))


def raw_table_summary(spark: SparkSession, raw_root: str, names: list[str]) -> DataFrame:
    parts = []
    for name in names:
        df = spark.read.parquet(f"{raw_root.rstrip('/')}/{name}")
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                            F.count_distinct(SOURCE_FILE).cast("bigint").alias("files"))
                     .select(F.lit(name).alias("table_name"), "rows", "files"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
