"""Writing results: curated Parquet folders, catalog tables and views."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, files: int | None = 1,
                  overwrite: bool = False, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet into ``path``.

    ``files`` fixes the number of data files with a final ``repartition``, so
    the stages that compute ``df`` keep their parallelism and only the last
    exchange narrows (``coalesce`` would pull the whole computation into that
    many tasks). ``None`` keeps Spark's own partitioning, which is the right
    choice at scale. Without ``overwrite`` an existing folder makes the write
    fail before anything in it changes.
    """
    if files is not None and files < 1:
        raise ValueError("files must be at least 1")
    out = df if files is None else df.repartition(files)
    writer = out.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(df: DataFrame, folder: str, files: int | None = None) -> DataFrame:
    """Write ``df`` as a new version below ``folder`` and enter it in the
    folder's log once it is complete; returns what readers now see.

    A write that fails is never entered, so readers keep the version before
    it, as do those that are reading it while a new one appears. Earlier
    versions stay until they are removed by hand.
    """
    version = f"version-{uuid.uuid4().hex}"
    write_parquet(df, f"{folder.rstrip('/')}/{version}", files=files)
    spark = df.sparkSession
    (spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(f"{folder.rstrip('/')}/log"))
    return read_published(spark, folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The version that :func:`publish` entered last in the log of ``folder``."""
    log = spark.read.parquet(f"{folder.rstrip('/')}/log")
    return spark.read.parquet(f"{folder.rstrip('/')}/{log.agg(F.max_by('version', 'published_at')).first()[0]}")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, or a folder in the
    warehouse, which all machines share too, where it names none.

    Intermediate tables and job outputs that exist only to cut lineage are
    written below it, never to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the scratch root for one run's output."""
    return f"{scratch_root(spark)}/curbside/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back, cutting the
    lineage so a lost executor recomputes from the written files."""
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary(df: DataFrame, spark: SparkSession, label: str) -> Iterator[DataFrame]:
    """``df`` written like :func:`materialize` does, for the length of a
    ``with`` block: its files go at the end. Write what is made from it before
    that."""
    path = new_scratch_path(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
