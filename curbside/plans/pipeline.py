"""End-to-end jobs: the refresh of the curated order view and the
quarantine load.

The refresh runs the lake ingest, builds the view beside the published one
and switches readers to it at the end. An exception anywhere stops it, and
the earlier output stays readable as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.plans import order_view as ov
from curbside.plans import quality
from curbside.schemas import LAKE_TABLES
from curbside.sources.ingest import ingest_lake
from curbside.sources.sinks import publish, write_parquet
from curbside.tables import Tables


def raw_tables(spark: SparkSession, raw_root: str) -> Tables:
    """The raw lake tables (``<raw_root>/<table>``) as :class:`Tables`."""
    root = raw_root.rstrip("/")
    return Tables.from_frames(spark, {n: spark.read.parquet(f"{root}/{n}") for n in LAKE_TABLES})


def refresh(spark: SparkSession, landing_root: str, raw_root: str, curated: str,
            files: int | None = None, ingest_partitions: int | None = None) -> DataFrame:
    """Ingest the lake tables, rebuild the lake order view from them and
    publish it as the newest version in ``curated``; returns it read back, as
    ``read_published`` does for other readers.
    ``ingest_partitions`` widens the ingest of few large gzip files."""
    ingest_lake(spark, landing_root, raw_root, partitions=ingest_partitions)
    return publish(ov.order_view_lake(raw_tables(spark, raw_root)), curated, files)


def quarantine_load(spark: SparkSession, tables: Tables, quarantine: str, clean_root: str) -> DataFrame:
    """Write every failing field to the ``quarantine`` table and load only the
    passing rows of each checked table into a typed table below ``clean_root``;
    returns the quarantine table read back."""
    write_parquet(quality.typed_cast_rejects(tables), quarantine, files=None, overwrite=True)
    for name in quality.CHECKED_TABLES:
        write_parquet(quality.passing_rows(tables[name], name), f"{clean_root.rstrip('/')}/{name}",
                      files=None, overwrite=True)
    return spark.read.parquet(quarantine)
