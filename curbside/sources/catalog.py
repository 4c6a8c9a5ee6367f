"""Catalog tables and views of the warehouse path.

The warehouse path keeps typed tables in two namespaces (``raw_pos`` and
``raw_customer``) and publishes the order view in ``analytics``. Spark's
session catalog has a single namespace level, so the database level of a
three-part warehouse name is dropped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from curbside.schemas import TableSpec


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    return f"{quote(namespace)}.{quote(table)}"


def replace_table(spark: SparkSession, spec: TableSpec, location: str) -> str:
    """Create (or reset to empty) the typed table of ``spec`` at ``location``.

    ``CREATE OR REPLACE TABLE`` is not supported by the session catalog, so
    the table is dropped and created again; an explicit location keeps the
    data folder under the caller's control.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(spec.namespace)}")
    name = qualified(spec.namespace, spec.name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    schema = spec.warehouse_schema()
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")
    return name


def register_view(spark: SparkSession, namespace: str, view: str, sql: str) -> str:
    """Create the namespace if missing and replace the view ``namespace.view``
    with ``sql``. The view stores the query, so every read recomputes it
    from the tables as they are then."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")
    name = qualified(namespace, view)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return name
