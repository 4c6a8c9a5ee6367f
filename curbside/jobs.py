"""Runnable jobs: each takes a Spark session and the folder holding the
source tables (``<root>/<table>.parquet``) and returns its result as a
DataFrame.

Jobs whose purpose includes publishing (a curated Parquet folder, a catalog
view) perform that step and return what a reader of the published result
sees. Output folders default to fresh folders below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and can be given explicitly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import dimensions as dims
from curbside.operators import orders as ords
from curbside.plans import approx as _approx
from curbside.plans import arrivals as _arrivals
from curbside.plans import as_known as _as_known
from curbside.plans import audiences as _audiences
from curbside.plans import bundles as _bundles
from curbside.plans import customers as _customers
from curbside.plans import identities as _identities
from curbside.plans import menu as _menu
from curbside.plans import ml as _ml
from curbside.plans import order_view as ov
from curbside.plans import parking as _parking
from curbside.plans import pipeline as _pipeline
from curbside.plans import quality as _quality
from curbside.plans import responses as _responses
from curbside.plans import sales as _sales
from curbside.plans import star as _star
from curbside.schemas import ALL_TABLES
from curbside.sources import ingest as _ingest
from curbside.sources.sinks import new_scratch_path, write_parquet
from curbside.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.from_folder(spark, root)


def _on_folder(plan: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that applies a plan to the tables of a folder."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return plan(_t(spark, root))

    job.__name__, job.__doc__ = plan.__name__, plan.__doc__
    return job


# Dimensions and order building blocks -------------------------------------

def truck_dim_lake(spark: SparkSession, root: str) -> DataFrame:
    return dims.truck_dim_lake(_t(spark, root)["truck"])


def truck_dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return dims.truck_dim_warehouse(_t(spark, root)["truck"])


def location_dim_lake(spark: SparkSession, root: str) -> DataFrame:
    return dims.location_dim_lake(_t(spark, root)["truck_location"])


def location_dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return dims.location_dim_warehouse(_t(spark, root)["truck_location"])


def customer_dim_lake(spark: SparkSession, root: str) -> DataFrame:
    return dims.customer_dim_lake(_t(spark, root)["customer_loyalty"])


def customer_dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return dims.customer_dim_warehouse(_t(spark, root)["customer_loyalty"])


def identified_orders_lake(spark: SparkSession, root: str) -> DataFrame:
    return ords.identified_orders_lake(_t(spark, root)["order_header"])


def identified_orders_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return ords.identified_orders_warehouse(_t(spark, root)["order_header"])


def order_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ords.order_metrics(t["order_header"], t["order_detail"])


# Order views ---------------------------------------------------------------

def order_view_lake(spark: SparkSession, root: str, curated: str | None = None) -> DataFrame:
    """Build the lake order view, write it as Parquet to ``curated`` (a new
    folder by default, replaced if it exists) and return it read back."""
    curated = curated or new_scratch_path(spark, "order_view_lake")
    write_parquet(ov.order_view_lake(_t(spark, root)), curated, files=None, overwrite=True)
    return spark.read.parquet(curated)


def order_view_warehouse(spark: SparkSession, root: str, namespace: str = "analytics",
                         view: str = "order_view") -> DataFrame:
    """Publish the warehouse order view over the source folders and return one
    read of it."""
    return spark.table(ov.register_order_view(spark, root, namespace, view))


register_order_view = order_view_warehouse
order_view_profile_diff = _on_folder(ov.order_view_profile_diff)
order_view_fanout = _on_folder(ov.order_view_fanout)


def publish_order_view_file(spark: SparkSession, root: str, target: str | None = None,
                            files: int = 1, overwrite: bool = False) -> DataFrame:
    """Write the lake order view into ``target`` as exactly ``files`` Parquet
    files; fails if ``target`` exists unless ``overwrite``."""
    target = target or new_scratch_path(spark, "order_view_file")
    write_parquet(ov.order_view_lake(_t(spark, root)), target, files=files, overwrite=overwrite)
    return spark.read.parquet(target)


# Sales reports -------------------------------------------------------------

daily_truck_sales = _on_folder(_sales.daily_truck_sales)
monthly_city_revenue = _on_folder(_sales.monthly_city_revenue)
menu_item_sales = _on_folder(_sales.menu_item_sales)
top_items_per_truck = _on_folder(_sales.top_items_per_truck)
basket_size_histogram = _on_folder(_sales.basket_size_histogram)
hourly_demand_profile = _on_folder(_sales.hourly_demand_profile)
channel_mix_by_month = _on_folder(_sales.channel_mix_by_month)
location_rank_in_city = _on_folder(_sales.location_rank_in_city)
revenue_rollup_geo = _on_folder(_sales.revenue_rollup_geo)
franchise_revenue = _on_folder(_sales.franchise_revenue)
truck_utilization = _on_folder(_sales.truck_utilization)
shift_performance = _on_folder(_sales.shift_performance)
service_time_percentiles = _on_folder(_sales.service_time_percentiles)
order_value_percentiles = _on_folder(_sales.order_value_percentiles)
running_revenue_per_truck = _on_folder(_sales.running_revenue_per_truck)
yoy_truck_growth = _on_folder(_sales.yoy_truck_growth)
truck_class_revenue = _on_folder(_sales.truck_class_revenue)
ev_fleet_share = _on_folder(_sales.ev_fleet_share)
menu_margin = _on_folder(_sales.menu_margin)
item_pair_cooccurrence = _on_folder(_sales.item_pair_cooccurrence)
city_channel_revenue_pivot = _on_folder(_sales.city_channel_revenue_pivot)
location_truck_visits = _on_folder(_sales.location_truck_visits)


def order_line_view(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the line-level view partitioned by order month into ``target``
    (a new folder by default) and return it read back."""
    target = target or new_scratch_path(spark, "order_line_view")
    view = _sales.order_line_view(_t(spark, root))
    # In ranges of months, so that a task writes files for few of them.
    view.withColumn("order_month", F.date_format("order_time", "yyyy-MM")) \
        .repartitionByRange("order_month", "order_id").write \
        .mode("overwrite").partitionBy("order_month").parquet(target)
    return spark.read.parquet(target).select(*_sales.ORDER_LINE_VIEW_COLUMNS)


def sales_star_schema(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the star schema of sales into ``target`` (a new folder by
    default) and return its fact table."""
    return _star.sales_star_schema(spark, _t(spark, root), target or new_scratch_path(spark, "star"))


truck_fleet_summary = _on_folder(_sales.truck_fleet_summary)
truck_menu_catalog = _on_folder(_sales.truck_menu_catalog)
franchise_truck_counts = _on_folder(_sales.franchise_truck_counts)


# Customer analytics ----------------------------------------------------

churn_risk_customers = _on_folder(_customers.churn_risk_customers)
top_customers_per_city = _on_folder(_customers.top_customers_per_city)
customer_lifetime_value = _on_folder(_customers.customer_lifetime_value)
customer_rfm_scores = _on_folder(_customers.customer_rfm_scores)
customer_cohort_retention = _on_folder(_customers.customer_cohort_retention)
customer_order_gaps = _on_folder(_customers.customer_order_gaps)
new_vs_returning_orders = _on_folder(_customers.new_vs_returning_orders)
loyalty_share_by_city = _on_folder(_customers.loyalty_share_by_city)
customer_demographics_sales = _on_folder(_customers.customer_demographics_sales)
favourite_brand_match = _on_folder(_customers.favourite_brand_match)
customer_email_duplicates = _on_folder(_customers.customer_email_duplicates)
repeat_purchase_rate_by_brand = _on_folder(_customers.repeat_purchase_rate_by_brand)
order_total_reconciliation = _on_folder(_quality.order_total_reconciliation)
orphan_order_lines = _on_folder(_quality.orphan_order_lines)
orders_without_lines = _on_folder(_quality.orders_without_lines)
unknown_dimension_keys = _on_folder(_quality.unknown_dimension_keys)
duplicate_dimension_keys = _on_folder(_quality.duplicate_dimension_keys)
conflicting_order_versions = _on_folder(_quality.conflicting_order_versions)
data_quality_profile = _on_folder(_quality.data_quality_profile)
price_deviation = _on_folder(_quality.price_deviation)
currency_consistency = _on_folder(_quality.currency_consistency)
discount_usage = _on_folder(_quality.discount_usage)
menu_health_metrics = _on_folder(_menu.menu_health_metrics)
health_flag_sales = _on_folder(_menu.health_flag_sales)
city_reference_clean = _on_folder(_menu.city_reference_clean)


def deduplicate_order_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the distinct order lines as the cleaned line table in ``target``
    (a new folder by default) and return it read back."""
    target = target or new_scratch_path(spark, "order_detail_clean")
    write_parquet(_quality.deduplicate_order_lines(_t(spark, root)), target, files=None, overwrite=True)
    return spark.read.parquet(target)


# Loads, audits and quarantine ---------------------------------------------


def typed_cast_rejects(spark: SparkSession, root: str, quarantine: str | None = None,
                       clean_root: str | None = None) -> DataFrame:
    """Write failing fields to a quarantine table and the passing rows to
    clean tables; return the quarantine table."""
    quarantine = quarantine or new_scratch_path(spark, "quarantine")
    clean_root = clean_root or new_scratch_path(spark, "clean")
    return _pipeline.quarantine_load(spark, _t(spark, root), quarantine, clean_root)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and first-column counts of each stored table."""
    t = _t(spark, root)
    return _ingest.load_audit(spark, {n: t[n] for n in ALL_TABLES})


# Sketches, arrivals and models -----------------------------------------

approx_distinct_customers_per_truck = _on_folder(_approx.approx_distinct_customers_per_truck)
approx_order_value_quantiles = _on_folder(_approx.approx_order_value_quantiles)
approx_item_heavy_hitters = _on_folder(_approx.approx_item_heavy_hitters)
late_order_arrivals = _on_folder(_arrivals.late_order_arrivals)
customer_segments_kmeans = _on_folder(_ml.customer_segments_kmeans)
daily_demand_forecast = _on_folder(_ml.daily_demand_forecast)
item_recommendations = _on_folder(_ml.item_recommendations)


# Histories, identities and conflicts ------------------------------------

order_customer_as_of = _on_folder(_as_known.order_customer_as_of)
truck_day_restatement = _on_folder(_as_known.truck_day_restatement)
customer_identity_groups = _on_folder(_identities.customer_identity_groups)
truck_shift_overlap = _on_folder(_parking.truck_shift_overlap)

# Bundles, audiences and what moves sales ------------------------------------

item_bundles = _on_folder(_bundles.item_bundles)
brand_audience_overlap = _on_folder(_audiences.brand_audience_overlap)
customer_survival = _on_folder(_audiences.customer_survival)
fuzzy_customer_matches = _on_folder(_audiences.fuzzy_customer_matches)
item_price_response = _on_folder(_responses.item_price_response)
revenue_change_points = _on_folder(_responses.revenue_change_points)


def anonymous_customer_sales(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the sales by customer traits, without ids, and read them back."""
    target = target or new_scratch_path(spark, "anonymous-sales")
    write_parquet(_audiences.anonymous_customer_sales(_t(spark, root)), target, files=None)
    return spark.read.parquet(target)
