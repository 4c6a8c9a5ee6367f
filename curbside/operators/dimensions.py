"""Truck, location and customer dimensions of the order view.

Two rule sets exist and are kept apart on purpose:

* lake rules keep every truck row, deduplicate customers before building
  the name, and collapse whitespace in location names after deduplicating;
* warehouse rules deduplicate trucks after deriving make and class, keep
  every customer row, and leave location text untouched.

The order of deduplication and cleaning changes row counts, so each rule
set has its own function rather than one shared pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import (
    collapse_whitespace,
    join_name_skip_nulls,
    strip_underscores,
    truck_class,
    year_class,
)

# The warehouse rules as SQL expressions by output column. The dimensions below
# and the published catalog view are both built from them.
WAREHOUSE_TRUCK = {
    "truck_id": "CAST(truck_id AS BIGINT)",
    "truck_primary_city": "primary_city",
    "truck_region": "region",
    "make": "replace(make, '_', '')",
    "year_class": year_class("CAST(year AS BIGINT)"),
}
WAREHOUSE_LOCATION = {
    "location_id": "CAST(location_id AS BIGINT)",
    "location": "location",
    "location_city": "city",
    "location_country": "country",
}
WAREHOUSE_CUSTOMER = {
    "customer_id": "CAST(customer_id AS BIGINT)",
    "customer_name": "concat(first_name, ' ', last_name)",
    "gender": "gender",
    "e_mail": "e_mail",
    "phone_number": "phone_number",
    "birthday_date": "CAST(birthday_date AS DATE)",
    "sign_up_date": "CAST(sign_up_date AS DATE)",
    "customer_favourite_brand": "favourite_brand",
    "customer_postal_code": "postal_code",
    "customer_country": "country",
}


def select_list(rules: dict[str, str]) -> list[str]:
    """The rules as items of a SELECT."""
    return [f"{expression} AS {name}" for name, expression in rules.items()]


LAKE = "lake"
WAREHOUSE = "warehouse"
PROFILES = (LAKE, WAREHOUSE)


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")


def truck_dim_lake(truck: DataFrame) -> DataFrame:
    """One row per truck row: cleaned make and lake truck class."""
    return truck.select(
        F.col("truck_id").cast("bigint").alias("truck_id"),
        F.col("primary_city"),
        F.col("region").alias("truck_region"),
        strip_underscores("make").alias("truck_make"),
        truck_class(F.col("year").cast("bigint")).alias("truck_class"),
    )


def truck_dim_warehouse(truck: DataFrame) -> DataFrame:
    """Distinct trucks after deriving make and year class."""
    return truck.selectExpr(*select_list(WAREHOUSE_TRUCK)).distinct()


def truck_dim(truck: DataFrame, profile: str = LAKE) -> DataFrame:
    _check(profile)
    return truck_dim_lake(truck) if profile == LAKE else truck_dim_warehouse(truck)


def location_dim_lake(location: DataFrame) -> DataFrame:
    """Distinct locations, then whitespace runs collapsed (no second
    deduplication, so rows equal after cleaning are all kept)."""
    distinct = location.select(
        F.col("location_id").cast("bigint").alias("location_id"),
        "location", "city", "country").distinct()
    return distinct.select(
        "location_id",
        collapse_whitespace("location").alias("location"),
        F.col("city").alias("location_city"),
        F.col("country").alias("location_country"),
    )


def location_dim_warehouse(location: DataFrame) -> DataFrame:
    """Distinct locations with text compared and kept exactly."""
    return location.selectExpr(*select_list(WAREHOUSE_LOCATION)).distinct()


def location_dim(location: DataFrame, profile: str = LAKE) -> DataFrame:
    _check(profile)
    return location_dim_lake(location) if profile == LAKE else location_dim_warehouse(location)


CUSTOMER_DIM_SOURCE_COLUMNS = [
    "customer_id", "first_name", "last_name", "gender", "e_mail", "phone_number",
    "birthday_date", "sign_up_date", "favourite_brand", "postal_code", "country",
]


def customer_dim_lake(customer: DataFrame) -> DataFrame:
    """Distinct rows of the eleven used columns, then a full name that skips
    NULL parts. Dates become ``yyyy-MM-dd`` text."""
    distinct = customer.select(*CUSTOMER_DIM_SOURCE_COLUMNS).distinct()
    return distinct.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        join_name_skip_nulls("first_name", "last_name").alias("customer_full_name"),
        "gender", "e_mail", "phone_number",
        F.col("birthday_date").cast("string").alias("birthday_date"),
        F.col("sign_up_date").cast("string").alias("customer_sign_date"),
        F.col("favourite_brand").alias("customer_favorite_brand"),
        F.col("postal_code").alias("customer_postal_code"),
        F.col("country").alias("customer_country"),
    )


def customer_dim_warehouse(customer: DataFrame) -> DataFrame:
    """Every customer row, with a name that is NULL when a part is missing."""
    return customer.selectExpr(*select_list(WAREHOUSE_CUSTOMER))


def customer_dim(customer: DataFrame, profile: str = LAKE) -> DataFrame:
    _check(profile)
    return customer_dim_lake(customer) if profile == LAKE else customer_dim_warehouse(customer)
