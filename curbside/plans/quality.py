"""Data-quality checks over the raw tables: orphans, unknown and duplicated
keys, conflicting re-sends, cast failures and column profiles.

Each check is one or two aggregations keyed on the column it inspects, so
the work spreads over the key space; no check gathers a table or a group on
the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions import normalize_code, parse_order_time
from curbside.operators.orders import lines_by_order
from curbside.operators.sales import order_combos
from curbside.schemas import ALL_TABLES
from curbside.sources.csv import CORRUPT, strict_typed
from curbside.tables import Tables


def single_lines(detail: DataFrame) -> DataFrame:
    """Each order line once. Copies share their ids, so only these are compared,
    and what follows per order needs no further exchange."""
    return lines_by_order(detail).dropDuplicates(["order_id", "order_detail_id"])


def order_total_reconciliation(t: Tables) -> DataFrame:
    """Header amounts that differ from the sum of their line prices."""
    lines = (single_lines(t["order_detail"]).where(F.col("menu_item_id").isNotNull() & F.col("price").isNotNull())
             .groupBy("order_id").agg(F.sum("price").alias("line_total")))
    pairs = order_combos(t["order_header"], "order_amount")
    j = pairs.join(lines, "order_id", "left").withColumn(
        "line_total", F.coalesce("line_total", F.lit(0).cast("decimal(38,4)")).cast("decimal(38,4)"))
    j = j.where(~F.col("order_amount").eqNullSafe(F.col("line_total")))
    return j.select("order_id", F.col("order_amount").cast("decimal(38,4)"), "line_total",
                    (F.col("order_amount") - F.col("line_total")).cast("decimal(38,4)").alias("difference"))


def orphan_order_lines(t: Tables) -> DataFrame:
    """Order lines whose order id is NULL or matches no header (repeats kept)."""
    d = t["order_detail"]
    ids = t["order_header"].select("order_id").where(F.col("order_id").isNotNull())
    return d.join(ids, "order_id", "left_anti").select(*d.columns)


def orders_without_lines(t: Tables) -> DataFrame:
    """Header order ids with no order line, with their header row count."""
    h = t["order_header"].where(F.col("order_id").isNotNull())
    lines = t["order_detail"].select("order_id").where(F.col("order_id").isNotNull())
    return h.join(lines, "order_id", "left_anti").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("header_rows"))


# Fact reference columns and the dimension column each must match.
REFERENCES = [
    ("order_header", "truck_id", "truck", "truck_id"),
    ("order_header", "location_id", "truck_location", "location_id"),
    ("order_header", "customer_id", "customer_loyalty", "customer_id"),
    ("order_detail", "menu_item_id", "menu", "menu_item_id"),
]


def unknown_dimension_keys(t: Tables) -> DataFrame:
    """NULL references, unknown references and distinct unknown keys per
    fact reference column."""
    parts = []
    for fact, col, dim, key in REFERENCES:
        keys = t[dim].select(F.col(key).alias("_v")).where(F.col("_v").isNotNull()) \
            .distinct().withColumn("_known", F.lit(True))
        # Rows are counted per value first: most orders have no customer, and
        # all of them make one row of the join.
        f = t[fact].groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).join(keys, "_v", "left")
        unknown = F.col("_v").isNotNull() & F.col("_known").isNull()
        parts.append(f.agg(
            F.sum(F.when(F.col("_v").isNull(), F.col("_n"))).alias("null_rows"),
            F.sum(F.when(unknown, F.col("_n"))).alias("unknown_rows"),
            F.count(F.when(unknown, F.lit(1))).alias("unknown_keys"),
        ).select(F.lit(f"{fact}.{col}").alias("reference"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("null_rows", "unknown_rows", "unknown_keys")]))
    return reduce(DataFrame.unionAll, parts)


# Key column of each dimension table.
DIMENSION_KEYS = [
    ("truck", "truck_id"), ("truck_location", "location_id"), ("customer_loyalty", "customer_id"),
    ("menu", "menu_id"), ("franchise", "franchise_id"), ("country", "city_id"),
]


def duplicate_dimension_keys(t: Tables) -> DataFrame:
    """Dimension keys held by two or more rows, with row and distinct-row counts."""
    parts = []
    for table, key in DIMENSION_KEYS:
        df = t[table].where(F.col(key).isNotNull())
        # Count each distinct full row once, then roll up per key.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        g = per_row.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(g.where(F.col("rows") >= 2).select(
            F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
            F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")))
    return reduce(DataFrame.unionAll, parts)


def deduplicate_order_lines(t: Tables) -> DataFrame:
    """Distinct order lines over all columns (NULL equals NULL)."""
    return t["order_detail"].distinct()


def conflicting_order_versions(t: Tables) -> DataFrame:
    """Order ids sent more than once with different content, naming the
    columns whose values differ (NULL counts as a value).

    Rows are first reduced to distinct versions with their multiplicity;
    per order, a column differs when its minimum and maximum differ or when
    it is NULL in some versions only. One aggregation, no per-column
    distinct counts.
    """
    h = t["order_header"].where(F.col("order_id").isNotNull())
    cols = [c for c in h.columns if c != "order_id"]
    # Partitioned on the order first, so the per-version and the per-order
    # aggregates share one shuffle of the header.
    versions = h.repartition(F.col("order_id")).groupBy(*h.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for c in cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    g = versions.groupBy("order_id").agg(*aggs).where(F.col("versions") > 1)
    flags = []
    for c in cols:
        mixed_null = (F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("versions"))
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | mixed_null
        flags.append(F.when(differs, F.lit(c)))
    names = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return g.select("order_id", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"),
                    names.alias("differing_columns"))


PROFILED_TABLES = ["order_header", "order_detail", "truck", "truck_location",
                   "customer_loyalty", "menu", "franchise", "country"]


def data_quality_profile(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and blank texts per column.

    Each table is unpivoted to (column, value-as-text) and counted per
    (column, value) first, so distinct counts for all columns come out of
    two shuffles keyed on the values rather than one exploded aggregation
    per column.
    """
    parts = []
    for name in tables or PROFILED_TABLES:
        df = t[name]
        fields = df.schema.fields
        text_cols = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
        cells = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
            for f in fields]))
        long = df.select(cells.alias("c")).select("c.column_name", "c.value")
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        # Columns of an empty table have a row too.
        names = F.explode(F.array(*[F.lit(f.name) for f in fields])).alias("column_name")
        per_value = per_value.unionAll(df.sparkSession.range(1).select(names, F.lit(None).cast("string"), F.lit(0).cast("bigint")))
        blank = (F.col("value").isNotNull() & F.col("column_name").isin(text_cols)
                 & F.col("value").rlike(r"^\s*$"))
        g = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_values"))
        parts.append(g.select(F.lit(name).alias("table_name"), "column_name",
                              *[F.col(c).cast("bigint").alias(c)
                                for c in ("rows", "nulls", "distinct_values", "blank_values")]))
    return reduce(DataFrame.unionAll, parts)


def price_deviation(t: Tables) -> DataFrame:
    """(item, unit price) pairs sold at a price the menu does not list."""
    pairs = t["order_detail"].where(F.col("menu_item_id").isNotNull()).groupBy(
        "menu_item_id", "unit_price").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    prices = t["menu"].groupBy("menu_item_id").agg(
        F.collect_set("sale_price_usd").alias("_prices"), F.min("sale_price_usd").alias("menu_price"))
    j = pairs.join(prices, "menu_item_id", "left")
    off = F.col("_prices").isNull() | ~F.array_contains(F.col("_prices"), F.col("unit_price"))
    return j.where(off).select("menu_item_id", F.col("unit_price").cast("decimal(38,4)"),
                               F.col("menu_price").cast("decimal(38,4)"), "lines")


def currency_consistency(t: Tables) -> DataFrame:
    """Orders charged in a currency other than their truck country's."""
    trucks = t["truck"].select("truck_id", "country").distinct()
    codes = t["country"].select("country", normalize_code("iso_currency").alias("code")).where(
        F.col("code").isNotNull())
    expected = trucks.join(codes, "country").groupBy("truck_id").agg(
        F.array_sort(F.collect_set("code")).alias("expected"))
    combos = order_combos(t["order_header"], "truck_id", "order_currency")
    j = combos.join(expected, "truck_id")
    cur = normalize_code("order_currency")
    bad = cur.isNull() | ~F.array_contains(F.col("expected"), cur)
    return j.where(bad).select("order_id", "truck_id", "order_currency", "expected")


def _decimal_or_null(c) -> F.Column:
    return F.trim(F.col(c)).try_cast("decimal(38,4)")


def discount_usage(t: Tables) -> DataFrame:
    """Monthly discounted orders and lines and the discount amounts given."""
    h = t["order_header"].distinct().select(
        "*", F.trunc(F.to_date(parse_order_time("order_ts")), "month").alias("month")).where(
        F.col("month").isNotNull())
    head = h.groupBy("month").agg(
        F.count_distinct(F.when(F.col("discount_id").isNotNull(), F.col("order_id")))
        .cast("bigint").alias("discounted_orders"),
        F.sum(_decimal_or_null("order_discount_amount")).cast("decimal(38,4)").alias("order_discount"))
    order_months = h.select("order_id", "month").distinct()
    lines = single_lines(t["order_detail"]).join(order_months, "order_id")
    line = lines.groupBy("month").agg(
        F.count(F.when(F.col("discount_id").isNotNull(), F.lit(1))).cast("bigint").alias("discounted_lines"),
        F.sum(_decimal_or_null("order_item_discount_amount")).cast("decimal(38,4)").alias("line_discount"))
    j = head.join(line, "month", "left")
    return j.select("month", "discounted_orders", "order_discount",
                    F.coalesce("discounted_lines", F.lit(0)).cast("bigint").alias("discounted_lines"),
                    "line_discount")


# Field checks of the strict typed load that real extracts fail, as
# (table, column, rule); each rule applies to non-NULL, non-empty text.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
CAST_CHECKS = [
    ("order_header", "order_ts", "timestamp"),
    ("order_header", "order_currency", "max3"),
    ("order_header", "order_tax_amount", "decimal"),
    ("order_header", "order_discount_amount", "decimal"),
    ("order_detail", "quantity", "quantity"),
    ("menu", "menu_item_health_metrics_obj", "json"),
    ("country", "city_population", "digits"),
    ("country", "iso_currency", "max3"),
]


def _passes(text, rule: str):
    if rule == "timestamp":
        return parse_order_time(text).isNotNull()
    if rule == "max3":
        return F.char_length(text) <= 3
    if rule == "decimal":
        return text.rlike(DECIMAL_TEXT)
    if rule == "quantity":
        return text.try_cast("decimal(38,10)").between(-99999, 99999)
    if rule == "json":
        return F.try_parse_json(text).isNotNull()
    if rule == "digits":
        return text.rlike("^[0-9]+$")
    raise ValueError(rule)


def cast_failures(df: DataFrame, table: str) -> DataFrame:
    """One row per failing field of ``table`` (repeated rows repeat)."""
    checks = [(c, r) for t, c, r in CAST_CHECKS if t == table]
    row_id = F.col(df.columns[0]).cast("bigint")
    fails = []
    for col, rule in checks:
        text = F.col(col).cast("string")
        bad = text.isNotNull() & (text != "") & ~F.coalesce(_passes(text, rule), F.lit(False))
        fails.append(F.when(bad, F.struct(F.lit(col).alias("column_name"), text.alias("bad_value"))))
    exploded = df.select(row_id.alias("row_id"),
                         F.explode(F.filter(F.array(*fails), lambda x: x.isNotNull())).alias("f"))
    return exploded.select(F.lit(table).alias("table_name"), "f.column_name", "row_id", "f.bad_value")


def passing_rows(df: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` whose checked fields all pass, in the types of the
    typed tables. Empty text is NULL there; other fields that don't convert
    fail the load."""
    ok = F.lit(True)
    for t, col, rule in CAST_CHECKS:
        if t == table:
            text = F.col(col).cast("string")
            ok = ok & (text.isNull() | (text == "") | F.coalesce(_passes(text, rule), F.lit(False)))
    spec = ALL_TABLES[table]
    text = df.where(ok).select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in spec.column_names],
                               F.lit(None).cast("string").alias(CORRUPT))
    return strict_typed(text, spec)


CHECKED_TABLES = ["order_header", "order_detail", "customer_loyalty", "menu", "country"]


def typed_cast_rejects(t: Tables) -> DataFrame:
    """Every field occurrence that would fail the strict typed load."""
    checked = {table for table, _, _ in CAST_CHECKS}
    return reduce(DataFrame.unionAll, [cast_failures(t[n], n) for n in CHECKED_TABLES if n in checked])
