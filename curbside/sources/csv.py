"""Headerless CSV landing files: permissive positional scans and strict
typed conversion.

The landing files are bound to columns by position. Two readings exist:

* :func:`csv_scan` is permissive (the lake): a field that does not parse as
  its type is NULL, short records are padded with NULL and extra fields are
  dropped; nothing is rejected.
* :func:`strict_typed` (the warehouse) reads every field as text, then
  converts it with built-in expressions; any record with a wrong field
  count or a non-empty field that does not convert raises inside the write
  that consumes it, so validation costs no extra pass over the files.

Both use standard CSV quoting (``"`` quotes, doubled inside quotes) and read
records spanning lines; gzip files cannot be split anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions import parse_order_time
from curbside.schemas import TableSpec

CSV_OPTIONS = {"header": "false", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true"}
NULL_MARKER = "\\N"
CORRUPT = "_corrupt_record"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Permissive positional read of every CSV file below ``path``."""
    return (spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true").schema(schema).csv(path))


def text_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Every field as text plus ``_corrupt_record``, which holds the raw
    record when its field count is wrong. All columns are kept so the field
    count is always checked."""
    schema = T.StructType(spec.text_schema().fields + [T.StructField(CORRUPT, T.StringType(), True)])
    return (spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("recursiveFileLookup", "true").schema(schema).csv(path))


DIGITS_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?$"
QUANTITY_RANGE = (-99999, 99999)


def _whole_number(text: Column, lo: int, hi: int, cast_to: str) -> Column:
    # Through a decimal, so '12.0' is accepted and '12.5' or overflow are not.
    d = text.try_cast("decimal(38,10)")
    ok = d.isNotNull() & (d == F.floor(d)) & (d >= lo) & (d <= hi)
    return F.when(ok, d.cast(cast_to))


def convert(text: Column, kind: str, max_length: int | None = None) -> Column:
    """Strict conversion of a text field to a warehouse type; NULL when the
    text does not convert."""
    if kind == "bigint":
        return _whole_number(text, -(2 ** 63), 2 ** 63 - 1, "bigint")
    if kind == "int":
        return _whole_number(text, *QUANTITY_RANGE, "int")
    if kind == "double":
        return text.try_cast("double")
    if kind.startswith("decimal"):
        return text.try_cast(kind)
    if kind == "date":
        return F.when(text.rlike(DIGITS_DATE), text.try_cast("date"))
    if kind == "timestamp_ntz":
        return parse_order_time(text)
    if kind == "time":
        return F.when(text.rlike(TIME_OF_DAY), text)
    if kind == "json":
        return F.try_parse_json(text)
    if max_length is not None:
        return F.when(F.char_length(text) <= max_length, text)
    return text


def strict_typed(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of ``spec`` from a :func:`text_scan`. Empty fields and the
    ``\\N`` marker are NULL. The first bad record fails the query that
    consumes the result, naming its table."""
    cols, bad = [], F.col(CORRUPT).isNotNull()
    for c in spec.columns:
        text = F.when(F.col(c.name) != NULL_MARKER, F.col(c.name))
        typed = convert(text, c.warehouse, c.max_length)
        cols.append((c.name, typed))
        bad = bad | (text.isNotNull() & typed.isNull())
    message = F.concat(F.lit(f"bad record in {spec.name}: "),
                       F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*spec.column_names))))
    first, rest = cols[0], cols[1:]
    guarded = F.when(bad, F.raise_error(message)).otherwise(first[1]).alias(first[0])
    return raw.select(guarded, *[e.alias(n) for n, e in rest])
