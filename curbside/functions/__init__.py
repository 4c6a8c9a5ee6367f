"""Column expressions shared by the transforms and reports.

Every function here returns a :class:`pyspark.sql.Column` built from
built-in Spark functions, so the expressions stay inside whole-stage code
generation and never call back into Python per row.
"""
from curbside.functions.text import (
    collapse_whitespace,
    join_name_skip_nulls,
    join_name_strict,
    normalize_channel,
    normalize_code,
    normalize_gender,
    strip_underscores,
    strip_underscores_literal,
)
from curbside.functions.timestamps import month_start, parse_order_time

__all__ = [
    
    "collapse_whitespace", "join_name_skip_nulls", "join_name_strict",
    "normalize_channel", "normalize_code", "normalize_gender",
    "strip_underscores", "strip_underscores_literal",
    "month_start", "parse_order_time",
]
