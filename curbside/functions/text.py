"""Text cleaning used by the dimensions and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_underscores(c: Column | str) -> Column:
    """Remove every underscore (regular-expression form, lake rules)."""
    return F.regexp_replace(_col(c), "_", "")


def strip_underscores_literal(c: Column | str) -> Column:
    """Remove every underscore by literal match (warehouse rules)."""
    return F.replace(_col(c), F.lit("_"), F.lit(""))


def collapse_whitespace(c: Column | str) -> Column:
    r"""Turn each run of ASCII whitespace (space, \t, \n, \r, \f, \v) into one
    space. No trimming; no-break and other Unicode spaces are left alone."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def join_name_skip_nulls(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, NULL parts skipped; two NULL
    parts give the empty string."""
    return F.concat_ws(" ", _col(first), _col(last))


def join_name_strict(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalize_channel(c: Column | str) -> Column:
    """Ordering channel trimmed and lower-cased (NULL stays NULL)."""
    return F.lower(F.trim(_col(c)))


def normalize_code(c: Column | str) -> Column:
    """Currency or country code trimmed of whitespace and upper-cased."""
    return F.upper(strip_space(c))


def normalize_gender(c: Column | str) -> Column:
    """Gender trimmed and lower-cased, single letters spelt out, NULL as
    'unknown'."""
    g = F.lower(F.trim(_col(c)))
    return (F.when(g.isNull(), F.lit("unknown"))
            .when(g == "m", F.lit("male"))
            .when(g == "f", F.lit("female"))
            .otherwise(g))


def strip_space(c: Column | str) -> Column:
    r"""Remove leading and trailing ASCII whitespace (space, \t, \n, \r, \f, \v)."""
    return F.regexp_replace(_col(c), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
