"""Scalar column expressions: dates, codes, keys and clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c) -> Column:
    """Day-first ``d/M/yyyy`` text, trimmed; null when it does not read as a calendar date."""
    return F.try_to_date(F.btrim(col(c), F.lit(" \t\n\x0b\f\r")), "d/M/yyyy")


def is_friday(d) -> Column:
    return F.dayofweek(col(d)) == 6


def store_type_code(t) -> Column:
    """Store format as a number: A is 3, B is 2, anything else (null, unknown) is 1."""
    norm = F.upper(F.trim(col(t)))
    return F.when(norm == "A", 3.0).when(norm == "B", 2.0).otherwise(1.0)


def holiday_flag(c) -> Column:
    """True becomes 1.0, anything else 0.0."""
    return F.when(col(c), 1.0).otherwise(0.0)


def series_key(store, dept) -> Column:
    """Leaf key ``<Store>_<Dept>``."""
    return F.concat_ws("_", col(store).cast("string"), col(dept).cast("string"))


def clip_negative(c) -> Column:
    """Negative values become 0; null stays null."""
    return F.when(col(c) < 0, F.lit(0.0)).otherwise(col(c))


def store_path(store) -> Column:
    return F.concat(F.lit("Total/"), col(store).cast("string"))


def leaf_path(store, key) -> Column:
    return F.concat(F.lit("Total/"), col(store).cast("string"), F.lit("/"), col(key))


def path_store(unique_id) -> Column:
    """The store number of a store or leaf path."""
    return F.get(F.split(col(unique_id), "/"), 1).cast("bigint")
