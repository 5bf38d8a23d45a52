"""Aggregate expressions for correlation and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .scalar import col


def pearson(x, y) -> Column:
    """Pearson r over rows where both sides are present.

    Null with fewer than two pairs or when either side is constant there.  The
    built-in ``corr`` is avoided because it raises on a constant column.
    """
    x, y = col(x), col(y)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pair_count(x, y) -> Column:
    return F.regr_count(col(y), col(x))


def wmape(y, yhat) -> Column:
    """Weighted absolute percentage error: sum |y - yhat| / sum |y|."""
    return F.try_divide(F.sum(F.abs(col(y) - col(yhat))), F.sum(F.abs(col(y))))


def rmse_thousands(y, yhat) -> Column:
    """Root mean squared error, in thousands."""
    return F.sqrt(F.avg(F.pow(col(y) - col(yhat), 2))) / 1000.0


def row_accuracy(y, yhat) -> Column:
    """1 - |y - yhat| / y per row; null when y is 0 or either side is null."""
    return 1.0 - F.try_divide(F.abs(col(y) - col(yhat)), col(y))
