"""Errors of logged forecasts in a lasting table that is revised as sales land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import versioned

FORECAST = ["run_name", "model", "Store", "Horizon", "Date", "Predictions"]


def revise_errors(errors: DataFrame, path: str) -> DataFrame:
    """Bring the table at ``path`` in line with the present ``errors`` and return its rows.

    Only forecasts whose actual changed since the last run are merged, with the
    time of their revision (``revised_at``).  A forecast whose store-week no longer has sales keeps its row
    with a null error, which is not returned.  Running again after a stop changes nothing more.
    """
    spark = errors.sparkSession
    done = versioned.versions(spark, path)
    changed = errors
    if done:
        known = versioned.read_version(spark, path, done[-1])
        withdrawn = known.where("actual is not null").select(*FORECAST).subtract(errors.select(*FORECAST))
        changed = errors.subtract(known.select(*errors.columns)).unionByName(withdrawn, allowMissingColumns=True)
    if done and changed.isEmpty():
        table = known
    else:
        table = versioned.merge_latest(changed.withColumn("revised_at", F.current_timestamp()), path, FORECAST, "revised_at")
    return table.where("actual is not null").select(*errors.columns)
