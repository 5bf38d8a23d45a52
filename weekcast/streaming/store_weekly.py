"""Store-week sales totals maintained from the sales feed read as a stream.

Each micro-batch appends its department-weeks, in their latest version, to a
table, and readers take the version landed last.  A late row or a correction so
replaces the earlier one, a micro-batch that is written again after a stop
changes nothing, and the stream itself keeps no state that grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.panel import valid_sales
from ..sources.tables import SALES_SCHEMA


def latest_versions(rows: DataFrame) -> DataFrame:
    """The version of each department-week that was loaded last."""
    latest = rows.groupBy("Store", "Dept", "Date").agg(F.max(F.struct("loaded_at", "Weekly_Sales")).alias("r"))
    return latest.select("Store", "Dept", "Date", "r.Weekly_Sales", "r.loaded_at")


def read_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current store-week totals over the department-weeks written so far."""
    return latest_versions(spark.read.parquet(table_path)).groupBy("Store", "Date").agg(
        F.sum("Weekly_Sales").alias("Weekly_Sales"), F.count("*").alias("n_depts"), F.max("loaded_at").alias("last_loaded_at"))


def run_store_weekly_stream(spark: SparkSession, source: str, checkpoint: str, table_path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the sales files under ``source`` that are new since the last run and return the current totals.

    ``source`` is a folder of Parquet files or a pattern of file and folder names,
    read in order of arrival; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = valid_sales(reader.parquet(source)).select("Store", "Dept", "Date", "Weekly_Sales", "loaded_at")

    def append(batch: DataFrame, batch_id: int) -> None:
        latest_versions(batch).write.mode("append").parquet(table_path)

    query = (landed.writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_totals(spark, table_path)
