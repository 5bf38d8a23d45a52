"""Points at which a plan's result is written and read back, or split anew."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work root and read it back.

    This cuts the lineage, so expensive inputs (fitted forecasts, the panel)
    are computed once and survive the loss of an executor.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def split_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many partitions as the session sets for shuffles, which are not merged.

    Partitions merged by their compressed bytes would hold many millions of short
    rows, and so would the hash tables of sums over them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
