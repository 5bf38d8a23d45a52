"""Writers for result tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_folder


def write_table(df: DataFrame, name: str, partition_by=None, sort_within=None) -> str:
    """Write ``df`` as Parquet under a fresh run folder and return the path."""
    path = run_folder(df.sparkSession, name)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_read(df: DataFrame, name: str, **kw) -> DataFrame:
    path = write_table(df, name, **kw)
    return df.sparkSession.read.parquet(path)


def decimal_comma_text(c):
    """A double as plain decimal text with a comma as the decimal point.

    Casting through a decimal whose scale suits the value's size avoids exponent
    notation and keeps 16 digits; trailing zeros are trimmed.  Only values from
    1e37 on or closer to 0 than 1e-21 keep an exponent.  Null becomes the empty string.
    """
    size = F.abs(F.col(c))

    def plain(scale: int):
        return F.col(c).try_cast(T.DecimalType(38, scale)).cast("string")

    whole = (F.when((size == 0) | (size >= 1) & (size < 1e21), plain(16)).when((size >= 1e-21) & (size < 1), plain(37))
             .when((size >= 1e21) & (size < 1e37), plain(0)))
    text = F.regexp_replace(F.regexp_replace(whole, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(F.translate(F.coalesce(text, F.col(c).cast("string")), ".", ","), F.lit(""))


def plain_text(c):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def as_result_text(df: DataFrame) -> DataFrame:
    """Every column as result-file text: ISO dates, plain integers, decimal-comma doubles."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(decimal_comma_text(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.coalesce(F.date_format(f.name, "yyyy-MM-dd"), F.lit("")).alias(f.name))
        else:
            cols.append(plain_text(f.name).alias(f.name))
    return df.select(*cols)


def write_result_files(text: DataFrame, path: str, split_by: str | None = None) -> None:
    """Semicolon-separated files with a header, in one folder per value of ``split_by`` if given.

    The split column stays in the rows as well, so each file keeps the full
    column order.
    """
    if split_by:
        text = text.withColumn("_part", F.col(split_by)).repartition("_part")
    writer = text.write.partitionBy("_part") if split_by else text.write
    writer.option("sep", ";").option("header", True).option("quote", "").option("emptyValue", "").csv(path)


def read_result_files(spark: SparkSession, path: str, schema: T.StructType, split_by: str, containing: str = "") -> DataFrame:
    """Read back what ``write_result_files`` wrote in one folder per value of ``split_by``.

    Only folders with ``containing`` in their name, in any case, are read, and
    ``split_by`` comes from that name.  An empty field is null.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField("_part", T.StringType())])
    rows = spark.read.schema(text).option("sep", ";").option("header", True).option("quote", "").option("nullValue", "").csv(path)

    def typed(field: T.StructField):
        if field.name == split_by:
            return F.col("_part").alias(field.name)
        value = F.translate(field.name, ",", ".") if isinstance(field.dataType, T.DoubleType) else F.col(field.name)
        return value.cast(field.dataType).alias(field.name)

    return rows.where(F.lower("_part").contains(containing.lower())).select(*map(typed, schema))
