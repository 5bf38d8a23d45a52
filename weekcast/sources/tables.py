"""Input tables with explicit schemas.

Each input can be read from Parquet (the default) or from headed CSV.  The
schemas are fixed, so a changed upstream file fails loudly instead of being
re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("Store", T.LongType()),
        T.StructField("Dept", T.IntegerType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Weekly_Sales", T.DoubleType()),
        T.StructField("IsHoliday", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COVARIATES_SCHEMA = T.StructType(
    [
        T.StructField("Store", T.LongType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Temperature", T.DoubleType()),
        T.StructField("Fuel_Price", T.DoubleType()),
        T.StructField("MarkDown1", T.DoubleType()),
        T.StructField("MarkDown2", T.DoubleType()),
        T.StructField("MarkDown3", T.DoubleType()),
        T.StructField("MarkDown4", T.DoubleType()),
        T.StructField("MarkDown5", T.DoubleType()),
        T.StructField("CPI", T.DoubleType()),
        T.StructField("Unemployment", T.DoubleType()),
        T.StructField("IsHoliday", T.BooleanType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("Store", T.LongType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Size", T.IntegerType()),
    ]
)

FORECAST_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("Round_Date", T.DateType()),
        T.StructField("Horizon", T.IntegerType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Store", T.LongType()),
        T.StructField("Weekly_Sales", T.DoubleType()),
        T.StructField("Predictions", T.DoubleType()),
        T.StructField("CV_Score_Mean", T.DoubleType()),
        T.StructField("CV_StdDev_Mean", T.DoubleType()),
        T.StructField("Tuning_Time", T.DoubleType()),
        T.StructField("Iterations_Done", T.IntegerType()),
    ]
)

SCHEMAS = {
    "dept_sales": SALES_SCHEMA,
    "store_covariates": COVARIATES_SCHEMA,
    "store_master": STORES_SCHEMA,
    "forecast_runs": FORECAST_RUNS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from ``data_dir`` with its fixed schema.

    Parquet files are read by column name, so only the needed columns reach the
    scan; CSV files must carry a header, and ``NA`` or an empty field is null.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    elif fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "NA")
            .option("mode", "FAILFAST")
            .csv(f"{data_dir}/{name}.csv")
        )
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return df


def read_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet"):
    """The three panel inputs: sales, covariates and the store master."""
    return (
        read_table(spark, data_dir, "dept_sales", fmt),
        read_table(spark, data_dir, "store_covariates", fmt),
        read_table(spark, data_dir, "store_master", fmt),
    )


def read_forecast_runs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Logged store-level forecast runs, exact re-exports removed."""
    return read_table(spark, data_dir, "forecast_runs", fmt).dropDuplicates()
