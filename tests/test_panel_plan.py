"""How the panel's work is split: small partitions, and each date text parsed once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcast.operators import hierarchy, panel
from weekcast.plans import jobs
from weekcast.session import work_root
from weekcast.sources.tables import COVARIATES_SCHEMA, SALES_SCHEMA, STORES_SCHEMA
from weekcast.spec import LEVEL_LEAF, LEVEL_STORE, LEVEL_TOTAL


def _sales(spark, dates):
    landed = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(1, n, date, 10.0, False, landed) for n, date in enumerate(dates)], SALES_SCHEMA)


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_panel_partitions_are_not_merged(spark, no_broadcast):
    covariates = spark.createDataFrame([(1, "05/01/2024") + (1.0,) * 9 + (False,)], COVARIATES_SCHEMA)
    stores = spark.createDataFrame([(1, "A", 100)], STORES_SCHEMA)
    built = panel.build_panel(_sales(spark, ["05/01/2024"] * 20), covariates, stores)
    assert built.count() == 20
    assert built.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sales_dates_are_parsed_once(spark):
    found = panel.valid_sales(_sales(spark, ["05/01/2024", "\t 5/1/2024 \x0b\n", "06/01/2024", "2024-01-05", "31/02/2024", ""]))
    assert [(r.Dept, r.Date) for r in found.orderBy("Dept").collect()] == [(0, dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 5))]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("d/M/yyyy") == 1


def test_sums_per_leaf_keep_their_partitions(spark):
    days = [dt.date(2024, 1, 5), dt.date(2024, 1, 12)]
    rows = spark.createDataFrame([(1, n, day, 10.0, f"1_{n}") for n in range(20) for day in days],
                                 "Store long, Dept int, Date date, Weekly_Sales double, key_Store_Dept string")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert panel.densify_panel(rows).rdd.getNumPartitions() == parts
    leaves = hierarchy.aggregate_hierarchy(rows).where(F.col("level") == LEVEL_LEAF)
    assert leaves.rdd.getNumPartitions() >= parts


@pytest.mark.parametrize("job", [jobs.overlay_base_forecasts, jobs.reconcile_bottom_up, jobs.reconcile_middle_out,
                                 jobs.reconcile_mint_ols, jobs.reconcile_mint_wls, jobs.reconcile_top_down])
def test_reconciling_reads_written_base_forecasts(spark, sf001, job):
    read = job(spark, sf001).inputFiles()
    assert any("/base_forecasts/" in file for file in read)
    assert not any("dept_sales" in file for file in read)


def test_exploration_reports_read_the_key_series_alone(spark, sf001):
    jobs.explore_series(spark, sf001)
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{work_root(spark)}/runs/key_series")
    assert sorted(r.level for r in written.select("unique_id", "level").distinct().collect()) == [LEVEL_TOTAL, LEVEL_STORE, LEVEL_LEAF]
