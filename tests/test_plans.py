"""Physical plans: cleaning stays narrow and in the JVM, filters reach the scan, pivots shuffle once."""

import contextlib
import io
import os

from strata import jobs
from strata.plans import health


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        return buf.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_cleaning_has_no_shuffle_and_no_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (jobs.who_silver_rows(spark, folder), jobs.wdi_silver_rows(spark, folder)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.who_silver_rows(spark, folder))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for predicate in ("Not(StringStartsWith(GHO_CODE,#))", "Not(EqualTo(GHO_CODE,WHOSIS_000015))",
                      "EqualTo(PUBLISHSTATE_CODE,PUBLISHED)", "Or(IsNull(SEX_CODE),EqualTo(SEX_CODE,BTSX))"):
        assert predicate in pushed
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "Comments" not in scan and "GHO_URL" not in scan


def test_wide_panel_shuffles_partial_averages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(health.gold_health_indicators(jobs.who_silver_rows(spark, folder)))
    # Once per (key, indicator), already partly averaged, and once more to spread the averages.
    assert plan.count("Exchange hashpartitioning") == 2 and "partial_avg" in plan


def test_deaths_cells_are_shuffled_once_before_the_entity_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cells = health.death_cells(jobs.landing_table(spark, folder, "overdoses"))
    plan = _plan(health.deaths_by_entity_year(cells))
    assert plan.count("Exchange hashpartitioning") == 1


def test_upsert_reads_only_touched_years(spark, scratch):
    from pyspark.sql import types as T

    from strata import tables

    schema = health.PANEL_SCHEMA
    spec = tables.TableSpec("p", f"{scratch}/p", schema, keys=health.PANEL_KEYS, partition_by=("Year",))
    tables.upsert(spark, spec, spark.createDataFrame([("I", "A", y, 1.0) for y in range(2000, 2010)], schema))
    source = spark.createDataFrame([("I", "A", 2003, 2.0)], schema)
    target = tables._aligned(tables._stored(spark, spec), spec).where(
        tables._partition_filter(tables._touched(source, spec), spec)
    )
    plan = _plan(target)
    assert "PartitionFilters: [isnotnull(Year" in plan and "(Year#" in plan
    assert isinstance(schema["Year"].dataType, T.IntegerType)


def test_partitioned_write_makes_one_file_per_year(spark, scratch):
    import glob

    from strata import tables

    schema = health.PANEL_SCHEMA
    spec = tables.TableSpec("p", f"{scratch}/p", schema, keys=health.PANEL_KEYS, partition_by=("Year",))
    rows = [("I", f"C{c}", y, float(c)) for c in range(200) for y in range(2000, 2005)]
    tables.upsert(spark, spec, spark.createDataFrame(rows, schema).repartition(8))
    tables.upsert(spark, spec, spark.createDataFrame([("J", "C1", y, 1.0) for y in range(2000, 2005)], schema))
    root = spec.path.replace("file:", "")
    for y in range(2000, 2005):
        assert len(glob.glob(f"{root}/Year={y}/*.parquet")) == 1
    assert tables.read_table(spark, spec).count() == 1005
