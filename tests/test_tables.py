"""Table creation, registration and replacement."""

import os

from pyspark.sql import types as T

from strata.tables import TableSpec, create_if_absent, read_table, register_table, replace_table


def test_empty_table_exists_and_is_listed(spark, scratch):
    spec = TableSpec("empty_ids", f"{scratch}/bronze/empty_ids", T.StructType([T.StructField("id", T.IntegerType())]))
    create_if_absent(spark, spec)
    assert os.path.isdir(spec.path.replace("file:", ""))
    assert read_table(spark, spec).count() == 0
    register_table(spark, "t_tables", spec)
    assert "empty_ids" in [t.name for t in spark.catalog.listTables("t_tables")]
    assert spark.table("t_tables.empty_ids").columns == ["id"]
    # creating again leaves the existing table alone
    replace_table(spark, spec, spark.createDataFrame([(1,), (2,)], spec.schema))
    create_if_absent(spark, spec)
    assert read_table(spark, spec).count() == 2


def test_partitioned_registration_shows_all_rows(spark, scratch):
    schema = T.StructType([T.StructField("v", T.StringType()), T.StructField("Year", T.IntegerType())])
    spec = TableSpec("by_year", f"{scratch}/silver/by_year", schema, partition_by=("Year",))
    replace_table(spark, spec, spark.createDataFrame([("a", 2000), ("b", 2001), ("c", None)], schema))
    register_table(spark, "t_tables2", spec)
    assert spark.table("t_tables2.by_year").count() == 3
    assert sorted(r.v for r in read_table(spark, spec).collect()) == ["a", "b", "c"]
