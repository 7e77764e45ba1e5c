"""Generic frame operators on small invented frames."""

from pyspark.sql import functions as F

from strata.operators import (
    distinct_rows,
    explode_map,
    fill_numeric_nulls,
    latest_per_key,
    lookup_join,
    panel_join,
    pivot_avg,
    pivot_first,
    preview,
    project_rename,
    row_count,
    sort_rows,
    sql_over_views,
    top_k,
    zip_explode,
)
from strata.operators.columns import stamp_ingestion_date


def test_projection_with_dotted_names(spark):
    df = spark.createDataFrame([(1.0, "a")], "`NY.GDP.PCAP.CD` double, `my col` string")
    out = project_rename(df, {"GDP_Capita": "NY.GDP.PCAP.CD", "label": "my col", "twice": F.col("`NY.GDP.PCAP.CD`") * 2})
    assert out.columns == ["GDP_Capita", "label", "twice"] and out.first() == (1.0, "a", 2.0)


def test_fill_numeric_nulls_keeps_strings(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "a int, b double, c string")
    assert tuple(fill_numeric_nulls(df).first()) == (0, 0.0, None)


def test_stamp_date(spark):
    df = stamp_ingestion_date(spark.range(1), "2026-03-04")
    assert str(df.first().ingestion_date) == "2026-03-04"


def test_joins(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "id long, v int")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "id long, name string")
    assert sorted(tuple(r) for r in lookup_join(facts, dim, "id").collect()) == [(10, "a"), (10, "b")]
    left = spark.createDataFrame([("X", 2000), ("Y", 2001)], "Country string, Year int")
    right = spark.createDataFrame([("X", 2000, 5.0)], "Country_Code string, Year int, d double")
    out = panel_join(left, right, [("Country", "Country_Code"), ("Year", "Year")]).select("_l.Country", "d").collect()
    assert sorted((r.Country, r.d) for r in out) == [("X", 5.0), ("Y", None)]


def test_pivots(spark):
    df = spark.createDataFrame([("X", "b", 1.0), ("X", "b", 3.0), ("X", "a", 5.0), ("Y", "a", 1.0)], "k string, n string, v double")
    wide = {r.k: (r.a, r.b) for r in pivot_avg(df, ["k"], "n", "v").collect()}
    assert wide == {"X": (5.0, 2.0), "Y": (1.0, None)}
    fixed = pivot_avg(df, ["k"], "n", "v", values=["b", "z"])
    assert fixed.columns == ["k", "b", "z"]
    one = spark.createDataFrame([("X", "a", 1.0), ("X", "b", 2.0)], "k string, n string, v double")
    assert tuple(pivot_first(one, ["k"], "n", "v", values=["a", "b"]).first()) == ("X", 1.0, 2.0)


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("k", None, 9.0), ("k", 2, None), ("k", 2, 1.0), ("j", None, None), ("j", None, 3.0)], "key string, t int, v double"
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["key"], ["t", "v"]).collect())
    assert got == [("j", None, 3.0), ("k", 2, 1.0)]


def test_distinct_sort_limits_and_sql(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (2, "b"), (None, "c")], "n int, s string")
    assert row_count(distinct_rows(df)) == 3 and row_count(distinct_rows(df, ["n"])) == 3
    assert [r.n for r in sort_rows(df, "n").collect()] == [None, 1, 2, 2]
    assert preview(df, 2).count() == 2 and preview(df, 10).count() == 4
    assert [r.n for r in top_k(df, ["n"], 2).collect()] == [None, 1]
    out = sql_over_views(spark, {"t": df}, "SELECT s, count(*) AS c FROM (SELECT * FROM t) GROUP BY s ORDER BY s")
    assert [tuple(r) for r in out.collect()] == [("a", 1), ("b", 2), ("c", 1)]


def test_nested(spark):
    df = spark.createDataFrame([({"1": ("A", "X")},), ({},), (None,)], "m map<string, struct<name:string, code:string>>")
    assert [tuple(r) for r in explode_map(df, "m").collect()] == [("1", "A", "X")]
    arr = spark.createDataFrame([([1, 2, 3], ["a", "b"]), (None, ["c"])], "x array<int>, y array<string>")
    assert [tuple(r) for r in zip_explode(arr, "x", "y").collect()] == [(1, "a"), (2, "b"), (3, None)]


def test_pivot_has_one_plan_for_any_number_of_values(spark):
    rows = [("X", f"c{i:03d}", float(i)) for i in range(100)] + [("X", "c000", 3.0), ("Y", "c050", 1.0)]
    df = spark.createDataFrame(rows, "k string, n string, v double")
    wide = pivot_avg(df, ["k"], "n", "v")
    assert len(wide.columns) == 101
    plans = [d._jdf.queryExecution().executedPlan().toString() for d in (wide, pivot_avg(df, ["k"], "n", "v", ["c000", "c001"]))]
    assert plans[0].count("Aggregate") == plans[1].count("Aggregate") and plans[0].count("Exchange") == plans[1].count("Exchange")
    x = [r for r in wide.collect() if r.k == "X"][0]
    assert x["c000"] == 1.5 and x["c099"] == 99.0
    y = [r for r in wide.collect() if r.k == "Y"][0]
    assert y["c050"] == 1.0 and y["c000"] is None
