"""Keyed merges: the SQL MERGE cases, replace-keys, schema evolution and a list-based model."""

import glob

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from strata.operators import DuplicateSourceKeys, merge_rows, replace_keys_rows
from strata.tables import TableSpec, read_table, upsert

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (str(r[0]), str(r[1])))


def _merge(spark, target, source):
    return _rows(merge_rows(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA), ["k"]))


@pytest.mark.parametrize(
    "target,source,expected",
    [
        ([], [("a", 1), ("a", 2)], [("a", 1), ("a", 2)]),
        ([("a", 1), ("b", 2)], [("a", 9), ("c", 3)], [("a", 9), ("b", 2), ("c", 3)]),
        ([("a", 1)], [("a", None)], [("a", None)]),
        ([("a", 1), ("a", 2)], [("a", 9)], [("a", 9), ("a", 9)]),
        ([(None, 1)], [(None, 2)], [(None, 1), (None, 2)]),
        ([("a", 1)], [], [("a", 1)]),
    ],
)
def test_merge_cases(spark, target, source, expected):
    assert _merge(spark, target, source) == sorted(expected, key=lambda r: (str(r[0]), str(r[1])))


def test_merge_ambiguous_raises(spark):
    with pytest.raises(DuplicateSourceKeys):
        _merge(spark, [("a", 1)], [("a", 8), ("a", 9)])


def test_replace_keys(spark):
    t = spark.createDataFrame([("a", 1), (None, 5), ("b", 2), ("b", 3)], SCHEMA)
    s = spark.createDataFrame([("a", 8), ("a", 9), (None, 6)], SCHEMA)
    expected = [("a", 8), ("a", 9), ("b", 2), ("b", 3), (None, 5), (None, 6)]
    assert _rows(replace_keys_rows(t, s, ["k"])) == sorted(expected, key=lambda r: (str(r[0]), str(r[1])))


def _model(target, source):
    out = []
    for t in target:
        hits = [s for s in source if t[0] is not None and s[0] == t[0]]
        if len(hits) > 1:
            return None
        out.append(hits[0] if hits else t)
    out += [s for s in source if s[0] is None or all(t[0] != s[0] for t in target)]
    return sorted(out, key=lambda r: (str(r[0]), str(r[1])))


keys = st.sampled_from(["a", "b", "c", None])
rows = st.lists(st.tuples(keys, st.integers(0, 3) | st.none()), max_size=5)


@settings(max_examples=25, deadline=None)
@given(target=rows, source=rows)
def test_merge_matches_list_model(spark, target, source):
    expected = _model(target, source)
    if expected is None:
        with pytest.raises(DuplicateSourceKeys):
            _merge(spark, target, source)
    else:
        assert _merge(spark, target, source) == expected


@settings(max_examples=10, deadline=None)
@given(target=rows)
def test_merge_with_itself_on_unique_keys_changes_nothing(spark, target):
    seen, unique = set(), []
    for r in target:
        if r[0] is not None and r[0] not in seen:
            seen.add(r[0])
            unique.append(r)
    assert _merge(spark, unique, unique) == sorted(unique, key=lambda r: (str(r[0]), str(r[1])))


PANEL = T.StructType(
    [
        T.StructField("Indicator", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Value", T.FloatType()),
    ]
)


def _files(path, year):
    return sorted(glob.glob(f"{path.replace('file:', '')}/Year={year}/*.parquet"))


def test_partitioned_upsert_rewrites_only_touched_years(spark, scratch):
    spec = TableSpec("panel", f"{scratch}/panel", PANEL, keys=("Indicator", "Year", "Country"), partition_by=("Year",))
    upsert(spark, spec, spark.createDataFrame([("I", "A", 2000, 1.0), ("I", "A", 2001, 2.0)], PANEL))
    before = _files(spec.path, 2000)
    upsert(spark, spec, spark.createDataFrame([("I", "A", 2001, 5.0), ("I", "B", 2001, 6.0)], PANEL))
    assert _files(spec.path, 2000) == before
    got = sorted(tuple(r) for r in read_table(spark, spec).collect())
    assert got == [("I", "A", 2000, 1.0), ("I", "A", 2001, 5.0), ("I", "B", 2001, 6.0)]


def test_failed_upsert_leaves_table(spark, scratch):
    spec = TableSpec("panel", f"{scratch}/panel", PANEL, keys=("Indicator", "Year", "Country"), partition_by=("Year",))
    upsert(spark, spec, spark.createDataFrame([("I", "A", 2000, 1.0)], PANEL))
    with pytest.raises(DuplicateSourceKeys):
        upsert(spark, spec, spark.createDataFrame([("I", "A", 2000, 8.0), ("I", "A", 2000, 9.0)], PANEL))
    assert [tuple(r) for r in read_table(spark, spec).collect()] == [("I", "A", 2000, 1.0)]


def test_unpartitioned_upsert_and_evolution(spark, scratch):
    spec = TableSpec("d", f"{scratch}/d", SCHEMA, keys=("k",))
    upsert(spark, spec, spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))
    wider = spark.createDataFrame([("a", 9, "x"), ("c", 3, "y")], "k string, v int, note string")
    with pytest.raises(ValueError):
        upsert(spark, spec, wider)
    upsert(spark, spec, wider, evolve=True)
    assert read_table(spark, spec).columns == ["k", "v"]
    got = sorted(tuple(r) for r in read_table(spark, spec, merge_schema=True).collect())
    assert got == [("a", 9, "x"), ("b", 2, None), ("c", 3, "y")]


def test_wider_source_types_keep_declared_types(spark, scratch):
    spec = TableSpec("panel", f"{scratch}/panel", PANEL, keys=("Indicator", "Year", "Country"), partition_by=("Year",))
    wide = "Indicator string, Country string, Year long, Value double"
    upsert(spark, spec, spark.createDataFrame([("I", "A", 2000, 1.5)], wide))
    upsert(spark, spec, spark.createDataFrame([("I", "A", 2000, 2.5), ("I", "B", 2000, 3.5)], wide))
    df = read_table(spark, spec)
    assert dict(df.dtypes)["Value"] == "float" and dict(df.dtypes)["Year"] == "int"
    assert sorted(tuple(r) for r in df.collect()) == [("I", "A", 2000, 2.5), ("I", "B", 2000, 3.5)]
