"""Incremental loads and stream monitors on small landing folders written by the tests."""

import datetime as dt

from pyspark.sql import types as T

from strata import jobs
from strata.sources.files import landing_stream
from strata.streaming import monitors
from strata.tables import read_table

LANDING = T.StructType(
    [
        T.StructField("GHO_CODE", T.StringType()),
        T.StructField("COUNTRY_CODE", T.StringType()),
        T.StructField("Numeric", T.StringType()),
        T.StructField("landing_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def _land(spark, folder, name, rows, day):
    ts = dt.datetime(2026, 1, day, 12, 0)
    data = [(g, c, n, name, ts) for g, c, n in rows]
    spark.createDataFrame(data, LANDING).coalesce(1).write.mode("append").parquet(folder)


def test_resent_keys_across_batches(spark, scratch):
    folder = f"{scratch}/landing"
    _land(spark, folder, "f1", [("A", "X", "1"), ("A", "X", "1"), ("B", None, "2")], 1)
    _land(spark, folder, "f2", [("A", "X", "3"), ("B", None, "2"), ("C", "Z", "1")], 2)
    stream = landing_stream(spark, folder, LANDING, max_files_per_trigger=1)
    out = monitors.resent_keys_by_day(spark, stream, ["GHO_CODE", "COUNTRY_CODE"], f"{scratch}/state", f"{scratch}/ck")
    got = sorted((str(r.day), r.rows, r.new_rows, r.resent_rows) for r in out.collect())
    assert got == [("2026-01-01", 3, 3, 0), ("2026-01-02", 3, 1, 2)]
    # a restart with nothing new changes nothing
    again = monitors.resent_keys_by_day(spark, landing_stream(spark, folder, LANDING, max_files_per_trigger=1),
                                        ["GHO_CODE", "COUNTRY_CODE"], f"{scratch}/state", f"{scratch}/ck")
    assert sorted((str(r.day), r.rows, r.new_rows, r.resent_rows) for r in again.collect()) == got


def test_first_deliveries_and_arrivals(spark, scratch):
    folder = f"{scratch}/landing"
    _land(spark, folder, "f1", [("A", "X", "1"), ("A", "X", "1")], 1)
    _land(spark, folder, "f2", [("A", "X", "1"), ("B", None, "2"), ("B", None, "2")], 3)
    stream = landing_stream(spark, folder, LANDING, max_files_per_trigger=1)
    out = monitors.first_deliveries(spark, stream, ["GHO_CODE", "COUNTRY_CODE", "Numeric"], f"{scratch}/out", f"{scratch}/ck")
    got = sorted((r.GHO_CODE, r.COUNTRY_CODE, r.landing_file) for r in out.collect())
    assert got == [("A", "X", "f1"), ("B", None, "f2")]
    arrivals = monitors.arrivals_by_day(spark, {"who": landing_stream(spark, folder, LANDING)}, f"{scratch}/a", f"{scratch}/ack")
    assert sorted((r.feed, str(r.day), r.files, r.rows) for r in arrivals.collect()) == [
        ("who", "2026-01-01", 1, 2),
        ("who", "2026-01-03", 1, 3),
    ]


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    import os

    from strata.streaming.ingest import stream_upsert

    folder = f"{scratch}/landing"
    _land(spark, folder, "f1", [("A", "X", "1")], 1)
    calls = []
    checkpoint = f"{scratch}/ck"
    stream_upsert(landing_stream(spark, folder, LANDING), checkpoint, lambda b, i: calls.append(i))
    # Lose the commit of batch 0, as a crash after the handler but before the commit would.
    commits = f"{checkpoint.replace('file:', '')}/commits"
    for name in ("0", ".0.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    stream_upsert(landing_stream(spark, folder, LANDING), checkpoint, lambda b, i: calls.append(i))
    assert calls == [0]


def _tables_of_many_files(spark, folder):
    rows = [(f"f{hour}", dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)) for hour in (1, 1, 2, 20)]
    for name in jobs.LANDING_TABLES.values():
        spark.createDataFrame(rows, "landing_file string, landed_at timestamp").repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_arrivals_of_tables_that_are_folders(spark, scratch):
    _tables_of_many_files(spark, scratch)
    found = jobs.arrivals_by_day(spark, scratch).collect()
    assert sorted((r.feed, r.files, r.rows) for r in found) == [("overdoses", 3, 4), ("wdi", 3, 4), ("who", 3, 4)]


def test_bursts_of_tables_that_are_folders(spark, scratch):
    _tables_of_many_files(spark, scratch)
    found = jobs.delivery_bursts(spark, scratch).collect()
    expected = [(feed, *sizes) for feed in ("overdoses", "wdi", "who") for sizes in ((1, 1), (2, 3))]
    assert sorted((r.feed, r.files, r.rows) for r in found) == expected
