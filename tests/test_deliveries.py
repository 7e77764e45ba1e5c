"""Deliveries over time: files with headers of their own, withdrawn rows, matches across a restart; invented rows throughout."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from strata.plans import timelines
from strata.sources.files import landing_stream
from strata.streaming.monitors import delivery_bursts, matched_deliveries, observations_to_date
from strata.tables import read_table

WDI = "Country_Name string, Country_ISO3 string, Year string, Indicator_Name string, Indicator_Code string, Value string, " \
      "landing_file string, landed_at timestamp"
WHO = "GHO_CODE string, GHO_DISPLAY string, PUBLISHSTATE_CODE string, YEAR_CODE string, COUNTRY_CODE string, SEX_CODE string, " \
      "Numeric string, Display_Value string, landed_at timestamp"


def _at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def _wdi(code, country, year, value, day):
    return ("Norland", country, year, "a text", code, value, f"f{day}", _at(day))


def _write(folder, name, text):
    path = folder.replace("file:", "")
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_deaths_see_only_values_that_had_landed(spark):
    who = spark.createDataFrame([("WHOSIS_000001", "a text", "PUBLISHED", "2005", "QAA", None, value, None, _at(day))
                                 for day, value in ((2, "70"), (2, "72"), (4, "80"), (6, "90"))], WHO)
    wdi = spark.createDataFrame([_wdi("NY.GDP.PCAP.CD", "QAA", "2005", "n/a", 5)], WDI)
    series = '{"1": {"datasetName": "Opioid use disorders", "updatedAt": null, "years": [2005], "entities": [7], "values": [3.5]}}'
    entity = '{"7": {"name": "Norland", "code": "QAA"}}'
    docs = spark.createDataFrame([(entity, series, f"d{day}", _at(day)) for day in (1, 3, 4, 5)],
                                 "entityKey string, variables string, landing_file string, landed_at timestamp")
    rows = timelines.deaths_panel_as_known(who, wdi, docs).orderBy("landed_at").collect()
    assert [(r.Life_Expectancy, r.GDP_Capita, r.Opioids_Deaths) for r in rows] == [(None, None, 3.5), (71.0, None, 3.5), (80.0, None, 3.5), (80.0, 0.0, 3.5)]


LANDED = "Country string, landing_file string, landed_at timestamp"


def test_deliveries_match_once_across_a_restart(spark, scratch):
    parts = [([("QAA", "a1", _at(1)), ("QAA", "a1", _at(1)), (None, "a1", _at(1))], [("QAB", "b1", _at(2))]),
             ([("QAB", "a2", _at(5)), ("QAB", "a3", _at(5, 1))], [("QAA", "b2", _at(4)), ("QAA", "b2", _at(4)), ("QAA", "b3", _at(4, 1)), (None, "b2", _at(4))])]
    for part in parts:
        streams = []
        for name, rows in zip("ab", part):
            frame = spark.createDataFrame(rows, LANDED)
            frame.write.mode("append").parquet(f"{scratch}/{name}")
            streams.append(landing_stream(spark, f"{scratch}/{name}", frame.schema))
        found = matched_deliveries(spark, *streams, ("a", "b"), f"{scratch}/pairs", f"{scratch}/checkpoint")
    assert sorted((r.Country, r.a_file, r.b_file) for r in found.collect()) == [("QAA", "a1", "b2"), ("QAB", "a2", "b1")]


def test_late_rows_join_bursts_and_count_once(spark, scratch):
    for rows in ([("QAA", "f1", _at(1)), ("QAA", "f3", _at(1, 20)), ("QAA", "f4", _at(2, 8))], [("QAA", "f2", _at(1, 10)), ("QAA", "f2", _at(1, 10))], []):
        frame = spark.createDataFrame(rows, LANDED)
        frame.write.mode("append").parquet(f"{scratch}/landing")
        stream = landing_stream(spark, f"{scratch}/landing", frame.schema)
        bursts = delivery_bursts(spark, {"who": stream}, f"{scratch}/state", f"{scratch}/checkpoint")
        seen = observations_to_date(spark, {"who": (stream, ["Country", "landing_file"])}, f"{scratch}/sketches", f"{scratch}/checkpoint2")
    assert sorted((r.first_landed.hour, r.files, r.rows) for r in bursts.collect()) == [(0, 3, 4), (8, 1, 1)]
    assert sorted((r.day.day, r.day_observations, r.observations_to_date) for r in seen.collect()) == [(1, 3, 3), (2, 1, 4)]
