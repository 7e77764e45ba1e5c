"""Loads that fail part-way and are run again; invented rows throughout."""

import pytest

from strata.plans import analytics, health
from strata.tables import read_table, upsert


def test_one_country_is_its_own_cluster(spark):
    columns = ", ".join(f"`{c}` double" for c in health.GOLD_MEASURES)
    gold = spark.createDataFrame([("Norland", *[1.0] * len(health.GOLD_MEASURES))], f"Country string, {columns}")
    assert [tuple(r) for r in analytics.country_clusters(gold).collect()] == [("Norland", 0, 1)]
