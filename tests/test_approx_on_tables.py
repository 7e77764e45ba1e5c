"""Approximate and model results checked by brute force on the small and odd tables."""

import math
import os

import numpy as np
import pytest

from strata import jobs
from strata.plans import analytics, health


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _groups(spark, folder):
    panel = jobs.silver_panel(spark, folder).toPandas()
    return panel, {k: np.sort(g["Value"].to_numpy(dtype=np.float32)) for k, g in panel.groupby(["Indicator", "Year"])}


def test_median_rank_within_bound(spark, folder):
    _, groups = _groups(spark, folder)
    out = jobs.indicator_year_median_approx(spark, folder).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r.Indicator, r.Year)]
        n = len(values)
        assert r.n_rows == n
        m = np.float32(r.median_value)
        assert m in values
        lo, hi = np.searchsorted(values, m, "left") + 1, np.searchsorted(values, m, "right")
        target_lo, target_hi = math.floor(0.5 * n - 0.01 * n), math.ceil(0.5 * n + 0.01 * n)
        assert hi >= target_lo and lo <= max(target_hi, 1)


def test_distinct_countries_within_five_percent(spark, folder):
    panel, _ = _groups(spark, folder)
    exact = panel.dropna(subset=["Country"]).groupby("Indicator")["Country"].nunique().to_dict()
    for r in jobs.indicator_country_distinct_approx(spark, folder).collect():
        e = exact.get(r.Indicator, 0)
        assert abs(r.approx_countries - e) <= 0.05 * e


def test_clusters_recover_separated_groups(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group, centre in enumerate((0.0, 100.0, 1000.0)):
        for c in range(6):
            for year in range(2000, 2004):
                values = centre + rng.normal(size=len(health.GOLD_MEASURES))
                rows.append((f"G{group}C{c}", year, *map(float, values)))
    cols = ", ".join(["Country string", "Year int"] + [f"{c} double" for c in health.GOLD_MEASURES])
    out = analytics.country_clusters(spark.createDataFrame(rows, cols), k=3).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.Country[:2], set()).add(r.cluster)
    assert all(len(s) == 1 for s in by_group.values())
    assert len({next(iter(s)) for s in by_group.values()}) == 3
