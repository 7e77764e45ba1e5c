"""Analyses checked against brute-force computations on small invented panels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import analytics, health

PANEL = "Indicator string, Country string, Year int, Value float"


def test_gap_fill_interpolates_inner_years(spark):
    df = spark.createDataFrame([("I", "A", 2000, 1.0), ("I", "A", 2003, 4.0), ("I", "A", 2003, 6.0), ("I", "B", 2001, 0.0), ("I", None, 2002, 9.0)], PANEL)
    got = sorted(tuple(r) for r in analytics.indicator_gap_fill(df).collect())
    expected = [
        ("I", "A", 2000, 1.0, False),
        ("I", "A", 2001, 1 + 4 / 3, True),
        ("I", "A", 2002, 1 + 8 / 3, True),
        ("I", "A", 2003, 5.0, False),
        ("I", "B", 2001, 0.0, False),
    ]
    assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected])


def test_rolling_and_year_over_year(spark):
    df = spark.createDataFrame([("I", "A", 2000, 1.0), ("I", "A", 2001, 3.0), ("I", "A", 2003, 5.0)], PANEL)
    roll = {r.Year: (r.years_in_window, r.rolling_mean) for r in analytics.indicator_rolling_mean(df).collect()}
    assert roll == {2000: (1, 1.0), 2001: (2, 2.0), 2003: (2, 4.0)}
    yoy = {r.Year: (r.prev_year, r.change) for r in analytics.indicator_year_over_year(df).collect()}
    assert yoy == {2000: (None, None), 2001: (2000, 2.0), 2003: (2001, 2.0)}


def test_median_and_distinct_within_bounds(spark):
    rng = np.random.default_rng(3)
    rows = [("I", f"C{int(c)}", 2000, float(v)) for c, v in zip(rng.integers(0, 500, 4000), rng.normal(size=4000))]
    df = spark.createDataFrame(rows, PANEL)
    med = analytics.indicator_year_median_approx(df).first()
    values = np.sort(np.array([r[3] for r in rows], dtype=np.float32))
    n = len(values)
    rank = int(np.searchsorted(values, np.float32(med.median_value)))
    assert med.n_rows == n and abs(rank - 0.5 * n) <= 0.01 * n + 1
    exact = len({r[1] for r in rows})
    approx = analytics.indicator_country_distinct_approx(df).first().approx_countries
    assert abs(approx - exact) <= 0.05 * exact


def _gold(spark, rows):
    cols = ", ".join(["Country string", "Year int"] + [f"{c} double" for c in health.GOLD_MEASURES])
    return spark.createDataFrame(rows, cols)


def test_regression_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n, k = 300, len(health.GOLD_MEASURES)
    x = rng.normal(size=(n, k - 1)) * rng.uniform(0.1, 1000, size=k - 1)
    x[:, 3] = 0.0  # an all-zero column makes the design rank-deficient
    y = 60 + x @ rng.normal(size=k - 1) * 1e-3 + rng.normal(size=n)
    rows = [(f"C{i % 7}", 2000 + i % 19, float(y[i]), *map(float, x[i])) for i in range(n)]
    gold = _gold(spark, rows).repartition(5)
    got = {r.term: r.coefficient for r in analytics.life_expectancy_regression(gold).collect()}
    design = np.column_stack([np.ones(n), x])
    expected = np.linalg.lstsq(design, y, rcond=None)[0]
    terms = ["intercept", *analytics.PREDICTORS]
    for t, e in zip(terms, expected):
        assert got[t] == pytest.approx(e, rel=1e-6, abs=1e-8)


def test_correlations_handle_constant_columns(spark):
    rows = [(f"C{i}", 2000, float(i), *[float(i % 3) if j == 0 else 1.0 for j in range(len(health.GOLD_MEASURES) - 1)]) for i in range(10)]
    out = {r.column_name: (r.correlation, r.n_rows) for r in analytics.life_expectancy_correlations(_gold(spark, rows)).collect()}
    assert out["Health_Expenditure"] == (None, 10)
    le = np.arange(10.0)
    assert out["Adult_Mortality_Rate"][0] == pytest.approx(np.corrcoef(le, le % 3)[0, 1])


def test_rank_ties_share(spark):
    rows = [("A", 2000, 70.0), ("B", 2000, 70.0), ("C", 2000, 60.0), ("D", 2001, 50.0)]
    cols = [f"{c}" for c in health.GOLD_MEASURES]
    gold = _gold(spark, [(c, y, le, *[0.0] * (len(cols) - 1)) for c, y, le in rows])
    got = sorted((r.Country, r.rank) for r in analytics.life_expectancy_rank(gold).collect())
    assert got == [("A", 1), ("B", 1), ("C", 3), ("D", 1)]


def test_prediction_learns_from_earlier_known_years_only(spark):
    def rows(later):
        # Life expectancy is 60 plus twice the adult mortality measure in the training years.
        known = [("Norland", 2000 + i, 60.0 + 2 * i, float(i)) for i in range(5)]
        return [*known, ("Norland", 2010, 0.0, 3.0), ("Norland", 2016, later, 10.0)]

    def predict(data):
        frame = spark.createDataFrame(data, "Country string, Year int, Life_Expectancy double, Adult_Mortality_Rate double")
        others = [c for c in analytics.PREDICTORS if c != "Adult_Mortality_Rate"]
        gold = frame.select("*", *[F.lit(1.0).alias(c) for c in others])
        return {r["Year"]: (r["training"], r["prediction"]) for r in analytics.life_expectancy_prediction(gold, 2014).collect()}

    found = predict(rows(75.0))
    assert found[2010] == (False, pytest.approx(66)) and found[2016] == (False, pytest.approx(80))
    assert found[2003] == (True, pytest.approx(66))
    assert found[2016][1] == pytest.approx(predict(rows(1.0))[2016][1])
    assert predict(rows(75.0)[5:]) == {2010: (False, None), 2016: (False, None)}
