"""Decoding of the deaths-by-cause documents on a small invented document."""

import json

from strata.plans import health
from strata.plans.audits import entity_name_conflicts, overdose_document_problems, overdose_stale_revisions

ENTITIES = {"1": {"name": "Alpha", "code": "AAA"}, "2": {"name": "Beta", "code": "BBB"}, "3": {"name": "Region", "code": None}}


def _doc(variables, entities=ENTITIES, landed="2026-01-01 00:00:00", name="f1.json"):
    return (json.dumps(entities), json.dumps(variables), name, landed)


DOC_COLS = "entityKey string, variables string, landing_file string, landed_at string"


def _frame(spark, docs):
    return spark.createDataFrame(docs, DOC_COLS).selectExpr("entityKey", "variables", "landing_file", "cast(landed_at as timestamp) as landed_at")


def _series(name, updated, entities, years, values):
    return {"datasetName": name, "updatedAt": updated, "unit": "deaths", "years": years, "entities": entities, "values": values}


def _variables():
    out = {
        "10": _series("Cocaine use disorders", "2019-01-01T00:00:00.000Z", [1, 2], [2000, 2018], [1, 2]),
        "11": _series("Cocaine use disorders", "2020-01-01T00:00:00.000Z", [1, 3, 9, 1], [2000, 2000, 2000, 1999], [10, 30, 90, 5]),
    }
    for i, (ds, _) in enumerate(health.DEATH_COLUMNS[1:]):
        out[str(20 + i)] = _series(ds, "2020-01-01T00:00:00.000Z", [1, 2], [2000, 2018], [7])
    return out


def test_clean_overdoses(spark):
    df = _frame(spark, [_doc(_variables())])
    got = sorted(tuple(r) for r in health.clean_overdoses(df).collect())
    assert got == [
        ("Alpha", "AAA", 2000, 10.0, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("Beta", "BBB", 2018, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_invalid_document_gives_nothing(spark):
    good = _doc(_variables())
    bad = (json.dumps(ENTITIES), json.dumps(_variables())[:50], "f2.json", "2026-01-02 00:00:00")
    df = _frame(spark, [good, bad])
    assert health.clean_overdoses(df).count() == 2
    problems = sorted((r.landing_file, r.problem) for r in overdose_document_problems(df).collect())
    assert ("f2.json", "invalid_json") in problems
    assert ("f1.json", "unequal_arrays") in problems  # the short values arrays
    assert ("f1.json", "unknown_entity") in problems  # entity 9


def test_latest_cell_ties_and_nulls(spark):
    variables = {
        "1": _series("Cocaine use disorders", None, [1], [2001], [100]),
        "2": _series("Cocaine use disorders", "2020-01-01T00:00:00.000Z", [1], [2001], [None]),
        "3": _series("Cocaine use disorders", "2020-01-01T00:00:00.000Z", [1], [2001], [4]),
        "4": _series("Cocaine use disorders", "2020-01-01T00:00:00.000Z", [1], [2001], [3]),
        "5": _series("Cannabis use disorders", "2020-01-01T00:00:00.000Z", [2], [2002], [3]),
    }
    df = _frame(spark, [_doc(variables)])
    cells = {(r.datasetName, r.entity_id, r.year): r.value for r in health.latest_cells(health.death_cells(df)).collect()}
    assert cells[("Cocaine use disorders", 1, "2001")] == 4.0
    rows = sorted(tuple(r) for r in health.clean_overdoses(df).collect())
    # a dataset that is not carried still creates an all-zero row
    assert ("Beta", "BBB", 2002, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) in rows


def test_two_spellings_multiply_rows(spark):
    v = {"1": _series("Opioid use disorders", "2020-01-01T00:00:00.000Z", [1], [2005], [5])}
    other = dict(ENTITIES, **{"1": {"name": "Alpha Republic", "code": "AAA"}})
    df = _frame(spark, [_doc(v), _doc(v, other, "2026-01-02 00:00:00", "f2.json")])
    names = sorted(r.Country_Name for r in health.clean_overdoses(df).collect())
    assert names == ["Alpha", "Alpha Republic"]
    conflicts = entity_name_conflicts(df).collect()
    assert [(r.entity_id, r.names, r.codes, r.documents) for r in conflicts] == [(1, ["Alpha", "Alpha Republic"], ["AAA"], 2)]


def test_stale_revision(spark):
    new = {"1": _series("Opioid use disorders", "2021-01-01T00:00:00.000Z", [1], [2005], [5])}
    old = {"1": _series("Opioid use disorders", "2019-01-01T00:00:00.000Z", [1], [2005], [4])}
    df = _frame(spark, [_doc(new, landed="2026-01-01 00:00:00", name="a.json"), _doc(old, landed="2026-02-01 00:00:00", name="b.json")])
    rows = overdose_stale_revisions(df).collect()
    assert len(rows) == 1 and rows[0].last_landing_file == "b.json"


def test_decode_entities(spark):
    df = _frame(spark, [_doc(_variables())])
    got = sorted(tuple(r) for r in health.decode_entities(df).collect())
    assert got == [(1, "Alpha", "AAA"), (2, "Beta", "BBB"), (3, "Region", None)]
