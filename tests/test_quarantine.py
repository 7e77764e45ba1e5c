"""Quarantined and accepted input together are the whole input."""

from pyspark.sql import functions as F

from strata.plans import audits


def test_every_indicator_row_is_accepted_or_quarantined(spark):
    # Made-up rows: numbers, malformed texts, a missing value, a tag row and a row without code.
    rows = [("A", "1.5"), ("A", "n/a"), ("A", ""), ("B", None), ("#tag", "text"), (None, "x"), (None, "2")]
    landed = spark.createDataFrame(rows, "code string, value string")
    bad = audits.malformed_value("code", "value")
    assert {tuple(r) for r in landed.where(bad).collect()} == {("A", "n/a"), ("A", ""), (None, "x")}
    assert landed.where(~bad).count() == 4


def test_every_document_is_complete_or_has_a_problem(spark):
    # Made-up documents: complete, not JSON, unknown entity, arrays of different lengths.
    series = '{"1": {"datasetName": "d", "updatedAt": null, "years": %s, "entities": [%d], "values": [1.0]}}'
    names = '{"7": {"name": "Here", "code": "HER"}}'
    docs = spark.createDataFrame(
        [("good", names, series % ("[2001]", 7)), ("text", "oops", series % ("[2001]", 7)),
         ("stranger", names, series % ("[2001]", 8)), ("uneven", names, series % ("[2001, 2002]", 7))],
        "landing_file string, entityKey string, variables string",
    ).withColumn("landed_at", F.current_timestamp())
    complete = audits.complete_documents(docs)
    assert complete.columns == docs.columns
    assert [r.landing_file for r in complete.collect()] == ["good"]
    problems = {(r.landing_file, r.problem) for r in audits.overdose_document_problems(docs).collect()}
    assert problems == {("text", "invalid_json"), ("stranger", "unknown_entity"), ("uneven", "unequal_arrays")}
