"""Intermediate results kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.jobs import work_area


def stored(df: DataFrame) -> DataFrame:
    """Write a frame once, under the session's checkpoint folder, and go on from the files.

    This cuts the lineage like a checkpoint, survives lost executors and, unlike
    a checkpoint, does not carry the optimizer's constraints of every earlier
    step into the plans of an iteration.
    """
    path = work_area(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
