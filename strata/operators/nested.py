"""Unpacking of nested values: maps to rows and parallel arrays to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_map(df: DataFrame, col: str, key_name: str = "key", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of a ``map<string, struct>`` column, struct fields flattened.

    A NULL or empty map gives no rows. ``keep`` names other columns carried along.
    """
    exploded = df.select(*keep, F.explode(F.col(col)).alias(key_name, "_value"))
    return exploded.select(*keep, key_name, "_value.*")


def zip_explode(df: DataFrame, *arrays: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parallel arrays to rows by position.

    Shorter arrays are padded with NULL to the longest one; a record in which any
    of the arrays is NULL gives no rows. The output columns keep the array names.
    """
    return df.select(*keep, F.inline(F.arrays_zip(*[F.col(a) for a in arrays])))
