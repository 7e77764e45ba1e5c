"""Row filters. Each is one predicate, so Catalyst merges them and pushes them to the scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.values import contains_any, ends_with_any, starts_with_any


def _q(name: str):
    return F.col(f"`{name}`")


def drop_tag_rows(df: DataFrame, col: str, tag: str = "#") -> DataFrame:
    """Drop metadata rows whose code starts with ``#``, and rows whose code is NULL."""
    return df.where(_q(col).isNotNull() & ~_q(col).startswith(tag))


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows whose column equals ``value`` (NULL rows are dropped too, as with SQL ``<>``)."""
    return df.where(_q(col) != F.lit(value))


def keep_value(df: DataFrame, col: str, value, drop: bool = True) -> DataFrame:
    """Keep rows whose column equals ``value``; by default drop the column afterwards."""
    out = df.where(_q(col) == F.lit(value))
    return out.drop(col) if drop else out


def keep_null_or_value(df: DataFrame, col: str, value, drop: bool = True) -> DataFrame:
    """Keep rows whose column is NULL or exactly ``value``; by default drop the column afterwards."""
    out = df.where(_q(col).isNull() | (_q(col) == F.lit(value)))
    return out.drop(col) if drop else out


def exclude_patterns(
    df: DataFrame,
    col: str,
    prefixes: Iterable[str] = (),
    suffixes: Iterable[str] = (),
    infixes: Iterable[str] = (),
) -> DataFrame:
    """Drop rows whose text starts with, ends with or contains any literal, case-sensitive pattern.

    Dots are plain characters: no regular expressions are involved.
    """
    c = _q(col)
    hit = starts_with_any(c, prefixes) | ends_with_any(c, suffixes) | contains_any(c, infixes)
    return df.where(~hit)


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; either bound may be left open."""
    c = _q(col)
    if lo is not None and hi is not None:
        return df.where(c.between(lo, hi))
    if lo is not None:
        return df.where(c >= lo)
    if hi is not None:
        return df.where(c <= hi)
    return df


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Keep rows whose column is one of ``values`` (exact comparison)."""
    return df.where(_q(col).isin(list(values)))


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows in which all the given columns are non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _q(c).isNotNull()
    return df.where(cond)
