"""Column-level operators: name normalisation, date stamps, projections and zero fill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ColumnNameCollision(ValueError):
    """Two column names become the same name after normalisation."""


def fix_column_name(name: str) -> str:
    """A space becomes ``_`` and parentheses are removed; nothing else changes.

    ``'GHO (CODE)'`` becomes ``'GHO_CODE'`` and ``'Display Value'`` ``'Display_Value'``.
    """
    return name.replace(" ", "_").replace("(", "").replace(")", "")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`fix_column_name`.

    Raises :class:`ColumnNameCollision` when two names would collide, instead of
    silently producing a frame with duplicate names.
    """
    new = [fix_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ColumnNameCollision(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def stamp_ingestion_date(
    df: DataFrame, run_date: dt.date | str | None = None, name: str = "ingestion_date"
) -> DataFrame:
    """Add the processing date as a ``date`` column; ``run_date`` fixes it (default: today)."""
    if run_date is None:
        value = F.current_date()
    else:
        value = F.lit(str(run_date)).cast(T.DateType())
    return df.withColumn(name, value)


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column] | Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Select and rename columns in the given order: ``{new_name: source}``.

    A source is a column name (dots and spaces allowed; it is quoted) or a
    Column expression. Columns not listed are dropped.
    """
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    cols = []
    for new, src in items:
        c = F.col(f"`{src}`") if isinstance(src, str) else src
        cols.append(c.alias(new))
    return df.select(*cols)


def fill_numeric_nulls(df: DataFrame, value: float = 0, subset: Sequence[str] | None = None) -> DataFrame:
    """NULL and NaN become ``value`` in numeric columns; string columns stay as they are."""
    if subset is None:
        return df.na.fill(value)
    return df.na.fill(value, subset=list(subset))
