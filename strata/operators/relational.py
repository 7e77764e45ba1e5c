"""Relational operators: joins, pivots, distinct rows, latest-per-key, sorts and limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def lookup_join(facts: DataFrame, dim: DataFrame, key: str | Sequence[str], drop_key: bool = True) -> DataFrame:
    """Inner equi-join of facts to a dimension on shared key columns, dropping the key afterwards.

    Keys compare with ``=``, so NULL keys never match. A key that repeats in the
    dimension multiplies the matching fact rows, as in any inner join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = facts.join(dim, on=keys, how="inner")
    return out.drop(*keys) if drop_key else out


def panel_join(
    left: DataFrame, right: DataFrame, key_pairs: Sequence[tuple[str, str]], how: str = "left"
) -> DataFrame:
    """Equi-join on differently named key pairs ``[(left_col, right_col), ...]``.

    Both key columns stay in the output. ``how`` is any Spark join type; the
    default is a true left outer join.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.`{a}`") == F.col(f"_r.`{b}`") for a, b in key_pairs]
    return l.join(r, on=cond, how=how)


def _pivot_values(df: DataFrame, name_col: str) -> list:
    # Bounded metadata: one row per distinct pivot value.
    rows = df.select(_q(name_col)).where(_q(name_col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def pivot_avg(
    df: DataFrame, keys: Sequence[str], name_col: str, value_col: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Long to wide: one row per key, one column per pivot value holding the average of its values.

    With ``values`` given the output schema is fixed and no discovery job runs;
    otherwise the distinct values are read first and used in sorted order, as
    Spark's own ``pivot`` does. Spark's pivot first averages per
    (key, value), partly before the shuffle, and then spreads the averages, so
    each input row is touched once however many values there are. A cell without values is NULL.
    """
    vals = list(values) if values is not None else _pivot_values(df, name_col)
    return df.groupBy(*[_q(k) for k in keys]).pivot(name_col, vals).agg(F.avg(_q(value_col)))


def pivot_first(
    df: DataFrame, keys: Sequence[str], name_col: str, value_col: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Long to wide taking the one value of each cell (for inputs that hold at most one row per cell)."""
    vals = list(values) if values is not None else _pivot_values(df, name_col)
    aggs = [F.first(F.when(_q(name_col) == F.lit(v), _q(value_col)), ignorenulls=True).alias(v) for v in vals]
    return df.groupBy(*[_q(k) for k in keys]).agg(*aggs)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in all selected columns collapse to one (NULL equals NULL)."""
    sel = df if cols is None else df.select(*[_q(c) for c in cols])
    return sel.distinct()


def row_count(df: DataFrame) -> int:
    """Number of rows, repeated rows counted each time."""
    return df.count()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key: the one greatest in ``order`` (compared in turn, NULL lowest).

    The remaining ``payload`` columns (default: all other columns) break any tie
    that is left, so the result is the same on every run. This is an arg-max
    aggregation: Spark combines partial winners on the map side before the
    shuffle, so a hot key costs one row per task, not one row per input row.
    """
    payload = [c for c in df.columns if c not in keys and c not in order] if payload is None else list(payload)
    rank_fields = []
    for i, c in enumerate(order):
        rank_fields.append(_q(c).isNotNull().alias(f"_p{i}"))
        rank_fields.append(_q(c).alias(f"_v{i}"))
    carried = [_q(c).alias(c) for c in list(order) + [p for p in payload if p not in order]]
    best = F.max(F.struct(*rank_fields, F.struct(*carried).alias("_row"))).alias("_best")
    out = df.groupBy(*[_q(k) for k in keys]).agg(best)
    return out.select(*[_q(k) for k in keys], "_best._row.*")


def sort_rows(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Ascending sort on one or more columns, which need not be selected later."""
    return df.orderBy(*[_q(c) if isinstance(c, str) else c for c in cols])


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows (all rows if fewer)."""
    return df.limit(n)


def top_k(df: DataFrame, cols: Sequence[str | Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ascending order of ``cols`` (a bounded top-k, no full sort)."""
    return df.orderBy(*[_q(c) if isinstance(c, str) else c for c in cols]).limit(k)


def sql_over_views(spark: SparkSession, frames: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Name frames as temporary views and run a SQL query over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
