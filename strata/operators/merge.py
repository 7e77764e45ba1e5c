"""Keyed merges of a source frame into a target frame, as frames.

:func:`merge_rows` gives the rows a SQL ``MERGE`` with ``WHEN MATCHED UPDATE SET *
WHEN NOT MATCHED INSERT *`` leaves behind: a target row equal on all keys to a
source row takes that source row's values, unmatched source rows are added and
nothing is deleted. Keys compare with ``=``, so a row with a NULL key part never
matches. A target row that matches two or more source rows is an error, raised
before anything is written.

:func:`replace_keys_rows` replaces each key's whole group instead: target rows
whose key occurs in the source are removed and every source row is added. It
accepts repeated keys on both sides and gives the same result when replayed.

Both are plain equi-joins on the keys: the target left-joined to the source
gives the kept and updated rows, and the source anti-joined to the target's
distinct keys gives the inserts (distinct keys collapse a hot key before the
shuffle). Adaptive execution broadcasts a side only after measuring it and
splits skewed partitions of the preserved side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """A target row matches more than one source row, so the merge is ambiguous."""


def _q(name: str, alias: str | None = None) -> Column:
    return F.col(f"{alias}.`{name}`") if alias else F.col(f"`{name}`")


def _aligned_columns(target: DataFrame, source: DataFrame, keys: Sequence[str], evolve: bool) -> list[str]:
    for k in keys:
        if k not in target.columns or k not in source.columns:
            raise ValueError(f"key column {k!r} must be in both target and source")
    extra = [c for c in source.columns if c not in target.columns]
    if extra and not evolve:
        raise ValueError(f"source columns {extra} are not in the target; enable schema evolution to add them")
    return list(target.columns) + extra


def _key_cond(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = _q(k, "_t") == _q(k, "_s")
        cond = c if cond is None else cond & c
    return cond


def check_unique_matches(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateSourceKeys` if a target row matches two or more source rows.

    Only source keys that repeat can cause this, so the source is aggregated
    first (map-side combined); the target is consulted only when such keys exist.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & _q(k).isNotNull()
    repeated = (
        source.where(not_null).groupBy(*[_q(k) for k in keys]).count().where(F.col("count") > 1).drop("count")
    )
    if repeated.isEmpty():
        return
    hit = target.join(repeated, on=list(keys), how="left_semi")
    if not hit.isEmpty():
        sample = hit.select(*[_q(k) for k in keys]).limit(3).collect()
        raise DuplicateSourceKeys(f"target rows match several source rows, for keys such as {sample}")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    evolve: bool = False,
    check: bool = True,
) -> DataFrame:
    """Rows of ``target`` after upserting ``source`` on ``keys`` (update matched, insert the rest).

    Columns align by name. With ``evolve`` the source may bring new columns: they
    are NULL on kept target rows; target-only columns keep their values on
    updated rows and are NULL on inserted ones. A source NULL overwrites.
    """
    cols = _aligned_columns(target, source, keys, evolve)
    if check:
        check_unique_matches(target, source, keys)
    t = target.alias("_t")
    s = source.withColumn("_present", F.lit(True)).alias("_s")
    src_cols = set(source.columns)
    tgt_cols = set(target.columns)

    hit = F.col("_s._present").isNotNull()
    kept_or_updated = t.join(s, on=_key_cond(keys), how="left").select(
        *[
            (
                F.when(hit, _q(c, "_s")).otherwise(_q(c, "_t"))
                if c in src_cols and c in tgt_cols
                else (_q(c, "_t") if c in tgt_cols else F.when(hit, _q(c, "_s")))
            ).alias(c)
            for c in cols
        ]
    )
    # Only key existence matters here: distinct keys collapse a hot key on the map side.
    t_keys = target.select(*[_q(k) for k in keys]).distinct().alias("_t")
    inserted = s.join(t_keys, on=_key_cond(keys), how="left_anti").select(
        *[(_q(c, "_s") if c in src_cols else F.lit(None).cast(target.schema[c].dataType)).alias(c) for c in cols]
    )
    return kept_or_updated.unionByName(inserted)


def replace_keys_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], evolve: bool = False
) -> DataFrame:
    """Rows of ``target`` after replacing every key group present in ``source`` by the source rows.

    Target rows whose key equals (``=``) a source key are removed; every source
    row is added. A target row with a NULL key part never matches and stays.
    """
    cols = _aligned_columns(target, source, keys, evolve)
    s_keys = source.select(*[_q(k) for k in keys]).distinct().alias("_s")
    kept = target.alias("_t").join(s_keys, on=_key_cond(keys), how="left_anti")
    return kept.unionByName(source.select(*[_q(c) for c in source.columns]), allowMissingColumns=True).select(
        *[_q(c) for c in cols]
    )
