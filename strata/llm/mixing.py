"""Mixing of document sources to target weights by systematic sampling.

The sources' targets share the corpus by weight, none above a multiple of what
the source holds. Within a source, documents are lined up by size, the longest
first. Their expected copies are summed from the start of the line plus one random
offset, and a document is taken once for every whole number that its share of the
sum crosses. A long document is taken whole or not at all, which can miss the
target by much; so each class of shorter documents expects just as many copies as
make up for what the longer ones took too much or too little.

The sum is put together from counts per small stretch of the line, so that no
task sees a whole source.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import stored
from strata.llm.words import WORD_PATTERN

MOST_COPIES = 3
STRETCHES = 32  # parts of each size class, drawn by document id, at least
ROWS_PER_STRETCH = 1 << 24  # rows of the whole table for which there is one more part


def word_count(text: str | Column) -> Column:
    """Number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight. A target stops at
    ``most_copies`` times its source's size; the excess goes to the others by
    weight until none is above. Sources are few: one row for each.
    """
    limit = F.col("source_size") * most_copies
    open_sources = sources.where("weight > 0")
    # In order of the level at which they reach their limit, sources fill up one after another.
    full_at = limit / F.col("weight")
    order = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = open_sources.withColumn("level", left / F.sum("weight").over(onward))
    # The first source that its level does not fill sets the level for all that follow.
    reached = F.max(F.when(F.col("level") <= full_at, F.struct(-full_at, "level"))).over(everywhere)["level"]
    target = F.least(limit.cast("double"), reached * F.col("weight"))
    none = sources.where("not weight > 0").withColumn("target", F.lit(0.0))
    return levels.withColumn("target", target).drop("level").unionByName(none)


def class_rates(classes: pd.DataFrame, most_copies: int, seed: int = 0) -> pd.DataFrame:
    """Add to the size classes of one source the copies that each document expects, and where the class starts in the sum.

    ``classes`` has one row per ``class`` with its ``n`` documents and their ``words``,
    and the source's ``target`` on every row. ``start`` is the part of the sum after its last whole number.
    """
    classes = classes.sort_values("class", ascending=False)
    left, words_left = float(classes["target"].iloc[0]), int(classes["words"].sum())
    start, rate, rows = (seed * 0.6180339887 + 0.5) % 1, left / max(words_left, 1), []
    for n, words in zip(classes["n"].tolist(), classes["words"].tolist()):
        if words:
            rate = min(max(left / words_left, 0.0), float(most_copies))
        rows.append((rate, start))
        taken, start = divmod(start + n * rate, 1)
        left, words_left = left - taken * words / n, words_left - words
    return classes.assign(rate=[r for r, _ in rows], start=[s for _, s in rows])


def mix_sources(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
    most_copies: int = MOST_COPIES, seed: int = 0,
) -> DataFrame:
    """Say how often each document enters a mix in which ``weights`` share the words.

    ``weights`` has one row ``(source, weight)`` per source; its null source
    stands for documents without one. Sources that it leaves out, or weighs
    null or 0, are not taken. ``size`` is a document's size, by default the
    word count of ``text``. Returns ``doc`` (the whole input row), ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to ``most_copies``).

    Reruns agree: the order and the offset depend on ids, sizes and ``seed``
    alone. Null and empty texts have size 0 and may be taken without effect.
    Rows that repeat each other are separate documents. An empty table gives an
    empty result. Extra columns, whatever their names, stay inside ``doc``.
    """
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0)).cast("long")
    parts = max(STRETCHES, math.ceil(docs.count() / ROWS_PER_STRETCH))
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")
    ).withColumns({
        "class": F.floor(16 * F.log2(F.col("size") + F.lit(1.0))).cast("int"),
        "stretch": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int"),
    })
    place = ["source", "class", "stretch"]
    stretches = stored(rows.groupBy(place).agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    given = weights.select(F.col("source").alias("named"), F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    sources = stretches.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    targets = source_targets(sources.fillna(0, "weight"), most_copies).withColumnRenamed("source", "of")
    classes = stretches.groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    classes = classes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of", "weight")
    # A source has a few hundred size classes at most, however many documents it holds.
    rated = classes.groupBy("source").applyInPandas(
        lambda group: class_rates(group, most_copies, seed), T.StructType([*classes.schema, T.StructField("rate", T.DoubleType()), T.StructField("start", T.DoubleType())])
    ).select(F.col("source").alias("of"), F.col("class").alias("of_class"), "source_size", "target", "rate", "start")
    line = Window.partitionBy("source", "class").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    plan = stretches.withColumn("before", F.coalesce(F.sum("n").over(line), F.lit(0)))
    plan = plan.join(rated, F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("of_class"))).select(
        *[F.col(c).alias(f"its_{c}") for c in place], "before", "source_size", "target", "rate", "start"
    )
    placed = rows.join(plan, [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in place])
    rank = F.row_number().over(Window.partitionBy(place).orderBy("id", "size")) + F.col("before")
    reached = lambda place: F.floor(F.col("start") + place * F.col("rate"))
    copies = F.least(reached(rank) - reached(rank - 1), F.lit(most_copies))
    return placed.select("doc", "size", "source_size", "target", copies.cast("int").alias("copies"))
