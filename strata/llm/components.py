"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def _first_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    """``(u, to)``: each vertex and the first of itself and its neighbours, in an order that depends on the turn."""
    ends = edges.union(edges.select("b", "a")).toDF("u", "v")
    if turn % 2 == 0:
        return ends.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to"))
    place = lambda end: F.struct(F.xxhash64(end, F.lit(turn)).alias("place"), F.col(end).alias("v"))
    first = ends.groupBy("u").agg(F.min(place("v")).alias("first"))
    return first.select("u", F.least("first", place("u"))["v"].alias("to"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every vertex of ``links`` with the smallest vertex it is connected to.

    Returns ``(vertex, component)`` with one row per vertex that has a link to
    another one. Each round merges every vertex into its first neighbour and on
    to that one's: in the order of the vertices and, every other round, in a
    random order, which shortens long chains whatever way they run. A vertex
    with very many links costs one partial aggregate per task. Every round is
    written to the checkpoint folder; nothing but a "links remain" flag reaches
    the driver. Links with a null end are ignored.
    """
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    label, turn = edges.select(F.col("a").alias("vertex"), F.col("b").alias("label")), 0
    while not edges.isEmpty():
        step = stored(_first_neighbours(edges, turn))
        onward = step.toDF("to", "next")
        step = stored(step.join(onward, "to").select("u", F.col("next").alias("to")))
        moved = edges.join(step.toDF("a", "na"), "a").join(step.toDF("b", "nb"), "b").where("na <> nb")
        edges = stored(moved.select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct())
        if turn == 0:
            label = step.toDF("vertex", "label")
        else:
            label = label.join(step.toDF("label", "next"), "label", "left")
            label = label.select("vertex", F.coalesce("next", "label").alias("label"))
        turn += 1
    label = stored(label)
    smallest = label.groupBy("label").agg(F.min("vertex").alias("component"))
    return label.join(smallest, "label").select("vertex", "component")
