"""Top-k search of many query vectors against all vectors, in blocks.

Vectors are dealt into runs and queries into blocks of bounded size, and every
block meets every run once; only each query's best of a run leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_VECTORS = 8192
BLOCK_QUERIES = 4096

# (vector ids, vectors, query ids, queries, k) -> per query: positions of its best vectors, and their scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        level = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= level)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_matches(
    vectors: DataFrame, is_query: Column, search: Search, score_type: str, k: int, id_col: str, vector_col: str,
    zero_vectors: bool,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of each query's ``k`` best vectors other than its own.

    Rows without id or vector, or with an empty vector or a null or non-finite
    component, take no part, nor do zero vectors unless ``zero_vectors``. Vectors of different
    lengths are never compared. Rows that repeat an id count once, by their
    greatest vector.
    """
    rows = vectors.where(is_query.isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.size("vector") > 0)
    rows = rows.where(finite if zero_vectors else finite & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = rows.withColumn("size", F.size("vector"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    runs, blocks = max(1, -(-total // RUN_VECTORS)), max(1, -(-asking // BLOCK_QUERIES))
    run, block = F.pmod(F.xxhash64("id"), F.lit(runs)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    stored = rows.select("size", "id", "vector", run.alias("run"), each(blocks).alias("block"))
    asked = rows.where("asks").select("size", "id", "vector", block.alias("block"), each(runs).alias("run"))

    def matches(stored: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if stored.num_rows and asked.num_rows:
            ids, queries = (np.asarray(t.column("id")) for t in (stored, asked))
            data, questions = (
                np.asarray(t.column("vector").combine_chunks().flatten()).reshape(t.num_rows, -1) for t in (stored, asked)
            )
            for query, (found, scores) in zip(queries.tolist(), search(ids, data, queries, questions, k)):
                out["query_id"] += [query] * len(found)
                out["id"] += ids[found].tolist()
                out["score"] += scores.tolist()
        kind = pa.int64() if score_type == "long" else pa.float64()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "id": pa.array(out["id"], pa.int64()),
                         "score": pa.array(out["score"], kind)})

    key = ["size", "run", "block"]
    found = stored.groupBy(key).cogroup(asked.groupBy(key)).applyInArrow(matches, f"query_id long, id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
