"""Exact top-k inner-product search with KD-trees.

Each shard of vectors becomes a KD-tree: median splits along the widest side,
with the tight bounding box of every node. A query walks a tree best first, by
the highest inner product that a node's box allows, and stops where no box can
beat its k-th best match so far, which it takes along from tree to tree.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import best_first, top_matches

SHARD_VECTORS = 4096
LEAF_VECTORS = 256


class KDTree:
    """Nodes of one shard, children after their parent; ``order`` lists the vectors leaf by leaf."""

    def __init__(self, data: np.ndarray):
        self.order = np.arange(len(data))
        self.low, self.high, self.spans, self.children = [], [], [], []
        self._grow(data, 0, len(data))
        self.low, self.high = np.stack(self.low), np.stack(self.high)

    def _grow(self, data: np.ndarray, start: int, end: int) -> int:
        node, own = len(self.spans), data[self.order[start:end]]
        low, high = own.min(0), own.max(0)
        self.low.append(low)
        self.high.append(high)
        self.spans.append((start, end))
        self.children.append(())
        side = int(np.argmax(high - low))
        if end - start > LEAF_VECTORS and high[side] > low[side]:
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own[:, side], middle)]
            self.children[node] = (self._grow(data, start, start + middle), self._grow(data, start + middle, end))
        return node


def _search(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, scale: float):
    data, queries = np.floor(data * scale), np.floor(queries * scale)
    # Doubles hold the sums exactly below 2**53; beyond, whole numbers of 64 bits do.
    if np.abs(data).max() * np.abs(queries).max() * data.shape[1] >= 2**53:
        data, queries = data.astype(np.int64), queries.astype(np.int64)
    shards = []
    for at in range(0, len(ids), SHARD_VECTORS):
        tree = KDTree(data[at : at + SHARD_VECTORS])
        places = tree.order + at
        shards.append((tree, places, data[places], ids[places]))
    for query_id, query in zip(query_ids, queries):
        best, scores = np.zeros(0, np.int64), np.zeros(0, data.dtype)
        for tree, places, vectors, names in shards:
            bounds = np.maximum(tree.low * query, tree.high * query).sum(1)
            queue = [(-bounds[0], 0)]
            while queue:
                bound, node = heapq.heappop(queue)
                if len(best) == k and -bound < scores[-1]:  # an equal score may still win by its id
                    break
                if tree.children[node]:
                    for child in tree.children[node]:
                        heapq.heappush(queue, (-bounds[child], child))
                    continue
                start, end = tree.spans[node]
                found = vectors[start:end] @ query
                good = names[start:end] != query_id
                if len(best) == k:
                    good &= found >= scores[-1]
                if good.any():
                    best = np.append(best, places[start:end][good])
                    scores = np.append(scores, found[good])
                    first = best_first(scores, ids[best], k)
                    best, scores = best[first], scores[first]
        yield best, scores.astype(np.int64)


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of highest inner product for every row that ``is_query`` marks, among all other rows.

    Components are first turned into whole numbers, ``floor(scale * x)``, so
    scores are exact. Returns ``query_id``, ``rank`` (from 1), the id column and
    ``score``; ties go to the smaller id, and a query with fewer candidates gets
    them all. See ``top_matches`` for rows that take no part.
    """

    def search(ids, data, query_ids, queries, k):
        return _search(ids, data, query_ids, queries, k, scale)

    return top_matches(vectors, is_query, search, "long", k, id_col, vector_col, zero_vectors=True)
