"""Approximate nearest neighbours by collision counting.

Every vector is projected onto random lines, and each line keeps its vectors
sorted. A query opens a window around its own place on every line and widens all
windows step by step (virtual rehashing). A vector seen in enough windows is
verified against the original vectors; the search ends once enough have been.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from strata.llm.vectors import best_first, top_matches

LINES = 192
FIRST_WIDTH, WIDENING = 0.35, 1.3  # half the window, in the unit sphere's radius; factor per step
COLLISION_SHARE = 0.42  # of the lines on which a vector must fall into the window
VERIFIED_SHARE = 0.04  # of a run's vectors verified before the search ends


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors with entries of ordinary size, so that no square is lost; powers of two leave all digits, and cosines, as they are."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _search(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    data, queries = _scaled(data), _scaled(queries)
    lengths = np.sqrt((data * data).sum(1))
    lines = np.random.default_rng(11).normal(size=(data.shape[1], LINES))
    places = ((data / lengths[:, None]) @ lines).T
    order = np.argsort(places, axis=1)
    places = np.take_along_axis(places, order, axis=1)
    needed, enough = int(COLLISION_SHARE * LINES), 10 * k + int(VERIFIED_SHARE * len(ids))
    centres = ((queries / np.sqrt((queries * queries).sum(1))[:, None]) @ lines).T
    # Ends of all queries' windows, line by line, for each width that a query has needed so far.
    ends_at = lambda shift: np.stack([np.searchsorted(line, c + shift) for line, c in zip(places, centres)], axis=1)
    middles, windows = ends_at(0), []
    for i, (query_id, query) in enumerate(zip(query_ids, queries)):
        length = np.sqrt((query * query).sum())
        step, seen = 0, np.zeros(len(ids), np.int64)
        low = high = middles[i]
        while True:
            if step == len(windows):
                width = FIRST_WIDTH * WIDENING**step
                windows.append((ends_at(-width), ends_at(width)))
            new_low, new_high = (ends[i] for ends in windows[step])
            entered = [part for row, a, b, c, d in zip(order, new_low, low, high, new_high) for part in (row[a:b], row[c:d])]
            seen += np.bincount(np.concatenate(entered), minlength=len(ids))
            low, high = new_low, new_high
            found = np.flatnonzero((seen >= needed) & (ids != query_id))
            if len(found) >= min(enough, len(ids) - 1) or (high - low).min() == len(ids):
                break
            step += 1
        scores = (data[found] * query).sum(1) / (lengths[found] * length)
        first = best_first(scores, ids[found], k)
        yield found[first], scores[first]


def nearest_by_collisions(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """About the ``k`` vectors of largest cosine for every row that ``is_query`` marks, among all other rows.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``, the
    exact cosine of the original vectors; ties go to the smaller id, and a query
    with fewer candidates gets them all. Zero vectors take no part; for other
    rows that take none see ``top_matches``.
    """
    return top_matches(vectors, is_query, _search, "double", k, id_col, vector_col, zero_vectors=False)
