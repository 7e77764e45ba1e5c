"""Removal of passages that repeat anywhere in a corpus.

Every window of consecutive words gets a Rabin-Karp hash. Spark counts the
hashes over the whole corpus; windows that occur more than once mark the words
they cover, and overlapping windows merge into maximal intervals, which go.

Documents are dealt into chunks of bounded size. A chunk sends each of its
distinct hashes once, packed by hash range, and gets back one bit per hash that
says whether another chunk has it too. So a passage that a third of all
documents share costs one hash per chunk, and no hash travels twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, split_words, window_hashes, word_hashes

WINDOW_WORDS = 35
CHUNK_BYTES = 16 << 20


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window that lies within one text, and the word it starts at."""
    hashes = window_hashes(word_hashes(words), width)
    ends = np.repeat(words.first[1:], np.diff(words.first))[: len(hashes)]
    starts = np.flatnonzero(np.arange(len(hashes)) + width <= ends)
    return hashes[starts], starts


def _range_bounds(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal parts of the hash space begins in sorted hashes, and the end."""
    edges = np.array([i * 2**64 // ranges for i in range(ranges)], np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    data, limits = words.data.copy(), np.zeros(len(words.first), np.int64)
    kept = np.flatnonzero(keep)
    step = np.zeros(len(data) + 1, np.int8)
    step[words.starts[kept]] += 1
    step[words.ends[kept]] -= 1
    chosen = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    owner = np.searchsorted(words.first, kept, side="right")
    gaps = words.ends[kept[:-1][owner[1:] == owner[:-1]]]  # the byte after a kept word that another one follows
    chosen[gaps], data[gaps] = True, 0x20
    sizes = np.bincount(owner - 1, words.ends[kept] - words.starts[kept] + 1, len(words.first) - 1).astype(np.int64)
    limits[1:] = np.cumsum(np.maximum(sizes - 1, 0))
    return pa.Array.from_buffers(
        pa.large_string(), len(words.first) - 1, [None, pa.py_buffer(limits), pa.py_buffer(data[chosen])]
    )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a ``window``-word passage that also starts anywhere else.

    Words are runs of characters other than space and U+0009 to U+000D and
    compare exactly. A passage repeats when its word sequence starts at another
    place of the same or another document; all its copies go. Passages are
    judged on the input, not on what is left. Returns per row of ``docs``: the
    id column, ``n_words``, ``removed`` (arrays of first word and word count of
    each maximal interval taken out) and ``kept_text`` (the other words, joined
    by one space).

    A null or empty text has no words and gives an empty ``kept_text``; texts
    shorter than the window keep all words. Rows that repeat each other are
    copies like any others; null ids are allowed. An empty table gives an empty
    result. Different passages share a 64-bit hash with a chance of about
    n**2 / 2**65 for n windows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // CHUNK_BYTES))
    chunks = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))

    def send(chunk: pa.Table) -> pa.Table:
        hashes = np.unique(_windows(split_words(chunk.column("text")), window)[0])
        bounds = _range_bounds(hashes, parts)
        full = np.flatnonzero(np.diff(bounds))
        packed = [hashes[bounds[i] : bounds[i + 1]].tobytes() for i in full]
        own = chunk.column("chunk")[0].as_py()
        return pa.table({"part": pa.array(full, pa.int32()), "chunk": pa.array([own] * len(full), pa.int32()),
                         "hashes": pa.array(packed, pa.binary())})

    def count(part: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column("hashes")]
        every = np.sort(np.concatenate(packed))
        repeated = np.append(every[1:][every[1:] == every[:-1]], np.uint64(2**64 - 1))
        bits = [np.packbits(repeated[np.searchsorted(repeated[:-1], x)] == x).tobytes() for x in packed]
        return pa.table({"chunk": part.column("chunk"), "part": part.column("part"), "bits": pa.array(bits, pa.binary())})

    def cut(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(chunk.column("text"))
        hashes, starts = _windows(words, window)
        every, times = np.unique(hashes, return_counts=True)
        repeated, bounds = times > 1, _range_bounds(every, parts)
        for part, bits in zip(answers.column("part").to_pylist(), answers.column("bits")):
            lo, hi = bounds[part], bounds[part + 1]
            repeated[lo:hi] |= np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=hi - lo).astype(bool)
        found = np.append(every[repeated], np.uint64(2**64 - 1))
        hits = starts[found[np.searchsorted(found[:-1], hashes)] == hashes]
        step = np.zeros(len(words.starts) + 1, np.int32)
        step[hits] += 1
        step[hits + window] -= 1
        gone = np.cumsum(step[:-1]) > 0
        edge = np.ones(len(gone) + 1, bool)
        edge[1:-1] = gone[1:] != gone[:-1]
        edge[words.first] = True
        edges = np.flatnonzero(edge)
        first, length = edges[:-1], np.diff(edges)
        taken = gone[first] if len(gone) else np.zeros(0, bool)
        first, length = first[taken], length[taken]
        owner = np.searchsorted(words.first, first, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(first - words.first[owner], pa.int64()), pa.array(length, pa.int64())], ["first", "words"]
        )
        limits = np.searchsorted(owner, np.arange(chunk.num_rows + 1)).astype(np.int32)
        return pa.table({
            "id": chunk.column("id"), "n_words": pa.array(np.diff(words.first), pa.int64()),
            "removed": pa.ListArray.from_arrays(pa.array(limits), spans),
            "kept_text": _joined(words, ~gone).cast(pa.string()),
        })

    kind = texts.schema["id"].dataType.simpleString()
    sent = chunks.groupBy("chunk").applyInArrow(send, "part int, chunk int, hashes binary")
    answers = sent.groupBy("part").applyInArrow(count, "chunk int, part int, bits binary")
    out = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, f"id {kind}, n_words long, removed array<struct<first long, words long>>, kept_text string"
    )
    return out.withColumnRenamed("id", id_col)
