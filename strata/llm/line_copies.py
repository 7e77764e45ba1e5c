"""Removal of lines that many documents share, by probing compact arrays.

Spark counts, for every distinct line, the documents that hold it. The lines
that at least two share are indexed: their hashes are dealt into shards, and each
shard gets a minimal perfect hash, which gives every line of the shard a place of
its own in arrays of fingerprints, counts and last holders. Documents send the
hashes of their lines to the shards in packets, and only what the arrays find
comes back. Lines themselves never travel, and a line that a third of all
documents hold is counted where it is read before it is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.storage import stored
from strata.llm.words import mix, text_slices

MIN_DOCS = 3
MIN_CHARS = 20
SHARD_LINES = 1 << 18  # lines of one shard: its arrays take about 21 bytes each
PROBE_LINES = 1 << 20  # lines that probe one copy of a shard
_EDGES = b" \t\n\x0b\x0c\r"
_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit values, about 5 bits for each.

    Values go to places of a bit array; those alone in their place stay there and
    the others go on to the next, smaller level. A value's number is the count of
    set bits before its own. A value that was not indexed gets any number, or none.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _place(values: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(values + np.uint64((level + 1) * _STEP % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, values: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(values):
            sizes.append(-(-len(values) * 3 // 2 // 64) * 64 + 64)
            place = cls._place(values, len(levels), sizes[-1])
            taken = np.bincount(place, minlength=sizes[-1])
            levels.append(np.packbits(taken == 1, bitorder="little").view(np.uint64))
            values = values[taken[place] > 1]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The number of each value, -1 for those that certainly were not indexed."""
        out, open_, start = np.full(len(values), -1, np.int64), np.arange(len(values)), 0
        for level, size in enumerate(self.sizes):
            place = start + self._place(values[open_], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = (self._before[place >> 6] + below)[hit]
            open_, start = open_[~hit], start + size
        return out


def line_hashes(text: bytes, min_chars: int) -> list[int | None]:
    """A 64-bit hash of each line, stripped and with A to Z lower-cased; None for lines under ``min_chars`` characters."""
    out = []
    for line in text.split(b"\n"):
        line = line.strip(_EDGES)
        long = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        out.append(xxh3_64_intdigest(line.lower()) if long else None)
    return out


def remove_line_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Drop each line that at least ``min_docs`` documents hold from all of them but the last one.

    Lines end at U+000A. They are alike if they are equal without white space
    (space, U+0009 to U+000D) at both ends and with A to Z lower-cased, and count
    only from ``min_chars`` characters on. The last holder is the document with the
    largest id, which keeps all its copies of the line. Returns the id column,
    ``n_lines``, ``n_dropped`` and ``kept_text`` (the other lines, unchanged, joined
    by U+000A).

    A null or empty text is one empty line. Every row is a document of its own;
    rows that share the largest id all keep the line, and a null id comes before
    all others. An empty table gives an empty result. Lines are compared by 64-bit
    fingerprints: two different ones of n distinct lines share one with a chance of
    about n**2 / 2**65.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumns({"own": F.xxhash64("id"), "row": F.xxhash64("id", "text")})

    def distinct_lines(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the countable lines of some texts, once for each text, and the text that each stands in."""
        found = [{*line_hashes(text, min_chars)} - {None} for text in part.column("text").cast(pa.binary()).to_pylist()]
        owner = np.repeat(np.arange(len(found)), [len(lines) for lines in found])
        return np.fromiter((line for lines in found for line in lines), np.uint64, len(owner)), owner

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lines, owner = distinct_lines(part)
                yield pa.RecordBatch.from_arrays([pa.array(lines.view(np.int64)), part.column("id").take(pa.array(owner))], ["line", "id"])

    seen = Observation()
    lines = texts.select("id", "text").mapInArrow(hold, f"line long, id {id_type}")
    lines = lines.groupBy("line").agg(F.count("*").alias("docs"), F.xxhash64(F.max("id")).alias("last"))
    lines = lines.observe(seen, F.sum("docs").alias("held"), F.count_if(F.col("docs") > 1).alias("shared"))
    shared = stored(lines.where("docs > 1"))
    shards = max(1, -(-seen.get["shared"] // SHARD_LINES))
    copies = max(1, -(-(seen.get["held"] or 0) // (shards * PROBE_LINES)))

    def index(shard: pa.Table) -> pa.Table:
        values = np.asarray(shard.column("line")).view(np.uint64)
        places = PerfectHash.build(values)
        order = np.argsort(places.find(values))
        docs_, last = (np.asarray(shard.column(name))[order] for name in ("docs", "last"))
        arrays = [places.bits, values[order], np.minimum(docs_, 2**32 - 1).astype(np.uint32), last]
        return pa.table({"shard": shard.column("shard")[:1], "sizes": pa.array([places.sizes], pa.list_(pa.int64())),
                         **{name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("bits", "fingerprints", "counts", "last"), arrays)}})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packet = TaskContext.get().partitionId()
        for batch in batches:
            for part in text_slices(batch, "text"):
                lines, owner = distinct_lines(part)
                shard = lines.view(np.int64) % shards
                order = np.argsort(shard, kind="stable")
                number, first = np.unique(shard[order], return_index=True)
                owner, row, own = owner[order], *(np.asarray(part.column(name)) for name in ("row", "own"))
                cut = lambda x: pa.array([piece.tobytes() for piece in np.split(x, first[1:])][: len(number)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number, pa.int64()), pa.array([packet % copies] * len(number), pa.int64()), cut(lines[order]), cut(row[owner]),
                     cut(own[owner])], ["shard", "copy", "lines", "rows", "owns"],
                )
                packet += 1

    def probe(arrays: pa.Table, packets: pa.Table) -> pa.Table:
        out = {"row": [np.zeros(0, np.int64)], "line": [np.zeros(0, np.int64)]}
        if arrays.num_rows and packets.num_rows:
            read = lambda name, kind: np.frombuffer(arrays.column(name)[0].as_buffer(), kind)
            places = PerfectHash(arrays.column("sizes")[0].as_py(), read("bits", np.uint64))
            fingerprints, counts, last = read("fingerprints", np.uint64), read("counts", np.uint32), read("last", np.int64)
            for packet in zip(*(packets.column(name) for name in ("lines", "rows", "owns"))):
                lines, rows, owns = (np.frombuffer(x.as_buffer(), np.int64) for x in packet)
                place = places.find(lines.view(np.uint64))
                gone = (place >= 0) & (fingerprints[place] == lines.view(np.uint64)) & (counts[place] >= min_docs) & (last[place] != owns)
                out["row"].append(rows[gone])
                out["line"].append(lines[gone])
        return pa.table({name: np.concatenate(parts) for name, parts in out.items()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                n_lines, n_dropped, kept = [], [], []
                for text, gone in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("gone").to_pylist()):
                    lines = text.split(b"\n")
                    n_lines.append(len(lines))
                    if gone:
                        gone = {line % 2**64 for line in gone}
                        lines = [line for line, found in zip(lines, line_hashes(text, min_chars)) if found not in gone]
                        text = b"\n".join(lines)
                    n_dropped.append(n_lines[-1] - len(lines))
                    kept.append(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_lines", "n_dropped", "kept_text"],
                )

    shard = F.pmod("line", F.lit(shards)).alias("shard")
    arrays = shared.select(shard, "line", "docs", "last").groupBy("shard").applyInArrow(
        index, "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary, last binary"
    )
    arrays = arrays.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    packets = texts.mapInArrow(send, "shard long, copy long, lines binary, rows binary, owns binary")
    key = ["shard", "copy"]
    hits = arrays.groupBy(key).cogroup(packets.groupBy(key)).applyInArrow(probe, "row long, line long")
    gone = hits.groupBy("row").agg(F.collect_set("line").alias("gone"))
    out = texts.select("id", "text", "row").join(gone, "row", "left").select("id", "text", "gone")
    out = out.mapInArrow(cut, f"id {id_type}, n_lines long, n_dropped long, kept_text string")
    return out.withColumnRenamed("id", id_col)
