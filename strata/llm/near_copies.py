"""Near-copy detection with HyperMinHash sketches.

1. Each document becomes the set of its distinct word shingles. Documents with
   equal sets are folded into the one with the smallest id.
2. Each distinct set gets a HyperMinHash sketch: per bucket of the hash space,
   the leading-zero count of the bucket's smallest hash and the mantissa bits
   that follow, in 16 bits. Buckets that hold nothing borrow another's register.
3. Bands of registers propose which sets may be alike. Sets that share a band
   are gathered into candidate groups.
4. Inside a group, the registers give a collision-corrected estimate of each
   pair's similarity; pairs that can reach the threshold are confirmed on the
   full sets, until the group's connections are known. Large groups are split
   into blocks and every pair of blocks is a task of its own, so no task and no
   intermediate table holds all pairs.
5. Confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import stored
from strata.llm.words import mix, split_words, text_slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
REGISTERS = 240
BAND_REGISTERS = 6
MANTISSA_BITS = 10
BLOCK_SETS = 128  # sets of a candidate group compared in one block, and
BLOCK_SHINGLES = 1 << 20  # shingles they may hold together

_EDGES = np.array([i * 2**64 // REGISTERS for i in range(REGISTERS)], np.uint64)
# For each register, all buckets in the order in which it looks for one that holds a hash: its own first.
_PROBES = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)) * (1 - np.eye(REGISTERS)), axis=1)
# Chance that the registers of different smallest hashes agree: a third for the zeros, 2**-bits for the mantissa.
_COLLISION = 2.0**-MANTISSA_BITS / 3
_BAND_WEIGHTS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)

_SKETCH = "id {id}, n_shingles long, set_key binary, bands array<long>"


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text with fewer words than ``width`` has its whole word sequence as one
    shingle; a text without words, or null, has none.
    """
    words = split_words(column)
    hashes = word_hashes(words, lower=True)
    windows = window_hashes(hashes, width)
    sets = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= width:
            sets.append(np.unique(windows[lo : hi - width + 1]))
        elif hi > lo:
            sets.append(mix(window_hashes(hashes[lo:hi], hi - lo) + np.uint64(hi - lo)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty set of 64-bit hashes."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    smallest = shingles[np.minimum(first, len(shingles) - 1)] - _EDGES
    mantissa, exponent = np.frexp(smallest.astype(np.float64) + 1)
    zeros = (65 - exponent).astype(np.uint16)
    out = (zeros << MANTISSA_BITS) + ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = _PROBES[empty]
        out[empty] = out[order[np.arange(len(empty)), np.argmax(filled[order], axis=1)]]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band; bands at different positions never share keys by design."""
    terms = (sketch.astype(np.uint64) + np.uint64(1)) * _BAND_WEIGHTS
    return mix(terms.reshape(-1, BAND_REGISTERS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            keys = [xxhash.xxh3_128_digest(s.data) if len(s) else None for s in sets]
            bands = [band_keys(registers(s)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"],
            )


class _Forest:
    """Union-find over positions 0 to n-1."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent

    def join(self, i: int, j: int) -> None:
        self.parent[self.root(j)] = self.root(i)


def confirmed_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever ``100 * intersection >= percent * union`` connects among the sets.

    With two different values in ``side``, only pairs across the sides count.
    A pair is skipped when its sets are connected already, when their sizes
    rule the link out, or when the register estimate lies more than six
    standard deviations below the threshold.
    """
    level = percent / 100
    sketch = np.stack([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    across = side.min() != side.max()
    forest = _Forest(len(sets))
    for i in range(len(sets) - 1):
        later = np.arange(i + 1, len(sets))
        fits = 100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])
        if across:
            fits &= side[later] != side[i]
        later = later[fits & (forest.roots()[later] != forest.root(i))]
        alike = (sketch[later] == sketch[i]).mean(axis=1)
        estimate = (alike - _COLLISION) / (1 - _COLLISION)
        doubt = 6 * np.sqrt(level * (1 - level) / np.minimum(REGISTERS, sizes[later])) + 1e-9
        likely = estimate >= level - doubt
        for j in later[likely][np.argsort(-estimate[likely], kind="stable")].tolist():
            if forest.root(i) == forest.root(j):
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                forest.join(i, j)
                yield i, j


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose word shingles are alike, directly or through others.

    Two documents are linked when their sets of distinct five-word shingles
    (A-Z read as a-z) have a Jaccard similarity of at least ``percent`` / 100.
    Returns per row of ``docs``: the id column, ``n_shingles``,
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (the row's id is its component's).

    Null, empty and blank texts have no shingles and link with nothing. A row
    without id can't be linked: it forms a component of its own with a null
    ``component_id`` and is kept. Rows that repeat an id are one document: they
    share its component. An empty table gives an empty result. Other columns
    are ignored. A link at exactly the threshold escapes all 40 bands with a
    chance of about 5 in a million at 80 percent, 6 in a billion at 85.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketch = stored(texts.mapInArrow(_sketches, _SKETCH.format(id=kind)))

    usable = sketch.where("id is not null and n_shingles > 0")
    distinct = usable.groupBy("set_key").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"),
                                             F.first("n_shingles").alias("size"))
    distinct = stored(distinct)
    bands = distinct.select("rep", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("rep").alias("root"), F.max("rep").alias("last")).where("root < last")
    groups = connected_components(bands.join(shared, "band").select("rep", "root"), "rep", "root")

    members = groups.join(distinct.select(F.col("rep").alias("vertex"), "size"), "vertex")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = members.join(blocks, "component").select(
        F.col("vertex").alias("id"), "component", "blocks",
        F.pmod(F.xxhash64("vertex"), "blocks").cast("int").alias("block"),
    )
    pairs = (
        texts.join(members, "id")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("id", "text", "component", "block", F.least("block", "other").alias("lo"),
                F.greatest("block", "other").alias("hi"))
    )

    def confirm(group: pa.Table) -> pa.Table:
        ids, side = group.column("id"), np.asarray(group.column("block"))
        sets = shingle_sets(group.column("text"))
        full = [i for i, s in enumerate(sets) if len(s)]
        found = list(confirmed_links([sets[i] for i in full], side[full], percent)) if len(full) > 1 else []
        ends = [ids.take(pa.array([full[pair[k]] for pair in found], pa.int64())) for k in (0, 1)]
        return pa.table({"a": ends[0], "b": ends[1]})

    links = pairs.groupBy("component", "lo", "hi").applyInArrow(confirm, f"a {kind}, b {kind}")
    # Rows that repeat an id with another text tie their sets together.
    copies = usable.join(distinct.select("set_key", "rep"), "set_key").select("id", "rep")
    twice = copies.groupBy("id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a < b").select("a", "b")
    found = connected_components(links.unionByName(twice)).withColumnRenamed("vertex", "rep")

    root = sketch.join(distinct.select("set_key", "rep"), "set_key", "left").join(found, "rep", "left")
    component = F.coalesce("component", "rep", "id")
    component = F.when(F.col("id").isNotNull(), component)
    return root.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
