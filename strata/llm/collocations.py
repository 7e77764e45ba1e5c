"""Collocations of a corpus: frequent phrases, counted by dynamic itemset counting.

Documents are dealt into shards that are scanned in turn, round after round.
Phrases of all lengths are counted in the same scans: a longer phrase becomes
active as soon as the two phrases it is made of (without its last and without its
first word) have both reached the threshold, and is counted from the next shard
on until every shard has been scanned once since. So most long phrases are
counted well before the words have been counted to the end, and phrases that
cannot be frequent are hardly ever counted.

Which phrases are frequent is told to the scans by a table of fixed size that
holds, for each slot of the phrases' hashes, the scan from which on it counts.
Two phrases that share a slot cost needless counting, never a wrong count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.jobs import work_area
from strata.llm.storage import stored
from strata.llm.words import mix, text_slices

MIN_COUNT = 30
MAX_WORDS = 4
SHARDS = 3
COUNTS = "key long, size byte, since byte, n long"
SLOTS = 1 << 24  # one byte each

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ENDS_PIECE, _BETWEEN_WORDS = np.zeros(256, bool), np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN_WORDS[[*np.flatnonzero(_ENDS_PIECE), 0x20, 0x09]] = True


class Words(NamedTuple):
    """Words of texts of one language in order: the distinct ones, the number of each one in them, and the piece it stands in."""

    lang: str
    distinct: pa.Array
    codes: np.ndarray
    pieces: np.ndarray


def split_pieces(column: pa.Array, lang: str) -> Words:
    """Lower-case A to Z and split texts into pieces at ``.,;:!?`` and U+000A to U+000D, and those into words at space and tab."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Words(lang, pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, np.int32))
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = _LOWER[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[bounds - bounds[0]] = True
    inside = ~_BETWEEN_WORDS[data]
    first = new_text[:-1].copy()
    first[1:] |= ~inside[:-1]
    starts = np.flatnonzero(inside & first)
    pieces = np.cumsum(_ENDS_PIECE[data] | new_text[:-1], dtype=np.int32)[starts]
    letters = data[inside]
    limits = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, len(letters))
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(limits), pa.py_buffer(letters)]
    ).dictionary_encode()
    return Words(lang, words.dictionary, np.asarray(words.indices).astype(np.int64), pieces)


def _occurrences(words: Words, keys: np.ndarray, since: np.ndarray, longest: int) -> Iterator:
    """For each length: where its active phrases start, their hashes, and the scan from which on each is counted."""
    total = len(words.codes)
    at, key, began = np.arange(total), keys[words.codes], np.ones(total, np.uint8)
    for size in range(1, longest + 1):
        yield size, at, key, began
        mark, prefix = np.zeros(total + 1, np.uint8), np.zeros(total, np.uint64)
        active = since[key & np.uint64(SLOTS - 1)]
        # A slot that another phrase took earlier must not date a phrase back to before its own words were active.
        mark[at], prefix[at] = np.where(active > 0, np.maximum(active, began), 0), key
        at = np.flatnonzero((mark[:-1] > 0) & (mark[1:] > 0))
        at = at[at + size < total]
        at = at[words.pieces[at] == words.pieces[at + size]]
        began = np.maximum(mark[at], mark[at + 1])
        key = mix(prefix[at] * _BASE + keys[words.codes[at + size]])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Words, np.ndarray]]:
    """Words of one language at a time, with 64-bit hashes of the language and of language and word for each distinct one."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            for lang in pc.unique(part.column("lang")).to_pylist():
                words = split_pieces(part.column("text").filter(pc.equal(part.column("lang"), lang)), lang)
                head = xxh3_64_intdigest(lang.encode())
                hashed = [xxh3_64_intdigest(word, head) for word in words.distinct.cast(pa.large_binary()).to_pylist()]
                yield head, words, np.array(hashed, np.uint64)


def _counts(key: np.ndarray, size: int, since: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [key.view(np.int64), np.full(len(key), size, np.int8), since.astype(np.int8), n.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "size", "since", "n"])


def _marked(phrases: DataFrame) -> np.ndarray:
    """Which slots the phrases take: a bitmap that Spark puts together, of the same size however many there are."""
    slot = F.col("key").bitwiseAND(SLOTS - 1) + 1
    bitmaps = phrases.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    out = np.zeros((SLOTS >> 15, 1 << 15), bool)
    for bucket, bits in bitmaps.collect():
        out[bucket - 1] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return out.reshape(-1)


def _sent(spark: SparkSession, slots: np.ndarray) -> Broadcast:
    """A table of slots for all tasks, compressed: few slots are taken while a corpus is small."""
    return spark.sparkContext.broadcast(zlib.compress(slots.tobytes(), 1))


def _received(slots: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(slots.value), np.uint8)


def _frequent_keys(texts: DataFrame, min_count: int, max_words: int, shards: int) -> DataFrame:
    """``(key, n)`` of every phrase that occurs at least ``min_count`` times, from cyclic scans of the shards.

    The number of all words of a language is the count of its empty phrase. A phrase
    can only reach the threshold if one of the shards holds its share of it. A second
    table of fixed size holds the slots of such phrases, so the others are never
    added up over several shards.
    """
    spark = texts.sparkSession
    since, likely = np.zeros(SLOTS, np.uint8), np.zeros(SLOTS, bool)
    last_start, scan, scans, complete = 1, 0, [], []
    while scan < last_start + shards - 1:
        scan += 1
        table = _sent(spark, since)

        def count(batches: Iterator[pa.RecordBatch], scan: int = scan, table=table) -> Iterator[pa.RecordBatch]:
            since = _received(table)
            for language, words, keys in _by_language(batches):
                if scan <= shards:
                    yield _counts(np.array([language], np.uint64), 0, np.ones(1), np.array([len(words.codes)]))
                for size, _, key, began in _occurrences(words, keys, since, max_words):
                    counted = scan < began.astype(np.int64) + shards
                    key, first, n = np.unique(key[counted], return_index=True, return_counts=True)
                    yield _counts(key, size, began[counted][first], n)

        shard = texts.where(F.col("shard") == (scan - 1) % shards).select("lang", "text")
        found = shard.mapInArrow(count, COUNTS).groupBy("key", "size", "since").agg(F.sum("n").alias("n"))
        scans = [*scans, stored(found)][-shards:]
        likely |= _marked(scans[-1].where(F.col("n") * shards >= min_count))
        chosen = _sent(spark, likely)

        def choose(batches: Iterator[pa.RecordBatch], chosen=chosen) -> Iterator[pa.RecordBatch]:
            likely = _received(chosen) > 0
            for batch in batches:
                yield batch.filter(pa.array(likely[np.asarray(batch.column("key")) & (SLOTS - 1)]))

        counted = reduce(DataFrame.union, scans).where(F.col("since") > scan - shards).mapInArrow(choose, COUNTS)
        frequent = stored(counted.groupBy("key", "size", "since").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        new = _marked(frequent.where(F.col("size").between(1, max_words - 1))) & (since == 0)
        if new.any():
            since[new] = last_start = scan + 1
        complete.append(frequent.where(F.col("since") == scan - shards + 1).select("key", "n"))
        table.destroy()
        chosen.destroy()
    return reduce(DataFrame.union, complete)


def _spelled(texts: DataFrame, keys: DataFrame, max_words: int, shards: int) -> DataFrame:
    """``(lang, key, phrase, n_words)`` of the given phrases, each looked up in the first shards that hold it."""
    spark, found, missing = texts.sparkSession, [], keys.select("key")
    inner = _marked(keys).astype(np.uint8)
    for shard in range(shards):
        tables = _sent(spark, inner), _sent(spark, _marked(missing))

        def spell(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            inner, wanted = _received(tables[0]), _received(tables[1]) > 0
            for language, words, hashed in _by_language(batches):
                rows = [(words.lang, language - (language >> 63 << 64), "", 0)]
                for size, at, key, _ in _occurrences(words, hashed, inner, max_words):
                    hit = wanted[key & np.uint64(SLOTS - 1)]
                    key, first = np.unique(key[hit], return_index=True)
                    codes = words.codes[at[hit][first][:, None] + np.arange(size)]
                    used, places = np.unique(codes, return_inverse=True)
                    distinct = words.distinct.take(pa.array(used)).to_pylist()
                    phrases = [" ".join([distinct[c] for c in phrase]) for phrase in places.reshape(codes.shape).tolist()]
                    rows += zip([words.lang] * len(key), key.view(np.int64).tolist(), phrases, [size] * len(key))
                kinds = [pa.string(), pa.int64(), pa.string(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["lang", "key", "phrase", "n_words"])

        part = texts.where(F.col("shard") == shard).select("lang", "text")
        part = part.mapInArrow(spell, "lang string, key long, phrase string, n_words int").distinct().join(missing, "key")
        found.append(stored(part))
        missing = stored(missing.join(found[-1], "key", "left_anti"))
        for table in tables:
            table.destroy()
        if missing.isEmpty():
            break
    return reduce(DataFrame.union, found)


def frequent_phrases(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
    shards: int = SHARDS,
) -> DataFrame:
    """Every phrase of up to ``max_words`` words that a language holds at least ``min_count`` times, with its exact count.

    Returns ``(lang, phrase, n_words, n)``: words lower-cased and joined by one
    space; overlapping occurrences all count; a phrase never crosses the end of a
    piece or text. The empty phrase of a language stands for all its words.
    A null language is ``und``; null and empty texts have no words; repeated rows
    count as often as they stand there; an empty table gives empty results.
    Phrases are counted by 64-bit hashes: two different ones of a corpus with n
    distinct phrases share one with a chance of about n**2 / 2**65.
    """
    if shards * max_words > 126:
        raise ValueError("too many shards: scans are numbered in one byte")
    spark, folder = docs.sparkSession, work_area(docs.sparkSession, "shards")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(shards)))
    dealt.write.partitionBy("shard").parquet(folder)
    texts = spark.read.schema("lang string, text string, shard int").parquet(folder)
    keys = stored(_frequent_keys(texts, min_count, max_words, shards))
    return _spelled(texts, keys, max_words, shards).join(keys, "key").select("lang", "phrase", "n_words", "n")


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
    top: int = 2000, covered_percent: int = 80, shards: int = SHARDS,
) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together most.

    A phrase that occurs ``a`` times is cut in two wherever it can be; with ``l``
    and ``r`` the counts of both parts, its score is the smallest
    ``floor(2,000,000 a / (l + r))`` (on a tie, the earliest cut). Phrases are left
    out if a longer frequent phrase that contains them occurs at least
    ``covered_percent`` percent as often. Returns ``lang``, ``rank`` (by score, then
    count, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. See :func:`frequent_phrases` for what counts as a
    phrase and for odd input.
    """
    phrases = stored(frequent_phrases(docs, lang_col, text_col, min_count, max_words, shards))
    totals = phrases.where("n_words = 0").select("lang", "n")
    words, longer = F.split("phrase", " "), phrases.where("n_words >= 2")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = longer.select("lang", "phrase", "n_words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": part(1, F.col("k")), "rest": part(F.col("k") + 1, F.col("n_words") - F.col("k"))})
    counted = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(counted("first", "l"), ["lang", "first"]).join(counted("rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * cast(a as decimal(19))) div (cast(l as decimal(19)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")

    inner = longer.where("n_words >= 3").select("lang", "n", "n_words", words.alias("words"))
    inner = inner.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
    inside = F.array_join(F.slice("words", F.col("start"), F.col("size")), " ")
    inner = inner.groupBy("lang", inside.alias("phrase")).agg(F.max("n").alias("longest"))
    covered = F.expr(f"100 * cast(longest as decimal(19)) >= {int(covered_percent)} * cast(a as decimal(19))")
    scored = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
