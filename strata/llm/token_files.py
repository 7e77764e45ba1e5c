"""Token files: whole texts as compressed token ids with an offset index.

A token file set is a folder with two Parquet tables:

``ids``
    one row per block of consecutive documents in ascending id order. ``frames``
    holds one Zstandard frame per document, ``ends`` the byte at which each
    frame ends, ``docs`` and ``tokens`` the document ids and their token counts.
    ``shard`` numbers the write task, ``before`` counts the shard's tokens ahead
    of the block, and ``first`` and ``last`` bound the block's document ids, so
    that one document is found through Parquet's statistics and only its own
    frame is decompressed.
``dictionary``
    the Zstandard dictionary that all frames share, trained on serialized token
    ids, with its SHA-256. Each block names the hash it was written with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tokens import text_encoder
from strata.llm.words import text_slices

DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 1000  # documents, and
SAMPLE_STRETCHES, STRETCH_CHARACTERS = 10, 1000  # stretches spread over the whole of each, that the dictionary is trained on
BLOCK_BYTES = 1 << 20


def _serialized(ids: bytes, end_id: int) -> bytes:
    """Ids of one document with the end id, in 16 bits each where they fit, else 32; the first byte tells which."""
    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\x04" + ids.astype("<u4").tobytes()


def _parsed(data: bytes) -> bytes:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4").tobytes()


def _spread_stretches(text: Column) -> Column:
    """Evenly spaced stretches of a long text, from its beginning to its end; a shorter text whole."""
    room = F.length(text) - STRETCH_CHARACTERS
    starts = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_STRETCHES - 1)), lambda i: F.floor(room * i / (SAMPLE_STRETCHES - 1)).cast("int") + 1)
    stretches = F.transform(starts, lambda start: F.substring(text, start, F.lit(STRETCH_CHARACTERS)))
    return F.when(F.length(text) > SAMPLE_STRETCHES * STRETCH_CHARACTERS, F.array_join(stretches, " ")).otherwise(text)


def _dictionary(texts: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary trained on a bounded sample of documents; empty where there is too little to train on."""
    place = F.xxhash64("id")
    # The places are settled on the ids alone, so that each task sends only its few chosen texts.
    last = texts.select(place.alias("place")).orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place")).first()[0]
    chosen = texts.where(place <= F.lit(last)).select("id", _spread_stretches(F.col("text")).alias("text"))
    sample = [r["text"] for r in chosen.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS).collect()]
    try:
        samples = [_serialized(ids, end_id) for ids in text_encoder(tokenizer).encode(sample)]
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary_arguments(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to a new token file set at ``path``.

    A null text counts as empty and so holds the end id alone. Null ids come
    first; rows that repeat an id are each written, ordered by their text. An
    empty table gives a readable file set without documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = _dictionary(texts, tokenizer, end_id)
    digest = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(digest, bytearray(shared))], "hash string, data binary").write.parquet(f"{path}/dictionary")
    id_type = texts.schema["id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **_dictionary_arguments(shared))
        before = 0
        for batch in batches:
            for part in text_slices(batch, "text", BLOCK_BYTES * 2):
                data = [_serialized(ids, end_id) for ids in encoder.encode(part.column("text").to_pylist())]
                frames = [compressor.compress(d) for d in data]
                tokens = [(len(d) - 1) // d[0] for d in data]
                ids = part.column("id")
                yield pa.RecordBatch.from_pylist([{
                    "before": before, "first": ids[0].as_py(), "last": ids[-1].as_py(), "docs": ids.to_pylist(),
                    "tokens": tokens, "ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames),
                }], pa.schema([("before", pa.int64()), ("first", ids.type), ("last", ids.type), ("docs", pa.list_(ids.type)),
                               ("tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary())]))
                before += sum(tokens)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    written = ordered.mapInArrow(
        blocks, f"before long, first {id_type}, last {id_type}, docs array<{id_type}>, tokens array<long>, "
        "ends array<long>, frames binary",
    )
    written.select(F.spark_partition_id().alias("shard"), F.lit(digest).alias("dictionary"), "*").write.parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str, only: Column | None = None) -> DataFrame:
    """Documents of a token file set: ``id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers).

    ``only`` selects blocks before they are read, by their ``first`` and ``last`` document ids.
    """
    stored = spark.read.parquet(f"{path}/ids")
    digest, shared = spark.read.parquet(f"{path}/dictionary").first()
    in_block = F.aggregate("tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = stored.groupBy("shard").agg(F.sum(in_block).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    blocks = (stored if only is None else stored.where(only)).join(shards, "shard")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(**_dictionary_arguments(bytes(shared)))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if row["dictionary"].as_py() != digest:
                    raise ValueError(f"block was written with dictionary {row['dictionary']}, not {digest}")
                frames, ends = memoryview(row["frames"].as_buffer()), row["ends"].as_py()
                ids = [_parsed(decompressor.decompress(frames[a:b])) for a, b in zip([0, *ends], ends)]
                tokens = np.asarray(row["tokens"].values)
                start = row["offset"].as_py() + row["before"].as_py() + np.cumsum(tokens) - tokens
                yield pa.RecordBatch.from_arrays(
                    [row["docs"].values, pa.array(start, pa.int64()), pa.array(tokens, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "start", "n_tokens", "ids"],
                )

    id_type = stored.schema["first"].dataType.simpleString()
    return blocks.mapInArrow(documents, f"id {id_type}, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id) -> DataFrame:
    """One document of a token file set, read through the block bounds."""
    near = (F.col("first") <= F.lit(doc_id)) & (F.col("last") >= F.lit(doc_id))
    return read_token_files(spark, path, near).where(F.col("id") == F.lit(doc_id))
