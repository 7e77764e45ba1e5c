"""Ready-to-run text preparation jobs.

Each job takes a Spark session and the folder that holds the tables
(``documents``, ``labels``, ``embeddings``, ``conversations`` as Parquet),
applies one operator to a whole table and returns a DataFrame.
``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.jobs import work_area
from strata.llm.chats import rotate_perspectives
from strata.llm.collision_search import nearest_by_collisions
from strata.llm.collocations import collocations
from strata.llm.line_copies import remove_line_copies
from strata.llm.mixing import mix_sources, word_count
from strata.llm.near_copies import near_copies
from strata.llm.packing import pack_documents
from strata.llm.passages import remove_repeats
from strata.llm.quality import fit_quality_model, score_quality
from strata.llm.secrets import example_findings, find_secrets, fit_secret_forest
from strata.llm.storage import stored
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.tree_search import exact_top_k
from strata.llm.whitening import fit_whitening, usable_vectors, whiten


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: token counts, places and checksums."""
    path = work_area(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    read = read_token_files(spark, path)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def ranked_source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, documents without a source last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((rank - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    docs = stored(table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size")))
    mixed = mix_sources(docs, ranked_source_weights(docs), size=F.col("size"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken, "doc.source", "copies")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, alike in at least 85 percent of their shingles."""
    return near_copies(table(spark, data_dir, "documents"), percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row per piece."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_file(), end_id=0)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset", "context", "step",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeated passages take out, and a digest of what is left."""
    cut = remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, fit_quality_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation told from the side of each participant, with the ranges to train on."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of every document with the forest's verdict; only a digest of the candidate is shown."""
    found = find_secrets(table(spark, data_dir, "documents"), fit_secret_forest(example_findings(spark)))
    digest = F.sha2("candidate", 256).alias("candidate_sha256")
    return found.select("doc_id", "place", F.length("candidate").alias("length"), digest, "score", "is_secret")


def exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top 5 by inner product for every fiftieth embedding, against all others."""
    return exact_top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 5 nearest by cosine for every fiftieth embedding, among all others."""
    return nearest_by_collisions(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two to four words that keep together most in each language of the documents."""
    return collocations(table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many go because later documents share them, and a digest of what is left."""
    kept = remove_line_copies(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, whose entries are first made whole numbers.

    An entry c becomes ``floor(64 c) + 1,000,000``. ``deviation`` is the exact squared
    distance from the mean, in units of 1/n (null where it passes 64 bits). Vectors
    that are not as long as most take no part.
    """
    rows = usable_vectors(table(spark, data_dir, "embeddings")).select("vec_id", "embedding")
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    usual = (sizes.first() or [0])[0]
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    rows = rows.where(F.size("embedding") == usual).select("vec_id", whole.alias("embedding"))
    model = fit_whitening(rows)
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], names)
    sums = F.array(*[F.lit(s).cast("decimal(38)") for s in model.sums])
    apart = F.zip_with("embedding", sums, lambda x, s: x.cast("decimal(19)") * F.lit(model.n).cast("decimal(18)") - s)
    squared = F.aggregate(apart, F.lit(0).cast("decimal(38)"), lambda total, x: (total + x * x).cast("decimal(38)"))
    measured = rows.select("vec_id", squared.try_cast("long").alias("deviation"), "embedding")
    each = whiten(measured, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.array(*[F.lit(float(x)) for x in model.explained]), F.col("place"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
