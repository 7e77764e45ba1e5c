"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps of ``docs``;
``sf_dir`` is the folder of the input tables. Between stages the documents are
written as Parquet and read again, so a run can be taken up after any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.jobs import ranked_source_weights, table, tokenizer_file
from strata.llm.mixing import mix_sources
from strata.llm.near_copies import near_copies
from strata.llm.packing import pack_documents
from strata.llm.quality import fit_quality_model, keep_good
from strata.llm.secrets import example_findings, fit_secret_forest, mask_secrets
from strata.llm.storage import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels table, does not reject."""
    return keep_good(docs, fit_quality_model(docs, table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Documents without id all stay."""
    kept = near_copies(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.where("doc_id is null")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    return mask_secrets(docs, fit_secret_forest(example_findings(spark)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    mixed = mix_sources(docs, ranked_source_weights(docs)).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack_documents(docs, tokenizer_file(), end_id=0).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
