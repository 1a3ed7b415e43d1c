"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. Its result is written
as Parquet and read again, so a stage that fails starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.llm.corpus import table
from linkgauge.llm.decontaminate import drop_contaminated
from linkgauge.llm.exact_dedup import DigestIndex, drop_copies
from linkgauge.llm.importance import keep_good
from linkgauge.llm.jaccard_join import drop_near_copies
from linkgauge.llm.packing import place_documents
from linkgauge.runtime import materialize, scratch_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality sample, fitted on ``labels``, rejects."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return drop_copies(docs, DigestIndex(spark, scratch_path(spark, "digest-index"), id_type=id_type))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_copies(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that consist of passages of ``benchmark`` to a twentieth or more."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 4096 tokens."""
    return place_documents(docs)


STAGES = [
    ("quality selection", select_quality),
    ("exact deduplication", remove_copies),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_texts),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the places of their pieces in the sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
