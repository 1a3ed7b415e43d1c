"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest. A batch of documents is reduced to one candidate per text, a
sort-merge anti-join drops the candidates whose text the index already holds,
and the rest are appended. As the index is bucketed, neither this join nor a
later batch shuffles it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgauge.llm.corpus import boxed, table
from linkgauge.runtime import materialize, scratch_path, shuffle_partitions

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text) -> F.Column:
    """SHA-256 (lower-case hex) of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


class DigestIndex:
    """Table of the texts seen so far: ``digest``, the id of the document that
    stands for the text, and its length.

    ``location`` is a folder shared by all executors. The number of buckets and the type of
    the ids are stored beside it, in ``location`` + ``-settings``, and hold whenever the index is
    opened again. Asking for others then is an error, as Spark would look for texts in the wrong buckets.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None, id_type: str | None = None):
        self.spark = spark
        settings, made = f"{location.rstrip('/')}-settings", "buckets int, id_type string"
        try:
            stored = spark.read.schema(made).json(settings).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = None
        self.buckets, id_type = (buckets or (stored.buckets if stored else shuffle_partitions(spark)),
                                 id_type or (stored.id_type if stored else "bigint"))
        if stored and (self.buckets, id_type) != tuple(stored):
            raise ValueError(f"the index has {stored.buckets} buckets and ids of type {stored.id_type}, "
                             f"not {self.buckets} and {id_type}")
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.name} (digest STRING, keep_id {id_type}, keep_chars INT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        if not stored:
            if not self.rows().isEmpty():
                raise ValueError(f"the index lacks its settings: {settings}")
            spark.createDataFrame([(self.buckets, id_type)], made).coalesce(1).write.json(settings)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_unseen(self, candidates: DataFrame) -> DataFrame:
        """Append the candidates (one per digest) whose digest the index lacks, and return them."""
        unseen = candidates.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        # The new rows go to a table of their own first: a job may not write to a table that it reads.
        fresh = materialize(unseen.select("digest", "keep_id", "keep_chars"), "unseen-digests")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)
        return fresh


def dedup_decisions(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. A text that the index holds already keeps its document
    there; of a new text the longest original stays, then the smallest id.
    ``group_size`` counts the batch's documents with that text. A repeated row
    (same id and text) gets the same decision each time. An empty table gives
    no rows, and columns besides the id and the text are ignored.
    """
    return _decided(docs, index, id_col, text_col)[0]


def _decided(docs: DataFrame, index: DigestIndex, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The decisions, and the rows that the index got from this batch."""
    digests = materialize(docs.select(
        F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars")), "text-digests")
    groups = (digests.groupBy("digest")
              .agg(F.min(F.struct((-F.col("chars")).alias("less"), "doc_id")).alias("best"),
                   F.count(F.lit(1)).alias("group_size"))
              .select("digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.less")).alias("keep_chars"),
                      "group_size"))
    groups = materialize(groups, "text-groups")
    fresh = index.append_unseen(groups)
    settled = groups.select("digest", "group_size").join(index.rows().hint("merge"), "digest")
    # Copies of one text can be a third of all rows: both sides are shuffled here, so Spark may split that text.
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return digests.join(settled, "digest").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256")), fresh


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose text is new to the index, one for each text, with all their columns.

    Follows the decisions of ``dedup_decisions``; of repeated rows one stays. Documents
    that are delivered again are known by then, so store the result before the next batch.
    """
    decisions, fresh = _decided(docs, index, id_col, text_col)
    new = fresh.select(F.col("digest").alias("text_sha256"))
    kept = decisions.filter("kept").join(new, "text_sha256", "left_semi").select(
        F.col("doc_id").alias("keep_id"), F.col("text_sha256").alias("keep_digest"))
    rows = boxed(docs, id=id_col, digest=text_digest(F.col(text_col)))
    matched = rows.join(kept, F.col("digest").eqNullSafe(F.col("keep_digest"))
                        & F.col("id").eqNullSafe(F.col("keep_id")), "left_semi")
    return matched.dropDuplicates(["digest", "id"]).select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text of ``documents``, judged against a new index."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return dedup_decisions(table(spark, folder, "documents"), index)
