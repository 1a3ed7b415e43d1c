"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are counted: one of the texts
known to be good, one of the raw corpus. A document's importance is the ratio
of its likelihoods under the two. Adding Gumbel noise to the logarithm and
keeping the k largest sums draws k documents without replacement, in
proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import boxed, joined_bytes, kth_largest, table, text_blocks, unit_hash
from linkgauge.llm.word_hashes import IN_WORD, LOWER, WordHash, byte_values
from linkgauge.runtime import materialize

SLOT_BITS = 12
LABELLED_ROWS = 50_000
"""Labelled documents that the model of good texts is fitted on at most, drawn by a seeded hash."""

PRIOR_TOKENS = 1
"""N-grams a slot, spread like the raw corpus, that the model of good texts starts from."""

_REPEATED = 1


def gram_slots(texts: pa.Array, hasher: WordHash) -> tuple[np.ndarray, np.ndarray]:
    """Hash slot and text number of every n-gram of one and two tokens.

    A token is a word (A-Z lowered) or a run of symbols. A token that follows
    itself has one slot of its own whatever the token, so that stuttering
    texts look alike.
    """
    data, offsets = joined_bytes(texts)
    lowered = LOWER[data]
    kind = np.where(IN_WORD[lowered], 2, np.where((data <= 0x20), 0, 1)).astype(np.int8)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    edges = np.flatnonzero(edge)
    start, end = edges[:-1], edges[1:]
    real = kind[start] > 0 if len(start) else np.zeros(0, bool)
    start, end = start[real], end[real]
    doc = np.searchsorted(offsets, start, side="right") - 1
    one = hasher.of_bytes(byte_values(lowered), start, end)
    pair = doc[1:] == doc[:-1]
    first, second = one[:-1][pair], one[1:][pair]
    two = np.where(first == second, np.uint64(_REPEATED), (first * np.uint64(3) + second) * np.uint64(0x9E3779B97F4A7C15))
    slots = np.concatenate([one, two]) >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int64), np.concatenate([doc, doc[1:][pair]])


@dataclass
class QualityModel:
    """``weights``: log ratio of the two models for each slot; ``cut``: log importance that best parts
    good from bad labelled documents (minus infinity if no bad ones are known)."""
    weights: np.ndarray
    cut: float


def _best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The middle of the gap at which the shares of good values below and of bad values above add up to least."""
    if not len(good) or not len(bad):
        return float("-inf")
    values = np.sort(np.concatenate([good, bad]))
    edges = np.r_[values[0] - 1, (values[1:] + values[:-1]) / 2]
    lost = np.searchsorted(np.sort(good), edges) / len(good)
    passed = 1 - np.searchsorted(np.sort(bad), edges) / len(bad)
    return float(edges[np.argmin(lost + passed)])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        good_col: str = "quality", seed: int = 0) -> QualityModel:
    """Count both models and place the cut.

    The raw model covers all documents. Of the labelled ones at most
    ``LABELLED_ROWS`` are used: the good ones of one half for the model of good
    texts, the other half for the cut. Labels that are null or contradict each
    other are left out; without good labels every document has importance 1.
    """
    known = (labels.filter(F.col(good_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.min(good_col).alias("_good"), F.max(good_col).alias("_most"))
             .filter(F.col("_good") == F.col("_most"))
             .select("_id", F.col("_good").cast("int").alias("_good"), unit_hash(F.lit(seed), "_id").alias("_draw")))
    # The filter passes about twice the wanted rows, so that sorting them stays small however many labels there are.
    known = (known.filter(F.col("_draw") * F.lit(float(known.count())) <= 2 * LABELLED_ROWS)
             .orderBy("_draw", "_id").limit(LABELLED_ROWS)
             .withColumn("_fits", F.xxhash64("_draw") % 2 == 0).drop("_draw"))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # The labelled rows are bounded by LABELLED_ROWS.
    marked = rows.join(F.broadcast(known), "_id", "left").select(
        "text", F.coalesce(F.col("_fits") & (F.col("_good") == 1), F.lit(False)).alias("good"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, size = WordHash(), 1 << SLOT_BITS
        raw, good = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for block in text_blocks(batches, "text"):
            slots, doc = gram_slots(block.column("text"), hasher)
            raw += np.bincount(slots, minlength=size)
            good += np.bincount(slots[block.column("good").to_numpy(zero_copy_only=False)[doc]], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(raw), pa.array(good)], ["slot", "raw", "good"])

    counts = (marked.mapInArrow(count, "slot long, raw long, good long").groupBy("slot")
              .agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas().set_index("slot")
              .reindex(range(1 << SLOT_BITS), fill_value=0))
    raw, good = counts["raw"].to_numpy(np.float64), counts["good"].to_numpy(np.float64)
    weights = np.zeros(len(raw))
    if good.any():
        share, prior = raw / raw.sum(), PRIOR_TOKENS * len(raw)
        seen = raw > 0
        weights[seen] = np.log((good[seen] + prior * share[seen]) / (good.sum() + prior) / share[seen])
    judged = rows.join(F.broadcast(known.filter(~F.col("_fits"))), "_id")
    scores = log_importance(judged, weights, ["_good"]).toPandas()
    return QualityModel(weights, _best_cut(*(scores["log_importance"][scores["_good"] == g].to_numpy() for g in (1, 0))))


def log_importance(docs: DataFrame, weights: np.ndarray, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the log likelihood ratio of each text; 0 for null and empty texts."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHash()
        for block in text_blocks(batches, text_col):
            slots, doc = gram_slots(block.column(text_col), hasher)
            sums = np.bincount(doc, weights=weights[slots], minlength=block.num_rows)
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), pa.array(sums, pa.float64())],
                                             [*keep, "log_importance"])

    schema = T.StructType([docs.schema[c] for c in keep]).add("log_importance", "double")
    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(score, schema)


def _noisy(scored: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Adds ``draw``: log importance plus Gumbel noise that follows from the id."""
    noise = -F.log(-F.log(unit_hash(F.lit(seed), F.lit("noise"), id_col) + F.lit(2.0 ** -53)))
    return scored.withColumn("draw", F.col("log_importance") + noise)


def resample(docs: DataFrame, labels: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text",
             k: int | None = None, seed: int = 0) -> DataFrame:
    """The columns ``keep`` with ``log_importance``, ``draw`` and ``kept``: the ``k`` largest draws.

    Unless given, ``k`` is the number of documents whose importance exceeds
    the model's cut. Rows that tie with the last one are kept too, so repeated
    rows share their fate; an empty table gives no rows. ``keep`` holds
    ``id_col`` and none of the three new names.
    """
    model = fit(docs, labels, id_col, text_col, seed=seed)
    draws = materialize(_noisy(log_importance(docs, model.weights, [id_col], text_col), id_col, seed)
                        .select("log_importance", "draw"), "importance-draws")
    if k is None:
        k = draws.filter(F.col("log_importance") > model.cut).count()
    last = kth_largest(draws, "draw", min(k, draws.count())) if k and not draws.isEmpty() else float("inf")
    return _noisy(log_importance(docs, model.weights, keep, text_col), id_col, seed).withColumn(
        "kept", F.col("draw") >= last)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the resampling keeps, with their columns as they are."""
    rows = boxed(docs, doc_id="doc_id", text="text")
    return resample(rows, labels, ["row", "doc_id"]).filter("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each of the ``documents`` against those labelled good, and whether the sample keeps it."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "labels"), ["doc_id"])
