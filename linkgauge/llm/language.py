"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed character n-grams. Every
language is described by several centroids, found by clustering part of its
training texts, so that prose, tables and shouted text may differ. A text takes
the language of the closest centroid by cosine; if even that is farther away
than nearly all training texts of the language, the prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import joined_bytes, table, text_blocks
from linkgauge.runtime import broadcast_if_small, materialize

DIMENSIONS = 1 << 12
TEXTS_PER_LANGUAGE = 2_000
"""Labelled texts of each language that are clustered; document frequencies come from all training texts."""

CENTROIDS_PER_LANGUAGE = 4
REJECTED_SHARE = 0.001
"""Share of a language's own training texts that lie beyond its rejection distance."""

UNKNOWN = "und"


def gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed byte n-grams (2 and 3 bytes, ASCII lowered, runs without letters as one blank) and
    whether each text has a letter. In the n-grams, every byte outside ASCII counts as part of a letter."""
    data, offsets = joined_bytes(texts)
    n = len(texts)
    lowered = data | np.uint8(0x20)
    letter = ((lowered >= 97) & (lowered <= 122)) | (data >= 0x80)
    doc = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    lettered = np.bincount(doc[letter & (data < 0x80)], minlength=n) > 0
    for i in np.flatnonzero(~lettered):
        lettered[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    symbol = np.where(data >= 0x80, data, np.where(letter, lowered, np.uint8(32)))
    first = np.zeros(len(data), bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    keep = letter | first
    keep[1:] |= letter[:-1]  # of a run without letters, its first byte stays
    symbol, doc = symbol[keep].astype(np.uint32), doc[keep]
    counts = np.zeros(n * DIMENSIONS, np.float32)
    for width, factor in ((2, 0x9E3779B1), (3, 0x85EBCA6B)):
        if len(symbol) < width:
            continue
        code = np.uint32(width)
        for k in range(width):
            code = code * np.uint32(257) + symbol[k:len(symbol) - width + 1 + k]
        same = doc[:len(code)] == doc[width - 1:]
        slot = (code[same] * np.uint32(factor)) >> np.uint32(32 - 12)
        counts += np.bincount(doc[:len(code)][same] * np.int64(DIMENSIONS) + slot, minlength=len(counts))
    return counts.reshape(n, DIMENSIONS), lettered


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit_rows(np.log1p(counts) * weights)


@dataclass
class LanguageModel:
    """``weights``: inverse document frequency of each dimension; one row of ``centroids``, one entry of
    ``languages`` and one of ``reach`` (lowest accepted cosine) for each centroid."""
    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray


def _clusters(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids by spherical k-means; each start is the text least like the centroids so far."""
    centroids = _unit_rows(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(count, len(vectors)):
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        members = np.eye(len(centroids), dtype=np.float32)[nearest]
        centroids = _unit_rows(members.T @ vectors)[members.sum(axis=0) > 0]
    return centroids


def _small_blocks(batches: Iterable[pa.RecordBatch], column: str, rows: int = 512) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, column):
        for at in range(0, block.num_rows, rows):
            yield block.slice(at, rows)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> LanguageModel:
    """Learn from rows with a text and a language; others are left out.

    Document frequencies cover all rows. Of each language at most
    ``TEXTS_PER_LANGUAGE`` texts, drawn at random by a fixed seed, are clustered.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull())

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(DIMENSIONS, np.int64)
        for block in _small_blocks(batches, "text"):
            counts, _ = gram_counts(block.column("text"))
            seen += (counts > 0).sum(axis=0)
            total += block.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[total, seen]), pa.array(np.arange(-1, DIMENSIONS))], ["n", "slot"])

    totals = (rows.select("text").mapInArrow(frequencies, "n long, slot long").groupBy("slot").agg(F.sum("n").alias("n"))
              .toPandas().set_index("slot")["n"].reindex(range(-1, DIMENSIONS), fill_value=0).to_numpy())
    weights = (np.log((1 + totals[0]) / (1 + totals[1:])) + 0.1).astype(np.float32)

    # A draw that passes about twice the wanted texts comes first, so that no task sees a whole language.
    sizes = broadcast_if_small(materialize(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_n")), "language-sizes"))
    drawn = rows.withColumn("_draw", F.rand(seed)).join(sizes, "lang").filter(
        F.col("_draw") * F.col("_n") <= 2 * TEXTS_PER_LANGUAGE)
    chosen = drawn.withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_draw"))).filter(
        F.col("_rank") <= TEXTS_PER_LANGUAGE).select("text", "lang")

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        batch = pa.RecordBatch.from_pandas(texts[["text"]], preserve_index=False)
        parts = [gram_counts(block.column("text")) for block in _small_blocks([batch], "text")]
        lettered = np.concatenate([has for _, has in parts])
        vectors = _vectors(np.vstack([counts for counts, _ in parts])[lettered], weights)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
        centroids = _clusters(vectors, CENTROIDS_PER_LANGUAGE)
        reach = float(np.quantile((vectors @ centroids.T).max(axis=1), REJECTED_SHARE))
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centroids), "reach": reach})

    found = chosen.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, reach double").orderBy(
        "lang").toPandas()
    centroids = np.array(found["centroid"].tolist(), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(weights, found["lang"].tolist(), centroids, found["reach"].to_numpy(np.float64))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` (cosine to the closest centroid) and ``rejected``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model knows no language. A rejected text keeps its
    closest language, so that the caller decides what rejection means.
    """

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for block in _small_blocks(batches, text_col):
            counts, lettered = gram_counts(block.column(text_col))
            score, nearest = np.zeros(len(counts)), np.full(len(counts), len(model.languages))
            if model.languages:
                cosines = _vectors(counts, model.weights) @ model.centroids.T
                nearest = np.where(lettered, cosines.argmax(axis=1), nearest)
                score = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(names[nearest], pa.string()), pa.array(score),
                 pa.array(score < np.r_[model.reach, np.inf][nearest])], [*keep, "lang_pred", "score", "rejected"])

    schema = T.StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double").add(
        "rejected", "boolean")
    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(classify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every one of the ``documents``, learned from two thirds of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, folder, "documents").withColumn("held_out", held_out)
    model = train(docs.filter(~F.col("held_out")).select("text", "lang"))
    return predict(docs.select("doc_id", "held_out", "text"), model, ["doc_id", "held_out"])
