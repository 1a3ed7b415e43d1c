"""Language model scores from a hidden Markov model over the whole vocabulary.

Frequent words have a probability of their own in every latent state; all
others share the class of rare words and are told apart by their corpus count.
Baum-Welch counts are gathered in every partition and summed. The scaled
forward recursion then gives the exact likelihood of each text.

Words are told apart by 64-bit hashes, so word counts stay a distributed table
however large the vocabulary grows; only the frequent words travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import joined_bytes, kth_largest, table, text_blocks
from linkgauge.llm.word_hashes import NOT_SPACE, WordHash, Words
from linkgauge.runtime import materialize

STATES = 8
FREQUENT_WORDS = 1 << 15
PASSES = 2
"""Baum-Welch passes over all training texts."""

START_TEXTS = 1_500
START_PASSES = 15
"""The first state tables come from this many passes over this many texts; the full passes replace their counts."""

END = np.uint64(1)
PRIOR_TOKENS = 200.0
"""Tokens, spread like the whole corpus, that every state starts each pass with."""

BATCH_BYTES = 12 << 20
"""Text whose recursion runs side by side in one task."""


def hashed_tokens(texts: pa.Array, hasher: WordHash) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts, each text closed by ``END``, and its token count."""
    parts, counts = [], []
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for block in text_blocks([batch], "text"):
        data, offsets = joined_bytes(block.column("text"))
        words = Words(data, offsets, hasher, NOT_SPACE)
        ends = np.searchsorted(words.doc, np.arange(block.num_rows), side="right")
        parts.append(np.insert(words.hash, ends, END))
        counts.append(np.diff(ends, prepend=0) + 1)
    return (np.concatenate(parts), np.concatenate(counts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def token_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash as a signed integer) and its count ``n`` in the only column of ``texts``."""
    column = texts.columns[0]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHash(), []

        def merged() -> pa.RecordBatch:
            words = np.concatenate([w for w, _ in held])
            order = np.argsort(words)
            starts = np.flatnonzero(np.r_[True, np.diff(words[order]) > 0])
            sums = np.add.reduceat(np.concatenate([n for _, n in held])[order], starts)
            return pa.RecordBatch.from_arrays([pa.array(words[order][starts].view(np.int64)), pa.array(sums)], ["word", "n"])

        for block in text_blocks(batches, column):
            held.append(np.unique(hashed_tokens(block.column(column), hasher)[0], return_counts=True))
            if sum(len(w) for w, _ in held) > 2_000_000:
                yield merged()
                held.clear()
        if held:
            yield merged()

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class StateTables:
    """``words``: sorted hashes of the frequent words; a word's class is its place there, and the last class holds
    all other words. ``share``: corpus share of each class. ``start``, ``move`` and ``emit`` (class by state) are
    probabilities."""
    words: np.ndarray
    share: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))


class _SideBySide:
    """Token classes of many texts by position: all first tokens, then all second ones, the longest text first."""

    def __init__(self, classes: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ranks = np.empty(len(lengths), np.int64)
        ranks[self.order] = np.arange(len(lengths))
        self.longest = int(lengths.max())
        self.active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(self.longest + 1), side="right")
        self.starts = np.r_[0, np.cumsum(self.active[:-1])]
        text = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(len(classes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.classes = np.empty_like(classes)
        self.classes[self.starts[position] + ranks[text]] = classes
        self.rank = np.arange(len(classes)) - np.repeat(self.starts[:-1], self.active[:-1])

    def steps(self) -> Iterator[tuple[int, int]]:
        starts = self.starts.tolist()
        return zip(starts[:-1], starts[1:])


def forward(tables: StateTables, texts: _SideBySide) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities after each token, and each token's probability given those before it."""
    states, scale = tables.emit[texts.classes], np.empty(len(texts.classes), tables.emit.dtype)
    before = tables.start[None, :]
    for a, b in texts.steps():
        now = states[a:b]
        now *= before[:b - a] if a else before
        total = now.sum(axis=1)
        now /= total[:, None]
        scale[a:b] = total
        before = now @ tables.move
    return states, scale


def expected_counts(tables: StateTables, texts: _SideBySide) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of a batch of texts: starts, moves, and emissions by class and state."""
    states, scale = forward(tables, texts)
    moves = np.zeros_like(tables.move)
    steps = list(texts.steps())
    later = None  # for each text that goes on: emission times backward value of its next token, scaled
    for a, b in reversed(steps):
        now = states[a:b]
        weight = tables.emit[texts.classes[a:b]] / scale[a:b, None]
        if later is not None:
            moves += now[:len(later)].T @ later
            back = later @ tables.move.T
            now[:len(later)] *= back
            weight[:len(later)] *= back
        later = weight
    emissions = np.stack([np.bincount(texts.classes, weights=states[:, k], minlength=len(tables.emit))
                          for k in range(states.shape[1])], axis=1)
    return states[:texts.active[0]].sum(axis=0), moves * tables.move, emissions


def updated(tables: StateTables, starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> StateTables:
    """The tables that expected counts lead to, smoothed so that nothing becomes impossible."""
    emit = emissions + PRIOR_TOKENS * tables.share[:, None]
    return StateTables(tables.words, tables.share, ((starts + 1) / (starts + 1).sum()).astype(np.float32),
                       ((moves + 1) / (moves + 1).sum(axis=1, keepdims=True)).astype(np.float32),
                       (emit / emit.sum(axis=0)).astype(np.float32))


def _first_tables(words: np.ndarray, share: np.ndarray, sample: pa.Array, states: int, seed: int) -> StateTables:
    """Tables from a small sample: texts start in random states, which the passes then sort out."""
    tables = StateTables(words, share, np.zeros(0), np.zeros(0), np.zeros(0))
    hashes, lengths = hashed_tokens(sample, WordHash())
    classes = tables.classes(hashes)
    state = np.repeat(np.random.default_rng(seed).integers(0, states, len(lengths)), lengths)
    emissions = np.bincount(classes * states + state, minlength=len(share) * states).reshape(-1, states)
    sticky = np.full((states, states), 1.0) + np.eye(states) * 20 * states
    tables = updated(tables, np.ones(states), sticky, emissions)
    if len(lengths):
        texts = _SideBySide(classes, lengths)
        for _ in range(START_PASSES):
            tables = updated(tables, *expected_counts(tables, texts))
    return tables


def train(texts: DataFrame, counts: DataFrame, total: int, states: int = STATES, seed: int = 0) -> StateTables:
    """Baum-Welch over all rows of the one-column table ``texts``; ``counts`` and ``total`` are its token counts."""
    column = texts.columns[0]
    distinct = counts.count()
    least = kth_largest(counts, "n", min(FREQUENT_WORDS, distinct)) if distinct else 0
    frequent = counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    own = frequent["n"].to_numpy(np.float64)[order]
    share = np.r_[own, total - own.sum() + 1] / (total + 1)
    ends = counts.filter(F.col("word") == int(END)).agg(F.max("n")).first()[0] or 0  # one for each text
    drawn = texts.withColumn("_draw", F.rand(seed)).filter(F.col("_draw") * ends <= 2 * START_TEXTS)
    sample = drawn.orderBy("_draw").limit(START_TEXTS).select(column).toArrow()
    tables = _first_tables(words[order], share, sample.column(0).combine_chunks(), states, seed)

    for _ in range(PASSES):
        def gather(batches: Iterable[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            hasher, sums = WordHash(), None
            for block in text_blocks(batches, column, BATCH_BYTES):
                hashes, lengths = hashed_tokens(block.column(column), hasher)
                found = np.vstack(expected_counts(tables, _SideBySide(tables.classes(hashes), lengths)))
                sums = found if sums is None else sums + found
            if sums is not None:
                used = np.flatnonzero(sums.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in sums[used].T)],
                                                 ["row", *(f"s{k}" for k in range(states))])

        columns = [f"s{k}" for k in range(states)]
        summed = (texts.mapInArrow(gather, ", ".join(["row long", *(f"{c} double" for c in columns)])).groupBy("row")
                  .agg(*(F.sum(c).alias(c) for c in columns)).toPandas().set_index("row")
                  .reindex(range(1 + states + len(share)), fill_value=0.0)[columns].to_numpy())
        tables = updated(tables, summed[0], summed[1:states + 1], summed[states + 1:])
    return tables


def score(docs: DataFrame, training: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows of ``training``.

    Returns the columns ``keep`` with ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability with each token by itself, counts plus one) and ``score``
    (log10 probability under the hidden Markov model). Null counts as an empty
    text. Repeated rows count each time, and an empty table gives no rows. Without
    training rows every word is an unknown one. ``keep`` may not name any of the new columns.
    """
    texts = training.select(text_col)
    counts = materialize(token_counts(texts), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    tables = train(texts, counts, total)
    known = counts.filter(F.col("word").isin([])) if not len(tables.words) else counts
    frequent = dict(zip(["words", "n"], [tables.words, np.rint(tables.share[:-1] * (total + 1))]))
    rare_total, rare_distinct = total - int(frequent["n"].sum()), distinct - len(tables.words)

    def recurse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, log_counts = WordHash(), np.r_[np.log10(frequent["n"] + 1), 0.0]
        for block in text_blocks(batches, text_col, BATCH_BYTES):
            hashes, lengths = hashed_tokens(block.column(text_col), hasher)
            classes = tables.classes(hashes)
            doc = np.repeat(np.arange(block.num_rows), lengths)
            side = _SideBySide(classes, lengths)
            chain = np.empty(block.num_rows)
            chain[side.order] = np.bincount(side.rank, weights=np.log10(forward(tables, side)[1], dtype=np.float64))
            rare = classes == len(tables.words)
            n_rare = np.bincount(doc[rare], minlength=block.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(lengths), pa.array(chain),
                 pa.array(np.bincount(doc, weights=log_counts[classes], minlength=block.num_rows)),
                 pa.ListArray.from_arrays(np.r_[0, np.cumsum(n_rare)].astype(np.int32), hashes[rare].view(np.int64))],
                [*keep, "n_tokens", "chain", "frequent_log", "rare"])

    schema = T.StructType([docs.schema[c] for c in keep]).add("n_tokens", "long").add("chain", "double").add(
        "frequent_log", "double").add("rare", T.ArrayType(T.LongType()))
    chained = materialize(docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(recurse, schema), "chain-scores")
    chained = chained.withColumn("_row", F.monotonically_increasing_id())  # the same whenever the stored table is read

    found = (chained.select("_row", F.explode("rare").alias("word")).join(known, "word").groupBy("_row")
             .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count(F.lit(1)).alias("rare_known")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return chained.join(found, "_row", "left").select(
        *keep, "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rare_log - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("chain") + rare_log - F.size("rare") * float(np.log10(rare_total + rare_distinct + 1))).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each of the ``documents``, learned from six sevenths of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score(docs, docs.filter(~F.col("held_out")), ["doc_id", "held_out"])
