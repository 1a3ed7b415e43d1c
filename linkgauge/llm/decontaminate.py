"""Benchmark decontamination: find passages of test items in training documents.

The windows of all test items form a hash set that every task holds. Each
document's windows are looked up in it, every match is verified word by word,
and matching spans, or documents that consist of them to a share, are removed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import joined_bytes, table, text_blocks
from linkgauge.llm.word_hashes import WordHash, Words
from linkgauge.runtime import materialize

WINDOW = 13
BROADCAST_BYTES = 32 << 20
"""Text of test items that is broadcast at once; more is scanned for in several passes."""
SPELLED_WINDOWS = 100_000
"""Windows whose words a task keeps at hand."""

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long"))),
    T.StructField("items", T.ArrayType(T.StringType()))])


class ItemWindows:
    """Windows of test items: ``window`` consecutive words, or the whole item if it has fewer.

    Of each window only the hash and the place are held, beside the items' texts, so that the table takes about ten times
    the text. The words are spelled out, and the items that share them listed, once a document has a window of that hash.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.ids = [item_id for item_id, _ in items]
        texts, hasher = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.string())], ["text"]), WordHash()
        held: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.uint8), *[np.zeros(0, np.int32)] * 3)]
        hashes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        n_bytes = n_words = n_items = 0
        for block in text_blocks([texts], "text"):
            words = Words(*joined_bytes(block.column("text")), hasher)
            widths = np.minimum(np.bincount(words.doc, minlength=block.num_rows), window)
            for width in np.unique(widths[widths > 0]).tolist():
                first, values = words.windows(width)
                own = widths[words.doc[first]] == width
                hashes[width].append((values[own], (first[own] + n_words).astype(np.int32)))
            held.append((words.data, *((part + before).astype(np.int32) for part, before in
                                       ((words.start, n_bytes), (words.end, n_bytes), (words.doc, n_items)))))
            n_bytes, n_words, n_items = n_bytes + len(words.data), n_words + len(words.start), n_items + block.num_rows
        self.data, self.start, self.end, self.item = (np.concatenate(parts) for parts in zip(*held))
        self.sorted = {}
        for width, parts in hashes.items():
            values, first = (np.concatenate(part) for part in zip(*parts))
            order = np.argsort(values)
            self.sorted[width] = values[order], first[order]
        # A bit for each leading part of a hash settles most lookups without a search.
        self.bits = {width: max(16, len(v).bit_length() + 4) for width, (v, _) in self.sorted.items()}
        self.seen = {}
        for width, (values, _) in self.sorted.items():
            self.seen[width] = np.zeros(1 << self.bits[width], bool)
            self.seen[width][values >> np.uint64(64 - self.bits[width])] = True
        self.spelled: dict[tuple[int, int], dict[bytes, tuple[str, ...]]] = {}

    def _items_by_words(self, width: int, at: int) -> dict[bytes, tuple[str, ...]]:
        """Item ids by the words of the windows that have the same hash as the one at ``at``, the first of them."""
        if (width, at) not in self.spelled:
            if len(self.spelled) >= SPELLED_WINDOWS:
                self.spelled.clear()
            values, places = self.sorted[width]
            found: dict[bytes, set[str]] = defaultdict(set)
            for k in places[at:np.searchsorted(values, values[at], side="right")].tolist():
                words = b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[k:k + width], self.end[k:k + width]))
                item_id = self.ids[self.item[k]]
                found[words].update([] if item_id is None else [item_id])
            self.spelled[width, at] = {words: tuple(ids) for words, ids in found.items()}
        return self.spelled[width, at]

    def matches(self, words: Words) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """First word, width and item ids of every window of a text block that is one of an item's."""
        for width, (values, _) in self.sorted.items():
            first, hashes = words.windows(width)
            likely = np.flatnonzero(self.seen[width][hashes >> np.uint64(64 - self.bits[width])])
            at = np.minimum(np.searchsorted(values, hashes[likely]), len(values) - 1)
            same = values[at] == hashes[likely]
            for k, place in zip(first[likely[same]].tolist(), at[same].tolist()):
                ids = self._items_by_words(width, place).get(words.spelled(k, width))
                if ids is not None:
                    yield k, width, ids


def _scan(windows: ItemWindows, texts: pa.Array, earlier: pa.Array | None, found: list[set[str]],
          hasher: WordHash):
    """Word counts, hit counts and hit byte spans of each text; adds item ids to ``found``."""
    data, offsets = joined_bytes(texts)
    words = Words(data, offsets, hasher)
    change = np.zeros(len(words.start) + 1, np.int64)
    for first, width, ids in windows.matches(words):
        change[first] += 1
        change[first + width] -= 1
        found[words.doc[first]].update(ids)
    hit = np.cumsum(change[:-1]) > 0
    if earlier is not None:
        for doc, spans in enumerate(earlier.to_pylist()):
            for span in spans:
                a, b = np.searchsorted(words.start, [span["start"] + offsets[doc], span["end"] + offsets[doc]])
                hit[a:b] = True
    at = np.flatnonzero(hit)
    apart = (np.diff(at) > 1) | (np.diff(words.doc[at]) > 0)
    opens, closes = at[np.r_[True, apart][:len(at)]], at[np.r_[apart, True][:len(at)]]
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for a, b in zip(opens.tolist(), closes.tolist()):
        doc = words.doc[a]
        spans[doc].append({"start": words.start[a] - offsets[doc], "end": words.end[b] - offsets[doc]})
    return (np.bincount(words.doc, minlength=len(texts)), np.bincount(words.doc[at], minlength=len(texts)), spans)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, carry: list[str], text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """For each document: the columns ``carry`` and a struct ``found``.

    ``found`` holds ``n_words``, ``n_hit`` (words inside a matching window),
    ``spans`` (byte ranges of runs of hit words in the UTF-8 text) and
    ``items`` (ids of the items found, in no order). Null or wordless texts
    and items match nothing; items without an id mark words but are not
    listed; repeated rows are treated one by one; with an empty benchmark
    nothing is hit. ``carry`` may not name a column ``found``.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).filter(
        F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes = max(1, -(-size // BROADCAST_BYTES))
    wanted = list(dict.fromkeys([*carry, text_col]))
    state = docs.select(*wanted)
    for n in range(passes):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == n) if passes > 1 else items
        # A function's data of more than a megabyte is broadcast by Spark.
        windows = ItemWindows([tuple(r) for r in part.collect()], window)
        keep = carry if n == passes - 1 else wanted

        def scan(batches: Iterable[pa.RecordBatch], windows=windows, keep=keep) -> Iterator[pa.RecordBatch]:
            hasher = WordHash()
            for block in text_blocks(batches, text_col):
                before = block.column("found") if "found" in block.schema.names else None
                named: list[set[str]] = [set() for _ in range(block.num_rows)]
                if before is not None:
                    named = [set(ids) for ids in before.field("items").to_pylist()]
                n_words, n_hit, spans = _scan(windows, block.column(text_col),
                                              None if before is None else before.field("spans"), named, hasher)
                found = pa.StructArray.from_arrays(
                    [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(spans, _SPANS),
                     pa.array([list(ids) for ids in named], pa.list_(pa.string()))], _FOUND.names)
                yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), found], [*keep, "found"])

        state = state.mapInArrow(scan, T.StructType([docs.schema[c] for c in keep]).add("found", _FOUND))
        if n < passes - 1:
            state = materialize(state, "benchmark-matches")
    return state


def is_contaminated(n_hit, n_words) -> F.Column:
    """At least one word in twenty lies inside a passage of a test item."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def _marked(docs: DataFrame, benchmark: DataFrame, text_col: str) -> tuple[DataFrame, str]:
    """The documents with numbered columns, which can't be taken for ``found`` beside them, and the text's column."""
    numbered = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    text = numbered.columns[docs.columns.index(text_col)]
    return benchmark_matches(numbered, benchmark, numbered.columns, text), text


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with their columns as they are, that are not contaminated."""
    marked, _ = _marked(docs, benchmark, text_col)
    return marked.filter(~is_contaminated(F.col("found.n_hit"), F.col("found.n_words"))).drop("found").toDF(*docs.columns)


def cut_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """All documents, with every passage of a test item cut out of the text."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def cut(text, ranges):
            if text is None or not len(ranges):
                return text
            data, at, parts = text.encode(), 0, []
            for r in ranges:
                parts.append(data[at:r["start"]])
                at = r["end"]
            return b"".join([*parts, data[at:]]).decode()
        return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    marked, text = _marked(docs, benchmark, text_col)
    return marked.withColumn(text, without(text, "found.spans")).drop("found").toDF(*docs.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` consists of passages of ``benchmark``, and of which items."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found.n_hit"), F.col("found.n_words")).alias("contaminated"))
