"""Byte-pair encoding and decoding of whole texts with a given tokenizer file.

The tokenizer's own rules normalise a text and split it into words. The merges
of a word run over two short lists that lie side by side: its parts, and the
rank of the merge at each boundary between two of them. The boundary with the
lowest rank goes, and the ranks beside it are looked up again, until no
boundary has one. Every distinct word is merged once per task.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import table, text_blocks
from linkgauge.llm.packing import CACHED_WORDS, WordTokenizer

SHORT_PARTS = 256
"""Parts up to which scanning all ranks for the lowest is quicker than keeping them in a heap."""

CACHED_LETTERS = 64
"""Longer words are not kept for later."""

STRETCH = 1_000_000
"""Characters after which a long text is continued at its next space, to bound the memory of its normalisation."""

_NO_MERGE = 1 << 40


class Merges:
    """The merges of a byte-pair vocabulary."""

    def __init__(self, model: dict):
        if model.get("type") != "BPE" or model.get("dropout") or model.get("unk_token") or model.get("ignore_merges") \
                or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("only byte-pair vocabularies without unknown tokens, dropout and prefixes are supported")
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks, self.merged = {}, []
        for rank, (a, b) in enumerate(pairs):
            self.ranks[self.ids[a], self.ids[b]] = rank
            self.merged.append(self.ids[a + b])

    def encode(self, word: str) -> list[int]:
        """Ids of one word; letters that the vocabulary lacks are left out, as there is no id for them."""
        letters = [*word[:-1], word[-1] + self.suffix] if word else []
        parts = [i for i in map(self.ids.get, letters) if i is not None]
        return self._scan(parts) if len(parts) <= SHORT_PARTS else self._queue(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        rank_of = self.ranks.get
        ranks = [rank_of(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < _NO_MERGE:
            at = ranks.index(lowest)
            parts[at:at + 2] = [self.merged[lowest]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), _NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), _NO_MERGE)
        return parts

    def _queue(self, parts: list[int]) -> list[int]:
        """The same merges in the same order for a long word, in n log n steps."""
        n, rank_of = len(parts), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(rank, k) for k, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
        heapify(waiting)
        while waiting:
            rank, k = heappop(waiting)
            right = after[k]
            if parts[k] < 0 or right == n or rank_of((parts[k], parts[right])) != rank:
                continue  # a merge since then has changed this boundary
            parts[k], parts[right], after[k] = self.merged[rank], -1, after[right]
            if after[k] < n:
                before[after[k]] = k
            for a in (before[k], k):
                if a >= 0 and after[a] < n and (new := rank_of((parts[a], parts[after[a]]))) is not None:
                    heappush(waiting, (new, a))
        return [p for p in parts if p >= 0]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is printable in Latin-1, else
    the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class BytePairTokenizer(WordTokenizer):
    """Token ids of texts, and texts of token ids, equal to those of the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.merges = Merges(spec["model"])
        added = spec["added_tokens"]
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("special tokens must stand for exactly their text")
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if added else "(?!)").split

        texts = {i: s for s, i in self.merges.ids.items()} | {t["id"]: t["content"] for t in added}
        self.by_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        if spec.get("decoder") and not self.by_bytes:
            raise ValueError("only byte-level decoders are supported")
        letters = _byte_letters()
        self.texts = [bytes(letters[c] for c in s) if self.by_bytes and all(c in letters for c in s) else s.encode()
                      for s in (texts.get(i, "") for i in range(max(texts) + 1))]

    def _word(self, word: str) -> bytes:
        parts = [word.translate(self.spelled)] if self.is_letters(word) else [p for p, _ in self.split(word)]
        ids = b"".join([self.parts.get(p) or self._part(p) for p in parts])
        if len(word) <= CACHED_LETTERS:
            self.words[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = array("I", self.merges.encode(part)).tobytes()
        if len(part) <= CACHED_LETTERS:
            self.parts[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if max(len(self.words), len(self.parts)) > CACHED_WORDS:
            self.words.clear()
            self.parts.clear()
        return b"".join([self.added.get(s) or self._plain(s) for s in self.cut_added(text) if s])

    def _plain(self, text: str) -> bytes:
        if not self.by_word:
            text = self.normalize(text)
            parts = [p for p, _ in self.split(text)] if self.split else [text]
            return b"".join([self.parts.get(p) or self._part(p) for p in parts])
        known, new, ids = self.words.get, self._word, []
        for stretch in [text] if len(text) <= STRETCH else re.findall(rf"(?s).{{{STRETCH}}}[^ ]*|.+", text):
            words = stretch.lower().split() if self.is_plain(stretch) else self.normalize(stretch).split(" ")
            ids += [known(w) or new(w) for w in words]
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included."""
        texts = map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return (b"" if self.by_bytes else b" ").join(texts).decode("utf-8", "replace")


def encoded(docs: DataFrame, tokenizer_file: str, keep: list[str], text_col: str = "text", decoded: bool = False) -> DataFrame:
    """The columns ``keep`` of every row with the token ``ids`` of its text, and the text ``decoded`` from them if asked for.

    ``ids`` is binary: one little-endian unsigned 32-bit integer for each token
    (``numpy.frombuffer(ids, "<u4")``), without added start or end tokens. Null and empty
    texts have no ids and decode to an empty text. Texts are encoded whole, however
    long; equal texts get equal ids, repeated rows stay, and an empty table
    gives no rows. Columns outside ``keep`` don't matter; ``keep`` may not name
    a new column.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    new = ["ids", *["decoded"] * decoded]
    schema = T.StructType([docs.schema[c] for c in keep]).add("ids", "binary")
    schema = schema.add("decoded", "string") if decoded else schema

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = BytePairTokenizer(tokenizer_json)
        gc.disable()  # the word caches hold no cycles, and scanning them again and again is slow
        try:
            for block in text_blocks(batches, "_text"):
                ids = [tokens.encode(text or "") for text in block.column("_text").to_pylist()]
                columns = [pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(tokens.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), *columns], [*keep, *new])
        finally:
            gc.enable()

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(encode, schema)


def decoded(encoded_rows: DataFrame, tokenizer_file: str, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """The columns ``keep`` with the text ``decoded`` from stored ids; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = BytePairTokenizer(tokenizer_json)
        for block in text_blocks(batches, "_ids"):
            texts = pa.array([tokens.decode(ids or b"") for ids in block.column("_ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), texts], [*keep, "decoded"])

    schema = T.StructType([encoded_rows.schema[c] for c in keep]).add("decoded", "string")
    return encoded_rows.select(*keep, F.col(ids_col).alias("_ids")).mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for each of the ``documents``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = encoded(table(spark, folder, "documents"), tokenizer_file, ["doc_id"], decoded=True)
    return rows.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
