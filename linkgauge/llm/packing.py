"""Packing of tokenized documents into training sequences of a fixed size: best-two-fit.

Documents are tokenized once; only those longer than a sequence are cut. The
pieces are dealt at random into groups that one task packs by itself, so a
group wastes part of one sequence at most. Within a group a sequence is filled
greedily with the largest pieces that fit. If a gap stays, its smallest piece
makes room for two unpacked pieces that fill the widened gap more tightly.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import table, text_blocks
from linkgauge.runtime import materialize

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 40_000
"""Pieces that one task packs together (a few megabytes of lengths and places)."""

CACHED_WORDS = 500_000


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers, with a cache of words.

    Where the tokenizer drops white space and so treats each word by itself,
    every distinct word is encoded once; other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        split = self.tokenizer.pre_tokenizer
        self.split = split.pre_tokenize_str if split else None
        self.by_word = bool(split) and self.tokenizer.post_processor is None and (
            [p for p, _ in self.split("a b")] == [p for w in "ab" for p, _ in self.split(w)])
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        # Characters that the tokenizer only lowers need no Unicode normalisation, and words of plain
        # letters no splitting. Both sets are read off the tokenizer itself.
        plain = [c for c in map(chr, range(33, 0x180))
                 if self.by_word and len(c.lower()) == 1 and self.normalize(c) == c.lower()]
        self.is_plain = re.compile(f"[ \n{re.escape(''.join(plain))}]*").fullmatch
        letters = "".join(dict.fromkeys(c.lower() for c in plain if c.isalpha()))
        spelled = {ord(c): self.split(c)[0][0] for c in letters}
        whole = bool(letters) and [p for p, _ in self.split(letters)] == [letters.translate(spelled)]
        self.spelled = spelled if whole else {}
        self.is_letters = re.compile(f"[{letters}]+" if whole else "(?!)").fullmatch

    def _word(self, word: str) -> bytes:
        found = []
        for part in [word.translate(self.spelled)] if self.is_letters(word) else [p for p, _ in self.split(word)]:
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(part)]).tobytes()
            found.append(ids)
        self.words[word] = ids = b"".join(found)
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.parts.clear()
        known, new = self.words.get, self._word
        words = text.lower().split() if self.is_plain(text) else self.normalize(text).split(" ")
        return b"".join([known(w) or new(w) for w in words])


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``size``: ``doc_id, piece, start, length, ids_crc32`` (and ``ids``).

    Each document ends with ``end_id``; a null or empty text is that id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in names[2:5]),
                           *[T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids])
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = WordTokenizer(tokenizer_json)
        gc.disable()  # the word caches hold no cycles, and scanning them again and again is slow
        try:
            for block in text_blocks(batches, text_col):
                rows, cuts = [], []
                for row, text in enumerate(block.column(text_col).to_pylist()):
                    data = tokens.encode(text or "") + end
                    for piece, at in enumerate(range(0, len(data), 4 * size)):
                        part = data[at:at + 4 * size]
                        rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                        if with_ids:
                            cuts.append(part)
                row, piece, *longs = np.array(rows, np.int64).T
                columns = [block.column(id_col).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, longs)]
                if with_ids:
                    flat = pa.array(np.frombuffer(b"".join(cuts), np.int32))
                    columns.append(pa.ListArray.from_arrays(np.r_[0, np.cumsum(longs[1])].astype(np.int32), flat))
                yield pa.RecordBatch.from_arrays(columns, names)
        finally:
            gc.enable()

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in its bin for each length (all from 1 to ``size``)."""
    free: list[list[int]] = [[] for _ in range(size + 1)]
    for k, n in enumerate(lengths.tolist()):
        free[n].append(k)
    present = sum(1 << n for n, ks in enumerate(free) if ks)  # bit n: a piece of length n is unpacked
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def longest(limit: int) -> int:
        return (present & ((2 << limit) - 1)).bit_length() - 1 if limit > 0 else -1

    def take(n: int) -> int:
        nonlocal present
        k = free[n].pop()
        if not free[n]:
            present ^= 1 << n
        return k

    def tightest_pair(room: int, more_than: int) -> tuple[int, int] | None:
        best, pair = more_than, None
        a = longest(room - 1)
        while a > 0 and 2 * a > best:
            b = longest(min(a, room - a))
            if b == a and len(free[a]) < 2:
                b = longest(a - 1)
            if b > 0 and a + b > best:
                best, pair = a + b, (a, b)
                if best == room:
                    break
            a = longest(a - 1)
        return pair

    number = 0
    while present:
        held, gap = [], size
        while (n := longest(gap)) > 0:
            held.append((n, take(n)))
            gap -= n
        while gap and (pair := tightest_pair(gap + held[-1][0], held[-1][0])):
            n, k = held.pop()
            gap += n - sum(pair)
            held += [(m, take(m)) for m in pair]
            free[n].append(k)
            present |= 1 << n
            held.sort(reverse=True)
        at = 0
        for n, k in held:
            bins[k], offsets[k] = number, at
            at += n
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; an empty table gives no rows.

    ``pieces`` has a column ``length`` from 1 to ``size``; its other columns
    stay. Repeated rows are packed one by one.
    """
    pieces = materialize(pieces, "token-pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    # Drawn from the stored rows' positions, a group stays the same when a task runs again.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def places(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(group["length"].to_numpy(), size)
        return group.assign(sequence_id=group["_group"] * (1 << 32) + bins, offset=offsets).drop(columns="_group")

    schema = T.StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_group").applyInPandas(places, schema)


def packed_sequences(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, token ``ids`` and the ``doc_ids`` in their order."""
    placed = pack(token_pieces(docs, tokenizer_file, size, with_ids=True), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the ``documents`` lies in sequences of 4096 tokens."""
    return place_documents(table(spark, folder, "documents"))


def place_documents(docs: DataFrame) -> DataFrame:
    """Pieces and places of ``docs`` by the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
