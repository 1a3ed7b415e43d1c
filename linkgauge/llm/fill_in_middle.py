"""Fill-in-the-middle texts: documents cut into prefix, middle and suffix, which then change places.

Cuts fall between lines. A rolling hash cuts every text into chunks at places
that depend only on the bytes around them, so documents with common passages
have common chunks. The lines and characters of a chunk are counted once and
kept under its content. Sums of these counts give the lines of a document and
the chunk that holds a cut; only that chunk is searched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import joined_bytes, table, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

LEAST_CHUNK, MOST_CHUNK = 512, 16_384
CHUNK_BITS = 11
"""A chunk ends where this many bits of the rolling hash are zero: every 2,048 bytes on average."""

CACHED_BYTES = 64 << 20
"""Chunks that a task keeps; it starts anew beyond that."""

_BYTE_HASH = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_INSIDE_CHARACTER = bytes(range(0x80, 0xC0))


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """For every byte a hash of the 32 bytes that end there."""
    rolled = _BYTE_HASH[data]
    for width in (1, 2, 4, 8, 16):
        wider = rolled.copy()
        wider[width:] += rolled[:-width] << np.uint32(width)
        rolled = wider
    return rolled


def chunk_borders(ends: np.ndarray, start: int, stop: int) -> list[int]:
    """Borders of the chunks of the text from ``start`` to ``stop``; ``ends`` are the places that the hash proposes."""
    borders = [start]
    while stop - borders[-1] > LEAST_CHUNK:
        at = np.searchsorted(ends, borders[-1] + LEAST_CHUNK)
        proposed = int(ends[at]) if at < len(ends) else stop
        borders.append(min(proposed, borders[-1] + MOST_CHUNK, stop))
    if borders[-1] < stop:
        borders.append(stop)
    return borders


class ChunkCounts:
    """Line ends and characters of chunks, kept by content."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int]] = {}
        self.held = 0

    def __call__(self, chunk: bytes) -> tuple[int, int]:
        found = self.known.get(chunk)  # equal hashes alone don't count: a dictionary compares the bytes
        if found is None:
            if self.held > CACHED_BYTES:
                self.known.clear()
                self.held = 0
            found = self.known[chunk] = chunk.count(b"\n"), characters(chunk)
            self.held += len(chunk)
        return found


def characters(data: bytes) -> int:
    """Characters that start in a range of UTF-8 bytes."""
    return len(data) if data.isascii() else len(data.translate(None, _INSIDE_CHARACTER))


class ChunkedText:
    """A text by its chunks: ``lines`` in total, and the places of cuts between them."""

    def __init__(self, chunks: list[bytes], counts: ChunkCounts):
        self.chunks = chunks
        found = [counts(c) for c in chunks]
        self.line_ends = [0, *accumulate(n for n, _ in found)]
        self.chars = [0, *accumulate(n for _, n in found)]
        self.bytes = [0, *accumulate(map(len, chunks))]
        self.lines = self.line_ends[-1] + (bool(chunks) and not chunks[-1].endswith(b"\n"))

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if lines == 0:
            return 0, 0
        if lines > self.line_ends[-1]:
            return self.bytes[-1], self.chars[-1]
        k = int(np.searchsorted(self.line_ends, lines)) - 1
        ends = np.flatnonzero(np.frombuffer(self.chunks[k], np.uint8) == ord("\n"))
        inside = int(ends[lines - self.line_ends[k] - 1]) + 1
        return self.bytes[k] + inside, self.chars[k] + characters(self.chunks[k][:inside])


def fill_in_middle(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                   changed_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """The columns ``keep`` of every row with ``n_lines, form, prefix_chars, middle_chars, output``.

    Both cuts and the form are drawn by a hash of ``seed`` and the id, so the
    same row always gives the same text. Forms: ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) and ``plain`` (the text as it is).
    Plain are empty and null texts, those that hold one of the markers, and all
    that ``changed_percent`` leaves out; their character counts are null. A null id
    counts as empty, repeated rows give the same output, and an empty table
    gives no rows. Texts of any length are handled whole. Columns outside
    ``keep`` don't matter; ``keep`` may not name any of the new columns.
    """
    new = ["n_lines", "form", "prefix_chars", "middle_chars", "output"]
    schema = T.StructType([docs.schema[c] for c in keep]).add("n_lines", "long").add("form", "string").add(
        "prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arranged(text: bytes, whole: ChunkedText, key: str) -> tuple:
        digest = sha256(f"{seed}:{key}".encode()).hexdigest()
        first, second, change, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        if not text or change % 100 >= changed_percent or any(m in text for m in markers):
            return whole.lines, "plain", None, None, text
        low, high = sorted((first % (whole.lines + 1), second % (whole.lines + 1)))
        (a, a_chars), (b, b_chars) = whole.after(low), whole.after(high)
        prefix, suffix, middle = (m + part for m, part in zip(markers, (text[:a], text[b:], text[a:b])))
        form, output = ("spm", suffix + prefix + middle) if order % 100 < suffix_first_percent else (
            "psm", prefix + suffix + middle)
        return whole.lines, form, a_chars, b_chars - a_chars, output

    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for block in text_blocks(batches, "_text"):
            data, offsets = joined_bytes(block.column("_text"))
            ends = np.flatnonzero(rolling_hash(data) >> np.uint32(32 - CHUNK_BITS) == 0) + 1
            rows = []
            for key, a, b in zip(block.column("_key").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                text, borders = data[a:b].tobytes(), chunk_borders(ends, a, b)
                chunks = [text[x - a:y - a] for x, y in zip(borders, borders[1:])]
                rows.append(arranged(text, ChunkedText(chunks, counts), key))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), *columns[:-1], columns[-1].cast(pa.string())],
                                             [*keep, *new])

    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return docs.select(*keep, key.alias("_key"), F.col(text_col).alias("_text")).mapInArrow(change, schema)


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # the first part is empty
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-the-middle text of each of the ``documents``."""
    changed = fill_in_middle(table(spark, folder, "documents"), ["doc_id"])
    return changed.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                          F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
