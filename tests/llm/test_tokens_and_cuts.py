"""Byte-pair encoding against the tokenizers library, and fill-in-the-middle texts against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_documents import SCHEMA, prose
from pyspark.sql import functions as F

from linkgauge.llm import byte_pairs, fill_in_middle
from linkgauge.llm.byte_pairs import BytePairTokenizer, decoded, encoded
from linkgauge.llm.fill_in_middle import restored

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def odd_texts():
    """Texts that the test makes up: other scripts, control characters, special tokens, long words, random letters."""
    draw = random.Random(1)
    return ["", "Don't we'll IT'S á café Ⅷ ½ x² İstanbul ΣΑΣ", "<|endoftext|> ok<|endoftext|>", "日本語 123abc ªµß ŉ",
            " \t\r\n a  b\x0bc\x1cd \x85 e", "e ́x", "THE!! the,the", "a" * 1_000, "!?" * 600,
            "".join(draw.choice("abcdeéñ") for _ in range(3_000)),
            *("".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(1, 0x3000), draw.randrange(97, 123)]))
                      for _ in range(200)) for _ in range(100))]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("stretch", [byte_pairs.STRETCH, 7])
def test_ids_and_texts_equal_the_librarys(name, stretch, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(byte_pairs, "STRETCH", stretch)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), BytePairTokenizer(open(path, encoding="utf-8").read())
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_scan_and_queue_merge_alike():
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    merges, draw = BytePairTokenizer(open(path, encoding="utf-8").read()).merges, random.Random(2)
    for length in (0, 1, 2, 3, 50, 200):
        for letters in ("a", "ab", "thein", "abcdefghijklmnopqrstuvwxyz"):
            parts = [merges.ids[draw.choice(letters)] for _ in range(length)]
            assert merges._scan(parts[:]) == merges._queue(parts[:])


def test_odd_documents_keep_their_rows_and_come_back(odd_docs, odd_rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[1])  # this one gives back every text as it was
    rows = encoded(odd_docs, path, ["doc_id", "row"], decoded=True)
    assert Counter((r.doc_id, r.decoded) for r in rows.collect()) == Counter((r[0], r[1] or "") for r in odd_rows)
    again = decoded(rows.withColumnRenamed("decoded", "first"), path, ["doc_id", "first"])
    assert again.filter("decoded <> first").isEmpty() and again.count() == len(odd_rows)
    assert encoded(no_docs, path, ["doc_id"]).isEmpty()


def by_hand(doc_id, text, changed=100, spm=50):
    """n, form, character counts and output of one document."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= changed:
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def lined_rows(odd_rows):
    """Texts of many lines, among them passages that several documents share, one very long line and one repeated letter."""
    draw = random.Random(4)
    shared = "\n".join(prose(k, 12) for k in range(400)) + "\n"
    texts = [prose(k, 30).replace(" ra", "\n") + shared + prose(k, 300).replace(" ", "\n") for k in range(20)]
    texts += ["\n", "\n\n\n", "x\n", "x", "a<P>b\nc", "a<\n<S\n", "é\n" * 9_000, "a" * 100_000 + "\nb", prose(5, 60_000), "\n" * 50_000]
    texts += ["".join(draw.choice("ab\né<") for _ in range(draw.randrange(60))) for _ in range(200)]
    return odd_rows + [(1_000 + k, text, *[None] * 5) for k, text in enumerate(texts)]


@pytest.mark.parametrize("changed, spm", [(100, 50), (60, 20)])
def test_cuts_and_forms_follow_the_rule(spark, odd_rows, changed, spm):
    rows = lined_rows(odd_rows)
    got = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA), ["doc_id", "row"], changed_percent=changed,
                                        suffix_first_percent=spm)
    assert Counter((r.doc_id, r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got.collect()) == Counter(
        (r[0], *by_hand(r[0], r[1], changed, spm)) for r in rows)


def test_every_text_can_be_restored(spark, odd_rows, no_docs):
    rows = lined_rows(odd_rows)
    changed = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA), ["doc_id"])
    back = changed.select("doc_id", restored("output", F.col("form")).alias("text")).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((r[0], r[1] or "") for r in rows)
    assert fill_in_middle.fill_in_middle(no_docs, ["doc_id"]).isEmpty()


def test_common_passages_have_common_chunks():
    shared = "".join(prose(k, 50) + "\n" for k in range(400)).encode()
    found = []
    for start in (b"one beginning", b"and quite another beginning of this text" * 40):
        data = np.frombuffer(start + shared, np.uint8)
        ends = np.flatnonzero(fill_in_middle.rolling_hash(data) >> np.uint32(32 - fill_in_middle.CHUNK_BITS) == 0) + 1
        borders = fill_in_middle.chunk_borders(ends, 0, len(data))
        found.append({data[a:b].tobytes() for a, b in zip(borders, borders[1:])})
    assert len(found[0] & found[1]) >= 0.9 * min(map(len, found))
