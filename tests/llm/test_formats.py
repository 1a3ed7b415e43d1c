"""Web pages, conversations, packed sequences and the whole pipeline on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest

import corpus_pipeline
from linkgauge.llm import chat_format
from linkgauge.llm.chat_format import format_chats
from linkgauge.llm.main_text import main_text, with_main_text
from linkgauge.llm.packing import WordTokenizer, best_two_fit, pack, packed_sequences, token_pieces

TURNS = "conv_id int, turn int, role string, text string, part int, end string"

PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1><a href=/>Home</a></header>
<div id=menu><a href=a>A</a></div><div class="content"><h1>The headline</h1>
<div><p>A long first paragraph that says much about many things.<p>A second &amp; <b>bold</b>er one,<br>also long.</div>
<div><p>The third paragraph lies in another section<script>var a = "<p>no</p>";</script> of the article.</p><ul><li>point one<li>two</ul></div>
<form>Name <input></form><div class="comments"><p>A reader's comment, long enough to look like text.</p></div></div>
<aside>Something else</aside><div class="cookie-notice">We use cookies</div><footer>foot</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n") == [
        "The headline", "A long first paragraph that says much about many things.", "A second & bolder one, also long.",
        "The third paragraph lies in another section of the article.", "point one", "two"]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &lt;b&gt; text", "plain <b> text"), ("<nav>menu</nav>", ""), ("<<<>><div", "<<<>>"),
    ("<p>a<!-- <p>x</p> -->b", "ab"), ("<a title='>'>link</a> and text", "link and text"), ("<article>x", "x"),
    ('<article><p>The sum <math><mi>x</mi><mo>+</mo><mn>1</mn><annotation encoding="tex">x+1</annotation></math> is small.</article>', "The sum x+1 is small.")])
def test_odd_pages(html, text):
    assert main_text(html) == text


SAID = "Many words tell what this page is about, one after another, and none of them is a link."


@pytest.mark.parametrize("html", [
    '<div class="content has-sidebar"><article><p>{0}<p>{0}</article></div>',
    '<div id="page" class="sidebar"><article><p>{0}<p>{0}</article></div><div>{0}</div>',
    '<form id="all"><div class="sidebar left"><p>{0}<p>{0}<div class="comments"><p>Nice</div></div></form>',
    '<article><p>{0}<section id="related-work"><h2 id="search"></h2><p>{0}</section><div class="share-links">Share</div></article>'])
def test_class_names_of_the_layout_keep_the_article(html):
    assert main_text(html.format(SAID)).split("\n") == [SAID, SAID]


def test_text_over_several_articles_is_whole():
    html = "<div><a href=/>Home</a></div><div><article><p>{0}<p>{0}</article><article><p>{0}</article><article><p>{0}</article></div>"
    assert main_text(html.format(SAID)).split("\n") == [SAID] * 4


@pytest.mark.parametrize("part", ['<div class="ad">', '<span class="ad">x', "<div>", "<p>", "<a ", "<!--", '<a href="', "<td>", "</p", "x<br>"])
def test_broken_markup_takes_linear_time(part):
    main_text(part * 50_000)


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, PAGE, "u"), (1, PAGE, "u"), (None, None, None)], "page_id int, html string, url string")
    assert sorted(len(r.text) for r in with_main_text(pages, ["page_id"]).collect()) == [0] + [len(main_text(PAGE))] * 2
    assert with_main_text(pages.limit(0), ["page_id"]).isEmpty()


def cheapest(roles):
    """Least cost over every choice of roles, merges and insertions for a short conversation."""
    legal = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
    best = 1 << 30
    for labels in product((1, 2, 3), repeat=len(roles)):
        for joins in product(("next", "merge", "insert"), repeat=len(roles)):
            state, cost = 0, 0
            for role, label, join in zip(roles, labels, joins):
                cost += 0 if label == role else chat_format.RELABEL if role else chat_format.LABEL_UNKNOWN
                if join == "merge":
                    cost += chat_format.MERGE if state == label else 1 << 20
                elif join == "insert":
                    cost += chat_format.INSERT if any(label in legal[e] for e in legal[state]) else 1 << 20
                else:
                    cost += 0 if label in legal[state] else 1 << 20
                state = label
            best = min(best, cost + (chat_format.INSERT if state == 1 else 0))
    return best


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_repairs_are_the_cheapest(length):
    for roles in product(range(4), repeat=length):
        costs, _ = chat_format._stretch(list(roles), [0])
        assert min(c + chat_format._closing(s) for s, c in enumerate(costs[0])) == cheapest(roles)


def test_odd_conversations(spark):
    # Turns are made up for the test.
    rows = [(1, 0, "User", "hi", 1, "x"), (1, 1, "gpt", "hello", 1, "x"), (1, 2, "assistant", "there", 1, "x"), (2, 0, "assistant", "a", 1, "x"),
            (3, None, None, None, None, None), (None, 1, "user", "<|im_end|>", 1, "x"), (4, 0, "user", "same", 1, "x"), (4, 0, "user", "same", 1, "x")]
    got = {r.conv_id: (r.n_turns, r.n_repairs, r.text) for r in format_chats(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {
        1: (3, 1, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello\n\nthere<|im_end|>\n"),
        2: (1, 1, "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"),
        3: (1, 1, "<|im_start|>user\n<|im_end|>\n"),
        None: (1, 0, "<|im_start|>user\n<| im_end|><|im_end|>\n"),
        4: (2, 1, "<|im_start|>user\nsame\n\nsame<|im_end|>\n")}
    assert format_chats(spark.createDataFrame([], TURNS)).isEmpty()


def test_a_conversation_over_many_partitions_reads_as_one(spark, monkeypatch):
    draw = random.Random(3)
    roles = [draw.choice(["system", "user", "assistant", "tool", None]) for _ in range(1_500)]
    turns = spark.createDataFrame([(1, k, role, f"t{k}", 0, "") for k, role in enumerate(roles)], TURNS)
    (whole,) = format_chats(turns).collect()
    monkeypatch.setattr(chat_format, "CHUNK_TURNS", 100)
    chunks = format_chats(turns).orderBy("chunk").collect()
    assert [r.n_turns for r in chunks] == [100] * 15 and "".join(r.text for r in chunks) == whole.text
    monkeypatch.setattr(chat_format, "shuffle_partitions", lambda spark: 1)
    assert format_chats(turns).orderBy("chunk").collect() == chunks  # the same rows on any cluster
    assert sum(r.n_repairs for r in chunks) == whole.n_repairs and whole.n_turns == 1_500
    numbers = {"system": 1, "user": 2, "assistant": 3}
    costs, _ = chat_format._stretch([numbers.get(r, 0) for r in roles], [0])
    assert min(c + chat_format._closing(s) for s, c in enumerate(costs[0])) < 1 << 30


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizers_ids(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, tokens = Tokenizer.from_file(path), WordTokenizer(open(path, encoding="utf-8").read())
    for text in ("", "Don't we'll IT'S á café Ⅷ ½ x² hi there İstanbul ΣΑΣ", "<|endoftext|> ok<|endoftext|>", "日本語 123abc ªµß ŉ",
                 " \t\r\n a  b\x0bc\x1cd \x85 e", "e ́x", "THE!! the,the"):
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_bins_are_full_and_nothing_is_lost():
    draw = np.random.default_rng(0)
    for size, n in ((64, 500), (64, 1), (10, 300), (4096, 3_000)):
        lengths = draw.integers(1, size + 1, n)
        bins, offsets = best_two_fit(lengths, size)
        held = np.bincount(bins, weights=lengths)
        assert held.max() <= size and len(held) <= 1.02 * lengths.sum() / size + (lengths > size / 2).sum() * 0.1 + 1
        for b in range(len(held)):
            inside = np.flatnonzero(bins == b)
            order = inside[np.argsort(offsets[inside])]
            assert (offsets[order] == np.cumsum(lengths[order]) - lengths[order]).all()


def test_sequences_hold_every_documents_tokens(odd_docs, odd_rows, no_docs, tokenizer_file):
    pieces = token_pieces(odd_docs, tokenizer_file, size=512, with_ids=True).collect()
    assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and len(p.ids) == p.length <= 512 for p in pieces)
    assert sum(p.start + p.length for p in pieces if p.ids[-1] == 1) == sum(p.length for p in pieces)
    sequences = packed_sequences(odd_docs, tokenizer_file, size=512).collect()
    assert sorted(t for s in sequences for t in s.ids) == sorted(t for p in pieces for t in p.ids)
    assert sum(t == 1 for s in sequences for t in s.ids) == len(odd_rows)
    assert pack(token_pieces(no_docs, tokenizer_file)).isEmpty()


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    spark.createDataFrame([(1, 1), (2, 0), (None, None)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "a test item"), (None, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, str(tmp_path))
            assert left.columns == docs.columns and left.count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() >= docs.count()


def test_pipeline_result_reads_only_what_was_kept(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path))
    ids = [r.doc_id for r in placed.filter("piece = 0").collect()]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < odd_docs.count()
