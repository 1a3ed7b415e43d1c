"""Language, quality, language-model and benchmark operators on small made-up texts."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from odd_documents import SCHEMA, prose

from linkgauge.llm import decontaminate, hidden_markov, importance, language
from linkgauge.llm.corpus import text_blocks
from linkgauge.llm.word_hashes import WordHash

LETTERS = {"aa": "abcdeimn", "bb": "opqrstuv", "cc": "wxyzéüñß"}


def speech(lang: str, seed: int, words: int = 30) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 7))) for _ in range(words))


def docs_of(spark, texts):
    return spark.createDataFrame([(k, t, lang, *[None] * 4) for k, (t, lang) in enumerate(texts)], SCHEMA)


def test_held_out_texts_get_their_language(spark):
    train = docs_of(spark, [(speech(lang, k), lang) for k in range(40) for lang in LETTERS])
    model = language.train(train)
    fresh = docs_of(spark, [(speech(lang, 1000 + k), lang) for k in range(30) for lang in LETTERS])
    rows = language.predict(fresh, model, ["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    strange = docs_of(spark, [("qqq jjj kkk hhh ggg fff lll", None)])
    assert language.predict(strange, model, ["doc_id"]).first().rejected


def test_language_of_odd_rows(odd_docs, odd_rows, no_docs):
    rows = language.predict(odd_docs, language.train(odd_docs), ["doc_id", "text"]).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.score <= 1
    nothing = language.train(no_docs)
    assert {r.lang_pred for r in language.predict(odd_docs, nothing, ["doc_id"]).collect()} == {"und"}
    assert language.predict(no_docs, nothing, ["doc_id"]).isEmpty()


def test_quality_sample_keeps_good_and_rejects_junk(spark):
    # Junk is invented for the test: words with symbols tied to them.
    texts = [(prose(k, 60) if k % 4 else " ".join(w + "$$$" for w in prose(k, 60).split()), None) for k in range(400)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400, 3)] + [(5, None), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in importance.keep_good(docs, labels).collect()}
    good = {k for k in range(400) if k % 4}
    assert len(kept & good) > 0.97 * len(good) and len(kept - good) < 0.03 * 400


def test_quality_sample_of_odd_rows(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (3, 0)], "doc_id long, quality int")
    kept = importance.keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() <= len(odd_rows)
    assert importance.keep_good(odd_docs, labels.limit(0)).count() == len(odd_rows)
    assert importance.keep_good(no_docs, labels).isEmpty()
    assert importance.resample(odd_docs.filter("doc_id < 12").dropDuplicates(["doc_id"]), labels, ["doc_id"], k=5).filter("kept").count() == 5


def test_kth_largest_equals_sorting(spark):
    values = [random.Random(k).gauss(0, 10) for k in range(500)] + [3.0] * 200
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 250, 400, 700):
        assert importance.kth_largest(table, "v", k, collect_rows=20) == sorted(values, reverse=True)[k - 1]


def test_forward_recursion_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(1)
    tables = hidden_markov.StateTables(np.arange(4, dtype=np.uint64), np.ones(5) / 5, draw.dirichlet(np.ones(3)),
                                       draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(5), 3).T.copy())
    texts = [[0, 4, 2, 1], [3], [1, 1, 2]]
    side = hidden_markov._SideBySide(np.concatenate(texts), np.array([4, 1, 3]))
    got = np.zeros(3)
    got[side.order] = np.bincount(side.rank, weights=np.log(hidden_markov.forward(tables, side)[1]))
    for text, value in zip(texts, got):
        total = 0.0
        for path in np.ndindex(*[3] * len(text)):
            p = tables.start[path[0]] * tables.emit[text[0], path[0]]
            for a, b, word in zip(path, path[1:], text[1:]):
                p *= tables.move[a, b] * tables.emit[word, b]
            total += p
        assert math.isclose(value, math.log(total))


def test_baum_welch_never_lowers_the_likelihood():
    draw = np.random.default_rng(2)
    lengths = draw.integers(1, 30, 50)
    side = hidden_markov._SideBySide(draw.integers(0, 20, lengths.sum()), lengths)
    share = np.ones(20) / 20
    tables = hidden_markov.StateTables(np.arange(19, dtype=np.uint64), share, np.ones(3) / 3, draw.dirichlet(np.ones(3), 3),
                                       draw.dirichlet(np.ones(20), 3).T.copy())
    before = -np.inf
    for _ in range(8):
        now = np.log(hidden_markov.forward(tables, side)[1]).sum()
        assert now >= before - 1e-6
        before = now
        starts, moves, emissions = hidden_markov.expected_counts(tables, side)
        assert math.isclose(emissions.sum(), lengths.sum()) and math.isclose(moves.sum(), (lengths - 1).sum())
        tables = hidden_markov.StateTables(tables.words, share, starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True),
                                           emissions / emissions.sum(axis=0))


def test_scores_of_odd_rows(odd_docs, odd_rows, no_docs):
    training = odd_docs.filter("doc_id % 2 = 0")

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    counts = Counter(t for r in odd_rows if r[0] is not None and r[0] % 2 == 0 for t in tokens(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    rows = hidden_markov.score(odd_docs, training, ["doc_id", "text"]).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        words = tokens(r.text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score) and r.score < 0
    assert hidden_markov.score(no_docs, no_docs, ["doc_id"]).isEmpty()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200])
def test_benchmark_hits_equal_a_plain_search(spark, odd_docs, odd_rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast_bytes)
    items = [(1, " ".join(prose(1, 40).split()[5:25])), (2, prose(2, 40).upper()), (3, "one"), (4, None), (5, "?"), (None, prose(3, 14)),
             (2, "two more")]
    windows = {}
    for item, text in items:
        words = words_of(text)
        width = min(13, len(words))
        for k in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[k:k + width]), set()).update([str(item)] if item else [])
    found = decontaminate.benchmark_matches(odd_docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id", "text"])
    rows = found.collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        words, hit, ids = words_of(r.text), set(), set()
        for width in {len(w) for w in windows}:
            for k in range(len(words) - width + 1):
                if tuple(words[k:k + width]) in windows:
                    hit |= set(range(k, k + width))
                    ids |= windows[tuple(words[k:k + width])]
        assert (r.found.n_words, r.found.n_hit, set(r.found["items"])) == (len(words), len(hit), ids)


def test_contaminated_documents_go_and_spans_can_be_cut(spark, odd_docs, odd_rows, no_docs):
    passage = " ".join(prose(1, 40).split()[5:25])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = decontaminate.drop_contaminated(odd_docs, benchmark)
    assert left.columns == odd_docs.columns
    assert {r.doc_id for r in odd_docs.exceptAll(left).collect()} == {1}
    cut = decontaminate.cut_matches(odd_docs, benchmark).filter("doc_id = 1").first().text
    assert cut == prose(1, 40).replace(passage, "")
    assert decontaminate.drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(odd_rows)
    assert decontaminate.drop_contaminated(no_docs, benchmark).isEmpty()


def test_a_scan_for_passages_works_in_little_memory():
    # As many tasks as a machine has cores hold this memory at once.
    texts = pa.RecordBatch.from_pydict({"text": [prose(1, 2_000)] * 1_000})
    windows, hasher = decontaminate.ItemWindows([("1", prose(1, 40))]), WordHash()
    assert texts.nbytes > 8 << 20
    tracemalloc.start()
    try:
        for block in text_blocks([texts], "text"):
            decontaminate._scan(windows, block.column("text"), None, [set() for _ in range(block.num_rows)], hasher)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_texts_are_scored_without_training_rows(odd_docs, odd_rows, no_docs):
    rows = hidden_markov.score(odd_docs, no_docs, ["doc_id"]).collect()
    assert len(rows) == len(odd_rows)
    assert all(r.train_tokens == r.n_known == 0 and r.base_score == 0 and np.isfinite(r.score) for r in rows)
