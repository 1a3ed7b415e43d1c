"""Exact copies, near-duplicates and shards against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from odd_documents import SCHEMA, prose

from linkgauge.llm import jaccard_join
from linkgauge.llm.exact_dedup import DigestIndex, dedup_decisions, drop_copies
from linkgauge.llm.jaccard_join import drop_near_copies, similar_documents
from linkgauge.llm.sharding import interleaved_shards, write_shards
from linkgauge.runtime import scratch_path


def new_index(spark) -> DigestIndex:
    return DigestIndex(spark, scratch_path(spark, "test-index"), buckets=4)


def stripped(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_decisions_follow_the_rule(spark, odd_docs, odd_rows):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[stripped(row[1])].append(row)
    got = Counter(tuple(r) for r in dedup_decisions(odd_docs, new_index(spark)).collect())
    want = Counter()
    for text, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r[1] or ""), r[0] is not None, r[0] or 0))
        for r in rows:
            kept = r[0] == best[0] and len(r[1] or "") == len(best[1] or "")
            want[r[0], best[0], len(rows), kept, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert got == want


def test_one_row_of_each_text_stays_with_its_columns(odd_docs, odd_rows, spark):
    left = drop_copies(odd_docs, new_index(spark))
    assert left.columns == odd_docs.columns
    rows = [tuple(r) for r in left.collect()]
    assert len(rows) == len({stripped(r[1]) for r in odd_rows}) and set(rows) <= set(odd_rows)


def test_index_outlives_a_session_and_drops_texts_it_knows(spark, odd_docs):
    place = scratch_path(spark, "test-index")
    first = drop_copies(odd_docs, DigestIndex(spark, place, buckets=4)).count()
    more = spark.createDataFrame([(500, "entirely new", *[None] * 5), (501, "one", *[None] * 5)], SCHEMA)
    reopened = DigestIndex(spark, place, buckets=4)
    assert [r.doc_id for r in drop_copies(more, reopened).collect()] == [500]
    assert reopened.rows().count() == first + 1


def test_an_index_keeps_its_buckets_and_id_type(spark):
    place = scratch_path(spark, "test-index")
    docs = spark.range(200).selectExpr("cast(id as string) as doc_id", "concat('text ', id) as text")
    assert drop_copies(docs, DigestIndex(spark, place, buckets=8, id_type="string")).count() == 200
    for other in ({"buckets": 4}, {"id_type": "bigint"}):
        with pytest.raises(ValueError, match="8 buckets"):
            DigestIndex(spark, place, **other)
    reopened = DigestIndex(spark, place)
    assert reopened.buckets == 8
    # The same batch again brings nothing new, with one more row only that one.
    more = docs.union(spark.createDataFrame([("x", "quite new")], docs.schema))
    assert drop_copies(docs, reopened).isEmpty() and [r.doc_id for r in drop_copies(more, reopened).collect()] == ["x"]


def gram_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(5, len(words))
    return frozenset(tuple(words[k:k + width]) for k in range(len(words) - width + 1)) if width else frozenset()


def linked_by_hand(rows):
    """Pairs of linked rows and the class of each row, every pair compared."""
    sets, links, label = [gram_set(r[1]) for r in rows], set(), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links |= {(i, j), (j, i)}
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    members = defaultdict(list)
    for row, k in zip(rows, label):
        members[k].append(row[0])
    least = {k: min((x for x in ids if x is not None), default=None) for k, ids in members.items()}
    return links, [least[k] for k in label]


def check_links(got, rows):
    """Classes are those of all pairs; all given links are real, and with the copies they connect every class."""
    links, classes = linked_by_hand(rows)
    assert Counter((r.doc_id, r.class_id) for r in got) == Counter((row[0], c) for row, c in zip(rows, classes))
    at = {row[0]: k for k, row in enumerate(rows)}
    got = [r for r in got if r.doc_id is not None]  # several rows lack an id
    label = {r.doc_id: r.doc_id for r in got}
    for r in got:
        for other in [r.copy_of, *r.linked_to]:
            assert other == r.doc_id or (at[r.copy_of], at[other]) in links or other == r.copy_of
            a, b = label[r.doc_id], label[other]
            label = {d: b if x == a else x for d, x in label.items()}
    assert len(set(label.values())) == len({r.class_id for r in got})


def test_classes_and_links_equal_all_pairs_on_odd_rows(odd_docs, odd_rows):
    check_links(similar_documents(odd_docs).collect(), odd_rows)


def edited_copies(n, edits, seed=3):
    """Made-up near copies of one text, each with up to ``edits`` words replaced, so that not all are alike."""
    draw, base = random.Random(seed), prose(1, 200).split()
    for k in range(n):
        words = base[:]
        for _ in range(draw.randrange(edits + 1)):
            words[draw.randrange(len(words))] = f"w{k}"
        yield k, " ".join(words), *[None] * 5


@pytest.mark.parametrize("edits", [1, 12])
def test_classes_of_a_large_group_of_near_copies(spark, monkeypatch, edits):
    # Small blocks make the group cross them, as thousands of near copies would.
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 16)
    monkeypatch.setattr(jaccard_join, "CENTRAL_ROWS", 3)
    rows = list(edited_copies(90, edits))
    base = prose(1, 200).split()
    rows += [(100 + k, prose(100 + k, 50) + " " + " ".join(base[:12]), *[None] * 5) for k in range(40)]
    check_links(similar_documents(spark.createDataFrame(rows, SCHEMA)).collect(), rows)


def test_every_link_of_a_document_is_counted(spark, monkeypatch, odd_rows):
    # Small blocks make the group cross them; some texts occur several times.
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 16)
    rows = [*edited_copies(70, 9), *edited_copies(20, 9), *odd_rows]
    links = Counter(i for i, _ in linked_by_hand(rows)[0])
    got = similar_documents(spark.createDataFrame(rows, SCHEMA), count_links=True).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((row[0], links[k]) for k, row in enumerate(rows))


def test_compared_rows_grow_with_the_group_not_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 50)
    compared, compare = [], jaccard_join._compared

    def counted(rows, *args, **kwargs):
        compared[-1] += rows.count()
        return compare(rows, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_compared", counted)
    for n in (200, 800):
        compared.append(0)
        classes = similar_documents(spark.createDataFrame(edited_copies(n, 4), SCHEMA)).select("class_id").distinct()
        assert classes.count() == 1
    assert compared[1] <= 4.5 * compared[0]


def test_alike_documents_meet_though_their_buckets_are_split(spark, monkeypatch):
    # All n-grams are frequent, so that every bucket is dealt again as often as possible.
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 16)
    draw, rows, pairs = random.Random(5), [], 2_000
    for k in range(pairs):
        grams = [g * 7_919 for g in draw.sample(range(160), 77)]
        rows += [(2 * k, grams[:64]), (2 * k + 1, grams[13:])]
    nodes = spark.createDataFrame(rows, "node long, sketch array<long>").selectExpr("node", "77L as size", "sketch")
    monkeypatch.setattr(jaccard_join, "_alike_sketches", lambda common, size: common >= 51)
    found = jaccard_join.connected_components(jaccard_join._search(nodes, 0.999)).collect()
    classes = {r.node: r.component for r in found}
    assert sum(classes.get(2 * k, -1) == classes.get(2 * k + 1, -2) for k in range(pairs)) >= 0.995 * pairs


def test_one_document_of_each_near_group_stays(odd_docs, odd_rows):
    left = drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(set(map(str, linked_by_hand(odd_rows)[1])))


def test_different_texts_stay_though_their_ids_are_null_or_shared(spark):
    texts = [prose(k, 40) for k in range(6)]
    rows = [(None if k < 3 else 7, text, *[None] * 5) for k, text in enumerate(texts)]
    rows += [(None, texts[3] + " again", *[None] * 5), (None, None, *[None] * 5)]
    left = drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(r[:2] for r in rows if r[1] != texts[3] + " again")


def test_shards_hold_equal_counts_and_mixture(spark):
    rows = [(k, f"t{k}", None, "hot" if k % 3 else f"s{k % 40}", None, None, None) for k in range(2_000)]
    placed = interleaved_shards(spark.createDataFrame(rows, SCHEMA), shards=7).collect()
    counts, by_source, slots = Counter(r.shard for r in placed), Counter((r.source, r.shard) for r in placed), defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source in {r.source for r in placed}:
        held = [by_source[source, s] for s in range(7)]
        assert max(held) - min(held) <= max(2, 0.05 * max(held)), source


def test_shards_of_odd_rows_can_be_written_and_read(spark, odd_docs, odd_rows):
    placed = interleaved_shards(odd_docs, shards=3)
    assert placed.count() == len(odd_rows)
    unique = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    path = scratch_path(spark, "test-shards")
    write_shards(unique, interleaved_shards(unique, shards=3), path)
    assert spark.read.parquet(path).drop("shard", "slot").exceptAll(unique).isEmpty()
    assert spark.read.parquet(path).count() == unique.count()


@pytest.mark.parametrize("job", [similar_documents, interleaved_shards, drop_near_copies])
def test_empty_table_gives_no_rows(no_docs, job):
    assert job(no_docs).isEmpty()


def test_empty_table_leaves_the_index_empty(spark, no_docs):
    index = new_index(spark)
    assert drop_copies(no_docs, index).isEmpty() and index.rows().isEmpty()
