"""Copies, near copies and repeated strings against direct comparisons of all texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np

from surveylab.llm import exact, ngram_join, repeats


def _sorted(rows):
    return sorted(rows, key=repr)


def test_exact_duplicates_match_equal_texts(docs, texts, no_docs):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in texts]
    sizes = Counter(plain)
    keep = {p: min((k for (k, _), q in zip(texts, plain) if q == p and k is not None), default=None) for p in sizes}
    want = [(k, keep[p], sizes[p], hashlib.sha256(p.encode()).hexdigest()) for (k, _), p in zip(texts, plain)]
    rows = exact.exact_duplicates(docs, block_chars=16).collect()
    assert _sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == _sorted(want)
    assert sum(r.kept for r in rows) == len(sizes)
    assert exact.exact_duplicates(no_docs).count() == 0


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_linked_documents_match_all_pairs(docs, texts, no_docs):
    sets = [_shingles(t) for _, t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [k for k, _ in texts]
    least = {g: min((k for k, h in zip(ids, group) if h == g and k is not None), default=None) for g in group}
    want = [(k, len(s), least[g] if s else k) for k, s, g in zip(ids, sets, group)]
    rows = ngram_join.linked_documents(docs).collect()
    assert _sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == _sorted(want)
    assert ngram_join.linked_documents(no_docs).count() == 0
    kept = ngram_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == {r.component_id for r in rows} - {None}


def test_one_near_copy_stays_without_ids(spark, texts):
    first, second = texts[7][1], texts[8][1]
    rows = [(None, first, "a"), (None, first, "b"), (None, f"{first} more", "a"), (5, second, "a"), (None, second, "a"),
            (6, second, "b"), (None, None, "a"), (None, None, "b"), (None, None, "b")]
    kept = ngram_join.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum((r.text or "").startswith(first) for r in kept) == 1
    assert [r.doc_id for r in kept if r.text == second] == [5]
    assert sorted(r.source for r in kept if r.text is None) == ["a", "b"]


def test_prefix_tree_finds_each_linked_set_once():
    draw = np.random.default_rng(2)
    base = np.unique(draw.integers(0, 10**6, 60).astype(np.uint64))
    sets = [np.delete(base, draw.integers(0, len(base), 4)) for _ in range(20)]
    sets += [np.unique(draw.integers(0, 10**6, 50).astype(np.uint64)) for _ in range(20)]
    found = list(ngram_join.tree_links(sets))
    assert len(found) == 19 and {k for pair in found for k in pair} == set(range(20))


def _without_repeats(texts):
    raws = [(t or "").encode() for _, t in texts]
    seen = Counter(raw[i : i + 200] for raw in raws for i in range(len(raw) - 199))
    for raw in raws:
        removed = bytearray(len(raw))
        for i in range(len(raw) - 199):
            if seen[raw[i : i + 200]] > 1:
                removed[i : i + 200] = b"\1" * 200
        yield bytes(b for b, r in zip(raw, removed) if not r), len(raw), sum(removed), len(re.findall(b"\1+", removed))


def test_cut_repeats_matches_all_strings(docs, texts, no_docs):
    want = [(k, *found) for (k, _), found in zip(texts, _without_repeats(texts))]
    rows = repeats.cut_repeats(docs).collect()
    assert _sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows) == _sorted(want)
    assert repeats.cut_repeats(no_docs).count() == 0


def _letters(draw, n):
    return bytes(draw.integers(97, 123, n).astype(np.uint8)).decode()


def test_cut_repeats_counts_copies_in_other_batches_once(spark):
    draw = np.random.default_rng(3)
    texts = []
    for _ in range(8):
        shared = _letters(draw, 200)
        copied = _letters(draw, 150) + shared
        texts += [copied, copied, shared + _letters(draw, 150)]
    texts = list(enumerate(texts))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        rows = repeats.cut_repeats(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    want = [(k, *found) for (k, _), found in zip(texts, _without_repeats(texts))]
    assert _sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows) == _sorted(want)


def test_a_passage_in_most_texts_is_dealt_over_several_groups(spark, monkeypatch):
    draw = np.random.default_rng(4)
    passage = _letters(draw, 300)
    before = [_letters(draw, 60) for _ in range(60)]  # each stands before the passage in two texts
    texts = list(enumerate(_letters(draw, 100) + before[k % 60] + passage + _letters(draw, 100) for k in range(120)))
    sizes, deal = [], repeats.deal_places

    def dealt(found, work):
        places = deal(found, work)
        sizes.extend(r["count"] for r in places.groupBy("part").count().collect())
        return places

    monkeypatch.setattr(repeats, "SHARD_BYTES", 16_000)  # 20 places
    monkeypatch.setattr(repeats, "deal_places", dealt)
    rows = repeats.cut_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = [(k, *found) for (k, _), found in zip(texts, _without_repeats(texts))]
    assert _sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows) == _sorted(want)
    assert max(sizes) < 60 < 120 < sum(sizes)


def test_shards_find_what_one_suffix_array_finds(texts, monkeypatch):
    pieces = list(dict.fromkeys(t.encode() for _, t in texts if t and len(t) >= 200))
    homes, several = np.arange(len(pieces)) << 40, np.zeros(len(pieces), bool)
    whole = repeats._repeated_starts(pieces, homes, several)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    assert repeats._repeated_starts(pieces, homes, several) == whole
    assert any(whole)


def test_suffix_order_sorts_and_groups_all_suffixes():
    raw = b"abracadabra " * 40 + b"a" * 300 + bytes(range(256))
    order, new = repeats.suffix_order(raw)
    found = [raw[k : k + repeats.LENGTH] for k in order]
    assert found == sorted(raw[k : k + repeats.LENGTH] for k in range(len(raw)))
    assert new.tolist() == [k == 0 or found[k] != found[k - 1] for k in range(len(found))]
    assert [len(part) for part in repeats.suffix_order(b"")] == [0, 0]
