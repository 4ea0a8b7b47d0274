"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

from surveylab.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _best(texts, items, k):
    docs = [(key, held) for key, text in texts if (held := _terms(text))]
    n, total = len(docs), sum(sum(held.values()) for _, held in docs)
    holding = Counter(term for _, held in docs for term in held)
    out = []
    for item, wanted in items.items():
        found = []
        for key, held in docs:
            norm = 75 + 25 * sum(held.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * norm))
                        for t, times in wanted.items() if t in held)
            if score > 0:
                found.append((-score, key is None, key))
        out += [(item, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:k])]
    return out


def test_best_documents_equal_scoring_all_pairs(spark, docs, texts, no_docs):
    queries = [(1, texts[0][1][:80]), (2, f"{texts[3][1][:50]} {texts[1][1][:200]}"), (3, "again Again AGAIN, two-words"), (4, None), (5, ""), (6, "é ÿ unheard"),
               (None, "one"), (7, "Two"), (7, "words"), (7, "words"), (8, texts[-1][1])]
    items = spark.createDataFrame([(k, t, 0, 0) for k, t in queries], "item_id long, text string, rank int, score long")
    wanted: dict = {}
    for key, text in set(queries):
        wanted.setdefault(key, Counter()).update(_terms(text))
    want = sorted(_best(texts, wanted, 5), key=repr)
    assert sorted(map(tuple, search.best_documents(docs, items, 5).collect()), key=repr) == want
    # The same with an index of several blocks, and with lists merged over many small tasks.
    assert sorted(map(tuple, search.best_documents(docs.repartition(90), items, 5, index_bytes=400).collect()), key=repr) == want
    assert search.best_documents(no_docs, items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
