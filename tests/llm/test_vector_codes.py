"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from surveylab.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, whole int"


def _coded(rows, parts, entries, rounds):
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    whole = np.array([np.floor(np.array(v, np.float32).astype(float) * 256) for _, v, _ in rows], np.int64).reshape(len(rows), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    for k in range(rounds + 1):
        far = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        codes, error = far.argmin(2), far.min(2).sum(1)
        for p in range(parts if k < rounds else 0):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = whole[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return sorted((r[0], bytes(c.tolist()), int(x)) for r, c, x in zip(rows, codes, error)), books


def test_codes_equal_comparing_all_entries(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 12))
    vectors = (centres[draw.integers(0, 9, 400)] + 0.05 * draw.normal(size=(400, 12))).tolist()
    rows = [(k, v, k % 3 if k % 5 else None) for k, v in enumerate(vectors)] + [(400 + k, vectors[7], 1) for k in range(50)]
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [float("-inf")] * 12, None)]
    table = spark.createDataFrame([(*r, "x", "y", 0) for r in rows + odd], SCHEMA).repartition(7)
    for parts, entries, rounds in ((4, 20, 3), (12, 5, 1)):
        found, books = vector_codes.compress(table, parts=parts, entries=entries, rounds=rounds)
        want, want_books = _coded(rows, parts, entries, rounds)
        assert sorted((r.vec_id, bytes(r.code), r.error) for r in found.collect()) == want
        assert np.array_equal(books, want_books)


def test_digests_sum_errors_by_label(spark):
    rows = [(k, [0.1 * k * (j % 3) for j in range(16)], None if k % 4 else k % 8) for k in range(90)] + [(None, [0.5] * 16, 4)]
    found = vector_codes.code_digests(spark.createDataFrame([(*r, "", "", 0) for r in rows], SCHEMA)).collect()
    labels = {k: label for k, _, label in rows}
    for row in found:
        assert row.label_error == sum(r.error for r in found if labels[r.vec_id] == labels[row.vec_id])
    assert len(found) == 91 and len(found[0].code) == 32


def test_few_and_unfit_vectors(spark):
    def table(rows):
        return spark.createDataFrame([(k, v, 0, "", "", 0) for k, v in rows], SCHEMA)

    found, books = vector_codes.compress(table([(2, [1.0] * 16), (1, [0.0] * 16), (1, [0.0] * 16)]))
    assert books.shape == (16, 3, 1) and [r.error for r in found.collect()] == [0, 0, 0]
    assert vector_codes.code_digests(table([])).count() == 0
    for unfit in ([(1, [1.0] * 15)], [(1, [1e30] * 16)], [(1, [1.0] * 16), (2, [1.0] * 32)], [(1, [])]):
        with pytest.raises(Exception, match="vectors"):
            vector_codes.code_digests(table(unfit)).count()


def test_ties_go_to_the_lower_entry():
    book = np.array([[4], [0], [2], [2], [0]])
    best, least = vector_codes.nearest(np.array([[1], [3], [0], [2], [9]]), book, np.array([4, 3, 4, 3, 1]))
    assert best.tolist() == [1, 0, 1, 2, 0] and least.tolist() == [1, 1, 0, 0, 25]
