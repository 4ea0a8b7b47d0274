"""Small documents with the cases that every text operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row long, node string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: nulls, blanks, repeated rows, copies, near copies, shared passages and one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    plain = [" ".join(draw.choices(words, k=draw.randint(30, 200))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=70))
    near = plain[3].split()
    near[len(near) // 2] = "changed"
    return [
        *enumerate(plain),
        (40, None), (41, ""), (42, " \t\n"), (43, "one"), (44, "Two  words"), (45, "two words"), (None, plain[1]), (None, None),
        (46, plain[2]), (46, plain[2]), (47, plain[2].replace(" ", "\n")), (48, " ".join(near)), (49, plain[3].upper()),
        (50, f"{plain[4]} {passage}"), (51, f"{passage} {plain[5]}"), (52, "again " * 300), (53, " ".join(draw.choices(words, k=9000))),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with extra columns whose names operators use inside."""
    return spark.createDataFrame([(k, t, "en", f"s{i % 3}" if i % 7 else None, 0, -1, -1, "x") for i, (k, t) in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
