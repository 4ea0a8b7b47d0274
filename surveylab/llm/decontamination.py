"""Find passages of a benchmark in documents, also with small changes: shared q-grams first, then banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.llm.tables import by_batch, documents, text_or_empty

Q = 8  # bytes; a q-gram is one 64-bit integer
EDITS = 0.1  # of a passage's length
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = bytes(32 if b in (9, 10, 11, 12, 13) else b for b in range(256))


def plain(text: str) -> bytes:
    """Bytes with ASCII letters in lower case and blanks as spaces; positions stay the same."""
    return text.encode().lower().translate(_PLAIN)


def grams(raw: bytes) -> np.ndarray:
    """The q-gram that starts at each byte."""
    return np.ndarray((max(0, len(raw) - Q + 1),), "<u8", raw, strides=(1,)) if len(raw) >= Q else np.zeros(0, np.uint64)


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int] | None:
    """Fewest edits between the passage and any piece of the text, and where the piece ends; None beyond the budget.

    Only diagonals ``low`` to ``high`` (text minus passage position) are tried.
    """
    width, step = high - low + 1, np.arange(high - low + 1)
    padded = np.full(len(passage) + width + 1, 256, np.int16)
    first = max(0, -low)
    piece = text[max(0, low) : max(0, low) + len(padded) - first]
    padded[first : first + len(piece)] = piece
    last = len(text) - low
    cost = np.where(step + low >= 0, 0, 10**6)
    for i in range(len(passage)):
        change = cost + (padded[i : i + width] != passage[i])
        change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(change - step) + step
        if cost.min() > budget:
            return None
    cost[step + len(passage) > last] = 10**6
    best = int(cost.argmin())
    return (int(cost[best]), len(passage) + low + best) if cost[best] <= budget else None


class Passages:
    """The q-grams of a block of passages, and the edits each passage may have."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(item, plain(text or "")) for item, text in items]
        self.items = [(item, np.frombuffer(raw, np.uint8)) for item, raw in texts if len(raw) >= Q]
        lengths = np.array([len(raw) for _, raw in self.items], np.int64)
        # At least one q-gram must survive all edits, so short passages may have fewer.
        self.budget = np.minimum((lengths * EDITS).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths + 1 - Q * (self.budget + 1)
        found = [grams(raw.tobytes()) for _, raw in self.items]
        codes = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.item = np.repeat(np.arange(len(found)), [len(f) for f in found])[order]
        self.at = np.concatenate([*(np.arange(len(f)) for f in found), np.zeros(0, np.int64)])[order]
        self.codes, self.starts, self.counts = np.unique(codes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * _MIX >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def _shared(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(passage, diagonal) of every q-gram that the text shares with a passage."""
        codes, found = grams(raw), [np.zeros((2, 0), np.int64)]
        for start in range(0, len(codes), 1 << 20):
            part = codes[start : start + (1 << 20)]
            here = np.flatnonzero(self.maybe.take(self._slot(part)))
            wanted = part[here]
            k = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
            same = self.codes[k] == wanted
            k, here = k[same], here[same]
            n = self.counts[k]
            rows = np.repeat(self.starts[k] - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append(np.stack([self.item[rows], np.repeat(here + start, n) - self.at[rows]]))
        item, diagonal = np.concatenate(found, 1)
        return item, diagonal

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each passage in the text, positions in characters.

        A passage with k edits keeps its q-grams within k + 1 neighbouring
        diagonals. Bands are twice as wide and overlap by half, so one of them
        has them all.
        """
        raw = plain(text)
        if not len(self.codes) or len(raw) < Q:
            return
        item, diagonal = self._shared(raw)
        step = self.budget[item] + 1
        band = (diagonal + len(raw) + (1 << 20)) // step
        keys = np.concatenate([band, band - 1]) * len(self.items) + np.concatenate([item, item])
        bands, counts = np.unique(keys, return_counts=True)
        bands = bands[counts >= self.least[bands % len(self.items)]]
        array, seen = np.frombuffer(raw, np.uint8), set()
        for key in bands.tolist():
            band, k = divmod(key, len(self.items))
            edits, passage = int(self.budget[k]), self.items[k][1]
            low = band * (edits + 1) - len(raw) - (1 << 20)
            hit = align(passage, array, low - edits, low + 3 * edits + 2, edits)
            if hit and (k, hit[1]) not in seen:
                seen.add((k, hit[1]))
                end = hit[1]
                back = align(passage[::-1], array[:end][::-1], -edits, edits, edits)
                start = end - (back[1] if back else len(passage))
                yield self.items[k][0], len(raw[:start].decode(errors="ignore")), len(raw[:end].decode(errors="ignore")), hit[0]


def passage_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, so that what each pass broadcasts has a bound.

    Null, empty and very short texts are left out; repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.octet_length("text") >= Q).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Passages([(r.item_id, r.text) for r in rows.collect()])


def passages_in(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage found: ``doc_id``, ``item_id``, ``start`` and ``end`` in characters, and ``edits``.

    A passage is found when at most a tenth of it was changed, not counting
    letter case and kinds of blanks. Null and empty texts hold none.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    schema = "doc_id long, item_id long, start long, end long, edits long"
    names = [column.split()[0] for column in schema.split(", ")]

    def search(passages: Passages) -> DataFrame:
        def find(batches):
            for rows in batches:
                hits = [(doc, *hit) for doc, t in zip(rows["doc_id"], rows["text"]) for hit in passages.find(t)]
                yield {name: [hit[k] for hit in hits] for k, name in enumerate(names)}

        return by_batch(rows, find, schema)

    found = None
    for passages in passage_blocks(benchmark):
        found = search(passages) if found is None else found.union(search(passages))
    return found if found is not None else search(Passages([]))


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)

    def clean(passages: Passages, docs: DataFrame) -> DataFrame:
        def keep(batches):
            for rows in batches:
                good = [next(passages.find(t or ""), None) is None for t in rows[text]]
                yield {name: [x for x, ok in zip(column, good) if ok] for name, column in rows.items()}

        return by_batch(docs, keep, schema)

    for passages in passage_blocks(benchmark):
        docs = clean(passages, docs)
    return docs


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return passages_in(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
