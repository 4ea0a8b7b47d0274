"""Ranked lexical search the other way round: the items wait in an index, the documents stream past it.

An inverted index over the terms of all items is broadcast. Each task sends its
documents' term counts through the index and keeps, per item, only the best
documents seen so far; these short lists are merged at the end. So the corpus
is never indexed, sorted or shuffled, however large it is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylab.llm.tables import Workspace, documents

#: Bytes of item texts whose index is broadcast at once. Further items take another pass over the term counts.
INDEX_BYTES = 16 << 20
#: Document-item scores, and postings, that a task holds at once.
SCORES_AT_ONCE = 2_000_000
#: How many tasks' lists one task merges first.
LISTS_MERGED = 64

COUNTS = "doc_id long, length long, terms array<int>, times array<int>"
BEST = "item int, doc_id long, score long"


def _separators() -> bytes:
    """For each byte: letters in lower case, digits and bytes of non-ASCII characters as they are, all others a space."""
    kept = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
    return kept.lower()


SEPARATORS = _separators()


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text; A to Z become lower case."""
    return text.translate(SEPARATORS).split()


def term_counts(docs: DataFrame, numbers: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with any term: its ``length`` in terms, and which of the numbered terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            ids, lengths, ends, terms, times = [], [], [0], [], []
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms_of(raw.as_py() or b"")
                if not found:
                    continue
                held = Counter(map(number, found))
                held.pop(None, None)
                ids.append(doc_id)
                lengths.append(len(found))
                terms += held.keys()
                times += held.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "length", "terms", "times"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string").cast("binary")).mapInArrow(count, COUNTS)


class ItemIndex:
    """Postings of the items' terms: per term its items, each with the term's weight times its repeats in the item."""

    def __init__(self, items: list[Counter], numbers: dict[bytes, int], weights: np.ndarray):
        postings = [[] for _ in numbers]
        for item, terms in enumerate(items):
            for term, times in terms.items():
                postings[numbers[term]].append((item, times * int(weights[numbers[term]])))
        self.n_items = len(items)
        self.first = np.cumsum([0, *map(len, postings)])
        flat = np.array([p for found in postings for p in found], np.int64).reshape(-1, 2)
        self.item, self.weight = flat[:, 0], flat[:, 1]

    def scores(self, doc: np.ndarray, term: np.ndarray, gain: np.ndarray, n_docs: int) -> np.ndarray:
        """Documents by items; each (document, term) pair adds ``gain`` times the posting's weight, in integers."""
        out = np.zeros(n_docs * self.n_items, np.int64)
        sizes = self.first[term + 1] - self.first[term]
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(term):
            stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + SCORES_AT_ONCE, "right")))
            pair = np.repeat(np.arange(begin, stop), sizes[begin:stop])
            at = np.arange(len(pair)) - np.repeat(ends[begin:stop] - sizes[begin:stop] - (ends[begin - 1] if begin else 0), sizes[begin:stop])
            posting = self.first[term[pair]] + at
            np.add.at(out, doc[pair] * self.n_items + self.item[posting], gain[pair] * self.weight[posting])
            begin = stop
        return out.reshape(n_docs, self.n_items)


class Best:
    """The ``k`` best documents of every item so far, equal scores by id, documents without id last."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.least = np.ones(n_items, np.int64)
        self.rows = np.zeros((0, 4), np.int64)  # item, score, id is missing, id

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self.least)
        self.rows = np.concatenate([self.rows, np.column_stack([item, scores[doc, item], missing[doc], ids[doc]])])
        item, score, no_id, doc_id = self.rows.T
        self.rows = self.rows[np.lexsort((doc_id, no_id, -score, item))]
        item = self.rows[:, 0]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = self.rows[place == self.k - 1]
        self.least[full[:, 0]] = full[:, 1]
        self.rows = self.rows[place < self.k]


def _best_of_counts(counts: DataFrame, index: ItemIndex, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item among those of each task."""
    shared = counts.sparkSession.sparkContext.broadcast(index)
    at_once = max(1, SCORES_AT_ONCE // max(1, index.n_items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = Best(items.n_items, k)
        for whole in batches:
            for begin in range(0, whole.num_rows, at_once):
                batch = whole.slice(begin, at_once)
                ids = batch.column(0)
                length = batch.column(1)
                term, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
                held = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(batch.num_rows), held)
                # In hundredths: a document of average length has 100, and a quarter of that moves with the length.
                norm = np.array([75 + 25 * n * n_docs // n_terms for n in length.to_pylist()], np.int64)
                gain = 1_000_000_000 * times // (1000 * times + 12 * norm[doc])
                missing = ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                best.add(items.scores(doc, term, gain, batch.num_rows), ids.fill_null(0).to_numpy(zero_copy_only=False), missing)
        item, score, no_id, doc_id = best.rows.T
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc_id, pa.int64(), mask=no_id == 1), pa.array(score, pa.int64())],
            names=["item", "doc_id", "score"],
        )

    return counts.mapInArrow(search, BEST)


def _merged(best: DataFrame, k: int, *groups: str | Column) -> DataFrame:
    """The ``k`` best rows of each group, with their ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search(items: list[Counter], docs: DataFrame, work: Workspace, k: int) -> DataFrame:
    """The best documents for one block of items."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    counts = work.keep(term_counts(docs, numbers))
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(numbers))
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term of the block
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], np.int64)
    best = _best_of_counts(counts, ItemIndex(items, numbers, weights), n_docs, max(1, n_terms), k)
    best = work.keep(best.withColumn("lists", (F.spark_partition_id() / LISTS_MERGED).cast("int")))
    return _merged(_merged(best, k, "item", "lists").drop("rank"), k, "item")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` documents that match each item best.

    Terms are runs of letters, digits and non-ASCII characters. A term counts
    more the fewer documents hold it, less with each repeat in a document, and
    less in documents longer than the average. All scores are integers, so they
    don't depend on the order of work. Equal scores go by document id.

    A null or empty document has no terms and is neither ranked nor counted. A
    document without id comes after those with ids of equal score; repeated
    rows are ranked each by itself. Items that repeat an id are searched as one
    item with the terms of all its different texts. An item without terms, or
    without a matching document, has no rows.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "best_documents")
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    items = work.keep(items.select(F.col(item_key).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text")).distinct())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // index_bytes)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        terms: dict[int | None, Counter] = {}
        for item_id, found in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():  # about index_bytes
            terms.setdefault(item_id, Counter()).update(terms_of((found or "").encode()))
        if not any(terms.values()):
            continue
        names = spark.createDataFrame(list(enumerate(terms)), "item int, item_id long")
        found = _search(list(terms.values()), docs, work, k)
        out = out.unionByName(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to see where the corpus comes close to it."""
    return best_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
