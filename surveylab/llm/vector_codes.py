"""Compress vectors to short codes: each part of a vector is named by the nearest entry of a small codebook.

The codebooks are trained by Ball k-means (Xia et al. 2020). The parts assigned
to an entry form a ball around it. Only entries closer than twice the ball's
radius can win one of its parts, and for a part at distance r from its entry
only those within 2 r. So parts near their entry, the stable core, are done at
once, and the others compare with the few entries of their ring. All numbers
are integers, so results are exact and don't depend on the order of work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.llm.tables import Workspace

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this and rounded down.
FINENESS = 256
#: Largest whole component; sums of squares stay exact in 64 bits up to it.
LARGEST = 1 << 26

LABELLED = "vec_id long, label string, whole binary, code binary, error long"


def nearest(parts: np.ndarray, book: np.ndarray, ball: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry, ties to the lower index.

    ``ball`` holds the entry that each part belonged to before. Without it,
    every part starts in the ball of entry 0.
    """
    ball = np.zeros(len(parts), np.int64) if ball is None else ball.astype(np.int64)
    apart = ((book[:, None] - book[None]) ** 2).sum(2)
    own = ((parts - book[ball]) ** 2).sum(1)
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, ball, own)
    # Neighbours of each entry from near to far. All distances are squared: twice the distance is four times the square.
    around = np.argsort(apart, axis=1, kind="stable")
    steps = np.take_along_axis(apart, around, 1)
    neighbours = (steps <= 4 * radius[:, None]).sum(1)
    best, least = ball.copy(), own.copy()
    left = np.arange(len(parts))
    for k in range(int(neighbours.max(initial=0))):
        # A ring ends where the next neighbour is more than twice as far as the part; the core has none but its own entry.
        left = left[steps[ball[left], k] <= 4 * own[left]]
        if not len(left):
            break
        entry = around[ball[left], k]
        far = ((parts[left] - book[entry]) ** 2).sum(1)
        better = (far < least[left]) | ((far == least[left]) & (entry < best[left]))
        best[left[better]], least[left[better]] = entry[better], far[better]
    return best, least


def _whole(batch: pa.RecordBatch, column: int) -> np.ndarray:
    """The vectors of a batch as rows of integers."""
    raw = batch.column(column).to_pylist()
    return np.frombuffer(b"".join(raw), "<i4").reshape(len(raw), -1).astype(np.int64)


def _assigned(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Name all parts by their nearest entries, starting from the balls of the code that a row has."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _whole(batch, 2).reshape(batch.num_rows, len(books), -1)
            had = batch.column(3).to_pylist()
            balls = None if had[0] is None else np.frombuffer(b"".join(had), np.uint8).reshape(len(had), -1)
            found = [nearest(parts[:, p], books[p], None if balls is None else balls[:, p]) for p in range(len(books))]
            codes = np.column_stack([code for code, _ in found]).astype(np.uint8)
            error = sum(least for _, least in found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error, pa.int64())],
                names=["vec_id", "label", "whole", "code", "error"],
            )

    return rows.mapInArrow(assign, LABELLED)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of its parts, rounded down; an entry without parts stays."""
    shape = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _whole(batch, 0).reshape(batch.num_rows, shape[0], -1)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            for p in range(shape[0]):
                np.add.at(sums[p], codes[:, p], parts[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    partial = rows.select("whole", "code").mapInArrow(add, "part int, entry int, n long, sums array<long>")
    sums = [F.sum(F.col("sums")[i]) for i in range(shape[2])]
    books = books.copy()
    for r in partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*sums).alias("sums")).collect():  # one row an entry
        books[r.part, r.entry] = np.array(r.sums, np.int64) // r.n
    return books


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (a byte a part) and ``error`` of each vector, and the codebooks.

    The codebooks have ``parts`` x ``entries`` rows of integers, each component
    being ``FINENESS`` times the vector's. They start as the vectors of smallest
    key and are trained on all rows. Vectors that are null or hold a null, NaN
    or infinite component are left out. Null keys come last, and repeated rows
    each count. With fewer vectors than ``entries`` the codebooks are as short;
    an empty table gives an empty result. All vectors must have the same length,
    a multiple of ``parts``, and components below ``LARGEST / FINENESS`` in size;
    other tables raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries, one byte each")
    work = Workspace(vectors.sparkSession, "vector_codes")
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.filter(values.isNotNull() & finite).select(
        F.col(key).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.transform(values, lambda x: F.floor(x * FINENESS)).alias("whole"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(2)
            numbers = whole.flatten().to_numpy(zero_copy_only=False)
            lengths = whole.value_lengths().to_numpy(zero_copy_only=False)
            if (np.abs(numbers) > LARGEST).any() or (lengths % parts).any() or not lengths.all():
                raise ValueError(f"vectors need a length that is a multiple of {parts}, and components below {LARGEST // FINENESS}")
            flat, ends = numbers.astype("<i4").tobytes(), 4 * np.cumsum([0, *lengths])
            rows = pa.array([flat[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], rows, none.cast(pa.binary()), none.cast(pa.int64())],
                                             names=["vec_id", "label", "whole", "code", "error"])

    rows = work.keep(sound.mapInArrow(pack, LABELLED))
    lengths = [r[0] for r in rows.select(F.octet_length("whole")).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError("vectors differ in length")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").collect()
    books = np.array([np.frombuffer(r.whole, "<i4") for r in first], np.int64).reshape(len(first), parts, -1 if first else 1).swapaxes(0, 1)
    for _ in range(rounds):
        rows = work.keep(_assigned(rows, books))
        books = _moved(rows, books)
    return work.keep(_assigned(rows, books)).select("vec_id", "label", "code", "error"), books


def code_digests(vectors: DataFrame) -> DataFrame:
    """Codes and errors as ``compress`` gives them, the error summed over all vectors of a label, and a digest of the codebooks."""
    rows, books = compress(vectors)
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to 16 bytes each; the errors show what the codes lose, per vector and per label."""
    return code_digests(spark.read.parquet(f"{folder}/embeddings.parquet"))
