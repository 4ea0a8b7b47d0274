"""Training rows packed as matrices, for learners that pass over them hundreds of times.

A pass runs numpy on whole blocks and returns sums, so it costs little besides
its arithmetic. Many models can learn from the same pass: cross-validation
folds, presets and candidates of a search go through the rows side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylab.session import cut_lineage

#: Rows that one task holds at once, and rows of one block.
ROWS_PER_TASK = 200_000
ROWS_PER_BLOCK = 10_000
#: Feature values that one task passes over block by block.
VALUES_PER_PASS = 20_000_000
#: Fewer rows than this aren't worth a task of their own.
LEAST_PER_TASK = 1_000
#: Bins of a feature, for learners that count rows instead of comparing values.
BINS = 64
#: Above this many tasks, their sums are added up in tasks before the Spark driver gets them.
SUMS_AT_ONCE = 256

COLUMNS = "x binary, key binary, label binary, fold binary, state binary"
SUMS = "what long, task int, total binary"


@dataclass
class Block:
    """Some rows: features, keys, labels, folds, and what the learner keeps for each row."""

    x: np.ndarray
    key: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    state: np.ndarray

    @property
    def weight(self) -> np.ndarray:
        """How many equal rows each row stands for, see ``pack``; 1 without weights."""
        return self.state[:, 0] if self.state.shape[1] else np.ones(len(self.key))

    def row(self) -> tuple[bytes, ...]:
        return tuple(np.ascontiguousarray(c).tobytes() for c in (self.x, self.key, self.label, self.fold, self.state))

    def packed(self) -> pa.RecordBatch:
        names = [column.split()[0] for column in COLUMNS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in self.row()], names=names)

    def uniform(self, *seed: int) -> np.ndarray:
        """A number in [0, 1) per row that depends on its key and the seed alone, not on where the row lies."""
        mixed = self.key.view(np.uint64)
        for s in seed:
            mixed = _mixed(mixed ^ np.uint64(s & (1 << 64) - 1))
        return (mixed >> np.uint64(11)) / float(1 << 53)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers (the SplitMix64 generator's steps)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def looked_up(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``. All places must exist: without numpy's check of them this takes half the time."""
    return values.take(places, mode="clip")


def as_blocks(rows: Iterable[tuple], x_type: str) -> Iterator[Block]:
    for x, key, label, fold, state in rows:
        key = np.frombuffer(key, np.int64)
        n = len(key)
        yield Block(np.frombuffer(x, x_type).reshape(n, -1), key, np.frombuffer(label, np.int32), np.frombuffer(fold, np.int32),
                    np.frombuffer(state, np.float64).reshape(n, -1))


def unpacked(batches: Iterator[pa.RecordBatch], x_type: str) -> Iterator[Block]:
    for batch in batches:
        yield from as_blocks(zip(*(column.to_pylist() for column in batch.columns)), x_type)


@dataclass
class Blocks:
    """A checkpointed table with a row per block. ``edges`` are set if the features are bins, see ``bin_edges``.

    Blocks from ``updated`` have no table, only what the executors keep.
    """

    frame: DataFrame | None
    tasks: int
    features: list[str]
    edges: list[np.ndarray] | None = None

    @property
    def x_type(self) -> str:
        return "float64" if self.edges is None else "uint8"

    @cached_property
    def held(self) -> RDD:
        """The table's rows, kept by the executors: a short pass over them costs less than half of one over the table."""
        return self.frame.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Let the executors drop what they keep. A later pass reads the table again."""
        if "held" in self.__dict__:
            self.__dict__.pop("held").unpersist()

    def add_up(self, work: Callable[[Block], Iterator[tuple[int, np.ndarray]]], both: Callable = np.add,
               finish: Callable[[int, np.ndarray], np.ndarray] | None = None) -> dict[int, np.ndarray]:
        """Sum what ``work`` yields over all blocks, per first element, or join it by ``both``; arrays of one key have one shape.

        With ``finish``, sums meet in tasks by key and only what it makes of them is returned.
        """
        x_type, out = self.x_type, {}

        def sums_of(blocks: Iterator[Block]) -> dict[int, np.ndarray]:
            sums: dict[int, np.ndarray] = {}
            for block in blocks:
                for what, value in work(block):
                    value = np.asarray(value, np.float64).ravel()
                    sums[what] = both(sums[what], value) if what in sums else value
            return sums

        if not finish:
            found = self.held.mapPartitions(lambda rows: sums_of(as_blocks(rows, x_type)).items())
            for what, value in (found if self.tasks <= SUMS_AT_ONCE else found.reduceByKey(both)).collect():
                out[what] = both(out[what], value) if what in out else value
            return out

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for what, value in sums_of(unpacked(batches, x_type)).items():
                yield pa.RecordBatch.from_arrays([pa.array([what], pa.int64()), pa.array([value.tobytes()], pa.binary())], names=["what", "total"])

        def added(table: pa.Table) -> pa.Table:
            values = reduce(both, (np.frombuffer(v.as_py(), np.float64) for v in table["total"]))
            if last:
                values = finish(table["what"][0].as_py(), values)
            return table.slice(0, 1).set_column(2, "total", pa.array([values.tobytes()], pa.binary()))

        found = self.frame.mapInArrow(total, "what long, total binary").withColumn("task", F.spark_partition_id()).select("what", "task", "total")
        tasks, last = self.tasks, False
        while tasks > SUMS_AT_ONCE:
            tasks = math.ceil(tasks / SUMS_AT_ONCE)
            found = found.withColumn("task", (F.col("task") / SUMS_AT_ONCE).cast("int")).groupBy("what", "task").applyInArrow(added, SUMS)
        last = True
        for row in found.groupBy("what").applyInArrow(added, SUMS).select("what", "total").toArrow().to_pylist():
            out[row["what"]] = np.frombuffer(row["total"], np.float64)
        return out

    def change(self, work: Callable[[Block], Block], edges: list[np.ndarray] | None = None) -> "Blocks":
        """The blocks after ``work``, written to the checkpoint folder."""
        old, edges = self.x_type, edges or self.edges

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in unpacked(batches, old):
                yield work(block).packed()

        return replace(self, frame=cut_lineage(self.frame.mapInArrow(each, COLUMNS)), edges=edges)

    def updated(self, work: Callable[[Block], Block], write: bool = False) -> "Blocks":
        """The blocks after ``work``, which the next pass makes and the executors keep.

        Lost ones are made again from the last that were written to the
        checkpoint folder, so ``write`` them now and then.
        """
        x_type, new = self.x_type, replace(self, frame=None)
        new.held = self.held.mapPartitions(lambda rows: (work(b).row() for b in as_blocks(rows, x_type))).persist(StorageLevel.MEMORY_AND_DISK)
        if write:
            new.held.checkpoint()
        return new

    def binned(self, edges: list[np.ndarray]) -> "Blocks":
        """The same rows with the number of each value's bin."""
        return self.change(lambda b: replace(b, x=codes(b.x, edges)), edges)


def bin_edges(rows: DataFrame, features: list[str], bins: int = BINS) -> list[np.ndarray]:
    """Values that part each feature into at most ``bins`` bins of about equal size; a value equal to an edge is below it."""
    shares = [float(s) for s in np.arange(1, bins) / bins]
    values = [F.col(c).cast("double") for c in features]
    found = rows.agg(*[F.percentile_approx(v, shares, 10_000) for v in values], *[F.max(v) for v in values]).first()
    edges = [np.unique(np.array(e or [], float)) for e in found[: len(features)]]
    return [e[e < most] if len(e) else e for e, most in zip(edges, found[len(features) :])]


def codes(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)]).astype(np.uint8)


def tasks_for(n: int, features: int, slots: int) -> int:
    """Tasks that pass over ``n`` rows: as many as run at once, or a multiple of that, so that no last few keep the others waiting."""
    waves = math.ceil(n * features / (slots * VALUES_PER_PASS))
    return slots * waves if waves > 1 else max(1, min(slots, n // LEAST_PER_TASK))


def pack(rows: DataFrame, features: list[str], key: str, label: str = "label", fold: str | None = None, weight: str | None = None) -> Blocks:
    """Pack double columns, an integer key and label, and optionally a fold number from 0. No value may be null.

    ``weight`` counts the equal rows that a row stands for. Only the learners of
    :mod:`surveylab.models.descent` heed it.

    Rows are dealt by key and sorted, so reruns on the same cluster give the
    same blocks.
    """
    n, slots = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    tasks = tasks_for(n, len(features), slots)
    chosen = rows.select(F.col(key).cast("long").alias("key"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                         F.col(label).cast("int").alias("label"), (F.col(fold) if fold else F.lit(-1)).cast("int").alias("fold"),
                         F.array(*([F.col(weight).cast("double")] if weight else [])).cast("array<double>").alias("weight"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BLOCK):
                keys, x, labels, folds, weights = batch.slice(at, ROWS_PER_BLOCK).columns
                one = Block(x.flatten().to_numpy(zero_copy_only=False).astype(float), keys.to_numpy().astype(np.int64),
                            labels.to_numpy().astype(np.int32), folds.to_numpy().astype(np.int32), weights.flatten().to_numpy(zero_copy_only=False).astype(float))
                yield one.packed()

    dealt = chosen.repartition(tasks, "key").sortWithinPartitions("key", "x")
    return Blocks(cut_lineage(dealt.mapInArrow(each, COLUMNS)), tasks, list(features))
