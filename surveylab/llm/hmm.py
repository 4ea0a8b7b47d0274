"""A hidden Markov language model: trained on all documents, and exact likelihoods of whole texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.llm.tables import Workspace, by_batch, documents, text_or_empty

STATES = 8
ROUNDS = 8
OWN_CLASS = 1024  # most frequent words, each a class of its own
ENDINGS = 1024  # classes of all other words, by their last three bytes
HELD_WORDS = 100_000  # most frequent words whose counts every task holds
WORD_BYTES = 64  # longer words are never held
SEGMENT = 256
LANES = 1024
END = b"\n"  # stands for the end of a text; no word can be a line break


def held_out(key: str = "doc_id"):
    """True for documents that are never learned from: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 1, F.lit(False))


def count_words(texts: DataFrame, most: int = 500_000) -> DataFrame:
    """``word`` and ``n`` over all texts, with one ``END`` per text. Tasks count before they send."""

    def count(batches):
        held: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                held.update(text.encode().lower().split())
                held[END] += 1
                if len(held) > most:
                    yield {"word": list(held), "n": list(held.values())}
                    held = Counter()
        yield {"word": list(held), "n": list(held.values())}

    return by_batch(texts, count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Word classes, and the probabilities of frequent words within their class."""

    tokens: int
    words: int
    held: dict[bytes, int]
    log_count: np.ndarray  # log10(count + 0.5) of held words
    log_class: np.ndarray  # log10 of each class's total, with half a count per word and for one unseen word
    share: np.ndarray  # of each class among all tokens

    @classmethod
    def build(cls, counts: DataFrame) -> Vocabulary:
        frequent = (
            counts.filter(F.octet_length("word") <= WORD_BYTES).orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()
        )
        ending = F.pmod(F.crc32(F.substring("word", -3, 3)), F.lit(ENDINGS)).alias("ending")
        sums = counts.groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
        totals = np.zeros(OWN_CLASS + ENDINGS)
        for row in sums:
            totals[OWN_CLASS + row.ending] = row.n + 0.5 * row.words
        for k, row in enumerate(frequent[:OWN_CLASS]):
            totals[k] = row.n + 0.5
            totals[OWN_CLASS + cls.ending(bytes(row.word))] -= row.n + 0.5
        totals[OWN_CLASS:] += 0.5
        return cls(
            sum(r.n for r in sums), sum(r.words for r in sums), {bytes(r.word): k for k, r in enumerate(frequent)},
            np.log10(np.array([r.n for r in frequent], float) + 0.5), np.log10(np.maximum(totals, 0.5)), totals / totals.sum(),
        )

    @staticmethod
    def ending(word: bytes) -> int:
        return zlib.crc32(word[-3:]) % ENDINGS


def classify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as classes, with the sums of log counts of held words; the other words are listed with their counts."""
    names = ("doc_id", "held_out", "n_tokens", "n_held", "base", "inside", "classes", "others")
    own = np.arange(len(vocabulary.held)) < OWN_CLASS
    held_class = np.arange(len(own))
    for word, k in vocabulary.held.items():
        if not own[k]:
            held_class[k] = OWN_CLASS + vocabulary.ending(word)
    within = np.where(own, 0.0, vocabulary.log_count)
    log_class = np.where(np.arange(len(vocabulary.log_class)) < OWN_CLASS, 0.0, vocabulary.log_class)

    def read(batches):
        get, ending = vocabulary.held.get, vocabulary.ending
        for rows in batches:
            out = {name: [] for name in names} | {name: rows[name] for name in names[:2]}
            for text in rows["text"]:
                words = text.encode().lower().split()
                words.append(END)
                known = np.array([get(w, -1) for w in words])
                rare = np.flatnonzero(known < 0)
                frequent = known[known >= 0]
                classes = np.empty(len(words), np.uint16)
                classes[known >= 0] = held_class[frequent]
                others = [words[k] for k in rare]
                classes[rare] = [OWN_CLASS + ending(w) for w in others]
                values = (
                    len(words), len(frequent), vocabulary.log_count[frequent].sum(),
                    within[frequent].sum() - log_class[classes].sum(), classes.tobytes(),
                    [{"word": w, "k": k} for w, k in Counter(others).items()],
                )
                for name, value in zip(names[2:], values):
                    out[name].append(value)
            yield out

    return by_batch(
        docs, read,
        "doc_id long, held_out boolean, n_tokens long, n_held long, base double, inside double, "
        "classes binary, others array<struct<word: binary, k: int>>",
    )


@dataclass
class HiddenMarkov:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class by state

    @classmethod
    def begin(cls, share: np.ndarray, states: int = STATES, seed: int = 3) -> HiddenMarkov:
        emit = share[:, None] * np.random.default_rng(seed).lognormal(0, 1, (len(share), states))
        move = np.full((states, states), 0.02 / states) + 0.98 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    def expected_counts(self, x: np.ndarray) -> np.ndarray:
        """One forward-backward pass over equally long sequences ``x`` (steps by lanes).

        Returns expected starts, moves and emissions, one row per state.
        """
        steps, lanes = x.shape
        move, emit = self.move.astype(np.float32), self.emit.astype(np.float32)
        seen = emit[x]
        ahead = np.empty((steps, lanes, len(move)), np.float32)
        scale = np.empty((steps, lanes, 1), np.float32)
        now = np.broadcast_to(self.start.astype(np.float32), (lanes, len(move)))
        for t in range(steps):
            now = (now @ move if t else now) * seen[t]
            scale[t] = now.sum(1, keepdims=True)
            now = np.divide(now, scale[t], out=ahead[t])
        back = np.ones((lanes, len(move)), np.float32)
        moves = np.zeros((len(move), len(move)))
        for t in range(steps - 1, 0, -1):
            into = seen[t] * back / scale[t]
            moves += ahead[t - 1].T @ into
            ahead[t] *= back
            back = into @ move.T
        ahead[0] *= back
        flat, classes = ahead.reshape(-1, len(move)), x.ravel()
        emitted = [np.bincount(classes, flat[:, k], len(emit)) for k in range(len(move))]
        return np.concatenate([ahead[0].sum(0, dtype=float)[:, None], moves * self.move, emitted], 1)

    def log10_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each class sequence by the scaled forward recursion, all sequences side by side."""
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate(sequences).astype(np.int64)
        at = (np.cumsum(lengths) - lengths)[order]
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
        now, total = np.tile(self.start, (len(lengths), 1)), np.zeros(len(lengths))
        for t, n in enumerate(active):
            now = (now[:n] @ self.move if t else now[:n]) * self.emit[flat[at[:n] + t]]
            scale = now.sum(1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out


def train(texts: DataFrame, share: np.ndarray, rounds: int = ROUNDS, states: int = STATES) -> HiddenMarkov:
    """Baum-Welch over all ``classes`` of ``texts``, cut into segments of ``SEGMENT`` tokens.

    Each task adds up its expected counts; Spark sums them over the tasks, and
    only the sums, of a size fixed by states and classes, reach the driver.
    """
    model = HiddenMarkov.begin(share, states)

    def expect(batches):
        total, rest, pad = 0.0, [], 0

        def add(x):
            lanes = len(x) // SEGMENT
            found = model.expected_counts(np.ascontiguousarray(x[: lanes * SEGMENT].reshape(lanes, SEGMENT).T)) if lanes else 0.0
            tail = x[lanes * SEGMENT :]
            return found + (model.expected_counts(tail[:, None]) if len(tail) else 0.0)

        for rows in batches:
            for classes in rows["classes"]:
                rest.append(classes)
                pad += len(classes) // 2
                while pad >= SEGMENT * LANES:
                    x = np.frombuffer(b"".join(rest), np.uint16).astype(np.int64)
                    total = total + add(x[: SEGMENT * LANES])
                    rest, pad = [x[SEGMENT * LANES :].astype(np.uint16).tobytes()], pad - SEGMENT * LANES
        if pad:
            total = total + add(np.frombuffer(b"".join(rest), np.uint16).astype(np.int64))
        if np.ndim(total):
            yield {"state": list(range(states)), "counts": total.tolist()}

    for _ in range(rounds):
        counts = by_batch(texts.select("classes"), expect, "state int, counts array<double>")
        sums = counts.select("state", F.posexplode("counts").alias("at", "n")).groupBy("state", "at").agg(F.sum("n")).collect()
        if not sums:
            break
        total = np.zeros((states, 1 + states + len(share)))
        for state, at, n in sums:
            total[state, at] = n
        start, move = total[:, 0] + 0.1, total[:, 1 : 1 + states] + 0.1
        emit = total[:, 1 + states :].T + 20 * share[:, None]
        model = HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under the model and under word frequencies alone.

    A word's probability is that of its class, from the hidden Markov model,
    times its share of the class. Held-out documents are scored but never
    learned from. Null texts count as empty and have the end token only. Rows
    without an id are learned from. Word counts are joined where tasks don't
    hold them, so the vocabulary may grow with the corpus.
    """
    work = Workspace(docs.sparkSession, "language_model")
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), held_out(key).alias("held_out"), text_or_empty(text).alias("text"))
    counts = work.keep(count_words(rows.filter(~F.col("held_out")).select("text")))
    words = Vocabulary.build(counts)
    read = work.keep(classify(rows, words).withColumn("row", F.monotonically_increasing_id()))
    model = train(read.filter(~F.col("held_out")), words.share)

    others = read.select("row", F.inline("others")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_counts"),
        F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("n_others"),
    )

    columns = ("row", "doc_id", "held_out", "n_tokens", "n_held", "base", "inside")

    def score(batches):
        for rows in batches:
            if rows["row"]:
                likelihood = model.log10_likelihood([np.frombuffer(c, np.uint16) for c in rows["classes"]])
                yield {name: rows[name] for name in columns} | {"likelihood": likelihood}

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_held long, base double, inside double, likelihood double"
    scored = by_batch(read.select(*columns, "classes"), score, schema).join(others, "row", "left")
    more = F.coalesce("log_counts", F.lit(0.0))
    each = math.log10(words.tokens + 0.5 * (words.words + 1))
    return scored.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_held") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * each).alias("base_score"),
        (F.col("likelihood") + F.col("inside") + more).alias("score"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them."""
    return score_texts(documents(spark, folder))
