"""Document quality: a pairwise ranking model over byte and word statistics."""

from __future__ import annotations

import math
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.llm.tables import by_batch, documents, text_or_empty

TRAINING_ROWS = 20_000
PAIRS_PER_ROW = 8
ACCEPT = 0.7

#: Bytes counted together: letters by case, digits, blanks and UTF-8 bytes above 127. Every other byte stands alone.
_GROUP = np.arange(256)
for _first, _last in ((65, 90), (97, 122), (48, 57), (9, 13), (128, 255)):
    _GROUP[_first : _last + 1] = _first
_KINDS = np.unique(_GROUP)
_GROUP = np.searchsorted(_KINDS, _GROUP)
N_FEATURES = len(_KINDS) + 4


def features(text: str) -> np.ndarray:
    """Rates of byte kinds, and how often words and lines repeat. Long texts are counted whole."""
    raw = text.encode()
    out = np.zeros(N_FEATURES)
    if raw:
        counts = np.zeros(len(_KINDS))
        for i in range(0, len(raw), 1 << 20):
            counts += np.bincount(_GROUP[np.frombuffer(raw, np.uint8, min(1 << 20, len(raw) - i), i)], minlength=len(_KINDS))
        out[: len(_KINDS)] = np.sqrt(counts / len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    if words:
        out[-4] = sum(map(eq, words, words[1:])) / len(words)
        out[-3] = len(set(words)) / len(words) ** 0.9
        out[-2] = min(len(raw) / len(words), 40) / 10
    out[-1] = 1 - len(set(lines)) / len(lines)
    return out


def fit_ranking(good: np.ndarray, bad: np.ndarray, ridge: float = 1e-3, seed: int = 7) -> np.ndarray:
    """Bradley-Terry weights: logistic loss on the feature differences of (better, worse) pairs, by Newton steps."""
    draw = np.random.default_rng(seed)
    n = PAIRS_PER_ROW * max(len(good), len(bad))
    better, worse = np.resize(draw.permutation(len(good)), n), np.resize(draw.permutation(len(bad)), n)
    x = good[better] - bad[draw.permutation(worse)]
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(np.clip(x @ w, -500, 500)))
        gradient = x.T @ p / n - ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / n + ridge * np.eye(len(w)), gradient)
        w += step / max(1, np.linalg.norm(step) / 10)
        if np.linalg.norm(step) < 1e-8:
            break
    return w


class QualityModel:
    """Document scores between 0 and 1; texts of ``ACCEPT`` or more are kept.

    The cut lies at the quantile of the training scores that equals the share
    of rejected training rows. Without both labels there is nothing to rank,
    and every text gets that one label's score.
    """

    def __init__(self, x: np.ndarray, quality: np.ndarray):
        self.constant = None if len(set(quality)) == 2 else float(quality.max(initial=0) if len(quality) else 1)
        if self.constant is None:
            self.centre, self.scale = x.mean(0), x.std(0) + 1e-3
            z = (x - self.centre) / self.scale
            self.weights = fit_ranking(z[quality == 1], z[quality == 0])
            scores, rejected = np.sort(z @ self.weights), int((quality == 0).sum())
            self.cut = (scores[rejected - 1] + scores[rejected]) / 2

    def score(self, text: str) -> float:
        if self.constant is not None:
            return self.constant
        above = (features(text) - self.centre) / self.scale @ self.weights - self.cut
        return 1 / (1 + math.exp(-max(-500, min(500, above + math.log(ACCEPT / (1 - ACCEPT))))))


def held_out(key: str = "doc_id"):
    """True for documents whose labels are never learned from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``most`` labelled documents, chosen by the hash of their id.

    The sample's size is the bound of the broadcast and of what the model
    fitting holds. Held-out ids, null ids and null labels are left out.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    rows = docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(sample), "doc_id").drop("doc_id")

    def measure(batches):
        for rows in batches:
            yield {"quality": rows["quality"], "x": [features(t).tolist() for t in rows["text"]]}

    found = by_batch(rows, measure, "quality int, x array<double>").limit(2 * most).toPandas()
    x = np.array(found["x"].tolist()).reshape(-1, N_FEATURES)
    return QualityModel(x, found["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, schema: str, *keep: str) -> DataFrame:
    """``keep`` columns of each document, described by ``schema``, with its ``score``. Null texts count as empty."""
    rows = docs.select(*keep, text_or_empty("text").alias("_text"))

    def score(batches):
        for rows in batches:
            yield {**rows, "score": [model.score(t) for t in rows["_text"]]}

    return by_batch(rows, score, f"{schema}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, learned from three quarters of the labels."""
    docs = documents(spark, folder)
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model, "doc_id long", "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality model accepts, with all their columns, whatever these are called.

    Null and empty texts are scored as empty ones; repeated rows are kept or
    dropped together. An empty table gives an empty result.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    schema = ", ".join(f"{name} {kind}" for name, (_, kind) in zip(names, docs.dtypes))
    plain = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    scored = score_quality(plain, fit_quality(docs, labels), schema, *names)
    return scored.filter(F.col("score") >= ACCEPT).select(*names).toDF(*docs.columns)
