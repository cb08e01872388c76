"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nothing is assumed to be harmless: the classifier minimises the non-negative positive-unlabelled risk, which
takes the toxic share that hides in unlabelled text out of its loss. Features are words and beginnings of words
that toxic examples hold far more often than text at large. All text at large is learned from: each part of it trains
a copy of the classifier, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.frames import map_batches, slices, stored
from lendwise.llm.words import Words

#: About so many confirmed documents are learned from, chosen by a hash of their identifier.
POSITIVES = 10_000
#: About so many documents at large train one copy of the classifier.
PART = 100_000
#: About so many documents at large are read in a step; the steps go through all of a part again and again.
BATCH = 4096
FEATURE_BITS = 20
#: Beginnings of words, in bytes.
PREFIXES = (4, 5, 6, 7, 8, 9, 10)
#: Log-likelihood ratio that a feature must reach to count as more frequent among confirmed documents.
LEAST_RATIO = 24.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text, as (text number, feature) pairs in order."""
    words = Words(texts)
    all_of = [words.hash, *(words.prefixes(n) for n in PREFIXES)]
    key = np.concatenate([h >> np.uint64(64 - FEATURE_BITS) for h in all_of])
    key |= np.concatenate([words.doc] * len(all_of)).astype(np.uint64) << np.uint64(FEATURE_BITS)
    key = np.unique(key)
    return (key >> np.uint64(FEATURE_BITS)).astype(np.int64), (key & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Logistic weights of the chosen features; all others weigh nothing."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.dense = np.zeros(1 << FEATURE_BITS)
        self.dense[self.chosen] = self.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        doc, feature = features(texts)
        return 1 / (1 + np.exp(-(self.bias + np.bincount(doc, self.dense[feature], minlength=len(texts)))))


class Rows:
    """Documents by the features that they hold; those with the same features are one row with their number as weight."""

    def __init__(self, held: list[bytes], n: np.ndarray):
        found = [np.frombuffer(h, "<i4") for h in held]
        self.n, self.share = n, n / n.sum()
        self.row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        self.feature = np.concatenate([np.zeros(0, "<i4"), *found])

    def scores(self, w: np.ndarray, b: float) -> np.ndarray:
        return 1 / (1 + np.exp(-(b + np.bincount(self.row, w[self.feature], minlength=len(self.share)))))

    def mean(self, of_row: np.ndarray) -> float:
        return float(of_row @ self.share)

    def gradient(self, of_score: np.ndarray, features: int) -> np.ndarray:
        """Mean gradient of the weights and, last, of the bias."""
        each = of_score * self.share
        return np.append(np.bincount(self.feature, each[self.row], minlength=features), each.sum())


def batches_of(held: list[bytes], n: np.ndarray) -> list[Rows]:
    """All documents in batches of about BATCH; those with the same features are dealt evenly."""
    batches = max(round(n.sum() / BATCH), 1)
    turn = np.arange(len(n))
    weights = (n // batches + ((turn + b) % batches < n % batches) for b in range(batches))
    return [Rows([held[i] for i in np.flatnonzero(w)], w[w > 0]) for w in weights if w.any()]


def fit(toxic: Rows, at_large: list[Rows], features: int, prior: float, steps: int = 1500, rate: float = 0.1,
        decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic weights and bias by non-negative positive-unlabelled risk; ``prior`` is the toxic share of unlabelled text.

    The risk on harmless text is that of unlabelled text less what its toxic share adds. While this estimate is
    negative, which only overfitting can bring about, its gradient is turned round. Each step reads one batch of
    ``at_large``, and steps grow smaller towards the end.
    """
    w = np.append(np.zeros(features), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        unlabelled = at_large[step % len(at_large)]
        p, u = toxic.scores(w[:-1], w[-1]), unlabelled.scores(w[:-1], w[-1])
        loss_if_harmless = [rows.mean(-np.log(np.maximum(1 - x, 1e-12))) for rows, x in ((toxic, p), (unlabelled, u))]
        harmless = unlabelled.gradient(u, features) - prior * toxic.gradient(p, features)
        if loss_if_harmless[1] - prior * loss_if_harmless[0] >= 0:
            g = prior * toxic.gradient(p - 1, features) + harmless
        else:
            g = -harmless
        g[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= rate * (1 - (step - 1) / steps) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def _feature_counts(texts: DataFrame) -> DataFrame:
    """How many of ``texts`` hold each feature, and (as feature -1) how many there are: (feature, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in slices(batches):
            total += np.bincount(features(batch.column("text"))[1], minlength=len(total))
            n += batch.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(np.append(seen, -1)), "n": pa.array(np.append(total[seen], n))})

    return map_batches(texts.select("text"), count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def _held(texts: DataFrame, chosen: np.ndarray) -> DataFrame:
    """Which of the ``chosen`` features the texts of each part hold, and how many texts hold just these: (part, held, n)."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << FEATURE_BITS, -1, "<i4")
        place[chosen] = np.arange(len(chosen))
        for batch in slices(batches):
            doc, feature = features(batch.column("text"))
            at = place[feature]
            doc, at = doc[at >= 0], at[at >= 0]
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_pydict({"part": batch.column("part"), "held": pa.array([at[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    return map_batches(texts.select("part", "text"), pick, "part long, held binary").groupBy("part", "held").agg(F.count(F.lit(1)).alias("n"))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Learns from the documents that ``labels`` confirms as toxic and from all of ``docs``.

    The toxic share of the labels is taken as that of all text. Without any confirmed document every score is
    that share, or 0. About POSITIVES confirmed documents are used, however many there are.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id")).agg(
        F.max(label_col).alias("toxic"))
    counted = known.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    prior = min(max(counted["toxic"] / max(counted["n"], 1), 1e-4), 0.9)
    some = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1 << 20)) < int(min(1.0, POSITIVES / max(counted["toxic"], 1)) * (1 << 20))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    confirmed = stored(texts.join(F.broadcast(known.where("toxic = 1").where(some).select("doc_id")), "doc_id").select("text", F.lit(0).cast("long").alias("part")), "confirmed")

    counts = (_feature_counts(texts).withColumnRenamed("n", "u")
              .join(_feature_counts(confirmed).withColumnRenamed("n", "p"), "feature").where("p > 1 OR feature < 0").toPandas().set_index("feature"))
    sizes = counts.loc[-1] if -1 in counts.index else {"p": 0, "u": 0}
    if not sizes["p"] or not sizes["u"]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    counts = counts.drop(index=-1)
    expected = sizes["p"] * (counts["u"] + 1) / (sizes["u"] + 1)
    ratio = 2 * (counts["p"] * np.log(counts["p"] / expected) - counts["p"] + expected)
    chosen = np.sort(counts.index[(counts["p"] > expected) & (ratio >= LEAST_RATIO)].to_numpy(np.int64))

    toxic = _held(confirmed, chosen).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((toxic["held"].tolist(), toxic["n"].to_numpy(np.int64)))

    def train(rows: pa.Table) -> pa.Table:
        n = rows.column("n").to_numpy()
        weights, bias = fit(Rows(*shared.value), batches_of(rows.column("held").to_pylist(), n), len(chosen), prior)
        return pa.table({"n": pa.array([n.sum()], pa.int64()), "weights": pa.array([np.append(weights, bias).tolist()])})

    parts = max(round(int(sizes["u"]) / PART), 1)
    at_large = _held(texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))), chosen)
    copies = stored(at_large.groupBy("part").applyInArrow(train, "n long, weights array<double>"), "copies")
    mean = (copies.select("n", F.posexplode("weights").alias("place", "weight")).groupBy("place")
            .agg((F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("weight")).toPandas().sort_values("place")["weight"].to_numpy())
    return ToxicityModel(chosen, mean[:-1], float(mean[-1]))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability (0 to 1) that each whole text is toxic: doc_id, score. A NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.chosen, model.weights, model.bias))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.scores(batch.column("text")))})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, rate, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))
