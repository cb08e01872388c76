"""Scoring texts by masked pseudo-likelihood.

A small network predicts every token of a text from its neighbours on both sides. Its vocabulary is what the
corpus holds, and every token of the corpus is trained on: Spark's partitions train copies of the network on
their own texts, and the copies are averaged. A text's score is the sum of the log-probabilities of all its
tokens, each given its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.frames import map_batches, slices, stored
from lendwise.llm.tokens import encoder

#: Neighbours on each side.
SIDE = 5
HIDDEN = 32
#: Tokens that are worked on at once.
STEP = 4096
#: The copies are averaged after these sixteenths of the texts; early ones bring them close to each other.
ROUNDS = ((0, 1), (1, 4), (4, 16))
#: The square roots of the frequencies in a group of tokens add up to about this.
GROUP_SHARE = 2.0
#: Smaller corpora are read again until so many tokens were seen, but at most MOST_PASSES times.
LEAST_TOKENS, MOST_PASSES = 4_000_000, 100
#: Rows of the network that are averaged together.
_BLOCK = 1024


def tokenized(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's token ids, stored as 4-byte numbers: doc_id, n_chars, ids."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(definition.value)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                                              "ids": pa.array([np.array(ids_of(t), "<u4").tobytes() for t in texts], pa.binary())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_chars", T.LongType()), T.StructField("ids", T.BinaryType())])
    return stored(map_batches(rows, encode, schema), "tokens")


def count_tokens(tokens: DataFrame) -> DataFrame:
    """How often each token occurs: (token, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            n = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"), minlength=len(total))
            n[:len(total)] += total
            total = n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"token": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    return map_batches(tokens.select("ids"), count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _shares(inputs: np.ndarray, rows: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Softmax of ``inputs @ rows.T`` before it is divided by its sums, these sums, and the targets' log-probabilities."""
    scores = inputs @ rows.T
    scores.clip(-60, 60, out=scores)
    found = scores.ravel()[_places(target, rows)]
    np.exp(scores, out=scores)
    sums = scores @ np.ones(len(rows), np.float32)
    return scores, sums, found - np.log(sums)


def _places(target: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where each input's target is among the scores of all inputs for ``rows``."""
    return np.arange(0, len(target) * len(rows), len(rows)) + target


def _changes(shares: np.ndarray, sums: np.ndarray, inputs: np.ndarray, rows: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the targets' negative log-probabilities for ``inputs`` and for ``rows``."""
    shares.ravel()[_places(target, rows)] -= sums
    part = (1 / sums)[:, None]
    return (shares @ rows) * part, shares.T @ (inputs * part)


def _tanh(x: np.ndarray) -> np.ndarray:
    """``np.tanh`` in place, by way of the faster ``np.exp``; beyond 9 it is 1 in single precision."""
    x.clip(-9, 9, out=x)
    x *= 2
    np.exp(x, out=x)
    x += 1
    np.divide(-2, x, out=x)
    x += 1
    return x


class TokenNetwork:
    """Neighbours' vectors, weighted by place -> hidden layer -> a group of tokens -> the token in that group.

    A token is compared with all groups and with its group's members. Common tokens are in small groups and rare ones
    in large groups, so that these are few comparisons for most of a text.

    All weights are rows of one array. The hidden layer's last value is always 1, so that the last column holds
    the biases. Tokens that the corpus lacks share one entry and are predicted as one.
    """

    def __init__(self, tokens: np.ndarray, n: np.ndarray, seed: int = 0):
        order = np.lexsort((tokens, -n))
        self.tokens, n = tokens[order], np.append(n[order], 1)
        self.unseen = len(self.tokens)  # its entry; the one after it stands for a text's boundary
        # Comparisons are fewest if a group's size is inverse to the square root of its tokens' frequency.
        share = np.sqrt(n / n.sum())
        self.group = np.unique((np.cumsum(share) - share) // GROUP_SHARE, return_inverse=True)[1].astype(np.uint16)
        self.edges = np.searchsorted(self.group, np.arange(int(self.group[-1]) + 2))
        sizes = [len(n) + 1, 2 * SIDE + 1, len(self.edges) - 1, len(n)]
        self.starts = np.cumsum([0, *sizes])
        self.weights = np.random.default_rng(seed).normal(0, 0.1, (self.starts[-1], HIDDEN)).astype(np.float32)
        self.squares = np.full(len(self.weights), 1e-6, np.float32)
        near, place, outer, inner = self._parts(self.weights)
        place[:] = 1 / SIDE
        place[SIDE] = 0  # the token itself is masked; its row is the hidden layer's bias
        inner[:, -1] = np.log(n / n.sum())
        outer[:, -1] = np.log(np.add.reduceat(n, self.edges[:-1]) / n.sum())

    def _parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return [rows[a:b] for a, b in zip(self.starts, self.starts[1:])]

    def entries(self, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Entries of all texts' tokens with boundaries between them, and the text of each (-1 for boundaries)."""
        size = np.array([len(i) // 4 + SIDE for i in ids], np.int64)
        found = np.frombuffer(b"".join(ids), "<u4")
        text = np.repeat(np.arange(len(ids)), size)
        text[(np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)) < SIDE] = -1
        text = np.append(text, np.full(SIDE, -1))
        entry = np.full(max(int(found.max(initial=0)), int(self.tokens.max(initial=0))) + 1, self.unseen)
        entry[self.tokens] = np.arange(len(self.tokens))
        out = np.full(len(text), self.unseen + 1, np.min_scalar_type(self.unseen + 1))  # short numbers are sorted faster
        out[text >= 0] = entry[found]
        return out, text

    def read(self, entries: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probabilities of all entries but SIDE on both ends (0 for boundaries); learns from them at ``rate``."""
        near, place, outer, inner = self._parts(self.weights)
        n = len(entries) - 2 * SIDE
        # A row for each hidden value, so that neighbours are long successive slices.
        vectors, sides = np.ascontiguousarray(near[entries].T), [i for i in range(2 * SIDE + 1) if i != SIDE]
        # As wide as ``vectors``: rows of a power of two are slow to transpose, as they compete for the same cache lines.
        hidden, part = np.empty_like(vectors)[:, :n], np.empty_like(vectors)[:, :n]
        hidden[:] = place[SIDE][:, None]
        for i in sides:
            hidden += np.multiply(vectors[:, i:i + n], place[i][:, None], out=part)
        hidden = np.ascontiguousarray(_tanh(hidden).T)
        hidden[:, -1] = 1
        target = entries[SIDE:SIDE + n]
        kept = np.flatnonzero(target <= self.unseen)
        kept = kept[np.argsort(self.group[target[kept]], kind="stable")]
        group = self.group[target[kept]]
        within = target[kept] - self.edges[group]
        some, out = hidden[kept], np.zeros(n, np.float32)
        shares, sums, found = _shares(some, outer, group)
        if rate:
            changes = np.zeros((len(outer) + len(inner), HIDDEN), np.float32)
            back, changes[:len(outer)] = _changes(shares, sums, some, outer, group)
        ends = np.searchsorted(group, np.arange(len(self.edges), dtype=group.dtype)).tolist()
        for a, b, first, last in zip(ends, ends[1:], self.edges.tolist(), self.edges[1:].tolist()):
            if a == b:
                continue
            tokens = inner[first:last]
            shares, sums, logs = _shares(some[a:b], tokens, within[a:b])
            found[a:b] += logs
            if rate:
                to_hidden, changes[len(outer) + first:len(outer) + last] = _changes(shares, sums, some[a:b], tokens, within[a:b])
                back[a:b] += to_hidden
        out[kept] = found
        if rate and len(kept):
            self._learn(slice(self.starts[2], self.starts[4]), changes, rate)
            rows = np.zeros_like(hidden)
            rows[kept] = back * (1 - some * some)
            before = np.empty_like(vectors)[:, :n]
            before[:] = rows.T
            to_place = np.column_stack([np.correlate(v, b, "valid") for v, b in zip(vectors, before)])
            to_place[SIDE] = before.sum(1)
            to_near = np.zeros_like(vectors)
            for i in sides:
                to_near[:, i:i + n] += np.multiply(before, place[i][:, None], out=part)
            order = np.argsort(entries, kind="stable")
            ordered = entries[order]
            first = np.flatnonzero(np.diff(ordered, prepend=-1))
            self._learn(slice(self.starts[1], self.starts[2]), to_place, rate)
            self._learn(ordered[first], np.add.reduceat(to_near.take(order, axis=1), first, axis=1).T, rate)
        return out

    def _learn(self, rows: slice | np.ndarray, change: np.ndarray, rate: float) -> None:
        """Adagrad with one step size for each row."""
        self.squares[rows] += np.einsum("ij,ij->i", change, change) / HIDDEN
        self.weights[rows] -= change * (rate / np.sqrt(self.squares[rows]))[:, None]

    def read_all(self, entries: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """``read`` in steps, for all entries but SIDE on both ends."""
        ends = range(0, max(len(entries) - 2 * SIDE, 0), STEP)
        return np.concatenate([np.zeros(0, np.float32), *(self.read(entries[a:a + STEP + 2 * SIDE], rate) for a in ends)])


def _averaged(tokens: DataFrame, network: TokenNetwork, passes: int, rate: float) -> None:
    """Trains a copy of ``network`` on each partition and gives it their mean, weighted by tokens."""
    shared = tokens.sparkSession.sparkContext.broadcast(network)
    schema = "block int, n double, rows binary"

    def blocks(sums: dict[int, tuple[float, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for block, (n, rows) in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "n": pa.array([n], pa.float64()), "rows": pa.array([rows.astype("<f4").tobytes()])})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = TokenNetwork.__new__(TokenNetwork), 0
        own.__dict__ |= shared.value.__dict__ | {"weights": shared.value.weights.copy(), "squares": shared.value.squares.copy()}
        for batch in slices(batches, "ids"):
            entries, text = own.entries(batch.column("ids").to_pylist())
            n += int((text >= 0).sum())
            for _ in range(passes):
                own.read_all(entries, rate)
        if n:
            rows = np.column_stack([own.weights, own.squares])
            yield from blocks({i: (n, rows[i * _BLOCK:(i + 1) * _BLOCK]) for i in range(-(-len(rows) // _BLOCK))})

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[float, np.ndarray]] = {}
        for batch in batches:
            for r in batch.to_pylist():
                n, rows = sums.get(r["block"], (0.0, 0.0))
                sums[r["block"]] = n + r["n"], rows + r["n"] * np.frombuffer(r["rows"], "<f4").astype(np.float64)
        yield from blocks({block: (n, rows / n) for block, (n, rows) in sums.items()})

    copies = map_batches(tokens.select("ids"), learn, schema)
    for r in map_batches(copies.repartition("block"), mean, schema).collect():
        rows, at = np.frombuffer(r["rows"], "<f4").reshape(-1, HIDDEN + 1), r["block"] * _BLOCK
        network.weights[at:at + len(rows)], network.squares[at:at + len(rows)] = rows[:, :-1], rows[:, -1]


def train(tokens: DataFrame, rate: float = 0.1) -> TokenNetwork:
    """A network for the texts that ``tokenized`` returned, trained on all their tokens."""
    counts = count_tokens(tokens).toPandas()
    network, total = TokenNetwork(counts["token"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)), int(counts["n"].sum())
    passes = min(-(-LEAST_TOKENS // max(total, 1)), MOST_PASSES)
    part = F.pmod(F.xxhash64("doc_id", "ids"), F.lit(ROUNDS[-1][1]))
    for first, end in ROUNDS:
        _averaged(tokens.where((part >= first) & (part < end)), network, passes, rate)
    return network


def score(tokens: DataFrame, network: TokenNetwork) -> DataFrame:
    """Every whole text's pseudo-log-likelihood: doc_id, n_chars, log_likelihood, per_char.

    A NULL or empty text has no characters: its sum is 0 and its mean NULL.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(network)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            entries, text = shared.value.entries(batch.column("ids").to_pylist())
            logs, size = shared.value.read_all(entries), batch.column("n_chars").to_numpy()
            inside = text >= 0
            total = np.bincount(text[inside], logs[inside[SIDE:-SIDE]], minlength=len(size)).astype(np.float64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_chars": batch.column("n_chars"), "log_likelihood": pa.array(total),
                                              "per_char": pa.array(total / np.maximum(size, 1), mask=size == 0)})

    schema = T.StructType([tokens.schema["doc_id"], T.StructField("n_chars", T.LongType()), T.StructField("log_likelihood", T.DoubleType()),
                           T.StructField("per_char", T.DoubleType())])
    return map_batches(tokens, rate, schema)
