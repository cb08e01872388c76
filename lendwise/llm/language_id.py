"""Language identification with interpolated Kneser-Ney character models.

One model per language is learned from labelled documents. A text gets the language with the lowest
cross-entropy per character, and is rejected when even that is clearly higher than labelled texts of that
language and its length show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.characters import BOUNDARY, codepoints
from lendwise.llm.frames import map_batches, slices, stored

ORDER = 4
#: About so many labelled documents of a language are learned from, chosen by a hash of their identifier.
SAMPLE_PER_LANGUAGE = 3000
#: One in so many of them is kept aside to calibrate the rejection.
CALIBRATION_SHARE = 5
UNKNOWN = "und"
_BITS = np.uint64(16)
_SPACE = 32
_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])
#: Standard deviations by which a short text may be less usual than a long one.
_SPREAD = 6.0
#: A text may be so many nats per character less usual than this share of its language's calibration texts. Fewer than
#: LEAST_CALIBRATION of them do not tell the share.
USUAL_SHARE, MARGIN, LEAST_CALIBRATION = 0.95, 0.8, 20


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all ORDER-grams of letters and single spaces, their texts, and letters per text."""
    codes, start, end = codepoints(texts, ORDER - 1)
    doc = np.repeat(np.arange(len(texts)), end - start)
    place = np.arange(len(doc)) + np.repeat(start - (np.cumsum(end - start) - (end - start)), end - start)
    signs = np.full(len(codes), BOUNDARY, np.uint64)
    wide = codes > 0xFFFF
    if wide.any():
        for c in np.unique(codes[wide]).tolist():
            codes = np.where(codes == c, (c & 0x3FFF) + 0x4E00 if chr(c).isalpha() else _SPACE, codes)
    inside = codes[place]
    signs[place] = np.where(_LETTER[inside], inside, _SPACE)
    keep = (signs != _SPACE)
    keep[1:] |= signs[:-1] != _SPACE
    of = np.full(len(codes), -1)
    of[place] = doc
    signs, of = signs[keep], of[keep]
    key = np.zeros(len(signs), np.uint64)
    for back in range(ORDER):
        key[back:] |= signs[:len(signs) - back] << (_BITS * np.uint64(back))
    mine = of >= 0
    letters = np.bincount(of[mine & (signs != _SPACE)], minlength=len(texts))
    return key[mine], of[mine], letters


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney probabilities of a character after the ones before it.

    Each order has a sorted array of gram keys with discounted shares, and one of contexts with the weight
    that they leave to the next lower order.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, signs: int, discount: float = 0.75):
        self.signs, self.orders = signs, []
        for order in range(ORDER, 0, -1):
            context, at = np.unique(keys >> _BITS, return_inverse=True)
            total = np.bincount(at, counts)
            self.orders.append((keys, (counts - discount) / total[at], context, discount * np.bincount(at) / total))
            # Lower orders count in how many ways a gram is continued to the left, not how often it occurs.
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        p, weight = np.zeros(len(keys)), np.ones(len(keys))
        for order, (known, share, contexts, left) in zip(range(ORDER, 0, -1), self.orders):
            keys = keys & np.uint64((1 << 16 * order) - 1)
            at, found = _find(known, keys)
            p += weight * np.where(found, share[at], 0)
            at, found = _find(contexts, keys >> _BITS)
            weight *= np.where(found, left[at], 1)
        return p + weight / self.signs


@dataclass
class LanguageModel:
    """Log-probabilities of the learned grams under each language, and the models for all others.

    ``highest`` has the limit of each language above which a text is rejected.
    """

    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray
    logs: np.ndarray
    highest: np.ndarray | float = np.inf

    SLOT_BITS = 20

    def __post_init__(self):
        self.slots = None
        self.highest = np.full(len(self.languages), self.highest)

    def _logs(self, keys: np.ndarray) -> np.ndarray:
        if self.slots is None:  # most grams are found at once in a table by hash
            self.slots = np.zeros(1 << self.SLOT_BITS, np.int32)
            self.slots[self._slot(self.keys)] = np.arange(len(self.keys))
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed], found = _find(self.keys, keys[missed])
        out = self.logs[at]
        if not found.all():
            new, back = np.unique(keys[missed[~found]], return_inverse=True)
            out[missed[~found]] = np.log(np.stack([m.probability(new) for m in self.models], 1))[back]
        return out

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOT_BITS)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text (rows) under each language, and letters per text."""
        key, doc, letters = grams(texts)
        if not len(key):
            return np.zeros((len(texts), len(self.languages))), letters
        size = np.bincount(doc, minlength=len(texts))
        filled = np.flatnonzero(size)
        out = np.zeros((len(texts), len(self.languages)))
        out[filled] = -np.add.reduceat(self._logs(key), np.cumsum(size)[filled] - size[filled], axis=0, dtype=np.float64)
        return out / np.maximum(size, 1)[:, None], letters


def _unusual(entropy: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Cross-entropy less what chance adds to a text of this length."""
    return entropy - _SPREAD / np.sqrt(np.maximum(letters, 1))


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns every language in ``lang_col`` from about ``per_language`` documents each.

    A fifth of them is kept aside to find out how unusual a text of that language may be before it is rejected. A language
    with fewer than LEAST_CALIBRATION such texts gets the limit of the most tolerant other language; if no language has
    so many, all limits lie half-way from the least usual text to letters drawn at random. If there is nothing to learn
    from, every text is ``und``.
    """
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit("sample")).alias("pick"))
    sizes = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], np.zeros(0, np.uint64), np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    sample = stored(named.where(F.pmod("pick", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)), "labelled")
    aside = F.pmod(F.shiftright("pick", 20), F.lit(CALIBRATION_SHARE)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs = batch.column("lang").dictionary_encode()
            key, doc, _ = grams(batch.column("text").to_pylist())
            lang = langs.indices.to_numpy()[doc]
            for i, name in enumerate(langs.dictionary.to_pylist()):
                found, n = np.unique(key[lang == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                                  pa.array(n)], names=["lang", "gram", "n"])

    def counted(rows: DataFrame) -> pd.DataFrame:
        return map_batches(rows, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()

    counts = counted(sample.where(~aside))
    few = sorted(set(sizes) - set(counts["lang"]))  # all their texts were kept aside
    if few:
        counts = pd.concat([counts, counted(sample.where(F.col("lang").isin(few)))])
    if not len(counts):  # no text has a letter
        return LanguageModel([], [], np.zeros(0, np.uint64), np.zeros((0, 0), np.float32))
    counts["gram"] = counts["gram"].to_numpy().view(np.uint64)
    counts = counts.sort_values(["lang", "gram"])
    signs = len(np.unique(counts["gram"].to_numpy() & np.uint64(0xFFFF))) + 1
    by_lang = {k: g for k, g in counts.groupby("lang", sort=True)}
    models = [KneserNey(g["gram"].to_numpy(), g["n"].to_numpy(), signs) for g in by_lang.values()]
    keys = np.unique(counts["gram"].to_numpy())
    logs = np.log(np.stack([m.probability(keys) for m in models], 1)).astype(np.float32)
    model = LanguageModel(list(by_lang), models, keys, logs)
    tried = identify(sample.where(aside), model, F.col("lang"), F.col("text")).where("unusual IS NOT NULL").select("doc_id", "lang", "unusual").toPandas()
    own = {name: tried.loc[(tried["doc_id"] == name) & (tried["lang"] == name), "unusual"] for name in model.languages if name not in few}
    limits = {name: unusual.quantile(USUAL_SHARE) + MARGIN for name, unusual in own.items() if len(unusual) >= LEAST_CALIBRATION}
    if limits:
        model.highest[:] = [limits.get(name, max(limits.values())) for name in model.languages]
    elif len(tried):
        worst = float(tried["unusual"].max())
        model.highest[:] = worst + max(0.0, float(np.log(signs)) - worst) / 2
    return model


def _predict(model: LanguageModel, texts: list[str | None]) -> dict[str, pa.Array]:
    if not model.languages:
        n = len(texts)
        return {"lang": pa.array([UNKNOWN] * n, pa.string()), "score": pa.array([0.0] * n), "rejected": pa.array([not any(map(str.isalpha, t or "")) for t in texts], pa.bool_()),
                "unusual": pa.nulls(n, pa.float64())}
    names = np.array([*model.languages, UNKNOWN], object)
    entropy, letters = model.entropies(texts)
    best = entropy.argmin(1)
    lowest = entropy[np.arange(len(best)), best]
    sure = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(letters, 50)[:, None]).sum(1)
    unusual, none = _unusual(lowest, letters), letters == 0
    return {"lang": pa.array(names[np.where(none, -1, best)], pa.string()), "score": pa.array(np.where(none, 0, sure)),
            "rejected": pa.array(none | (unusual > model.highest[best])), "unusual": pa.array(unusual, mask=none)}


def identify(docs: DataFrame, model: LanguageModel, id_col: Column | str = "doc_id", text_col: Column | str = "text") -> DataFrame:
    """The language of every whole text: doc_id, lang, score (0 to 1), rejected, unusual.

    A NULL text or one without a letter is ``und``, scores 0 and is rejected. ``rejected`` also marks texts
    that are much less like their best language than nearly all of its texts kept aside for calibration. Where no
    language was learned, every text is ``und`` with score 0, and only those without a letter are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _predict(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | found)

    rows = docs.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in ((id_col, "doc_id"), (text_col, "text"))])
    schema = T.StructType([rows.schema["doc_id"], T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("rejected", T.BooleanType()), T.StructField("unusual", T.DoubleType())])
    return map_batches(rows, predict, schema)


def without_rejected(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text ``identify`` does not reject."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            rejected = _predict(shared.value, batch.column(text_col).to_pylist())["rejected"]
            yield batch.filter(pc.invert(rejected))

    return map_batches(docs, keep, docs.schema)
