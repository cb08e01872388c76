"""Phrases whose words occur together more often than apart, counted by prefix-free parsing.

Wherever three successive words hash to a trigger, a text is cut; the chunks on both sides keep these three words. The
same passage is therefore cut into the same chunks wherever it stands, so that copies and quotations shrink to one
entry of a dictionary with a count. Phrases are counted within the entries, times their count. A phrase that lies
within the words that two chunks share belongs to the second one.

Most pairs of words are rare, and a phrase is no more frequent than its pairs. So pairs are counted first, and longer
phrases only where all their pairs may be frequent. That is looked up in a set of bits of a fixed size, which can let
a rare phrase through but never misses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.frames import map_batches, slices, stored, utf8
from lendwise.llm.words import mix

#: Words of the longest phrase, and of the windows that decide where a text is cut.
LONGEST = 4
WINDOW = LONGEST - 1
#: One window in so many is a trigger.
CHUNK_WORDS = 32
#: Bits that tell which pairs may be frequent; 8 MB go to every executor.
PAIR_BITS = 1 << 26
#: Phrases of one language are ranked in so many parts first.
PARTS = 64
#: Bytes of chunks that are counted together; more find more repeats, but need more memory.
_COUNTED_BYTES = 1 << 22

_KIND = np.zeros(256, np.uint8)  # 0: within a word, 1: between words, 2: ends a piece
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the bytes starts and ends."""
    inside = np.concatenate([[False], _KIND[raw] == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def triggers(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the text is cut at each word: decided by that word and the two after it, by their first bytes and lengths."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    first = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))[start]
    length = (end - start).astype(np.uint64)
    first &= np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * np.minimum(length, np.uint64(8)))
    word = mix(first * _FACTOR + length)
    window = np.zeros(len(word), np.uint64)
    for i in range(WINDOW):
        window[:len(word) - i] = window[:len(word) - i] * _FACTOR + word[i:]
    return mix(window) % np.uint64(CHUNK_WORDS) == 0


def parse(texts: pa.Array) -> tuple[list[int], list[bytes], list[bool]]:
    """The chunks of all texts, lower-cased: the text's number, the chunk, and whether the text ends there."""
    raw, at = utf8(pc.ascii_lower(pc.fill_null(texts, "")))
    # A line feed after each text keeps its last word apart from the next text.
    raw = np.insert(raw, at[1:], ord("\n"))
    at = at + np.arange(len(at))
    start, end = word_bounds(raw)
    data, cut = raw.tobytes(), triggers(raw, start, end)
    number, chunks, closing = [], [], []
    edges = np.searchsorted(start, at)
    for text, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        if a == b:
            continue
        cuts = (np.flatnonzero(cut[a + 1:b - WINDOW + 1]) + a + 1).tolist()  # a window ends with its text
        for first, following in zip([a, *cuts], [*cuts, None]):
            last = b if following is None else following + WINDOW
            number.append(text), chunks.append(data[start[first]:end[last - 1]]), closing.append(following is None)
    return number, chunks, closing


def dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of the texts of each language: (lang, chunk, closing, times)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            number, chunks, closing = parse(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(number, pa.int64())), pa.array(chunks, pa.binary()),
                                              pa.array(closing, pa.bool_())], names=["lang", "chunk", "closing"])

    return map_batches(docs, cut, "lang string, chunk binary, closing boolean").groupBy("lang", "chunk", "closing").agg(
        F.count(F.lit(1)).alias("times"))


def _lookup(bits: np.ndarray, phrases: pa.Array) -> np.ndarray:
    """Whether each phrase's bit is set."""
    slot = np.fromiter((xxhash.xxh64_intdigest(p, seed=42) for p in phrases.to_pylist()), np.uint64, len(phrases)).astype(np.int64) & (PAIR_BITS - 1)
    return bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def count_phrases(lang: np.ndarray, chunks: list[bytes], closing: np.ndarray, times: np.ndarray, sizes: tuple[int, ...],
                  pairs: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Languages, phrases and counts of all phrases with as many words as ``sizes`` says; 0 counts all words as the empty phrase.

    ``lang`` numbers the languages. ``pairs`` has the bits of the pairs that may be frequent; phrases with another pair
    are left out.
    """
    raw = np.frombuffer(b"\n".join(chunks), np.uint8)
    start, end = word_bounds(raw)
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(raw[_KIND[raw] == 0].tobytes())])
    coded = words.dictionary_encode()
    word, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    piece = np.searchsorted(np.flatnonzero(_KIND[raw] == 2), start)
    chunk = np.searchsorted(np.cumsum([len(c) + 1 for c in chunks]), start, "right")
    after = np.searchsorted(chunk, np.arange(len(chunks)), "right")
    own = np.arange(len(word)) < (after - np.where(closing, 0, WINDOW))[chunk]  # phrases that start later belong to the next chunk
    weight = times[chunk]
    if 0 in sizes:
        number, code = np.unique(lang[chunk[own]], return_inverse=True)
        yield number, pa.array([b""] * len(number), pa.large_binary()), _sums(code, weight[own], len(number))
    at, code, may_follow = np.arange(len(word)), lang[chunk] * len(distinct) + word, None
    for size in range(1, max(sizes) + 1):
        if size > 1:
            last = at + size - 1
            whole = piece[at] == np.append(piece, [-1] * size)[last]
            if may_follow is not None:
                whole &= np.append(may_follow, [False] * size)[last - 1]
            at = at[whole]
            code = np.unique(code[whole], return_inverse=True)[1] * len(distinct) + word[at + size - 1]
        if size in sizes:
            counted = own[at]
            found, example, number = np.unique(code[counted], return_index=True, return_inverse=True)
            place = at[counted][example]
            yield lang[chunk[place]], _joined(distinct, word, place, size), _sums(number, weight[at[counted]], len(found))
        if size == 2 and pairs is not None:
            _, example, number = np.unique(code, return_index=True, return_inverse=True)
            good = _lookup(pairs, _joined(distinct, word, at[example], 2))[number]
            at, code, may_follow = at[good], code[good], np.zeros(len(word), bool)
            may_follow[at] = True


def _sums(number: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(n, np.int64)
    np.add.at(total, number, weight)
    return total


def _joined(distinct: pa.Array, word: np.ndarray, place: np.ndarray, size: int) -> pa.Array:
    parts = [distinct.take(pa.array(word[place + i])) for i in range(size)]
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if size > 1 else parts[0]


def _counts(chunks: DataFrame, sizes: tuple[int, ...], pairs: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, times) over a dictionary of chunks."""
    shared = chunks.sparkSession.sparkContext.broadcast(pairs)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += pc.sum(pc.binary_length(batch.column("chunk"))).as_py() or 0
            if size > _COUNTED_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in together(batches):
            lang = table.column("lang").combine_chunks().dictionary_encode()
            names = lang.dictionary
            found = count_phrases(lang.indices.to_numpy().astype(np.int64), table.column("chunk").to_pylist(),
                                  table.column("closing").to_numpy(), table.column("times").to_numpy(), sizes, shared.value)
            for number, phrase, total in found:
                yield pa.RecordBatch.from_arrays([names.take(pa.array(number)), phrase.cast(pa.binary()), pa.array(total)],
                                                 names=["lang", "phrase", "times"])

    found = map_batches(chunks, count, "lang string, phrase binary, times long")
    return found.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def frequent_pair_bits(counts: DataFrame) -> np.ndarray:
    """A set of PAIR_BITS bits with those of all phrases in ``counts``."""
    slot = F.xxhash64("phrase").bitwiseAND(F.lit(PAIR_BITS - 1))
    blocks = counts.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(PAIR_BITS >> 3, np.uint8)
    for r in blocks.toLocalIterator():  # PAIR_BITS / 32768 blocks at most
        at = (r["block"] - 1) * 4096
        bits[at:at + 4096] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return bits


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """All phrases of one to four words that occur ``min_count`` times: (lang, phrase, times). The empty phrase counts all words."""
    chunks = stored(dictionary(docs), "chunks")
    often = (F.col("times") >= min_count) | (F.length("phrase") == 0)
    short = stored(_counts(chunks, (0, 1, 2)).where(often), "short_phrases")
    return stored(short.unionByName(_counts(chunks, (3, 4), frequent_pair_bits(short)).where(often)), "phrases")


def collocations(docs: DataFrame, min_count: int = 30, covered_percent: int = 80, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most: (lang, rank, phrase, a, l, r, n, score).

    A phrase is two to four words of one piece of text, lower-cased in A-Z. Pieces end at ``.,;:!?`` and line breaks,
    words at spaces and tabs. ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words of
    the language; score = floor(2,000,000 a / (l + r)). Only phrases with ``min_count`` occurrences count. A phrase goes
    if a longer one that contains it has ``covered_percent`` of its occurrences.

    NULL or empty texts have no phrases; documents without a language form the language ``und``. Repeated rows count as
    often as they occur.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(texts, min_count).withColumn("phrase", F.col("phrase").cast("string"))
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("times").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    def times(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(count))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(times("left", "l"), ["lang", "left"]).join(times("right", "r"), ["lang", "right"])
    # Decimals, as the product may pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_w"))

    # Every shorter phrase within a phrase, as (first word, words).
    inner = F.filter(F.flatten(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.transform(
        F.sequence(F.lit(2), F.size("words")), lambda n: F.when((i + n - 1 <= F.size("words")) & (n < F.size("words")), part(i, n))))),
        lambda p: p.isNotNull())
    covers = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("_longer"))
              .groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer")))
    kept = weakest.join(covers, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (F.col("_longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered_percent))

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    kept = kept.select("lang", "phrase", "a", "_w.*").withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    first = F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*best))  # a language may hold most phrases
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    ranked = kept.withColumn("_first", first).where(F.col("_first") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
