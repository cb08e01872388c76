"""Near duplicates by improved consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its five-word shingles, each weighing its count times its inverse document
frequency. Consistent weighted samples of two texts agree as often as the texts' weighted Jaccard similarity.
Texts that agree in a whole band of samples are candidates; the similarity of candidates is computed in full,
and texts linked by it form a class.

Buckets of candidates are never paired off whole. Every member is first compared with the smallest key of its
bucket alone, which joins most buckets into one class. What is left is compared in blocks: a task gets two bounded
blocks of a bucket, works out all their similarities as a matrix product, and returns only as many links as it takes
to connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.frames import by_name, by_number, map_batches, slices, stored
from lendwise.llm.words import Words, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Samples per band and bands: at the similarity of 0.8 one pair in 500 shares no band, at 0.85 one in 5,000.
ROWS, BANDS = 4, 12
#: Candidates are read and compared in full if so many of all their samples agree; at 0.8 one pair in 50,000 has fewer.
LEAST_AGREEING = 27
#: Document frequencies are counted by so many bits of the shingles' hashes. The share of documents that a rare
#: shingle's counter holds depends on the documents' length and not on their number.
FREQUENCY_BITS = 18
#: Large classes of near copies make their own shingles frequent. Smoothing keeps such a shingle's weight within an
#: eighth of a rare one's, so that even copies that are a third of all documents stay similar.
SMOOTHING, LEAST_SHARE = 100.0, 0.01
#: Members of a bucket in a block.
BLOCK = 512
_DRAW_BITS, _NAME_BITS = 14, 12
_draws: list[np.ndarray] = []


def _random_draws() -> list[np.ndarray]:
    """Gamma, uniform and log-gamma draws of each sample, by the leading bits of a shingle's hash."""
    if not _draws:
        rng, size = np.random.default_rng(20), (1 << _DRAW_BITS, ROWS * BANDS)
        r, c, beta = rng.gamma(2, 1, size), rng.gamma(2, 1, size), rng.random(size)
        _draws.extend(x.astype(np.float32) for x in (r, beta, np.log(c) - r, 1 / r))
    return _draws


def weighted_shingles(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order: text number, hash and weight."""
    key, doc = shingles(Words(texts), SHINGLE_WORDS)
    order = np.lexsort((key, doc))
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(key)))
    key, doc = key[at], doc[at]
    return doc, key, count * idf[(key >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]


def samples(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """A row of consistent weighted samples for each text.

    A sample is the least value that any shingle draws; it depends only on that shingle and its quantised weight.
    Shingles share a bounded table of draws, so a value's lowest bits name the shingle: else long texts, which hold some
    shingle for every entry of the table, would agree without having one in common.
    """
    out = np.full((texts, ROWS * BANDS), np.inf, np.float32)
    gamma, beta, log_c, inverse = _random_draws()
    log_weight = np.log(weight).astype(np.float32)
    for a in range(0, len(doc), 1 << 13):
        part = slice(a, a + (1 << 13))
        draw = (mix(key[part]) >> np.uint64(64 - _DRAW_BITS)).astype(np.int64)
        step = np.floor(log_weight[part, None] * inverse[draw] + beta[draw])
        value = log_c[draw] - gamma[draw] * (step - beta[draw])
        bits = value.view(np.uint32)
        bits &= np.uint32(0xFFFFFFFF << _NAME_BITS & 0xFFFFFFFF)
        bits |= (key[part] & np.uint64((1 << _NAME_BITS) - 1)).astype(np.uint32)[:, None]
        starts = np.flatnonzero(np.diff(doc[part], prepend=-1))
        of = doc[part][starts]
        out[of] = np.minimum(out[of], np.minimum.reduceat(value, starts, axis=0))
    return out


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The smoothed logarithm of the documents per document with a shingle, by its hash's counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in slices(batches):
            key, doc = shingles(Words(batch.column("text")), SHINGLE_WORDS)
            slot = np.unique((doc.astype(np.uint64) << np.uint64(FREQUENCY_BITS)) | (key >> np.uint64(64 - FREQUENCY_BITS)))
            total += np.bincount((slot & np.uint64((1 << FREQUENCY_BITS) - 1)).astype(np.int64), minlength=len(total))
            texts += batch.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(np.append(seen, -1)), "n": pa.array(np.append(total[seen], texts))})

    counts = map_batches(texts.select("text"), count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = counts.loc[counts["slot"] < 0, "n"].sum()
    n = np.zeros(1 << FREQUENCY_BITS)
    known = counts[counts["slot"] >= 0]
    n[known["slot"].to_numpy()] = known["n"]
    return np.log(SMOOTHING + 1 / (n / max(total, 1) + LEAST_SHARE)).astype(np.float32)


def _signed(texts: DataFrame, idf) -> DataFrame:
    """Each text's key (equal for equal shingles and counts, NULL without a word), total weight, a byte of each sample and its bands' hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, key, weight = weighted_shingles(batch.column("text"), idf.value)
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            filled = doc[first]
            n = batch.num_rows
            whole = np.zeros((n, 2), np.uint64)
            if len(first):
                count = np.round(weight * 1024).astype(np.uint64)
                for i, h in enumerate((mix(key + count), mix(key ^ mix(count + np.uint64(1))))):
                    whole[filled, i] = np.add.reduceat(h, first)
            drawn = samples(doc, key, weight, n).view(np.uint32).astype(np.uint64)
            sketch = (mix(drawn) >> np.uint64(56)).astype(np.uint8)
            bands = drawn.reshape(n, BANDS, ROWS)
            band = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
            empty = np.ones(n, bool)
            empty[filled] = False
            keys = [None if e else w.tobytes() for e, w in zip(empty, whole)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(keys, pa.binary()), pa.array(np.bincount(doc, weight, minlength=n)),
                 pa.array([x.tobytes() for x in sketch], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(band.ravel().view(np.int64)))],
                names=["row", "key", "total", "sketch", "bands"])

    schema = T.StructType([texts.schema["row"], T.StructField("key", T.BinaryType()), T.StructField("total", T.DoubleType()),
                           T.StructField("sketch", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    return map_batches(texts, sign, schema)


def _size_allows(a: str, b: str) -> Column:
    """Similar texts have similar total weights."""
    return F.least(a, b) >= F.greatest(a, b) * (SIMILARITY - 1e-6)


def _likely(pairs: DataFrame) -> DataFrame:
    """The distinct (a, b) of ``pairs`` of which enough samples agree."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, ROWS * BANDS) for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).sum(1) >= LEAST_AGREEING))

    return map_batches(pairs, agree, "a binary, b binary").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """The ``pairs`` (a, b) of keys whose texts' weighted Jaccard similarity reaches SIMILARITY."""
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("text"))
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sides = [weighted_shingles(batch.column(c), idf.value) for c in ("text", "other")]
            totals = [np.bincount(d, w, minlength=batch.num_rows) for d, _, w in sides]
            doc, key, weight = (np.concatenate(x) for x in zip(*sides))
            order = np.lexsort((key, doc))
            doc, key, weight = doc[order], key[order], weight[order]
            both = np.flatnonzero((key[1:] == key[:-1]) & (doc[1:] == doc[:-1]))
            common = np.bincount(doc[both], np.minimum(weight[both], weight[both + 1]), minlength=batch.num_rows)
            alike = common >= (SIMILARITY - 1e-6) * (totals[0] + totals[1] - common)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other")
    return map_batches(both, compare, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """(key, class): the smallest key that ``links`` (a, b) connect a key with.

    Every key takes the smallest class among its neighbours, then its class's class, until nothing changes.
    """
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    classes = stored(links.groupBy(F.col("a").alias("key")).agg(F.min(F.least("a", "b")).alias("class")), "classes")
    while True:
        near = links.join(classes, links["b"] == classes["key"]).groupBy("a").agg(F.min("class").alias("near"))
        lower = classes.join(near, classes["key"] == near["a"]).select("key", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        lower = stored(lower, "classes")
        up = lower.select(F.col("key").alias("class"), F.col("class").alias("up"))
        new = stored(lower.join(up, "class").select("key", F.least("class", "up").alias("class"), "old"), "classes")
        if new.where("class != old").isEmpty():
            return new.select("key", "class")
        classes = new.select("key", "class")


def _buckets(distinct: DataFrame) -> DataFrame:
    """The members (key, total, sketch) of every bucket that several keys share, with its smallest key as head."""
    members = distinct.select("key", F.posexplode("bands").alias("band", "value")).select(F.xxhash64("band", "value").alias("bucket"), "key")
    known = distinct.select("key", "total", "sketch")
    # Most buckets have one member, so sketches are looked up only for the members of the others.
    heads = (members.groupBy("bucket").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("size")).where("size > 1")
             .join(known, "key").select("bucket", F.struct("key", "total", "sketch").alias("head"), "size"))
    return stored(members.join(heads, "bucket").join(known, "key"), "buckets")


def _first_pairs(buckets: DataFrame) -> DataFrame:
    """Every member with the head of its bucket, where they may be similar."""
    return stored(_likely(buckets.where(F.col("key") != F.col("head.key")).where(_size_allows("total", "head.total"))
                          .select(F.col("head.key").alias("a"), F.col("key").alias("b"), F.col("head.sketch").alias("sketch_a"),
                                  F.col("sketch").alias("sketch_b"))), "first_pairs")


def _similarities(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Which pairs of ``texts`` are similar, as a matrix.

    The n-th occurrence of a shingle is an element of its own, which makes the weighted similarity that of plain sets.
    """
    key, doc = shingles(Words(texts), SHINGLE_WORDS)
    order = np.lexsort((key, doc))
    key, doc = key[order], doc[order]
    weight = idf[(key >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)].astype(np.float64)
    place = np.arange(len(key))
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    n = len(texts)
    total = np.bincount(doc, weight, minlength=n)
    _, column, held = np.unique(mix(key + mix(occurrence.astype(np.uint64))), return_inverse=True, return_counts=True)
    several = held[column] > 1
    _, column = np.unique(column[several], return_inverse=True)
    doc, root = doc[several], np.sqrt(weight[several])
    order = np.argsort(column, kind="stable")
    column, doc, root = column[order], doc[order], root[order]
    common = np.zeros((n, n))
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (at, at + width)))
        matrix = np.zeros((n, width), np.float32)
        matrix[doc[part], column[part] - at] = root[part]
        common += matrix @ matrix.T
    return common >= (SIMILARITY - 1e-6) * (total[:, None] + total - common)


def _connect(alike: np.ndarray) -> list[tuple[int, int]]:
    """Fewest links that connect what the symmetric matrix ``alike`` connects."""
    left, links = np.ones(len(alike), bool), []
    for start in range(len(alike)):
        if left[start]:
            left[start], front = False, np.array([start])
            while len(front):
                front = np.flatnonzero(alike[front].any(0) & left)
                left[front] = False
                links.extend((start, int(x)) for x in front)
    return links


def _dealt(members: DataFrame) -> DataFrame:
    """The ``members`` of buckets in pairs of blocks (i, j), so that any two of different classes meet.

    A bucket's largest class is one already, so its blocks meet only those of the other members: a few strays in a large
    class cost rows in proportion to the bucket. Every block of other members meets all blocks but itself, whose
    members are together in each of these pairs.
    """
    inside = F.col("class") == F.col("largest.class")
    others = F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).cast("int")
    largest = F.ceil(F.col("largest.n") / BLOCK).cast("int")
    own = F.when(inside, others + F.pmod(F.xxhash64("key"), largest)).otherwise(F.pmod(F.xxhash64("key"), others)).cast("int")
    blocks = members.select("bucket", "key", "total", "sketch", "class", own.alias("own"),
                            F.sequence(F.lit(0), F.when(inside, others - 1).otherwise(others + largest - 1)).alias("met"))
    return (blocks.withColumn("other", F.explode(F.array_remove("met", F.col("own"))))
            .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "total", "sketch", "class"))


def _links_in_blocks(buckets: DataFrame, classes: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """Links (a, b) that connect all similar members of every bucket which ``classes`` have not made one class."""
    members = buckets.where("size > 2").select("bucket", "key", "total", "sketch", "size").join(classes, "key", "left")
    members = stored(members.withColumn("class", F.coalesce("class", "key")), "members")
    # Several bands often gather the same keys, which then need comparing only once.
    groups = (members.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("key").cast("decimal(20)")).alias("of"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("classes"), F.sum("n").alias("n"), F.sum("of").alias("of"),
                                     F.max(F.struct("n", "class")).alias("largest")).where("classes > 1"))
    chosen = groups.groupBy("n", "of").agg(F.min(F.struct("bucket", "largest")).alias("one")).select("one.*", "n")
    dealt = _dealt(members.drop("size").join(chosen, "bucket"))

    def promising(rows: pa.Table) -> pa.Table:
        """Members that may be similar to one of another class, as their sketches and total weights tell."""
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, ROWS * BANDS)
        agreeing = np.zeros((len(sketch), len(sketch)), np.uint8)
        for column in sketch.T:
            agreeing += column[:, None] == column
        total = rows.column("total").to_numpy()
        _, of = np.unique(np.array(rows.column("class").to_pylist(), object), return_inverse=True)
        may = (agreeing >= LEAST_AGREEING) & (of[:, None] != of) & (np.minimum(total[:, None], total) >= np.maximum(total[:, None], total) * (SIMILARITY - 1e-6))
        return rows.select(["bucket", "i", "j", "key"]).filter(pa.array(may.any(1)))

    likely = stored(dealt.groupBy("bucket", "i", "j").applyInArrow(promising, "bucket long, i int, j int, key binary"), "promising")

    def link(rows: pa.Table) -> pa.Table:
        keys = rows.column("key").to_pylist()
        pairs = _connect(_similarities(rows.column("text").combine_chunks(), idf.value))
        return pa.table({"a": pa.array([keys[a] for a, _ in pairs], pa.binary()), "b": pa.array([keys[b] for _, b in pairs], pa.binary())})

    return likely.join(texts, "key").groupBy("bucket", "i", "j").applyInArrow(link, "a binary, b binary").distinct()


def _row(id_col: str, text_col: str) -> Column:
    """What a document is known by; documents without an identifier come last."""
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                    F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("hash"))


def _classified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, first, size) of every document: the first one of its class, and the documents of the class."""
    texts = docs.select(_row(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    idf = docs.sparkSession.sparkContext.broadcast(inverse_frequencies(texts))
    signed = stored(_signed(texts, idf), "signed")
    distinct = stored(signed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("total", "sketch", "bands")]), "distinct")
    buckets = _buckets(distinct)

    # Texts are read again only where several keys share a bucket.
    crowded = buckets.select("key").distinct().join(distinct, "key").select("key", "row")
    wanted = stored(texts.join(crowded, "row").dropDuplicates(["row"]).select("key", "text"), "texts")
    links = stored(_similar(_first_pairs(buckets), wanted, idf), "links")
    classes = components(links)
    more = stored(_links_in_blocks(buckets, classes, wanted, idf), "links")
    if not more.isEmpty():
        classes = components(links.unionByName(more))
    keyed = distinct.join(classes, "key", "left").select("key", "row", "n", F.coalesce("class", "key").alias("class"))
    firsts = keyed.groupBy("class").agg(F.min("row").alias("first"), F.sum("n").alias("size"))
    keyed = stored(keyed.join(firsts, "class").select("key", "first", "size"), "keyed")
    return signed.select("row", "key").join(keyed, "key", "left").select(
        "row", F.coalesce("first", "row").alias("first"), F.coalesce("size", F.lit(1)).alias("size"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id, class_size, kept.

    ``class_id`` is the smallest identifier among the documents linked to this one by a similarity of 0.8 or more,
    directly or through others; ``kept`` is true for one document of each class (and for its repeated rows). Texts
    with the same shingles as often are one class at once. A text of fewer than five words is one shingle; a text
    without a word, or NULL, is alone in its class.
    """
    return _classified(docs, id_col, text_col).select(
        F.col("row.id").alias("doc_id"), F.col("first.id").alias("class_id"), F.col("size").alias("class_size"),
        (F.col("row") == F.col("first")).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    rows, names = by_number(docs)
    id_col, text_col = names[id_col], names[text_col]
    dropped = _classified(rows, id_col, text_col).where("row != first").select(F.col("row").alias("_row"))
    return by_name(rows.join(dropped, _row(id_col, text_col) == F.col("_row"), "left_anti"), names)
