"""Phrases, pieces and whitened embeddings on small tables made up for the tests, against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from lendwise.llm import collocations, jobs, pieces, whitening


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# Phrases

def plain_collocations(rows, min_count, covered_percent=80, top=2000):
    """Every phrase of every text, one by one."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            for n in range(1, 5):
                found[lang].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        covered = {q for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if len(q := p[i:j]) < len(p) and 100 * a >= covered_percent * f[q]}
        kept = []
        for p in often.keys() - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def phrase_rows():
    rng = random.Random(5)
    words = [f"W{i}" for i in range(12)] + ["été", "Été", "x" * 50, "new"]
    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", " "]) for _ in range(n))
    passage = text(150)
    rows = [(rng.choice(["aa", "bb", None]), text(rng.randrange(60))) for _ in range(60)]
    rows += [("aa", text(20) + passage + text(5)) for _ in range(9)] + [("bb", "one " * 3000), ("bb", None), (None, ""), ("cc", " .. ")]
    return rows + rows[:7]


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_equal_a_count_of_every_phrase(spark, top):
    rows = phrase_rows()
    docs = spark.createDataFrame([(i, lang, text, "x", 1) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, phrase string, times int")
    got = sorted(map(tuple, collocations.collocations(docs.repartition(3), min_count=4, top=top).collect()))
    assert len(got) > 10 and got == plain_collocations(rows, 4, top=top)


def test_collocations_without_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


def test_pair_bits_are_found_again(spark):
    import pyarrow as pa
    phrases = [f"word{i} other" for i in range(500)]
    bits = collocations.frequent_pair_bits(spark.createDataFrame([(p.encode(),) for p in phrases], "phrase binary"))
    assert collocations._lookup(bits, pa.array([p.encode() for p in phrases])).all()
    assert collocations._lookup(bits, pa.array([p.encode() + b"s" for p in phrases])).sum() < 5


# Pieces

TEXTS = ["", " ", "  a  b ", "é½² 😀 ▁x\n\n", "a" * 3000, "\u0000x", "x​y", "<s> </s>", " " * 100_000, "中文字符 ́ ﷽"]


def test_pieces_equal_the_library_and_cover_the_text(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None), (3, TEXTS[3])]
    docs = spark.createDataFrame([(*r, [1]) for r in rows], "doc_id long, text string, ids array<int>")
    library = SentencePieceProcessor(model_file=model_file())
    got = pieces.encode(docs, model_file())
    assert sorted((r["doc_id"], r["ids"]) for r in got.collect()) == sorted((i, library.encode(t or "")) for i, t in rows)
    for r in got.collect():
        raw = (dict(rows)[r["doc_id"]] or "").encode()
        assert b"".join(raw[a:b] for a, b in zip(r["starts"], r["ends"])) == raw
    back = {r["doc_id"]: r["text"] for r in pieces.decode(got, model_file()).collect()}
    assert back == {i: library.decode(library.encode(t or "")) for i, t in rows}
    assert pieces.encode(docs.limit(0), model_file()).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_normalised_texts_equal_the_library(rule):
    library = SentencePieceNormalizer(rule_name=rule)
    own = pieces.Normalizer(dict(pieces.fields(library.serialized_model_proto()))[3])
    rng, known = random.Random(1), list(own.replacements)
    for _ in range(2000):
        text = "".join(rng.choice([rng.choice(known), rng.choice("ab \tAé▁"), chr(rng.randrange(1, 0x3000))]) for _ in range(rng.randrange(12)))
        normal, source = own(text)
        assert normal == library.normalize(text)
        assert len(source) == len(normal.encode()) + 1 and (np.diff(source) >= 0).all()


def test_replaced_characters_keep_their_place():
    own = pieces.Normalizer(dict(pieces.fields(SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto()))[3])
    normal, source = own("a  ½ ")
    assert normal == "▁a▁1⁄2" and source.tolist() == [0, 0, 0, 0, 1, 1, 1, 3, 3, 3, 3, 3, 5]


# Whitened embeddings

def test_whitened_vectors_equal_plain_ones(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    good[7] = good[8]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    bad = [(900, None), (901, [1.0] * 5 + [None]), (902, [1.0] * 5 + [float("nan")]), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + bad], "vec_id long, embedding array<float>, vector string")
    got = whitening.whiten(table.repartition(5), components=4).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(1024 * good.astype(float)) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k, part in got.groupby("component"):
        want = (x - total / n) @ axes[:, -k] / np.sqrt(values[-k])
        own = part["whitened"].to_numpy()
        assert min(abs(own - want).max(), abs(own + want).max()) < 1e-9
        assert np.allclose(part["explained"], values[-k] / values.sum())
        assert part["deviation"].tolist() == ((n * x - total) ** 2).sum(axis=1).astype(int).tolist()


def test_square_sums_are_exact_beyond_64_bits():
    y = np.array([[3_000_000_001, -5], [-4_000_000_003, 7]])
    assert [list(s) for s in whitening.square_sums(y)] == [[3_000_000_001**2 + 4_000_000_003**2, 2_999_999_996**2 + 3_999_999_996**2], [74]]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 3.0])]])
def test_whitening_of_few_vectors(spark, rows):
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(got) == 2 * sum(v is not None for _, v in rows)
    assert all((r["whitened"] is None) == (len(rows) == 1 or r["component"] == 2) for r in got)


# The jobs

def test_document_digests(spark, small_dir):
    library = SentencePieceProcessor(model_file=model_file())
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    want = {i: (len(ids := library.encode(t)), digest(",".join(map(str, ids))), digest(library.decode(ids))) for i, t in texts.items()}
    assert {r[0]: tuple(r[1:]) for r in jobs.encoded_documents(spark, small_dir).collect()} == want


def test_common_phrases(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    want = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 30)
    assert sorted(map(tuple, jobs.common_phrases(spark, small_dir).collect())) == want
