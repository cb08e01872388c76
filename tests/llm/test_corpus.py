"""Corpus jobs on small tables made up for the tests, against plain versions of the same results."""

import os

import numpy as np
import pyarrow as pa
import pytest

from lendwise.llm import (decontamination, exact_dedup, language_id, main_text, masked_lm, near_dedup, packing, quotations, sharding,
                          toxicity)
from lendwise.llm.tokens import encoder

SCHEMA = "doc_id long, text string, lang string, size long, row string"
WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, blank and missing texts, a repeated row, a missing identifier, and clashing column names."""
    base = sentence(1)
    rows = [(1, base), (2, base.replace(" ", "\n", 3)), (3, base + " one more"), (4, sentence(2)), (5, None), (6, ""), (7, " \t"),
            (8, "short text"), (8, "short text"), (None, sentence(3)), (9, "x" * 100_000), (10, sentence(4, 5000))]
    return spark.createDataFrame([(i, t, "en", 1, "r") for i, t in rows], SCHEMA)


def test_exact_duplicates(docs):
    got = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {(1, 1, 2), (2, 1, 2), (5, 5, 3), (6, 5, 3), (7, 5, 3), (8, 8, 2), (None, None, 1), (3, 3, 1)} <= got
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 8


def test_near_duplicates(docs):
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got[1] == got[2] == got[3] == 1 and got[4] == 4 and got[5] == 5 and got[6] == 6 and got[None] is None
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns


def test_contained_items(spark, docs):
    long = sentence(4, 5000).split()
    items = spark.createDataFrame([(1, " ".join(long[4000:4020])), (2, sentence(99, 20)), (3, None), (4, "Short, text!")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, items).collect()}
    assert got == {(10, 1), (8, 4)}
    assert decontamination.without_items(docs, items).count() == docs.count() - 3


def test_shards_are_even_and_move_little(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "repeat('a', int(id % 50)) AS text")
    few, more = ({r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shard_documents(rows, n).collect()} for n in (7, 8))
    sizes = np.bincount([s for s, _ in few.values()])
    assert sizes.max() - sizes.min() <= 1 and len(set(few.values())) == 3000
    assert sum(few[i][0] != more[i][0] for i in few) < 0.5 * len(few)


def test_packing_round_trip(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = packing.pack_documents(docs, file, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    groups = placed.groupby("sequence_id")["length"]
    assert groups.sum().max() <= 256 and (placed["offset"] == groups.cumsum() - placed["length"]).all()
    with open(file) as f:
        encode = encoder(f.read())
    assert placed["length"].sum() == sum(len(encode(r["text"] or "")) + 1 for r in docs.collect())


def test_token_ids_match_the_tokenizers_library():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(file)
    with open(file) as f:
        own = encoder(f.read())
    for text in ("", "it's  we'll \n\n x ", "é½² 😀<|endoftext|>", "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", "a \n \tb"):
        assert own(text) == known.encode(text, add_special_tokens=False).ids


def test_languages_are_told_apart(spark, docs):
    rng = np.random.default_rng(0)
    def text(letters):
        return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(40))
    rows = spark.createDataFrame([(i, text("abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "vw") for i in range(60)], "doc_id long, text string, lang string")
    model = language_id.learn(rows)
    new = spark.createDataFrame([(1, text("abcde")), (2, text("vwxyz")), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang"] for r in language_id.identify(new, model).collect()} == {1: "ab", 2: "vw", 3: "und", 4: "und"}


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark):
    # Languages are made up of syllables for the test; a few labelled texts are random letters.
    rng = np.random.default_rng(0)
    syllables = {"a": "ta re mi so lun der".split(), "b": "ke po sta vi nor al".split(), "c": "ta re mi so pev ast".split()}
    def text(lang):
        return " ".join("".join(rng.choice(syllables[lang], 2)) for _ in range(150))
    known = [(i, text("ab"[i % 2]), "ab"[i % 2]) for i in range(800)]
    odd = [(1000 + i, "".join(rng.choice(list("abdeiklmnoprstuv"), 900)), "a") for i in range(8)]
    model = language_id.learn(spark.createDataFrame(known + odd, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(i, text("abc"[i % 3])) for i in range(60)], "doc_id long, text string")
    got = {r["doc_id"]: r["rejected"] for r in language_id.identify(new, model).collect()}
    assert got == {i: i % 3 == 2 for i in range(60)}


def test_toxicity_is_learned_without_harmless_examples(spark):
    # The insult is made up for the test.
    rows = [(i, sentence(i, 60) + (" blorptard" if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    low, high, empty = model.scores(pa.array([sentence(1000, 60), sentence(1001, 60) + " blorptard", None]))
    assert low < 0.5 < 0.7 < high and 0 <= empty < 0.5


def test_masked_model_prefers_what_it_read(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat. " * 20) for i in range(5)] + [(5, None), (6, "")], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    network = masked_lm.train(masked_lm.tokenized(docs, file))
    new = spark.createDataFrame([(1, "the cat sat"), (2, "xq9 zzk!w"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["per_char"] for r in masked_lm.score(masked_lm.tokenized(new, file), network).collect()}
    assert got[1] > got[2] and got[3] is None


def test_masked_model_tells_order_digits_and_accents_apart(spark):
    said = "in 1815 the old café by the river sold bread and wine to every guest. "
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    network = masked_lm.train(masked_lm.tokenized(spark.createDataFrame([(i, said * 20) for i in range(8)], "doc_id long, text string"), file))
    changed = [said, " ".join(sorted(said.split())), said.replace("1815", "1947"), said.replace("é", "e")]
    new = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    got = {r["doc_id"]: r["log_likelihood"] for r in masked_lm.score(masked_lm.tokenized(new, file), network).collect()}
    assert all(got[0] > got[i] + 1 for i in (1, 2, 3))


def test_masked_model_equals_a_plain_version():
    rng = np.random.default_rng(3)
    texts = [rng.geometric(0.05, size).astype("<u4") for size in (400, 1, 0, 37)]
    tokens, n = np.unique(np.concatenate(texts), return_counts=True)
    network = masked_lm.TokenNetwork(tokens, n)
    entries, text = network.entries([t.tobytes() for t in texts])
    network.read_all(entries, 0.1)
    got = network.read_all(entries)

    near, place, outer, inner = np.split(network.weights.astype(float), network.starts[1:-1])
    side = masked_lm.SIDE
    for i in np.flatnonzero(text >= 0):
        hidden = np.tanh(place[side] + sum(near[entries[i + k]] * place[side + k] for k in range(-side, side + 1) if k))
        hidden[-1] = 1
        groups, members = np.exp(outer @ hidden), np.exp(inner @ hidden)
        share = groups[network.group] / groups.sum() * members / np.bincount(network.group, members)[network.group]
        assert abs(share.sum() - 1) < 1e-9 and abs(got[i - side] - np.log(share[entries[i]])) < 1e-3


def test_masked_model_compares_common_tokens_with_few_others():
    n = 10_000_000 // np.arange(1, 20_001)
    network = masked_lm.TokenNetwork(np.arange(len(n)), n)
    sizes = np.bincount(network.group)
    compared = len(sizes) + (sizes[network.group[:-1]] * n).sum() / n.sum()
    assert compared < 1.6 * np.sqrt(len(n))  # groups of equal size need twice the root


def test_main_text():
    page = """<html><body><nav><a>Menu, one.</a></nav><header>Site</header><div class="cookie-notice">We use cookies.</div>
        <article><h1>Title</h1><p>First &amp; long   paragraph, with marks.<p>Short.</p><div class="comments"><p>Nice, thanks!</p></div></article>
        <footer>Imprint.</footer></body></html>"""
    assert main_text.main_text(page) == "Title\nFirst & long paragraph, with marks.\nShort."
    assert main_text.main_text(None) == main_text.main_text("<p>") == ""


@pytest.mark.parametrize("names", ['class="site has-sidebar"', 'id="page" class="with-comments"', 'class="post category-social"'])
def test_main_text_of_a_page_within_an_element_named_like_a_notice(names):
    told = "A long paragraph, with marks, that tells what the page is about."
    page = f"""<body><div {names}><article {names}><h1>Title</h1><p>{told}</p><p>{told}</p></article>
        <div class="comments"><p>Nice, thanks!</p></div></div></body>"""
    assert main_text.main_text(page) == f"Title\n{told}\n{told}"
    assert main_text.main_text(page.replace("<h1>Title</h1>", "")) == f"{told}\n{told}"


def test_conversations_follow_quotes(spark):
    # Messages are made up for the test.
    rows = [("a", "t", 1, "Shall we meet?"), ("b", "t", 2, "> Shall we  meet?\nYes, at noon."), ("c", "t", 3, "> > Shall we meet?\n> Yes, at noon.\nFine."),
            ("d", "t", 4, "Other matter"), ("e", "t", 5, None)]
    got = quotations.conversations(spark.createDataFrame(rows, "message_id string, thread string, sent int, text string"))
    assert [(r["conversation"], r["depth"], r["message_id"], r["text"]) for r in sorted(got.collect(), key=lambda r: r["message_id"])] == [
        ("a", 0, "a", "Shall we meet?"), ("a", 1, "b", "Yes, at noon."), ("a", 2, "c", "Fine."), ("d", 0, "d", "Other matter"), ("e", 0, "e", "")]


def test_conversations_keep_messages_with_repeated_or_missing_identifiers(spark):
    # Messages are made up for the test.
    rows = [("1", "t", 1, "Shall we meet?"), ("2", "t", 2, "> Shall we meet?\nYes."), ("1", "u", 1, "Is it done?"), ("2", "u", 2, "> Is it done?\nNo."),
            (None, "u", 3, "> > Is it done?\n> No.\nA pity."), (None, "u", None, "Undated"), ("2", "u", 2, "Another text"), ("2", "u", 2, "Another text")]
    got = quotations.conversations(spark.createDataFrame(rows, "message_id string, thread string, sent int, text string")).collect()
    assert sorted((r["text"], r["thread"], r["conversation"], r["depth"], r["parent_id"]) for r in got if r["text"] != "Undated") == [
        ("A pity.", "u", "1", 2, "2"), ("Another text", "u", "2", 0, None), ("Is it done?", "u", "1", 0, None), ("No.", "u", "1", 1, "1"),
        ("Shall we meet?", "t", "1", 0, None), ("Yes.", "t", "1", 1, "1")]
    assert len(got) == 7 and len({r["conversation_key"] for r in got}) == 4


def plain_classes(texts: list[str]) -> list[int]:
    """The first text that each is linked with by a similarity of 0.8 or more of five-word shingles, comparing all pairs."""
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    first = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and first[a] != first[b]:
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    return first


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # Texts are made up for the test: chains and groups of near copies, dealt in blocks of four.
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    texts = []
    for base in range(12):
        words = sentence(base, 300).split()
        for copy in range(1 + 3 * base):
            words = [*words]
            words[(copy * 37) % 300] = f"changed{copy}"
            texts.append(" ".join(words if base % 2 else [*sentence(base, 300).split(), f"end{copy}"]))
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == plain_classes(texts)


def test_strays_in_a_large_class_cost_rows_in_proportion_to_it(spark):
    def dealt(n):
        rows = spark.range(n + 2).selectExpr("1 AS bucket", "cast(cast(id AS string) AS binary) AS key", "1D AS total", "binary('') AS sketch",
                                             f"cast(if(id < {n}, 'a', cast(id AS string)) AS binary) AS class", f"{n + 2}L AS n",
                                             f"struct({n}L AS n, binary('a') AS class) AS largest")
        return near_dedup._dealt(rows)
    assert dealt(100_000).count() < 1.01 * 100_002
    met = dealt(5000).groupBy("i", "j").agg({"class": "max", "key": "count"}).collect()
    assert len(met) == 10 and sum(r["count(key)"] for r in met) == 5000 + 2 * 10


def test_toxicity_is_learned_in_parts(spark, monkeypatch):
    # The insult is made up for the test.
    monkeypatch.setattr(toxicity, "PART", 150)
    docs = spark.createDataFrame([(i, sentence(i, 60) + (" blorptard" if i % 5 == 0 else "")) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = toxicity.learn(docs, labels).scores(pa.array([sentence(i, 60) + (" blorptard" if i % 2 else "") for i in range(1000, 1040)]))
    assert ((scores > 0.7) == (np.arange(40) % 2 == 1)).all()


def test_rows_with_equal_features_weigh_as_much_as_they_are():
    # Features and scores are made up for the test.
    held = [np.array(h, "<i4").tobytes() for h in ([0, 2], [], [1], [0, 2], [], [])]
    one, merged = toxicity.batches_of(held, np.ones(6, int)), toxicity.batches_of(held[:3], np.array([2, 3, 1]))
    toxic = toxicity.Rows([np.array([0], "<i4").tobytes()], np.array([1]))
    assert all(np.allclose(a, b) for a, b in zip(toxicity.fit(toxic, one, 3, 0.1, steps=50), toxicity.fit(toxic, merged, 3, 0.1, steps=50)))


def test_batches_hold_every_document_once(monkeypatch):
    monkeypatch.setattr(toxicity, "BATCH", 10)
    n = np.array([1, 57, 3, 1, 1, 30, 7])
    batches = toxicity.batches_of([np.array([i], "<i4").tobytes() for i in range(7)], n)
    assert len(batches) == 10 and max(b.n.sum() for b in batches) <= 12
    assert (sum(np.bincount(b.feature, b.n, minlength=7) for b in batches) == n).all()


def test_exact_duplicates_equal_plain_groups(spark):
    # Texts are made up for the test; groups of copies run over several Arrow batches and tasks.
    rng = np.random.default_rng(5)
    texts = [f"text {k}" + " " * int(rng.integers(3)) if (k := int(rng.integers(40))) > 9 else "much  the same" for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t.replace(" ", ""), []).append(i)
    want = {i: (min(g, key=lambda j: (-len(texts[j]), j)), len(g)) for g in groups.values() for i in g}
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = exact_dedup.exact_duplicates(docs, prefer_longest=True).collect()
        heads = exact_dedup.without_exact_duplicates(docs, prefer_longest=True).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == want
    assert sorted(r["doc_id"] for r in heads) == sorted(r["doc_id"] for r in got if r["kept"]) == sorted({keep for keep, _ in want.values()})
