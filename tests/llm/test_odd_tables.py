"""Every corpus job and the pipeline on empty tables, and on documents with odd texts and clashing column names."""

import re

import numpy as np
import pytest

import corpus_pipeline
from lendwise.llm import decontamination, jobs, main_text

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {"documents": DOCUMENT, "benchmark": "item_id long, text string", "labels": "doc_id long, quality int, toxic int",
          "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>"}
JOBS = [jobs.exact_duplicates, jobs.document_shards, jobs.packed_documents, jobs.document_languages, jobs.toxicity_scores, jobs.pseudo_likelihoods,
        jobs.near_duplicates, jobs.benchmark_leaks, jobs.page_texts, jobs.whitened_embeddings, jobs.common_phrases, jobs.encoded_documents,
        corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_pipeline_keeps_clean_documents_of_odd_tables(spark, scratch):
    # Texts are made up for the test; two columns have names that the steps use themselves.
    rng = np.random.default_rng(2)
    words = {"aa": "ta re mi so lun der".split(), "bb": "ke po sta vi nor al".split()}
    def text(lang, n=60):
        return " ".join("".join(rng.choice(words[lang], 3)) for _ in range(n))
    clean = [(i, text("ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(60)]
    item = text("aa", 12)
    odd = [(100, clean[0][1], "aa"), (101, clean[1][1] + " po", "bb"), (102, f"{clean[2][1]} {item}", "aa"), (103, None, None), (104, "", "aa"),
           (105, " " * 1_000_000, "aa"), (106, text("aa") + "\n" * 1_000_000, None)]
    docs = spark.createDataFrame([(i, t, lang, "x", 1, i, "r") for i, t, lang in clean + odd], DOCUMENT + ", _id long, _row string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], TABLES["benchmark"]).write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {*range(60), 106}


def plain_containment(text: str, item: str) -> float:
    """Share of the item's runs of five words (all its words, if they are fewer) that the text holds."""
    def runs(some, n):
        return {tuple(some[i:i + n]) for i in range(len(some) - n + 1)}
    words, wanted = re.findall(r"\w+", text.lower()), re.findall(r"\w+", item.lower())
    n = min(5, len(wanted))
    return len(runs(words, n) & runs(wanted, n)) / len(runs(wanted, n))


def test_contained_items_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    items = [" ".join(rng.choice(list("abcdefgh"), n)) for n in (1, 3, 4, 5, 6, 12, 40)] + ["x y"]
    texts = [" ".join([*rng.choice(list("abcdefgh"), n), items[i % 8], "Z!", *rng.choice(list("abcdefgh"), n)]) for i, n in enumerate([0, 1, 40, 300] * 6)]
    texts[5] = items[6][:-6]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.contained_items(
        docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()}
    want = {(i, j): c for i, t in enumerate(texts) for j, item in enumerate(items) if (c := plain_containment(t, item)) >= 0.8}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


TOLD = "A long paragraph, with marks, that tells what the page is about."


@pytest.mark.parametrize("page", [
    "<body><div><ul><li><a>Home</a><li><a>Products</a></ul></div><h1>Title</h1>{0}{0}<div class='more'><ul><li><a>Other story one</a></ul></div></body>",
    "<body><div>Home Products</div><h1>Title</h1>{0}{0}<div class='more'><ul><li>Other story one</ul></div></body>",
    "<body><div><a>Home</a> <a>Products</a></div><div><h1><a>Title</a></h1>{0}{0}</div><div><p><a>Other story one</a></div></body>"])
def test_menus_and_lists_of_links_are_no_content(page):
    assert main_text.main_text(page.format(f"<p>{TOLD}</p>")) == f"Title\n{TOLD}\n{TOLD}"


def test_many_unclosed_tags_take_little_time():
    assert len(main_text.main_text("<div>text</b>" * 40_000)) > 100_000
