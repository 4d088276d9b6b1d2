"""Language identification, text scores, page text and the whole pipeline."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from attrition.llm.languages import identify, identify_documents, train
from attrition.llm.page_text import main_texts
from attrition.llm.text_scores import log_gamma, score_texts
from tests.support import tables


def test_held_out_languages_are_recognised(spark):
    found = identify_documents(spark, tables("sf0.01")).where("held_out")
    lang = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet").select("doc_id", "lang")
    assert found.join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([(None, "x"), ("", "x"), ("12 *", "x"), ("É", "x")], "text string, score string")
    learned = spark.createDataFrame([("hello there", "en"), ("où est-il né", "fr"), (None, "fr"), ("x", None)], "text string, lang string")
    assert [r.lang_pred for r in identify(rows, train(learned)).collect()] == ["und", "und", "und", "fr"]
    assert {r.lang_pred for r in identify(rows, train(learned.limit(0))).collect()} == {"und"}


def test_a_language_of_few_large_texts_is_learned(spark):
    rows = [(f"hello there {k}", "en") for k in range(9)] + [(f"où est-il né {k}", "fr") for k in range(9)] + [("", "en"), ("", "fr")]
    learned = spark.createDataFrame(rows, "text string, lang string")
    assert [r.lang_pred for r in identify(learned.limit(10), train(learned, sample_bytes=1)).collect()] == ["en"] * 9 + ["fr"]


def test_scores_of_known_and_unknown_texts(spark):
    assert np.allclose(log_gamma(np.array([0.5, 1, 7.5, 1e6])), [math.lgamma(x) for x in (0.5, 1, 7.5, 1e6)])
    rows = [(1, "the cat sat", False), (2, "The cat ran", False), (3, "the cat sat", True), (4, "xq zzv", True), (5, None, True), (6, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = {r.doc_id: r for r in score_texts(df, F.col("held")).collect()}
    counts = Counter("the cat sat".split() + "the cat ran".split() + ["", ""])
    total = sum(counts.values())
    for i, text, _ in rows:
        words = (text or "").lower().split() + [""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(found[i].base_score, base) and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
    assert found[3].score > found[4].score and found[3].score == found[1].score
    assert all(r.score < 0 for r in score_texts(df, F.lit(True)).collect())
    assert score_texts(df.limit(0), F.col("held")).count() == 0


def test_scores_depend_on_the_order_of_words(spark):
    line = "the old dog sleeps by the warm door and the cat looks on"
    rows = [(k, line, False) for k in range(20)] + [(100, line, True), (101, " ".join(sorted(line.split())), True)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held")).collect()}
    assert math.isclose(found[100].base_score, found[101].base_score) and found[100].score > found[101].score + 5


def test_main_text_without_marked_article():
    # Made-up pages of one site.
    page = "<html><body><div class=menu>Home</div><div id=c><h2>{0}</h2><p>aa  {0} &amp; c<p>dd<ul><li>one<li>two</ul></div><div class=comments>no</div><p>Imprint</p>"
    first, second, *rest = main_texts([page.format("T"), page.format("Other"), None, "", "plain <![x] text"])
    assert first == "T\naa T & c\ndd\none\ntwo" and second.startswith("Other\n")
    assert rest == ["", "", "plain <![x] text"]


def test_main_text_has_all_parts_of_an_article():
    # Made-up pages of one site.
    parts = "<body><article><h1>Title {0}</h1><p>Lead {0}</p><div>{1}</div></article></body>"
    assert main_texts([parts.format(k, f"body {k} " * 50) for k in range(5)])[3].startswith("Title 3\nLead 3\nbody 3 body")
    sections = "<body><article>{}</article></body>"
    pages = [sections.format("".join(f"<section><p>part {j} of {k}</p></section>" for j in range(1 + 3 * (k == 0)))) for k in range(9)]
    assert main_texts(pages)[:2] == ["part 0 of 0\npart 1 of 0\npart 2 of 0\npart 3 of 0", "part 0 of 1"]


def test_main_text_is_what_varies():
    # Made-up pages of one site.
    page = "<title>{0}</title><body><article><p>News of {0}</p><div>Buy our book</div><p>More of {0}</p><p>All rights reserved</p></article></body>"
    assert main_texts([page.format(k) for k in "abcd"]) == [f"News of {k}\nMore of {k}" for k in "abcd"]
    assert main_texts([page.format("a") + f"<!-- {k} -->" for k in "1234"])[0].count("\n") == 3  # copies of one page do not show a template
    named = "<body><div class='social-policy'><p>A long text on {0} and {0}</p><div class=share>Send {0}</div></div><p>{0}</p></body>"
    assert main_texts([named.format(k) for k in "abcd"])[1] == "A long text on b and b\nb"


def test_pipeline_keeps_rows_and_columns_of_documents(spark):
    documents = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    kept = corpus_pipeline.run(spark, tables("sf0.001"))
    assert kept.columns == [*documents.columns, "pieces"]
    assert kept.drop("pieces").exceptAll(documents).isEmpty()
    assert 0.7 * documents.count() < kept.count() < documents.count()
