"""Toxicity, language and URL classification on made-up rows and on held-out documents."""

import os

from pyspark.sql import functions as F

from tillroll.llm.language_id import document_languages, identify_language, train_language_model
from tillroll.llm.toxicity import document_toxicity, score_toxicity, train_toxicity
from tillroll.llm.url_filter import judge_urls

ODD = [(1, None), (2, ""), (3, "12 34 !"), (None, "some words"), (4, "some words"), (4, "some words")]


def test_toxicity_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    seen = document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert (seen.predicted == seen.toxic).mean() > 0.95
    assert seen[seen.toxic == 1].score.mean() > 0.5 > seen[seen.toxic == 0].score.max()


def test_toxicity_of_misspellings_and_odd_rows(spark):
    # Made-up sentences; "blockhead" stands for an insult.
    plain = ["the garden is green today", "we walk home along the river", "bread and butter on the table"]
    rows = [(i, f"{plain[i % 3]} {'you blockhead' if i % 2 else 'my friend'}", i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train_toxicity(docs.drop("toxic"), docs.drop("text"))
    new = spark.createDataFrame([(1, "what a blockheadd"), (2, "what a friend")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(new, model).collect()}
    assert scores[1] > 0.5 > scores[2]
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, model).collect())
    assert score_toxicity(odd, train_toxicity(odd, docs.drop("text").limit(0))).count() == len(ODD)


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    seen = document_languages(spark, sf01).where("held_out").join(docs, "doc_id").toPandas()
    assert (seen.lang_pred == seen.lang).mean() > 0.97 and seen.score.between(0, 1).all()


def test_language_of_odd_rows(spark):
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string").withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_language(odd, train_language_model(odd)).collect()} == {"und"}
    # Made-up training rows in one language only.
    known = spark.createDataFrame([(i, "some plain words", "en") for i in range(5)], "doc_id long, text string, lang string")
    found = [r.lang_pred for r in identify_language(odd, train_language_model(known)).collect()]
    assert found == ["und", "und", "und", "en", "en", "en"]


def test_url_rules_and_parts(spark):
    cases = {
        "HTTP://Www.Example.ORG/es/1?x=/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/en/12": ("badexample.org", "/en/12", "org/", "allow"),
        "https://a.com/fr/2": ("a.com", "/fr/2", "com/fr/", "allow"),
        "https://a.com/de/2": ("a.com", "/de/2", "com/de/", "block"),
        "https://a.org": ("a.org", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "extra") for i, url in enumerate(cases)], "page_id long, url string, path string")
    for row, (host, path, rule, verdict) in zip(judge_urls(pages).orderBy("page_id").collect(), cases.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0
    assert judge_urls(pages.where("url IS NULL")).first().verdict == "allow"
