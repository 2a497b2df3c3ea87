"""Language, quality and address models: held-out accuracy and exact rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake.llm import jobs
from sensorlake.llm.languages import learn_profiles, predict_language
from sensorlake.llm.quality import fit_ordinal_model, grade_texts, rated_texts
from sensorlake.llm.urls import Rule, fit_url_model, judge_urls


def test_languages_of_held_out_documents(spark, mid_dir):
    found = jobs.document_languages(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.where("score < 0 or score > 1 or lang_pred is null").count() == 0


def test_texts_without_letters_or_profiles(spark):
    docs = spark.createDataFrame(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("", None), ("12 !?", None), ("the dog", None)],
        "text string, lang string",
    ).withColumn("score", F.lit("mine"))
    found = {r.text: (r.lang_pred, r.score) for r in predict_language(docs, learn_profiles(docs)).collect()}
    assert found[None] == found[""] == found["12 !?"] == ("und", 0.0)
    assert found["the dog"][0] == "en" and found["le chat et le chien"] == ("fr", 1.0)
    assert {r.lang_pred for r in predict_language(docs, learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_grades_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    grade = F.expr("case when toxic = 1 then 0 else 1 + quality end").alias("grade")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", grade)
    rated = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    model = fit_ordinal_model(rated.where("doc_id % 3 <> 1"))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    found = grade_texts(rated.where("doc_id % 3 = 1"), model, at_least=2, carried=["grade"]).toPandas()
    good = found.tail_probability >= 0.5
    assert (good == (found.grade == 2)).mean() > 0.97
    assert good[found.grade == 0].mean() < 0.12
    means = found.groupby("grade").expected_grade.mean()
    assert means[0] < 0.6 < means[1] < 1.4 < means[2]


def test_grading_odd_tables(spark):
    rated = spark.createDataFrame([("good text", 2), ("bad text", 0), (None, 1), ("x", None)], "text string, grade int")
    assert grade_texts(rated, fit_ordinal_model(rated), at_least=1).count() == 4
    assert {r.expected_grade for r in grade_texts(rated, fit_ordinal_model(rated.limit(0)), 1).collect()} == {0.0}
    assert all(r.expected_grade > 1.99 for r in grade_texts(rated, fit_ordinal_model(rated.where("grade = 2")), 1).collect())


def test_sample_of_rated_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}", 5) for i in range(3000)], "doc_id long, text string, grade int")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(1000, 4000)] + [(1000, 1), (None, 1), (1, None)], "doc_id long, grade int")
    everything = {(f"text {i}", i % 3) for i in range(1000, 3000)}
    assert {tuple(r) for r in rated_texts(docs, ratings).collect()} == everything
    some = [tuple(r) for r in rated_texts(docs.where("doc_id >= 1000"), ratings.where("doc_id < 3000"), max_rows=100).collect()]
    assert len(set(some)) == 100 and set(some) <= everything
    assert rated_texts(docs, ratings.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    urls = {
        "http://EXAMPLE.com/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/://b": ("a.net", "/es/://b", "net/es/", "block"),
        "x://a.com#/": ("a.com", "", None, None),
        "x://ÀB.net?a": ("Àb.net", "", None, None),
        "no address": ("", "", None, None),
        "a\nb://c.com/\n": ("c.com", "/\n", "com/", "allow"),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    labelled = spark.createDataFrame([(f"spam{i}.net", "/", True) for i in range(50)] + [(f"news{i}.org", "/", False) for i in range(50)], "host string, path string, blocked boolean")
    model = fit_url_model(labelled)
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, jobs.URL_RULES, model).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        assert found[url][:3] == (host, path, rule), url
        assert found[url][3] in ([verdict] if verdict else ["allow", "block"])
    assert list(model.block_probability(["spam99.net", "news99.org"], ["/", "/"]) > 0.5) == [True, False]
    assert judge_urls(pages, [Rule("block", "com", "/")], fit_url_model(labelled.limit(0))).count() == len(urls)
