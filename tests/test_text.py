"""Text normalisation, search, TF-IDF and sentiment scoring."""

import math

import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import clean_text, has_clean_text
from vitrine.operators import sentiment, text_model
from vitrine.operators.text import search, tfidf_documents, tfidf_weights
from vitrine.plans import text_models, text_reports
from vitrine.session import in_larger_parts


def test_clean_text_on_odd_strings(spark):
    # made-up review comments for the test
    rows = [("Ótimo produto!!! Chegou ANTES do prazo 👍",), ("  não\r\nrecebi\t", ), ("",), (None,), ("R$ 10,50 - ok",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(clean_text("t")).collect()]
    assert got[0] == "otimo produto chegou antes do prazo"
    assert got[1] == "nao recebi"
    assert got[2] == ""
    assert got[3] == ""  # a missing comment counts as empty text
    assert all(c.isascii() for c in got[4])


def test_search_is_case_insensitive(spark):
    # made-up review texts for the test
    rows = [("o1", 5, "Entrega rápida", "2018-01-02"), ("o2", 1, "sem ENTREGA ainda", "2018-03-01"),
            ("o3", 4, "produto bom", "2018-02-01"), ("o4", 2, None, "2018-04-01"),
            ("o5", 3, "a entrega (100%)", "2018-05-01")]
    texts = spark.createDataFrame(rows, "order_id string, review_score int, review_comment_message string, d string")
    texts = texts.withColumn("order_purchase_timestamp", F.to_timestamp("d")).drop("d")
    got = search(texts, "EnTrEgA", limit=2).collect()
    assert [r["order_id"] for r in got] == ["o5", "o2"]
    assert {r["n_matches"] for r in got} == {3}
    assert search(texts, "(100%)").first()["order_id"] == "o5"


def test_tfidf_matches_definition(spark):
    # made-up review texts for the test
    texts = ["aa bb aa", "bb cc", "aa cc cc", "aa bb"]
    docs = spark.createDataFrame([(f"o{i}", t, 5) for i, t in enumerate(texts)],
                                 "order_id string, review_comment_message string, review_score int")
    got = {(r["order_id"], r["term"]): r["weight"] for r in tfidf_weights(tfidf_documents(docs), min_df=1).collect()}
    terms = []
    for t in texts:
        words = t.split()
        terms.append(words + [f"{a} {b}" for a, b in zip(words, words[1:])])
    n = len(texts)
    df = {}
    for ts in terms:
        for term in set(ts):
            df[term] = df.get(term, 0) + 1
    for i, ts in enumerate(terms):
        raw = {term: (1 + math.log(ts.count(term))) * (math.log((1 + n) / (1 + df[term])) + 1) for term in set(ts)}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        for term, w in raw.items():
            assert got[(f"o{i}", term)] == pytest.approx(w / norm)
    assert len(got) == sum(len(set(ts)) for ts in terms)


def test_sentiment_scoring_one_row_per_text(spark, sf001):
    scored = text_models.review_sentiment_scoring(spark, sf001).toPandas()
    assert not scored.duplicated(["order_id", "review_comment_message"]).any()
    assert set(scored["sentimiento"]) <= set(sentiment.CLASSES)
    assert scored["confianza"].between(0, 1).all()


def test_tone_shares_add_up(spark, sf001):
    dist = text_models.sentiment_tone_distribution(spark, sf001).toPandas()
    for _, part in dist.groupby("level"):
        assert part["pct"].sum() == pytest.approx(100.0)


def test_discrepancies_contradict_the_stars(spark, sf001):
    rows = text_models.text_star_discrepancies(spark, sf001).toPandas()
    for _, r in rows.iterrows():
        if r["tipo"] == "positive_text_low_stars":
            assert r["review_score"] <= 2 and sentiment.TO_POLARITY[r["sentimiento"]] == "positivo"
        else:
            assert r["review_score"] >= 4 and sentiment.TO_POLARITY[r["sentimiento"]] == "negativo"


def test_text_classifier_reports_held_out_quality(spark, sf001):
    report = text_models.text_polarity_classifier(spark, sf001).toPandas()
    per_class = report[report["class"] != "macro"]
    macro = report[report["class"] == "macro"].iloc[0]
    assert per_class["support"].sum() > 0
    assert macro["support"] == per_class["support"].sum()
    assert report["precision"].dropna().between(0, 1).all()
    comparison = text_models.text_model_comparison(spark, sf001).toPandas()
    assert set(comparison["n_test"]) == {int(macro["support"])}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _comments(spark):
    # made-up review comments for the test
    return spark.createDataFrame([(f"o{n}", f"Ótimo produto n\u00ba {n}, a \ufb01ta chegou", n % 5 + 1) for n in range(40)],
                                 "order_id string, review_comment_message string, review_score int").repartition(7)


def test_rare_characters_are_looked_up_not_matched(spark):
    texts = _comments(spark)
    cleaned = texts.select(clean_text("review_comment_message").alias("t"))
    assert "RLIKE" not in _plan(cleaned) + _plan(tfidf_documents(texts))
    assert cleaned.first()["t"].endswith("a fita chegou")


def test_texts_are_split_into_words_once(spark):
    docs = tfidf_documents(_comments(spark))
    assert _plan(docs).count("regexp_extract_all") == 2  # for texts with and without rare characters
    assert {"fita", "fita chegou"} <= set(docs.first()["terms"])


def test_labelled_texts_are_cleaned_once(spark):
    assert "translate" not in _plan(text_model.labelled_documents(_comments(spark)))


def test_training_reads_few_parts(spark, monkeypatch):
    parts = []

    class Watched(text_model.LogisticRegression):
        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    monkeypatch.setattr(text_model, "LogisticRegression", Watched)
    texts = spark.createDataFrame([(f"o{n}", "muito bom" if n % 2 else "muito ruim", 5 if n % 2 else 1) for n in range(60)],
                                  "order_id string, review_comment_message string, review_score int").repartition(9)
    text_model.fit(text_model.labelled_documents(texts))
    assert parts == [1]


def test_only_whole_texts_are_shuffled_for_weights(spark):
    weights = tfidf_weights(tfidf_documents(_comments(spark)), min_df=1)
    assert weights._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_texts_with_words_are_found_without_cleaning_them(spark):
    # made-up review comments for the test
    rows = [("bom",), ("10 %",), ("",), (None,), ("\u00d3",), ("\ufb01",), ("\U0001f44d !",), ("\u212a",), ("\ud55c",), ("X",)]
    got = spark.createDataFrame(rows, "t string").select(has_clean_text("t"), F.length(clean_text("t")) > 0).collect()
    assert [r[0] for r in got] == [r[1] for r in got]
    assert {r[0] for r in got} == {True, False}


def test_fits_read_no_more_parts_than_run_at_once(spark):
    at_once = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 90, 1, 30)
    assert in_larger_parts(rows, 90, 3).rdd.getNumPartitions() == at_once
    assert in_larger_parts(rows, 9000, 3).rdd.getNumPartitions() == 30  # parts stay below 300 rows
    assert in_larger_parts(rows, 90, 60).rdd.getNumPartitions() == 2


def test_term_weights_read_stored_texts(spark, sf001):
    vectors = text_reports.tfidf_review_vectors(spark, sf001)
    assert "translate" not in _plan(vectors) and vectors.count() > 0
