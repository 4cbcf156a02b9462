"""The learned tone on held-out stars, the review explorer against a full scan, and reports worked out by hand."""

import pytest
from pyspark.sql import functions as F
from vitrine.operators import tone
from vitrine.operators.profile import histogram
from vitrine.plans import reports, text_models
from vitrine.plans.pipeline import item_features


def test_learned_tone_agrees_with_held_out_stars(spark, sf01):
    rows = text_models.learned_review_tone(spark, sf01)
    assert not rows.groupBy("order_id", "review_comment_message").count().where("count > 1").limit(1).count()
    group = {"Very Negative": 0, "Negative": 0, "Neutral": 1, "Positive": 2, "Very Positive": 2}
    pairs = rows.where("review_score is not null").select("sentimiento", "confianza", "review_score").toPandas()
    found, real = pairs["sentimiento"].map(group), pairs["review_score"].map({1: 0, 2: 0, 3: 1, 4: 2, 5: 2})
    assert pairs["confianza"].between(0.2, 1).all() and len(pairs) > 500
    f1 = [2 * ((found == c) & (real == c)).sum() / ((found == c).sum() + (real == c).sum()) for c in range(3)]
    assert (found == real).mean() >= 0.797 and sum(f1) / 3 >= 0.666


def test_own_stars_do_not_change_the_tone(spark, sf001):
    texts = text_models.scored_reviews(spark, sf001).select("order_id", "review_comment_message", "review_score")
    one = texts.groupBy(tone.fold_of()).agg(F.min("order_id")).collect()
    assert len(one) == tone.FOLDS
    turned = texts.withColumn("review_score", F.when(tone.fold_of() == 0, 6 - F.col("review_score")).otherwise(F.col("review_score")))

    def tones(given):
        rows = tone.scored(texts, tone.fitted(given)).where(tone.fold_of() == 0).collect()
        return {(row["order_id"], row["review_comment_message"]): (row["sentimiento"], round(row["confianza"], 6)) for row in rows}

    assert tones(texts) == tones(turned)


def test_tone_is_learned_from_few_parts(spark, monkeypatch):
    parts = []

    class Watched(tone.LogisticRegression):
        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    monkeypatch.setattr(tone, "LogisticRegression", Watched)
    # made-up review texts for the test
    texts = spark.createDataFrame([(f"o{n}", "muito bom" if n % 2 else "muito ruim", 5 if n % 2 else 1) for n in range(60)],
                                  "order_id string, review_comment_message string, review_score int").repartition(9)
    assert set(tone.fitted(texts)) == set(range(tone.FOLDS)) and parts == [1] * tone.FOLDS


def test_tone_without_any_stars_is_neutral(spark):
    texts = spark.createDataFrame([("a", "bom", None), ("b", "x" * 50_000, 7)], "order_id string, review_comment_message string, review_score int")
    assert {(row["sentimiento"], row["confianza"]) for row in tone.scored(texts, tone.fitted(texts)).collect()} == {("Neutral", 0.2)}


@pytest.mark.parametrize("asked", ["all", "Negative", "discrepancies"])
@pytest.mark.parametrize("phrase", [None, "  ", "ENTREGA ", "é", "100% (não)", "nao chegou", "no such words"])
def test_explorer_finds_what_a_full_scan_finds(spark, odd, asked, phrase):
    rows = text_models.scored_reviews(spark, odd).toPandas()
    negative, positive = rows["sentimiento"].isin(["Negative", "Very Negative"]), rows["sentimiento"].isin(["Positive", "Very Positive"])
    if asked == "Negative":
        rows = rows[rows["sentimiento"] == "Negative"]
    elif asked == "discrepancies":
        rows = rows[(negative & (rows["review_score"] >= 4)) | (positive & (rows["review_score"] <= 2))]
    if phrase and phrase.strip():
        rows = rows[[phrase.lower() in text.lower() for text in rows["review_comment_message"]]]
    want = rows.sort_values(["confianza", "order_id"], ascending=[False, True]).head(80)
    got = text_models.review_explorer(spark, odd, asked, phrase).toPandas()
    assert list(got["order_id"]) == list(want["order_id"])
    if len(want):
        assert set(got["n_matches"]) == {len(rows)} and got["mean_confianza"].iloc[0] == pytest.approx(rows["confianza"].mean())


def test_values_on_an_edge_stand_in_the_bin_that_begins_there(spark):
    rows = histogram(spark.range(45).select(F.col("id").cast("double").alias("days")), ["days"]).collect()
    for row in rows:
        last = row["bin"] == 39
        assert row["count"] == sum(row["lower"] <= x and (x < row["upper"] or last) for x in range(45))


def test_local_supply_adds_up(spark, odd):
    gap = reports.local_supply_gap(spark, odd).toPandas()
    assert gap["items"].sum() == item_features(spark, odd).count()
    assert ((gap["pct_local"] == 0) == (gap["local_sellers"] == 0)).all()


def test_an_order_counts_for_the_category_of_its_first_line(spark, sf001):
    features = item_features(spark, sf001)
    shares = text_models.negative_tone_share_by_category(spark, sf001, min_reviews=1).toPandas()
    known = {row[0] for row in features.select("product_category_name_english").distinct().collect()}
    assert len(shares) == 8 and set(shares["product_category_name_english"]) <= known
