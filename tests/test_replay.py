"""Every month's model knows only its past, and the months are ranked as if each stood alone."""

from datetime import datetime

from pyspark.sql import functions as F

from vitrine.operators import replay
from vitrine.operators.integrate import latest_review_per_order
from vitrine.plans.pipeline import item_features
from vitrine.sources.raw import read_source

MONTH = datetime(2018, 3, 1)


def test_later_reviews_and_deliveries_change_no_risk(spark, sf001):
    features, reviews = item_features(spark, sf001), read_source(spark, sf001, "order_reviews")
    late = F.coalesce(F.col("order_delivered_customer_date") >= MONTH, F.lit(False))
    other = features.withColumn("envio_demorado", F.when(late, 1.0 - F.col("envio_demorado")).otherwise(F.col("envio_demorado")))
    turned = reviews.withColumn("review_score", F.when(F.col("review_creation_date") >= MONTH, 6 - F.col("review_score")).otherwise(F.col("review_score")))

    def risks(features, reviews):
        n, scored = replay.month_scored(replay.purchases(features, reviews), MONTH)
        return n, sorted((row.order_id, row.seller_id, row.riesgo) for row in scored.collect())

    n, known = risks(features, reviews)
    assert n > 0 and len({risk for *_, risk in known}) > 5
    assert risks(other, turned) == (n, known)


def test_outcomes_known_at_a_month(spark, sf01):
    features, reviews = item_features(spark, sf01), read_source(spark, sf01, "order_reviews")
    rows = replay.purchases(features, reviews)
    assert rows.count() == features.where("mes_compra is not null").count()
    then = latest_review_per_order(reviews.where(F.col("review_creation_date") < MONTH)).where("review_score != 3")
    bought = features.where(F.col("order_purchase_timestamp") < MONTH).drop("review_score").join(then, "order_id")
    expected = bought.groupBy((F.col("review_score") > 3).cast("int")).count().collect()
    assert sorted(replay.known_outcomes(rows, MONTH).groupBy("target").count().collect()) == sorted(expected)


def test_seller_history_by_hand(spark):
    def day(month, n):
        return datetime(2018, month, n)

    sold = [("a", "s", day(1, 5), day(1, 9), 1.0, "toys"), ("b", "s", day(1, 6), day(2, 3), 0.0, "toys"), ("c", "s", day(2, 1), day(2, 2), 0.0, "art"), ("d", "s", day(3, 1), None, None, None), ("e", "t", day(3, 1), day(1, 1), 1.0, "art")]
    features = spark.createDataFrame(sold, "order_id string, seller_id string, bought timestamp, order_delivered_customer_date timestamp, envio_demorado double, product_category_name_english string")
    reviews = [("a", "r1", 5, day(1, 20)), ("a", "r2", 1, day(2, 20)), ("a", "r2", 1, day(2, 20)), ("b", "r3", 4, day(2, 9)), ("c", "r4", 3, day(3, 9)), ("c", "r5", 2, None)]
    versions = replay.score_versions(spark.createDataFrame(reviews, "order_id string, review_id string, review_score int, review_creation_date timestamp"))
    history = replay.history_before_months(features.withColumn("mes_compra", F.date_trunc("month", "bought")), versions)
    found = {(row[0], row[1].month): tuple(row[2:]) for row in history.collect()}
    assert found == {("s", 1): (None, 0, None, 0), ("s", 2): (1.0, 1, 5.0, 1), ("s", 3): (1 / 3, 3, 2.5, 2), ("t", 3): (None, 0, None, 0)}


def test_quality_equals_a_count_of_pairs(spark):
    months = [datetime(2018, n, 1) for n in (1, 2, 3, 4)]
    rows = [(months[i % 2], i % 3 == 0, (i * 7 % 11) / 10) for i in range(47)] + [(months[2], True, 0.5), (months[3], True, None), (months[3], False, None)]
    found = {row.mes_compra: row for row in replay.quality_by_month(spark.createDataFrame(rows, "mes_compra timestamp, negative boolean, riesgo double")).collect()}
    for month in months[:2]:
        bad, good = ([risk for at, negative, risk in rows if at == month and negative == side] for side in (True, False))
        won = sum((b > g) + (b == g) / 2 for b in bad for g in good)
        top = sorted([(-r, 0) for r in bad] + [(-r, 1) for r in good])[: -(-(len(bad) + len(good)) // 5)]
        assert abs(found[month].auc - won / len(bad) / len(good)) < 1e-12
        assert found[month].captured_20_pct == 100 * sum(side == 0 for _, side in top) / len(bad)
    assert [(found[m].n_scored, found[m].n_negative, found[m].auc, found[m].captured_20_pct) for m in months[2:]] == [(1, 1, None, None), (2, 1, None, None)]
