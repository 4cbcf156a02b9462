"""Promised dates are kept as often as wanted, beat the estimate, and rest on the past alone."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vitrine.plans import promises
from vitrine.plans.pipeline import item_features


def test_promises_are_kept_and_earlier(spark, sf01):
    rows = promises.promised_delivery_dates(spark, sf01).toPandas()
    assert rows["order_id"].is_unique and len(rows) == item_features(spark, sf01).select("order_id").distinct().count()
    known = rows.dropna(subset=["kept"])
    assert len(known) > 1000 and 0.89 <= known["kept"].mean() <= 0.95 and known["days_sooner"].mean() > 0
    assert (rows["promised_date"].dropna().dt.normalize() == rows["promised_date"].dropna()).all()


def test_later_deliveries_change_no_promise(spark, sf01, monkeypatch):
    features = item_features(spark, sf01)
    month = datetime(2018, 3, 1)

    def promised(given):
        monkeypatch.setattr(promises, "item_features", lambda *_: given)
        rows = promises.promised_delivery_dates(spark, sf01).join(features.where(F.col("mes_compra") == month).select("order_id").distinct(), "order_id")
        return {row["order_id"]: row["promised_date"] for row in rows.collect()}

    own = (F.col("mes_compra") >= month) | (F.col("order_delivered_customer_date") >= month)
    late = F.col("order_purchase_timestamp") + F.expr("interval 300 days")
    before = promised(features)
    assert before and None not in before.values()
    assert before == promised(features.withColumn("order_delivered_customer_date", F.when(own, late).otherwise(F.col("order_delivered_customer_date"))))


def test_days_by_hand(spark):
    """A hundred parcels that take 1 to 100 days: 92 have arrived after 92 midnights."""
    start = datetime(2018, 1, 1, 10)
    rows = [(f"o{n}", start, start.replace(hour=0) + timedelta(days=n), 1, datetime(2018, 1, 1)) for n in range(1, 101)] + [("new", datetime(2018, 6, 2), None, 1, datetime(2018, 6, 1))]
    orders = spark.createDataFrame(rows, "order_id string, bought timestamp, delivered timestamp, band int, month timestamp")
    found = {(row["month"], row["band"]): row["days"] for row in promises.learned_days(orders).collect()}
    assert found == {(datetime(2018, month, 1), band): 92 for month in (5, 6) for band in (1, -1)}
    assert promises.learned_days(orders.limit(0)).isEmpty()


def test_odd_tables(spark, odd):
    rows = promises.promised_delivery_dates(spark, odd)
    assert rows.count() == item_features(spark, odd).select("order_id").distinct().count()
