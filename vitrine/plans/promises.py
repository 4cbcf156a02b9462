"""Delivery dates to promise at purchase, learned from past deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans.pipeline import item_features

#: The share of promises to keep.
KEPT_SHARE = 0.92
#: Distances in km at which a new band of orders begins.
BANDS = (0, 50, 150, 300, 500, 750, 1000, 1500, 2000, 2500)
#: Deliveries that a band needs before it is judged on its own, and that the store needs before it promises anything.
LEAST_DELIVERIES = 100


def _orders(features: DataFrame) -> DataFrame:
    """One row per order, with its month and its band: that of its farthest item, 0 if no distance is known."""
    orders = features.groupBy("order_id").agg(
        F.max("distancia_km").alias("km"), F.max("order_purchase_timestamp").alias("bought"),
        F.max("order_delivered_customer_date").alias("delivered"), F.max("order_estimated_delivery_date").alias("estimated"))
    band = sum((F.coalesce(F.col("km"), F.lit(-1.0)) >= edge).cast("int") for edge in BANDS)
    return orders.withColumn("band", band).withColumn("month", F.date_trunc("month", "bought"))


def learned_days(orders: DataFrame) -> DataFrame:
    """``days`` by purchase ``month`` and ``band``: midnights after which the wanted share of earlier parcels had arrived.

    Band -1 stands for all orders. A month learns from deliveries dated before
    it. Deliveries are counted by month, band and days first, so what is summed
    up for each later month is small.
    """
    midnights = F.ceil((F.unix_micros("delivered") - F.unix_micros(F.date_trunc("day", "bought"))) / 86_400_000_000)
    past = orders.where("delivered >= bought").select("band", midnights.alias("days"), F.date_trunc("month", "delivered").alias("arrived"))
    counts = past.groupBy("band", "days", "arrived").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.unionByName(counts.groupBy("days", "arrived").agg(F.sum("n").alias("n")).withColumn("band", F.lit(-1)))

    last = orders.agg(F.max("month")).first()[0]
    later = F.sequence(F.add_months("arrived", 1).cast("timestamp"), F.lit(last).cast("timestamp"), F.expr("interval 1 month"))
    known = counts.where(F.col("arrived") < F.lit(last)).withColumn("month", F.explode(later)).groupBy("month", "band", "days").agg(F.sum("n").alias("n"))
    of_band = Window.partitionBy("month", "band")
    arrived = known.select("*", F.sum("n").over(of_band).alias("total"), F.sum("n").over(of_band.orderBy("days")).alias("so_far"))
    enough = arrived.where((F.col("total") >= LEAST_DELIVERIES) & (F.col("so_far") >= KEPT_SHARE * F.col("total")))
    return enough.groupBy("month", "band").agg(F.min("days").cast("int").alias("days"))


def promised_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order the midnight to promise, whether it was kept, and by how many days it beats the store's estimate."""
    orders = _orders(item_features(spark, data_dir))
    days = learned_days(orders)
    general = days.where("band = -1").select("month", F.col("days").alias("general"))
    told = orders.join(days, ["month", "band"], "left").join(general, "month", "left")
    told = told.withColumn("promised_date", F.date_add("bought", F.coalesce("days", "general")).cast("timestamp"))
    sooner = F.floor((F.unix_micros("estimated") - F.unix_micros("promised_date")) / 86_400_000_000).cast("long")
    return told.select("order_id", "promised_date", (F.col("delivered") <= F.col("promised_date")).alias("kept"), sooner.alias("days_sooner"))
