"""Who causes late deliveries, and what they cost in stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.pipeline import ITEM_FEATURES_SQL, item_features

#: Random draws of sellers, and how many of them set the interval.
DRAWS, KEPT_DRAWS = 10_000, 2_000


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each seller, how many late orders its late dispatch explains, how many the carrier's slowness, and how many both.

    Dispatch is late by the time between the seller's last deadline in the
    order and the handover. If the parcel would have been in time without that
    delay, the seller caused it.
    """
    dates = ["order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date", "envio_demorado"]
    orders = item_features(spark, data_dir).where("envio_demorado is not null").groupBy("seller_id", "order_id").agg(
        F.max("shipping_limit_date").alias("limit"), *[F.max(c).alias(c) for c in dates])
    micros = {c: F.unix_micros(c) for c in ("limit", *dates[:3])}
    delay = micros["order_delivered_carrier_date"] - micros["limit"]
    in_time = micros["order_delivered_customer_date"] - delay <= micros["order_estimated_delivery_date"]
    late = F.col("envio_demorado") == 1
    return orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(delay > 0).alias("dispatched_late"), F.count_if(late).alias("late_orders"),
        F.count_if(late & (delay > 0) & in_time).alias("late_by_seller"), F.count_if(late & (delay <= 0)).alias("late_by_carrier"),
        F.count_if(late & (delay > 0) & ~F.coalesce(in_time, F.lit(False))).alias("late_by_both"), F.count_if(late & delay.isNull()).alias("late_by_unknown"))


LATE_DELIVERY_CAUSES_SQL = ITEM_FEATURES_SQL + """, orders AS (
    SELECT seller_id, order_id, max(envio_demorado) = 1 AS late, max(order_delivered_carrier_date) - max(shipping_limit_date) AS delay,
           max(order_delivered_customer_date) AS delivered, max(order_estimated_delivery_date) AS estimated
    FROM features WHERE envio_demorado IS NOT NULL GROUP BY ALL
), causes AS (
    SELECT *, CASE WHEN NOT late THEN NULL WHEN delay IS NULL THEN 'unknown' WHEN delay <= INTERVAL 0 SECOND THEN 'carrier'
                   WHEN delivered - delay <= estimated THEN 'seller' ELSE 'both' END AS cause
    FROM orders
)
SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE delay > INTERVAL 0 SECOND) AS dispatched_late,
       count(*) FILTER (WHERE late) AS late_orders, count(*) FILTER (WHERE cause = 'seller') AS late_by_seller,
       count(*) FILTER (WHERE cause = 'carrier') AS late_by_carrier, count(*) FILTER (WHERE cause = 'both') AS late_by_both,
       count(*) FILTER (WHERE cause = 'unknown') AS late_by_unknown
FROM causes GROUP BY seller_id
"""


def _drawn_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each draw takes the sellers of a batch, and their late orders and lost stars in it.

    A seller's numbers come from its own id, so they are the same in every run.
    """
    for batch in batches:
        sums = np.zeros((3, DRAWS))
        for seed, late, lost in zip(*[column.to_pylist() for column in batch.columns]):
            times = np.random.Generator(np.random.Philox(key=seed % 2**64)).poisson(1.0, DRAWS)
            sums += np.outer([1.0, late, lost], times)
        yield pa.RecordBatch.from_arrays([pa.array(range(DRAWS)), *map(pa.array, sums)], names=["draw", "sellers", "late", "lost"])


def lateness_cost_in_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars that a late delivery costs, compared with orders in time of the same seller, with a 95 % interval.

    The interval comes from random draws of whole sellers, as the orders of one
    have much in common. A seller's number of turns in a draw is Poisson
    distributed, which needs no common list of sellers. Draws with about as
    many turns as there are sellers are those of a draw with replacement.
    """
    rows = item_features(spark, data_dir).where("envio_demorado is not null and review_score is not null")
    orders = rows.groupBy("seller_id", "order_id").agg(F.max("envio_demorado").alias("late"), F.max("review_score").alias("score"))
    late, in_time = F.when(F.col("late") == 1, F.col("score")), F.when(F.col("late") == 0, F.col("score"))
    sums = [F.count(late).alias("n_late"), F.sum(late).alias("late_stars"), F.count(in_time).alias("n_in_time"), F.sum(in_time).alias("in_time_stars")]
    every = orders.groupBy("seller_id").agg(*sums)
    both = every.where("n_late > 0 and n_in_time > 0")
    lost = F.col("late_stars") - F.col("n_late") * F.col("in_time_stars") / F.col("n_in_time")

    sellers = both.select(F.xxhash64("seller_id").alias("seed"), F.col("n_late").cast("double").alias("late"), lost.alias("lost"))
    taking_part = both.agg(F.count(F.lit(1)).alias("sellers"), F.coalesce(F.sum("n_late"), F.lit(0)).alias("late_orders"), F.sum(lost).alias("lost"))
    n = taking_part.first()["sellers"]
    draws = sellers.mapInArrow(_drawn_sums, "draw bigint, sellers double, late double, lost double").groupBy("draw").agg(
        *[F.sum(c).alias(c) for c in ("sellers", "late", "lost")]).where("late > 0")
    nearest = draws.orderBy(F.abs(F.col("sellers") - n), "draw").limit(KEPT_DRAWS)
    interval = nearest.agg(F.percentile(F.col("lost") / F.col("late"), [0.025, 0.975]).alias("ends"))
    raw = every.agg((F.try_divide(F.sum("late_stars"), F.sum("n_late")) - F.try_divide(F.sum("in_time_stars"), F.sum("n_in_time"))).alias("raw_difference"))
    one = F.lit(1).alias("one")  # each side is a single row
    return taking_part.select("*", one).join(interval.select("*", one), "one").join(raw.select("*", one), "one").select(
        F.try_divide("lost", "late_orders").alias("effect"), F.get("ends", F.lit(0)).alias("ci_low"), F.get("ends", F.lit(1)).alias("ci_high"),
        "raw_difference", "sellers", "late_orders")
