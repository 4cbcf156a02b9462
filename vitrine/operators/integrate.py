"""Roll-ups of the N-per-order sources and the join onto the item grain.

Payments, reviews and geolocation points are aggregated to one row per join
key *before* they are joined, so every join is a lookup on a unique key and the
item grain survives. Lookups of lookups come first: zip centroids join the
sellers and customers, and customers the orders, while rows are narrow. The
three order-keyed lookups (orders, payments, reviews) come last and are joined
consecutively on ``order_id``: the item side is shuffled once and the roll-ups,
already hash-partitioned by ``order_id`` from their own aggregation, line up
with it. Small lookups (products, sellers, zip
centroids) become broadcast joins through adaptive execution once their real
size is known; the 45-row category translation is broadcast outright.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.raw import RawTables

UNIFIED_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "product_category_name_english", "seller_zip_code_prefix", "seller_city", "seller_state",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "payment_value_total", "payment_installments_max", "payment_type_principal",
    "review_score", "review_comment_message", "customer_lat", "customer_lng", "seller_lat", "seller_lng",
]

# The lookups of the integration, in audit order.
AUDIT_STEPS = [
    "orders", "products", "translation", "sellers", "customers",
    "payments", "reviews", "customer_geo", "seller_geo",
]


def payment_rollup(payments: DataFrame) -> DataFrame:
    """One row per order: total value, largest instalment count, main type.

    The main type is the most frequent non-null type; ties go to the smallest
    value (``mode`` with ``deterministic``). Repeated rows count every time.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value_total"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.mode("payment_type", deterministic=True).alias("payment_type_principal"),
        F.count(F.lit(1)).alias("n_payments"),
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Per order, the latest non-null score and the latest non-null message.

    Reviews are ordered by creation date (null dates last) then review id.
    Each column is chosen on its own: ``max_by`` skips rows whose ordering key
    is null, so the key is nulled where the value is null.
    """
    order_key = F.struct(
        F.col("review_creation_date").isNull().alias("undated"),
        F.col("review_creation_date").alias("created"),
        F.col("review_id").alias("review_id"),
    )

    def latest(value: str):
        return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_key))

    return reviews.groupBy("order_id").agg(
        latest("review_score").alias("review_score"),
        latest("review_comment_message").alias("review_comment_message"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinate and number of points per zip code prefix."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _lookup(df: DataFrame, step: str, key: str, audit: bool) -> DataFrame:
    """Tag a lookup side with a match flag and, for audits, its key multiplicity."""
    df = df.withColumn(f"_hit_{step}", F.lit(True))
    if audit:
        df = df.withColumn(f"_mult_{step}", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return df


def unify(raw: RawTables, audit: bool = False) -> DataFrame:
    """Left-join every source onto the order items, keeping the item grain.

    With ``audit`` the result also carries, per lookup step, ``_hit_<step>``
    (true when the lookup matched) and ``_mult_<step>`` (rows of the lookup
    sharing the key), which :func:`integration_audit` turns into row counts.
    """
    orders = _lookup(raw.shop_orders, "orders", "order_id", audit)
    payments = _lookup(payment_rollup(raw.order_payments).drop("n_payments"), "payments", "order_id", audit)
    reviews = _lookup(latest_review_per_order(raw.order_reviews), "reviews", "order_id", audit)

    translation = _lookup(F.broadcast(raw.category_translation), "translation", "product_category_name", audit)
    products = _lookup(raw.products, "products", "product_id", audit).join(
        translation, "product_category_name", "left"
    )
    sellers = _lookup(raw.sellers, "sellers", "seller_id", audit)
    customers = _lookup(raw.customers, "customers", "customer_id", audit)

    centroids = zip_centroids(raw.geolocation).drop("n_rows")
    customer_geo = _lookup(
        centroids.select(
            F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
            F.col("lat").alias("customer_lat"),
            F.col("lng").alias("customer_lng"),
        ),
        "customer_geo", "customer_zip_code_prefix", audit,
    )
    seller_geo = _lookup(
        centroids.select(
            F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
            F.col("lat").alias("seller_lat"),
            F.col("lng").alias("seller_lng"),
        ),
        "seller_geo", "seller_zip_code_prefix", audit,
    )

    buyers = orders.join(customers.join(customer_geo, "customer_zip_code_prefix", "left"), "customer_id", "left")
    df = (
        raw.order_items.join(products, "product_id", "left")
        .join(sellers.join(seller_geo, "seller_zip_code_prefix", "left"), "seller_id", "left")
        .join(buyers, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    extra = [c for c in df.columns if c.startswith("_hit_") or c.startswith("_mult_")] if audit else []
    return df.select(*UNIFIED_COLUMNS, *extra)


def integration_audit(unified_with_flags: DataFrame) -> DataFrame:
    """Row counts before/after each lookup and rows the lookup left unmatched.

    With key multiplicities m_j carried on every result row, the rows after
    step i equal the sum over result rows of 1 / prod(m_j, j > i): one pass
    over the audited table gives every step's count. When every lookup key is
    unique all counts equal the item rows.
    """
    df = unified_with_flags
    hit = {s: F.coalesce(F.col(f"_hit_{s}"), F.lit(False)) for s in AUDIT_STEPS}
    mult = {s: F.coalesce(F.col(f"_mult_{s}"), F.lit(1)).cast("double") for s in AUDIT_STEPS}
    unmatched = {s: ~hit[s] for s in AUDIT_STEPS}
    unmatched["translation"] = hit["products"] & ~hit["translation"]

    aggs = [F.count(F.lit(1)).alias("rows_final")]
    for i, step in enumerate(AUDIT_STEPS):
        later = [mult[s] for s in AUDIT_STEPS[i + 1:]]
        weight = F.lit(1.0)
        for m in later:
            weight = weight / m
        aggs.append(F.sum(weight).alias(f"after_{i}"))
        before = weight * mult[step]
        aggs.append(F.sum(before).alias(f"before_{i}"))
        aggs.append(F.count_if(unmatched[step]).alias(f"unmatched_{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("step_no"),
            F.lit(step).alias("step"),
            F.round(F.coalesce(F.col(f"before_{i}"), F.lit(0.0))).cast("long").alias("rows_before"),
            F.round(F.coalesce(F.col(f"after_{i}"), F.lit(0.0))).cast("long").alias("rows_after"),
            F.col(f"unmatched_{i}").cast("long").alias("unmatched"),
        )
        for i, step in enumerate(AUDIT_STEPS)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
