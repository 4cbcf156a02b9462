"""The batch job from raw sources to the item-grain feature table.

Three stages, each written once as Parquet and read back by later steps:

    unified  - every source left-joined onto the order items (with audit flags)
    cleaned  - exact repeats dropped, fills, impossible coordinates nulled
    features - nine derived columns

Stages are reused when complete and rebuilt when missing or incomplete (see
:mod:`vitrine.sources.stages`); every analysis reads the feature stage, so the
nine-way integration runs once per input version, not once per report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import integrate
from vitrine.operators.features import add_features, clean, cleaning_audit
from vitrine.operators.integrate import UNIFIED_COLUMNS
from vitrine.session import prepare
from vitrine.sources.raw import read_raw_tables, read_source, source_path
from vitrine.sources.schemas import SOURCES
from vitrine.sources.stages import StageStore, stage_key


def _resolved_paths(store: StageStore, data_dir: str) -> list[str]:
    paths = []
    for name in SOURCES:
        for fmt in ("parquet", "csv"):
            path = source_path(data_dir, name, fmt)
            if store.exists(path):
                paths.append(path)
                break
        else:
            raise FileNotFoundError(f"missing source '{name}' under {data_dir}")
    return paths


@dataclass
class FeaturePipeline:
    """Stage-aware feature build over one data folder."""

    spark: SparkSession
    data_dir: str
    stage_root: str | None = None
    verbose: bool = False
    log: list[str] = field(default_factory=list)

    def __post_init__(self):
        prepare(self.spark)
        self.store = StageStore(self.spark, self.stage_root)

    def _say(self, message: str) -> None:
        self.log.append(message)
        if self.verbose:
            print(message)

    def run(self, force: bool = False) -> dict[str, DataFrame]:
        """Build or reuse the three stages; returns them read back from storage."""
        input_key = self.store.fingerprint(_resolved_paths(self.store, self.data_dir), salt="unified")
        rebuild = force

        def build_unified():
            raw = read_raw_tables(self.spark, self.data_dir)
            return integrate.unify(raw, audit=True)

        unified, u_path, built = self.store.materialise("unified", input_key, build_unified, force=rebuild)
        rebuild = rebuild or built
        self._say(f"unified: {'built' if built else 'reused'} {u_path}")
        if built:
            self._check_grain(unified)

        unified_plain = unified.select(*UNIFIED_COLUMNS)
        cleaned, c_path, built = self.store.materialise(
            "cleaned", stage_key("cleaned", u_path), lambda: clean(unified_plain), force=rebuild
        )
        rebuild = rebuild or built
        self._say(f"cleaned: {'built' if built else 'reused'} {c_path}")

        features, f_path, built = self.store.materialise(
            "features", stage_key("features", c_path), lambda: add_features(cleaned), force=rebuild
        )
        self._say(f"features: {'built' if built else 'reused'} {f_path}")
        return {"unified": unified, "cleaned": cleaned, "features": features}

    def _check_grain(self, unified_with_flags: DataFrame) -> None:
        audit = integrate.integration_audit(unified_with_flags).collect()
        items = read_source(self.spark, self.data_dir, "order_items").count()
        for row in audit:
            self._say(f"join {row.step_no} {row.step}: rows {row.rows_before} -> {row.rows_after}, "
                      f"unmatched {row.unmatched}")
            if row.rows_after != items:
                raise AssertionError(f"join '{row.step}' changed the item grain: {items} -> {row.rows_after}")


def _pipeline(spark: SparkSession, data_dir: str, force: bool = False) -> dict[str, DataFrame]:
    return FeaturePipeline(spark, data_dir).run(force=force)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, built on first use and reused while inputs are unchanged."""
    return _pipeline(spark, data_dir)["features"]


def build_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh build of all stages; returns the feature table."""
    pipe = FeaturePipeline(spark, data_dir, verbose=True)
    return pipe.run(force=True)["features"]


def resume_item_features(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Resume the build: reuse complete stages, rebuild the rest and later ones."""
    pipe = FeaturePipeline(spark, data_dir, verbose=True)
    return pipe.run(force=force)["features"]


def unify_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir)["unified"].select(*UNIFIED_COLUMNS)


def clean_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, data_dir)["cleaned"]


def integration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrate.integration_audit(_pipeline(spark, data_dir)["unified"])


def cleaning_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = _pipeline(spark, data_dir)
    return cleaning_audit(stages["unified"].select(*UNIFIED_COLUMNS), stages["cleaned"])


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrate.payment_rollup(read_source(spark, data_dir, "order_payments"))


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrate.latest_review_per_order(read_source(spark, data_dir, "order_reviews"))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrate.zip_centroids(read_source(spark, data_dir, "geolocation"))


def payments_per_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    per_order = read_source(spark, data_dir, "order_payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_order.agg(
        F.min("n").cast("long").alias("min_payments"),
        F.max("n").cast("long").alias("max_payments"),
        F.avg("n").alias("mean_payments"),
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
    )


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item keys (order_id, order_item_id) held by more than one row.

    ``identical`` is true when those rows agree in every column: the group has
    exactly one distinct full row. Grouping by every column first keeps this
    to one shuffle per level with map-side combining.
    """
    items = read_source(spark, data_dir, "order_items")
    distinct_rows = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("order_id", "order_item_id")
        .agg(F.sum("_n").cast("long").alias("n_rows"), (F.count(F.lit(1)) == 1).alias("identical"))
        .filter(F.col("n_rows") > 1)
    )


# Reference SQL (DuckDB dialect) of the three stages, over the raw sources
# registered as views under their names. Reports append their own SELECT to
# ITEM_FEATURES_SQL, whose last CTE is ``features``.
UNIFIED_SQL = """
WITH pay_type_counts AS (
    SELECT order_id, payment_type, count(*) AS n
    FROM order_payments WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type
), pay_type AS (
    SELECT order_id, payment_type AS payment_type_principal FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY n DESC, payment_type) AS rn
        FROM pay_type_counts) WHERE rn = 1
), pay AS (
    SELECT p.order_id, sum(payment_value) AS payment_value_total,
           max(payment_installments) AS payment_installments_max, any_value(t.payment_type_principal) AS payment_type_principal,
           count(*) AS n_payments
    FROM order_payments p LEFT JOIN pay_type t ON p.order_id = t.order_id GROUP BY p.order_id
), rev_score AS (
    SELECT order_id, review_score FROM (
        SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id
            ORDER BY (review_creation_date IS NULL) DESC, review_creation_date DESC, review_id DESC) AS rn
        FROM order_reviews WHERE review_score IS NOT NULL) WHERE rn = 1
), rev_msg AS (
    SELECT order_id, review_comment_message FROM (
        SELECT order_id, review_comment_message, row_number() OVER (PARTITION BY order_id
            ORDER BY (review_creation_date IS NULL) DESC, review_creation_date DESC, review_id DESC) AS rn
        FROM order_reviews WHERE review_comment_message IS NOT NULL) WHERE rn = 1
), rev AS (
    SELECT o.order_id, s.review_score, m.review_comment_message
    FROM (SELECT DISTINCT order_id FROM order_reviews) o
    LEFT JOIN rev_score s ON o.order_id = s.order_id
    LEFT JOIN rev_msg m ON o.order_id = m.order_id
), geo AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng, count(*) AS n_rows
    FROM geolocation GROUP BY geolocation_zip_code_prefix
), unified AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
           o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
           o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
           p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
           t.product_category_name_english, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
           c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
           pay.payment_value_total, pay.payment_installments_max, pay.payment_type_principal,
           rev.review_score, rev.review_comment_message,
           cg.lat AS customer_lat, cg.lng AS customer_lng, sg.lat AS seller_lat, sg.lng AS seller_lng
    FROM order_items i
    LEFT JOIN shop_orders o ON i.order_id = o.order_id
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN customers c ON o.customer_id = c.customer_id
    LEFT JOIN pay ON i.order_id = pay.order_id
    LEFT JOIN rev ON i.order_id = rev.order_id
    LEFT JOIN geo cg ON c.customer_zip_code_prefix = cg.zip_code_prefix
    LEFT JOIN geo sg ON s.seller_zip_code_prefix = sg.zip_code_prefix
)"""

CLEANED_SQL = UNIFIED_SQL + """, dedup AS (
    SELECT DISTINCT * FROM unified
), cleaned AS (
    SELECT order_id, product_id, seller_id, shipping_limit_date, price, freight_value, customer_id, order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date, product_weight_g, product_length_cm,
           product_height_cm, product_width_cm,
           trim(coalesce(product_category_name_english, 'sin_categoria')) AS product_category_name_english,
           seller_city, seller_state, customer_unique_id, customer_city, customer_state,
           payment_value_total, payment_installments_max, payment_type_principal, review_score,
           coalesce(review_comment_message, '') AS review_comment_message,
           CASE WHEN customer_lat BETWEEN -34 AND 6 AND customer_lng BETWEEN -74 AND -32 THEN customer_lat END AS customer_lat,
           CASE WHEN customer_lat BETWEEN -34 AND 6 AND customer_lng BETWEEN -74 AND -32 THEN customer_lng END AS customer_lng,
           CASE WHEN seller_lat BETWEEN -34 AND 6 AND seller_lng BETWEEN -74 AND -32 THEN seller_lat END AS seller_lat,
           CASE WHEN seller_lat BETWEEN -34 AND 6 AND seller_lng BETWEEN -74 AND -32 THEN seller_lng END AS seller_lng,
           CAST(review_comment_message IS NOT NULL AS INTEGER) AS tiene_comentario,
           count(order_item_id) OVER (PARTITION BY order_id) AS items_por_pedido
    FROM dedup
)"""

ITEM_FEATURES_SQL = CLEANED_SQL + """, features AS (
    SELECT *,
        CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS tiempo_entrega_dias,
        CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) AS BIGINT) AS dias_vs_estimado,
        CASE WHEN order_delivered_customer_date IS NULL THEN NULL
             WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1e0 ELSE 0e0 END AS envio_demorado,
        CASE WHEN price IS NULL OR price = 0 THEN NULL ELSE freight_value / price END AS flete_ratio,
        CASE WHEN review_score <= 2 THEN 0 WHEN review_score >= 4 THEN 1 END AS resenia_positiva,
        CASE WHEN customer_state IN ('SP', 'RJ', 'MG', 'ES') THEN 'Sudeste' ELSE 'Resto del país' END AS region_sudeste,
        CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS mes_compra,
        2 * 6371e0 * asin(least(1e0, sqrt(
            pow(sin(radians(seller_lat - customer_lat) / 2), 2)
            + cos(radians(customer_lat)) * cos(radians(seller_lat)) * pow(sin(radians(seller_lng - customer_lng) / 2), 2)
        ))) AS distancia_km,
        product_length_cm * product_height_cm * product_width_cm AS volumen_cm3
    FROM cleaned
)"""

UNIFY_ORDER_ITEMS_SQL = UNIFIED_SQL + " SELECT * FROM unified"
CLEAN_ITEM_TABLE_SQL = CLEANED_SQL + " SELECT * FROM cleaned"
BUILD_ITEM_FEATURES_SQL = ITEM_FEATURES_SQL + " SELECT * FROM features"
PAYMENT_ROLLUP_SQL = UNIFIED_SQL + " SELECT * FROM pay"
LATEST_REVIEW_PER_ORDER_SQL = UNIFIED_SQL + " SELECT * FROM rev"
ZIP_CENTROIDS_SQL = UNIFIED_SQL + " SELECT * FROM geo"
PAYMENTS_PER_ORDER_STATS_SQL = """
SELECT min(n) AS min_payments, max(n) AS max_payments, avg(n) AS mean_payments,
       count(*) AS n_orders, sum(n) AS n_rows
FROM (SELECT order_id, count(*) AS n FROM order_payments GROUP BY order_id)
"""
KEY_UNIQUENESS_CHECK_SQL = """
SELECT order_id, order_item_id, sum(n) AS n_rows, count(*) = 1 AS identical
FROM (SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, count(*) AS n
      FROM order_items GROUP BY ALL)
GROUP BY order_id, order_item_id HAVING sum(n) > 1
"""
