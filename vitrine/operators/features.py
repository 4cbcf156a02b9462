"""Cleaning of the unified item table and the derived feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import (
    floor_days,
    haversine_km,
    in_country_box,
    late_flag,
    region_of_state,
    review_binary,
    safe_ratio,
    trim_space,
)

NO_CATEGORY = "sin_categoria"

CLEAN_DROPPED = [
    "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "order_item_id", "customer_zip_code_prefix", "seller_zip_code_prefix",
]

FEATURE_COLUMNS = [
    "tiempo_entrega_dias", "dias_vs_estimado", "envio_demorado", "flete_ratio", "resenia_positiva",
    "region_sudeste", "mes_compra", "distancia_km", "volumen_cm3",
]


def clean(unified: DataFrame) -> DataFrame:
    """Drop exact repeats, fill category and comment, null impossible points.

    The table is hash-partitioned by ``order_id`` once: that partitioning
    satisfies both the all-column de-duplication (its keys include
    ``order_id``) and the per-order line count, so the step costs one shuffle.
    """
    cols = unified.columns
    df = unified.repartition("order_id").dropDuplicates()
    coords = []
    for role in ("customer", "seller"):
        lat, lng = f"{role}_lat", f"{role}_lng"
        ok = in_country_box(lat, lng)
        coords += [(lat, F.when(ok, F.col(lat))), (lng, F.when(ok, F.col(lng)))]
    replaced = dict(coords)
    replaced["product_category_name_english"] = trim_space(
        F.coalesce(F.col("product_category_name_english"), F.lit(NO_CATEGORY))
    )
    replaced["review_comment_message"] = F.coalesce(F.col("review_comment_message"), F.lit(""))
    out = [replaced.get(c, F.col(c)).alias(c) for c in cols if c not in CLEAN_DROPPED]
    out.append(F.col("review_comment_message").isNotNull().cast("int").alias("tiene_comentario"))
    out.append(F.count("order_item_id").over(Window.partitionBy("order_id")).cast("long").alias("items_por_pedido"))
    return df.select(*out)


def add_features(cleaned: DataFrame) -> DataFrame:
    """The nine derived columns every analysis reads."""
    return cleaned.select(
        "*",
        floor_days("order_purchase_timestamp", "order_delivered_customer_date").alias("tiempo_entrega_dias"),
        floor_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("dias_vs_estimado"),
        late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("envio_demorado"),
        safe_ratio("freight_value", "price").alias("flete_ratio"),
        review_binary("review_score").alias("resenia_positiva"),
        region_of_state("customer_state").alias("region_sudeste"),
        F.date_trunc("month", F.col("order_purchase_timestamp")).alias("mes_compra"),
        haversine_km("customer_lat", "customer_lng", "seller_lat", "seller_lng").alias("distancia_km"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volumen_cm3"),
    )


def _long(wide: DataFrame, measures: list[str]) -> DataFrame:
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in measures])
        ).alias("r")
    ).select("r.*")


def cleaning_audit(unified: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What the cleaning changed, one row per measure.

    Measures on kept rows need the values before filling, so they are taken
    over the distinct unified rows (the rows cleaning keeps), grouped by every
    column with their multiplicity; the others come from the cleaned table.
    The two one-row aggregates are unpivoted and stacked, not joined.
    """
    box_fail = {
        role: F.coalesce(
            F.col(f"{role}_lat").isNotNull()
            & ~(F.col(f"{role}_lat").between(-34.0, 6.0) & F.col(f"{role}_lng").between(-74.0, -32.0)),
            F.lit(False),
        )
        for role in ("customer", "seller")
    }
    distinct_rows = unified.groupBy(*[F.col(c) for c in unified.columns]).agg(F.count(F.lit(1)).alias("_n"))
    before = distinct_rows.agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("duplicate_rows_removed"),
        F.count_if(F.col("product_category_name_english").isNull()).alias("category_filled"),
        F.count_if(F.col("review_comment_message").isNull()).alias("comments_missing"),
        F.count_if(box_fail["customer"]).alias("customer_coords_out_of_range"),
        F.count_if(box_fail["seller"]).alias("seller_coords_out_of_range"),
    )
    after = cleaned.agg(
        F.count_if(F.col("customer_lat").isNull()).alias("customer_coords_null"),
        F.count_if(F.col("seller_lat").isNull()).alias("seller_coords_null"),
        F.count_if(F.col("items_por_pedido") > 1).alias("rows_in_multi_item_orders"),
        F.count_if(F.col("price") == 0).alias("zero_price_rows"),
        F.count(F.lit(1)).alias("rows_out"),
    )
    return _long(before, before.columns).unionByName(_long(after, after.columns))
