"""Descriptive reports over the item feature table.

Each function takes (spark, data_dir) and returns a DataFrame; the feature
table comes from the reusable feature stage. Rankings and running totals are
computed on small aggregates (one row per category, seller, state, month),
never over raw rows, so the only wide shuffles are the grouped aggregations
themselves, which Spark combines map-side. Each report has DuckDB reference
SQL beside it, written against the raw sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import profile
from vitrine.plans.pipeline import ITEM_FEATURES_SQL, item_features

DESCRIBED_COLUMNS = [
    "price", "freight_value", "payment_value_total", "product_weight_g", "tiempo_entrega_dias",
    "dias_vs_estimado", "flete_ratio", "distancia_km", "volumen_cm3", "review_score", "items_por_pedido",
]
COUNTED_COLUMNS = [
    "order_status", "payment_type_principal", "customer_state", "review_score", "items_por_pedido",
    "envio_demorado", "region_sudeste",
]
OPTION_COLUMNS = ["product_category_name_english", "region_sudeste", "payment_type_principal", "customer_state"]
CORRELATED_COLUMNS = [
    "distancia_km", "tiempo_entrega_dias", "dias_vs_estimado", "freight_value", "price", "flete_ratio",
    "product_weight_g", "volumen_cm3", "review_score",
]
QUANTILE_COLUMNS = ["price", "flete_ratio", "tiempo_entrega_dias"]
QUANTILE_LEVELS = [0.5, 0.9, 0.95, 0.99]
HISTOGRAM_COLUMNS = ["tiempo_entrega_dias", "dias_vs_estimado"]


def _orders() -> F.Column:
    return F.count_distinct("order_id").cast("long")


def _late_pct() -> F.Column:
    return F.avg("envio_demorado") * 100.0


def ranked(df: DataFrame, order: list, n: int | None = None, name: str = "rank") -> DataFrame:
    """Rank the rows of a small aggregate; keep the first n."""
    out = df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out.filter(F.col(name) <= n) if n is not None else out


def with_min_support(df: DataFrame, column: str, minimum: int) -> DataFrame:
    """Rows with column >= minimum; all rows when none qualifies."""
    enough = df.where(F.col(column) >= minimum)
    return df if enough.isEmpty() else enough


# -- profiling ----------------------------------------------------------------

def feature_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_report(item_features(spark, data_dir))


def describe_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(item_features(spark, data_dir), DESCRIBED_COLUMNS)


DESCRIBE_NUMERIC_FEATURES_SQL = ITEM_FEATURES_SQL + """
SELECT column_name, count(x) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (UNPIVOT (SELECT CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value,
                      CAST(payment_value_total AS DOUBLE) AS payment_value_total,
                      CAST(product_weight_g AS DOUBLE) AS product_weight_g,
                      CAST(tiempo_entrega_dias AS DOUBLE) AS tiempo_entrega_dias,
                      CAST(dias_vs_estimado AS DOUBLE) AS dias_vs_estimado, CAST(flete_ratio AS DOUBLE) AS flete_ratio,
                      CAST(distancia_km AS DOUBLE) AS distancia_km, CAST(volumen_cm3 AS DOUBLE) AS volumen_cm3,
                      CAST(review_score AS DOUBLE) AS review_score, CAST(items_por_pedido AS DOUBLE) AS items_por_pedido
               FROM features)
      ON COLUMNS(*) INTO NAME column_name VALUE x)
GROUP BY column_name
"""


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(item_features(spark, data_dir), COUNTED_COLUMNS)


CATEGORICAL_VALUE_COUNTS_SQL = ITEM_FEATURES_SQL + """, longform AS (
    SELECT column_name, value FROM (
        SELECT order_status, payment_type_principal, customer_state,
               CAST(review_score AS VARCHAR) AS review_score, CAST(items_por_pedido AS VARCHAR) AS items_por_pedido,
               CASE WHEN envio_demorado = floor(envio_demorado) THEN CAST(CAST(envio_demorado AS BIGINT) AS VARCHAR)
                    ELSE CAST(envio_demorado AS VARCHAR) END AS envio_demorado,
               region_sudeste
        FROM features) UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_status, payment_type_principal,
            customer_state, review_score, items_por_pedido, envio_demorado, region_sudeste))
), counted AS (
    SELECT column_name, value, count(*) AS count FROM longform GROUP BY column_name, value
)
SELECT column_name, value, count,
       CASE WHEN value IS NOT NULL
            THEN 100e0 * count / sum(CASE WHEN value IS NOT NULL THEN count END) OVER (PARTITION BY column_name) END AS pct
FROM counted
"""


def price_freight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    long = profile.unpivot(item_features(spark, data_dir), QUANTILE_COLUMNS)
    return profile.exact_quantiles(long, QUANTILE_LEVELS)


PRICE_FREIGHT_QUANTILES_SQL = ITEM_FEATURES_SQL + """, longform AS (
    SELECT column_name, x FROM (UNPIVOT (SELECT CAST(price AS DOUBLE) AS price, CAST(flete_ratio AS DOUBLE) AS flete_ratio,
                                                CAST(tiempo_entrega_dias AS DOUBLE) AS tiempo_entrega_dias FROM features)
                                ON COLUMNS(*) INTO NAME column_name VALUE x)
)
SELECT column_name, unnest([0.5e0, 0.9e0, 0.95e0, 0.99e0]) AS p,
       unnest(quantile_cont(x, [0.5e0, 0.9e0, 0.95e0, 0.99e0])) AS value
FROM longform GROUP BY column_name
"""


def logistics_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pairwise_correlations(item_features(spark, data_dir), CORRELATED_COLUMNS)


def delivery_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(item_features(spark, data_dir), HISTOGRAM_COLUMNS, bins=40)


DELIVERY_DAYS_HISTOGRAM_SQL = ITEM_FEATURES_SQL + """, longform AS (
    SELECT column_name, x FROM (UNPIVOT (SELECT CAST(tiempo_entrega_dias AS DOUBLE) AS tiempo_entrega_dias,
                                                CAST(dias_vs_estimado AS DOUBLE) AS dias_vs_estimado FROM features)
                                ON COLUMNS(*) INTO NAME column_name VALUE x)
), bounds AS (
    SELECT column_name, min(x) AS mn, max(x) AS mx FROM longform GROUP BY column_name
), binned AS (
    SELECT l.column_name,
           CASE WHEN b.mx = b.mn THEN 0
                ELSE CAST(least(39, floor((l.x - b.mn) / ((b.mx - b.mn) / 40e0))) AS INTEGER) END AS bin
    FROM longform l JOIN bounds b USING (column_name)
), counts AS (
    SELECT column_name, bin, count(*) AS n FROM binned GROUP BY column_name, bin
)
SELECT b.column_name, CAST(r.bin AS INTEGER) AS bin,
       b.mn + r.bin * ((b.mx - b.mn) / 40e0) AS lower, b.mn + (r.bin + 1) * ((b.mx - b.mn) / 40e0) AS upper,
       coalesce(c.n, 0) AS count
FROM bounds b CROSS JOIN range(40) r(bin)
LEFT JOIN counts c ON c.column_name = b.column_name AND c.bin = r.bin
"""


# -- headline figures ---------------------------------------------------------

def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_features(spark, data_dir).groupBy("mes_compra").agg(_orders().alias("orders"))


ORDERS_PER_MONTH_SQL = ITEM_FEATURES_SQL + """
SELECT mes_compra, count(DISTINCT order_id) AS orders FROM features GROUP BY mes_compra
"""


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_features(spark, data_dir).agg(
        _orders().alias("total_orders"),
        F.count(F.lit(1)).cast("long").alias("total_items"),
        _late_pct().alias("late_pct"),
        F.avg("review_score").alias("mean_review_score"),
        F.avg("price").alias("mean_price"),
        F.sum("price").alias("revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


KPI_OVERVIEW_SQL = ITEM_FEATURES_SQL + """
SELECT count(DISTINCT order_id) AS total_orders, count(*) AS total_items, 100e0 * avg(envio_demorado) AS late_pct,
       avg(review_score) AS mean_review_score, avg(price) AS mean_price, sum(price) AS revenue,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM features
"""


def top_states_label(spark: SparkSession, data_dir: str) -> DataFrame:
    per_state = item_features(spark, data_dir).where(F.col("customer_state").isNotNull()).groupBy(
        "customer_state"
    ).agg(F.count(F.lit(1)).alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("customer_state").alias("s"))))
    return per_state.agg(
        F.array_join(F.transform(F.slice(ordered, 1, 5), lambda e: e["s"]), ", ").alias("top_states"),
        F.count(F.lit(1)).cast("long").alias("n_states"),
    )


TOP_STATES_LABEL_SQL = ITEM_FEATURES_SQL + """, per_state AS (
    SELECT customer_state, count(*) AS n FROM features WHERE customer_state IS NOT NULL GROUP BY customer_state
)
SELECT string_agg(customer_state, ', ' ORDER BY n DESC, customer_state) FILTER (WHERE rk <= 5) AS top_states,
       count(*) AS n_states
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, customer_state) AS rk FROM per_state)
"""


def categorical_options(spark: SparkSession, data_dir: str) -> DataFrame:
    df = item_features(spark, data_dir)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in OPTION_COLUMNS])).alias("kv")
    ).select("kv.*").where(F.col("value").isNotNull()).distinct()
    return long.select(
        "column_name",
        F.row_number().over(Window.partitionBy("column_name").orderBy("value")).cast("int").alias("position"),
        "value",
    )


CATEGORICAL_OPTIONS_SQL = ITEM_FEATURES_SQL + """, longform AS (
    SELECT DISTINCT column_name, value FROM (UNPIVOT (SELECT product_category_name_english, region_sudeste,
                                                      payment_type_principal, customer_state FROM features)
                                             ON COLUMNS(*) INTO NAME column_name VALUE value)
    WHERE value IS NOT NULL
)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") AS INTEGER) AS position, value
FROM longform
"""


# -- logistics by category, seller, state and region ---------------------------

def _delivery_profile(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        _orders().alias("pedidos"),
        F.avg("tiempo_entrega_dias").alias("tiempo_entrega_promedio"),
        _late_pct().alias("pct_demorado"),
    )


def category_lateness_top10(spark: SparkSession, data_dir: str, min_orders: int = 30) -> DataFrame:
    prof = with_min_support(_delivery_profile(item_features(spark, data_dir), "product_category_name_english"),
                            "pedidos", min_orders)
    top = ranked(prof, [F.col("pct_demorado").desc_nulls_last(), F.col("product_category_name_english")], 10)
    return top.select(
        "rank", "product_category_name_english", "pedidos",
        F.round("tiempo_entrega_promedio", 1).alias("tiempo_entrega_promedio"),
        F.round("pct_demorado", 1).alias("pct_demorado"),
    )


CATEGORY_LATENESS_TOP10_SQL = ITEM_FEATURES_SQL + """, prof AS (
    SELECT product_category_name_english, count(DISTINCT order_id) AS pedidos,
           avg(tiempo_entrega_dias) AS t, 100e0 * avg(envio_demorado) AS pct
    FROM features GROUP BY product_category_name_english
), kept AS (
    SELECT * FROM prof WHERE pedidos >= 30 OR (SELECT max(pedidos) FROM prof) < 30
)
SELECT CAST(rk AS INTEGER) AS rank, product_category_name_english, pedidos, round(t, 1) AS tiempo_entrega_promedio,
       round(pct, 1) AS pct_demorado
FROM (SELECT *, row_number() OVER (ORDER BY pct DESC NULLS LAST, product_category_name_english) AS rk FROM kept)
WHERE rk <= 10
"""


def seller_volume_and_lateness(spark: SparkSession, data_dir: str, min_orders: int = 20) -> DataFrame:
    prof = with_min_support(_delivery_profile(item_features(spark, data_dir), "seller_id"), "pedidos", min_orders)
    volume = ranked(prof, [F.col("pedidos").desc(), F.col("seller_id")], 10).withColumn("ranking", F.lit("volume"))
    late = ranked(prof, [F.col("pct_demorado").desc_nulls_last(), F.col("seller_id")], 10).withColumn(
        "ranking", F.lit("late"))
    return volume.unionByName(late).select(
        "ranking", "rank", "seller_id", "pedidos",
        F.round("tiempo_entrega_promedio", 1).alias("tiempo_entrega_promedio"),
        F.round("pct_demorado", 1).alias("pct_demorado"),
    )


SELLER_VOLUME_AND_LATENESS_SQL = ITEM_FEATURES_SQL + """, prof AS (
    SELECT seller_id, count(DISTINCT order_id) AS pedidos, avg(tiempo_entrega_dias) AS t,
           100e0 * avg(envio_demorado) AS pct
    FROM features GROUP BY seller_id
), kept AS (
    SELECT * FROM prof WHERE pedidos >= 20 OR (SELECT max(pedidos) FROM prof) < 20
), ranked AS (
    SELECT 'volume' AS ranking, row_number() OVER (ORDER BY pedidos DESC, seller_id) AS rk, * FROM kept
    UNION ALL
    SELECT 'late' AS ranking, row_number() OVER (ORDER BY pct DESC NULLS LAST, seller_id) AS rk, * FROM kept
)
SELECT ranking, CAST(rk AS INTEGER) AS rank, seller_id, pedidos, round(t, 1) AS tiempo_entrega_promedio,
       round(pct, 1) AS pct_demorado
FROM ranked WHERE rk <= 10
"""


def delivery_promise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller state and purchase month: orders delivered within the estimate, and the estimate's mean error in days.

    An order counts once per state of its sellers; the error is negative for parcels that come early.
    """
    delivered = item_features(spark, data_dir).where("envio_demorado is not null")
    orders = delivered.groupBy("seller_state", "mes_compra", "order_id").agg(
        F.max("envio_demorado").alias("late"), F.max("dias_vs_estimado").alias("error"))
    return orders.groupBy("seller_state", "mes_compra").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.avg((F.col("late") == 0).cast("double")) * 100.0).alias("pct_within_estimate"),
        F.avg("error").alias("mean_error_days"),
    )


DELIVERY_PROMISE_ACCURACY_SQL = ITEM_FEATURES_SQL + """, orders AS (
    SELECT DISTINCT seller_state, mes_compra, order_id, envio_demorado, dias_vs_estimado
    FROM features WHERE envio_demorado IS NOT NULL
)
SELECT seller_state, mes_compra, count(*) AS orders,
       100e0 * count(*) FILTER (envio_demorado = 0) / count(*) AS pct_within_estimate,
       avg(dias_vs_estimado) AS mean_error_days
FROM orders GROUP BY seller_state, mes_compra
"""


def state_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_features(spark, data_dir).groupBy("customer_state").agg(
        _orders().alias("pedidos"),
        F.round(F.avg("tiempo_entrega_dias"), 1).alias("tiempo_entrega_promedio"),
        (F.round(F.avg("envio_demorado"), 2) * 100.0).alias("pct_demorado"),
    )


STATE_DELIVERY_PROFILE_SQL = ITEM_FEATURES_SQL + """
SELECT customer_state, count(DISTINCT order_id) AS pedidos, round(avg(tiempo_entrega_dias), 1) AS tiempo_entrega_promedio,
       round(avg(envio_demorado), 2) * 100e0 AS pct_demorado
FROM features GROUP BY customer_state
"""


def region_delivery_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_features(spark, data_dir).groupBy("region_sudeste").agg(
        _orders().alias("pedidos"),
        F.round(F.avg("tiempo_entrega_dias"), 1).alias("tiempo_entrega_promedio"),
        F.percentile(F.col("tiempo_entrega_dias").cast("double"), 0.5).alias("tiempo_entrega_mediana"),
        (F.round(F.avg("envio_demorado"), 2) * 100.0).alias("pct_demorado"),
    )


REGION_DELIVERY_COMPARISON_SQL = ITEM_FEATURES_SQL + """
SELECT region_sudeste, count(DISTINCT order_id) AS pedidos, round(avg(tiempo_entrega_dias), 1) AS tiempo_entrega_promedio,
       quantile_cont(tiempo_entrega_dias, 0.5) AS tiempo_entrega_mediana,
       round(avg(envio_demorado), 2) * 100e0 AS pct_demorado
FROM features GROUP BY region_sudeste
"""


def category_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    rev = item_features(spark, data_dir).groupBy("product_category_name_english").agg(F.sum("price").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("product_category_name_english")]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("revenue").over(Window.partitionBy())
    return rev.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_category_name_english", "revenue",
        (F.col("revenue") * 100.0 / total).alias("share_pct"),
        F.sum("revenue").over(running).alias("cum_revenue"),
        (F.sum("revenue").over(running) * 100.0 / total).alias("cum_pct"),
    )


CATEGORY_REVENUE_PARETO_SQL = ITEM_FEATURES_SQL + """, cat_rev AS (
    SELECT product_category_name_english, sum(price) AS revenue FROM features GROUP BY product_category_name_english
)
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, product_category_name_english, revenue,
       100e0 * revenue / sum(revenue) OVER () AS share_pct,
       sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue,
       100e0 * sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(revenue) OVER () AS cum_pct
FROM cat_rev WINDOW w AS (ORDER BY revenue DESC NULLS LAST, product_category_name_english)
"""


def top_categories_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    per_cat = item_features(spark, data_dir).groupBy("product_category_name_english").agg(_orders().alias("orders"))
    top = ranked(per_cat, [F.col("orders").desc(), F.col("product_category_name_english")], 10)
    return top.select("rank", "product_category_name_english", "orders")


TOP_CATEGORIES_BY_ORDERS_SQL = ITEM_FEATURES_SQL + """
SELECT CAST(rk AS INTEGER) AS rank, product_category_name_english, orders FROM (
    SELECT product_category_name_english, count(DISTINCT order_id) AS orders,
           row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, product_category_name_english) AS rk
    FROM features GROUP BY product_category_name_english) WHERE rk <= 10
"""


def score_by_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    df = item_features(spark, data_dir).where(F.col("envio_demorado").isNotNull() & F.col("review_score").isNotNull())
    return df.groupBy("envio_demorado").agg(
        F.avg("review_score").alias("mean_score"),
        F.percentile(F.col("review_score").cast("double"), 0.5).alias("median_score"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )


SCORE_BY_DELIVERY_STATUS_SQL = ITEM_FEATURES_SQL + """
SELECT envio_demorado, avg(review_score) AS mean_score, quantile_cont(review_score, 0.5) AS median_score,
       count(*) AS n_rows
FROM features WHERE envio_demorado IS NOT NULL AND review_score IS NOT NULL GROUP BY envio_demorado
"""


def _rows_of_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item rows of the ten categories that have most."""
    df = item_features(spark, data_dir)
    per_cat = df.groupBy("product_category_name_english").agg(F.count(F.lit(1)).alias("n_rows"))
    top = ranked(per_cat, [F.col("n_rows").desc(), F.col("product_category_name_english")], 10).select(
        "product_category_name_english")
    # at most ten keys: a broadcast semi join restricts the rows without a shuffle
    return df.join(F.broadcast(top), "product_category_name_english", "left_semi")


def delivery_days_box_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(_rows_of_top_categories(spark, data_dir), "product_category_name_english", "tiempo_entrega_dias")


def price_box_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price ranges of the ten largest categories, from the cheapest to the dearest."""
    boxes = profile.box_stats(_rows_of_top_categories(spark, data_dir), "product_category_name_english", "price")
    placed = ranked(boxes, [F.col("median"), F.col("product_category_name_english")], name="position")
    return placed.select(F.col("position").cast("int"), *boxes.columns)


DELIVERY_DAYS_BOX_TOP_CATEGORIES_SQL = ITEM_FEATURES_SQL + """, top AS (
    SELECT product_category_name_english FROM features GROUP BY 1
    ORDER BY count(*) DESC, product_category_name_english LIMIT 10
), vals AS (
    SELECT product_category_name_english AS g, CAST(tiempo_entrega_dias AS DOUBLE) AS x
    FROM features WHERE product_category_name_english IN (SELECT * FROM top) AND tiempo_entrega_dias IS NOT NULL
), q AS (
    SELECT g, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, count(*) AS n
    FROM vals GROUP BY g
)
SELECT q.g AS product_category_name_english, q1, median, q3,
       min(x) FILTER (WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE NOT (x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS n_outliers, n
FROM vals JOIN q USING (g) GROUP BY q.g, q1, median, q3, n
"""


PRICE_BOX_TOP_CATEGORIES_SQL = DELIVERY_DAYS_BOX_TOP_CATEGORIES_SQL.replace("tiempo_entrega_dias", "price").replace(
    "SELECT q.g AS", "SELECT CAST(row_number() OVER (ORDER BY median, q.g) AS INTEGER) AS position, q.g AS")


def price_by_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    df = item_features(spark, data_dir).where(F.col("payment_installments_max").isNotNull())
    return df.groupBy("payment_installments_max").agg(
        F.avg("price").alias("mean_price"), F.count(F.lit(1)).cast("long").alias("n_items")
    )


PRICE_BY_INSTALLMENTS_SQL = ITEM_FEATURES_SQL + """
SELECT payment_installments_max, avg(price) AS mean_price, count(*) AS n_items
FROM features WHERE payment_installments_max IS NOT NULL GROUP BY payment_installments_max
"""


def score_lateness_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    df = item_features(spark, data_dir).where(F.col("review_score").isNotNull() & F.col("envio_demorado").isNotNull())
    counts = df.groupBy("review_score", "envio_demorado").agg(F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(s, f) for s in range(1, 6) for f in (0.0, 1.0)],
                                  "review_score int, envio_demorado double")
    full = cells.join(counts, ["review_score", "envio_demorado"], "left").withColumn(
        "count", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    by_score = F.sum("count").over(Window.partitionBy("review_score"))
    by_flag = F.sum("count").over(Window.partitionBy("envio_demorado"))
    return full.select(
        "review_score", "envio_demorado", "count",
        F.try_divide(F.col("count") * 100.0, F.nullif(by_score, F.lit(0))).alias("row_pct"),
        F.try_divide(F.col("count") * 100.0, F.nullif(by_flag, F.lit(0))).alias("col_pct"),
    )


SCORE_LATENESS_CROSSTAB_SQL = ITEM_FEATURES_SQL + """, counts AS (
    SELECT review_score, envio_demorado, count(*) AS n FROM features
    WHERE review_score IS NOT NULL AND envio_demorado IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT CAST(s AS INTEGER) AS review_score, f AS envio_demorado, coalesce(n, 0) AS count
    FROM range(1, 6) t(s) CROSS JOIN (VALUES (0e0), (1e0)) v(f)
    LEFT JOIN counts c ON c.review_score = t.s AND c.envio_demorado = v.f
)
SELECT review_score, envio_demorado, count,
       100e0 * count / nullif(sum(count) OVER (PARTITION BY review_score), 0) AS row_pct,
       100e0 * count / nullif(sum(count) OVER (PARTITION BY envio_demorado), 0) AS col_pct
FROM cells
"""


def orders_by_month_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_features(spark, data_dir).groupBy("mes_compra", "region_sudeste").agg(
        _orders().alias("orders"),
        F.sum("price").alias("revenue"),
        _late_pct().alias("late_pct"),
        F.avg("review_score").alias("mean_score"),
    )


ORDERS_BY_MONTH_AND_REGION_SQL = ITEM_FEATURES_SQL + """
SELECT mes_compra, region_sudeste, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
       100e0 * avg(envio_demorado) AS late_pct, avg(review_score) AS mean_score
FROM features GROUP BY mes_compra, region_sudeste
"""


def state_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_features(spark, data_dir).groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        _orders().alias("orders"),
        F.avg("distancia_km").alias("mean_distance_km"),
        F.avg("tiempo_entrega_dias").alias("mean_delivery_days"),
        _late_pct().alias("late_pct"),
    ).withColumn("same_state", F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False)))


STATE_PAIR_FLOWS_SQL = ITEM_FEATURES_SQL + """
SELECT seller_state, customer_state, count(*) AS items, count(DISTINCT order_id) AS orders,
       avg(distancia_km) AS mean_distance_km, avg(tiempo_entrega_dias) AS mean_delivery_days,
       100e0 * avg(envio_demorado) AS late_pct, coalesce(seller_state = customer_state, false) AS same_state
FROM features GROUP BY seller_state, customer_state
"""


def local_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each state buys from its own sellers in each category, and how much faster that arrives."""
    df = item_features(spark, data_dir).withColumn("local", F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False)))
    days = F.col("tiempo_entrega_dias")
    return df.groupBy("customer_state", "product_category_name_english").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct(F.when(F.col("local"), F.col("seller_id"))).alias("local_sellers"),
        (F.count_if("local") * 100.0 / F.count(F.lit(1))).alias("pct_local"),
        F.avg(F.when(F.col("local"), days)).alias("days_local"),
        F.avg(F.when(~F.col("local"), days)).alias("days_remote"),
    )


LOCAL_SUPPLY_GAP_SQL = ITEM_FEATURES_SQL + """, marked AS (
    SELECT *, coalesce(seller_state = customer_state, false) AS local FROM features
)
SELECT customer_state, product_category_name_english, count(*) AS items, count(DISTINCT seller_id) FILTER (WHERE local) AS local_sellers,
       100e0 * count(*) FILTER (WHERE local) / count(*) AS pct_local, avg(tiempo_entrega_dias) FILTER (WHERE local) AS days_local,
       avg(tiempo_entrega_dias) FILTER (WHERE NOT local) AS days_remote
FROM marked GROUP BY ALL
"""


def ticket_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    per_state = item_features(spark, data_dir).where(F.col("customer_state").isNotNull()).groupBy(
        "customer_state").agg(
        F.avg("price").alias("mean_price"), F.count(F.lit(1)).cast("long").alias("n_items"), _orders().alias("orders"))
    top = ranked(per_state, [F.col("mean_price").desc_nulls_last(), F.col("customer_state")], 10)
    return top.select("rank", "customer_state", "mean_price", "n_items", "orders")


TICKET_BY_STATE_SQL = ITEM_FEATURES_SQL + """
SELECT CAST(rk AS INTEGER) AS rank, customer_state, mean_price, n_items, orders FROM (
    SELECT customer_state, avg(price) AS mean_price, count(*) AS n_items, count(DISTINCT order_id) AS orders,
           row_number() OVER (ORDER BY avg(price) DESC NULLS LAST, customer_state) AS rk
    FROM features WHERE customer_state IS NOT NULL GROUP BY customer_state) WHERE rk <= 10
"""

LOGISTICS_CORRELATION_MATRIX_SQL = ITEM_FEATURES_SQL + """, cols AS (
    SELECT * FROM (VALUES ('distancia_km'), ('tiempo_entrega_dias'), ('dias_vs_estimado'), ('freight_value'),
                          ('price'), ('flete_ratio'), ('product_weight_g'), ('volumen_cm3'), ('review_score')) v(name)
), longform AS (
    SELECT row_number() OVER () AS rid, * FROM (
        SELECT CAST(distancia_km AS DOUBLE) AS distancia_km, CAST(tiempo_entrega_dias AS DOUBLE) AS tiempo_entrega_dias,
               CAST(dias_vs_estimado AS DOUBLE) AS dias_vs_estimado, CAST(freight_value AS DOUBLE) AS freight_value,
               CAST(price AS DOUBLE) AS price, CAST(flete_ratio AS DOUBLE) AS flete_ratio,
               CAST(product_weight_g AS DOUBLE) AS product_weight_g, CAST(volumen_cm3 AS DOUBLE) AS volumen_cm3,
               CAST(review_score AS DOUBLE) AS review_score FROM features)
), cells AS (
    SELECT rid, name, x FROM longform UNPIVOT INCLUDE NULLS (x FOR name IN (distancia_km, tiempo_entrega_dias,
        dias_vs_estimado, freight_value, price, flete_ratio, product_weight_g, volumen_cm3, review_score))
), pairs AS (
    SELECT a.name AS x, b.name AS y, a.x AS xa, b.x AS xb FROM cells a JOIN cells b ON a.rid = b.rid AND a.name <> b.name
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
)
SELECT c1.name AS x, c2.name AS y,
       CASE WHEN count(xa) >= 2 THEN greatest(-1e0, least(1e0, covar_pop(xa, xb) / nullif(stddev_pop(xa) * stddev_pop(xb), 0))) END AS r,
       count(xa) AS n
FROM cols c1 JOIN cols c2 ON c1.name <> c2.name
LEFT JOIN pairs p ON p.x = c1.name AND p.y = c2.name
GROUP BY c1.name, c2.name
"""
