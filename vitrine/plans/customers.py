"""How customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.raw import read_source

#: Months in one number of a customer's calendar.
MONTHS = 63


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each month after it.

    A customer's calendar has a bit for each month with a purchase. Calendars
    merge by bitwise or while orders are read, so only one row per customer is
    left, and equal calendars are counted together before months are spread out.
    """
    people = read_source(spark, data_dir, "customers").where("customer_unique_id is not null").select("customer_id", "customer_unique_id")
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    orders = read_source(spark, data_dir, "shop_orders").select("customer_id", month.alias("month")).where("month is not null").join(people, "customer_id")
    first, last = orders.agg(F.min("month"), F.max("month")).first()
    first, last = first or 0, last or 0

    calendars = [f"months_{start}" for start in range(first, last + 1, MONTHS)]
    bits = [F.coalesce(F.bit_or(F.when(F.col("month").between(start, start + MONTHS - 1), F.expr(f"shiftleft(1L, month - {start})"))), F.lit(0)).alias(name)
            for start, name in zip(range(first, last + 1, MONTHS), calendars)]
    alike = orders.groupBy("customer_unique_id").agg(*bits).groupBy(*calendars).agg(F.count(F.lit(1)).alias("n"))
    set_bits = [F.when(F.expr(f"shiftright({calendars[(m - first) // MONTHS]}, {(m - first) % MONTHS}) & 1") == 1, F.lit(m)) for m in range(first, last + 1)]
    bought = alike.select("n", F.array_compact(F.array(*set_bits)).alias("months")).select("n", F.col("months")[0].alias("cohort"), F.explode("months").alias("month"))
    counts = bought.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.sum("n").alias("customers"))

    sizes = counts.where("months_since = 0").select("cohort", F.col("customers").alias("cohort_size"))
    every = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))).alias("months_since"))
    customers = F.coalesce("customers", F.lit(0))
    cohort_month = F.make_timestamp(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return every.join(counts, ["cohort", "months_since"], "left").select(
        cohort_month.alias("cohort_month"), "months_since", "cohort_size", customers.alias("customers"), (customers * 100.0 / F.col("cohort_size")).alias("retention_pct"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS month
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), since AS (
    SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM bought
), counts AS (
    SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(*) AS customers FROM since GROUP BY ALL
), cells AS (
    SELECT cohort_month, customers AS cohort_size,
           unnest(range(datediff('month', cohort_month, (SELECT max(month) FROM bought)) + 1)) AS months_since
    FROM counts WHERE months_since = 0
)
SELECT CAST(cohort_month AS TIMESTAMP) AS cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size,
       coalesce(customers, 0) AS customers, 100e0 * coalesce(customers, 0) / cohort_size AS retention_pct
FROM cells LEFT JOIN counts USING (cohort_month, months_since)
"""
