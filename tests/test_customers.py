"""Customer cohorts against SQL and a calendar longer than one number holds. The orders are made up for the tests."""

from datetime import datetime

import pytest
from oracle import assert_same

from vitrine.plans import customers


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_cohorts_equal_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same(customers.customer_cohort_retention(spark, data_dir), data_dir, customers.CUSTOMER_COHORT_RETENTION_SQL)


def test_cohorts_over_many_years(spark, tmp_path):
    orders = [("a", "c1", datetime(2010, 1, 31)), ("b", "c2", datetime(2018, 3, 1)), ("c", "c3", datetime(2018, 3, 9)), ("d", "c4", datetime(2012, 5, 5)), ("e", None, None), ("f", "c9", datetime(2020, 1, 1))]
    spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp").write.parquet(f"{tmp_path}/shop_orders.parquet")
    people = [("c1", "ana"), ("c2", "ana"), ("c3", "ana"), ("c4", "rui"), ("c5", "eva")]
    spark.createDataFrame(people, "customer_id string, customer_unique_id string").write.parquet(f"{tmp_path}/customers.parquet")
    rows = customers.customer_cohort_retention(spark, str(tmp_path)).collect()
    assert len(rows) == 99 + 71
    bought = {(row["cohort_month"], row["months_since"]) for row in rows if row["customers"]}
    assert bought == {(datetime(2010, 1, 1), 0), (datetime(2010, 1, 1), 98), (datetime(2012, 5, 1), 0)}


def test_no_orders_have_no_cohorts(spark, tmp_path):
    for name, schema in (("shop_orders", "customer_id string, order_purchase_timestamp timestamp"), ("customers", "customer_id string, customer_unique_id string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert customers.customer_cohort_retention(spark, str(tmp_path)).isEmpty()
