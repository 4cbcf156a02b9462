"""Early warnings see only what was known, and alerts do not depend on how reviews arrive."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from vitrine.sources.raw import read_source
from vitrine.streaming.alerts import hidden_complaint_alerts

MOMENT = datetime(2018, 5, 10, 12)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_alerts_do_not_depend_on_arrival(spark, request, tmp_path, tables):
    """All reviews at once, and in files of any order with repeats, a file at a time, over several runs."""
    data_dir = request.getfixturevalue(tables)
    at_once = hidden_complaint_alerts(spark, data_dir, str(tmp_path / "one")).toPandas()
    reviews = read_source(spark, data_dir, "order_reviews")
    read_source(spark, data_dir, "shop_orders").write.parquet(f"{tmp_path}/shop_orders.parquet")
    for part in (2, 0, 2, 1):
        reviews.where(F.pmod(F.xxhash64("review_id"), F.lit(3)) == part).repartition(3).write.mode("append").parquet(f"{tmp_path}/order_reviews.parquet")
        in_parts = hidden_complaint_alerts(spark, str(tmp_path), str(tmp_path / "many"), files_per_batch=1).toPandas()
    columns = ["review_id", "order_id"]
    assert len(at_once) > 0 and not at_once.duplicated(columns).any()
    assert in_parts.sort_values(columns).reset_index(drop=True).equals(at_once.sort_values(columns).reset_index(drop=True))
    assert at_once["review_score"].isin([4, 5]).all() and at_once["sentimiento"].isin(["Very Negative", "Negative"]).all()
