"""Causes of lateness against SQL, its cost in stars against pandas and plain draws of sellers."""

import numpy as np
import pytest
from oracle import assert_same

from vitrine.plans import lateness
from vitrine.plans.pipeline import item_features


@pytest.mark.parametrize("tables", ["sf001", "sf01", "odd"])
def test_causes_equal_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    causes = lateness.late_delivery_causes(spark, data_dir)
    assert_same(causes, data_dir, lateness.LATE_DELIVERY_CAUSES_SQL)
    assert causes.where("late_orders != late_by_seller + late_by_carrier + late_by_both + late_by_unknown").isEmpty()


def test_cost_equals_draws_with_replacement(spark, sf01):
    rows = item_features(spark, sf01).select("seller_id", "order_id", "envio_demorado", "review_score").toPandas().dropna()
    orders = rows.drop_duplicates(["seller_id", "order_id"])
    late, in_time = orders[orders["envio_demorado"] == 1], orders[orders["envio_demorado"] == 0]
    lost = (late["review_score"] - late["seller_id"].map(in_time.groupby("seller_id")["review_score"].mean())).dropna()
    per_seller = lost.groupby(late["seller_id"]).agg(["sum", "count"]).to_numpy()
    got = lateness.lateness_cost_in_stars(spark, sf01).first()
    assert (got["sellers"], got["late_orders"]) == (len(per_seller), len(lost))
    assert got["effect"] == pytest.approx(lost.mean()) and got["raw_difference"] == pytest.approx(late["review_score"].mean() - in_time["review_score"].mean())
    drawn = per_seller[np.random.default_rng(0).integers(0, len(per_seller), (20_000, len(per_seller)))].sum(axis=1)
    low, high = np.percentile(drawn[:, 0] / drawn[:, 1], [2.5, 97.5])
    assert abs(got["ci_low"] - low) < 0.15 * (high - low) and abs(got["ci_high"] - high) < 0.15 * (high - low)
    assert lateness.lateness_cost_in_stars(spark, sf01).first() == got


def test_without_comparable_sellers_there_is_no_effect(spark, sf001, monkeypatch):
    features = item_features(spark, sf001).where("envio_demorado = 0")
    monkeypatch.setattr(lateness, "item_features", lambda *_: features)
    assert tuple(lateness.lateness_cost_in_stars(spark, sf001).first()) == (None, None, None, None, 0, 0)
