"""The incrementally kept feature table against the batch build."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.pipeline import build_item_features
from vitrine.sources.raw import read_source
from vitrine.sources.schemas import SOURCES
from vitrine.streaming.refresh import ORDER_SOURCES, FeatureRefresher, order_bucket

# columns that split an order source into arrivals, so one order's rows
# arrive in several drops
ARRIVAL_KEYS = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id", "review_id"],
}


def _rounded(df: DataFrame) -> DataFrame:
    """Doubles rounded, since sums and means may add in another order."""
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    a, b = _rounded(a), _rounded(b.select(*a.columns))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _drop(spark, data_dir: str, landing: str, part: int, parts: int) -> None:
    """Append one share of every source to the landing folders."""
    for name in SOURCES:
        df = read_source(spark, data_dir, name)
        if name in ORDER_SOURCES:
            keys = ARRIVAL_KEYS[name]
            share = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(parts))
            if name == "order_reviews" and part > 0:
                # reviews come late: everything not sent in the first drop comes last
                share = F.when(share == 0, 0).otherwise(parts - 1)
            df = df.where(share == part)
        elif part > 0:
            # lookup rows arrive before the order rows that use them
            continue
        df.coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_refresh_over_drops_equals_batch_build(spark, sf001, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    parts = 3
    for part in range(parts):
        _drop(spark, sf001, landing, part, parts)
        # a new refresher per drop: each run restarts from the stored state
        table = FeatureRefresher(spark, landing, state_dir=state, buckets=8).run()
    expected = build_item_features(spark, sf001)
    assert table.count() == expected.count()
    assert _same_rows(expected, table)

    refresher = FeatureRefresher(spark, landing, state_dir=state, buckets=8)
    before = refresher.manifest()["commit"]
    again = refresher.run()
    assert refresher.manifest()["commit"] == before
    assert again.count() == expected.count()


def test_late_review_replaces_the_kept_score(spark, sf001, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _drop(spark, sf001, landing, 0, 3)
    first = FeatureRefresher(spark, landing, state_dir=state, buckets=8).run()
    first_scores = {r["order_id"]: r["review_score"] for r in first.select("order_id", "review_score").collect()}
    _drop(spark, sf001, landing, 1, 3)
    _drop(spark, sf001, landing, 2, 3)
    final = FeatureRefresher(spark, landing, state_dir=state, buckets=8).run()
    expected = {r["order_id"]: r["review_score"]
                for r in build_item_features(spark, sf001).select("order_id", "review_score").collect()}
    final_scores = {r["order_id"]: r["review_score"] for r in final.select("order_id", "review_score").collect()}
    assert final_scores == expected
    assert any(first_scores.get(o) != s for o, s in expected.items() if o in first_scores)


LOOKUPS = [name for name in SOURCES if name not in ORDER_SOURCES]


def _append(spark, data_dir: str, landing: str, names, share: int | None = None) -> None:
    """Append all rows of some sources, or one half of them."""
    for name in names:
        rows = read_source(spark, data_dir, name)
        half = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
        (rows if share is None else rows.where(half == share)).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_lookup_rows_may_arrive_after_their_orders(spark, sf001, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    refresher = FeatureRefresher(spark, landing, state_dir=state, buckets=4)
    _append(spark, sf001, landing, ORDER_SOURCES)
    assert refresher.run().where("seller_state is not null or volumen_cm3 is not null").isEmpty()
    _append(spark, sf001, landing, LOOKUPS, 0)
    half = refresher.run()
    assert not half.where("seller_state is null").isEmpty() and not half.where("seller_state is not null").isEmpty()
    # the other half brings further points of known zip codes, too
    _append(spark, sf001, landing, ["geolocation"], 1)
    refresher.run()
    _append(spark, sf001, landing, [name for name in LOOKUPS if name != "geolocation"], 1)
    assert _same_rows(build_item_features(spark, sf001), refresher.run())


def test_a_late_lookup_row_touches_only_the_orders_that_use_it(spark, sf001, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    refresher = FeatureRefresher(spark, landing, state_dir=state, buckets=64)
    _append(spark, sf001, landing, ORDER_SOURCES)
    refresher.run()
    before = refresher.manifest()["buckets"]
    item = read_source(spark, sf001, "order_items").orderBy("order_id").first()
    users = read_source(spark, sf001, "order_items").where(F.col("product_id") == item["product_id"]).select("order_id").distinct()
    read_source(spark, sf001, "products").where(F.col("product_id") == item["product_id"]).write.parquet(f"{landing}/products.parquet")
    refresher.run()
    changed = {bucket for bucket, folder in refresher.manifest()["buckets"].items() if before[bucket] != folder}
    assert changed == {str(row[0]) for row in users.select(order_bucket(F.col("order_id"), 64)).collect()}


@pytest.mark.parametrize("stopped_at", [1, 6, 10])
def test_a_refresh_stopped_before_a_commit_is_made_good(spark, sf001, tmp_path, monkeypatch, stopped_at):
    """The first commits land the nine sources, the tenth is that of the table."""
    refresher = FeatureRefresher(spark, sf001, state_dir=str(tmp_path / "state"), buckets=4)
    commit = FeatureRefresher._commit

    def stop(self, manifest):
        if manifest["commit"] == stopped_at:
            raise RuntimeError("stopped")
        commit(self, manifest)

    monkeypatch.setattr(FeatureRefresher, "_commit", stop)
    with pytest.raises(Exception, match="stopped"):
        refresher.run()
    monkeypatch.setattr(FeatureRefresher, "_commit", commit)
    for stream in spark.streams.active:
        stream.awaitTermination()
    again = FeatureRefresher(spark, sf001, state_dir=str(tmp_path / "state"), buckets=4)
    assert _same_rows(build_item_features(spark, sf001), again.run())


def test_refresh_on_odd_tables(spark, odd, tmp_path):
    table = FeatureRefresher(spark, odd, state_dir=str(tmp_path / "state"), buckets=4).run()
    assert _same_rows(build_item_features(spark, odd), table)
