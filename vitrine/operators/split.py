"""Reproducible training and test parts with the same share of every class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 10_000


def with_test_part(rows: DataFrame, keys: list[str], label: str, share: float, salt: str) -> DataFrame:
    """Add ``is_test``: true for about ``share`` of the cases of each class.

    Rows with the same ``keys`` are one case and land on the same side. Cases
    are dealt into buckets by a salted hash; each class takes its first buckets
    until the share is reached, so only counts per bucket are ever sorted.
    """
    bucket = F.pmod(F.xxhash64(F.lit(salt), *keys), F.lit(HASH_BUCKETS))
    counts = rows.select(*keys, label).distinct().groupBy(label, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    of_class = Window.partitionBy(label)
    middle = F.sum("n").over(of_class.orderBy("bucket")) - F.col("n") / 2
    placed = counts.select(label, "bucket", (middle <= share * F.sum("n").over(of_class)).alias("inside"))
    cuts = placed.where("inside").groupBy(label).agg(F.max("bucket").alias("cut")).collect()
    tests = [F.col(label).eqNullSafe(F.lit(row[label])) & (bucket <= row["cut"]) for row in cuts]
    is_test = F.lit(False)
    for test in tests:
        is_test = is_test | test
    return rows.withColumn("is_test", is_test)
