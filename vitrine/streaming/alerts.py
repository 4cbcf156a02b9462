"""Alerts on arriving reviews that praise in stars and complain in words.

Reviews are read as a stream of appended files. A review with four or five
stars whose text has a negative tone raises one alert, which is written at once.
The stream remembers the keys of the alerts it has raised, and nothing else, so
rows that arrive again raise none. Its checkpoint and the log of the written
files commit each micro-batch as a whole: a stop loses and doubles nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.columns import trim_space
from vitrine.operators.sentiment import score_texts
from vitrine.session import prepare, scratch_dir
from vitrine.sources.raw import read_source
from vitrine.streaming.files import source_stream

ALERTS = ("review_id string, order_id string, review_score int, review_comment_message string, "
          "review_creation_date timestamp, sentimiento string, confianza double")


def raise_alerts(reviews: DataFrame) -> DataFrame:
    """The alerts of a stream of reviews."""
    praise = reviews.where(F.col("review_score").isin(4, 5) & (F.length(trim_space("review_comment_message")) > 0))
    texts = praise.select("review_id", "order_id", "review_score", "review_comment_message", "review_creation_date")
    complaints = score_texts(texts).where(F.col("sentimiento").isin("Very Negative", "Negative"))
    return complaints.dropDuplicates(["review_id", "order_id"])


def hidden_complaint_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Read the reviews that have arrived since the last call; return all alerts, with the customers to contact.

    ``state_dir`` keeps the stream's position and the alerts; by default it is
    a folder of the session's shared checkpoint folder named after ``data_dir``.
    """
    prepare(spark)
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:20]
    state = (state_dir or f"{scratch_dir(spark)}/vitrine-alerts/{name}").rstrip("/")
    alerts = raise_alerts(source_stream(spark, data_dir, "order_reviews", files_per_batch))
    alerts.writeStream.format("parquet").option("path", f"{state}/alerts").option(
        "checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    # Customers are looked up on reading, so an order that arrives after its review is found as well.
    customers = read_source(spark, data_dir, "shop_orders").select("order_id", "customer_id")
    return spark.read.schema(ALERTS).parquet(f"{state}/alerts").join(customers, "order_id", "left").select(
        "review_id", "order_id", "customer_id", "review_score", "sentimiento", "confianza", "review_comment_message", "review_creation_date")
