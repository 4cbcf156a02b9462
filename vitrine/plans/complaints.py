"""What customers complain about, read from the texts of bad reviews."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.text import review_texts, tfidf_documents, tfidf_weights
from vitrine.operators.text_model import vectorise
from vitrine.plans.pipeline import item_features
from vitrine.session import scratch_dir

THEMES = 8
TERMS = 10
KEY = ["order_id", "text_hash"]


def complaint_themes(spark: SparkSession, data_dir: str, themes: int = THEMES) -> DataFrame:
    """The text of every bad review with its theme, the theme's size, its late share and the terms that set it apart.

    Texts are grouped by the direction of their term weights, so long and short
    ones with the same words are alike. Theme 1 is the largest.
    """
    scratch_dir(spark)  # the checkpoints need a folder
    features = item_features(spark, data_dir)
    docs = tfidf_documents(review_texts(features))
    bad = docs.where("review_score in (1, 2)").drop("terms")
    weights = tfidf_weights(docs.checkpoint()).join(bad.select(*KEY), KEY, "left_semi").checkpoint()
    if weights.isEmpty():
        return bad.select("order_id", "review_comment_message", F.lit(0).alias("theme"), F.lit(0).cast("long").alias("theme_texts"),
                          F.lit(0.0).alias("theme_late_pct"), F.lit("").alias("theme_terms")).limit(0)

    indexer = StringIndexer(inputCol="term", outputCol="term_idx", stringOrderType="alphabetAsc").fit(weights.select("term").distinct())
    points = vectorise(bad.join(weights.select(*KEY).distinct(), KEY, "left_semi"), weights, indexer).persist()
    model = KMeans(k=themes, distanceMeasure="cosine", maxIter=100, tol=1e-6, seed=42).fit(points)
    grouped = model.transform(points).select(*KEY, "review_comment_message", "prediction").checkpoint()
    points.unpersist()

    late = features.groupBy("order_id").agg(F.max("envio_demorado").alias("late"))
    sizes = grouped.join(late, "order_id", "left").groupBy("prediction").agg(F.count(F.lit(1)).alias("theme_texts"), (100 * F.avg("late")).alias("theme_late_pct"))
    sizes = sizes.withColumn("theme", F.row_number().over(Window.orderBy(F.desc("theme_texts"), "prediction")))  # a row for each theme

    n_texts = grouped.count()
    in_theme = weights.join(grouped.select(*KEY, "prediction"), KEY).groupBy("prediction", "term").agg(F.sum("weight").alias("weight"))
    everywhere = F.sum("weight").over(Window.partitionBy("term")) / n_texts
    excess = in_theme.withColumn("everywhere", everywhere).join(sizes, "prediction").withColumn("excess", F.col("weight") / F.col("theme_texts") - F.col("everywhere"))
    first = excess.withColumn("place", F.row_number().over(Window.partitionBy("prediction").orderBy(F.desc("excess"), "term"))).where(F.col("place") <= TERMS)
    terms = first.groupBy("prediction").agg(F.array_join(F.array_sort(F.collect_list(F.struct("place", "term")))["term"], ", ").alias("theme_terms"))
    return grouped.join(F.broadcast(sizes.join(terms, "prediction")), "prediction").select(
        "order_id", "review_comment_message", "theme", "theme_texts", "theme_late_pct", "theme_terms")
