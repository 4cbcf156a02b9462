"""Star-polarity classifier over TF-IDF terms of review texts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import star_polarity
from vitrine.functions.text import has_clean_text
from vitrine.operators.split import with_test_part
from vitrine.operators.text import tfidf_documents, tfidf_weights
from vitrine.session import in_larger_parts, scratch_dir

LABELS = ("negativo", "neutro", "positivo")
TEST_SHARE = 0.20
SPLIT_SALT = "text-split-v1"
#: Training texts that one task reads, at least.
TEXTS_IN_PART = 10_000


def labelled_documents(texts: DataFrame) -> DataFrame:
    """Documents with non-blank clean text and a score, their label and split side."""
    scratch_dir(texts.sparkSession)  # the checkpoints need a folder
    # The split and every step of the fit read the documents; texts are cleaned once.
    texts = texts.where(has_clean_text("review_comment_message")).checkpoint()
    docs = tfidf_documents(texts).where(F.col("review_score").isNotNull()).checkpoint()
    return with_test_part(docs.withColumn("label", star_polarity("review_score")), ["order_id", "text_hash"], "label",
                          TEST_SHARE, SPLIT_SALT)


@F.udf(VectorUDT())
def _sparse(size, places, weights):
    return SparseVector(size, places or [], weights or [])


def vectorise(docs: DataFrame, weights: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """One sparse TF-IDF vector per document (documents without terms get an empty one)."""
    size = len(indexer.labels)
    indexed = indexer.transform(weights).select("order_id", "text_hash", F.col("term_idx").cast("int").alias("idx"),
                                                "weight")
    grouped = indexed.groupBy("order_id", "text_hash").agg(
        F.array_sort(F.collect_list(F.struct("idx", "weight"))).alias("entries"))
    return docs.join(grouped, ["order_id", "text_hash"], "left").withColumn(
        "features", _sparse(F.lit(size), F.col("entries.idx"), F.col("entries.weight"))).drop("entries")


def fit(docs: DataFrame, min_df: int = 3, max_iter: int = 100):
    """Vocabulary, idf and weights from training documents; balanced multinomial LR.

    The sklearn-style objective sum(w_i loss_i) + 1/2 ||beta||^2 equals Spark's
    mean weighted loss + regParam / 2 ||beta||^2 with regParam = 1 / sum(w).
    """
    train_docs = docs.where(~F.col("is_test"))
    weights = tfidf_weights(docs, min_df=min_df, vocabulary_docs=train_docs).persist()
    indexer = StringIndexer(inputCol="term", outputCol="term_idx", stringOrderType="alphabetAsc").fit(
        weights.select("term").distinct())
    vectors = vectorise(docs, weights, indexer)
    label_idx = F.coalesce(*[F.when(F.col("label") == lab, F.lit(float(i))) for i, lab in enumerate(LABELS)])
    vectors = vectors.withColumn("y", label_idx).persist()
    train = vectors.where(~F.col("is_test"))
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total, k = sum(counts.values()), len(counts)
    w = F.coalesce(*[F.when(F.col("label") == lab, F.lit(total / (k * n))) for lab, n in counts.items()])
    # Each step of the fit runs a task for every part and gets a gradient as wide as the vocabulary from it.
    train = in_larger_parts(train.withColumn("w", w), total, TEXTS_IN_PART).persist()
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", family="multinomial",
                            regParam=1.0 / total, elasticNetParam=0.0, standardization=False, maxIter=max_iter,
                            tol=1e-5)
    model = lr.fit(train)
    train.unpersist()
    weights.unpersist()
    return model, indexer, vectors


def predict(model: LogisticRegressionModel, vectors: DataFrame) -> DataFrame:
    pred = model.transform(vectors)
    name = F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("prediction").cast("int") + 1)
    return pred.select("order_id", "text_hash", "review_comment_message", "review_score", "label", "is_test",
                       name.alias("predicted"))


def top_terms(model: LogisticRegressionModel, indexer: StringIndexerModel, n: int = 15) -> list[tuple]:
    coef = model.coefficientMatrix.toArray()
    terms = list(indexer.labels)
    rows = []
    for ci, lab in enumerate(LABELS):
        order = sorted(range(coef.shape[1]), key=lambda j: (-coef[ci, j], terms[j]))[:n]
        rows += [(lab, rank + 1, terms[j], float(coef[ci, j])) for rank, j in enumerate(order)]
    return rows
