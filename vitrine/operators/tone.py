"""A five-class tone of review texts, learned from the stars of other orders.

Orders are dealt into folds. The model of a fold learns from the orders outside
it and scores those inside, so no text is judged by its own stars. The same
rule gives a model to the text of any order that arrives later.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import SPACE
from vitrine.operators.sentiment import CLASSES
from vitrine.session import in_larger_parts

FOLDS = 2
HASHES = 1 << 16
PENALTY, STEPS = 0.02, 60
#: Texts that one task reads in a step of the fit, at least.
TEXTS_IN_PART = 10_000


def fold_of(order_id: str = "order_id") -> Column:
    return F.pmod(F.xxhash64(F.lit("tone"), order_id), F.lit(FOLDS)).cast("int")


def with_terms(texts: DataFrame, text: str = "review_comment_message") -> DataFrame:
    """Add ``terms``: which words and runs of three characters stand in the whole text, hashed."""
    plain = F.lower(text)
    words = F.filter(F.split(plain, rf"(?U)({SPACE}|\p{{Punct}})+"), lambda word: word != "")
    triples = NGram(n=3, inputCol="_letters", outputCol="_triples").transform(texts.withColumn("_letters", F.split(plain, "")))
    counted = HashingTF(inputCol="_all", outputCol="terms", numFeatures=HASHES, binary=True).transform(triples.withColumn("_all", F.concat(words, "_triples")))
    return counted.drop("_letters", "_triples", "_all")


def fitted(texts: DataFrame) -> dict[int, PipelineModel]:
    """A model for each fold, from texts with one to five stars. A fold without texts outside it has none."""
    rows = with_terms(texts.where("review_score between 1 and 5")).select("terms", (F.col("review_score") - 1.0).alias("label"), fold_of().alias("fold")).persist()
    counts = {row["fold"]: row["count"] for row in rows.groupBy("fold").count().collect()}
    others = {fold: sum(n for f, n in counts.items() if f != fold) for fold in range(FOLDS)}
    learner = LogisticRegression(featuresCol="terms", labelCol="label", regParam=PENALTY, maxIter=STEPS)
    # Each step of a fit gets a gradient for all hashes and tones from every part.
    models = {fold: PipelineModel([learner.fit(in_larger_parts(rows.where(F.col("fold") != fold), n, TEXTS_IN_PART))]) for fold, n in others.items() if n}
    rows.unpersist()
    return models


def scored(texts: DataFrame, models: dict[int, PipelineModel]) -> DataFrame:
    """Add ``sentimiento``, the most probable tone, and ``confianza``, its probability. Without a model all tones are as likely."""
    chances = F.array(*[F.lit(1.0 / len(CLASSES))] * len(CLASSES))
    rows = with_terms(texts)
    for fold, model in models.items():
        rows = model.transform(rows)
        chances = F.when(fold_of() == fold, vector_to_array("probability")).otherwise(chances)
        rows = rows.withColumn("_chances", chances).drop("rawPrediction", "probability", "prediction")
        chances = F.col("_chances")
    best = rows.withColumn("_chances", chances).withColumn("confianza", F.array_max("_chances"))
    tone = F.array(*[F.lit(name) for name in CLASSES])[F.array_position("_chances", F.col("confianza")).cast("int") - 1]
    return best.withColumn("sentimiento", F.when(F.lit(bool(models)), tone).otherwise("Neutral")).select(*texts.columns, "sentimiento", "confianza")
