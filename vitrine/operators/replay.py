"""The review model replayed month by month, each time trained on the past alone.

What was known at the start of a month follows from when each outcome became
known, so the inputs of all purchases are computed once for all months: the
history of a seller is what was known before the month of the purchase, and a
score counts for training from the month after it was given until the month in
which a later review replaces it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import ranks
from vitrine.operators import review_model as rm

# A forest grows all trees at once, in one pass over the rows for each level; boosting would take that for every tree.
TREES, DEPTH, LEAST_ROWS = 50, 5, 10
ROWS_PER_TASK = 200_000
NUMBERS = rm.BASE_NUMERIC + rm.HISTORY


def _month(moment) -> F.Column:
    return F.date_trunc("month", moment)


def score_versions(reviews: DataFrame) -> DataFrame:
    """``order_id``, ``score``, the change ``by`` against the score before (null for the first), and the months ``since`` and ``until``.

    A score is known in the months after ``since``, up to ``until`` (null: to
    this day). Undated reviews are never known at any month.
    """
    dated = reviews.where("review_score is not null and review_creation_date is not null").dropDuplicates(["order_id", "review_id"])
    in_turn = Window.partitionBy("order_id").orderBy("review_creation_date", "review_id")
    return dated.select(
        "order_id", F.col("review_score").alias("score"), (F.col("review_score") - F.lag("review_score").over(in_turn)).alias("by"),
        _month("review_creation_date").alias("since"), _month(F.lead("review_creation_date").over(in_turn)).alias("until"))


def history_before_months(features: DataFrame, versions: DataFrame) -> DataFrame:
    """For every seller and month with a purchase, the seller's history as known when the month began."""
    bought = features.where("mes_compra is not null")
    late = bought.where("envio_demorado is not null and order_delivered_customer_date is not null").select(
        "seller_id", F.greatest("mes_compra", _month("order_delivered_customer_date")).alias("month"), F.lit(1).alias("delivered"), F.col("envio_demorado").alias("late"))
    scored = bought.select("order_id", "seller_id", "mes_compra").join(versions, "order_id").select(
        "seller_id", F.greatest("mes_compra", "since").alias("month"), F.col("by").isNull().cast("int").alias("reviewed"), F.coalesce("by", "score").alias("stars"))
    sold = bought.where("product_category_name_english is not null").groupBy("seller_id", "product_category_name_english").agg(F.min("mes_compra").alias("month"))
    asked = bought.select("seller_id", F.col("mes_compra").alias("month"), F.lit(1).alias("asked")).distinct()
    events = asked
    for known in (late, scored, sold.select("seller_id", "month", F.lit(1).alias("categories"))):
        events = events.unionByName(known, allowMissingColumns=True)
    names = ["delivered", "late", "reviewed", "stars", "categories"]
    monthly = events.groupBy("seller_id", "month").agg(F.max("asked").alias("asked"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    before = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = monthly.select("seller_id", F.col("month").alias("mes_compra"), "asked", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in names]).where("asked = 1")
    return known.select(
        "seller_id", "mes_compra", F.try_divide("late", "delivered").alias("hist_pct_demora_vendedor"), F.col("delivered").alias("hist_pedidos_vendedor"),
        F.try_divide("stars", "reviewed").alias("hist_resena_prom_vendedor"), F.col("categories").alias("hist_categorias_vendedor"))


def purchases(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """The model's inputs of every purchase, its final ``review_score``, and ``versions``: the scores its order had, with their months."""
    versions = score_versions(reviews)
    months = features.where("mes_compra is not null").select("order_id", "mes_compra").distinct()
    scores = versions.groupBy("order_id").agg(F.collect_list(F.struct("score", "since", "until")).alias("versions"))
    rows = rm.purchase_inputs(features).join(months, "order_id").join(history_before_months(features, versions), ["seller_id", "mes_compra"], "left").join(scores, "order_id", "left")
    # Sums and means behind the inputs can differ in their last digits from run to run.
    numbers = [F.round(F.col(c).cast("double"), 6).alias(c) for c in NUMBERS]
    return rows.select("order_id", "seller_id", "mes_compra", "review_score", *rm.TEMPORAL, *rm.GEO, *rm.CATEGORICAL, *numbers, "versions")


def known_outcomes(rows: DataFrame, month: datetime) -> DataFrame:
    """Purchases made before ``month`` whose score known by then was not 3, with ``target`` 1 for good ones."""
    start = F.lit(month)
    valid = F.filter("versions", lambda v: (v["since"] < start) & (v["until"].isNull() | (v["until"] >= start)))
    known = rows.where(F.col("mes_compra") < start).withColumn("known", F.get(valid, F.lit(0))["score"]).where("known != 3")
    return known.withColumn("target", (F.col("known") > 3).cast("int")).drop("known", "versions", "review_score")


def month_scored(rows: DataFrame, month: datetime) -> tuple[int, DataFrame]:
    """How many purchases the model of ``month`` learned from, and the risk of each reviewed purchase of that month.

    ``riesgo`` is null if the past holds only good or only bad reviews.
    """
    train = known_outcomes(rows, month)
    facts = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("target").alias("classes"), *[F.median(c).alias(c) for c in NUMBERS],
                      *[F.count_distinct(c).alias(f"levels_{c}") for c in rm.CATEGORICAL]).first()
    asked = rows.where((F.col("mes_compra") == F.lit(month)) & (F.col("review_score") != 3))
    result = ["mes_compra", "order_id", "seller_id", (F.col("review_score") < 3).alias("negative")]
    if facts["classes"] < 2:
        return facts["n"], asked.select(*result, F.lit(None).cast("double").alias("riesgo"))
    medians = {c: facts[c] if facts[c] is not None else 0.0 for c in NUMBERS}
    # The forest draws rows by their place, so equal rows have to stand in equal places.
    train = train.na.fill(medians).repartition(-(-facts["n"] // ROWS_PER_TASK), "order_id")
    train = train.sortWithinPartitions(*train.columns).persist()
    bins = max(32, 2 + max(facts[f"levels_{c}"] for c in rm.CATEGORICAL))
    *inputs, _ = rm.classifier_pipeline(bins).getStages()
    forest = RandomForestClassifier(labelCol="target", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=LEAST_ROWS, maxBins=bins, seed=42)
    model = Pipeline(stages=[*inputs, forest]).fit(train)
    train.unpersist()
    return facts["n"], model.transform(asked.na.fill(medians)).select(*result, (1 - rm.positive_probability()).alias("riesgo"))


def quality_by_month(scored: DataFrame) -> DataFrame:
    """``n_scored``, ``n_negative``, ``auc`` and ``captured_20_pct`` of every month of (mes_compra, negative, riesgo).

    Months stand one after the other on one axis, so a single running total
    over distinct risks ranks the rows of all months.
    """
    counts = scored.groupBy("mes_compra").agg(F.count(F.lit(1)).alias("n_scored"), F.count_if("negative").alias("n_negative"))
    place = 2.0 * (F.year("mes_compra") * 12 + F.month("mes_compra")) + F.round("riesgo", 9)
    values = scored.where("riesgo is not null").groupBy("mes_compra", place.alias("place")).agg(F.count_if("negative").alias("bad"), F.count_if(~F.col("negative")).alias("good"))
    ranked = ranks.running_totals(values, "place", ["bad", "good"], descending=True)
    first = ranked.groupBy("mes_compra").agg(F.min("before_bad").alias("first_bad"), F.min("before_good").alias("first_good"))
    # One row for each month.
    ranked = ranked.join(F.broadcast(first.join(counts, "mes_compra")), "mes_compra")
    riskier = F.col("before_bad") - F.col("first_bad") + F.col("before_good") - F.col("first_good")
    room = F.greatest(F.lit(0), F.ceil(F.col("n_scored") / 5) - riskier)
    safer = F.col("n_scored") - F.col("n_negative") - (F.col("before_good") - F.col("first_good")) - F.col("good") / 2
    found = ranked.groupBy("mes_compra").agg(F.sum(F.col("bad") * safer).alias("won"), F.sum(F.least("bad", room)).alias("captured"))
    negative, positive = F.col("n_negative"), F.col("n_scored") - F.col("n_negative")
    both = (negative > 0) & (positive > 0)
    return counts.join(found, "mes_compra", "left").select(
        "mes_compra", "n_scored", "n_negative", F.when(both, F.col("won") / (negative.cast("double") * positive)).alias("auc"),
        F.when(both, 100.0 * F.col("captured") / negative).alias("captured_20_pct"))
