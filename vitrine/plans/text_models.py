"""Sentiment scoring, the text polarity classifier, and the reports on both.

The scored reviews and the classifier's test predictions are stage outputs
reused by every report of one feature version.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import star_polarity, trim_space
from vitrine.operators import sentiment as sent
from vitrine.operators import text_model as tm
from vitrine.operators import tone as learned
from vitrine.operators.features import NO_CATEGORY
from vitrine.operators.review_model import macro_metrics, summarise_macro
from vitrine.operators.text import review_texts
from vitrine.plans.pipeline import FeaturePipeline, item_features
from vitrine.sources.csv_sniff import read_delimited
from vitrine.sources.stages import materialise_folder, stage_key

MANUAL_SAMPLE_SIZE = 60
DISAGREEMENT_SAMPLE = 8
SAMPLE_SALT = "review-sample-v1"
NEGATIVE_TONE_MIN_REVIEWS = 300


def _features_and_store(spark: SparkSession, data_dir: str):
    pipe = FeaturePipeline(spark, data_dir)
    features = pipe.run()["features"]
    version = features.inputFiles()[0] if features.inputFiles() else data_dir
    return pipe, features, version


def scored_reviews(spark: SparkSession, data_dir: str, model_path: str | None = None,
                   tokenizer_path: str | None = None) -> DataFrame:
    """Unique non-blank review texts with their sentiment class and confidence."""
    pipe, features, version = _features_and_store(spark, data_dir)
    key = stage_key("sentiment-v1", version, model_path or "lexicon")

    def build():
        texts = review_texts(features).where(F.length(trim_space("review_comment_message")) > 0)
        return sent.score_texts(texts.select("order_id", "review_score", "review_comment_message"),
                                model_path=model_path, tokenizer_path=tokenizer_path)

    stored, _, _ = pipe.store.materialise("sentiment", key, build)
    return stored.select("*", F.element_at(F.create_map(*[F.lit(x) for kv in sent.TO_POLARITY.items() for x in kv]),
                                           F.col("sentimiento")).alias("polaridad_texto"),
                         star_polarity("review_score").alias("polaridad_estrellas"))


def review_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_reviews(spark, data_dir).select("order_id", "review_score", "review_comment_message",
                                                  "sentimiento", "confianza")


def sentiment_tone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the five classes and the three polarities, fixed order."""
    scored = scored_reviews(spark, data_dir)
    classes = scored.groupBy(F.col("sentimiento").alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "level", F.lit("class"))
    polarities = scored.groupBy(F.col("polaridad_texto").alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "level", F.lit("polarity"))
    domain = spark.createDataFrame(
        [("class", i + 1, c) for i, c in enumerate(sent.CLASSES)]
        + [("polarity", i + 1, p) for i, p in enumerate(("negativo", "neutro", "positivo"))],
        "level string, position int, value string")
    full = domain.join(classes.unionByName(polarities), ["level", "value"], "left").withColumn(
        "count", F.coalesce("n", F.lit(0)).cast("long"))
    total = F.sum("count").over(Window.partitionBy("level"))
    return full.select("level", "position", "value", "count",
                       F.try_divide(F.col("count") * 100.0, F.nullif(total, F.lit(0))).alias("pct"))


def tone_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts by tone and stars, all 25 pairs, with each pair's share of its tone and of its stars."""
    counts = scored_reviews(spark, data_dir).groupBy("sentimiento", "review_score").agg(F.count(F.lit(1)).alias("n"))
    pairs = spark.createDataFrame([(c, s) for c in sent.CLASSES for s in range(1, 6)], "sentimiento string, review_score int")
    full = pairs.join(counts, ["sentimiento", "review_score"], "left").select(
        "sentimiento", "review_score", F.coalesce("n", F.lit(0)).cast("long").alias("count"))
    return full.select("*", _share_of("sentimiento").alias("pct_of_tone"), _share_of("review_score").alias("pct_of_stars"))


def _share_of(*group: str) -> F.Column:
    """``count`` in percent of all counts of its group; null if these are 0."""
    total = F.sum("count").over(Window.partitionBy(*group))
    return F.try_divide(F.col("count") * 100.0, F.nullif(total, F.lit(0)))


def tone_models(spark: SparkSession, data_dir: str) -> dict[int, PipelineModel]:
    """The tone models of one feature version, fitted once and stored. They also serve texts that arrive later."""
    pipe, features, version = _features_and_store(spark, data_dir)

    def fit(folder: str) -> None:
        texts = review_texts(features).where(F.length(trim_space("review_comment_message")) > 0)
        models = learned.fitted(texts)
        for fold, model in models.items():
            model.write().save(f"{folder}/fold{fold}")
        spark.createDataFrame([(fold,) for fold in models], "fold int").write.parquet(f"{folder}/folds")

    folder, _ = materialise_folder(pipe.store, "tone", stage_key("tone-v1", version), fit, marker="folds/_SUCCESS")
    return {row["fold"]: PipelineModel.load(f"{folder}/fold{row['fold']}") for row in spark.read.schema("fold int").parquet(f"{folder}/folds").collect()}


def learned_review_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tone of every review text, learned from the stars that other orders gave."""
    texts = review_texts(item_features(spark, data_dir)).where(F.length(trim_space("review_comment_message")) > 0)
    return learned.scored(texts.select("order_id", "review_comment_message", "review_score"), tone_models(spark, data_dir))


def _letter_triples(text: Column) -> Column:
    """All runs of three characters, in lower case."""
    letters = F.split(F.lower(text), "")
    return F.array_distinct(F.array_compact(F.transform(letters, lambda letter, n: F.concat(letter, F.get(letters, n + 1), F.get(letters, n + 2)))))


def _texts_with(spark: SparkSession, data_dir: str, phrase: str) -> DataFrame:
    """``order_id`` and ``review_comment_message`` of the scored texts that hold all letter triples of ``phrase``.

    The index is sorted by triple, so a search reads only the parts of its files that hold one of them.
    """
    pipe, _, version = _features_and_store(spark, data_dir)

    def build() -> DataFrame:
        texts = scored_reviews(spark, data_dir)
        rows = texts.select("order_id", "review_comment_message", F.explode(_letter_triples(F.col("review_comment_message"))).alias("triple"))
        keyed = rows.select("triple", "order_id", F.xxhash64("review_comment_message").alias("text_hash"))
        return keyed.repartitionByRange("triple", "order_id").sortWithinPartitions("triple")

    index, _, _ = pipe.store.materialise("review_triples", stage_key("review-triples-v1", version), build)
    wanted = spark.range(1).select(_letter_triples(F.lit(phrase))).first()[0]
    found = index.where(F.col("triple").isin(wanted)).groupBy("order_id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n") >= len(wanted)).select("order_id", "text_hash")


def review_explorer(spark: SparkSession, data_dir: str, tone: str = "all", phrase: str | None = None, limit: int = 80) -> DataFrame:
    """The surest scored reviews of a tone, or of those that contradict their stars, that hold a phrase.

    ``tone`` is ``all``, one of the five tones or ``discrepancies``. The number
    of matches and their mean confidence cover all of them, not only those shown.
    """
    if tone not in ("all", "discrepancies", *sent.CLASSES):
        raise ValueError(f"unknown tone: {tone}")
    texts = _discrepancies(spark, data_dir) if tone == "discrepancies" else scored_reviews(spark, data_dir)
    if tone in sent.CLASSES:
        texts = texts.where(F.col("sentimiento") == tone)
    if phrase and phrase.strip():
        if len(phrase) > 2:
            candidates = _texts_with(spark, data_dir, phrase)
            texts = texts.withColumn("text_hash", F.xxhash64("review_comment_message")).join(candidates, ["order_id", "text_hash"], "left_semi")
        texts = texts.where(F.contains(F.lower("review_comment_message"), F.lower(F.lit(phrase))))
    found = texts.agg(F.count(F.lit(1)).alias("n"), F.avg("confianza").alias("mean")).first()
    return texts.orderBy(F.desc("confianza"), "order_id", "review_comment_message").limit(limit).select(
        "order_id", "review_score", "sentimiento", "confianza", "review_comment_message",
        F.lit(found["n"]).cast("long").alias("n_matches"), F.lit(found["mean"]).cast("double").alias("mean_confianza"))


def text_star_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_reviews(spark, data_dir)
    agree = (F.col("polaridad_texto") == F.col("polaridad_estrellas")).cast("double")
    polar = (F.col("polaridad_texto") != "neutro") & (F.col("polaridad_estrellas") != "neutro")
    return s.agg(
        F.avg(agree).alias("agreement"),
        F.avg(F.when(polar, agree)).alias("agreement_without_neutral"),
        F.avg(F.col("sentimiento").isin("Very Negative", "Very Positive").cast("double")).alias("extreme_share"),
        F.avg(F.when(F.col("review_score") == 1, (F.col("polaridad_texto") == "neutro").cast("double"))).alias(
            "neutral_share_one_star"),
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
    )


def _discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_reviews(spark, data_dir)
    pos_low = (F.col("polaridad_texto") == "positivo") & (F.col("review_score") <= 2)
    neg_high = (F.col("polaridad_texto") == "negativo") & (F.col("review_score") >= 4)
    return s.where(pos_low | neg_high).withColumn(
        "tipo", F.when(F.col("review_score") >= 4, "negative_text_high_stars").otherwise("positive_text_low_stars"))


def text_star_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discrepant review with its type and the count of its type."""
    d = _discrepancies(spark, data_dir)
    per_type = d.groupBy("tipo").agg(F.count(F.lit(1)).cast("long").alias("n_of_type"))
    return d.join(F.broadcast(per_type), "tipo").select(
        "order_id", "review_score", "sentimiento", "confianza", "tipo", "review_comment_message", "n_of_type")


def _sample_order(*cols) -> F.Column:
    return F.xxhash64(F.lit(SAMPLE_SALT), *cols)


def manual_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of discrepancies, exported with a blank label column."""
    pipe, _, version = _features_and_store(spark, data_dir)
    sample = _discrepancies(spark, data_dir).orderBy(
        _sample_order(F.col("order_id"), F.col("review_comment_message"))).limit(MANUAL_SAMPLE_SIZE).select(
        "order_id", "review_score", "sentimiento", "confianza", "tipo", "review_comment_message",
        F.lit(None).cast("string").alias("es_discrepancia_real"))

    def build(folder: str) -> None:
        sample.coalesce(1).write.option("header", "true").option("escape", '"').csv(f"{folder}/sample")

    folder, _ = materialise_folder(pipe.store, "manual_review", stage_key("manual-v1", version), build,
                                   marker="sample/_SUCCESS")
    return spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(
        f"{folder}/sample").select(
        "order_id", F.col("review_score").cast("int"), "sentimiento", F.col("confianza").cast("double"), "tipo",
        "review_comment_message", "es_discrepancia_real")


def manual_review_precision(spark: SparkSession, data_dir: str, labelled_path: str | None = None) -> DataFrame:
    """Share of true discrepancies among hand-labelled rows, extrapolated.

    Reads the labelled sample (comma or semicolon, UTF-8 or Latin-1, as a
    spreadsheet may save it); without a path, the exported sample itself.
    """
    pipe, _, version = _features_and_store(spark, data_dir)
    if labelled_path is None:
        manual_review_sample(spark, data_dir)
        folder = pipe.store.root + f"/manual_review/{stage_key('manual-v1', version)}"
        fs = pipe.store._fs(folder)
        attempts = sorted(s.getPath().toString() for s in fs.listStatus(pipe.store._path(folder)))
        labelled_path = f"{attempts[-1]}/sample"
    labelled = read_delimited(spark, labelled_path, expected=["order_id", "es_discrepancia_real"])
    marks = labelled.select(F.col("es_discrepancia_real").try_cast("double").alias("mark")).where(
        F.col("mark").isNotNull())
    total = _discrepancies(spark, data_dir).count()
    stats = marks.agg(F.count(F.lit(1)).cast("long").alias("n_labelled"), F.avg("mark").alias("precision"))
    return stats.select("n_labelled", "precision", F.lit(total).cast("long").alias("n_discrepancies"),
                        (F.col("precision") * F.lit(float(total))).alias("estimated_true_discrepancies"))


def _text_classifier(spark: SparkSession, data_dir: str):
    """Fit (or reuse) the text classifier; returns its stage folder."""
    pipe, features, version = _features_and_store(spark, data_dir)

    def build(folder: str) -> None:
        docs = tm.labelled_documents(review_texts(features))
        model, indexer, vectors = tm.fit(docs)
        model.write().overwrite().save(f"{folder}/model")
        indexer.write().overwrite().save(f"{folder}/vocabulary")
        spark.createDataFrame(tm.top_terms(model, indexer), "class string, rank int, term string, coefficient double"
                              ).write.parquet(f"{folder}/top_terms")
        tm.predict(model, vectors).write.parquet(f"{folder}/predictions")

    folder, _ = materialise_folder(pipe.store, "text_classifier", stage_key("text-clf-v2", version), build,
                                   marker="predictions/_SUCCESS")
    return folder


def text_polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _text_classifier(spark, data_dir)
    test = spark.read.parquet(f"{folder}/predictions").where(F.col("is_test"))
    report = summarise_macro(macro_metrics(test, "label", "predicted", list(tm.LABELS)))
    return report.select("class", "precision", "recall", "f1", "support", "accuracy")


def top_terms_per_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_text_classifier(spark, data_dir)}/top_terms")


def _both_models(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _text_classifier(spark, data_dir)
    own = spark.read.parquet(f"{folder}/predictions").where(F.col("is_test"))
    pre = scored_reviews(spark, data_dir).select("order_id", "review_comment_message", "polaridad_texto", "confianza")
    return own.join(pre, ["order_id", "review_comment_message"])


def text_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro F1 and recall per class of both models on the same test texts."""
    both = _both_models(spark, data_dir).persist()
    out = None
    for name, col in (("own_tfidf_lr", "predicted"), ("pretrained_sentiment", "polaridad_texto")):
        real, pred = F.col("label"), F.col(col)
        aggs = [F.avg((pred == real).cast("double")).alias("accuracy"), F.count(F.lit(1)).cast("long").alias("n_test")]
        f1s = []
        for c in tm.LABELS:
            tp = F.count_if((pred == c) & (real == c))
            precision = F.coalesce(F.try_divide(tp.cast("double"), F.nullif(F.count_if(pred == c), F.lit(0))), F.lit(0.0))
            recall = F.coalesce(F.try_divide(tp.cast("double"), F.nullif(F.count_if(real == c), F.lit(0))), F.lit(0.0))
            f1s.append(F.coalesce(F.try_divide(2 * precision * recall, F.nullif(precision + recall, F.lit(0.0))),
                                  F.lit(0.0)))
            aggs.append(recall.alias(f"recall_{c}"))
        aggs.append((sum(f1s, F.lit(0.0)) / len(f1s)).alias("f1_macro"))
        row = both.agg(*aggs).withColumn("model", F.lit(name))
        out = row if out is None else out.unionByName(row)
    return out.select("model", "accuracy", "f1_macro", *[f"recall_{c}" for c in tm.LABELS], "n_test")


def text_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real against predicted class of the trained classifier and of the word-list scorer, on the same held-out texts."""
    classes = ("negativo", "neutral", "positivo")
    models = F.explode(F.create_map(F.lit("tfidf"), "predicted", F.lit("lexicon"), "polaridad_texto"))
    both = _both_models(spark, data_dir).select(F.col("label").alias("real"), models.alias("model", "predicted"))
    counts = both.replace("neutro", "neutral", ["real", "predicted"]).groupBy("model", "real", "predicted").agg(
        F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(m, r, p) for m in ("tfidf", "lexicon") for r in classes for p in classes],
                                  "model string, real string, predicted string")
    full = cells.join(counts, ["model", "real", "predicted"], "left").select(
        "model", "real", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("count"))
    return full.withColumn("pct", _share_of("model", "real"))


def text_model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    both = _both_models(spark, data_dir)
    own_right = F.col("predicted") == F.col("label")
    pre_right = F.col("polaridad_texto") == F.col("label")
    kind = F.when(own_right & ~pre_right, "own_right_pretrained_wrong").when(
        ~own_right & pre_right, "pretrained_right_own_wrong")
    tagged = both.withColumn("case", kind).where(F.col("case").isNotNull())
    rank = F.row_number().over(Window.partitionBy("case").orderBy(
        _sample_order(F.col("order_id"), F.col("review_comment_message"))))
    return tagged.withColumn("n", rank).where(F.col("n") <= DISAGREEMENT_SAMPLE).select(
        "case", "order_id", "review_score", "label", "predicted", F.col("polaridad_texto").alias("pretrained"),
        F.substring("review_comment_message", 1, 90).alias("preview"))


def negative_tone_share_by_category(spark: SparkSession, data_dir: str,
                                    min_reviews: int = NEGATIVE_TONE_MIN_REVIEWS) -> DataFrame:
    """Share of negative-toned reviews per category (support >= min_reviews), top 8.

    An order counts for the category of its first line.
    """
    lines = FeaturePipeline(spark, data_dir).run()["unified"]
    name = trim_space(F.coalesce("product_category_name_english", F.lit(NO_CATEGORY)))
    category = lines.groupBy("order_id").agg(F.min_by(name, F.struct("order_item_id", name)).alias("category"))
    scored = scored_reviews(spark, data_dir).join(category, "order_id", "left")
    per_cat = scored.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        (F.avg((F.col("polaridad_texto") == "negativo").cast("double")) * 100.0).alias("pct_negative"))
    kept = per_cat.where(F.col("n_reviews") >= min_reviews)
    rank = F.row_number().over(Window.orderBy(F.col("pct_negative").desc(), F.col("category")))
    return kept.withColumn("rank", rank.cast("int")).where(F.col("rank") <= 8).select(
        "rank", F.col("category").alias("product_category_name_english"), "n_reviews", "pct_negative")


def model_metadata(spark: SparkSession, data_dir: str) -> str:
    return json.dumps({"text_classifier": _text_classifier(spark, data_dir)})
