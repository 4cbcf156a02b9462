"""Review-text analytics: unique texts, clean words, word bags, search, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import collapse_spaces, star_polarity, trim_space
from vitrine.functions.text import clean_text, with_accents_stripped, with_bigrams, word_tokens
from vitrine.session import scratch_dir

# Portuguese stop words used when no other list is given (lower-case ASCII,
# accents removed), in their original order.
PORTUGUESE_STOP_WORDS = (
    "de a o que e do da em um para com nao uma os no se na por mais as dos como mas "
    "ao ele das a sua ou quando muito nos ja eu tambem so pelo pelas pela ate isso "
    "ela entre depois sem mesmo aos seus quem nas me esse eles voce essa num nem "
    "suas meu as minha numa pelos elas qual sera nos tenho lhe deles essas esses "
    "pelas este fosse dela tu te voces vos lhes meus minhas teu tua teus tuas "
    "nosso nossa nossos nossas dele"
).split()

# Extra words the dashboard drops from its word clouds.
DASHBOARD_EXTRA_STOP_WORDS = ("produto", "pedido")

BAGS = ("all", "negative", "positive")
POLARITY_ORDER = ("negativo", "neutro", "positivo")

#: A vocabulary of so many terms is small enough for every task.
FEW_TERMS = 500_000


def review_texts(features: DataFrame) -> DataFrame:
    """One row per (order_id, review_comment_message) of commented item rows.

    An order's items repeat its review; de-duplicating before any text work
    keeps multi-item orders from counting several times.
    """
    return features.where(F.col("tiene_comentario") == 1).groupBy("order_id", "review_comment_message").agg(
        F.first("review_score", ignorenulls=True).alias("review_score"),
        F.max("order_purchase_timestamp").alias("order_purchase_timestamp"),
    )


def with_clean_text(texts: DataFrame) -> DataFrame:
    return texts.withColumn("review_limpia", clean_text("review_comment_message"))


def dedup_report(features: DataFrame) -> DataFrame:
    commented = features.where(F.col("tiene_comentario") == 1)
    per_text = commented.groupBy("order_id", "review_comment_message").agg(F.count(F.lit(1)).alias("n"))
    return per_text.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_with_text"),
        F.count(F.lit(1)).cast("long").alias("unique_texts"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicates_removed"),
        F.count_if(F.length(trim_space("review_comment_message")) == 0).cast("long").alias("blank_texts"),
    )


def bag_tokens(cleaned: DataFrame, stop_words=PORTUGUESE_STOP_WORDS) -> DataFrame:
    """(bag, token) rows: kept words of each text, once per bag it belongs to.

    Stop words are a literal array checked with ``array_contains`` inside the
    row expression: the list is a bounded parameter, so no join is needed.
    """
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]) if stop_words else F.array().cast("array<string>")
    words = F.filter(
        F.split(F.col("review_limpia"), " "),
        lambda w: (F.length(w) > 2) & ~F.array_contains(stops, w),
    )
    score = F.col("review_score")
    bags = F.filter(
        F.array(F.lit("all"), F.when(score <= 2, F.lit("negative")), F.when(score >= 4, F.lit("positive"))),
        lambda b: b.isNotNull(),
    )
    return cleaned.select(F.explode(bags).alias("bag"), words.alias("words")).select(
        "bag", F.explode("words").alias("token"))


def top_tokens(tokens: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Per bag the top-n tokens by count (ties by token), with bag totals."""
    counts = tokens.groupBy("bag", "token").agg(F.count(F.lit(1)).cast("long").alias("count"))
    totals = counts.groupBy("bag").agg(F.sum("count").cast("long").alias("bag_tokens"), F.max("count").alias("bag_max"))
    # A rank filtered by a constant lets each task keep only its own first words before the shuffle.
    order = Window.partitionBy("bag").orderBy(F.col("count").desc(), F.col("token"))
    first = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(limits.values()))
    limit = F.coalesce(*[F.when(F.col("bag") == b, F.lit(n)) for b, n in limits.items()], F.lit(0))
    return first.where(F.col("rank") <= limit).join(F.broadcast(totals), "bag").select(
        "bag", "token", "count", "rank", "bag_tokens", "bag_max")


def search(texts: DataFrame, phrase: str, score_range: tuple[int, int] | None = None, limit: int = 80,
           preview_chars: int = 90) -> DataFrame:
    """Texts containing ``phrase`` (literal, case-insensitive), latest first."""
    needle = phrase.lower()
    cond = F.locate(needle, F.lower(F.col("review_comment_message"))) > 0
    cond = F.coalesce(cond, F.lit(False))
    if score_range is not None:
        cond = cond & F.col("review_score").between(*score_range)
    hits = texts.where(cond)
    n_matches = hits.count()
    top = hits.orderBy(F.col("order_purchase_timestamp").desc_nulls_last(), F.col("order_id")).limit(limit)
    return top.select(
        "order_id", "review_score",
        F.substring(collapse_spaces("review_comment_message"), 1, preview_chars).alias("preview"),
        "order_purchase_timestamp",
        F.lit(n_matches).cast("long").alias("n_matches"),
    )


def tfidf_documents(texts: DataFrame) -> DataFrame:
    """Term lists (words and adjacent word pairs) of accent-stripped text."""
    stripped = with_accents_stripped(texts, "review_comment_message", "_stripped")
    # Words are a column of their own, or each pair would split the whole text again.
    return stripped.withColumn("_words", word_tokens("_stripped")).select(
        "order_id", "review_comment_message", "review_score",
        F.xxhash64("review_comment_message").alias("text_hash"),
        with_bigrams(F.col("_words")).alias("terms"),
    )


def tfidf_weights(docs: DataFrame, min_df: int = 3, vocabulary_docs: DataFrame | None = None) -> DataFrame:
    """(order_id, text_hash, term, weight) with smooth idf, sublinear tf, L2 rows.

    tf = 1 + ln(count), idf = ln((1 + N) / (1 + df)) + 1 over the documents
    of ``vocabulary_docs`` (default: the same documents), keeping terms in at
    least ``min_df`` of them; each document's weights get unit length.
    """
    key = ["order_id", "text_hash"]
    scratch_dir(docs.sparkSession)  # the checkpoint needs a folder

    def terms_of(texts: DataFrame) -> DataFrame:
        # Whole term lists are dealt by text. Counts and lengths of a text then need no shuffle of single terms.
        return texts.select(*key, "terms").repartition(*key).select(*key, F.explode("terms").alias("term"))

    known = docs if vocabulary_docs is None else vocabulary_docs
    vocab = terms_of(known).distinct().groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df).select(
        "term", (F.log((1.0 + known.count()) / (1.0 + F.col("df"))) + 1.0).alias("idf")).checkpoint()
    counts = terms_of(docs).groupBy(*key, "term").agg(F.count(F.lit(1)).alias("tf_count"))
    raw = counts.join(F.broadcast(vocab) if vocab.count() <= FEW_TERMS else vocab, "term").select(
        *key, "term", ((1.0 + F.log(F.col("tf_count"))) * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*key)))
    return raw.select(*key, "term", (F.col("w") / norm).alias("weight"))


def polarity_distribution(texts: DataFrame) -> DataFrame:
    """Star polarity counts over unique texts, fixed order, empty classes shown."""
    spark = texts.sparkSession
    counts = texts.groupBy(star_polarity("review_score").alias("polarity")).agg(F.count(F.lit(1)).alias("n"))
    domain = spark.createDataFrame([(i + 1, p) for i, p in enumerate(POLARITY_ORDER)] + [(4, None)],
                                   "position int, polarity string")
    full = domain.join(counts, domain["polarity"].eqNullSafe(counts["polarity"]), "left").select(
        domain["position"], domain["polarity"], F.coalesce(counts["n"], F.lit(0)).cast("long").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    out = full.select("position", "polarity", "count",
                      F.try_divide(F.col("count") * 100.0, F.nullif(total, F.lit(0))).alias("pct"))
    return out.where((F.col("position") <= 3) | (F.col("count") > 0))
