"""Reports over the unique review texts of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import text
from vitrine.plans.pipeline import ITEM_FEATURES_SQL, item_features
from vitrine.session import scratch_dir

TOP_TOKEN_LIMITS = {"all": 15, "negative": 15, "positive": 15}
WORD_CLOUD_LIMITS = {"all": 100, "negative": 80, "positive": 80}
DEFAULT_SEARCH_PHRASE = "entrega"


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.review_texts(item_features(spark, data_dir))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.with_clean_text(_texts(spark, data_dir)).select(
        "order_id", "review_comment_message", "review_score", "review_limpia")


def review_text_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.dedup_report(item_features(spark, data_dir))


def review_top_tokens(spark: SparkSession, data_dir: str, stop_words=text.PORTUGUESE_STOP_WORDS,
                      limits: dict[str, int] | None = None) -> DataFrame:
    cleaned = text.with_clean_text(_texts(spark, data_dir))
    top = text.top_tokens(text.bag_tokens(cleaned, stop_words), limits or TOP_TOKEN_LIMITS)
    return top.select("bag", "rank", "token", "count", "bag_tokens")


def word_cloud_weights(spark: SparkSession, data_dir: str, stop_words=text.PORTUGUESE_STOP_WORDS,
                       limits: dict[str, int] | None = None) -> DataFrame:
    cleaned = text.with_clean_text(_texts(spark, data_dir))
    top = text.top_tokens(text.bag_tokens(cleaned, stop_words), limits or WORD_CLOUD_LIMITS)
    return top.select("bag", "rank", "token", "count", (F.col("count") / F.col("bag_max")).alias("weight"))


def review_text_search(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_SEARCH_PHRASE,
                       score_range: tuple[int, int] | None = None) -> DataFrame:
    return text.search(_texts(spark, data_dir), phrase, score_range)


def tfidf_review_vectors(spark: SparkSession, data_dir: str, min_df: int = 3) -> DataFrame:
    scratch_dir(spark)  # the checkpoints need a folder
    docs = text.tfidf_documents(_texts(spark, data_dir).checkpoint()).checkpoint()
    weights = text.tfidf_weights(docs, min_df=min_df)
    return weights.join(docs.select("order_id", "text_hash", "review_comment_message"),
                        ["order_id", "text_hash"]).select("order_id", "review_comment_message", "term", "weight")


def review_polarity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.polarity_distribution(_texts(spark, data_dir))


# Reference SQL. DuckDB's strip_accents keeps letters without a decomposition
# (such as ß), so non-ASCII characters are removed right after it.
REVIEW_TEXTS_SQL = ITEM_FEATURES_SQL + """, texts AS (
    SELECT order_id, review_comment_message, any_value(review_score) AS review_score,
           max(order_purchase_timestamp) AS order_purchase_timestamp
    FROM features WHERE tiene_comentario = 1 GROUP BY order_id, review_comment_message
), texts_clean AS (
    SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(
               strip_accents(lower(coalesce(review_comment_message, ''))), '[^\\x00-\\x7F]', '', 'g'),
               '[^a-z \\t\\n\\x0B\\f\\r\\x1C-\\x1F]', ' ', 'g'), '[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F]+', ' ', 'g')) AS review_limpia
    FROM texts
)"""

CLEAN_REVIEW_TEXT_SQL = REVIEW_TEXTS_SQL + """
SELECT order_id, review_comment_message, review_score, review_limpia FROM texts_clean
"""

REVIEW_TEXT_DEDUP_REPORT_SQL = ITEM_FEATURES_SQL + """, per_text AS (
    SELECT order_id, review_comment_message, count(*) AS n FROM features WHERE tiene_comentario = 1 GROUP BY ALL
)
SELECT coalesce(sum(n), 0) AS rows_with_text, count(*) AS unique_texts, coalesce(sum(n), 0) - count(*) AS duplicates_removed,
       count(*) FILTER (WHERE regexp_full_match(review_comment_message, '\\s*')) AS blank_texts
FROM per_text
"""

_STOP_LIST_SQL = ", ".join(f"'{w}'" for w in sorted(set(text.PORTUGUESE_STOP_WORDS)))

BAG_TOKENS_SQL = REVIEW_TEXTS_SQL + f""", words AS (
    SELECT review_score, unnest(string_split(review_limpia, ' ')) AS token FROM texts_clean
), kept AS (
    SELECT * FROM words WHERE length(token) > 2 AND token NOT IN ({_STOP_LIST_SQL})
), bags AS (
    SELECT 'all' AS bag, token FROM kept
    UNION ALL SELECT 'negative', token FROM kept WHERE review_score <= 2
    UNION ALL SELECT 'positive', token FROM kept WHERE review_score >= 4
), counted AS (
    SELECT bag, token, count(*) AS count FROM bags GROUP BY bag, token
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY bag ORDER BY count DESC, token) AS INTEGER) AS rank,
           sum(count) OVER (PARTITION BY bag) AS bag_tokens, max(count) OVER (PARTITION BY bag) AS bag_max
    FROM counted
)"""

REVIEW_TOP_TOKENS_SQL = BAG_TOKENS_SQL + """
SELECT bag, rank, token, count, bag_tokens FROM ranked WHERE rank <= 15
"""

WORD_CLOUD_WEIGHTS_SQL = BAG_TOKENS_SQL + """
SELECT bag, rank, token, count, count / bag_max AS weight FROM ranked
WHERE rank <= CASE bag WHEN 'all' THEN 100 ELSE 80 END
"""

REVIEW_TEXT_SEARCH_SQL = REVIEW_TEXTS_SQL + """, hits AS (
    SELECT * FROM texts WHERE contains(lower(review_comment_message), 'entrega')
)
SELECT order_id, review_score,
       left(trim(regexp_replace(review_comment_message, '\\s+', ' ', 'g'), ' '), 90) AS preview,
       order_purchase_timestamp, (SELECT count(*) FROM hits) AS n_matches
FROM hits ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id LIMIT 80
"""

REVIEW_POLARITY_DISTRIBUTION_SQL = REVIEW_TEXTS_SQL + """, pol AS (
    SELECT CASE WHEN review_score <= 2 THEN 'negativo' WHEN review_score = 3 THEN 'neutro'
                WHEN review_score >= 4 THEN 'positivo' END AS polarity, count(*) AS n
    FROM texts GROUP BY 1
), domain AS (
    SELECT * FROM (VALUES (1, 'negativo'), (2, 'neutro'), (3, 'positivo'), (4, NULL)) v(position, polarity)
), full_counts AS (
    SELECT d.position, d.polarity, coalesce(p.n, 0) AS count
    FROM domain d LEFT JOIN pol p ON d.polarity IS NOT DISTINCT FROM p.polarity
)
SELECT CAST(position AS INTEGER) AS position, polarity, count, 100e0 * count / nullif(sum(count) OVER (), 0) AS pct
FROM full_counts WHERE position <= 3 OR count > 0
"""
