"""The text operators applied to whole tables of a data folder, each with a short digest of what it found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    byte_cnn,
    chat_format,
    collocations,
    host_reputation,
    lexical_search,
    order_minhash,
    packing,
    phrase_automata,
    pii_crf,
    repeated_bytes,
    repetition,
    spaced_seeds,
    text_density,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and how much of the passage is equal."""
    return spaced_seeds.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of 4096 tokens: one row per piece of a document, with a checksum of its ids."""
    tokens = packing.tokenised(_table(spark, data_dir, "documents"), packing.vocabulary_path())
    return packing.packed(tokens).withColumn("ids_crc32", packing.ids_checksum(F.col("ids"))).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, and how many fixed patterns matched."""
    return pii_crf.inspected(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "personal_data.*").drop("masked")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one has: words before and gone, and a checksum of the rest."""
    left = phrase_automata.without_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that stand more than once: bytes before and gone, and a checksum of the rest."""
    left = repeated_bytes.without_repeated_bytes(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a network fitted on two thirds of the labelled ones; the rest are held out."""
    documents, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = byte_cnn.fitted_on(documents, labels.where(~held_out))
    scored = byte_cnn.scored(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by the longest fitting rule or else by the reputation of its host."""
    return host_reputation.judged_pages(*(_table(spark, data_dir, name) for name in ("pages", "documents", "labels")))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts and the like."""
    pages = text_density.extracted(_table(spark, data_dir, "pages"), into="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of repetition for every document, and whether it is kept.

    Fewer than 10 words, or repeats over more than a fifth of the words, fail a
    document outright; the length of its longest repeat may still reject it.
    """
    measured = repetition.measured_documents(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "repetition")
    failed = repetition.fails_outright(F.col("repetition"))
    kept = ~failed & repetition.is_kept(F.col("repetition"))
    return measured.select("doc_id", "repetition.*", failed.alias("base_failed"), kept.alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near-duplicates and of its exact copies."""
    return order_minhash.near_duplicates(_table(spark, data_dir, "documents"))


def firm_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best, to find what it was taken from or what resembles it."""
    return lexical_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation of (conv_id, turn, role, text) as a training text, read back and told by checksums.

    ``turns_sha256`` covers role and text of all turns, ``loss_sha256`` the text to be learned.
    """
    messages = conversations.select("conv_id", "turn", "role", chat_format.as_parts("text").alias("parts"))
    said = F.transform("turns", lambda one: F.concat(one["role"], F.lit("\n"), one["text"], F.lit("\n")))
    read = chat_format.read_back(chat_format.formatted(messages))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.col("n_chars").alias("formatted_chars"),
    )
