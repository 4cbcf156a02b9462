"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of ``docs``; the last returns the packed pieces.
Every stage's result is written as Parquet and read back before the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import order_minhash, packing, pii_crf, repetition, spaced_seeds
from vitrine.session import scratch_dir


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, or something like it that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that are too short or repeat themselves."""
    name = _new_name(docs, "repetition")
    measured = F.col(name)
    kept = ~repetition.fails_outright(measured) & repetition.is_kept(measured)
    return repetition.measured_documents(docs, into=name).where(kept).drop(name)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    repeats = order_minhash.near_duplicates(docs).where("group_id != doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold a passage of a benchmark item."""
    leaking = spaced_seeds.leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind, and their length brought up to date."""
    name = _new_name(docs, "personal_data")
    found = pii_crf.inspected(docs, into=name)
    clean = found.withColumn("text", F.col(f"{name}.masked"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as pieces of sequences of one length, with their token ids."""
    return packing.packed(packing.tokenised(docs, packing.vocabulary_path()))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{scratch_dir(spark)}/vitrine-corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
