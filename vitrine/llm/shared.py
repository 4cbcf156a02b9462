"""What the text operators share: bounded Arrow batches and tables written to the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import scratch_dir

BATCH_BYTES = 4 << 20
#: A key is frequent if it has more than one in so many of all rows; there are never more frequent keys than this.
FREQUENT = 1000


def bound_batches(df: DataFrame) -> DataFrame:
    """Limit the Arrow batches that Python workers receive by size, not only by rows.

    Texts differ in length by orders of magnitude, so a row limit alone does
    not bound a worker's memory. The setting holds for the whole session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder and read back.

    Later jobs start from the files: a lost executor costs no recomputation of
    what stands before them, and rows that two later steps read are the same rows.
    """
    spark: SparkSession = df.sparkSession
    path = f"{scratch_dir(spark)}/vitrine-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_few_parts(df: DataFrame, rows: int, least: int = 10_000) -> DataFrame:
    """``df``, of about ``rows`` rows, in no more parts than hold ``least`` rows each.

    A small table in very many parts takes far longer to write than to compute.
    """
    return df.coalesce(1 + rows // least)


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined to the one row that ``groups`` has for their ``key``; rows without one go.

    ``size`` counts the rows of each key. Frequent keys, which would fill one
    task each, are few by definition and are sent to all tasks instead.
    """
    share = F.col(size) * FREQUENT > rows.count()
    frequent = F.broadcast(groups.where(share))
    others = rows.join(frequent.select(key), key, "left_anti").join(groups.where(~share).hint("merge"), key)
    return rows.join(frequent, key).unionByName(others)
