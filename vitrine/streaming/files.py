"""Source folders read as streams of appended files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.raw import conform, source_path
from vitrine.sources.schemas import SCHEMAS


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its methods take it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def source_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One source as a stream with its declared columns: every Parquet file that is added to it is read once."""
    path = source_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, hadoop_path = file_system(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        stream = reader.parquet(path)
    else:
        # a single-file source: watch its folder for that file name only
        stream = reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return conform(stream, SCHEMAS[name])
