"""Reading the raw sources with their declared schemas.

Each source is one table named ``<name>.parquet`` or ``<name>.csv`` (a file or
a folder of part files) under a data folder. Reading is lenient: every
declared column is cast with ``try_cast``, so a value that does not parse
becomes null instead of failing the job; a declared column missing from the
file becomes a null column. A missing source raises ``FileNotFoundError``
naming it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import prepare
from vitrine.sources.schemas import SCHEMAS, SOURCES

CSV_OPTIONS = {
    "header": "true",
    # review comments hold quoted line breaks and doubled quotes
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
}


def source_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project onto the declared columns, casting leniently."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(cols)


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        # all columns as text, named by the header, which may start with a byte-order mark
        rows = spark.read.options(**CSV_OPTIONS).csv(path)
        return rows.toDF(*[c.strip().lstrip("\ufeff") for c in rows.columns])
    return spark.read.parquet(path)


def read_source(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """One raw source as a typed DataFrame; ``fmt`` None tries parquet then csv."""
    prepare(spark)
    schema = SCHEMAS[name]
    formats = [fmt] if fmt else ["parquet", "csv"]
    for candidate in formats:
        path = source_path(data_dir, name, candidate)
        try:
            df = _read(spark, path, candidate)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                continue
            raise
        return conform(df, schema)
    raise FileNotFoundError(f"missing source '{name}' under {data_dir}")


@dataclass(frozen=True)
class RawTables:
    """The nine raw sources of one data folder."""

    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    geolocation: DataFrame
    category_translation: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def check_sources(spark: SparkSession, data_dir: str, names=SOURCES) -> None:
    """Fail early, naming every missing source."""
    missing = []
    for name in names:
        try:
            read_source(spark, data_dir, name)
        except FileNotFoundError:
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"missing sources under {data_dir}: {', '.join(missing)}")


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    check_sources(spark, data_dir)
    return RawTables(**{name: read_source(spark, data_dir, name) for name in SOURCES})


def shape_profile(name: str, df: DataFrame) -> DataFrame:
    """row_count, column_count, null_cells and duplicate_rows of one table.

    Grouping by every column gives the distinct rows (nulls compare equal) in
    one shuffle with map-side combining; null cells are counted per distinct
    row and weighted by its multiplicity.
    """
    nulls = sum((F.col(f"`{c}`").isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_n"), F.first(nulls).alias("_nulls")
    )
    return grouped.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("long").alias("null_cells"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
    )
