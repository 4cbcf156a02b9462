"""Ingestion of the raw sources into typed tables, with a shape report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.raw import check_sources, read_source, shape_profile
from vitrine.sources.schemas import SCHEMAS, SOURCES
from vitrine.sources.stages import StageStore, stage_key


def ingest_raw_tables(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Read each source with its declared schema, store it typed, report shape.

    Every source must exist (a missing one stops the job naming it). Each is
    written unchanged - nothing dropped, trimmed or de-duplicated - as Parquet
    in the stage store, and the report is computed from the stored tables.
    """
    check_sources(spark, data_dir)
    store = StageStore(spark, target_root)
    reports = []
    for name in SOURCES:
        path = None
        for fmt in ("parquet", "csv"):
            candidate = f"{data_dir.rstrip('/')}/{name}.{fmt}"
            if store.exists(candidate):
                path = candidate
                break
        key = store.fingerprint([path], salt=f"raw:{name}")
        stored, _, _ = store.materialise(f"raw_{name}", stage_key(key), lambda n=name: read_source(spark, data_dir, n))
        reports.append(shape_profile(name, stored))
    return reduce(DataFrame.unionByName, reports)


def _shape_sql() -> str:
    parts = []
    for name, schema in SCHEMAS.items():
        cols = [f.name for f in schema.fields]
        nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in cols)
        parts.append(
            f"SELECT '{name}' AS table_name, coalesce(sum(n), 0) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count, "
            f"coalesce(sum(n * nulls), 0) AS null_cells, coalesce(sum(n), 0) - count(*) AS duplicate_rows "
            f"FROM (SELECT {', '.join(cols)}, {nulls} AS nulls, count(*) AS n FROM {name} GROUP BY ALL)"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL: shape of every raw source.
INGEST_RAW_TABLES_SQL = _shape_sql()
