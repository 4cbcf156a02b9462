"""Profiling operators: null rates, value counts, quantiles, histograms, box
statistics and pairwise correlations.

Several columns are profiled at once by unpivoting them into a long
``(column_name, x)`` table, so one aggregation (one shuffle keyed by the
column name, with map-side combining) serves all of them.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unpivot(df: DataFrame, columns: list[str], value_type: str = "double", name: str = "column_name",
            value: str = "x") -> DataFrame:
    """Stack ``columns`` into (name, value) rows, casting values to one type."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in columns])
        ).alias("_kv")
    ).select(f"_kv.{name}", f"_kv.{value}")


def null_report(df: DataFrame) -> DataFrame:
    """One row per column: Spark type name, null count and null percentage."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    rows = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.typeName()).alias("data_type"),
            F.col(f"_null_{i}").cast("long").alias("null_count"),
            F.try_divide(F.col(f"_null_{i}") * 100.0, F.col("_rows")).alias("null_pct"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def value_text(c: str, dtype: T.DataType):
    """Value as text; whole doubles lose their trailing '.0' (1.0 -> '1')."""
    x = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        whole = (x == F.floor(x)) & (F.abs(x) < 1e15)
        return F.when(whole, x.cast("long").cast("string")).otherwise(x.cast("string"))
    return x.cast("string")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every value of each column with its count and share of non-null rows."""
    types = {f.name: f.dataType for f in df.schema.fields}
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(c, types[c]).alias("value"))
                      for c in columns])
        ).alias("_kv")
    ).select("_kv.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))
    non_null = F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name", "value", "count",
        F.when(F.col("value").isNotNull(), F.try_divide(F.col("count") * 100.0, non_null)).alias("pct"),
    )


QUANTILE_RANGES = 256


def exact_quantiles(long_df: DataFrame, probs: list[float], group: str = "column_name", value: str = "x") -> DataFrame:
    """Exact linear-interpolation quantiles per group: (group, p, value).

    Rows are counted per distinct value, so a value that repeats without end is
    one row. Running totals over value ranges, each a task of its own, then
    tell which value stands at a wanted rank. Nulls and NaN do not count; a
    group without any other value is left out.
    """
    x = F.col(value).cast("double")
    counts = long_df.select(F.col(group).alias("g"), x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("g", "x").agg(F.count(F.lit(1)).alias("n"))
    cuts = [i / QUANTILE_RANGES for i in range(1, QUANTILE_RANGES)]
    borders = counts.groupBy("g").agg(F.percentile_approx("x", cuts, 10_000).alias("borders"), F.sum("n").alias("total"))
    ranged = counts.join(F.broadcast(borders), "g").withColumn("range", F.size(F.filter("borders", lambda border: border < F.col("x")))).drop("borders")
    earlier = Window.partitionBy("g").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("g", "range").agg(F.sum("n").alias("rows")).select("g", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("g", "range").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = ranged.join(F.broadcast(offsets), ["g", "range"]).withColumn("upto", F.col("offset") + F.sum("n").over(within))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("upto") - F.col("n")) & (rank < F.col("upto")), F.col("x")))

    found = []
    for p in probs:
        place = F.lit(float(p)) * (F.col("total") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        share = F.max(place - F.floor(place))
        found.append(F.struct(F.lit(float(p)).alias("p"), F.when(low == high, low).otherwise(low + share * (high - low)).alias("value")))
    rows = upto.groupBy("g").agg(F.array(*found).alias("found"))
    return rows.select(F.col("g").alias(group), F.inline("found"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per column (nulls ignored)."""
    long = unpivot(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("x").cast("long").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    quartiles = exact_quantiles(long, [0.25, 0.5, 0.75]).groupBy("column_name").pivot(
        "p", [0.25, 0.5, 0.75]
    ).agg(F.first("value"))
    quartiles = quartiles.toDF("column_name", "q25", "q50", "q75")
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def histogram(df: DataFrame, columns: list[str], bins: int = 40) -> DataFrame:
    """Equal-width bins between each column's min and max, empty bins included.

    Bin b covers [lower, upper); the maximum goes to the last bin. The two
    bounds per column are scalars read first; the bin domain is a generated
    range left-joined with the counts.
    """
    spark = df.sparkSession
    long = unpivot(df, columns)
    bounds = {r["column_name"]: (r["mn"], r["mx"]) for r in
              long.groupBy("column_name").agg(F.min("x").alias("mn"), F.max("x").alias("mx")).collect()}
    mn = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(bounds.get(c, (None, None))[0])) for c in columns])
    mx = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(bounds.get(c, (None, None))[1])) for c in columns])
    width = (mx - mn) / F.lit(float(bins))
    near = F.when(mx == mn, F.lit(0)).otherwise(F.least(F.lit(bins - 1), F.floor((F.col("x") - mn) / width)))
    # The division can miss by one where a value stands on an edge, so the edges decide.
    above = (near < bins - 1) & (F.col("x") >= mn + (near + 1) * width) & (mx > mn)
    b = F.when(above, near + 1).when(F.col("x") < mn + near * width, near - 1).otherwise(near)
    counts = long.where(F.col("x").isNotNull()).groupBy("column_name", b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("count")
    )
    domain_rows = [(c, i, bounds[c][0], bounds[c][1]) for c in columns if bounds.get(c, (None,))[0] is not None
                   for i in range(bins)]
    domain = spark.createDataFrame(domain_rows, "column_name string, bin int, mn double, mx double")
    w = (F.col("mx") - F.col("mn")) / F.lit(float(bins))
    return domain.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        (F.col("mn") + F.col("bin") * w).alias("lower"),
        (F.col("mn") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group.

    Rows are counted per distinct value first, so a group that holds most rows
    brings no more than its values.
    """
    rows = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    found = exact_quantiles(rows, [0.25, 0.5, 0.75], "g", "x").groupBy("g").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    counts = rows.groupBy("g", "x").agg(F.count(F.lit(1)).alias("n"))
    fenced = counts.join(found.toDF("g", "q1", "median", "q3"), "g").withColumn("iqr", F.col("q3") - F.col("q1"))
    inside = F.col("x").between(F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr"))
    return fenced.groupBy("g", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).cast("long").alias("n_outliers"),
        F.sum("n").cast("long").alias("n"),
    ).withColumnRenamed("g", group)


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of distinct columns, pairwise complete.

    Uses population covariance over population standard deviations of the
    rows where both are present (numerically stable moment aggregates); a
    constant column or fewer than two rows gives null instead of an error.
    """
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j <= i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            k = len(pairs)
            aggs += [
                F.count_if(both).alias(f"n{k}"),
                F.covar_pop(xa, xb).alias(f"c{k}"),
                F.stddev_pop(xa).alias(f"sa{k}"),
                F.stddev_pop(xb).alias(f"sb{k}"),
            ]
            pairs.append((a, b))
    wide = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        r = F.when(
            F.col(f"n{k}") >= 2,
            F.try_divide(F.col(f"c{k}"), F.nullif(F.col(f"sa{k}") * F.col(f"sb{k}"), F.lit(0.0))),
        )
        r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        n = F.col(f"n{k}").cast("long")
        rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r"), n.alias("n")))
        rows.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), r.alias("r"), n.alias("n")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
