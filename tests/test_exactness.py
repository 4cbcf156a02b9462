"""Quantiles, white space, styled letters and ranks on small hand-made rows."""

import numpy as np
from pyspark.sql import functions as F

from vitrine.functions.columns import collapse_spaces, trim_space
from vitrine.functions.text import clean_text
from vitrine.operators.profile import exact_quantiles


def test_quantiles_of_values_that_repeat_without_end(spark):
    halves = spark.range(400_000).select(F.lit("halves").alias("column_name"), (F.col("id") % 2).cast("double").alias("x"))
    quarters = spark.range(800_000).select(F.lit("quarters"), (F.col("id") % 4 + 1).cast("double"))
    found = {(r.column_name, r.p): r.value for r in exact_quantiles(halves.union(quarters), [0.25, 0.5, 1.0]).collect()}
    assert found == {("halves", 0.25): 0, ("halves", 0.5): 0.5, ("halves", 1.0): 1, ("quarters", 0.25): 1.75, ("quarters", 0.5): 2.5, ("quarters", 1.0): 4}


def test_quantiles_equal_linear_interpolation(spark):
    values = np.random.default_rng(1).normal(size=5000).round(2)
    rows = spark.createDataFrame([("a", float(v)) for v in values] + [("b", None), ("c", 3.0), ("c", float("nan"))], "column_name string, x double")
    found = {(r.column_name, r.p): r.value for r in exact_quantiles(rows, [0.0, 0.1, 0.95]).collect()}
    assert set(found) == {(g, p) for g in "ac" for p in (0.0, 0.1, 0.95)} and found["c", 0.95] == 3
    np.testing.assert_allclose([found["a", p] for p in (0.0, 0.1, 0.95)], np.quantile(values, [0.0, 0.1, 0.95]))


def test_all_white_space_and_styled_letters(spark):
    row = spark.createDataFrame([("\t\n casa   nova\r\n", "\U0001d428\U0001d42d\U0001d422\U0001d426\U0001d428 bomé")], "a string, b string")
    trimmed, single, clean = row.select(trim_space("a"), collapse_spaces("a"), clean_text("b")).first()
    assert (trimmed, single, clean) == ("casa   nova", "casa nova", "otimo bome")
