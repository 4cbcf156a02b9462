"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import in_few_parts, stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges`` (a, b): the smallest id that it is linked to, at any distance.

    Each step gives a node the smallest label among its neighbours and the
    label of its own label, so the distance covered doubles; labels are
    written to the shared folder after every step. Edges only ever join and
    group by a node, so a node with very many links is split like any skewed key.
    """
    n = 2 * edges.count()
    both = stored(in_few_parts(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), n), "edges")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component"))
    labels = stored(in_few_parts(labels, n), "labels")
    while True:
        # A label is one more neighbour, so one join and one grouping do for both.
        near = both.select("a", "b", F.lit(None).alias("own")).union(labels.select("id", "component", "component"))
        seen = near.join(labels, near.b == labels.id).groupBy("a").agg(F.min("component").alias("component"), F.min("own").alias("before"))
        moved = stored(in_few_parts(seen.withColumnRenamed("a", "id"), n), "labels")
        labels = moved.select("id", "component")
        if moved.where("component != before").isEmpty():
            return labels
