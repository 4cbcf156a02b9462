"""The documents that fit each query text best, by weighted words.

A document is a vector of impacts, whole numbers that say how much a term adds
to its score. Vectors are sorted by length and read in buckets, longest first.
A query needs a bucket only if its own length times that of the bucket's
longest vector reaches the worst score it still wants (Cauchy-Schwarz). Inside
a bucket, the greatest impact of every term there tells which terms a document
must hold and which documents can still reach that score. Those that can are
scored again in whole numbers, so the ranking is exact.

Wanted scores come from the longest vectors, which are searched first, and rise
as a task reads on. Query texts are taken in blocks of bounded size, each
against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches, stored
from vitrine.llm.wordhash import slices

TOP = 50
#: Query texts taken at once, in bytes.
BLOCK_BYTES = 4 << 20
#: The share of the vectors, the longest ones, that sets the first wanted scores.
FIRST_SHARE = 1 / 32
#: Vectors in a bucket, at most.
BUCKET = 4096

_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


@dataclass(frozen=True)
class Block:
    """Query texts with their terms as numbers."""

    items: list
    terms: pa.Array
    queries: list[np.ndarray]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each term in turn the number of its text and its own number, and the terms by number."""
    plain = pa.array([(text or "").encode().translate(_PLAIN) for text in texts.to_pylist()], pa.large_binary())
    split = pc.split_pattern(plain, b" ")
    words = split.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(full).dictionary_encode()
    return pc.list_parent_indices(split).filter(full).to_numpy(), coded.indices.to_numpy(), coded.dictionary


def blocks(items: DataFrame, most_bytes: int) -> Iterator[Block]:
    """All rows of ``items`` (item, text), a bounded number at a time. Rows that repeat an item are read as one text."""
    texts = items.groupBy("item").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    some, size = [], 0

    def block() -> Block:
        text, number, terms = _terms(pa.array([row["text"] for row in some]))
        return Block([row["item"] for row in some], terms, [np.unique(number[text == n]) for n in range(len(some))])

    for row in texts.toLocalIterator():
        some.append(row)
        size += len(row["text"]) + 1
        if size >= most_bytes:
            yield block()
            some, size = [], 0
    if some:
        yield block()


def _counted(documents: DataFrame, terms: pa.Array) -> DataFrame:
    """``id``, ``n`` (all terms of a document), and how often it holds which of ``terms``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, number, own = _terms(batch.column(1))
            known = pc.index_in(own, terms).fill_null(-1).to_numpy()[number]
            pairs, times = np.unique(text[known >= 0] * len(terms) + known[known >= 0], return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds, values.astype(np.int32)) for values in (pairs % max(len(terms), 1), times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.bincount(text, minlength=batch.num_rows)), *lists], names=["id", "n", "terms", "times"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(count, f"id {kind}, n bigint, terms array<int>, times array<int>")


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and where each list begins and ends."""
    return lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))


def _vectors(counted: DataFrame, n_terms: int) -> DataFrame:
    """``id``, ``length``, ``terms`` and ``impacts`` of every document that holds a term, the longest first."""
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(n_terms, dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * row["count"] + 1)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (terms, bounds), (times, _) = _flat(batch.column("terms")), _flat(batch.column("times"))
            times = times.astype(np.int64)
            size = np.repeat(50 + batch.column("size").to_numpy(), np.diff(bounds))
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * size))
            sums = np.concatenate(([0.0], np.cumsum(impacts.astype(np.float64) ** 2)))
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), impacts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.sqrt(sums[bounds[1:]] - sums[bounds[:-1]])), batch.column("terms"), lists], names=["id", "length", "terms", "impacts"])

    kind = counted.schema["id"].dataType.simpleString()
    size = F.expr(f"50 * n * {total['documents']} div {max(total['terms'], 1)}").alias("size")
    weighed = counted.where("size(terms) > 0").select("id", "terms", "times", size).mapInArrow(weigh, f"id {kind}, length double, terms array<int>, impacts array<bigint>")
    return weighed.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))


def _first(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
    query = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < top))


class Bucket:
    """Vectors of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.ids, self.longest = batch.column("id"), pc.max(batch.column("length")).as_py()
        (self.terms, self.bounds), (self.impacts, _) = _flat(batch.column("terms")), _flat(batch.column("impacts"))
        order = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(batch.num_rows), np.diff(self.bounds))[order]
        self.by_term, self.starts = self.impacts[order], np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.greatest = np.zeros(n_terms, dtype=np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        self.greatest[held] = np.maximum.reduceat(self.by_term, self.starts[held])

    def able(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """The documents that may reach the score ``wanted``, by the bounds of each term."""
        if math.sqrt(len(query)) * self.longest * (1 + 1e-9) < wanted:
            return np.zeros(0, dtype=np.int64)
        query = query[np.argsort(self.greatest[query])]
        most = np.cumsum(self.greatest[query])
        spare = int(np.searchsorted(most, wanted))  # documents that hold only these terms stay below
        sums = np.zeros(len(self.ids), dtype=np.int64)
        for term in query[spare:]:
            span = slice(self.starts[term], self.starts[term + 1])
            sums[self.holders[span]] += self.by_term[span]
        return np.flatnonzero((sums > 0) & (sums + (most[spare - 1] if spare else 0) >= wanted))

    def scores(self, documents: np.ndarray, in_query: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        sizes = self.bounds[documents + 1] - self.bounds[documents]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[documents] - starts, sizes)
        return np.add.reduceat(self.impacts[at] * in_query[self.terms[at]], starts) if len(at) else np.zeros(0, dtype=np.int64)


def _best(vectors: DataFrame, block: Block, wanted: np.ndarray, top: int) -> DataFrame:
    """``query``, ``score`` and ``id`` of the best documents of each task; scores below ``wanted`` can be missing."""
    n_terms, queries = len(block.terms), block.queries

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, bounds = None, wanted.copy()
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET):
                bucket = Bucket(batch.slice(start, BUCKET), n_terms)
                found = [] if best is None else [best]
                for number, query in enumerate(queries):
                    able = bucket.able(query, bounds[number])
                    if not len(able):
                        continue
                    in_query = np.zeros(n_terms, dtype=np.int64)
                    in_query[query] = 1
                    scores = bucket.scores(able, in_query)
                    least = max(bounds[number], np.partition(scores, -top)[-top] if len(scores) > top else 1)
                    able, scores = able[scores >= least], scores[scores >= least]
                    found.append(pa.table({"query": np.full(len(able), number), "score": scores, "id": bucket.ids.take(pa.array(able))}))
                if not found:
                    continue
                best = _first(pa.concat_tables(found), top)
                query, score = best["query"].to_numpy(), best["score"].to_numpy()
                full = np.flatnonzero(np.bincount(query, minlength=len(queries)) >= top)
                bounds[full] = np.maximum(bounds[full], score[np.searchsorted(query, full, side="right") - 1])
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return vectors.mapInArrow(search, f"query bigint, score bigint, id {vectors.schema['id'].dataType.simpleString()}")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _searched(documents: DataFrame, block: Block, top: int) -> DataFrame:
    counted = stored(_counted(documents, block.terms), "term-counts")
    vectors = stored(_vectors(counted, len(block.terms)), "vectors")
    wanted = np.ones(len(block.queries), dtype=np.int64)
    limit = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
    first = stored(_ranked(_best(vectors.where(F.col("length") >= limit), block, wanted, top), top), "first-found")
    for row in first.where(F.col("rank") == top).toLocalIterator():
        wanted[row["query"]] = row["score"]
    # Vectors too short for every query are not even read.
    least = min((score / math.sqrt(len(query)) for score, query in zip(wanted.tolist(), block.queries) if len(query)), default=0.0)
    others = vectors.where((F.col("length") < limit) & (F.col("length") >= least * (1 - 1e-9)))
    return _ranked(_best(others, block, wanted, top).union(first.select("query", "score", "id")), top)


def best_documents(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents for each of ``items``: ``item``, ``rank``, ``key`` and ``score``, equal scores by key.

    Terms are runs of letters and digits; outside ASCII every character belongs
    to one, and only A-Z are lower-cased. A rare term weighs more, repeats of it
    add less and less, and long documents need more of them. Each term of an
    item counts once. Documents without any term of an item are not ranked for
    it. A null text has no terms; an item that stands in several rows is one
    text; without documents or items there are no rows.
    """
    docs = bound_batches(documents).select(F.col(key).alias("id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    kind = wanted.schema["item"].dataType.simpleString()
    found = []
    for block in blocks(wanted, block_bytes):
        names = documents.sparkSession.createDataFrame(list(enumerate(block.items)), f"query bigint, item {kind}")
        ranked = stored(_searched(docs, block, top), "found")
        found.append(ranked.join(F.broadcast(names), "query").select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score"))
    if not found:
        return docs.select(F.lit(None).cast(kind).alias(item), F.lit(0).alias("rank"), F.col("id").alias(key), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, found)
