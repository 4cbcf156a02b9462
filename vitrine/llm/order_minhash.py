"""Near-duplicate documents by order MinHash and banded alignment.

A text is read as its 5-word shingles, each labelled with how often it has
occurred before. For every band the two shingles with the smallest hashes are
kept in the order in which they stand in the text, so texts with the same
shingles in another order tend to differ. Texts that share the pair of a band
form a bucket.

Two texts that share 80 % of their shingles in order agree in a band with
probability 0.64. They are aligned if they agree in two of the twelve bands,
which all but one in ten thousand such pairs do, and if their numbers of
shingles and their parities allow that much in common. Parities are bits that
each shingle of a text flips, so every difference between two texts shows in one
bit at most. They spare nearly all alignments that would fail. The alignment
decides: shingles in common, in the same order, over all shingles of either
text must reach 0.8. Links join texts into groups.

Copies of one text need not resemble each other, so one comparison per text
and bucket is not enough. Each round picks heads in every bucket, texts with
the commonest bands first, and compares them with the texts of the bucket that
are not yet in their group. A head is then done with. Rounds take more and
more heads, until the last takes every text that is left. So every pair that
agrees in two bands was compared or joined by others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.shared import bound_batches, in_few_parts, stored, with_group
from vitrine.llm.wordhash import TextBatch, mix, prefix_hash, slices, span_hash

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 12
#: Bands in which two texts must agree before they are aligned.
AGREEING_BANDS = 2
#: Words of 64 bits with the parities of a text.
PARITY_WORDS = 32
#: Each round takes up to so many times the heads of the one before from a bucket.
MORE_HEADS = 64


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, ``first`` with the bounds of each text, and a hash of each text's words.

    The n-th occurrence of a shingle in a text hashes differently from the
    others. A text of one to four words is one shingle; one without words has none.
    """
    batch = TextBatch(texts)
    begin, end, first = batch.words()
    words = prefix_hash(span_hash(batch.byte_prefix(), begin, end))
    whole = span_hash(words, first[:-1], first[1:]) + np.diff(first).astype(np.uint64)
    n_words = np.diff(first)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    text_of = np.repeat(np.arange(len(batch)), counts)
    start = np.arange(bounds[-1]) - bounds[text_of] + first[text_of]
    hashes = span_hash(words, start, np.minimum(start + SHINGLE_WORDS, first[1:][text_of]))
    own = hashes ^ mix(text_of.astype(np.uint64), 11)
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), dtype=bool)
    new[1:] = own[order][1:] != own[order][:-1]
    before = np.empty(len(own), dtype=np.int64)
    before[order] = np.arange(len(own)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(own) else 0
    again = np.flatnonzero(before)
    hashes[again] = mix(hashes[again] + before[again].astype(np.uint64), 13)
    return hashes, bounds, whole


def sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` values for each text that has shingles."""
    counts = np.diff(bounds)
    full = counts > 0
    start, counts = bounds[:-1][full], counts[full]
    out = np.zeros((len(start), BANDS), dtype=np.uint64)
    if not len(start):
        return out
    for band in range(BANDS):
        ranked = hashes * (mix(np.array([band], dtype=np.uint64), 17) | np.uint64(1))
        picks = []
        for _ in range(2):
            least = np.minimum.reduceat(ranked, start)
            at = np.flatnonzero(ranked == np.repeat(least, counts))
            text = np.searchsorted(start, at, side="right") - 1
            _, once = np.unique(text, return_index=True)  # a text of one shingle picks it twice
            picks.append(at[once])
            ranked[picks[-1]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        left, right = np.minimum(*picks), np.maximum(*picks)
        out[:, band] = mix(mix(hashes[left], 19) + hashes[right], band)
    return out


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``PARITY_WORDS`` words for each text: bits that are set where an odd number of its shingles fall."""
    bits = 64 * PARITY_WORDS
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place, times = np.unique(text_of * bits + (hashes % np.uint64(bits)).astype(np.int64), return_counts=True)
    odd = place[times % 2 == 1]
    out = np.zeros((len(bounds) - 1) * PARITY_WORDS, dtype=np.uint64)
    if len(odd):
        word, first = np.unique(odd // 64, return_index=True)
        out[word] = np.bitwise_or.reduceat(np.uint64(1) << (odd % 64).astype(np.uint64), first)
    return out.reshape(-1, PARITY_WORDS)


def _in_order(positions: list[int]) -> int:
    """Length of the longest increasing run that can be picked from ``positions``."""
    tails: list[int] = []
    for p in positions:
        k = bisect_left(tails, p)
        tails[k : k + 1] = [p]
    return len(tails)


def aligned_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Shingles that both texts of a row share in the same order, over all shingles of either.

    Shingles further apart than the band are not aligned: the band is as wide
    as two texts of the wanted similarity can drift apart, so it changes no
    similarity at or above that.
    """
    (a, a_bounds, _), (b, b_bounds, _) = labelled_shingles(left), labelled_shingles(right)
    rows = np.arange(len(left), dtype=np.uint64)
    n_a, n_b = np.diff(a_bounds), np.diff(b_bounds)
    _, i, j = np.intersect1d(a ^ mix(np.repeat(rows, n_a), 23), b ^ mix(np.repeat(rows, n_b), 23), return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    row = np.searchsorted(a_bounds, i, side="right") - 1
    i, j = i - a_bounds[row], j - b_bounds[row]
    near = np.abs(i - j) <= np.ceil((n_a + n_b) * (1 - SIMILARITY) / (1 + SIMILARITY))[row]
    row, j = row[near], j[near]
    common = np.bincount(row, minlength=len(left))
    crossed = np.unique(row[1:][(row[1:] == row[:-1]) & (j[1:] < j[:-1])])
    for r in crossed:
        low, high = np.searchsorted(row, [r, r + 1])
        common[r] = _in_order(j[low:high].tolist())
    return common / np.maximum(n_a + n_b - common, 1)


def _may_be_alike(band: Column) -> Column:
    """Whether a head and a text of its bucket have to be aligned; true in the first band in which they agree only.

    Texts that differ in d shingles have parities that differ in d bits at
    most, so no pair of the wanted similarity fails for its parities.
    """
    # An agreement in an earlier band outweighs all others. Each band is compared once: Java leaves larger conditions uncompiled.
    weighed = [F.when(F.col("head_bands")[n] == F.col("bands")[n], F.when(band > n, -BANDS).otherwise(1)).otherwise(0) for n in range(BANDS)]
    agreeing = reduce(Column.__add__, weighed)
    apart = F.aggregate(F.zip_with("head_parities", "parities", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, one: total + one)
    close = F.least("shingles", "head_shingles") >= SIMILARITY * F.greatest("shingles", "head_shingles")
    allowed = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("shingles") + F.col("head_shingles")) + 1e-6
    return close & (agreeing >= AGREEING_BANDS) & (apart <= allowed)


def _candidates(members: DataFrame, sketched: DataFrame) -> DataFrame:
    """``head`` and ``id`` of all texts to align: heads with the texts of their buckets that are in other groups."""
    full = members.join(sketched, "id")
    heads = full.where("is_head").select("bucket", *[F.col(c).alias(f"head_{c}") for c in ("id", "group", "shingles", "bands", "parities")])
    # Two heads of a bucket meet once.
    others = (F.col("group") != F.col("head_group")) & (~F.col("is_head") | (F.col("head_id") < F.col("id")))
    return heads.join(full, "bucket").where(others & _may_be_alike(F.col("band"))).select(F.col("head_id").alias("head"), "id")


def _groups(distinct: DataFrame, texts: DataFrame) -> DataFrame | None:
    """``(id, component)`` for every text of ``distinct`` that has near-duplicates; None if there are none."""
    kind = texts.schema["id"].dataType.simpleString()

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = aligned_similarity(batch.column(2), batch.column(3)) >= SIMILARITY
            yield batch.select([0, 1]).filter(pa.array(alike))

    banded = distinct.select("id", F.posexplode("bands").alias("band", "pair")).select("id", "band", F.xxhash64("band", "pair").alias("bucket"))
    n = distinct.count()
    sizes = stored(in_few_parts(banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), n), "buckets")
    shared = stored(in_few_parts(with_group(banded, sizes, "bucket", "size"), n), "shared")
    common = shared.groupBy("id").agg(F.sum("size").alias("weight"), F.count("*").alias("n")).where(F.col("n") >= AGREEING_BANDS).drop("n")
    sketched = stored(in_few_parts(distinct.join(common.hint("merge"), "id"), n), "sketched")
    # The ids grow with the corpus, so they are never broadcast: texts move once, then only those to be aligned.
    needed = stored(in_few_parts(texts.join(sketched.select("id").hint("merge"), "id", "left_semi"), n), "texts")

    members = shared.select("id", "band", "bucket").join(sketched.select("id", "weight"), "id").withColumn("group", F.col("id"))
    links, groups, most = None, None, 1
    largest = sizes.agg(F.max("size")).first()[0] or 0
    while True:
        members = stored(members, "members")
        several = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        members = members.join(several, "bucket", "left_semi")
        last = most > 1 and most >= largest
        if last:
            marked = stored(members.withColumn("is_head", F.lit(True)), "marked")
        else:
            best = members.groupBy("bucket", F.pmod(F.xxhash64("id"), F.lit(most)).alias("part")).agg(F.max(F.struct("weight", "id")).alias("best"))
            heads = best.select("bucket", F.col("best.id").alias("id"), F.lit(True).alias("chosen"))
            marked = stored(members.join(heads, ["bucket", "id"], "left").withColumn("is_head", F.coalesce("chosen", F.lit(False))).drop("chosen"), "marked")
        if marked.isEmpty():
            return groups
        candidates = stored(_candidates(marked, sketched), "candidates")
        left, right = needed.toDF("head", "head_text"), needed
        aligned = candidates.join(left, "head").join(right, "id").select(F.col("head").alias("a"), F.col("id").alias("b"), "head_text", "text")
        found = stored(aligned.mapInArrow(verify, f"a {kind}, b {kind}"), "links")
        members = marked.where("not is_head").drop("is_head")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = components(links)
        if last:
            return groups
        if groups is not None:
            members = members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
        most *= MORE_HEADS


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``group_id`` and ``copy_of`` for every row of ``documents``.

    ``copy_of`` is the smallest key with the same words in the same order;
    ``group_id`` the smallest key of the whole group of near-duplicates, its
    own for a document without any. Texts without words belong to no group.
    Rows without a key are left out; of rows that repeat a key, one row is returned.
    """
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds, whole = labelled_shingles(batch.column(1))
            full = np.flatnonzero(np.diff(bounds))
            bands = pa.FixedSizeListArray.from_arrays(pa.array(sketches(hashes, bounds).view(np.int64).ravel()), BANDS)
            odd = pa.FixedSizeListArray.from_arrays(pa.array(parities(hashes, bounds)[full].view(np.int64).ravel()), PARITY_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(full)), pa.array(whole[full].view(np.int64)), pa.array(np.diff(bounds)[full]), bands.cast(pa.list_(pa.int64())), odd.cast(pa.list_(pa.int64()))],
                names=["id", "words", "shingles", "bands", "parities"],
            )

    texts = bound_batches(documents).select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    rows = stored(texts.mapInArrow(sketch, f"id {texts.schema['id'].dataType.simpleString()}, words bigint, shingles bigint, bands array<bigint>, parities array<bigint>"), "sketches")

    # Documents with the same words share all bands, so one of them stands for all.
    firsts = rows.groupBy("words").agg(F.min("id").alias("copy_of"))
    copies = rows.select("id", "words").join(firsts, "words").groupBy("id").agg(F.min("copy_of").alias("copy_of"))
    distinct = rows.join(firsts, (rows.id == firsts.copy_of) & (rows.words == firsts.words)).select("id", "shingles", "bands", "parities")
    groups = _groups(stored(distinct, "distinct"), texts)
    if groups is None:
        groups = firsts.select(F.col("copy_of").alias("id"), F.col("copy_of").alias("component")).limit(0)
    # Copies take the group of the text that stands for them.
    found = copies.join(groups.withColumnRenamed("id", "copy_of"), "copy_of", "left").select("id", "copy_of", F.coalesce("component", "copy_of").alias("group_id"))
    everyone = texts.select("id").distinct().join(found, "id", "left")
    return everyone.select(F.col("id").alias(key), F.coalesce("group_id", "id").alias("group_id"), F.coalesce("copy_of", "id").alias("copy_of"))
