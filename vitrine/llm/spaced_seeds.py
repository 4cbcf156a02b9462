"""Benchmark passages in training documents, found with spaced seeds.

A seed is a mask over consecutive words that looks at some of them and ignores
the rest, so a copied passage is still found when single words in it were
replaced. Hashes of the masked words of every benchmark item are joined with
those of every document; around each hit the two texts are compared word by
word, and a stretch of mostly equal words is a leak. Items that are too short
for a seed are looked up by the hash of all their words.

Everything is a DataFrame expression: a document's words are read, hashed and
looked up in one pass over the table, without moving the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that each seed looks at, by distance from its first; it ignores those between.
SEEDS = ((0, 1, 4, 6), (0, 2, 3, 7))
#: Items of so many words up to a seed's length leak where all of them stand in a row; shorter ones only as a whole document.
SHORTEST = 5
#: A leak has this many aligned words, or the whole item if that is shorter ...
STRETCH_WORDS = 20
#: ... of which this share is equal.
EQUAL_SHARE = 0.8
#: Benchmark words whose hashes are broadcast at a time; a larger benchmark takes more passes over the documents.
BLOCK_WORDS = 500_000

_SEED_WORDS = min(seed[-1] for seed in SEEDS) + 1
#: Characters of scripts without spaces between words; each is read as a word.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"


def words(text: str | Column) -> Column:
    """Lower-case words of letters, marks and digits; punctuation and case do not count."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")
    return F.split(F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def _seed_hits(rows: DataFrame, keep: list[str], seeds: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row per seed and place in ``words``: the columns to ``keep``, ``place`` from 0, and ``seed`` with the hash."""
    offsets = sorted({offset for seed in seeds for offset in seed})
    shifted = F.arrays_zip(*[F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}") for offset in offsets])
    placed = rows.select(*keep, F.posexplode(shifted).alias("place", "near"))
    # A seed that reaches past the end sees nulls there.
    hashes = [
        F.when(F.col(f"near.w{seed[-1]}").isNotNull(), F.xxhash64(F.lit(repr(seed)), *[f"near.w{offset}" for offset in seed]))
        for seed in seeds
    ]
    return placed.select(*keep, "place", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def _best_stretch() -> tuple[Column, Column]:
    """``equal``, whether aligned words are equal, and the most of them in any stretch, over the stretch's length."""
    length = F.least(F.lit(STRETCH_WORDS), F.col("item_length"))
    equal = F.zip_with("doc_part", "item_part", lambda x, y: F.coalesce(x == y, F.lit(False)).cast("int"))
    start = F.sequence(F.lit(1), F.greatest(F.size("item_part") - length + 1, F.lit(1)))
    count = lambda at: F.aggregate(F.slice("equal", at, length), F.lit(0), lambda total, one: total + one)
    return equal, F.array_max(F.transform(start, count)) / length


def leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``key``, ``item``, ``equal_share`` and ``place`` for every document that holds a passage of a benchmark item.

    ``equal_share`` is that of the best stretch and ``place`` the word of the
    document at which the item would start. Items of fewer than ``SHORTEST``
    words are reported for documents that hold nothing else. Null and empty
    texts and rows without a key are never reported. Repeated rows count once.
    """
    items = benchmark.where(F.col(item).isNotNull() & F.col(text).isNotNull()).select(F.col(item).alias("item"), words(text).alias("words")).distinct()
    items = items.where("words[0] != ''")
    size = items.agg(F.sum(F.size("words")).alias("n")).first().n or 0
    short = sorted(row[0] for row in items.where(F.size("words").between(SHORTEST, _SEED_WORDS - 1)).select(F.size("words")).distinct().collect())
    whole = {n: tuple(range(n)) for n in short}
    blocks = max(1, -(-size // BLOCK_WORDS))
    docs = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("doc"), words(text).alias("words"))
    found = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == number)
        parts = [(block.where(F.size("words") >= _SEED_WORDS), SEEDS), *[(block.where(F.size("words") == n), (seed,)) for n, seed in whole.items()]]
        seeds = reduce(DataFrame.union, [_seed_hits(rows.withColumn("item_words", F.col("words")), ["item", "item_words"], masks) for rows, masks in parts])
        hits = _seed_hits(docs, ["doc", "words"], (*SEEDS, *whole.values())).join(F.broadcast(seeds.withColumnRenamed("place", "item_place")), "seed")
        # Only hits cut their words out of the document, and all hits of one alignment become one row.
        begin = F.col("place") - F.col("item_place")
        found.append(hits.select(
            "doc", "item", begin.alias("place"), F.size("item_words").alias("item_length"),
            F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("item_words") + F.least(begin, F.lit(0))).alias("doc_part"),
            F.slice("item_words", F.greatest(-begin, F.lit(0)) + 1, F.size("item_words")).alias("item_part"),
        ))
    aligned = reduce(DataFrame.unionByName, found).groupBy("doc", "item", "place").agg(
        F.max("item_length").alias("item_length"), F.max("doc_part").alias("doc_part"), F.max("item_part").alias("item_part")
    )
    equal, share = _best_stretch()
    alike = aligned.withColumn("equal", equal).withColumn("equal_share", share).where(F.col("equal_share") >= EQUAL_SHARE)
    best = F.max(F.struct("equal_share", (-F.col("place")).alias("back"))).alias("best")
    every = alike.groupBy("doc", "item").agg(best).select("doc", "item", "best.equal_share", (-F.col("best.back")).alias("place"))
    tiny = docs.where(F.size("words") < SHORTEST).join(items, "words").select("doc", "item", F.lit(1.0).alias("equal_share"), F.lit(0).alias("place")).distinct()
    return every.union(tiny).select(F.col("doc").alias(key), F.col("item").alias(item), "equal_share", "place")
