"""Phrases whose words stand together more often than their parts stand apart.

Counts are kept as stripes: each prefix has a counter of the words that follow
it. Tasks count what they read, and the counters of a prefix are then added up
word by word, so a very common prefix is spread over many tasks. Next words
below the wanted count share one entry, as do ends of pieces, so that a stripe
still adds up to its prefix.

Most phrases are rare, and their names would fill the shuffle. So hashes are
counted first, one length after the other, and only of phrases whose two parts
that are one word shorter are frequent. Frequent hashes are marked in a bitmap
of bounded size that every task gets. Stripes name only marked phrases. One
marked by chance costs time but changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches, stored
from vitrine.llm.wordhash import TextBatch, mix, slices, span_hash

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one around it has this share of its count, in hundredths.
SUBSUMED = 80
TOP = 2000
SCALE = 2_000_000
#: Hashes are counted modulo this.
PLACES = 1 << 40
#: Bits of a bitmap for every frequent phrase, and its greatest size: 32 MB.
BITS_EACH, MOST_BITS = 64, 1 << 28
_BITMAP_BITS = 32768

_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(_ENDS + b"\t", b"\n" * len(_ENDS) + b" "))


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, int]:
    """The words of all texts as numbers, the word of each number, and the number that stands between pieces."""
    joined = "\n".join(["", *(text or "" for text in texts.to_pylist()), ""]).encode().translate(_PLAIN)
    words = pc.split_pattern(pa.array([joined.replace(b"\n", b" \n ")], pa.large_binary()), b" ").flatten()
    coded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, coded.indices[0].as_py()


class _Passage:
    """The words of several texts of one language, and which phrases among them are marked."""

    def __init__(self, texts: pa.Array, lang: str):
        self.numbers, self.dictionary, self.end = _words(texts)
        batch = TextBatch(self.dictionary)
        hashes = span_hash(batch.byte_prefix(), batch.bounds[:-1], batch.bounds[1:])
        self.hashes = mix(hashes + np.uint64(zlib.crc32(lang.encode())))[self.numbers]
        self.inner = self.numbers != self.end

    def places(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each word on."""
        count = max(len(self.numbers) - length + 1, 0)
        hashes = self.hashes[:count]
        for n in range(1, length):
            hashes = mix(hashes + self.hashes[n : n + count], n)
        return hashes % np.uint64(PLACES)

    def marked(self, length: int, bitmap: np.ndarray) -> np.ndarray:
        """Whether a marked phrase of ``length`` words begins at each word; none reaches over the end of a piece."""
        at = self.places(length) % np.uint64(8 * len(bitmap))
        found = (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        for n in range(length):
            found &= self.inner[n : n + len(found)]
        return found

    def stripes(self, length: int, shorter: np.ndarray | None, bitmap: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Phrases of ``length`` words and their counts; the last word is empty unless the phrase is marked."""
        last, named = self.numbers[length - 1 :], self.marked(length, bitmap)
        known = self.inner if shorter is None else self.marked(length - 1, shorter)[: len(last)]
        words = {f"word{n}": self.numbers[n : n + len(last)] for n in range(length - 1)}
        rows = pa.table(words | {"next": pa.array(last, mask=~named)}).filter(pa.array(known))
        counts = rows.group_by([*words, "next"], use_threads=False).aggregate([([], "count_all")])
        names = [self.dictionary.take(counts[name].combine_chunks()) for name in (*words, "next")]
        names[-1] = names[-1].fill_null(b"")
        return pc.binary_join_element_wise(*names, pa.scalar(b" ", pa.large_binary())), counts["count_all"].combine_chunks()


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, _Passage]]:
    for batch in slices(batches, "text", 4 << 20):
        for lang in batch.column("lang").unique():
            yield lang, _Passage(batch.column("text").filter(pc.equal(batch.column("lang"), lang)), lang.as_py())


def _frequent(texts: DataFrame, length: int, shorter: Broadcast | None, least: int) -> Broadcast:
    """A bitmap in which all phrases of ``length`` words with a count of ``least`` are marked. Its size is bounded."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, passage in _passages(batches):
            places = passage.places(length)
            if shorter is None:
                places = places[passage.inner]
            else:
                known = passage.marked(length - 1, shorter.value)
                places = places[known[:-1] & known[1:]]
            found, times = np.unique(places.astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], names=["place", "n"])

    counts = texts.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    places = stored(counts.where(F.col("n") >= least).select("place"), f"frequent-{length}")
    wanted = BITS_EACH * max(places.count(), 1)
    bits = min(max(1 << (wanted - 1).bit_length(), _BITMAP_BITS), MOST_BITS)
    bit = F.col("place") % bits + 1
    parts = places.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((bits // _BITMAP_BITS, _BITMAP_BITS // 8), dtype=np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bitmap.ravel())


def stripes(texts: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``prefix``, ``next`` and ``n`` for phrases of up to ``longest`` words in the columns ``lang`` and ``text``.

    The prefix of single words is empty. Next words with a count below
    ``least`` are added up in a row in which ``next`` is null.
    """
    texts = texts.select("lang", "text")
    bitmaps: list[Broadcast | None] = [None]
    for length in range(1, longest + 1):
        bitmaps.append(_frequent(texts, length, bitmaps[-1], least))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [bitmap and bitmap.value for bitmap in bitmaps]
        for lang, passage in _passages(batches):
            for length in range(1, longest + 1):
                phrases, counts = passage.stripes(length, marks[length - 1], marks[length])
                keys = pc.binary_join_element_wise(lang.cast(pa.large_binary()), phrases, pa.scalar(b"\t", pa.large_binary()))
                yield pa.RecordBatch.from_arrays([keys.cast(pa.string()), counts], names=["key", "n"])

    # One short key takes less room in the shuffle than three columns; no phrase holds a tab.
    merged = texts.mapInArrow(count, "key string, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    merged = merged.withColumn("phrase", F.substring_index("key", "\t", -1)).withColumn("last", F.substring_index("phrase", " ", -1))
    lang = F.left("key", F.length("key") - F.length("phrase") - 1)
    prefix = F.left("phrase", F.length("phrase") - F.length("last") - 1)
    named = F.when((F.col("n") >= least) & (F.col("last") != ""), F.col("last"))
    return stored(merged.groupBy(lang.alias("lang"), prefix.alias("prefix"), named.alias("next")).agg(F.sum("n").alias("n")), "stripes")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words stick together.

    Words are what stands between blanks and tabs, with A-Z in lower case;
    phrases of 2 to 4 words lie within a piece, which punctuation and line ends
    close. ``a`` counts a phrase and is ``least`` at the least. Cut in two, with
    ``l`` and ``r`` the counts of its parts, it scores 2,000,000 a / (l + r), and
    the worst cut decides. A phrase goes if it nearly always stands inside one
    that is longer. ``n`` counts all words of the language.

    A null text is empty and a null language ``und``. Equal rows all count.
    Without a frequent phrase there are no rows.
    """
    texts = bound_batches(documents).select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counters = stripes(texts, least)
    totals = counters.where("prefix = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    counts = counters.where("next is not null").select("lang", phrase.alias("phrase"), F.col("n").alias("a"))
    phrases = counts.withColumn("words", F.split("phrase", " ")).withColumn("length", F.size("words")).where("length > 1")

    # The greatest count of a phrase that is one word longer, before or behind, covers all longer ones.
    longer = phrases.where("length > 2")
    behind = longer.select("lang", F.array_join(F.slice("words", F.lit(1), F.col("length") - 1), " ").alias("phrase"), "a")
    before = longer.select("lang", F.array_join(F.slice("words", F.lit(2), F.col("length") - 1), " ").alias("phrase"), "a")
    around = behind.union(before).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(f"around is null or decimal(around) * 100 < decimal(a) * {SUBSUMED}")

    cuts = kept.select("lang", "phrase", "a", "length", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.col("length")), " ").alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")).select("lang", "phrase", "a", "worst.*")

    # A language may hold most phrases, so its first ones are picked in parts before they meet.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = worst.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
