"""Removal of every 400-byte string that stands more than once in the corpus.

Only strings around a repeated sample can repeat: from every text, places are
sampled by content so that each 400-byte string holds at least one whole
200-byte piece that is sampled wherever it stands. Pieces that several texts
or places share are confirmed by counting. The strings around these are
compared in blocks of 16 neighbours, counted from the piece. If all bytes of a
block stand elsewhere too, its strings all repeat; if the bytes that they have
in common do not, none does. Only where a repeat begins or ends within a block
are single strings compared. Everything is grouped by hash, so that even a
passage in very many documents spreads over all tasks, where sorted blocks of
suffixes would put it into one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches, stored, with_group
from vitrine.llm.wordhash import TextBatch, _slid, mix, sampled, slices, span_hash, window_hash

STRING_BYTES = 400
PIECE_BYTES = 200
BLOCK_STRINGS = 16


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, bytes, pieces, again) of texts of at least one string: a hash of the text, its sampled pieces, and those it has twice."""
    for batch in slices(batches, "text", 1 << 20):
        texts = TextBatch(batch.column(1))
        prefix, first = texts.byte_prefix(), texts.bounds
        at = sampled(window_hash(prefix, PIECE_BYTES), STRING_BYTES - PIECE_BYTES + 1)
        text_of = np.searchsorted(first, at, side="right") - 1
        at, text_of = (x[at + PIECE_BYTES <= first[1:][text_of]] for x in (at, text_of))
        hashes = span_hash(prefix, at, at + PIECE_BYTES).view(np.int64)
        long = np.flatnonzero(np.diff(first) >= STRING_BYTES)
        once, twice = [], []
        for i in long.tolist():
            own, count = np.unique(hashes[slice(*np.searchsorted(text_of, [i, i + 1]))], return_counts=True)
            once.append(own)
            twice.append(own[count > 1])
        whole = span_hash(prefix, first[:-1], first[1:]).view(np.int64)[long]
        lists = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(long)), pa.array(whole), pa.array(once, lists), pa.array(twice, lists)], names=["id", "bytes", "pieces", "again"])


class Blocks:
    """Neighbouring strings of one text: those that start from ``low`` to ``high``, and hashes of ``all`` their bytes and of the ``common`` ones.

    With ``pieces``, only blocks of strings whose least piece is one of these.
    """

    def __init__(self, prefix: np.ndarray, pieces: np.ndarray | None = None):
        size, hashes = len(prefix) - 1, window_hash(prefix, PIECE_BYTES)
        starts = np.arange(max(size - STRING_BYTES + 1, 0))
        # The least piece of a string, the first of equals, depends on the string alone, and so does the string's place in its block.
        least = _slid(np.arange(len(hashes)), STRING_BYTES - PIECE_BYTES + 1, lambda a, b: np.where(hashes[b] < hashes[a], b, a))[: len(starts)]
        if pieces is not None:
            chosen = np.isin(hashes[least].view(np.int64), pieces)
            starts, least = starts[chosen], least[chosen]
        last = np.unique(least - (least - starts) // BLOCK_STRINGS * BLOCK_STRINGS)
        first = last - BLOCK_STRINGS + 1
        self.low, self.high = np.maximum(first, 0), np.minimum(last, size - STRING_BYTES)
        missing = (self.low - first) * BLOCK_STRINGS + last - self.high
        self.all = mix(span_hash(prefix, self.low, self.high + STRING_BYTES) + missing.astype(np.uint64)).view(np.int64)
        self.common = span_hash(prefix, last, first + STRING_BYTES).view(np.int64)

    def marks(self, among: np.ndarray, size: int, width: int = 1) -> np.ndarray:
        """Which of ``size`` places lie within ``width`` from the start of a string of the blocks ``among``."""
        chosen, marks = np.isin(self.all, among), np.zeros(size + 1, dtype=np.int64)
        np.add.at(marks, self.low[chosen], 1)
        np.add.at(marks, self.high[chosen] + width, -1)
        return np.cumsum(marks[:-1]) > 0


def _prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, np.ndarray, np.ndarray]]:
    """Id, hash prefix and third column of each row."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(0)[i], TextBatch(batch.column(1).slice(i, 1)).byte_prefix(), batch.column(2)[i].values.to_numpy()


def _counted(key: pa.Scalar, name: str, hashes: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """One row per different hash of a text: how often it has it, and what else is known of it."""
    own, at, count = np.unique(hashes, return_index=True, return_counts=True)
    columns = {name: own, "id": pa.array([key.as_py()] * len(own), key.type), "n": count.astype(np.int64)}
    return pa.RecordBatch.from_pydict(columns | {k: v[at] for k, v in more.items()})


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, id, n, common) for the different blocks of each text around its confirmed ``pieces``."""
    for key, prefix, pieces in _prefixes(batches):
        blocks = Blocks(prefix, pieces)
        yield _counted(key, "block", blocks.all, common=blocks.common)


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(string, id, n) for the different strings of each text in its ``blocks``."""
    for key, prefix, among in _prefixes(batches):
        starts = np.flatnonzero(Blocks(prefix).marks(among, len(prefix) - STRING_BYTES))
        yield _counted(key, "string", span_hash(prefix, starts, starts + STRING_BYTES).view(np.int64))


def _kept(texts: pa.Array, blocks: pa.Array, strings: pa.Array, copies: pa.Array) -> pa.Array:
    rows = []
    for i, copy in enumerate(copies.to_pylist()):
        text = TextBatch(texts.slice(i, 1))
        data, removed = text.data, np.full(len(text.data), bool(copy))
        if not copy and blocks[i].is_valid:
            prefix = text.byte_prefix()
            if len(blocks[i]):
                removed |= Blocks(prefix).marks(blocks[i].values.to_numpy(), len(data), STRING_BYTES)
            if len(strings[i]):
                starts = np.flatnonzero(np.isin(window_hash(prefix, STRING_BYTES).view(np.int64), strings[i].values.to_numpy()))
                gone = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + STRING_BYTES, -1)
                removed |= np.cumsum(gone[:-1]) > 0
        spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
        rows.append((len(data), int(removed.sum()), spans, data[~removed].tobytes()))
    columns = zip(*rows) if rows else ([], [], [], [])
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.binary(),))], names=["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay, for every row.

    A byte goes if it lies in a string of 400 bytes that also starts anywhere
    else, in the same text or another; all copies go, the first included.
    Strings are judged on the texts as given and never reach across texts, but
    a cut may fall inside a character. Null texts count as empty. Keys must
    differ; a row without a key keeps its text.
    """
    texts = bound_batches(documents).select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    known = stored(texts.where("id is not null").mapInArrow(_pieces, f"id {kind}, bytes bigint, pieces array<bigint>, again array<bigint>"), "pieces")

    # A text that stands twice goes whole; one copy still stands for it where others share a part.
    firsts = known.groupBy("bytes").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = known.select("id", "bytes").join(firsts.where("n > 1"), "bytes").select("id", F.col("id").eqNullSafe(F.col("first")).alias("stands"))
    copies = stored(copies, "copies")
    distinct = known.join(copies.where("not stands"), "id", "left_anti")
    each = distinct.select("id", "bytes", F.explode("pieces").alias("piece"))
    shared = each.groupBy("piece").agg(F.min("bytes").alias("a"), F.max("bytes").alias("b"), F.count("*").alias("n")).where("a != b").select("piece", "n")
    own = with_group(each, stored(shared, "shared"), "piece", "n").select("id", "piece").union(distinct.select("id", F.explode("again")))

    def around(chosen: DataFrame, name: str) -> DataFrame:
        """The texts that have ``chosen`` rows, each with all of its own."""
        return texts.join(chosen.groupBy("id").agg(F.collect_set(name).alias(name)).hint("merge"), "id").select("id", "text", name)

    blocks = stored(around(own, "piece").mapInArrow(_blocks, f"block bigint, id {kind}, n bigint, common bigint"), "blocks")
    different = stored(blocks.groupBy("block", "common").agg(F.sum("n").alias("n"), F.count("*").alias("texts"), F.min("id").alias("id")), "different")
    whole = with_group(blocks.select("block", "id"), different.where("n > 1").select("block", "texts"), "block", "texts")

    # Blocks that differ but have their common bytes from each other: one text stands for all that have the same block.
    partly = different.groupBy("common").agg(F.count("*").alias("blocks")).where("blocks > 1")
    mixed = with_group(different.select("common", "block", "id"), partly, "common", "blocks")
    strings = stored(around(mixed, "block").mapInArrow(_strings, f"string bigint, id {kind}, n bigint"), "strings")
    repeated = strings.groupBy("string").agg(F.sum("n").alias("places"), F.count("*").alias("texts")).where("places > 1")
    single = with_group(strings.select("string", "id"), repeated, "string", "texts")

    marks = whole.select("id", "block", F.lit(None).cast("bigint").alias("string")).union(single.select("id", F.lit(None).cast("bigint"), "string"))
    marks = marks.join(copies, "id", "left_anti").groupBy("id").agg(F.collect_set("block").alias("blocks"), F.collect_set("string").alias("strings"))
    nothing = F.lit(None).cast("array<bigint>")
    changes = marks.withColumn("copy", F.lit(False)).union(copies.select("id", nothing, nothing, F.lit(True)))

    def kept(texts: pa.Array, blocks: pa.Array, strings: pa.Array, copy: pa.Array) -> pa.Array:
        return _kept(texts, blocks, strings, copy)

    left = F.arrow_udf(kept, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>").asNondeterministic()
    joined = texts.join(stored(changes, "removed").hint("merge"), "id", "left")
    return joined.select(F.col("id").alias(key), left("text", "blocks", "strings", "copy").alias("left")).select(key, "left.*")
