"""Packing of tokenised documents into sequences of one length: concatenate and cut.

The token streams of all documents, in the order of the stored token table,
form one long stream that is cut every ``length`` tokens. Two passes find
where a document lies in it: while tokenising, each partition counts the
tokens before every document; the partition totals, added up, then give the
place of each partition. No task sees more than its own documents, and only
the last sequence is shorter than the others.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches, stored

SEQUENCE_LENGTH = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
#: Ends every document; the vocabulary has no padding or separator token of its own.
END_ID = 2
#: Pieces of text whose ids a worker remembers at most; it then starts afresh.
REMEMBERED_PIECES = 200_000

# No token of the vocabulary spans white space, or the end of a run of letters. In a text of Latin-1 characters such
# runs are easy to tell; in others one is only cut off before an ASCII sign or digit, where no accent can follow.
_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_LATIN_PIECE = re.compile(rf"[{_LATIN}]+|[^{_LATIN} \t\n\r\f\v][^ \t\n\r\f\v]*")
_PIECE = re.compile(rf"[{_LATIN}]+(?=[\x00-@\[-`{{-\x7f]|\Z)|[^ \t\n\r\f\v]+")

# The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = dict(zip(sorted(set(range(0x100)) - _PRINTABLE), range(0x100, 0x200)))


class PieceIds(dict):
    """Piece of text -> its ids as little-endian 32-bit numbers, worked out when first asked for.

    The vocabulary is a byte-level one over lower-case text. A piece of plain
    letters needs no normalising or splitting and goes straight to the merges,
    which takes a third of the time.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._merges = self._tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and (piece.isascii() or max(piece) <= "ÿ"):
            letters = piece.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
            found = array("I", [token.id for token in self._merges.tokenize(letters)])
        else:
            found = array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids)
        if sys.byteorder == "big":
            found.byteswap()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = ids = found.tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            pieces = _LATIN_PIECE.findall(text)
        except UnicodeEncodeError:
            pieces = _PIECE.findall(text)
        return b"".join(map(self.__getitem__, pieces))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def tokenised(documents: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One stored row per document: ``key``, ``n_tokens``, ``ids``, and its ``partition`` with the tokens ``before`` it there.

    ``ids`` holds little-endian 32-bit numbers and ends with ``END_ID``, so a
    null or empty text still has one token. The driver reads the vocabulary.
    """
    vocabulary, last = Path(vocabulary_file).read_text(encoding="utf-8"), np.array([END_ID], dtype="<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, partition, before = PieceIds(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [pieces.encode(t or "") + last for t in batch.column(1).to_pylist()]
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            ends = before + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), partition)), pa.array(ends - counts), pa.array(counts), pa.array(ids, pa.binary())],
                names=[key, "partition", "before", "n_tokens", "ids"],
            )
            before = int(ends[-1]) if len(ends) else before

    rows = bound_batches(documents).select(key, text)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, partition bigint, before bigint, n_tokens bigint, ids binary"
    return stored(rows.mapInArrow(encode, schema), "tokens")


def packed(tokens: DataFrame, key: str = "doc_id", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of documents with their place in the sequences, from the rows of :func:`tokenised`.

    Columns: ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` of the piece. Sequences are numbered from 0 without
    gaps; all but the last hold exactly ``length`` tokens. The one broadcast
    table has a row of two numbers per partition that was written.
    """
    totals = tokens.groupBy("partition").agg(F.max(F.col("before") + F.col("n_tokens")).alias("total"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("partition", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    begin, end = F.col("begin"), F.col("begin") + F.col("n_tokens")
    left, right = F.greatest(begin, F.col("sequence_id") * length), F.least(end, (F.col("sequence_id") + 1) * length)
    placed = tokens.join(F.broadcast(places), "partition").withColumn("begin", F.col("base") + F.col("before"))
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(begin / length), F.floor((end - 1) / length))))
    return cut.select(
        key,
        (left - begin).alias("start"),
        (right - left).alias("length"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (left - F.col("sequence_id") * length).alias("offset"),
        F.col("ids").substr((4 * (left - begin) + 1).cast("int"), (4 * (right - left)).cast("int")).alias("ids"),
    )


def ids_checksum(ids: Column) -> Column:
    return F.crc32(ids)
