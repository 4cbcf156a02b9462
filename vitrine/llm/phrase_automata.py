"""Removal of passages that an earlier document already has, found with automata of repeated phrases.

From every text a few phrases of eight words are sampled so that each passage
of 50 words holds at least one, the same one wherever the passage stands.
Phrases of several texts are confirmed by counting their hashes. Each group of
documents then gets its own Aho-Corasick automaton, built from the confirmed
phrases of these documents alone, which finds every place where one occurs. Only the
passages around those places are compared across the corpus. An automaton is
as large as a few megabytes of text call for, however large the corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches, stored
from vitrine.llm.wordhash import TextBatch, prefix_hash, sampled, slices, span_hash

PASSAGE_WORDS = 50
PHRASE_WORDS = 8

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    batch = TextBatch(texts)
    begin, end, first = batch.words()
    return prefix_hash(span_hash(batch.byte_prefix(), begin, end)), first


def _sampled_phrases(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word, the text and a hash of each sampled phrase."""
    starts = np.arange(max(len(hashes) - PHRASE_WORDS, 0))
    phrases = span_hash(hashes, starts, starts + PHRASE_WORDS)
    # Phrases that run into the next text are sampled too; they are no phrase of any text and are left out here.
    at = sampled(phrases, PASSAGE_WORDS - PHRASE_WORDS + 1)
    text_of = np.searchsorted(first, at, side="right") - 1
    inside = at + PHRASE_WORDS <= first[1:][text_of]
    return at[inside], text_of[inside], phrases[at[inside]].view(np.int64)


def _phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, words, phrases) of texts of at least one passage: hashes of all words and of the sampled phrases."""
    for batch in slices(batches, "text"):
        hashes, first = _word_hashes(batch.column(1))
        whole = span_hash(hashes, first[:-1], first[1:]).view(np.int64)
        _, text_of, phrases = _sampled_phrases(hashes, first)
        lists = pa.ListArray.from_arrays(np.searchsorted(text_of, np.arange(batch.num_rows + 1)).astype(np.int32), phrases)
        long = pa.array(np.flatnonzero(np.diff(first) >= PASSAGE_WORDS))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(long), pa.array(whole).take(long), lists.take(long)], names=["id", "words", "phrases"])


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(passage, id, start) of every passage that holds one of the confirmed ``phrases`` of these texts."""
    import ahocorasick

    for batch in slices(batches, "text"):
        hashes, first = _word_hashes(batch.column(1))
        at, text_of, phrases = _sampled_phrases(hashes, first)
        confirmed = np.isin(phrases, batch.column(2).flatten().to_numpy())
        texts = [_WORD.findall(text) for text in batch.column(1).to_pylist()]
        automaton = ahocorasick.Automaton()
        for place, i in zip((at - first[text_of])[confirmed].tolist(), text_of[confirmed].tolist()):
            phrase = " ".join(texts[i][place : place + PHRASE_WORDS])
            automaton.add_word(f" {phrase} ", len(phrase))
        automaton.make_automaton()
        for i, words in enumerate(texts):
            places = np.cumsum([0] + [len(w) + 1 for w in words])  # of the white space before each word
            ends = list(automaton.iter(f" {' '.join(words)} "))
            at = np.searchsorted(places, [end - length - 1 for end, length in ends])
            marks = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(marks, np.maximum(at - (PASSAGE_WORDS - PHRASE_WORDS), 0), 1)
            np.add.at(marks, at + 1, -1)
            starts = np.flatnonzero(np.cumsum(marks[: len(words) - PASSAGE_WORDS + 1]))
            found = span_hash(hashes, first[i] + starts, first[i] + starts + PASSAGE_WORDS).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([batch.column(0)[i].as_py()] * len(found), batch.column(0).type), pa.array(starts)], names=["passage", "id", "start"])


def _kept(texts: pa.Array, starts: pa.Array, copies: pa.Array) -> pa.Array:
    rows = []
    for text, removed, copy in zip(texts.to_pylist(), starts.to_pylist(), copies.to_pylist()):
        words = _WORD.findall(text or "")
        if copy:
            rows.append((len(words), len(words), ""))
            continue
        marks = np.zeros(len(words) + 1, dtype=np.int64)
        if removed:
            np.add.at(marks, removed, 1)
            np.add.at(marks, np.array(removed) + PASSAGE_WORDS, -1)
        stay = np.cumsum(marks[:-1]) == 0
        rows.append((len(words), len(words) - int(stay.sum()), " ".join(words if stay.all() else [w for w, s in zip(words, stay) if s])))
    columns = zip(*rows) if rows else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["n_words", "n_removed", "kept"])


def without_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by single spaces, for every row.

    A word goes if it lies in any 50 consecutive words that also stand in a
    document with a smaller key. All passages are judged on the texts as given,
    so of a passage that many documents share, the first keeps it. Null texts
    count as empty. A row without a key keeps its text and removes nothing elsewhere.
    """
    texts = bound_batches(documents).select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    known = stored(texts.where("id is not null").mapInArrow(_phrases, f"id {kind}, words bigint, phrases array<bigint>"), "phrases")

    # Of texts with the same words the first stands for all; the others go whole.
    firsts = known.groupBy("words").agg(F.min("id").alias("first"))
    copies = known.select("id", "words").join(firsts, "words").where("id != first").select("id").distinct()
    each = known.select("id", "words", F.explode("phrases").alias("phrase"))
    confirmed = each.groupBy("phrase").agg(F.min("words").alias("a"), F.max("words").alias("b")).where("a != b").select("phrase")
    own = each.join(confirmed, "phrase").join(copies, "id", "left_anti").groupBy("id").agg(F.collect_set("phrase").alias("phrases"))
    passages = texts.join(own.hint("merge"), "id").select("id", "text", "phrases").mapInArrow(_passages, f"passage bigint, id {kind}, start bigint")
    passages = stored(passages, "passages")
    earliest = passages.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").select("passage", "first")
    removed = passages.join(earliest, "passage").where("id != first").groupBy("id").agg(F.collect_set("start").alias("starts"))
    changes = stored(removed.withColumn("copy", F.lit(False)).unionByName(copies.select("id", F.lit(None).cast("array<bigint>").alias("starts"), F.lit(True).alias("copy"))), "removed")

    def kept(texts: pa.Array, starts: pa.Array, copy: pa.Array) -> pa.Array:
        return _kept(texts, starts, copy)

    left = F.arrow_udf(kept, "struct<n_words:bigint,n_removed:bigint,kept:string>").asNondeterministic()
    return texts.join(changes.hint("merge"), "id", "left").select(F.col("id").alias(key), left("text", "starts", "copy").alias("left")).select(key, "left.*")
