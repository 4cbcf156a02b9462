"""Repeated passages inside a text, found with a suffix array over its words.

All texts of an Arrow batch are sorted together: the suffixes of words are
ordered by prefix doubling, the ranks of each doubling step give the longest
common prefix of neighbouring suffixes, and the union of all prefixes that
reach the shortest counted length is the repeated part of a text. Words of
different texts never compare equal, so nothing matches across texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches
from vitrine.llm.wordhash import TextBatch, in_parts, mix, span_hash

#: Words of the shortest repeat that counts.
SHORTEST_REPEAT = 5
FEWEST_WORDS = 10
#: A text is kept if repeats cover at most this share of its words ...
MOST_REPEATED = 0.2
#: ... and its longest repeat is at most this share of its words.
LONGEST_REPEAT = 0.1

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """For each element the index at which its run of equal values starts."""
    new = np.ones(len(sorted_values), dtype=bool)
    new[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols; the last ranks differ for all.

    ``ends[i]`` is where the text of symbol i ends; texts must not share symbols.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    starts = _run_starts(symbols[order])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = starts
    tied = order[np.bincount(starts, minlength=n)[starts] > 1]
    levels, step = [rank.astype(np.int32)], 1
    while len(tied):
        after = tied + step
        follows = np.where(after < ends[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + follows
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        starts = _run_starts(key)
        rank[tied] += starts - _run_starts(rank[tied])
        tied = tied[np.bincount(starts, minlength=len(tied))[starts] > 1]
        levels.append(rank.astype(np.int32))
        step *= 2
    return levels


def longest_repeats(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position the length of the longest string that starts there and anywhere else in its text."""
    n = len(symbols)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    levels = suffix_ranks(symbols, ends)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[levels[-1]] = np.arange(n)
    here = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b = suffixes[here], suffixes[here + 1]
    common = np.zeros(len(here), dtype=np.int64)
    for k in range(len(levels) - 2, -1, -1):
        x, y = a + common, b + common
        inside = (x < ends[a]) & (y < ends[b])
        same = inside & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        common[same] += 1 << k
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the ranges first[i]:first[i+1]."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def measure(texts: pa.Array) -> pa.StructArray:
    batch = TextBatch(texts)
    begin, end, first = batch.words()
    data, count = batch.data, len(batch)
    prefix = batch.byte_prefix()
    hashes = span_hash(prefix, begin, end)
    text_of = np.repeat(np.arange(count), np.diff(first))
    longest = longest_repeats(hashes ^ mix(text_of.astype(np.uint64), 3), first[1:][text_of])

    at = np.flatnonzero(longest >= SHORTEST_REPEAT)
    edges = np.zeros(len(begin) + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + longest[at], -1)
    top = np.zeros(count, dtype=np.int64)
    np.maximum.at(top, text_of[at], longest[at])

    starts_char = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts_char[1:])

    cut = np.union1d(np.flatnonzero(data == 0x0A), batch.bounds[1:] - 1)  # each line with its line feed
    cut = cut[cut >= 0]
    line_begin = np.concatenate(([0], cut[:-1] + 1)) if len(cut) else cut
    line_end = cut + (data[cut] != 0x0A) if len(cut) else cut
    line_text = np.searchsorted(batch.bounds, line_begin, side="right") - 1
    has_word = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
    keep = has_word & (line_end > line_begin)
    line_begin, line_end, line_text = line_begin[keep], line_end[keep], line_text[keep]
    lines = span_hash(prefix, line_begin, line_end) ^ mix(line_text.astype(np.uint64), 5)
    _, once = np.unique(lines, return_index=True)
    repeated = np.bincount(line_text, minlength=count) - np.bincount(line_text[once], minlength=count)

    columns = (
        np.diff(first), _per_text(starts_char[end] - starts_char[begin], first), _per_text(_SYMBOLS[data], batch.bounds),
        repeated, _per_text(np.cumsum(edges[:-1]) > 0, first), top,
    )
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=list(_FIELDS))


def repetition(text: Column | str) -> Column:
    """Measures of a text as a struct: words, their characters, symbols, repeated lines, repeated words, longest repeat.

    Words are runs of anything but ASCII white space. A repeated line holds a
    word and equals an earlier line. A repeated word lies in a passage of
    ``SHORTEST_REPEAT`` or more words that occurs twice or more in the text,
    the first time included; occurrences may overlap. Null counts as empty,
    and an empty text measures 0 throughout.
    """
    def arrow(texts: pa.Array) -> pa.Array:
        return in_parts(texts, measure)

    kind = "struct<" + ",".join(f"{name}:bigint" for name in _FIELDS) + ">"
    return F.arrow_udf(arrow, kind).asNondeterministic()(text)


def fails_outright(measured: Column) -> Column:
    """Whether a text has fewer than ``FEWEST_WORDS`` words, or repeats cover too many of them."""
    words = measured["n_words"]
    return (words < FEWEST_WORDS) | (100 * measured["n_repeat_words"] > 100 * MOST_REPEATED * words)


def is_kept(measured: Column) -> Column:
    """Whether repeats cover little enough of a text, and none is too long. A text without words passes."""
    words = measured["n_words"]
    return (measured["n_repeat_words"] <= MOST_REPEATED * words) & (measured["longest_repeat"] <= LONGEST_REPEAT * words)


def measured_documents(documents: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """All rows and columns, and the measures in column ``into``, which replaces one of that name."""
    return bound_batches(documents).withColumn(into, repetition(F.col(text)))
