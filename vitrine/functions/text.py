"""Text normalisation as native Spark string expressions.

Spark has no Unicode normalisation function, so the per-character effect of
NFKD decomposition is computed once with :mod:`unicodedata` when the plan is
built and applied with ``translate`` (characters with a one-character image),
a guarded chain of ``replace`` calls (the few with longer images) and regular
expressions. Decomposition acts character by character, so this equals
normalising the whole string; the expressions run inside code generation.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space as understood by Python's str regular expressions.
_WS = " \\t\\n\\x0B\\f\\r\\x1C-\\x1F"


def _characters():
    """All characters outside ASCII that can have a decomposition; the planes above hold none."""
    for cp in range(0x80, 0x30000):
        if not 0xD800 <= cp <= 0xDFFF:
            yield chr(cp)


@functools.lru_cache(maxsize=None)
def _ascii_images() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Per character: NFKD, non-ASCII dropped, then non-letters as spaces.

    Images are reduced to what survives the later steps (letters, and runs of
    white space as one space). Returns translate source/target strings for
    one-character images and (char, image) pairs for longer ones; characters
    whose image is empty are left for the non-ASCII removal.
    """
    src, dst, multi = [], [], []
    for c in _characters():
        img = unicodedata.normalize("NFKD", c).encode("ascii", "ignore").decode()
        img = re.sub(r"[^a-z\s]", " ", img)
        img = re.sub(r"\s+", " ", img)
        if not img:
            continue
        if len(img) == 1:
            src.append(c)
            dst.append(img)
        else:
            multi.append((c, img))
    return "".join(src), "".join(dst), tuple(multi)


@functools.lru_cache(maxsize=None)
def _accent_images() -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
    """Per character: NFKD with combining marks removed (accent stripping)."""
    src, dst, gone, multi = [], [], [], []
    for c in _characters():
        img = "".join(x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x))
        if img == c:
            continue
        if not img:
            gone.append(c)
        elif len(img) == 1:
            src.append(c)
            dst.append(img)
        else:
            multi.append((c, img))
    return "".join(src), "".join(dst), "".join(gone), tuple(multi)


def _holds_any(text: Column, chars: str) -> Column:
    """Whether one of many ``chars`` stands in ``text``.

    ``translate`` looks each character up in a hash table; a regular
    expression would try every range of its class on every character.
    """
    return F.translate(text, chars, "") != text


def _replace_chain(text: Column, pairs) -> Column:
    """Apply rare multi-character images, only to rows that contain one.

    The row is split into characters and each is looked up in a literal map
    (constant-folded once), then joined again.
    """
    if not pairs:
        return text
    mapping = F.create_map(*[F.lit(x) for c, img in pairs for x in (c, img)])
    chars = F.split(text, "")
    out = F.array_join(F.transform(chars, lambda ch: F.coalesce(F.element_at(mapping, ch), ch)), "")
    return F.when(_holds_any(text, "".join(c for c, _ in pairs)), out).otherwise(text)


def clean_text(c: str | Column) -> Column:
    """Plain lower-case ASCII words separated by single spaces.

    lower case -> NFKD -> non-ASCII dropped -> every character other than a-z
    and white space becomes a space -> white-space runs collapse -> trim.
    Null gives ''.
    """
    src, dst, multi = _ascii_images()
    text = F.lower(F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit("")))
    text = _replace_chain(text, multi)
    text = F.translate(text, src, dst)
    text = F.regexp_replace(text, "[^\\x00-\\x7F]", "")
    text = F.regexp_replace(text, f"[^a-z{_WS}]", " ")
    text = F.regexp_replace(text, f"[{_WS}]+", " ")
    return F.trim(text)


def has_clean_text(name: str) -> Column:
    """Whether :func:`clean_text` leaves anything of the text.

    The letters a to z always stay, so only texts without any are cleaned to find out.
    """
    return F.coalesce(F.rlike(F.col(name), F.lit("[A-Za-z]")), F.lit(False)) | (F.length(clean_text(name)) > 0)


def _strip_accents_py(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(x for x in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.combining(x))


def with_accents_stripped(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` = lower case, NFKD, combining marks removed.

    Rows without any character whose decomposition is longer than one
    character (nearly all) use native ``translate``; the few rows with one
    (ligatures, Hangul syllables, compatibility symbols) go through an Arrow
    batched pandas UDF. The two row sets are split by a filter and stacked, so
    ``df`` is read twice and should be stored if it costs much to make.
    """
    src, dst, gone, multi = _accent_images()
    lowered = F.lower(F.col(source))
    rare = F.coalesce(_holds_any(lowered, "".join(c for c, _ in multi)), F.lit(False))
    common = df.where(~rare).withColumn(target, F.translate(lowered, src + gone, dst))

    @F.pandas_udf("string")
    def strip(texts: pd.Series) -> pd.Series:
        return texts.map(_strip_accents_py)

    special = df.where(rare).withColumn(target, strip(F.col(source)))
    return common.unionByName(special)


# Word tokens: maximal runs of two or more letters, digits or underscores.
WORD_TOKEN = "[\\p{L}\\p{N}_]{2,}"


def word_tokens(c: str | Column) -> Column:
    return F.regexp_extract_all(c if isinstance(c, Column) else F.col(c), F.lit(WORD_TOKEN), 0)


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by every adjacent pair joined by one space."""
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda i: F.concat_ws(" ", F.element_at(tokens, i), F.element_at(tokens, i + 1)),
    )
    pairs = F.when(F.size(tokens) >= 2, pairs).otherwise(F.array().cast("array<string>"))
    return F.concat(tokens, pairs)
