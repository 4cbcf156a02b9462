"""Chats with attachments as training texts, and back.

A message is a list of typed parts: text, images, audio and documents. A
visitor goes through them in order and writes text as it is and a placeholder
for each attachment. It notes where the attachment comes from and how many
tokens will take the placeholder's place. A conversation becomes

    <turn>user<says>What is this? <image></turn>
    <turn>assistant<says>A cat.</turn>

with the places of all text that a model should learn to write. Where a text
itself holds one of these marks, a backslash after its ``<`` keeps the two
apart, and marks that already have backslashes get one more.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches

#: What a part is; ``source`` names an attachment, and its size is given in pixels, seconds or pages.
PART = "struct<kind: string, text: string, source: string, width: int, height: int, seconds: double, pages: int>"
#: Roles whose texts are learned.
LEARNED = frozenset({"assistant"})
#: An image has a token for each square of so many pixels, audio so many a second, a document so many a page.
IMAGE_PATCH, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 1024

_MARK = r"/?turn>|says>|image>|audio>|document>"
_PLAIN_MARK = re.compile(rf"<(\\*)(?={_MARK})")
_ESCAPED_MARK = re.compile(rf"<\\(\\*)(?={_MARK})")
_TURN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<(image|audio|document)>")
_LOSS = "array<struct<start: bigint, end: bigint>>"
_ATTACHMENTS = "array<struct<kind: string, source: string, start: bigint, tokens: bigint>>"


def escaped(text: str) -> str:
    return _PLAIN_MARK.sub(r"<\\\1", text)


def unescaped(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1", text)


class Flattener:
    """Visits the parts of one message and writes them one after the other."""

    def __init__(self, role: str):
        self.written = [f"<turn>{escaped(role)}<says>"]
        self.length = len(self.written[0])
        self.unwritten: list[str] = []
        self.texts: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_document)(part)

    def visit_text(self, part: dict) -> None:
        # Texts in a row are escaped as one, since a mark can begin in one and end in the next.
        self.unwritten.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach("image", part, math.ceil((part["width"] or 0) / IMAGE_PATCH) * math.ceil((part["height"] or 0) / IMAGE_PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 0) * PAGE_TOKENS)

    def finish(self) -> str:
        self._write_text()
        self._write("</turn>\n")
        return "".join(self.written)

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def _write_text(self) -> None:
        text, start = escaped("".join(self.unwritten)), self.length
        self.unwritten.clear()
        if text:
            self._write(text)
            self.texts.append({"start": start, "end": self.length})

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self._write_text()
        self.attachments.append({"kind": kind, "source": part["source"], "start": self.length, "tokens": max(tokens, 1)})
        self._write(f"<{kind}>")


def as_parts(text: str | Column) -> Column:
    """A column of plain texts as messages of one part."""
    empty = F.from_json(F.lit("{}"), PART)
    return F.array(empty.withField("kind", F.lit("text")).withField("text", F.col(text) if isinstance(text, str) else text))


def formatted(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: ``key``, ``n_turns``, ``text``, ``loss`` and ``attachments``.

    ``loss`` holds start and end of each piece of ``text`` to be learned,
    ``attachments`` the kind, source, place and token count of each placeholder;
    places count characters. Messages stand by ``turn``, null first, then by
    role and text; equal rows all count. A null role is empty, a null list of
    parts has none, null parts are left out, and parts of unknown kind are read
    as documents. An attachment of unknown size has one token.
    """

    def flatten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"text": [], "loss": [], "attachments": []}
            for speaker, message in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                flat = Flattener(speaker or "")
                for part in message or []:
                    if part is not None:
                        flat.visit(part)
                rows["text"].append(flat.finish())
                rows["loss"].append(flat.texts if speaker in LEARNED else [])
                rows["attachments"].append(flat.attachments)
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sources = pa.list_(pa.struct([("kind", pa.string()), ("source", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows["text"], pa.string()), pa.array(rows["loss"], spans), pa.array(rows["attachments"], sources)],
                                             names=["key", "turn", "text", "loss", "attachments"])

    given = bound_batches(messages).select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(parts).cast(f"array<{PART}>").alias("parts"))
    kinds = {name: given.schema[name].dataType.simpleString() for name in ("key", "turn")}
    turns = given.mapInArrow(flatten, f"key {kinds['key']}, turn {kinds['turn']}, text string, loss {_LOSS}, attachments {_ATTACHMENTS}")

    before = Window.partitionBy("key").orderBy("turn", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("at", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))

    def moved(name: str) -> Column:
        return F.transform(name, lambda one: one.withField("start", one["start"] + F.col("at")) if name == "attachments"
                           else F.struct((one["start"] + F.col("at")).alias("start"), (one["end"] + F.col("at")).alias("end"))).alias(name)

    whole = placed.select("key", F.struct("at", "text", moved("loss"), moved("attachments")).alias("one")).groupBy("key").agg(F.array_sort(F.collect_list("one")).alias("all"))
    return whole.select(F.col("key").alias(key), F.size("all").cast("long").alias("n_turns"), F.array_join(F.col("all.text"), "").alias("text"),
                        F.flatten("all.loss").alias("loss"), F.flatten("all.attachments").alias("attachments"))


def messages_of(text: str, attachments: list[dict]) -> list[tuple[str, list[tuple[str, str]]]]:
    """Role and parts of every message of a conversation as :func:`formatted` writes it; a part is its kind with its text or source."""
    sources = iter(attachments)
    found = []
    for role, content in _TURN.findall(text):
        pieces = _PLACEHOLDER.split(content)
        parts = []
        for text_before, kind in zip(pieces[::2], [*pieces[1::2], None]):
            parts += [("text", unescaped(text_before))] if text_before else []
            parts += [(kind, next(sources)["source"])] if kind else []
        found.append((unescaped(role), parts))
    return found


def read_back(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """What stands in the rows of :func:`formatted`: ``key``, ``turns`` with role and text, ``learned``, all text to be learned, and ``n_chars``, the length of the whole."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, loss, attachments in zip(*(batch.column(n).to_pylist() for n in (1, 2, 3))):
                turns.append([{"role": role, "text": "".join(value for kind, value in parts if kind == "text")} for role, parts in messages_of(text, attachments)])
                learned.append("".join(unescaped(text[span["start"] : span["end"]]) for span in loss))
            messages = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, messages), pa.array(learned, pa.string()), pc.utf8_length(batch.column(1)).cast(pa.int64())],
                                             names=[key, "turns", "learned", "n_chars"])

    kind = conversations.schema[key].dataType.simpleString()
    return conversations.select(key, "text", "loss", "attachments").mapInArrow(read, f"`{key}` {kind}, turns array<struct<role: string, text: string>>, learned string, n_chars bigint")
