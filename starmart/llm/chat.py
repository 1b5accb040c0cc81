"""Formatting conversations for training, with typed content parts.

A turn's content is a list of parts: text, image, audio or document.  A visitor
with one method per kind flattens them in order: texts are escaped, and each
attachment leaves a placeholder and an entry with its reference and the number of
tokens it expands to.

Every turn becomes ``<|start|>role<|text|>content<|end|>`` and a line break.
Control strings of this and other common templates are escaped inside texts and
roles by a backslash after their first character; strings that already have such
backslashes get one more, so the escape can be undone.  The loss mask covers the
content of assistant turns.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.store import materialised

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
LEARNED_ROLE = "assistant"

PART_SCHEMA = ("struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>")
TURN_SCHEMA = ("conv_id long, turn long, formatted string, loss_from int, loss_to int, "
               "attachments array<struct<place:int,kind:string,uri:string,tokens:int>>")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class Attachment(NamedTuple):
    place: int  # which placeholder of the turn
    kind: str
    uri: str | None
    tokens: int


class Flattener:
    """Visits the parts of one turn; ``patch`` pixels, ``hop`` seconds and ``page`` give the sizes of tokens."""

    def __init__(self, patch: int = 28, hop: float = 0.04, page: int = 1024):
        self.patch, self.hop, self.page = patch, hop, page
        self.flat: list[str] = []
        self.texts: list[str] = []  # adjoining texts, which are escaped as one
        self.attachments: list[Attachment] = []

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        method = getattr(self, f"visit_{kind}", None)
        if method is None:
            raise ValueError(f"unknown kind of content: {kind}")
        method(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) / self.hop))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page)

    def content(self) -> str:
        """All parts visited so far."""
        self.flat.append(escape("".join(self.texts)))
        self.texts.clear()
        return "".join(self.flat)

    def _attach(self, part: dict, tokens: int) -> None:
        self.flat += [escape("".join(self.texts)), f"<|{part['kind']}|>"]
        self.texts.clear()
        self.attachments.append(Attachment(len(self.attachments), part["kind"], part["uri"], tokens))


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn formatted on its own; joined in order they are the conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    PART_SCHEMA).  Null roles, parts and texts are empty.  ``loss_from`` and
    ``loss_to`` bound the characters of ``formatted`` that count for the loss.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, spans, attached = [], [], []
            for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist()):
                flat = Flattener()
                for part in parts or []:
                    flat.visit(part)
                head, content = f"{START}{escape(role or '')}{TEXT}", flat.content()
                formatted.append(f"{head}{content}{END}\n")
                spans.append((len(head), len(head) + len(content) * (role == LEARNED_ROLE)))
                attached.append([a._asdict() for a in flat.attachments])
            yield pa.record_batch({
                "conv_id": batch["conv_id"], "turn": batch["turn"], "formatted": pa.array(formatted, pa.string()),
                "loss_from": pa.array([a for a, _ in spans], pa.int32()), "loss_to": pa.array([b for _, b in spans], pa.int32()),
                "attachments": pa.array(attached, pa.list_(pa.struct(
                    [("place", pa.int32()), ("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int32())])))})

    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role",
                        F.col("parts").cast(f"array<{PART_SCHEMA}>").alias("parts")).mapInArrow(work, TURN_SCHEMA)


def text_parts(text) -> F.Column:
    """A plain text as the only part of a turn."""
    nothing = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            *(F.lit(None).cast(t).alias(n) for n, t in nothing.items())))


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and unescaped text of a formatted turn."""
    role, _, content = formatted.removeprefix(START).removesuffix(f"{END}\n").partition(TEXT)
    return unescape(role), unescape(content)


class _Reader:
    """Sums up one conversation turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_from: int, loss_to: int) -> None:
        role, text = parse_turn(formatted)
        learned = unescape(formatted[loss_from:loss_to])
        self.turns, self.chars, self.loss_chars = self.turns + 1, self.chars + len(formatted), self.loss_chars + len(learned)
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


DIGEST_COLUMNS = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                  "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted turns of each conversation hold, as counts and digests.

    A conversation's turns pass one after another in order, so memory doesn't
    grow with their number.  Equal turn numbers are ordered by their text.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list[_Reader]) -> pa.RecordBatch:
            columns = list(zip(*(d.row() for d in done))) or [()] * len(DIGEST_COLUMNS)
            return pa.record_batch({n: pa.array(c, t) for (n, t), c in zip(DIGEST_COLUMNS.items(), columns)})

        now = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to"))):
                if now is None or now.conv_id != conv_id:
                    done += [now] if now else []
                    now = _Reader(conv_id)
                now.add(*turn)
            yield rows(done)
        yield rows([now] if now else [])

    return formatted.select("conv_id", "turn", "formatted", "loss_from", "loss_to").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
            work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts, store them, and sum up what the stored turns hold."""
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return read_back(materialised(format_turns(turns), "formatted-turns"))
