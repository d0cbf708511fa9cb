"""Chat formatting with typed content parts.

A message holds parts: text, images, audio and documents.  A visitor turns each
part into text.  Attachments become numbered placeholders, and the visitor records
what each one refers to and how many tokens it expands to.  Turns are wrapped in
control strings.  The same strings inside a text are escaped, which reading undoes.

Every turn is formatted on its own row, in order, and a conversation is the
concatenation of its turns.  So a conversation of any length needs no more memory
than its longest turn, for writing and for reading back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Fields of a part: text for a text part; for an attachment its uri and its size,
#: which is (width, height) in pixels, seconds, or pages.
PART = "struct<type:string,text:string,uri:string,size:array<double>>"

# Tokens that attachments expand to: per square patch of an image, second of audio, page.
IMAGE_PATCH = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 800

LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Text in which no control string can occur: ``<|`` is broken up by a backslash, and backslashes are doubled."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class PartVisitor:
    """Flattens the parts of one message into text, in order."""

    def __init__(self):
        self.pieces: list[str] = []
        self.learned: list[tuple[int, int]] = []  # character ranges of text parts
        self.attachments: list[dict] = []
        self.length = 0

    def visit(self, part: dict) -> None:
        """A part of an unknown type counts as a document of no pages."""
        visit = getattr(self, f"visit_{part['type']}", self.visit_document)
        visit(part)

    def visit_text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        if text.startswith("|") and self.pieces[-1].endswith("<"):  # no control string may form across parts
            text = "\\" + text
        if text:
            self.learned.append((self.length, self.length + len(text)))
        self._add(text)

    def visit_image(self, part: dict) -> None:
        width, height = ((part["size"] or []) + [0, 0])[:2]
        self._attach(part, math.ceil(width / IMAGE_PATCH) * math.ceil(height / IMAGE_PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil(((part["size"] or []) + [0])[0] * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, math.ceil(((part["size"] or []) + [0])[0] * TOKENS_PER_PAGE))

    def _attach(self, part: dict, tokens: int) -> None:
        kind, number = part["type"] or "document", len(self.attachments)
        self.attachments.append({"type": kind, "uri": part["uri"], "at": self.length, "tokens": tokens})
        self._add(f"<|{escape(kind)}:{number}|>")

    def _add(self, piece: str) -> None:
        if piece:
            self.pieces.append(piece)
        self.length += len(piece)


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """One formatted turn: its text, the ranges to learn from, and its attachments; ranges count characters."""
    visitor = PartVisitor()
    head = f"{TURN}{escape(role or '')}{TEXT}"
    visitor._add(head)
    for part in parts or []:
        if part is not None:
            visitor.visit(part)
    visitor._add(END)
    learned = visitor.learned if role == LEARNED_ROLE else []
    return {"formatted": "".join(visitor.pieces), "loss": learned, "attachments": visitor.attachments}


_TURN_FIELDS = pa.struct([
    ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("attachments", pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())]))),
])


def format_turns(messages: DataFrame) -> DataFrame:
    """Formatted turns of messages with the columns conv_id, turn, role and parts (array of ``PART``).

    Returns conv_id, turn and the formatted text with its loss ranges and attachments;
    turns lie next to each other in order within their conversation's partition.  Equal
    turn numbers are ordered by role and text; repeated rows are repeated turns.  Rows with a null
    conv_id form one conversation, null roles and texts are empty.
    """

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = []
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
                turn = format_turn(role, parts)
                turns.append(turn | {"loss": [{"start": a, "end": b} for a, b in turn["loss"]]})
            made = pa.array(turns, _TURN_FIELDS)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *made.flatten()], names=["conv_id", "turn", *[f.name for f in _TURN_FIELDS]])

    keys = dict(messages.select("conv_id", "turn").dtypes)
    ordered = messages.select("conv_id", "turn", "role", "parts").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "parts")
    return ordered.mapInArrow(
        format_all,
        f"conv_id {keys['conv_id']}, turn {keys['turn']}, formatted string, loss array<struct<start:int,end:int>>, "
        "attachments array<struct<type:string,uri:string,at:int,tokens:long>>",
    )


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, content) of a formatted turn; attachments stay in the content as placeholders."""
    role, content = formatted[len(TURN) : -len(END)].split(TEXT, 1)
    return unescape(role), unescape(content)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What is read back from formatted turns, per conversation.

    conv_id, n_turns, turns_sha256 (of role, line feed, content, line feed of each
    turn), loss_chars and loss_sha256 (of the text to learn from) and formatted_chars.
    ``turns`` must come from ``format_turns``, whose order is used.
    """

    def digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current: list | None = None

        def close() -> list:
            conv_id, n, all_text, n_loss, loss, chars = current
            return [conv_id, n, all_text.hexdigest(), n_loss, loss.hexdigest(), chars]

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current[0] != row["conv_id"]:
                    if current is not None:
                        done.append(close())
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(row["formatted"])
                current[1] += 1
                current[2].update(f"{role}\n{content}\n".encode())
                for part in row["loss"]:
                    learned = unescape(row["formatted"][part["start"] : part["end"]])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(row["formatted"])
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, close()))])

    kind = dict(turns.dtypes)["conv_id"]
    return turns.select("conv_id", "formatted", "loss").mapInArrow(
        digest_all,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def text_part(text: Column) -> Column:
    """A list with one text part."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("array<double>").alias("size"))
    )
