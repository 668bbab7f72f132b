"""Chat formatting of turns made of typed content parts, and reading the result back.

A turn becomes ``<|begin|>role<|says|>content<|end|>``. Text parts are escaped so that no
control string of this or another common template can be forged by a text; the escape is
undone exactly. Image, audio and document parts become ordered placeholders, with a record of
what each refers to and how many tokens it expands to. The loss mask covers assistant texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.tables import map_rows

BEGIN, SAYS, END = "<|begin|>", "<|says|>", "<|end|>"
# An opening bracket, any backslashes, and the rest of a control string: <| </s> <s> [INST] [/INST].
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
TURN = re.compile(r"<\|begin\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document):\d+\|>")

PART = ("struct<type:string,text:string,ref:string,width:long,height:long,seconds:double,pages:long>")
PATCH = 28              # pixels along the side of the image patch behind one token
AUDIO_RATE = 25         # tokens per second of sound
PAGE_TOKENS = 256       # tokens per document page


def escape(text: str) -> str:
    """Put one more backslash into everything that reads like a control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class Attachment(NamedTuple):
    number: int
    type: str
    ref: str | None
    tokens: int


class Flattener:
    """Visits the parts of one turn in order and gathers its content and attachments.

    Neighbouring texts are escaped as one, so that no control string arises where they meet.
    """

    def __init__(self):
        self.content: list[str] = []
        self.texts: list[str] = []
        self.attachments: list[Attachment] = []

    def visit(self, part: dict) -> None:
        method = getattr(self, f"visit_{part['type']}", None)
        if method is None:
            raise ValueError(f"unknown content part type {part['type']!r}")
        method(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, ceil((part["width"] or 0) / PATCH) * ceil((part["height"] or 0) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * AUDIO_RATE))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * PAGE_TOKENS)

    def _attach(self, part: dict, tokens: int) -> None:
        number = len(self.attachments) + 1
        self.attachments.append(Attachment(number, part["type"], part["ref"], max(1, tokens)))
        self._close_text()
        self.content.append(f"<|{part['type']}:{number}|>")

    def _close_text(self) -> None:
        self.content.append(escape("".join(self.texts)))
        self.texts.clear()

    def finish(self) -> str:
        """The whole content, once every part has been visited."""
        self._close_text()
        return "".join(self.content)


def format_turn(role: str | None, parts: Iterable[dict] | None) -> tuple[str, list[Attachment]]:
    """The formatted turn and its attachments."""
    flat = Flattener()
    for part in parts or ():
        flat.visit(part)
    return f"{BEGIN}{escape(role or '')}{SAYS}{flat.finish()}{END}", flat.attachments


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn of a formatted text, without placeholders."""
    for role, content in TURN.findall(formatted):
        yield unescape(role), read_content(content)


def read_content(content: str) -> str:
    """The text of a turn's content, without placeholders."""
    return "".join(map(unescape, PLACEHOLDER.split(content)))


def text_parts(text: Column) -> Column:
    """A column of plain texts as single text parts."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


def format_turns(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", parts_column: str = "parts") -> DataFrame:
    """``(conversation, turn, role, formatted, loss_start, loss_end, attachments, attachment_tokens)``.

    The loss mask is the code points of ``formatted`` from ``loss_start`` to ``loss_end``: the
    content of an assistant's turn. Both are null where nothing is learned.

    ``parts_column`` is an array of structs with a ``type`` (text, image, audio or document) and
    the fields of PART that this type needs. A conversation's text is its turns' ``formatted``
    in order; it is left in turns, so that its length is not bounded by a task's memory.
    Null texts, parts and roles count as empty, repeated rows stay, an empty table gives none.
    """
    columns = [F.col(conversation_column).alias("conversation"), F.col(turn_column).alias("turn"),
               F.col(role_column).alias("role")]
    schema = StructType([*turns.select(*columns).schema.fields, *StructType.fromDDL(
        "formatted string, loss_start long, loss_end long, attachments array<struct<number:long,type:string,ref:string,tokens:long>>, "
        "attachment_tokens long").fields])
    fields = [field.split(":")[0] for field in PART[7:-1].split(",")]

    def compute(row):
        parts = [dict.fromkeys(fields) | part for part in row[3] or () if part]
        formatted, attachments = format_turn(row[2], parts)
        start = formatted.index(SAYS) + len(SAYS)
        mask = (start, len(formatted) - len(END)) if row[2] == "assistant" else (None, None)
        return (*row[:3], formatted, *mask, [a._asdict() for a in attachments], sum(a.tokens for a in attachments))

    return map_rows(turns.select(*columns, F.col(parts_column)), compute, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read the output of :func:`format_turns` back, to one row per conversation.

    ``turns_sha256`` digests role and text of every turn, each followed by a line feed;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask. Turns are sorted and
    then streamed through running digests, so a conversation of any length needs little memory.
    Turns with equal numbers are taken by role, then by text.
    """
    schema = StructType([formatted.select("conversation").schema[0], *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        current, state = None, None

        def close():
            turns, all_text, chars, loss, size = state
            return current, turns, all_text.hexdigest(), chars, loss.hexdigest(), size

        for batch in batches:
            done = []
            for conversation, text, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conversation != current:
                    if state is not None:
                        done.append(close())
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[4] += len(text)
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                if start is not None:
                    learned = read_content(text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
            yield _batch(done, arrow)
        if state is not None:
            yield _batch([close()], arrow)

    return (formatted.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "formatted")
            .select("conversation", "formatted", "loss_start", "loss_end").mapInArrow(run, schema))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(values), field.type) for values, field in zip(columns, schema)],
                                      schema=schema)
