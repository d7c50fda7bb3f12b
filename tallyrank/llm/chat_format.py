"""Conversations as marked-up training text, with the spans that a model learns to write.

The default template puts each turn between ``<turn>`` and ``</turn>``. A backslash before control
strings and backslashes inside texts keeps the markup apart from what people wrote, so
:func:`read_turns` gives back every turn exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.templates import compile_template
from tallyrank.operators.layout import scratch_path, write_table

#: Role, line break and text of every turn; the assistant's texts are to be learnt.
TURNS = (
    "{% for message in messages %}<turn>{{ escape_line(message.role) }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ escape(message.text) }}{% endgeneration %}"
    "{% else %}{{ escape(message.text) }}{% endif %}</turn>\n{% endfor %}"
)
_CONTROL = re.compile(r"\\|</?turn>")
_CONTROL_LINE = re.compile(r"\\|</?turn>|\n")
_TURN = re.compile(r"<turn>((?:[^\\\n]++|\\.)*+)\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def escape(text: str) -> str:
    """Puts a backslash before every backslash and control string."""
    return _CONTROL.sub(r"\\\g<0>", text)


def escape_line(text: str) -> str:
    """As :func:`escape`, for texts that end with their line."""
    return _CONTROL_LINE.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in text formatted with :data:`TURNS`."""
    found, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        found.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return found


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``most`` characters."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("learnt", pa.list_(pa.list_(pa.int64())))])
_DIGESTS = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")])


def format_conversations(turns: DataFrame, template: str = TURNS, part_chars: int = 1 << 20) -> DataFrame:
    """(conv_id, part, text, learnt) of conversations given as (conv_id, turn, role, text), in the order of ``turn``.

    ``learnt`` lists the [start, end) characters that a model learns to write. A conversation of over
    ``part_chars`` characters goes on in further parts, cut between turns; tasks hold one part at a time.
    Null roles and texts read as empty. Equal turn numbers are ordered by role and text, nulls first, and
    repeated rows stay. Rows without a conv_id make up one conversation.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, functions={"escape": escape, "escape_line": escape_line})

        def parts() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                number, pieces, spans, at = 0, [], [], 0
                for piece in render(messages=({"role": role or "", "text": text or ""} for _, role, text in rows)):
                    if piece:
                        text, learnt = piece
                        pieces.append(text)
                        if learnt and spans and spans[-1][1] == at:
                            spans[-1][1] = at + len(text)
                        elif learnt:
                            spans.append([at, at + len(text)])
                        at += len(text)
                    elif at >= part_chars:
                        yield conv_id, number, "".join(pieces), spans
                        number, pieces, spans, at = number + 1, [], [], 0
                if at or not number:
                    yield conv_id, number, "".join(pieces), spans

        yield from _batches(parts(), _PARTS)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, part long, text string, learnt array<array<long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns, checksums and learnt characters per conversation, read back from formatted text.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` the
    learnt texts without their escapes. ``formatted_chars`` counts the formatted text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                turns, loss, n, learnt, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for _, text, spans in rows:
                    for role, said in read_turns(text):
                        turns.update(f"{role}\n{said}\n".encode())
                        n += 1
                    for start, end in spans:
                        plain = unescape(text[start:end])
                        loss.update(plain.encode())
                        learnt += len(plain)
                    size += len(text)
                yield conv_id, n, turns.hexdigest(), learnt, loss.hexdigest(), size

        yield from _batches(digests(), _DIGESTS)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "text", "learnt")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Writes the formatted conversations and returns their digests as read back."""
    return conversation_digests(write_table(format_conversations(turns), scratch_path(turns.sparkSession, "conversations")))
