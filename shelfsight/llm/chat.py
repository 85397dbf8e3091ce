"""Conversations rendered for training, with the spans that the loss covers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.chat_template import compile_template

# Strings that chat models give a meaning to.  None ends the way another one
# begins, so a text and the mark beside it never form a new one.
CONTROL_STRINGS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
TURN_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>{% endfor %}")
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)
# Characters in one row of output, unless a single message is longer.
PART_CHARS = 1 << 16
# Rows that a task hands over together: a table for each one costs more than its text.
ROWS_PER_BATCH = 100

_inner = "|".join(re.escape(s[0]) + r"(\\*)" + re.escape(s[1:]) for s in CONTROL_STRINGS)
_ESCAPE, _UNESCAPE = re.compile(_inner), re.compile(_inner.replace(r"(\\*)", r"\\(\\*)"))


def escape(text: str) -> str:
    r"""Break control strings with a backslash after their first character;
    strings broken before get one more, so ``unescape`` restores any text."""
    return _ESCAPE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][0] + m[0][2:], text)


def _messages(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(b["conv_id"], b["role"], b["text"])


def _same(conv_id):
    return None if pd.isna(conv_id) else int(conv_id)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``part`` (from 0), ``formatted`` and ``loss_spans``,
    the character ranges of this part under a generation marker.  The parts of
    a conversation join to its transcript; a partition holds them in order.
    Messages are rendered as they are read, so a conversation of any length
    needs the memory of one part.

    Null roles and texts are empty.  Messages with the same turn number are
    ordered by role and text, and repeated rows all count.  Rows without a
    conv_id form one conversation.  Other columns are ignored.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        write = compile_template(template, {"escape": escape})
        for conv_id, rows in groupby(_messages(batches), key=lambda r: _same(r[0])):
            messages = ({"role": r or "", "text": t or ""} for _, r, t in rows)
            part, pieces, spans, size = 0, [], [], 0
            for text, generated in write({"messages": messages}):
                if generated:
                    spans.append({"begin": size, "end": size + len(text)})
                pieces.append(text)
                size += len(text)
                if size >= PART_CHARS:
                    yield conv_id, part, "".join(pieces), spans
                    part, pieces, spans, size = part + 1, [], [], 0
            if pieces or not part:
                yield conv_id, part, "".join(pieces), spans

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _tables(parts(batches), ["conv_id", "part", "formatted", "loss_spans"])

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(render, "conv_id long, part int, formatted string, "
                                 "loss_spans array<struct<begin:long,end:long>>"))


def _tables(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield pd.DataFrame(batch, columns=columns, dtype=object).astype({"conv_id": "Int64"})


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the transcripts of ``format_conversations`` say.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text,
    newline of each message; ``loss_chars`` and ``loss_sha256`` of the text
    under the loss; ``formatted_chars``.  Parts must come in order, as
    ``format_conversations`` leaves them; no shuffle lies between.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        parts = (row for b in batches for row in zip(b["conv_id"], b["formatted"], b["loss_spans"]))
        for conv_id, rows in groupby(parts, key=lambda r: _same(r[0])):
            turns, loss, rest = hashlib.sha256(), hashlib.sha256(), ""
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in rows:
                formatted_chars += len(text)
                for span in spans:
                    said = unescape(text[span["begin"]:span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                rest += text
                done = 0
                for m in TURN.finditer(rest):
                    turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                    n_turns, done = n_turns + 1, m.end()
                rest = rest[done:]
            if rest:
                raise ValueError(f"conversation {conv_id} ends with unread text: {rest[:80]!r}")
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _tables(digests(batches), ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                          "formatted_chars"])

    return formatted.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, "
                                       "loss_chars long, loss_sha256 string, formatted_chars long")
