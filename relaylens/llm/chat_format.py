"""Conversations as training text: rendered by a template, with the stretches a model learns to write.

The turns of a conversation stand together and in order in one task, which takes them one
by one, so memory is bounded by the longest turn and not by the longest conversation.
"""

from __future__ import annotations

import hashlib
import itertools
import operator
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from relaylens.llm.chat_template import ControlStrings, TemplateError, compile_template
from relaylens.llm.tables import bounded_batches

CONTROLS = ControlStrings("<s>", "</s>", "[INST]", "[/INST]")
#: Every turn names its role; only what the assistant says is learned.
TEMPLATE = """<s>
{%- for message in messages -%}
    [INST]{{ message.role | escape }}[/INST]
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.text | escape }}
    {%- endif -%}
    </s>
{%- endfor %}"""
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

#: A longer conversation goes on in another row.
PART_CHARS = 1 << 20
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("learned", pa.list_(_SPAN))])
_FORMATTED_DDL = "conv_id bigint, part int, text string, learned array<struct<start:bigint,end:bigint>>"
_CHECKSUMS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
_CHECKSUMS_DDL = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class _Messages:
    """The turns of one conversation, to be gone through once."""

    def __init__(self, rows: Iterable[tuple]) -> None:
        self.rows = ({"role": role or "", "text": text or ""} for _, role, text in rows)

    def __iter__(self) -> Iterator[dict]:
        if self.rows is None:
            raise TemplateError("a template can go through the messages only once")
        rows, self.rows = self.rows, None
        return rows


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[n].to_pylist() for n in names), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``PART_CHARS`` by ``size``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row)
        if chars >= PART_CHARS:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*held, strict=True), strict=True)), schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*held, strict=True), strict=True)), schema)


def _parts(pieces: Iterable[tuple[str, bool]], part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    texts, learned, at, made = [], [], 0, False
    for text, generated in pieces:
        if generated and text:
            if learned and learned[-1]["end"] == at:
                learned[-1]["end"] += len(text)
            else:
                learned.append({"start": at, "end": at + len(text)})
        texts.append(text)
        at += len(text)
        if at >= part_chars:
            yield "".join(texts), learned
            texts, learned, at, made = [], [], 0, True
    if at or not made:
        yield "".join(texts), learned


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: ControlStrings = CONTROLS, part_chars: int = PART_CHARS) -> DataFrame:
    """The conversations of ``turns`` (``conv_id, turn, role, text``), each rendered by ``template``.

    The template sees ``messages`` with ``role`` and ``text``, by turn (a null turn comes first,
    equal turns by role and text), and can go through them once.  A null role or text counts as
    empty, repeated rows as turns of their own; rows without ``conv_id`` form one conversation.
    Returns ``conv_id, part, text, learned``: ``learned`` has the stretches of characters between
    generation markers.  What is longer than ``part_chars`` goes on in further rows with the next
    ``part``, which stand behind the first; a part ends between two pieces of the template.
    """
    bounded_batches(turns.sparkSession)
    compile_template(template, controls)  # a broken template fails here and not in a task

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, controls)
        rows = (
            (conv_id, part, text, learned)
            for conv_id, own in itertools.groupby(_rows(batches, "conv_id", "role", "text"), operator.itemgetter(0))
            for part, (text, learned) in enumerate(_parts(render(messages=_Messages(own)), part_chars)))
        return _batches(rows, _FORMATTED, lambda r: len(r[2]) + 100)

    own = turns.selectExpr("cast(conv_id AS bigint) conv_id", "turn", "role", "text")
    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(of, _FORMATTED_DDL)


def _read(parts: Iterable[tuple], controls: ControlStrings) -> tuple:
    """What one conversation's text holds, read part by part; a turn may go on in the next part."""
    turns, loss, n_turns, loss_chars, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
    for _, text, learned in parts:
        chars += len(text)
        for span in learned:
            said = controls.unescape(text[span["start"] : span["end"]])
            loss.update(said.encode())
            loss_chars += len(said)
        rest, end = rest + text, 0
        for turn in _TURN.finditer(rest):
            role, said = map(controls.unescape, turn.groups())
            turns.update(f"{role}\n{said}\n".encode())
            n_turns, end = n_turns + 1, turn.end()
        rest = rest[end:]
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def formatted_checksums(formatted: DataFrame, controls: ControlStrings = CONTROLS) -> DataFrame:
    """What can be read back from texts that ``format_conversations`` made with the standard template.

    Per conversation: ``n_turns`` and ``turns_sha256`` of a line with the role and the text
    behind it for each turn, ``loss_chars`` and ``loss_sha256`` of the learned texts one after
    the other, and ``formatted_chars``.  ``formatted`` must come straight from that function, as
    the parts of a conversation have to follow each other.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = itertools.groupby(_rows(batches, "conv_id", "text", "learned"), operator.itemgetter(0))
        return _batches(((conv_id, *_read(parts, controls)) for conv_id, parts in grouped), _CHECKSUMS, lambda r: 200)

    return formatted.mapInArrow(of, _CHECKSUMS_DDL)
