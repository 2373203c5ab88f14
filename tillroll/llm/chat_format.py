"""Format conversations as training text that can be read back exactly.

The template marks who speaks with control strings. A text may contain such strings itself, so
every rendered turn is parsed again and compared with its source; control strings in the text are
escaped, one kind after the other, until both are identical. The text of the assistant is marked
by character spans, so that a model learns from these parts only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
# What stands before and after the text of each role; other roles are named in the output.
MARKS = {
    "user": ("<s>[INST] ", " [/INST]"),
    "assistant": (" ", " </s>"),
    "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
}
OTHER_ROLE = ("<<ROLE>>", "<<TEXT>>", "<</ROLE>>")
CONTROL_STRINGS = (
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", "<<TEXT>>", "<</ROLE>>"
)
# A conversation longer than this many characters is stored as several rows of whole turns.
PART_CHARS = 1_000_000

_CONTROL = re.compile("|".join(re.escape(control) for control in CONTROL_STRINGS))
# An escaped control string has a backslash after its first character; one that is in the text with
# backslashes there already gets one more.
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL_STRINGS))
_ESCAPABLE = {c: re.compile(f"({re.escape(c[0])})(\\\\*{re.escape(c[1:])})") for c in CONTROL_STRINGS}


class Unreadable(ValueError):
    """The text does not follow the template's grammar."""


@dataclass(frozen=True)
class Turn:
    """A turn read from formatted text; ``start`` and ``end`` enclose its text there."""

    role: str
    text: str
    start: int
    end: int


def unescaped(text: str) -> str:
    """Take one backslash from every escaped control string."""
    return _ESCAPED.sub(lambda found: found[0][0] + found[0][2:], text)


def _text_until(formatted: str, start: int, mark: str) -> int:
    """Where the text from ``start`` ends: at ``mark``, which holds the next control string."""
    control = _CONTROL.search(formatted, start)
    if control is None:
        raise Unreadable("a turn does not end")
    end = control.start() - mark.index(control[0]) if control[0] in mark else -1
    if end < start or not formatted.startswith(mark, end):
        raise Unreadable(f"{control[0]} inside a text")
    return end


def parse(formatted: str) -> Iterator[Turn]:
    """Read the turns one after the other; each has exactly one reading."""
    at = 0
    while at < len(formatted):
        role = next((role for role, (opening, _) in MARKS.items() if formatted.startswith(opening, at)), None)
        if role is not None:
            start, closing = at + len(MARKS[role][0]), MARKS[role][1]
        elif formatted.startswith(OTHER_ROLE[0], at):
            name = at + len(OTHER_ROLE[0])
            end = _text_until(formatted, name, OTHER_ROLE[1])
            role, start, closing = unescaped(formatted[name:end]), end + len(OTHER_ROLE[1]), OTHER_ROLE[2]
        else:
            raise Unreadable("no turn begins here")
        end = _text_until(formatted, start, closing)
        yield Turn(role, unescaped(formatted[start:end]), start, end)
        at = end + len(closing)


def _marked(role: str, text: str, escaped: list[str]) -> str:
    named = role
    for control in escaped:
        text, named = (_ESCAPABLE[control].sub(r"\1\\\2", value) for value in (text, named))
    opening, closing = MARKS[role] if role in MARKS else (OTHER_ROLE[0] + named + OTHER_ROLE[1], OTHER_ROLE[2])
    return opening + text + closing


def render(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and where its text starts and ends in it.

    Control strings are escaped only as far as reading the turn back needs it.
    """
    escaped: list[str] = []
    conflicts = (control for control in CONTROL_STRINGS if _ESCAPABLE[control].search(f"{text}\n{role}"))
    while True:
        formatted = _marked(role, text, escaped)
        try:
            turns = list(parse(formatted))
        except Unreadable:
            turns = []
        if [(turn.role, turn.text) for turn in turns] == [(role, text)]:
            return formatted, turns[0].start, turns[0].end
        escaped.append(next(conflicts))


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in names), strict=True)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, part, formatted, loss_spans`` of every conversation in ``turns``.

    Turns are ordered by ``turn`` with nulls first, equal turns by role and text; repeated rows are
    turns of their own. Null roles and texts are empty, and rows without a ``conv_id`` make up one
    conversation. Other columns are ignored. ``loss_spans`` lists the character ranges of
    ``formatted`` (``start``, ``end``) that hold text of the assistant. A very long conversation has
    several rows, numbered by ``part`` from 0, each of whole turns; put together in that order they
    are its text. Rows of a conversation lie together and in order.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [render(role, text) for role, text in _columns(batch, "role", "text")]
            formatted, starts, ends = zip(*rendered, strict=True) if rendered else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"],
                    batch["turn"],
                    batch["role"],
                    pa.array(formatted, pa.string()),
                    pa.array(starts, pa.int64()),
                    pa.array(ends, pa.int64()),
                ],
                ["conv_id", "turn", "role", "formatted", "start", "end"],
            )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, size, texts, spans = None, 0, 0, [], []
        rows: list[dict] = []

        def close() -> None:
            if texts:
                rows.append(
                    {"conv_id": current, "part": part, "formatted": "".join(texts), "loss_spans": list(spans)}
                )
                texts.clear()
                spans.clear()

        def filled() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pylist(rows, schema)
            rows.clear()
            return batch

        schema = None
        for batch in batches:
            schema = pa.schema(
                [("conv_id", batch["conv_id"].type), ("part", pa.int32()), ("formatted", pa.string()), ("loss_spans", _SPANS)]
            )
            for conv_id, role, formatted, start, end in _columns(batch, "conv_id", "role", "formatted", "start", "end"):
                if texts and (conv_id != current or size + len(formatted) > PART_CHARS):
                    close()
                    part, size = (part + 1 if conv_id == current else 0), 0
                current = conv_id
                if role == LEARNED_ROLE:
                    spans.append({"start": size + start, "end": size + end})
                texts.append(formatted)
                size += len(formatted)
            yield filled()
        if texts:
            close()
            yield filled()

    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rendered = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).mapInArrow(
        mark, f"conv_id {id_type}, turn long, role string, formatted string, start long, end long"
    )
    text = F.substr("formatted", F.col("start") + 1, F.col("end") - F.col("start"))
    in_order = rendered.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", text
    )
    spans = "array<struct<start: long, end: long>>"
    return in_order.mapInArrow(
        assemble, f"conv_id {id_type}, part int, formatted string, loss_spans {spans}"
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``conv_id, part, position, role, text`` of every turn, parsed from the formatted text."""
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"conv_id": conv_id, "part": part, "position": i, "role": turn.role, "text": turn.text}
                for conv_id, part, text in _columns(batch, "conv_id", "part", "formatted")
                for i, turn in enumerate(parse(text))
            ]
            fields = [("conv_id", batch["conv_id"].type), ("part", pa.int32()), ("position", pa.int32())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([*fields, ("role", pa.string()), ("text", pa.string())]))

    columns = f"conv_id {id_type}, part int, position int, role string, text string"
    return formatted.select("conv_id", "part", "formatted").mapInArrow(read, columns)


def read_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader finds in formatted conversations, one row for each.

    ``formatted`` comes straight from :func:`format_conversations`, whose order it relies on:
    ``turns_sha256`` covers role, line feed, text, line feed of every turn as parsed,
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss spans.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, turns, loss, schema = None, hashlib.sha256(), hashlib.sha256(), None
        for batch in batches:
            numbers = [(name, pa.int64()) for name in ("n_turns", "loss_chars", "formatted_chars")]
            digests = [(name, pa.string()) for name in ("turns_sha256", "loss_sha256")]
            schema = pa.schema([("conv_id", batch["conv_id"].type), *numbers, *digests])
            done = []
            for conv_id, part, text, spans in _columns(batch, "conv_id", "part", "formatted", "loss_spans"):
                if part == 0:
                    if row is not None:
                        done.append(row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()})
                    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for turn in parse(text):
                    turns.update(f"{turn.role}\n{turn.text}\n".encode())
                    row["n_turns"] += 1
                for span in spans:
                    learned = unescaped(text[span["start"] : span["end"]])
                    loss.update(learned.encode())
                    row["loss_chars"] += len(learned)
                row["formatted_chars"] += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if row is not None:
            last = row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
            yield pa.RecordBatch.from_pylist([last], schema)

    columns = f"conv_id {id_type}, n_turns long, loss_chars long, formatted_chars long, turns_sha256 string, loss_sha256 string"
    found = formatted.mapInArrow(read, columns)
    return found.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
