"""Formats conversations for training: a template marks the turns, and flags say which text a model learns.

A state machine over the roles walks through each conversation in the order of
its turns. Control strings that occur inside a text are escaped, so the turns
can be read back from the formatted text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text string, loss boolean>>"


@dataclass(frozen=True)
class Role:
    """How a role's turns are marked, whether a model learns their text, and which states they may follow."""

    opening: str
    closing: str
    follows: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Roles and their marks. A state is the role of the turn before, or ``start``.

    ``other`` marks turns of any role that isn't listed: ``{role}`` in its opening
    is the role's escaped name. ``controls`` are the strings that no text may
    hold. Every mark must contain one, and texts hold none after escaping.
    """

    roles: dict[str, Role]
    other: Role
    controls: tuple[str, ...]

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile("|".join([r"\\", *map(re.escape, sorted(self.controls, key=len, reverse=True))]))

    @cached_property
    def _turn(self) -> re.Pattern:
        """A turn in a formatted text; an opened turn ends at the first closing mark, as its text holds none."""
        forms = [f"{re.escape(r.opening)}(?P<t{i}>.*?){re.escape(r.closing)}" for i, r in enumerate(self.roles.values())]
        before, after = self.other.opening.split("{role}")
        forms.append(f"{re.escape(before)}(?P<role>.*?){re.escape(after)}(?P<text>.*?){re.escape(self.other.closing)}")
        return re.compile("|".join(forms), re.DOTALL)

    def escape(self, text: str) -> str:
        """Double each backslash and put one behind the first character of each control string."""
        return self._special.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``: of two backslashes one stays, a single one goes."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[dict]:
        """One turn as text segments with loss flags; their texts joined are the formatted turn."""
        form = self.roles.get(role)
        opening = form.opening if form else self.other.opening.replace("{role}", self.escape(role))
        form = form or self.other
        return [{"text": opening, "loss": False}, {"text": self.escape(text), "loss": form.loss},
                {"text": form.closing, "loss": False}]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The roles and texts that a formatted text was made from."""
        end = 0
        for found in self._turn.finditer(formatted):
            if found.start() != end:
                break
            end = found.end()
            if found["role"] is not None:
                yield self.unescape(found["role"]), self.unescape(found["text"])
            else:
                i, role = next((i, r) for i, r in enumerate(self.roles) if found[f"t{i}"] is not None)
                yield role, self.unescape(found[f"t{i}"])
        if end != len(formatted):
            raise ValueError(f"no turn begins at character {end} of the formatted text")


INSTRUCTIONS = Template(
    roles={"system": Role("[SYS] ", " [/SYS]", ("start",)),
           "user": Role("[INST] ", " [/INST]", ("start", "system", "assistant")),
           "assistant": Role("<s> ", " </s>", ("user",), loss=True)},
    other=Role("[ROLE] {role} [/ROLE] ", " [/TURN]", ()),
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]", "[/TURN]"))


def format_turns(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Per turn: ``conv_id``, ``turn``, its ``segments``, and ``fault`` (null if the role may follow the one before).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't
    matter. Turns are sorted by number (null first), then role and text, and
    repeated rows are turns of their own. Null roles and texts count as empty;
    null ids are one conversation. A turn out of order is formatted all the same.
    Rows stream through the tasks, so a conversation may be of any length. The result keeps all turns of a
    conversation in one partition, in order.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    number = turns.schema["turn"].dataType.simpleString()
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), "start"
        for batch in batches:
            segments, faults = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, state = conv, "start"
                form = template.roles.get(role, template.other)
                faults.append(None if state in form.follows else f"{role or 'no role'} after {state}")
                segments.append(template.segments(role, text))
                state = role or "no role"
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(segments, kind),
                                              pa.array(faults, pa.string())], ["conv_id", "turn", "segments", "fault"])

    return ordered.mapInArrow(walk, f"conv_id {key}, turn {number}, segments {SEGMENTS}, fault string")


class _Reading:
    """What one conversation's formatted turns say, read one after the other."""

    def __init__(self, conv):
        self.conv, self.turns, self.loss_chars, self.chars, self.faults = conv, 0, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, template: Template, segments: list[dict], fault: str | None) -> None:
        formatted = "".join(s["text"] for s in segments)
        for role, text in template.turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(formatted)
        self.faults += fault is not None

    def row(self) -> tuple:
        return (self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.faults)


def read_back(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Per conversation, what its formatted turns hold: counts and digests of all turns and of the learned text.

    ``formatted`` comes straight from ``format_turns``, whose order it uses. Texts
    are read from the segments and unescaped. ``faults`` counts turns out of order.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "faults"]
    key = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv, segments, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "fault"))):
                if now is None or conv != now.conv:
                    done += [now.row()] if now else []
                    now = _Reading(conv)
                now.add(template, segments, fault)
            if done:
                yield pack(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if now:
            yield pack([now.row()], kind)

    def pack(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return formatted.mapInArrow(read, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long, faults long")
