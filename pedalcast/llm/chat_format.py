"""Chat turns as training text, by a finite-state machine over roles and a declarative template.

A template names the text around a turn, the roles whose texts are learnt, and
for each state of a conversation the roles that may speak next. Control strings
inside texts and roles are escaped, so the turns can be read back from the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ship_code_by_value

FORMATTED = "conv_id long, position long, segments array<struct<text: string, loss: boolean>>, in_order boolean"
READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_misplaced long"
#: Turns held as Python objects at a time.
TURNS_PER_BATCH = 500


@dataclass(frozen=True)
class Template:
    """``opening`` role ``said`` text ``closing`` for each turn."""

    opening: str = "### "
    said: str = ": "
    closing: str = "</turn>\n"
    #: Roles whose texts count in the loss.
    learnt: tuple[str, ...] = ("assistant",)
    #: State to the roles allowed in it; a turn's role is the next state.
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def controls(self) -> list[str]:
        return [c.strip() for c in (self.opening, self.said, self.closing)]

    def escape(self, text: str, role: bool = False) -> str:
        """The text with a backslash before each backslash and control string; ``said`` is one only within roles."""
        opening, said, closing = self.controls()
        marks = ["\\", opening, closing] + [said] * role
        return re.sub("|".join(map(re.escape, marks)), lambda m: "\\" + m[0], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's pieces of text, each with its loss flag."""
        return [(self.opening + self.escape(role, role=True) + self.said, False), (self.escape(text), role in self.learnt), (self.closing, False)]

    def turn(self) -> re.Pattern:
        """A formatted turn: its role and text, still escaped."""
        upto = lambda mark: rf"((?:[^\\{re.escape(mark[0])}]+|\\.|(?!{re.escape(mark)}){re.escape(mark[0])})*+){re.escape(mark)}"
        return re.compile(re.escape(self.opening) + upto(self.said) + upto(self.closing), re.DOTALL)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations (conv_id, turn, role, text): a row per turn with its position, segments and whether its role may speak there.

    Turns are ordered by ``turn``, then role and text. A role or text that is
    null counts as empty. A misplaced turn is kept and flagged, and the
    conversation goes on from it. The turns of a conversation pass through one
    task in order, a batch at a time.
    """
    ship_code_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position = object(), "", 0
        kinds = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))), ("in_order", pa.bool_())])
        for batch in batches:
            for start in range(0, batch.num_rows, TURNS_PER_BATCH):
                rows = []
                for row in batch.slice(start, TURNS_PER_BATCH).to_pylist():
                    if row["conv_id"] != conversation:
                        conversation, state, position = row["conv_id"], "", 0
                    segments = [{"text": t, "loss": loss} for t, loss in template.segments(row["role"], row["text"])]
                    rows.append({"conv_id": conversation, "position": position, "segments": segments, "in_order": row["role"] in template.moves.get(state, ())})
                    state, position = row["role"], position + 1
                yield pa.RecordBatch.from_pylist(rows, kinds)

    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", empty("role"), empty("text")).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted turns again, and describe each conversation (READ).

    The rows of a conversation must follow each other by position, as
    ``format_turns`` leaves them; sort a stored table by conv_id and position
    first. A turn that the template's own text does not enclose raises a ValueError.
    """
    ship_code_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, turn = [c.split()[0] for c in READ.split(", ")], template.turn()
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        open_one, ready = None, []

        def packed() -> pa.RecordBatch:
            lines = [(c, n, told.hexdigest(), chars, learnt.hexdigest(), size, odd) for c, n, told, chars, learnt, size, odd in ready]
            ready.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*lines), kinds)], names)

        for batch in batches:
            for row in (row for start in range(0, batch.num_rows, TURNS_PER_BATCH) for row in batch.slice(start, TURNS_PER_BATCH).to_pylist()):
                if open_one is None or row["conv_id"] != open_one[0]:
                    if open_one:
                        ready.append(open_one)
                    open_one = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                text = "".join(s["text"] for s in row["segments"])
                parsed = turn.fullmatch(text)
                if not parsed:
                    raise ValueError(f"conversation {row['conv_id']}, turn {row['position']}: not a formatted turn")
                learnt = "".join(unescape(s["text"]) for s in row["segments"] if s["loss"])
                open_one[1] += 1
                open_one[2].update("".join(f"{unescape(x)}\n" for x in parsed.groups()).encode())
                open_one[3] += len(learnt)
                open_one[4].update(learnt.encode())
                open_one[5] += len(text)
                open_one[6] += not row["in_order"]
            if ready:
                yield packed()
        if open_one:
            ready.append(open_one)
            yield packed()

    return formatted.mapInArrow(run, READ)
