"""Conversations as training text, with the place of every turn and of the text to learn.

A chat template is any function from turns to text; nothing else about it is known. It is applied to
a conversation's first turn, its first two turns and so on. What each output adds to the one before is
the new turn's part. An output that doesn't start with the one before shows that the template rewrites
its history. Where a turn's own text lies in its part is found by putting a rare character in its place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.ordering import global_row_number

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

#: Turns that a part of a conversation has of its own, and before them.
PART_TURNS = 32
#: A character for private use, which stands for a turn's text when its place is looked for.
PROBE = "\ue000"

TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def marked_turns(turns: Sequence[Turn]) -> str:
    r"""A template: ``### role: text</turn>`` and a line end for each turn.

    A backslash is put before each backslash of a text and inside all that looks like a mark, so
    that no text can open or close a turn, and :func:`read_turns` gives back the same turns.
    """
    mark = lambda text: text.replace("\\", "\\\\").replace("### ", "##\\# ").replace("</turn>", "<\\/turn>")
    return "".join(f"### {mark(role).replace(':', chr(92) + ':')}: {mark(text)}</turn>\n" for role, text in turns)


def unmarked(text: str) -> str:
    """A text as it was before :func:`marked_turns` put in backslashes."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of an output of :func:`marked_turns`."""
    return [(unmarked(role), unmarked(text)) for role, text in TURN.findall(formatted)]


class Formatter:
    """Follows one conversation turn by turn."""

    def __init__(self, template: Template) -> None:
        self.template = template
        self.turns: list[Turn] = []
        self.output = ""

    def add(self, turn: Turn) -> tuple[str, str, bool]:
        """What the turn adds to the output, the same with a probe for its text, and whether the rest stays."""
        output = self.template([*self.turns, turn])
        probe = self.template([*self.turns, (turn[0], PROBE)])
        steady = output.startswith(self.output) and probe.startswith(self.output)
        added, size = output[len(self.output) :], len(self.output)
        self.turns.append(turn)
        self.output = output
        return added, probe[size:], steady


def _text_place(added: str, probe: str) -> tuple[int, int] | None:
    """Where the turn's text starts and ends in its part; none if the template shows it elsewhere or twice."""
    if probe.count(PROBE) != 1:
        return None
    before, after = probe.split(PROBE)
    fits = len(before) + len(after) <= len(added) and added.startswith(before) and added.endswith(after)
    return (len(before), len(added) - len(after)) if fits else None


_PART_TYPES = {
    "conv": pa.int64(),
    "position": pa.int64(),
    "formatted": pa.string(),
    "loss_start": pa.int64(),
    "loss_end": pa.int64(),
    "steady": pa.bool_(),
}


def _format(rows: DataFrame, template: Template, learned: frozenset[str]) -> DataFrame:
    """Format the turns of each ``conv`` and ``part``, which arrive in order; those ahead of it give no row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, formatter, ahead = None, Formatter(template), 0
        for batch in batches:
            out: list[tuple] = []
            for r in batch.to_pylist():
                if (r["conv"], r["part"]) != now:
                    now, formatter, ahead = (r["conv"], r["part"]), Formatter(template), 0
                turn = (r["role"], r["text"])
                if r["ahead"]:
                    formatter.add(turn)
                    ahead += 1
                    continue
                nearer = formatter.turns[ahead // 2 :]
                added, probe, steady = formatter.add(turn)
                if ahead:  # a turn's part must not depend on turns far back
                    steady = steady and template([*nearer, turn]) == template(nearer) + added
                    ahead = 0
                place = _text_place(added, probe) if steady and turn[0] in learned else None
                out.append((r["conv"], r["number"], added, *(place or (None, None)), steady))
            columns = zip(*out) if out else [()] * len(_PART_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PART_TYPES.values())], list(_PART_TYPES))

    return rows.mapInArrow(run, "conv long, position long, formatted string, loss_start long, loss_end long, steady boolean")


def format_conversations(
    conversations: DataFrame,
    template: Template = marked_turns,
    learned_roles: Sequence[str] = ("assistant",),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Every turn's part of its conversation's training text.

    Returns the conversation's id, ``position`` (from 0), ``formatted``, and ``loss_start`` and
    ``loss_end``: the characters of ``formatted`` from which a model learns, the texts of
    ``learned_roles``; null elsewhere. The parts in order are the conversation's whole text, if all
    are ``steady``. ``steady`` is false where the template changed what it had written before, or
    shows that it looks back further than a part of a conversation reaches; then nothing is learned.

    Turns go by their number, missing numbers last, equal ones by role and text. A missing role or
    text counts as empty. Repeated rows are turns of their own; rows without an id are one conversation.
    Every conversation is cut into parts, each formatted after the turns before it. So what a turn gives
    depends on those before it only, never on how many follow.
    """
    rows = conversations.select(
        F.col(id_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    order = [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]
    numbered = global_row_number(rows, [F.asc("conv"), *order], "number")
    firsts = numbered.groupBy(F.col("conv").alias("_conv")).agg(F.min("number").alias("_first"), F.max("number").alias("_last"))
    numbered = numbered.join(firsts, F.col("conv").eqNullSafe(F.col("_conv")))
    own = F.floor((F.col("number") - F.col("_first")) / PART_TURNS)
    last = F.floor((F.col("_last") - F.col("_first")) / PART_TURNS)
    parts = numbered.withColumn("part", F.explode(F.sequence(own, F.least(own + 1, last)))).select(
        "conv", "part", (F.col("number") - F.col("_first")).alias("number"), (F.col("part") > own).alias("ahead"), "role", "text"
    )
    spread = parts.repartition("conv", "part").sortWithinPartitions("conv", "part", "number")
    return _format(spread, template, frozenset(learned_roles)).withColumnRenamed("conv", id_col)
