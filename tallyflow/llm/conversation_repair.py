"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns
in pairs, none of them blank or repeated.  Rows are kept, given the other role,
deleted or joined by inserted turns at stated costs; what the cheapest edits are
follows from the rows in order, so each conversation is read once as a stream:
rows are dealt by conversation, sorted by turn, and what the reader knows is
carried over from batch to batch.

While reading, four hypotheses are kept, one for each kind of turn that the
repaired conversation may end with so far.  Each has its cost, its place in the
order of their edit strings and the running digest of its repaired text.  What a
row does to them depends on little, so each such step is worked out once and then
looked up, and of each row only the number of its step is noted.  At the end the
notes are read backwards to spell the edits.  Notes of very long conversations
move to a file of the task's own.  Memory thus doesn't grow with a conversation,
but for the string of its edits; one conversation is still read by one task.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Costs of edits, by their initials; a truncated row that stays costs extra.
DELETE, INSERT, KEEP, REROLE = 4, 3, 0, 3
TRUNCATED = 3

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# What the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (NOTHING, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")

NOTES_IN_MEMORY = 8 << 20

AUDIT_COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def turn_after(end: int) -> int:
    return ASSISTANT if end == USER else USER


def kept_as(end: int, initial: str) -> int | None:
    """What a row with this role makes the end of the conversation, if it may stand there."""
    if initial == "s":
        return SYSTEM if end == NOTHING else None
    after = turn_after(end)
    return after if initial == ROLE_OF[after][0] else None


class Steps:
    """What rows do to the hypotheses.

    Hypotheses are a tuple of ``(end, cost)`` in the order of their edit strings.
    A row is ``None`` if it must go, else its role's initial and whether it is
    truncated.  Of two edit strings, none begins with the other: each ends with
    the edit of the same row.
    """

    START = ((NOTHING, 0),)

    def __init__(self):
        self._known: dict[tuple, int] = {}
        self.made: list[tuple[int, tuple, list]] = []  # added cost, new hypotheses, and of each: the one before it, edits, new end

    def number(self, hypotheses: tuple, row: tuple[str, bool] | None) -> int:
        number = self._known.get((hypotheses, row))
        if number is None:
            number = self._known[hypotheses, row] = len(self.made)
            self.made.append(self._step(hypotheses, row))
        return number

    @staticmethod
    def _inserted(end: int) -> Iterator[tuple[str, int]]:
        for edits in ("", "I", "II"):
            yield edits, end
            end = turn_after(end)

    def _step(self, hypotheses: tuple, row: tuple[str, bool] | None) -> tuple[int, tuple, list]:
        best: dict[int, tuple[int, int, str]] = {}
        for before, (end, cost) in enumerate(hypotheses):
            for edits, at in self._inserted(end):
                paid = cost + INSERT * len(edits)
                ways = [("D", at, DELETE)]
                if row is not None:
                    initial, truncated = row
                    ways.append(("R", turn_after(at), REROLE + TRUNCATED * truncated))
                    if (kept := kept_as(at, initial)) is not None:
                        ways.append(("K", kept, KEEP + TRUNCATED * truncated))
                for edit, after, price in ways:
                    way = (paid + price, before, edits + edit)
                    best[after] = min(best.get(after, way), way)
        ordered = sorted(best.items(), key=lambda item: item[1][1:])
        least = min(cost for cost, _, _ in best.values())
        return least, tuple((end, cost - least) for end, (cost, _, _) in ordered), [(before, edits, end) for end, (_, before, edits) in ordered]

    def finish(self, hypotheses: tuple) -> tuple[int, int, str]:
        """Cost, number of the hypothesis and the edits after the last row that complete the conversation best."""
        return min(
            (cost + INSERT * len(edits), number, edits)
            for number, (end, cost) in enumerate(hypotheses)
            for edits, at in self._inserted(end)
            if at in COMPLETE
        )


def edited(end: int, edits: str, role: str, text: str) -> Iterator[tuple[str, str]]:
    """The repaired turns that these edits give after a conversation with this end."""
    for edit in edits:
        if edit == "I":
            end = turn_after(end)
            yield ROLE_OF[end], ""
        elif edit == "R":
            yield ROLE_OF[turn_after(end)], text
        elif edit == "K":
            yield role, text


class Editor:
    """Carries out the edits of one conversation."""

    def __init__(self, conv: str | None, edits: str):
        self._conv, self._edits, self._at, self._end, self._turn = conv, edits, 0, NOTHING, 0

    def edit(self, role: str, text: str) -> list[tuple]:
        """The repaired turns up to and with this row."""
        begin = self._at
        while self._edits[self._at] == "I":
            self._at += 1
        self._at += 1
        return self._turns(self._edits[begin : self._at], role, text)

    def rest(self) -> list[tuple]:
        """The turns inserted after the last row."""
        return self._turns(self._edits[self._at :], "", "")

    def _turns(self, edits: str, role: str, text: str) -> list[tuple]:
        made = []
        for new_role, new_text in edited(self._end, edits, role, text):
            made.append((self._conv, self._turn, new_role, new_text))
            self._turn += 1
            self._end = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[new_role[0]]
        return made


class Reader:
    """Reads one conversation after another, row by row."""

    def __init__(self, steps: Steps, notes: SpooledTemporaryFile):
        self._steps, self._notes = steps, notes
        self._open()

    def _open(self) -> None:
        self._notes.seek(0)
        self._notes.truncate()
        self._recent = array("I")
        self._hypotheses, self._digests, self._cost = Steps.START, [hashlib.sha256()], 0
        self._turns = self._first = self._last = None
        self._initial: str | None = None
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self._last:
            self._first = turn if self._turns is None else self._first
            self._turns, self._last = (self._turns or 0) + 1, turn
        self.illegal += self._initial is not None and self._initial + role[:1] not in LEGAL_PAIRS
        self._initial = role[:1]
        said = text.rstrip(WHITE_SPACE)
        row = None
        if not said:
            self.blank += 1
        elif repeated:
            self.duplicate += 1
        else:
            cut_off = not said.endswith(SENTENCE_ENDS)
            self.truncated += cut_off
            row = role[:1] if role[:1] in ("s", "u", "a") else "", cut_off
        number = self._steps.number(self._hypotheses, row)
        added, after, moves = self._steps.made[number]
        digests = []
        for before, edits, _ in moves:
            digest, end = self._digests[before].copy(), self._hypotheses[before][0]
            self._write(digest, end, edits, role, text)
            digests.append(digest)
        self._cost, self._hypotheses, self._digests = self._cost + added, after, digests
        self._recent.append(number)
        if len(self._recent) >= 1 << 16:
            self._notes.write(self._recent.tobytes())
            self._recent = array("I")

    @staticmethod
    def _write(digest, end: int, edits: str, role: str = "", text: str = "") -> None:
        for new_role, new_text in edited(end, edits, role, text):
            digest.update(("\n" * (end != NOTHING) + f"{new_role}:{new_text}").encode())
            end = USER  # no longer nothing

    def _backwards(self) -> Iterator[int]:
        yield from reversed(self._recent)
        size = self._recent.itemsize
        end = self._notes.tell()
        while end:
            begin = max(0, end - (size << 16))
            self._notes.seek(begin)
            yield from reversed(array("I", self._notes.read(end - begin)))
            end = begin

    def close(self) -> tuple:
        """The conversation's figures, as ``AUDIT_COLUMNS`` has them."""
        more, number, edits = self._steps.finish(self._hypotheses)
        digest = self._digests[number]
        self._write(digest, self._hypotheses[number][0], edits)
        spelled = [edits]
        for step in self._backwards():
            number, edits, _ = self._steps.made[step][2][number]
            spelled.append(edits)
        gaps = self._last - self._first + 1 - self._turns if self._turns else 0
        row = gaps, self.blank, self.duplicate, self.truncated, self.illegal, self._cost + more, "".join(reversed(spelled)), digest.hexdigest()
        self._open()
        return row


def marked_turns(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All rows of a conversation in one partition; ``repeated`` marks those whose role and text came before."""
    rows = conversations.select(
        F.col(conv_col).cast("string").alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit(" ")).alias("text"),
    ).repartition("conv")
    same = Window.partitionBy("conv", "role", "text").orderBy("turn")
    return rows.withColumn("repeated", F.row_number().over(same) > 1)


# Nulls come first, and equal turns are ordered too, so that every run reads the same.
READING_ORDER = ("turn", "role", "text", "repeated")


def audit(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that repair it.

    Per conversation: ``gaps`` in the turn numbers; rows that are ``blank``, else
    a ``duplicate`` of an earlier one, else ``truncated``, which is without an end
    of sentence; ``illegal`` successions of roles; ``cost`` and ``audit``, the
    initials of the edits in order (Keep, Rerole, Delete, Insert; of equally cheap
    ones the first by ASCII); and the SHA-256 of the repaired ``role:text`` lines.
    A null role or text is one space, a null turn comes first, and null
    conversation ids are one conversation.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [conv_col, *(c.split()[0] for c in AUDIT_COLUMNS.split(", "))]
        with SpooledTemporaryFile(NOTES_IN_MEMORY) as notes:
            reader, steps, current = None, Steps(), None
            for batch in batches:
                done = []
                for conv, numbered, turn, role, text, repeated in zip(*(column.tolist() for _, column in batch.items())):
                    if reader is None:
                        reader = Reader(steps, notes)
                    elif conv != current:
                        done.append((current, *reader.close()))
                    current = conv
                    reader.read(turn if numbered else None, role, text, repeated)
                if done:
                    yield pd.DataFrame(done, columns=columns)
            if reader is not None:
                yield pd.DataFrame([(current, *reader.close())], columns=columns)

    rows = marked_turns(conversations, conv_col, turn_col, role_col, text_col).sortWithinPartitions("conv", *READING_ORDER)
    # pandas has no integers with nulls.
    rows = rows.select("conv", F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), "role", "text", "repeated")
    audited = rows.mapInPandas(run, f"`{conv_col}` string, {AUDIT_COLUMNS}")
    return audited.withColumn(conv_col, F.col(conv_col).cast(conversations.schema[conv_col].dataType))


def repair(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The repaired conversations: their id, ``turn`` from 0, ``role`` and ``text``.

    A conversation's edits are sorted before its rows, which are then edited one by one.
    """
    edits = audit(conversations, conv_col, turn_col, role_col, text_col).withColumnRenamed(conv_col, "conv")
    rows = marked_turns(conversations, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(edits.select(F.col("conv").cast("string"), "audit"), allowMissingColumns=True)
    both = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *READING_ORDER)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        editor = None
        for batch in batches:
            turns = []
            for conv, role, text, spelled in zip(*(column.tolist() for _, column in batch.items())):
                if spelled is not None:
                    turns += editor.rest() if editor else []
                    editor = Editor(conv, spelled)
                else:
                    turns += editor.edit(role, text)
            yield pd.DataFrame(turns, columns=["conv", "turn", "role", "text"])
        if editor:
            yield pd.DataFrame(editor.rest(), columns=["conv", "turn", "role", "text"])

    repaired = both.select("conv", "role", "text", "audit").mapInPandas(run, "conv string, turn long, role string, text string")
    return repaired.select(F.col("conv").cast(conversations.schema[conv_col].dataType).alias(conv_col), "turn", "role", "text")
