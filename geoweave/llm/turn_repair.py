"""Cheapest repair of broken conversations into an optional system turn and complete user-assistant pairs.

A repair is a path through a graph with four places per turn: nothing said yet, or the last speaker was
the system, the user or the assistant. Edges keep, re-role or delete the turn, after inserting a missing
one if need be. Each edge has one big integer as its weight: the high digits carry the cost, and every
turn owns a fixed place among the low digits for the letters of its edits, filled with zeros at the end.
The smallest sum is then the cheapest repair and, among equally cheap ones, the one whose letters come
first. No other tie-break is needed.

Turns stream through in order. Letters on which all open paths agree are settled and leave the
integers, so neither these nor the turns in memory grow with the conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and of a kept turn whose text was cut off.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Digits of the edits, in the order of their letters; 0 pads.
LETTERS = "\0DIKR"
DIGIT_BITS = 3
#: Each turn has room for an inserted turn's letter and its own.
FIELD_BITS = 2 * DIGIT_BITS
#: From wherever another path is, two insertions and a deletion at most lead on as from here. So a path that
#: costs more than this above the cheapest can't win.
SLACK = 2 * INSERT + DELETE
#: Turns between two attempts to settle letters.
WINDOW = 64

#: Who may follow whom: the last speaker ("" at the start) and the next one's initial.
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
ENDS = ("", "a")
SPEAKERS = {"u": "user", "a": "assistant"}

TURN_FAULTS = ("blank", "duplicate", "truncated")


def _field(letters: str) -> int:
    return sum(LETTERS.index(letter) << DIGIT_BITS * (1 - i) for i, letter in enumerate(letters))


def _edges(initial: str, fault: str | None) -> list[tuple[str, str, int, int]]:
    """Last speaker before and after a turn, cost and letters' digits of every way to treat it."""
    out = [(last, last, DELETE, _field("D")) for last in ("", "s", "u", "a")]
    if fault in ("blank", "duplicate"):
        return out
    extra = CUT_OFF if fault == "truncated" else 0
    inserted = [(last, said, INSERT, "I") for (last, initial_), said in FOLLOWS.items() if initial_ in SPEAKERS]
    for first, last, cost, letters in [*((last, last, 0, "") for last in ("", "s", "u", "a")), *inserted]:
        for (before, said), after in FOLLOWS.items():
            if before == last and said == initial:
                out.append((first, after, cost + extra, _field(letters + "K")))
            if before == last and said in SPEAKERS:
                out.append((first, after, cost + extra + REROLE, _field(letters + "R")))
    return out


_EDGES = {(initial, fault): _edges(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, *TURN_FAULTS)}


class Repair:
    """Edits of one conversation. ``cost`` is known after the last turn."""

    def __init__(self) -> None:
        self.paths, self.free = {"": 0}, 0
        self.turns: deque[tuple[str, str]] = deque()
        self.last = ""
        self.cost = 0

    def edits(self, turns: Iterable[tuple[str, str, str | None]]) -> Iterator[tuple[str, str, str]]:
        """``letter, role, text`` of every edit, from ``role, text, fault`` of every turn in order."""
        for role, text, fault in turns:
            if not self.free:
                yield from self._settled()
            self.free -= 1
            self.turns.append((role, text))
            place, cost_at = FIELD_BITS * self.free, FIELD_BITS * (self.free + len(self.turns))
            initial = role[:1] if role[:1] in ("s", "u", "a") else ""
            paths: dict[str, int] = {}
            for before, after, cost, field in _EDGES[initial, fault]:
                if before in self.paths:
                    weight = self.paths[before] + (cost << cost_at) + (field << place)
                    if after not in paths or weight < paths[after]:
                        paths[after] = weight
            self.paths = paths
        yield from self._finish()

    def _letters(self, path: int, n: int) -> Iterator[str]:
        """The letters of the first ``n`` open turns on a path."""
        for i in range(n):
            field = path >> FIELD_BITS * (self.free + len(self.turns) - 1 - i)
            for digit in (field >> DIGIT_BITS & 7, field & 7):
                if digit:
                    yield LETTERS[digit]

    def _leave(self, path: int, n: int) -> Iterator[tuple[str, str, str]]:
        for letter in [*self._letters(path, n)]:
            role, text = ("", "") if letter == "I" else self.turns.popleft()
            if letter != "D":
                if letter in "IR":
                    role = SPEAKERS["a" if self.last == "u" else "u"]
                self.last = role[:1]
            yield letter, role, text

    def _settled(self) -> Iterator[tuple[str, str, str]]:
        """Edits on which all paths that can still win agree; makes room for more turns."""
        bits = FIELD_BITS * len(self.turns)
        most = (min(self.paths.values()) >> bits) + SLACK
        self.paths = {last: path for last, path in self.paths.items() if path >> bits <= most}
        one, *others = self.paths.values()
        mask = (1 << bits) - 1
        differ = 0
        for other in others:
            differ |= (one ^ other) & mask
        agreed = (bits - differ.bit_length()) // FIELD_BITS
        yield from self._leave(one, agreed)
        rest = FIELD_BITS * len(self.turns)
        self.free = WINDOW
        self.paths = {
            last: (path >> bits << rest | path & (1 << rest) - 1) << FIELD_BITS * WINDOW for last, path in self.paths.items()
        }

    def _finish(self) -> Iterator[tuple[str, str, str]]:
        # One more field holds a turn inserted at the end.
        ends = [path << FIELD_BITS for last, path in self.paths.items() if last in ENDS]
        cost_at = FIELD_BITS * (self.free + len(self.turns) + 1)
        if "u" in self.paths:
            ends.append((self.paths["u"] << FIELD_BITS) + (INSERT << cost_at) + (_field("I") << FIELD_BITS * self.free))
        best = min(ends)
        self.cost = best >> cost_at
        at_end = best >> FIELD_BITS * self.free & (1 << FIELD_BITS) - 1
        yield from self._leave(best >> FIELD_BITS, len(self.turns))
        if at_end:
            yield "I", SPEAKERS["a"], ""


def with_faults(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conversation, turn, role, text, fault`` of every row; ``fault`` is the first that applies, or NULL.

    ``blank``: no character besides ASCII white space; ``duplicate``: role and text appeared earlier in the
    conversation; ``truncated``: the text's last character besides white space is none of ``.!?``. NULL
    roles and texts count as one space.
    """
    def known(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(" "))

    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), known(role).alias("role"), known(text).alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("earlier"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.withColumn("earlier", earlier).withColumn("fault", fault).drop("earlier")


def _in_order(turns: DataFrame, **columns: str) -> DataFrame:
    """Whole conversations in one partition each, sorted by turn; of equal turns, duplicates follow."""
    return with_faults(turns, **columns).repartition("conversation").sortWithinPartitions(
        "conversation", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault").asc_nulls_first(),
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation and the rest of its rows, streamed."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, itemgetter(0))


def _batched(rows: Iterable[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def repaired_turns(turns: DataFrame, **columns: str) -> DataFrame:
    """``conversation, step, edit, role, text``: every edit of the cheapest repair, in order.

    ``edit`` is K (kept), R (kept under another role), D (deleted) or I (inserted, with empty text).
    Blank and duplicate turns are always deleted. Turns are taken by number, those without one first; of
    those with equal numbers by role and text. ``columns`` name the input's columns as in ``with_faults``.
    """
    rows = _in_order(turns, **columns)
    kind = rows.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conversation", first.schema.field(0).type), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

        def every() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        yield from _batched(
            ((name, step, *edit) for name, said in _conversations(every()) for step, edit in enumerate(Repair().edits(row[2:] for row in said))),
            schema,
        )

    return rows.mapInArrow(run, f"conversation {kind}, step long, edit string, role string, text string")


#: Counts of ``repair_reports``.
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_reports(turns: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation: what is wrong with it, what the repair costs, and what it gives.

    ``gaps`` counts missing turn numbers between the first and last, ``illegal`` neighbours whose speakers
    may not follow each other; ``audit`` has the letters of all edits, ``repaired_sha256`` the digest of the
    repaired lines ``role:text``. Turns stream past, so a long conversation needs no more memory than its audit.
    """
    rows = _in_order(turns, **columns)
    kind = rows.schema["conversation"].dataType.simpleString()

    def report(name: object, said: Iterator[tuple]) -> tuple:
        counts = dict.fromkeys(COUNTS, 0)
        seen: dict[str, int | str | None] = {"first": None, "last": None, "speaker": None}

        def counted() -> Iterator[tuple[str, str, str | None]]:
            distinct = 0
            for _, turn, role, text, fault in said:
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != seen["last"]:
                    distinct += 1
                    seen["first"] = turn if seen["first"] is None else seen["first"]
                    seen["last"] = turn
                    counts["gaps"] = turn - seen["first"] + 1 - distinct
                if seen["speaker"] is not None and seen["speaker"] + role[:1] not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                seen["speaker"] = role[:1]
                yield role, text, fault

        repair, digest, audit, lines = Repair(), hashlib.sha256(), [], 0
        for letter, role, text in repair.edits(counted()):
            audit.append(letter)
            if letter != "D":
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        counts["cost"] = repair.cost
        return name, *counts.values(), "".join(audit), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conversation", first.schema.field(0).type), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])

        def every() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        yield from _batched((report(name, said) for name, said in _conversations(every())), schema)

    return rows.mapInArrow(run, f"conversation {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
