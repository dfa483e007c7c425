"""Repair the order of roles in conversations at the least cost.

A sound conversation has an optional system message and then pairs of user and assistant messages. Messages
may be kept, given the role that is due, deleted, or inserted with an empty text. What it costs to repair
the rest of a conversation depends only on the role that came last, so it is a vector of four numbers.
Less their minimum, only a few such vectors exist. A table made once gives, for each of them and each
possible block of messages, the vector before the block and the cost gained (the method of the Four
Russians). A conversation is then gone through backward, a table entry for a block.

To find the edits, blocks are expanded again from the vectors at their ends, and of the edits that keep to
the least cost the one whose initial comes first in the alphabet is taken, from the first message on.

Conversations of any length pass through a task one row after another: first their messages in short form
(a byte each is held), then the texts. One conversation's digest and list of edits are single values, so
one task goes through its rows; nothing else is gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.llm.batches import slices

# What came last: nothing, a system message, a user message, an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The message that is due after each of these.
DUE = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1  # costs; UNFINISHED is that of a truncated text that stays
#: A message in short form: 0 if it must go, else 1 + 2 * role + truncated, where role 0 is any other role.
SYMBOLS = 9
BLOCK = 4
#: Rows of a conversation come in two phases.
SHORT, FULL = 0, 1
SPACE = r"\x20\x09-\x0D"

Costs = tuple[int, int, int, int]
#: Messages to insert at the end after each kind of last message, and what they cost.
MISSING = (0, 2, 1, 0)
END: Costs = tuple(INSERT * m for m in MISSING)


def _kept(last: int, role: int) -> bool:
    return role == DUE[last] or (role == SYSTEM and last == START)


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(2):  # two inserted messages lead from any state to any that inserts can reach
        costs = [min(cost, INSERT + costs[DUE[last]]) for last, cost in enumerate(costs)]
    return tuple(costs)


def _edits(last: int, symbol: int, rest: Costs) -> Iterator[tuple[str, int, int]]:
    """The edits of one message: initial, least cost from here on, and what comes last then."""
    yield "D", DELETE + rest[last], last
    if symbol:
        role, truncated = divmod(symbol - 1, 2)
        if _kept(last, role):
            yield "K", UNFINISHED * truncated + rest[role], role
        yield "R", REROLE + UNFINISHED * truncated + rest[DUE[last]], DUE[last]


def before(symbol: int, rest: Costs) -> Costs:
    """The costs before a message, given those after it."""
    return _with_inserts([min(cost for _, cost, _ in _edits(last, symbol, rest)) for last in range(4)])


class BlockTables:
    """For each normalised cost vector and block of messages: the vector before the block and the cost gained."""

    def __init__(self, length: int = BLOCK):
        self.length = length
        self.vectors: list[Costs] = [END]
        one = {}
        for vector in self.vectors:  # grows while it is gone through
            for symbol in range(SYMBOLS):
                costs = before(symbol, vector)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in self.vectors:
                    self.vectors.append(normal)
                one[self.vectors.index(vector), symbol] = self.vectors.index(normal), least
        self.one = one
        self.block = {}
        for symbols in product(range(SYMBOLS), repeat=length):
            for start in range(len(self.vectors)):
                vector, gained = start, 0
                for symbol in reversed(symbols):
                    vector, more = one[vector, symbol]
                    gained += more
                self.block[start, bytes(symbols)] = vector, gained
        self.trace = lru_cache(1 << 16)(self._trace)

    def _trace(self, symbols: bytes, vector: int, last: int) -> tuple[str, int]:
        """The edits of a block, given the vector after it and what came last before it."""
        after = [vector]
        for symbol in symbols[:0:-1]:
            after.append(self.one[after[-1], symbol][0])
        edits = []
        for symbol, number in zip(symbols, reversed(after)):
            rest = self.vectors[number]
            costs = before(symbol, rest)
            while True:
                least = costs[last]
                choices = [("I", INSERT + costs[DUE[last]], DUE[last]), *_edits(last, symbol, rest)]
                edit, last = min((name, then) for name, cost, then in choices if cost == least)
                edits.append(edit)
                if edit != "I":
                    break
        return "".join(edits), last

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """The least cost of repairing a conversation, and the first in the alphabet of its cheapest lists of edits."""
        head = len(symbols) % self.length
        blocks = [symbols[:head]] if head else []
        blocks += [symbols[i:i + self.length] for i in range(head, len(symbols), self.length)]
        vector, cost, ends = 0, 0, bytearray()
        for block in reversed(blocks):
            ends.append(vector)
            if len(block) == self.length:
                vector, gained = self.block[vector, block]
                cost += gained
            else:
                for symbol in reversed(block):
                    vector, gained = self.one[vector, symbol]
                    cost += gained
        last, edits = START, []
        for block, end in zip(blocks, reversed(ends)):
            some, last = self.trace(block, end, last)
            edits.append(some)
        return cost + self.vectors[vector][START], "".join(edits) + "I" * MISSING[last]


@lru_cache(1)
def _tables() -> BlockTables:
    return BlockTables()


@dataclass
class _Conversation:
    """What is known of one conversation while its rows pass."""

    key: object
    symbols: bytearray = field(default_factory=bytearray)
    faults: dict[str, int] = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    role: str = ""
    turns: tuple[int, int, int] | None = None  # smallest, largest, how many different ones
    edits: str = ""
    cost: int = 0
    place: int = 0  # edits used so far
    last: int = START
    written: int = 0
    digest: object = field(default_factory=hashlib.sha256)

    def note(self, turn: int | None, role: str | None, fault: str | None, repeated: bool, copies: int) -> None:
        """Take in a message that occurs ``copies`` times at this turn (0 if only the conversation is known)."""
        if turn is not None:
            low, high, number = self.turns or (turn, turn - 1, 0)
            self.turns = (low, turn, number + (turn != high))
        initial = (role or "")[:1]
        for copy in range(copies):
            mine = "duplicate" if fault != "blank" and (repeated or copy) else fault
            if mine:
                self.faults[mine] += 1
            self.symbols.append(0 if mine in ("blank", "duplicate") else 1 + 2 * INITIALS.get(initial, 0) + (mine == "truncated"))
            if len(self.symbols) > 1:
                self.illegal += self.role + initial not in ("su", "ua", "au")
            self.role = initial

    def plan(self) -> None:
        self.cost, self.edits = _tables().repair(bytes(self.symbols))

    def _write(self, role: str, text: str, edit: str) -> dict:
        self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        self.written += 1
        return {"conv_id": self.key, "place": self.written, "edit": edit, "role": role, "text": text}

    def inserts(self) -> Iterator[dict]:
        while self.edits[self.place:self.place + 1] == "I":
            self.place, self.last = self.place + 1, DUE[self.last]
            yield self._write(ROLE[self.last], "", "insert")

    def apply(self, role: str, text: str) -> Iterator[dict]:
        """The messages of the repaired conversation up to this message of the given one."""
        yield from self.inserts()
        edit, self.place = self.edits[self.place], self.place + 1
        if edit == "K":
            self.last = INITIALS[role[:1]]
            yield self._write(role, text, "keep")
        elif edit == "R":
            self.last = DUE[self.last]
            yield self._write(ROLE[self.last], text, "rerole")

    def report(self) -> dict:
        low, high, number = self.turns or (0, -1, 0)
        return {"conv_id": self.key, "gaps": high - low + 1 - number, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": self.edits, "repaired_sha256": self.digest.hexdigest()}


def _rows_in_order(turns: DataFrame, known: DataFrame | None) -> DataFrame:
    """Each conversation's messages in short form, followed by its messages with their texts."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    full = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    full = full.withColumn("mark", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    short = (full.withColumn("fault", fault).groupBy("conv_id", "turn", "role", "mark")
             .agg(F.count(F.lit(1)).alias("copies"), F.first("fault").alias("fault")))
    # Equal messages of a turn are one row now, so both sides of this join have each key once.
    first = (short.groupBy("conv_id", "mark").agg(F.min(F.struct("turn")).alias("_first"))
             .select(F.col("conv_id").alias("_conv"), F.col("mark").alias("_mark"), F.col("_first.turn").alias("_turn"), F.lit(False).alias("_new")))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("mark") == F.col("_mark")) & F.col("turn").eqNullSafe(F.col("_turn"))
    short = short.join(first, same, "left").select(
        "conv_id", F.lit(SHORT).alias("phase"), "turn", "role", "mark", "copies", "fault",
        F.coalesce("_new", F.lit(True)).alias("repeated"), F.lit(None).cast("string").alias("text"))
    rows = short.unionByName(full.withColumn("phase", F.lit(FULL)), allowMissingColumns=True)
    if known is not None:
        rows = rows.unionByName(known.select("conv_id").distinct().withColumn("phase", F.lit(SHORT)).withColumn("copies", F.lit(0)),
                                allowMissingColumns=True)
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "phase", "turn", "role", "mark")


def _repair(turns: DataFrame, known: DataFrame | None, schema: T.StructType, reports: bool) -> DataFrame:
    names = ["conv_id", "phase", "turn", "role", "copies", "fault", "repeated", "text"]
    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        now: _Conversation | None = None
        planned = False

        def finish() -> Iterator[dict]:
            found = list(now.inserts())
            yield from [now.report()] if reports else found

        for batch in (part for whole in batches for part in slices(whole, "text")):
            for key, phase, turn, role, copies, fault, repeated, text in zip(*(batch.column(n).to_pylist() for n in names)):
                if now is None or key != now.key:
                    if now is not None:
                        yield from finish()
                    now, planned = _Conversation(key), False
                if phase == SHORT:
                    now.note(turn, role, fault, repeated, copies)
                    continue
                if not planned:
                    now.plan()
                    planned = True
                found = list(now.apply(role, text))
                if not reports:
                    yield from found
        if now is not None:
            yield from finish()

    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for row in results(batches):
            some.append(row)
            size += 100 + len(row.get("text") or row.get("audit") or "")
            if size >= 8 << 20:
                yield pa.RecordBatch.from_pylist(some, kinds)
                some, size = [], 0
        yield pa.RecordBatch.from_pylist(some, kinds)

    return _rows_in_order(turns, known).select(*names).mapInArrow(run, schema)


def repair_report(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest repair.

    ``turns`` has conv_id, turn, role and text, and is taken in the order of turn (null first; at the same
    turn by role). ``known`` may list further conv_ids; those without messages have zeros. Result:

    * gaps: turns missing between the first and the last
    * blank, duplicate, truncated: messages without text, with role and text of an earlier one, or whose
      text doesn't end in a full stop, exclamation or question mark; each counts for its first fault
    * illegal: neighbours whose roles don't follow one another in a sound conversation
    * cost and audit: least cost, and the initials of the edits keep, rerole, delete and insert
    * repaired_sha256: digest of the repaired conversation, a line ``role:text`` for each message

    A null role or text counts as a space. Repeated rows are duplicates.
    """
    kind = turns.schema["conv_id"].dataType
    numbers = [T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return _repair(turns, known, T.StructType([
        T.StructField("conv_id", kind), *numbers, T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())]), True)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 1), edit (keep, rerole or insert), role and text."""
    return _repair(turns, None, T.StructType([
        T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("place", T.LongType()),
        *(T.StructField(n, T.StringType()) for n in ("edit", "role", "text"))]), False)
