"""Repairing the structure of conversations by generalised LR parsing.

A conversation should read: a system message or none, then user and assistant in
turn; or nothing at all.  An LR automaton for that grammar takes the messages in
order.  For each message several edits are possible (keep it, give it another
role, delete it, insert an empty one before it), so the parser carries all stacks
at once and merges those with equal tops, keeping the cheapest, and of equally
cheap ones that with the least string of edits.  What all stacks share is decided
and leaves the parser, so a conversation may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

# conversation: nothing | s turns | turns;  turns: turns pair | pair;  pair: u a
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 2}, 6: {"u": 2}}
REDUCE = {3: (2, "pair"), 5: (1, "turns"), 7: (2, "turns")}
GOTO = {(0, "pair"): 5, (1, "pair"): 5, (4, "pair"): 7, (6, "pair"): 7, (0, "turns"): 4, (1, "turns"): 6}
ACCEPT = {0, 4, 6}

ROWS_BETWEEN_DECISIONS = 32
MESSAGES_AT_ONCE = 1000


@cache
def _shifted(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after one more message of a role, or None where the grammar has no place for it."""
    state = SHIFT[stack[-1]].get(role)
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCE:
        n, made = REDUCE[stack[-1]]
        stack = stack[:-n]
        stack += (GOTO[stack[-1], made],)
    return stack


class Conversation:
    """Takes a conversation's messages in order; ``add`` and ``end`` return the repaired (role, text) that are decided."""

    def __init__(self) -> None:
        self.tops: dict[int, tuple[int, str, tuple[int, ...]]] = {0: (0, "", (0,))}
        self.waiting: list[tuple[str, str]] = []
        self.open = False
        self.audit: list[str] = []
        self.counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.turns: tuple[int, int, int] | None = None
        self.before: tuple | None = None

    def _merge(self, tops: dict, cost: int, audit: str, stack: tuple[int, ...] | None) -> bool:
        if stack is None or stack[-1] in tops and tops[stack[-1]][:2] <= (cost, audit):
            return False
        tops[stack[-1]] = cost, audit, stack
        return True

    def _insert(self) -> None:
        """Add the stacks that inserted messages lead to."""
        changed = True
        while changed:
            changed = False
            for cost, audit, stack in list(self.tops.values()):
                for role in ROLES:
                    changed |= self._merge(self.tops, cost + INSERT, audit + "I", _shifted(stack, role))

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> list[tuple[str, str]]:
        message = (turn, role, text)
        seen = text.strip(SPACE)
        fault = "blank" if not seen else "duplicate" if repeated or message == self.before else "truncated" if seen[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before[1][:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = message
        if turn is not None:
            least, last, n = self.turns or (turn, None, 0)
            self.turns = least, turn, n + (turn != last)
        self._insert()
        tops: dict = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for cost, audit, stack in self.tops.values():
            self._merge(tops, cost + DELETE, audit + "D", stack)
            if fault in (None, "truncated"):
                self._merge(tops, cost + extra, audit + "K", _shifted(stack, role[:1]))
                for new in ROLES:
                    self._merge(tops, cost + extra + REROLE, audit + "R", _shifted(stack, new))
        self.tops = tops
        self.waiting.append((role, text))
        return self._decide(commonprefix([t[1] for t in tops.values()])) if len(self.waiting) % ROWS_BETWEEN_DECISIONS == 0 else []

    def end(self) -> list[tuple[str, str]]:
        self._insert()
        cost, audit, _ = min(t for t in self.tops.values() if t[2][-1] in ACCEPT)
        self.counts["cost"] = cost
        if self.turns:
            least, most, n = self.turns
            self.counts["gaps"] = most - least + 1 - n
        return self._decide(audit)

    def _decide(self, edits: str) -> list[tuple[str, str]]:
        """Carry out edits that all stacks share; the grammar tells the role of a changed or inserted message."""
        out, taken = [], 0
        for edit in edits:
            role, text = (None, "") if edit == "I" else self.waiting[taken]
            taken += edit != "I"
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES["a" if self.open else "u"]
            self.open = role[:1] == "u"
            out.append((role, text))
        self.audit.append(edits)
        self.waiting = self.waiting[taken:]
        self.tops = {top: (cost, audit[len(edits) :], stack) for top, (cost, audit, stack) in self.tops.items()}
        return out


def _in_order(rows: DataFrame) -> DataFrame:
    """Each conversation in one partition, by turn, with whether a message was said in an earlier turn."""
    empty = F.lit("")
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, empty).alias(c) for c in ("role", "text")])
    who = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), empty)
    rows = rows.withColumn("message", F.md5(F.concat_ws("\n", who, F.length("role"), "role", "text").cast("binary")))
    turn = F.coalesce("turn", F.lit(-(2**63)))
    first = rows.groupBy("message").agg(F.min(turn).alias("first"), F.max(turn).alias("last")).where("first < last")
    rows = rows.join(first.select("message", "first"), "message", "left").withColumn("repeated", F.coalesce(turn > F.col("first"), F.lit(False)))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "repeated")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation, list[tuple[str, str]], bool]]:
    """(conv_id, conversation, repaired messages, whether that was all) as the rows come in."""
    now, conversation = None, None
    for batch in batches:
        for conv_id, *message in zip(*[column.to_pylist() for column in batch.columns]):
            if conversation is None or conv_id != now:
                if conversation is not None:
                    yield now, conversation, conversation.end(), True
                now, conversation = conv_id, Conversation()
            decided = conversation.add(*message)
            if decided:
                yield now, conversation, decided, False
    if conversation is not None:
        yield now, conversation, conversation.end(), True


def _fields(schema: T.StructType, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=_arrow(schema))


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): every conversation with the cheapest edits that make it well formed.

    ``rows`` has conv_id, turn, role and text.  Messages go by turn, those without
    one first, and within a turn by role and text.  Blank messages and repeats of
    earlier ones are deleted; a message that does not end in ``.``, ``!`` or ``?``
    counts as cut off and is kept only if that is cheaper than doing without it.
    Null roles and texts are read as empty, and rows without a conv_id are one conversation.
    """
    schema = T.StructType([rows.schema["conv_id"], T.StructField("position", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, position = [], 0
        for conv_id, _, decided, ended in _conversations(batches):
            out += [(conv_id, position + i, *message) for i, message in enumerate(decided, 1)]
            position = 0 if ended else position + len(decided)
            if len(out) >= MESSAGES_AT_ONCE:
                yield _fields(schema, out)
                out = []
        yield _fields(schema, out)

    return _in_order(rows).mapInArrow(repair, schema)


def repair_report(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows``: its faults, and what :func:`repair_conversations` does to it.

    ``gaps`` counts turns missing between the first and the last, ``illegal``
    neighbours whose roles may not follow each other; ``cost`` and ``audit`` are the
    edits' cost and initials (Keep, Rerole, Delete, Insert); ``repaired_sha256`` is a
    digest of the repaired ``role:text`` lines.
    """
    counts = [T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = T.StructType([rows.schema["conv_id"], *counts, T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest, between = [], sha256(), ""
        for conv_id, conversation, decided, ended in _conversations(batches):
            for role, text in decided:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            if ended:
                out.append((conv_id, *conversation.counts.values(), "".join(conversation.audit), digest.hexdigest()))
                digest, between = sha256(), ""
            if len(out) >= MESSAGES_AT_ONCE:
                yield _fields(schema, out)
                out = []
        yield _fields(schema, out)

    return _in_order(rows).mapInArrow(report, schema)
