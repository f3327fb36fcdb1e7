"""Repairing the structure of conversations with the fewest edits.

A conversation should open with a system turn or none, and then alternate between user and
assistant, ending with the assistant.  Turns can be kept, given another role, deleted or
inserted, at a price each.  The cheapest edits are found by iterative-deepening A*: a depth-first
search that tries edits in the order of their letters under a rising limit of cost, so the first
path that reaches the end is the cheapest, and of equally cheap ones the first by letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.tokens import slices

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; the last is that of leaving a truncated turn in
# What was accepted last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ORDERLY = {"su", "ua", "au"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _least_costs(turns: str) -> list[tuple[int, int]]:
    """For every turn, what the rest costs at least when a user or an assistant turn has to come next.

    This leaves system turns out of account, so it is exact once the opening is over.
    """
    user, assistant = 0, INSERT
    costs = [(user, assistant)]
    for turn in reversed(turns):
        user_next, assistant_next = user + DELETE, assistant + DELETE
        if turn != "x":
            left = TRUNCATED if turn.isupper() else 0
            user_next = min(user_next, assistant + left + (turn not in "uU") * REROLE)
            assistant_next = min(assistant_next, user + left + (turn not in "aA") * REROLE)
        user, assistant = min(user_next, INSERT + assistant_next), min(assistant_next, INSERT + user_next)
        costs.append((user, assistant))
    return costs[::-1]


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters of the best edits: Delete, Insert, Keep, Rerole.

    ``turns`` has a letter per turn: the first of its role (``o`` for other roles), as a capital
    if the turn is truncated, or ``x`` if it must go.
    """
    least, n = _least_costs(turns), len(turns)

    def left(at: int, last: int) -> int:
        if last == NOTHING:  # a system turn that opens the conversation saves its deletion
            return max(least[at][0] - DELETE, 0)
        return least[at][last == USER]

    def edits(at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
        turn = turns[at] if at < n else "x"
        wanted = ASSISTANT if last == USER else USER
        if at < n:
            yield "D", DELETE, at + 1, last
        yield "I", INSERT, at, wanted
        if turn != "x":
            cost = TRUNCATED if turn.isupper() else 0
            kept = FOLLOWS.get((turn.lower(), last))
            if kept is not None:
                yield "K", cost, at + 1, kept
            yield "R", cost + REROLE, at + 1, wanted

    limit = left(0, NOTHING)
    while True:
        beyond = None  # the least cost that the limit kept out
        failed: dict[tuple[int, int], int] = {}  # from here nothing was found with that much to spend
        path, stack = [], [(0, NOTHING, 0, edits(0, NOTHING))]
        while stack:
            at, last, spent, options = stack[-1]
            if at == n and last in (NOTHING, ASSISTANT):
                return spent, "".join(path)
            for letter, cost, to, then in options:
                total = spent + cost + left(to, then)
                if total > limit:
                    beyond = total if beyond is None else min(beyond, total)
                elif failed.get((to, then), -1) < limit - spent - cost:
                    path.append(letter)
                    stack.append((to, then, spent + cost, edits(to, then)))
                    break
            else:
                failed[at, last] = limit - spent
                stack.pop()
                if path:
                    path.pop()
        limit = beyond


def _initial(role: str | None) -> str:
    return role[0] if role and role[0] in "sua" else "o"


class _Report:
    """Collects what is known of one conversation, a few bytes per turn."""

    def __init__(self, conversation):
        self.conversation, self.turns, self.seen = conversation, [], set()
        self.low = self.high = self.number = None
        self.numbers, self.illegal, self.before = 0, 0, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, number: int | None, role: str | None, digest: str, blank: bool, truncated: bool) -> None:
        if number is not None:
            self.numbers += number != self.number
            self.low, self.high, self.number = number if self.low is None else self.low, number, number
        initial = _initial(role)
        self.illegal += self.before is not None and self.before + initial not in ORDERLY
        self.before = initial
        key = bytes.fromhex(digest)
        fault = "blank" if blank else "duplicate" if key in self.seen else "truncated" if truncated else None
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        self.turns.append(initial.upper() if fault == "truncated" else "x" if fault else initial)

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.numbers
        return (self.conversation, gaps, *self.faults.values(), self.illegal, *cheapest_edits("".join(self.turns)))


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)


def _last_word_character(text: Column) -> Column:
    return F.substring(F.rtrim(F.translate(text, "\t\n\x0b\f\r", "     ")), -1, 1)


def _keyed(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = F.col(role_col), F.coalesce(F.col(text_col), F.lit(""))
    digest = F.md5(F.concat(F.coalesce(role, F.lit("")), F.lit("\0"), text).cast("binary"))
    return turns.select(F.col(conv_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), digest.alias("digest"))


def conversation_faults(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` are turn numbers missing between the first and the last.  A turn is ``blank``, a
    ``duplicate`` of an earlier one in role and text, or ``truncated``: it does not end in ``.``,
    ``!`` or ``?``; the first that applies counts.  ``illegal`` is how often a role may not follow
    the one before it.  ``audit`` has a letter per edit (Delete, Insert, Keep, Rerole), ``cost`` is
    their sum.  Blank turns and duplicates are always deleted.

    Turns are taken by number, those without one first, and those with the same number by role
    and digest.  Null texts are blank, null and unknown roles are given another or deleted, and
    turns without a conversation make up one.  No rows give no rows.  A conversation passes
    through one task, which keeps some bytes of each turn but no text.
    """
    rows = _keyed(turns, conv_col, turn_col, role_col, text_col)
    last = _last_word_character(F.col("text"))
    rows = rows.select("id", "turn", "role", "digest", (last == "").alias("blank"), (~last.isin(*".!?")).alias("truncated"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        for batch in batches:
            for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conversation != conversation:
                    if now is not None:
                        out.append(now.row())
                    now = _Report(conversation)
                now.add(*turn)
            if len(out) > 1000:
                yield _batch(out, schema)
                out = []
        if now is not None:
            yield _batch([*out, now.row()], schema)

    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(REPORT)])
    # Columns come in the order of _Report.add; turns of one conversation follow each other.
    rows = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "digest")
    return rows.mapInArrow(report, schema).withColumnRenamed("id", conv_col)


def _with_edits(turns: DataFrame, faults: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Every conversation's edits, followed by its turns in the order they were judged in."""
    rows = _keyed(turns, *columns).withColumn("audit", F.lit(None).cast("string"))
    edits = faults.select(F.col(columns[0]).alias("id"), *[F.lit(None).cast(t).alias(c) for c, t in (
        ("turn", "long"), ("role", "string"), ("text", "string"), ("digest", "string"))], "audit")
    both = rows.unionByName(edits).repartition("id")
    order = ["id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest"]
    return both.sortWithinPartitions(*order).select("id", "role", "text", "audit")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, None, None) for each, followed by (conversation, role, text) for the turns it is left with."""
    def inserted() -> Iterator[tuple]:
        nonlocal at, before
        while edits[at:at + 1] == "I":
            at, before = at + 1, "assistant" if before[:1] == "u" else "user"
            yield conversation, before, ""

    conversation, edits, at, before = None, "", 0, ""
    for batch in batches:
        for rows in slices(batch, 1000):
            for now, role, text, audit in zip(*(c.to_pylist() for c in rows.columns)):
                if audit is not None:
                    yield from inserted()
                    conversation, edits, at, before = now, audit, 0, ""
                    yield conversation, None, None
                    continue
                yield from inserted()
                edit, at = edits[at], at + 1
                if edit != "D":
                    before = role if edit == "K" else "assistant" if before[:1] == "u" else "user"
                    yield conversation, before, text
    yield from inserted()


def repaired_conversations(turns: DataFrame, faults: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns left after the edits in ``faults``, numbered from 0, with the conversation, role and text."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, number = [], 0
        for conversation, role, text in _repaired(batches):
            if role is None:
                number = 0
                continue
            out.append((conversation, number, role, text))
            number += 1
            if len(out) == 1000:
                yield _batch(out, schema)
                out = []
        if out:
            yield _batch(out, schema)

    rows = _with_edits(turns, faults, (conv_col, turn_col, role_col, text_col))
    schema = T.StructType([T.StructField(conv_col, rows.schema["id"].dataType), T.StructField(turn_col, T.LongType()),
                           T.StructField(role_col, T.StringType()), T.StructField(text_col, T.StringType())])
    return rows.mapInArrow(repair, schema)


def repaired_digests(turns: DataFrame, faults: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``repaired_sha256`` of every repaired conversation, written as lines of ``role:text``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, separator = [], ""
        for conversation, role, text in _repaired(batches):
            if role is not None:
                done[-1][1].update(f"{separator}{role}:{text}".encode())
                separator = "\n"
                continue
            if len(done) == 1000:
                yield _batch([(i, h.hexdigest()) for i, h in done], schema)
                done = []
            done.append((conversation, hashlib.sha256()))
            separator = ""
        if done:
            yield _batch([(i, h.hexdigest()) for i, h in done], schema)

    rows = _with_edits(turns, faults, (conv_col, turn_col, role_col, text_col))
    schema = T.StructType([T.StructField(conv_col, rows.schema["id"].dataType), T.StructField("repaired_sha256", T.StringType())])
    return rows.mapInArrow(digest, schema)
