"""Repair of the turn structure of conversations at the least cost, with an audit of every edit.

A sound conversation may open with a system turn; then user and assistant take turns, and the
assistant speaks last. Turns are kept (K), given the other role (R) or deleted (D), and empty ones are
inserted (I). The audit of a conversation is the string of these letters in order. Of all cheapest
repairs the one with the first audit in ASCII order is taken.

The search goes through the turns once and keeps one cheapest audit per state of the dialogue. Audits
are linked nodes that share their beginnings. Each node knows its ancestors 1, 2, 4, ... letters before
it and a rolling hash of all letters up to it, so two audits of equal cost are compared by a search for
their longest common prefix. That prefix is then followed back to the node that both share; if letters
differ on the way, two hashes collided and the audits are spelled out.

Only a code and a key of 16 bytes for each turn go through that search, which takes a conversation in
one task, as its audit is one value. Texts are joined to the turns that stay, spread over all tasks.

Defined results: turns are taken in order of ``turn``, null first, then of role and of a digest of their
content. A null role or text counts as one space. Turns without text are blank. Repeated rows are
duplicates of the first. Roles are known by their first letter. An empty table gives empty ones.
Columns other than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantus.config import cut_lineage

WHITE_SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: First faults of a turn, and the first letters of roles; a turn's code is 4 * fault + role.
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
INITIALS = "sua?"
LEGAL_PAIRS = {"su", "ua", "au"}
#: What was said last: nothing, or something by the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Cost and letters that end a conversation well from each state.
ENDINGS = [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")]
BATCH_ROWS = 10_000


class Edit:
    """The last letter of an audit, linked to the letters before it."""

    __slots__ = ("above", "depth", "hash", "letter")

    def __init__(self, letter: str, parent: Edit | None) -> None:
        self.letter = letter
        self.above = []
        self.depth = self.hash = 0
        if parent is not None:
            self.depth = parent.depth + 1
            self.hash = (parent.hash * 1_000_003 + ord(letter)) % ((1 << 61) - 1)
            while parent is not None:
                self.above.append(parent)
                parent = parent.above[len(self.above) - 1] if len(parent.above) >= len(self.above) else None


def spell(edit: Edit) -> str:
    """The audit that ends with this edit."""
    letters = []
    while edit.depth:
        letters.append(edit.letter)
        edit = edit.above[0]
    return "".join(reversed(letters))


def precedes(a: Edit, more_a: str, b: Edit, more_b: str) -> bool:
    """Whether audit ``a`` and its further letters come before ``b`` and its own in ASCII order."""
    if a is b:
        return more_a < more_b
    i, j = a, b
    while i.depth != j.depth:
        deep, other = (i, j) if i.depth > j.depth else (j, i)
        deep = next(x for x in reversed(deep.above) if x.depth >= other.depth)
        i, j = (deep, other) if i.depth > j.depth else (other, deep)
    if i.hash == j.hash:
        return spell(a) + more_a < spell(b) + more_b
    while True:
        apart = next(((x, y) for x, y in zip(reversed(i.above), reversed(j.above), strict=True) if x.hash != y.hash), None)
        if apart is None:
            break
        i, j = apart
    x, y = i.above[0], j.above[0]
    while x is not y:
        if x.letter != y.letter:
            return spell(a) + more_a < spell(b) + more_b
        x, y = x.above[0], y.above[0]
    return i.letter < j.letter


def _choices(code: int) -> list[list[tuple[int, int, str]]]:
    """Ways to deal with a turn: for each state after it, states before it with cost and letters.

    A turn inserted before a deleted one could as well follow it, which reads first.
    """
    fault, initial = code // 4, INITIALS[code % 4]
    ways: list[list[tuple[int, int, str]]] = [[(state, DELETE, "D")] for state in range(4)]
    if fault in (BLANK, DUPLICATE):
        return ways
    extra = TRUNCATED if fault == CUT_OFF else 0
    if initial == "s":
        ways[SYSTEM].append((START, extra, "K"))
    for before in range(4):
        after = ASSISTANT if before == USER else USER
        for cost, letters in ((0, ""), (INSERT, "I")):
            kept = initial == ("u" if after == USER else "a")
            ways[after].append((before, cost + extra + (0 if kept else REROLE), letters + ("K" if kept else "R")))
            after = ASSISTANT if after == USER else USER
    return ways


CHOICES = [_choices(code) for code in range(16)]


def cheapest_audit(codes: bytes) -> tuple[int, str]:
    """Cost and audit of the best repair of turns with these codes."""
    far = 1 << 60
    costs = [0, far, far, far]
    edits = [Edit("", None)] * 4
    for code in codes:
        new_costs, new_edits = [far] * 4, edits[:]
        for after, ways in enumerate(CHOICES[code]):
            best, at, letters = far, 0, ""
            for before, cost, more in ways:
                total = costs[before] + cost
                if total < best or (total == best and precedes(edits[before], more, edits[at], letters)):
                    best, at, letters = total, before, more
            if best < far:
                new_costs[after], new_edits[after] = best, reduce(lambda e, x: Edit(x, e), letters, edits[at])
        costs, edits = new_costs, new_edits
    at = START
    for state in range(1, 4):
        total, least = costs[state] + ENDINGS[state][0], costs[at] + ENDINGS[at][0]
        if total < least or (total == least < far and precedes(edits[state], ENDINGS[state][1], edits[at], ENDINGS[at][1])):
            at = state
    return costs[at] + ENDINGS[at][0], spell(edits[at]) + ENDINGS[at][1]


def sound_turns(codes: bytes, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The repaired conversation: the place of each turn among the old ones and its new role, if any."""
    at, state = 0, START
    for letter in audit:
        if letter != "D":
            first_of_system = letter == "K" and INITIALS[codes[at] % 4] == "s"
            state = SYSTEM if first_of_system else ASSISTANT if state == USER else USER
            role = None if letter == "K" else "assistant" if state == ASSISTANT else "user"
            yield (None if letter == "I" else at), role
        at += letter != "I"


def describe_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``content``, a key of role and text, and the ``code`` of their role and first fault but duplicates."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), content.alias("content"), (4 * fault + initial).alias("code"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables: a report per conversation, and the turns of the repaired conversations.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), the first faults ``blank``, ``duplicate`` and
    ``truncated``, ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and ``audit``. Repaired
    turns have ``conv_id``, ``place`` (from 0), ``role`` and ``text``.
    """
    described = describe_turns(turns)
    earlier = Window.partitionBy("conv_id", "content").orderBy("turn")
    keys = described.select("conv_id", "turn", "role", "content", "code").repartition("conv_id").withColumn("copy", F.row_number().over(earlier))
    repeated = (F.col("copy") > 1) & (F.floor(F.col("code") / 4) != BLANK)
    code = F.when(repeated, 4 * DUPLICATE + F.col("code") % 4).otherwise(F.col("code"))
    ordered = keys.sortWithinPartitions("conv_id", "turn", "role", "content", "copy").select("conv_id", "turn", "content", code.alias("code"))
    schema = (
        "conv_id long, place long, role string, content binary, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), *[pa.int64()] * 6, pa.string()]

    def repair(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        codes, contents, numbers, first, last = bytearray(), bytearray(), 0, None, None
        for _, turn, content, kind in rows:
            codes.append(kind)
            contents += content
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        cost, audit = cheapest_audit(codes)
        roles = [INITIALS[c % 4] for c in codes]
        faults = [sum(codes.count(4 * fault + k) for k in range(4)) for fault in (BLANK, DUPLICATE, CUT_OFF)]
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False))
        yield conv_id, None, None, None, last - first + 1 - numbers if numbers else 0, *faults, illegal, cost, audit
        for place, (at, role) in enumerate(sound_turns(codes, audit)):
            yield conv_id, place, role, None if at is None else bytes(contents[16 * at : 16 * at + 16]), *[None] * 7

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        for conv_id, group in groupby(rows, itemgetter(0)):
            for row in repair(conv_id, group):
                found.append(row)
                if len(found) == BATCH_ROWS:
                    yield _batch(found, names, types)
                    found = []
        yield _batch(found, names, types)

    both = cut_lineage(ordered.mapInArrow(run, schema))
    contents = described.groupBy(F.col("conv_id").alias("of_conv"), F.col("content").alias("of_content"))
    contents = contents.agg(F.first("role").alias("old_role"), F.first("text").alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("content") == F.col("of_content"))
    repaired = both.filter("place is not null").join(contents, same, "left")
    repaired = repaired.select("conv_id", "place", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return both.filter("place is null").select("conv_id", *names[4:]), repaired


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of each conversation in order of ``place``: ``conv_id`` and ``digest``.

    Texts stream through the digest one after the other, so their number and length don't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        for conv_id, group in groupby(rows, itemgetter(0)):
            digest, between = sha256(), b""
            for _, role, text in group:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            found.append((conv_id, digest.hexdigest()))
        yield _batch(found, ["conv_id", "digest"], [pa.int64(), pa.string()])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, digest string")
