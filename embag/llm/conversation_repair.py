"""Repairing the turns of conversations at the least cost.

A well-formed conversation may open with a system turn; then user and assistant take turns,
and the assistant has the last word. Each turn can be kept, given the other speaker's role
or deleted, and empty turns can be inserted, each at a price. A repair is a derivation: an
item (i, state) stands for the turns from i on, repaired so that they continue a
conversation in that state, and each deduction puts one edit before a repaired rest. Knuth's
generalisation of Dijkstra's algorithm finds the lightest derivation: items wait in an
agenda and are popped in order of cost, then of turns repaired, then of the edit, and the
first pop of an item is final. An edit before a rest never makes it lighter and keeps the
order of rests, so the search ends when the goal, the whole conversation, is popped.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# A turn that is kept although its text breaks off.
KEPT_TRUNCATED = 5
ROLES = "sua"
WHOLE, BLANK, DUPLICATE, TRUNCATED = range(4)
# States: nothing said, a system turn said, the user's turn said, the assistant's turn said.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
SPEAKERS = {"u": "user", "a": "assistant"}
# What leads to each state: the state before it and the role spoken.
BEFORE = [[(state, role) for (state, role), to in NEXT.items() if to == end] for end in range(4)]
# Conversations of up to this many turns are remembered with their repairs.
REMEMBERED_TURNS = 64


def lightest_repair(turns: bytes) -> tuple[int, str]:
    """The cost and the edits, in order, of the cheapest repair; of equal ones the first in ASCII order.

    A turn is one byte: four times the place of its role in ``ROLES`` (3 for any other), plus its fault.
    """
    n = len(turns)
    # The edit that each item begins with; two edits of an item never share an initial.
    chosen = [bytearray(n + 1) for _ in range(4)]
    agenda = [(0, 0, "", START), (0, 0, "", ANSWERED)]
    while True:
        cost, repaired, edit, state = heapq.heappop(agenda)
        at = n - repaired
        if chosen[state][at]:
            continue
        chosen[state][at] = ord(edit or " ")
        if at == 0 and state == START:
            return cost, _edits(turns, chosen)
        said = [(state_before, role) for state_before, role in BEFORE[state] if role != "s"]
        for before, _ in said:
            heapq.heappush(agenda, (cost + COSTS[INSERT], repaired, INSERT, before))
        if at:
            role, fault = divmod(turns[at - 1], 4)
            heapq.heappush(agenda, (cost + COSTS[DELETE], repaired + 1, DELETE, state))
            if fault in (WHOLE, TRUNCATED):
                extra = cost + KEPT_TRUNCATED * (fault == TRUNCATED)
                for before, spoken in BEFORE[state]:
                    if ROLES[role:role + 1] == spoken:
                        heapq.heappush(agenda, (extra, repaired + 1, KEEP, before))
                    elif spoken != "s":
                        heapq.heappush(agenda, (extra + COSTS[REROLE], repaired + 1, REROLE, before))


def _edits(turns: bytes, chosen: list[bytearray]) -> str:
    found, at, state = [], 0, START
    while (edit := chr(chosen[state][at])) != " ":
        found.append(edit)
        if edit != DELETE:
            state = NEXT[state, spoken(state, edit, ROLES[turns[at] // 4:][:1] if edit == KEEP else "")]
        at += edit != INSERT
    return "".join(found)


def spoken(state: int, edit: str, own: str) -> str:
    """The role initial that an edit gives in a state; ``own`` is the turn's."""
    return own if edit == KEEP else "a" if state == ASKED else "u"


@lru_cache(maxsize=100_000)
def _remembered_repair(turns: bytes) -> tuple[int, str]:
    return lightest_repair(turns)


def _sort_key(turn: str, role: Column, text: Column) -> list[Column]:
    """What orders a conversation's rows: the turn, nulls first; of equal turns role and text."""
    return [F.col(turn).asc_nulls_first(), role.asc(), F.left(text, F.lit(32)).asc(), F.xxhash64(text).asc()]


def repair_plans(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``,
    ``cost`` (long) and ``audit``, the initials of the cheapest edits in order.

    ``gaps`` counts the turn numbers missing between the first and the last. A turn counts
    under its first fault: no visible character, the role and text of an earlier turn, or an
    end without ``.``, ``!`` or ``?``. ``illegal`` counts neighbours that may not follow each
    other. Equal turn numbers are ordered by role and text, null roles and texts are empty,
    null turn numbers come first, and rows without a conversation id are left out.

    Texts aren't moved, only a hash and their first letters. A conversation passes through
    one task in order, which keeps a few bytes of each of its turns, however many there are.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    last = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), WHOLE).otherwise(TRUNCATED)
    initial = F.coalesce(*(F.when(F.startswith(role, F.lit(r)), i) for i, r in enumerate(ROLES)), F.lit(3))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("begin"),
        F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), (4 * initial + fault).alias("code")).repartition("conv")
    # Both windows and the sort below use the partitioning by conversation.
    same = F.row_number().over(_ordered("conv", "role", "a", "b")) > 1
    code = F.when(same & (F.col("code") % 4 != BLANK), F.floor(F.col("code") / 4) * 4 + DUPLICATE).otherwise(F.col("code"))
    marked = rows.withColumn("same", same).withColumn("code", code.cast("byte")).sortWithinPartitions(
        "conv", F.col("turn").asc_nulls_first(), "role", "begin", "a", "same").select("conv", "turn", "code")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for conv, numbers, codes in conversations(batches):
            roles, faults = codes // 4, codes % 4
            known = numbers[~np.isnan(numbers)] if numbers.dtype.kind == "f" else numbers
            gaps = int(known[-1]) - int(known[0]) - int(np.count_nonzero(np.diff(known))) if len(known) else 0
            legal = np.isin(4 * roles[:-1] + roles[1:], [1, 6, 9])
            repair = _remembered_repair if len(codes) <= REMEMBERED_TURNS else lightest_repair
            found.append((conv, gaps, *(int((faults == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)), int((~legal).sum()), *repair(codes.tobytes())))
            if len(found) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)

    names = [id_col, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    id_type = turns.schema[id_col].dataType.simpleString()
    return marked.mapInArrow(plan, f"`{id_col}` {id_type}, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", audit string")


def _ordered(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.col("turn").asc_nulls_first())


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(id, turn numbers, codes)`` of each conversation in rows sorted by it, across batches."""
    current, held = None, []
    for batch in batches:
        ids = batch.column(0).to_pylist()
        numbers, codes = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint8)
        starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            if held and ids[start] != current:
                yield current, *map(np.concatenate, zip(*held, strict=True))
                held = []
            current = ids[start]
            held.append((numbers[start:end], codes[start:end]))
    if held:
        yield current, *map(np.concatenate, zip(*held, strict=True))


def repaired_turns(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """``(id_col, place long, edit, role, text)``: the repaired conversations, turn by turn from place 1.

    Each partition holds whole conversations, one after the other and in order. The plan
    comes before the rows it applies to, so a task keeps no text.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
                                                         text.alias("text"), F.lit(None).cast("string").alias("audit"))
    heads = plans.select(F.col(id_col).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    ordered = heads.unionByName(rows).repartition("conv").sortWithinPartitions(
        "conv", F.col("audit").isNull(), *_sort_key("turn", F.col("role"), F.col("text"))).select("conv", "audit", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place = None, "", 0, START, 0
        out, kind = [], None

        def say(edit: str, own: str, text: str) -> None:
            nonlocal state, place
            initial = spoken(state, edit, own[:1])
            state, place = NEXT[state, initial], place + 1
            out.append((conv, place, edit, own if edit == KEEP else SPEAKERS[initial], text))

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == INSERT:
                say(INSERT, "", "")
                at += 1

        for batch in batches:
            kind = batch.schema.field(0).type
            for row_conv, row_audit, row_role, row_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row_audit is not None:
                    insert()
                    conv, audit, at, state, place = row_conv, row_audit, 0, START, 0
                    continue
                insert()
                if audit[at] != DELETE:
                    say(audit[at], row_role, row_text)
                at += 1
            yield _turn_batch(out, names, kind)
            out.clear()
        insert()
        if out:
            yield _turn_batch(out, names, kind)

    names = [id_col, "place", "edit", "role", "text"]
    id_type = turns.schema[id_col].dataType.simpleString()
    return ordered.mapInArrow(repair, f"`{id_col}` {id_type}, place long, edit string, role string, text string")


def _turn_batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.string(), pa.string(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)


def conversation_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(id_col, repaired_sha256)`` of the output of :func:`repaired_turns`: the SHA-256 of
    each conversation's lines ``role:text``, read as they come. Conversations without turns have no row."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done: list[tuple] = []
            for row_conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 1:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = row_conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[id_col, "repaired_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([running.hexdigest()])], names=[id_col, "repaired_sha256"])

    id_type = repaired.schema[id_col].dataType.simpleString()
    return repaired.select(id_col, "place", "role", "text").mapInArrow(digest, f"`{id_col}` {id_type}, repaired_sha256 string")
