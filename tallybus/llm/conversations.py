"""Repairing conversations into a system turn, if any, and pairs of user and assistant turns.

A turn can be kept, given the other role, deleted, or inserted empty.  Of all
ways to reach a valid conversation, the cheapest is taken.  A way's weight is one
large integer: its cost in the high digits, and below them one digit for each
edit in order, from left to right, with zeros after the last.  The smallest
integer therefore also settles ties, by the letters of the edits, and a
shortest-path search over turns and states needs no other rule.

Conversations can be of any length.  Turns are sorted over all tasks and cut into
blocks; each block finds its best edits for every state in which it can begin
and end, and the same search then runs over the blocks of each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.session import work_dir

#: What a valid conversation can end with so far.  It may stop after nothing and after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Kept turns by the first letter of their role, and the turn that an inserted or changed one must be.
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Edits and their digits: delete, insert, keep, change the role.
TO_DIGITS, TO_EDITS, BITS = str.maketrans("DIKR", "1234"), str.maketrans("1234", "DIKR"), 3
INSERT_COST, ROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3

BLOCK_TURNS = 1000

BLOCKS = """block long, low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, head string,
    tail string, rows array<struct<role: string, text: string>>, ways array<struct<entry: int, exit: int, cost: long, edits: string>>"""
REPORT = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    path array<struct<block: bigint, entry: int, exit: int, place: bigint>>"""


def with_edits(path: tuple[int, int], width: int, cost: int, digits: int, count: int) -> tuple[int, int]:
    """A path (its weight and number of edits) with more edits; ``width`` edits fit into weights."""
    weight, done = path
    return weight + (cost << BITS * width) + (digits << BITS * (width - done - count)), done + count


def edits_of(path: tuple[int, int], width: int) -> tuple[int, str]:
    """Cost and letters of a path."""
    cost, digits = divmod(path[0], 1 << BITS * width)
    return cost, format(digits, "o").zfill(width)[: path[1]].translate(TO_EDITS)


def best_edits(turns: list[tuple[str, str | None]], entry: int) -> dict[int, tuple[int, str]]:
    """For each state that some turns can lead to from ``entry``: cost and letters of the best edits.

    A turn is the first letter of its role, and its fault if it has one.
    """
    width = 4 * len(turns) + 4
    best: dict[int, tuple[int, int]] = {entry: (0, 0)}

    def reach(found: dict, state: int, path: tuple[int, int], cost: int, digit: int) -> None:
        path = with_edits(path, width, cost, digit, 1)
        if state not in found or path < found[state]:
            found[state] = path

    def insert() -> None:
        for state in (NOTHING, SYSTEM, USER, ASSISTANT):
            if state in best:
                reach(best, NEXT[state], best[state], INSERT_COST, 2)

    for initial, fault in turns:
        insert()
        found: dict[int, tuple[int, int]] = {}
        for state, path in best.items():
            reach(found, state, path, DELETE_COST, 1)
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault else 0
                if (state, initial) in KEPT:
                    reach(found, KEPT[state, initial], path, extra, 3)
                reach(found, NEXT[state], path, ROLE_COST + extra, 4)
        best = found
    insert()
    return {state: edits_of(path, width) for state, path in best.items()}


def illegal_pairs(initials: list[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault: blank, duplicate (except of a turn with equal number, role and text) or truncated."""
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    open_end = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    marked = turns.select("conv_id", "turn", "role", "text").withColumns(
        {"_mark": F.xxhash64("role", "text"), "_at": F.coalesce("turn", F.lit(-(1 << 63)))}
    )
    first = marked.groupBy(F.col("conv_id").alias("_of"), F.col("_mark").alias("_seen")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    same = F.col("conv_id").eqNullSafe(F.col("_of")) & (F.col("_mark") == F.col("_seen"))
    fault = F.when(blank, "blank").when(F.col("_at") > F.col("_first"), "duplicate").when(open_end, "truncated")
    return marked.join(first.where("_n > 1"), same, "left").select("conv_id", "turn", "role", "text", fault.alias("fault"))


def as_blocks(turns: DataFrame) -> DataFrame:
    """Sorted turns in blocks of one conversation each, with the best edits for every way through a block."""
    order = ["conv_id", "turn", "role", "text"]
    conv_id = turns.schema["conv_id"].dataType

    def block(number: int, rows: list[tuple], inside: bool) -> dict:
        initials = [(role or "")[:1] for _, _, role, _, _ in rows]
        faults = [fault for *_, fault in rows]
        numbers = [turn for _, turn, *_ in rows if turn is not None]
        pairs = [*zip(initials, faults)]
        ways = [
            {"entry": entry, "exit": state, "cost": cost, "edits": edits}
            for entry in ((NOTHING, SYSTEM, USER, ASSISTANT) if inside else (NOTHING,))
            for state, (cost, edits) in best_edits(pairs, entry).items()
        ]
        return {
            "conv_id": rows[0][0], "block": number, "low": min(numbers, default=None), "high": max(numbers, default=None),
            "turns": len(set(numbers)), "illegal": illegal_pairs(initials), "head": initials[0], "tail": initials[-1],
            "rows": [{"role": role, "text": text} for _, _, role, text, _ in rows], "ways": ways,
        } | {kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, before = TaskContext.get().partitionId() << 33, [], None
        inside = True  # the first conversation of a task may have begun in the one before
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and (row[0] != rows[0][0] or len(rows) == BLOCK_TURNS):
                    done.append(block(number, rows, inside))
                    number, inside, rows = number + 1, row[0] == rows[0][0], []
                again = before == row[:4] and row[4] != "blank"  # equal turns stand together, in one task
                before = row[:4]
                rows.append((*row[:4], "duplicate") if again else row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if rows:
            yield pa.RecordBatch.from_pylist([block(number, rows, inside)], schema)

    fields = f"conv_id {conv_id.simpleString()}, {BLOCKS}"
    schema = arrow_schema(turns, fields)
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, fields)


def arrow_schema(df: DataFrame, fields: str) -> pa.Schema:
    """The Arrow form of a schema given as text."""
    return df.sparkSession.createDataFrame([], fields).toArrow().schema


def in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := [*islice(rows, size)]:
        yield pa.RecordBatch.from_pylist(some, schema)


def repair_blocks(blocks: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the best way through its blocks."""

    def report(rows: Iterator[dict]) -> dict:
        total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
        low = high = tail = None
        width, paths = 0, {NOTHING: ((0, 0), None, 0)}  # by state: path, steps so far, turns so far
        for row in rows:
            for name in total:
                total[name] += row[name]
            total["illegal"] += tail is not None and illegal_pairs([tail, row["head"]])
            total["turns"] -= high is not None and high == row["low"]
            low, high, tail = row["low"] if low is None else low, row["high"] if row["high"] is not None else high, row["tail"]
            wider = max(len(way["edits"]) for way in row["ways"])
            width += wider
            found: dict = {}
            for way in row["ways"]:
                if way["entry"] in paths:
                    (weight, done), steps, place = paths[way["entry"]]
                    edits, state = way["edits"], way["exit"]
                    digits = int(edits.translate(TO_DIGITS) or "0", 8)
                    path = with_edits((weight << BITS * wider, done), width, way["cost"], digits, len(edits))
                    if state not in found or path < found[state][0]:
                        step = {"block": row["block"], "entry": way["entry"], "exit": state, "place": place}
                        found[state] = path, (steps, step), place + len(edits) - edits.count("D")
            paths = found
        path, steps, _ = min((paths[s] for s in (NOTHING, ASSISTANT) if s in paths), key=lambda x: x[0])
        cost, audit = edits_of(path, width)
        taken = []
        while steps:
            steps, step = steps
            taken.append(step)
        gaps = 0 if low is None else high - low + 1 - total.pop("turns")
        return total | {"conv_id": row["conv_id"], "gaps": gaps, "cost": cost, "audit": audit, "path": taken}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return in_batches((report(blocks_of_one) for _, blocks_of_one in groupby(rows, key=lambda row: row["conv_id"])), schema)

    fields = f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    schema = arrow_schema(blocks, fields)
    return blocks.drop("rows").repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(repair, fields)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    Turns are taken by number, those without one first, then by role and text.
    A turn's first fault counts: ``blank`` (nothing but white space, or null),
    ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end).  Blank and duplicate
    turns are deleted.  Null and unknown roles can't be kept.  Equal texts are
    recognised by 64-bit hashes.  Rows with a null ``conv_id`` form one conversation.

    Returns two tables:

    - a report per conversation: ``conv_id``, ``gaps`` (missing turn numbers),
      ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose
      roles can't follow each other), ``cost`` and ``audit`` (a letter per edit:
      D deleted, I inserted, K kept, R role changed);
    - the repaired turns: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.
    """
    work_dir(turns.sparkSession)  # makes sure a checkpoint folder is set
    blocks = as_blocks(with_faults(turns)).checkpoint()
    reports = repair_blocks(blocks).checkpoint()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repaired = []
            for row in batch.to_pylist():
                state, place, turn = row["entry"], row["place"], iter(row["rows"])
                edits = next(w["edits"] for w in row["ways"] if (w["entry"], w["exit"]) == (row["entry"], row["exit"]))
                for edit in edits:
                    old = next(turn) if edit != "I" else {"role": None, "text": ""}
                    if edit == "D":
                        continue
                    state = KEPT[state, old["role"][:1]] if edit == "K" else NEXT[state]
                    new = {"role": old["role"] if edit == "K" else ROLES[state], "text": old["text"]}
                    repaired.append({"conv_id": row["conv_id"], "place": place, "edit": edit} | new)
                    place += 1
            yield pa.RecordBatch.from_pylist(repaired, schema)

    steps = reports.select(F.inline("path"))
    fields = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, role string, text string"
    schema = arrow_schema(turns, fields)
    chosen = blocks.select("conv_id", "block", "rows", "ways").join(steps, "block")
    return reports.drop("path"), chosen.mapInArrow(apply, fields)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines by ``place``.

    A digest has to be taken in order, so one task reads each conversation,
    row by row and without holding it.
    """

    def one(conv_id, lines: Iterator[tuple]) -> dict:
        sha = hashlib.sha256()
        for number, (_, _, line) in enumerate(lines):
            sha.update(b"\n" * (number > 0) + line.encode())
        return {"conv_id": conv_id, "sha256": sha.hexdigest()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return in_batches((one(conv_id, lines) for conv_id, lines in groupby(rows, key=lambda row: row[0])), schema)

    fields = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"
    schema = arrow_schema(turns, fields)
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, fields)
