"""Repaired conversations against a search through all edits.  All turns here are made up for the test."""

import itertools
import random
import re

import pytest

from tallybus.llm import conversations as C

COST = {"D": 4, "I": 3, "K": 0, "R": 3}


def roles_after(edits, turns):
    """The first letters of the roles that edits lead to; None if an edit isn't allowed."""
    turns, roles = iter(turns), ""
    for edit in edits:
        initial, fault = next(turns) if edit != "I" else ("", None)
        if edit != "D" and fault in ("blank", "duplicate"):
            return None
        if edit != "D":
            roles += initial if edit == "K" else "a" if roles.endswith("u") else "u"
    return roles


def cheapest(turns):
    """Cost and letters of the best edits, found by trying all with up to two inserted turns and one for each turn."""
    found = []
    for inserted in range(min(len(turns), 3) + 2):
        for places in itertools.combinations(range(len(turns) + inserted), inserted):
            for letters in itertools.product("DKR", repeat=len(turns)):
                rest = iter(letters)
                edits = "".join("I" if k in places else next(rest) for k in range(len(turns) + inserted))
                roles = roles_after(edits, turns)
                if roles is not None and re.fullmatch("(s?(ua)+)?", roles):
                    broken = sum(fault == "truncated" and e != "D" for e, (_, fault) in zip(letters, turns))
                    found.append((sum(map(COST.get, edits)) + 3 * broken, edits))
    return min(found)


def test_edits_equal_brute_force():
    rng = random.Random(6)
    for _ in range(250):
        turns = [(rng.choice("uuaas") if rng.random() < 0.95 else "?", rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 4))]
        best = C.best_edits(turns, C.NOTHING)
        assert min(best[s] for s in (C.NOTHING, C.ASSISTANT) if s in best) == cheapest(turns), turns


def whole(rows):
    """Report and repaired turns of one conversation, worked out without blocks."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        fault = None if (text or "").strip().endswith((".", "!", "?")) else "truncated"
        fault = "blank" if not (text or "").strip() else "duplicate" if (role, text) in seen else fault
        seen.add((role, text))
        turns.append(((role or "")[:1], fault))
    best = C.best_edits(turns, C.NOTHING)
    cost, audit = min(best[s] for s in (C.NOTHING, C.ASSISTANT) if s in best)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [[f for _, f in turns].count(kind) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    left, repaired = iter(rows), []
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            after_user = bool(repaired) and repaired[-1][0][:1] == "u"
            repaired.append((role if edit == "K" else "assistant" if after_user else "user", text))
    return (gaps, *faults, illegal, cost, audit), repaired


@pytest.mark.parametrize("block", [3, 1000])
def test_conversations_across_blocks_and_tasks(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_TURNS", block)
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "Well", "", " \n", None, *[f"Line {k}." for k in range(40)]]
    rows = [
        (conv, rng.choice([k, k, k, k // 2, None]), rng.choice(["user", "assistant", "user", "assistant", "system", None, ""]), rng.choice(texts))
        for conv in range(40)
        for k in range(rng.choice([1, 2, 5, 9]) if conv else 150)
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", C.F.lit("clash"))
    reports, repaired = C.repair_conversations(turns.repartition(5))
    found = {r["conv_id"]: tuple(r)[1:] for r in reports.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    after = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        after.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for conv in range(40):
        expected, left = whole([r[1:] for r in rows if r[0] == conv])
        assert found[conv] == expected
        assert after.get(conv, []) == left


def test_empty_table(spark):
    reports, repaired = C.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.count() == 0 and repaired.count() == 0 and C.transcript_digests(repaired).count() == 0
