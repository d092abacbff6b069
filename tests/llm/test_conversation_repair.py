"""Repair of conversations against a plain search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import re
from heapq import heappop, heappush

import numpy as np

from clickrelay.llm.conversation_repair import repair_conversations

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
SPACE = " \t\n\x0b\x0c\r"


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(turns, faults):
    """Cost, edits and turns left, by trying cheaper and smaller edits first."""
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, at, state, left = heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, audit, list(left)
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                heappush(heap, (cost + 3, audit + "I", at, NEXT[state, role[0]], (*left, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heappush(heap, (cost + 4, audit + "D", at + 1, state, left))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if (state, role[:1]) in NEXT:
                    heappush(heap, (cost + extra, audit + "K", at + 1, NEXT[state, role[:1]], (*left, (role, text))))
                for other in ("user", "assistant"):
                    if (state, other[0]) in NEXT:
                        heappush(heap, (cost + 3 + extra, audit + "R", at + 1, NEXT[state, other[0]], (*left, (other, text))))


def expected(rows):
    """``conv_id`` to the numbers, edits and turns that a plain search gives."""
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = [(r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in own]
        numbers = {r[1] for r in own} - {None}
        faults = faults_of(turns)
        cost, audit, left = cheapest(turns, faults)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                     illegal, cost, audit, left)
    return out


def found(spark, rows, parts=3):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS part", "2 AS position")
    summary, repaired = repair_conversations(frame.repartition(parts))
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.position, r.step)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, turns.get(r.conv_id, [])) for r in summary.collect()}


def made_up(conversations, longest, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for conv in range(conversations):
        turn = 0
        for _ in range(rng.integers(1, longest + 1)):
            turn += int(rng.choice([1, 1, 1, 3]))
            role = str(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]))
            rows.append((conv, turn, role, str(rng.choice(["Yes.", "No", "", " \n", "Why? ", f"Text {turn}.", f"Cut {turn}"]))))
    return rows


def test_equals_a_plain_search(spark):
    rows = made_up(300, 9)
    odd = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Ho."), (900, None, None, None), (901, None, "user", None), (901, 4, "assistant", "x" * 100_000),
           (902, 1, "system", "Only."), (903, 2, "assistant", "A. "), (903, 1, "user", "q?\t")]
    want = expected(rows + odd)
    assert found(spark, rows + odd) == want
    assert all(re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in w[-1])) for w in want.values())


def test_one_conversation_with_most_turns_is_cut_into_blocks(spark):
    long = [(5000, *row[1:]) for row in made_up(1, 1)] + [(5000, i, role, f"t{i}" + end) for i, (role, end) in enumerate(
        zip(np.random.default_rng(1).choice(["user", "assistant", "system"], 1500), np.random.default_rng(2).choice([".", "", "!"], 1500), strict=True), 10)]
    long = [(c, t, str(r), str(x)) for c, t, r, x in long]
    rows = long + made_up(20, 5)
    assert found(spark, rows, parts=6) == expected(rows)


def test_no_conversations(spark):
    assert found(spark, []) == {}
