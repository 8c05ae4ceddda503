"""Repairs against trying every possible edit.  All conversations here are made up for the test."""

import random
import re
from hashlib import sha256
from itertools import product

from ranklex.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, extra int"


def by_hand(rows):
    """(cost, audit, repaired lines) of the cheapest edits of (role, text, fault)."""
    best = None
    inserts = [("", []), ("I", ["user:"]), ("I", ["assistant:"])]
    choices = []
    for role, text, fault in rows:
        extra = 5 if fault == "truncated" else 0
        keep = [] if fault in ("blank", "duplicate") else [(extra, "K", [f"{role}:{text}"]), *[(extra + 1, "R", [f"{r}:{text}"]) for r in ("user", "assistant")]]
        choices.append([(2, "D", []), *keep])
    for edits in product(inserts, *[x for c in choices for x in (c, inserts)]):
        cost = sum(e[0] if len(e) == 3 else 5 * len(e[0]) for e in edits)
        if best and cost > best[0]:
            continue
        lines = [line for e in edits for line in e[-1]]
        if re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines)):
            found = cost, "".join(e[-2] for e in edits), lines
            best = min(best or found, found)
    return best


def test_equals_trying_every_edit(spark):
    draw = random.Random(11)
    rows, wanted = [], {}
    for conv in range(60):
        seen, listed, order = set(), [], sorted(draw.choices(range(1, 7), k=draw.randint(1, 4)))
        said = sorted((t, draw.choice(["user", "assistant", "assistant", "system", "tool", ""]), draw.choice(["Yes.", "No!", "cut of", " \t", "", "Why?"])) for t in order)
        for turn, role, text in said:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text[-1] not in ".!?" else None
            seen.add((role, text))
            listed.append((role, text, fault))
            rows.append((conv, turn, role, text, 1))
        faults = [f for *_, f in listed]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(listed, listed[1:])]
        gaps = order[-1] - order[0] + 1 - len(set(order))
        counts = (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], sum(p not in ("su", "ua", "au") for p in pairs))
        cost, audit, lines = by_hand(listed)
        wanted[conv] = (*counts, cost, audit, sha256("\n".join(lines).encode()).hexdigest()), lines
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r[1:]) for r in repair_report(table).collect()} == {c: w[0] for c, w in wanted.items()}
    repaired = {}
    for r in repair_conversations(table).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired == {c: w[1] for c, w in wanted.items() if w[1]}


def test_long_conversation_nulls_and_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Message {i}.", None) for i in range(20000)]
    rows += [(None, None, None, None, None), (2, None, "user", "Hello.", 1), (2, None, "user", "Hello.", 1), (2, 5, "user", "Hello.", 1), (2, 9, None, "Fine. \n", 1)]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].audit, got[1].cost) == ("K" * 20000, 0)
    assert (got[2].audit, got[2].duplicate, got[2].gaps) == ("KDDR", 2, 3)
    assert (got[None].audit, got[None].gaps, got[None].repaired_sha256) == ("D", 0, sha256(b"").hexdigest())
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
