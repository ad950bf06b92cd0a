"""Repairs against trying all edits, on small conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from playlog.llm import conversation_repair

ROWS = "conv_id bigint, turn bigint, role string, text string, step string, `key` int"


def states(turns):
    seen, out = set(), []
    for _, role, text in turns:
        visible = re.sub("[\x20\x09-\x0d]", "", text or "")
        fault = "" if visible else "blank"
        fault = fault or ("duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append(fault)
    return out


def plain(turns):
    """The least cost and audit and the repaired conversation, by trying everything."""
    faults, best = states(turns), (0, "", []) if not turns else None
    edits = [["D"] if f in ("blank", "duplicate") else ["D", "K", "u", "a"] for f in faults]
    gaps = [[(), ("u",), ("a",), ("u", "a"), ("a", "u")]] * (len(turns) + 1)
    names = {"u": "user", "a": "assistant"}
    for chosen in product(*edits) if turns else ():
        for put in product(*gaps):
            cost, audit, out = 0, "", []
            for i, added in enumerate(put):
                cost += 2 * len(added)
                audit += "I" * len(added)
                out += [(names[r], "") for r in added]
                if i == len(turns):
                    break
                edit, (_, role, text) = chosen[i], turns[i]
                cost += {"D": 3, "K": 0}.get(edit, 2) + (edit != "D" and faults[i] == "truncated")
                audit += edit if edit in "DK" else "R"
                out += [] if edit == "D" else [(role if edit == "K" else names[edit], text)]
            if re.fullmatch("(s?(ua)+)?", "".join((r or "-")[0] for r, _ in out)):
                best = min(best or (cost, audit, out), (cost, audit, out))
    return best


def test_repairs(spark):
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "system", "tool", None], ["One.", "Two?", "Cut off ", " \n", "", None, "Ünd!\n"]
    talks = {None: [(0, "user", "One."), (1, "assistant", "Two?")], 1: [(None, None, None)]}
    for i in range(2, 90):
        numbers = sorted(rng.sample(range(9), rng.randint(1, 3)))
        talks[i] = [(t, rng.choices(roles, [5, 5, 2, 1, 1])[0], rng.choice(texts)) for t in numbers]
    talks[2] += [(talks[2][-1][0], *talks[2][-1][1:])]  # a repeated row
    rows = [(i, *turn, "x", 1) for i, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, ROWS).repartition(3)
    named = spark.createDataFrame([(1000,), (1000,), (5,)], "conv_id bigint")
    got = {r.conv_id: r for r in conversation_repair.repair(table, named).collect()}
    assert set(got) == {*talks, 1000}
    for i, r in got.items():
        turns = talks.get(i, [])
        cost, audit, out = plain(turns)
        faults = states(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        pairs = zip(turns, turns[1:], strict=False)
        assert r.audit == audit and r.cost == cost, turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b or ''}" for a, b in out).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum((a[1] or "-")[0] + (b[1] or "-")[0] not in ("su", "ua", "au") for a, b in pairs)


def test_long_conversations(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000)]
    turns[7] = (1, 7, "user", "Turn 7.")
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    [row] = conversation_repair.repair(table).collect()
    assert (row.cost, row.audit) == (2, "K" * 7 + "R" + "K" * 29_992)
    assert conversation_repair.repair(table.limit(0)).count() == 0
