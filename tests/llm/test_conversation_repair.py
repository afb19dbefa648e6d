from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

from revlens.llm.conversation_repair import CUT_OFF, MUST_GO, auction_prices, cheapest_edits, repair_conversations, repaired_turns


def every_repair(codes, inserts=3):
    """Cheapest cost and least initials over all edits with up to a few new turns before each turn and at the end."""
    best = (10**9, "")
    new = ["".join(x) for n in range(inserts + 1) for x in itertools.product("ua", repeat=n)]
    options = []
    for code in codes:
        extra = bool(code & CUT_OFF)
        own = [("D", "", 3)]
        if not code & MUST_GO:
            own += [("K", " sua"[code & 3] if code & 3 else "x", extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        options.append([("I" * len(i) + e, i + r, 2 * len(i) + c) for i in new for e, r, c in own])
    options.append([("I" * len(i), i, 2 * len(i)) for i in new])
    for choice in itertools.product(*options):
        cost = sum(c for _, _, c in choice)
        if cost <= best[0] and re.fullmatch("(s?(ua)+)?", "".join(r for _, r, _ in choice)):
            best = min(best, (cost, "".join(e for e, _, _ in choice)))
    return best


def test_edits_equal_trying_all():
    kinds = [k + f for k in range(4) for f in (0, CUT_OFF)] + [1 + MUST_GO]
    for codes in [(), *itertools.product(kinds, repeat=1), *itertools.product(kinds, repeat=2)]:
        assert cheapest_edits(bytes(codes)) == every_repair(codes), codes
    rng = random.Random(3)
    for _ in range(40):
        codes = rng.choices(kinds, k=3)
        assert cheapest_edits(bytes(codes)) == every_repair(codes, 2), codes


def test_a_very_long_conversation():
    codes = bytes(random.Random(4).choices([1, 2, 3, 2 + CUT_OFF, 3 + MUST_GO], k=60_000))
    cost, audit = cheapest_edits(codes)
    assert cost == auction_prices(codes)[0] and len(audit.replace("I", "")) == len(codes)


def test_repaired_conversations(spark):
    # Made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (2, 3, "user", "Hi!"), (2, 9, "user", "Hi!"), (2, 10, "user", "cut of"),
        (3, None, None, None), (3, None, "assistant", " \n"), (None, 5, "assistant", "Alone."), (4, 1, "assistant", "x" * 100_000 + "."), (4, 0, "user", "Long?\n"), (4, 0, "user", "Long?\n"),
    ]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], "conv_id long, turn long, role string, text string, key string, position int")
    repairs = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:8] for r in repairs.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (5, 0, 1, 1, 2, 6, "KDR"), 3: (0, 2, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 0, 1, 0, 1, 3, "KDK"),
    }
    left = defaultdict(list)
    for r in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: r.position):
        left[r.conv_id].append((r.role, r.text))
    assert left[1] == [r[2:] for r in rows[:3]] and left[None] == [("user", ""), ("assistant", "Alone.")]
    assert left[4] == [("user", "Long?\n"), ("assistant", "x" * 100_000 + ".")] and 3 not in left
    assert repair_conversations(turns.limit(0)).count() == 0
