"""Conversation repair against plain recursion over all edits.  All turns are made up."""

import random
from functools import lru_cache
from hashlib import sha256

from chainlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, row string, audit int"
FOLLOWS = {"^": "us", "s": "u", "u": "a", "a": "u"}


def plain_audit(roles, faults):
    """(cost, audit) of the cheapest repair, trying every edit at every turn."""
    @lru_cache(None)
    def go(i, last, added=0):
        tries = [(0, "")] if i == len(roles) and last in "^a" else []
        if i < len(roles):
            tries.append(tuple(map(sum_of, (2, "D"), go(i + 1, last))))
            for role in FOLLOWS[last] if faults[i] not in "bd" else "":
                cost = 5 * (faults[i] == "t")
                if roles[i] == role:
                    tries.append(tuple(map(sum_of, (cost, "K"), go(i + 1, role))))
                elif role != "s":
                    tries.append(tuple(map(sum_of, (cost + 1, "R"), go(i + 1, role))))
        if added < 3:
            tries.append(tuple(map(sum_of, (5, "I"), go(i, FOLLOWS[last][0], added + 1))))
        return min(tries, default=(1 << 30, ""))

    return go(0, "^")


def sum_of(a, b):
    return a + b


def test_audits_are_the_cheapest_for_any_block_size():
    draw = random.Random(5)
    for _ in range(800):
        n = draw.randint(1, 12)
        roles, faults = ("".join(draw.choices(letters, k=n)) for letters in ("suauaua-", "....ttbd"))
        wanted = plain_audit(roles, faults)[1]
        assert {conversations.cheapest_audit(roles, faults, block) for block in (512, 1, 4)} == {wanted}, (roles, faults)


def test_long_conversations():
    roles, faults = "ua" * 3000, "." * 6000
    assert conversations.cheapest_audit(roles, faults) == "K" * 6000
    assert conversations.cheapest_audit("u" + roles, "." + faults) == "D" + "K" * 6000


def test_faults_and_repair(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello!  \n"),
             (2, None, "user", "What?"), (2, 4, "user", "Cut off he"), (2, 7, "assistant", None), (2, 7, "assistant", "Yes."),
             (3, 0, None, "Who am I?"), (3, 1, "assistant", "A test."), (4, 0, "user", " \t"), (None, 0, "user", "Lost."),
             (5, 0, "user", "q?"), (5, 1, "assistant", "a.")]
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.audit_conversations(frame).collect()}
    text = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 1, 0, 1, 2, "KKDK", text("system:Be kind.", "user:Hi.", "assistant:Hello!  \n")),
        2: (2, 1, 0, 1, 2, 4, "KDDK", text("user:What?", "assistant:Yes.")),
        3: (0, 0, 0, 0, 1, 1, "RK", text("user:Who am I?", "assistant:A test.")),
        4: (0, 1, 0, 0, 0, 2, "D", text("")),
        None: (0, 0, 0, 0, 0, 2, "D", text("")),
        5: (0, 0, 0, 0, 0, 0, "KK", text("user:q?", "assistant:a.")),
    }
    repaired = [tuple(r) for r in conversations.repair_conversations(frame).orderBy("conv_id", "step").collect() if r["conv_id"] == 3]
    assert repaired == [(3, 0, "R", 0, "user", "Who am I?"), (3, 1, "K", 1, "assistant", "A test.")]


def test_no_turns(spark):
    assert conversations.audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
