"""Conversation repair against a plain dynamic programme; all turns here are made up for the tests."""

import random

import pytest

from emberflow.llm import turn_repair

AFTER, WANTED = (2, 2, 3, 2), "uuau"


def cheapest(turns):
    best = [(0, ""), (10, "II"), (5, "I"), (0, "")]
    for turn in reversed(turns):
        plain = []
        for state in range(4):
            ways = [(2 + best[state][0], "D" + best[state][1])]
            if turn != "-":
                extra, (cost, rest) = 5 * turn.isupper(), best[AFTER[state]]
                if turn.lower() == WANTED[state]:
                    ways.append((extra + cost, "K" + rest))
                if turn.lower() == "s" and state == 0:
                    ways.append((extra + best[1][0], "K" + best[1][1]))
                ways.append((1 + extra + cost, "R" + rest))
            plain.append(min(ways))
        best = []
        for state in range(4):
            ways, at = [plain[state]], state
            for inserted in (1, 2, 3):
                at = AFTER[at]
                ways.append((5 * inserted + plain[at][0], "I" * inserted + plain[at][1]))
            best.append(min(ways))
    return best[0]


@pytest.mark.parametrize("block", [2, 5, 64])
def test_edits_are_the_cheapest_and_first_in_order(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(1500):
        turns = "".join(rng.choices("suaoSUAO-", [1, 6, 6, 1, 0.3, 1, 1, 0.3, 1], k=rng.randint(0, 14)))
        assert turn_repair.cheapest_edits(turns) == cheapest(turns)


def test_long_conversation():
    turns = "ua-uaaU" * 700
    assert turn_repair.cheapest_edits(turns) == cheapest(turns)


ROWS = [
    (1, 1, "user", "Hello."), (1, 2, "assistant", "Yes?"), (1, 2, "assistant", "Yes?"), (1, 6, "user", "And then"),
    (2, None, "system", "Be brief."), (2, 0, "assistant", "Hi."), (2, 1, None, None),
    (3, 5, "user", " \t"), (None, 0, "user", "No id."), (4, 0, "user", "Done. \n"), (4, 1, "tool", "42!"),
]


def test_faults_edits_and_remaining_turns(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, kind string")
    repairs = turn_repair.find_repairs(rows)
    assert {tuple(r) for r in repairs.collect()} == {
        (1, 3, 0, 1, 1, 1, 4, "KKDD"), (2, 0, 1, 0, 0, 2, 3, "RKD"),
        (3, 0, 1, 0, 0, 0, 2, "D"), (None, 0, 0, 0, 0, 0, 2, "D"), (4, 0, 0, 0, 0, 1, 1, "KR"),
    }
    turns = turn_repair.repaired_turns(rows, repairs).filter("conv_id in (1, 4)").collect()
    assert sorted(map(tuple, turns)) == [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (4, 0, "user", "Done. \n"), (4, 1, "assistant", "42!"),
    ]
    assert turn_repair.find_repairs(rows.limit(0)).count() == 0
