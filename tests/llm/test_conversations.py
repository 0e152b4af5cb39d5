"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import random

from ridelake.llm import conversations

DUE, NAMES = {0: 2, 1: 2, 2: 3, 3: 2}, {2: "user", 3: "assistant"}


def plain_repair(symbols):
    """The cheapest edits, equal ones by their initials: ``(cost, audit, edits)``, turn by turn with all texts of edits kept."""
    def insert(best):
        best = dict(best)
        for _ in range(3):
            for place, (cost, audit, edits) in list(best.items()):
                option = cost + 3, audit + "I", edits + NAMES[DUE[place]][0].upper()
                best[DUE[place]] = min(option, best.get(DUE[place], option))
        return best

    best = {0: (0, "", "")}
    for symbol in symbols:
        after = {}
        for place, (cost, audit, edits) in insert(best).items():
            options = [(place, (cost + 4, audit + "D", edits + "D"))]
            if symbol != "d":
                due, extra = DUE[place], 3 * symbol.isupper()
                options.append((due, (cost + 3 + extra, audit + "R", edits + NAMES[due][0])))
                if symbol.lower() == "s" and place == 0:
                    options.append((1, (cost + extra, audit + "K", edits + "K")))
                if symbol.lower() == NAMES[due][0]:
                    options.append((due, (cost + extra, audit + "K", edits + "K")))
            for reached, option in options:
                after[reached] = min(option, after.get(reached, option))
        best = after
    return min(option for place, option in insert(best).items() if place in (0, 3))


def test_cheapest_edits_equal_a_full_search():
    dice = random.Random(5)
    for size in list(range(12)) * 40:
        symbols = "".join(dice.choice("suaxdSUAX") * dice.choice([1, 1, 2, 5]) for _ in range(size))
        cost, _, edits = plain_repair(symbols)
        assert conversations.cheapest_edits(symbols) == (edits, cost), symbols


def test_long_runs_are_quick():
    edits, cost = conversations.cheapest_edits("u" * 3_000_000 + "a")
    assert len(edits) >= 3_000_000 and cost == 3 * 1_500_000


def test_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 3)
    rows = [(1, 3, "user", "Hi."), (1, 4, "assistant", "Yes! \n"), (1, None, "system", "Be kind."), (1, 7, "user", "Hi."), (1, 8, "user", " \t"), (1, 9, "user", "and so"),
            (2, 1, "assistant", "Well?"), (3, 1, None, None), (None, 1, "user", "No one."), (None, 2, "assistant", "Nobody.")]
    turns = conversations.ordered_turns(spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string"))
    plans = conversations.plan_repairs(turns)
    found = {r["conversation"]: tuple(r)[2:9] + (r["audit"],) for r in plans.collect()}
    assert found == {1: (6, 2, 1, 1, 1, 2, 12, "KKKDDD"), 2: (1, 0, 0, 0, 0, 0, 3, "IK"), 3: (1, 0, 1, 0, 0, 0, 4, "D"), None: (2, 0, 0, 0, 0, 0, 0, "KK")}
    repaired = conversations.repaired_turns(turns, plans)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["place"], r["step"])):
        lines.setdefault(r["conversation"], []).append(f"{r['role']}:{r['text']}")
    assert lines == {1: ["system:Be kind.", "user:Hi.", "assistant:Yes! \n"], 2: ["user:", "assistant:Well?"], None: ["user:No one.", "assistant:Nobody."]}
    assert {tuple(r) for r in conversations.digests(repaired).collect()} == {(k, hashlib.sha256("\n".join(v).encode()).hexdigest()) for k, v in lines.items()}


def test_no_conversations(spark):
    turns = conversations.ordered_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    plans = conversations.plan_repairs(turns)
    assert plans.count() == 0 and conversations.digests(conversations.repaired_turns(turns, plans)).count() == 0
