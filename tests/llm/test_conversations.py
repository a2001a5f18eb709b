import hashlib
import random
import re

from edgelens.llm import conversations
from edgelens.llm.conversations import apply_repairs, ordered_turns, plan_repairs, repair_report

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}


def brute_force(turns):
    """(cost, edits) over all places and roles, keeping every cheapest string; turns are (initial, fault)."""
    best = {(0, ""): (0, "")}
    # States by the roles so far, spelt out as the last role or the start.
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    best = {"": (0, "")}
    for at in range(len(turns) + 1):
        for _ in range(4):  # inserted turns
            for state, (cost, path) in list(best.items()):
                for role in "ua":
                    to = step.get((state, role))
                    if to:
                        best[to] = min(best.get(to, (10**9, "")), (cost + 3, path + "I"))
        if at == len(turns):
            break
        initial, fault = turns[at]
        after = {}
        for state, (cost, path) in best.items():
            options = [(state, 4, "D")]
            if fault != 2:
                extra = 3 if fault else 0
                options += [(step.get((state, initial)), extra, "K")]
                options += [(step.get((state, role)), 3 + extra, "R") for role in "ua"]
            for to, price, edit in options:
                if to is not None:
                    after[to] = min(after.get(to, (10**9, "")), (cost + price, path + edit))
        best = after
    return min(best[s] for s in ("", "a") if s in best)


def made_up_conversations(spark, seed, n, longest):
    """Chat turns made up for the test, with every kind of fault."""
    draw = random.Random(seed)
    rows = []
    for conv in range(n):
        turn = 0
        for _ in range(draw.randint(1, longest)):
            turn += draw.choice([0, 1, 1, 1, 2])
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = draw.choice(["Yes.", "No!", "cut off", "  \t", None, f"Line {draw.randint(0, 99)}.", f"more {turn}"])
            rows.append((conv, draw.choice([turn] * 9 + [None]), role, text))
    draw.shuffle(rows)
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def expected(rows):
    """The report of one conversation, from its rows."""
    blank = " "
    rows = sorted(
        ((t is not None, t or 0), r if r is not None else blank, x if x is not None else blank) for _, t, r, x in rows
    )
    seen, turns, texts = set(), [], []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        visible = re.sub("[ \t-\r]", "", text)
        kind = (
            "blank" if not visible else "duplicate" if (role, text) in seen
            else "truncated" if visible[-1] not in ".!?" else None
        )
        seen.add((role, text))
        if kind:
            counts[kind] += 1
        turns.append((role[:1], {"blank": 2, "duplicate": 2, "truncated": 1, None: 0}[kind]))
        texts.append((role, text))
    known = sorted({t for (has, t), _, _ in rows if has})
    gaps = known[-1] - known[0] + 1 - len(known) if known else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit = brute_force(turns)
    lines, left, last = [], iter(texts), ""
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        lines.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def test_report_equals_brute_force(spark):
    rows, frame = made_up_conversations(spark, 3, 250, 14)
    got = {r[0]: tuple(r[1:]) for r in repair_report(frame).collect()}
    assert got == {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_long_conversations_are_joined_from_stretches(spark, monkeypatch):
    draw = random.Random(8)
    monkeypatch.setattr(conversations, "STRETCH", 5)
    for _ in range(200):
        turns = [(draw.choice("uaust"), draw.choice([0, 0, 0, 1, 2])) for _ in range(draw.randint(0, 40))]
        conversation = conversations._Conversation()
        for turn, (initial, fault) in enumerate(turns):
            conversation.add(turn, initial, fault)
        assert conversation.result()[-2:] == brute_force(turns)


def test_a_very_long_conversation(spark):
    rows, frame = made_up_conversations(spark, 4, 1, 1)
    rows, frame = made_up_conversations(spark, 4, 1, 6000)
    got = repair_report(frame).first()
    assert tuple(got[1:]) == expected(rows)


def test_repaired_turns_are_returned(spark):
    # Chat turns made up for the test: the second answer is missing, the last one has the wrong role.
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), (None, 2, "user", "Why?"), (None, 4, "user", "So.")]
    turns = ordered_turns(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string"))
    plans = plan_repairs(turns)
    assert plans.select("gaps", "illegal", "cost", "audit").first() == (1, 1, 3, "KKKR")
    repaired = [tuple(r) for r in apply_repairs(turns, plans).collect()]
    assert repaired == [
        (None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), (None, 2, "user", "Why?"), (None, 3, "assistant", "So.")
    ]


def test_conversations_without_turns_are_reported_on_request(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string, seen int, kind int")
    assert repair_report(none).count() == 0
    ids = spark.createDataFrame([(7,), (7,)], "conv_id long")
    assert [tuple(r) for r in repair_report(none, ids).collect()] == [(7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
