"""Conversation repair against a plain shortest path.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from velotrack.llm import corpus, dialogue

SCHEMA = "conv_id long, turn long, role string, text string, edit int"
KEPT = {("s", ""): "s", ("u", ""): "u", ("u", "s"): "u", ("u", "a"): "u", ("a", "u"): "a"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and, among the edits of that cost, the first audit by letter."""
    after = {"": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}
    for initial, fault in reversed(turns):
        here = {}
        for last, (cost, audit) in after.items():
            options, other = [(cost + 4, "D" + audit)], after["a" if last == "u" else "u"]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options.append((other[0] + extra + 3, "R" + other[1]))
                if (initial, last) in KEPT:
                    kept = after[KEPT[initial, last]]
                    options.append((kept[0] + extra, "K" + kept[1]))
            here[last] = min(options)
        for _ in range(3):
            here = {last: min(best, (here["a" if last == "u" else "u"][0] + 3, "I" + here["a" if last == "u" else "u"][1]))
                    for last, best in here.items()}
        after = here
    return after[""]


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        fault = ("blank" if not text.strip(" \n") else "duplicate" if (role, text) in seen
                 else None if text.rstrip(" \n")[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit = cheapest(turns)
    faults = [fault for _, fault in turns]
    lines, last, left = [], "", iter(rows)
    for edit in audit:
        new = "assistant" if last == "u" else "user"
        _, role, text = (None, new, "") if edit == "I" else next(left)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else new}:{text}")
            last = lines[-1][0]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("chunk_turns", [2, 5, 1 << 14])
def test_repair_equals_a_plain_shortest_path(spark, chunk_turns):
    rng = random.Random(chunk_turns)
    conversations = {}
    for conv_id in [None, *range(60)]:
        roles = rng.choices(["user", "assistant", "system", "tool", "", None], [9, 9, 2, 1, 1, 1], k=rng.choice([1, 2, 7, 60]))
        conversations[conv_id] = [
            (rng.choice([i, i, i, 3, None]), role, rng.choice(["Yes.", f"Line {i}.", f"Line {i}!  ", f"cut {i}", " \n", "", None]))
            for i, role in enumerate(roles)]
    # Turns without a usable role, for which guessed costs do not settle by themselves.
    conversations[100] = [(i, "tool", f"Step {i}.") for i in range(31)]
    rows = [(c, *turn, 1) for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = dialogue.repair_reports(dialogue.repair_conversations(turns, chunk_turns)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: expected(turns) for c, turns in conversations.items()}
    assert len(found) == len(conversations)


def test_repaired_turns_in_order(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello.", 1), (1, 1, "user", "Anyone?", 1), (1, 2, "assistant", "", 1)], SCHEMA)
    found = [tuple(r)[1:] for r in dialogue.repair_conversations(turns).collect()]
    assert found == [(0, "K", None, "user", "user", "Hello."), (1, "R", None, "user", "assistant", "Anyone?"),
                     (2, "D", "blank", "assistant", None, None)]


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello.", 1)], SCHEMA)
    found = corpus.repaired_conversations(turns.limit(0), turns).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
