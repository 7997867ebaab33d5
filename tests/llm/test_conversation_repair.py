"""Repairs of made-up conversations against an exhaustive search."""

import hashlib
import itertools
import random
import re

from embag.llm import conversation_repair as repair

WORD = re.compile(r"[^\x20\x09-\x0D]")


def described(rows):
    """Fault and role of each row, first fault counting; rows are (role, text)."""
    seen, found = set(), []
    for role, text in rows:
        signs = WORD.findall(text)
        found.append("blank" if not signs else "duplicate" if (role, text) in seen else "truncated" if signs[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def exhaustive(rows):
    """(cost, audit, lines) of the best repair with at most two insertions, found by trying all."""
    faults, best = described(rows), None
    for inserts in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(len(rows) + 1), k) for k in range(3)):
        steps = []
        for i, (role, text) in enumerate(rows):
            steps += [[(5, "I", r, "") for r in ("user", "assistant")]] * inserts.count(i)
            extra = 5 * (faults[i] == "truncated")
            own = [(2, "D", None, None)]
            if faults[i] not in ("blank", "duplicate"):
                own += [(extra, "K", role, text)] + [(extra + 1, "R", r, text) for r in ("user", "assistant")]
            steps.append(own)
        steps += [[(5, "I", r, "") for r in ("user", "assistant")]] * inserts.count(len(rows))
        for edits in itertools.product(*steps):
            said = [(r, t) for _, _, r, t in edits if r is not None]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in said)):
                one = (sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(f"{r}:{t}" for r, t in said))
                best = min(best or one, one)
    return best


def made_up(rng, n):
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(["Yes.", "No!", "so", " \t", "", "Well? "]))
            for _ in range(n)]


def test_repairs_equal_an_exhaustive_search(spark):
    rng = random.Random(5)
    chats = {i: made_up(rng, 1 + i % 4) for i in range(150)}
    rows = [(i, t, r, x, 7) for i, chat in chats.items() for t, (r, x) in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(4)
    plans = {r.conv_id: r for r in repair.repair_plans(turns).collect()}
    repaired = repair.repaired_turns(turns, repair.repair_plans(turns))
    digests = {r.conv_id: r.repaired_sha256 for r in repair.conversation_digests(repaired).collect()}
    for i, chat in chats.items():
        cost, audit, lines = exhaustive(chat)
        faults, initials = described(chat), [r[:1] for r, _ in chat]
        assert (plans[i].cost, plans[i].audit) == (cost, audit), chat
        assert [plans[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert plans[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert digests.get(i) == (hashlib.sha256(lines.encode()).hexdigest() if lines else None)


def test_odd_rows(spark):
    rows = [(1, None, "user", "First?"), (1, 4, "assistant", "Yes."), (1, 9, "user", "More?"), (1, 9, "assistant", "No."), (1, 9, "user", "More?"),
            (2, None, None, None), (None, 1, "user", "Lost."), (3, 5, "assistant", "Alone.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_plans(turns).collect()}
    # Equal turn numbers are ordered by role: assistant, user, user.
    assert found == {1: (4, 0, 1, 0, 2, 4, "KKRRD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "D")}
    said = repair.repaired_turns(turns, repair.repair_plans(turns)).where("conv_id = 1").orderBy("place").collect()
    assert [r.role for r in said] == ["user", "assistant"] * 2 and [r.place for r in said] == [1, 2, 3, 4]
    empty = turns.limit(0)
    assert repair.repair_plans(empty).count() == repair.repaired_turns(empty, repair.repair_plans(empty)).count() == 0


def test_a_long_conversation_is_repaired_in_order():
    assert repair.lightest_repair(bytes([4, 8] * 20_000 + [4])) == (2, "K" * 40_000 + "D")
    assert repair.lightest_repair(bytes([0, *([4, 8] * 5000)])) == (0, "K" * 10_001)
