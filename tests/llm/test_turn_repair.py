import heapq
import random

from geoweave.llm import turn_repair


def plain_repair(turns):
    """Cheapest edits by searching all of them, any number of inserted turns included."""
    follows = {"": "su", "s": "u", "a": "u", "u": "a"}
    best, heap, done = None, [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if i == len(turns) and last in ("", "a") and (best is None or audit < best[1]):
            best = cost, audit, out
        if (cost, audit, i, last) in done or len(audit) > 2 * len(turns) + 2:
            continue
        done.add((cost, audit, i, last))
        spoken = [(s, role) for s, role in (("u", "user"), ("a", "assistant")) if s in follows[last]]
        for s, role in spoken:
            heapq.heappush(heap, (cost + 3, audit + "I", i, s, (*out, (role, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                if role[:1] and role[0] in follows[last]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*out, (role, text))))
                for s, role in spoken:
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, s, (*out, (role, text))))
    return best


def test_repairs_equal_a_search_of_all_edits(monkeypatch):
    rng = random.Random(9)
    for _ in range(800):
        monkeypatch.setattr(turn_repair, "WINDOW", rng.choice([1, 2, 64]))
        roles, faults = ["user", "assistant", "user", "assistant", "system", " ", ""], [None, None, None, "blank", "duplicate", "truncated"]
        turns = [(rng.choice(roles), str(i), rng.choice(faults)) for i in range(rng.randint(0, 6))]
        repair = turn_repair.Repair()
        edits = [*repair.edits(turns)]
        kept = tuple((role, text) for letter, role, text in edits if letter != "D")
        assert (repair.cost, "".join(letter for letter, *_ in edits), kept) == plain_repair(turns)


def test_long_conversations_keep_little():
    repair, most = turn_repair.Repair(), 0
    for _ in repair.edits((("user", "assistant")[i % 2 if i % 7 else 0], "x", None) for i in range(20_000)):
        most = max(most, len(repair.turns))
    assert most <= 3 * turn_repair.WINDOW


def test_reports_of_odd_conversations(spark):
    # Made up for the test: turns that are lost, repeated, cut off, empty or without a role.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi. "), (1, 2, "assistant", "Hi. "),
        (2, 3, "user", "What is"), (2, 7, "assistant", "An answer."), (2, None, None, None),
        (3, 0, "assistant", "\t"), (None, 0, "user", "Who am I?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conversation: r for r in turn_repair.repair_reports(turns.repartition(4)).collect()}
    assert tuple(found[1])[1:8] == (0, 0, 1, 0, 1, 4, "KKKD")
    assert tuple(found[2])[1:8] == (3, 1, 0, 1, 1, 7, "DKK")
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 3, "KI")
    steps = turn_repair.repaired_turns(turns).where("conversation is null").orderBy("step").collect()
    assert [tuple(r)[1:] for r in steps] == [(0, "K", "user", "Who am I?"), (1, "I", "assistant", "")]
    assert turn_repair.repair_reports(turns.limit(0)).count() == 0
