import hashlib
import random
import time
from functools import lru_cache

from marquee.llm.conversations import cheapest_edits, conversation_faults, repaired_conversations, repaired_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def best_by_hand(turns):
    """Least cost, then least letters, over all ways to reach an accepted sequence of roles."""
    @lru_cache(None)
    def best(at, roles, inserts):
        options = [(0, "")] if at == len(turns) and roles in ("", "ua") else []
        for role in "sua":
            after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "ua"}, "ua": {"u": "u"}}[roles].get(role)
            if after is None:
                continue
            if role != "s" and inserts < 3:
                options.append((5, "I", best(at, after, inserts + 1)))
            if at < len(turns) and turns[at] != "x":
                left = 5 * turns[at].isupper()
                if turns[at].lower() == role:
                    options.append((left, "K", best(at + 1, after, 0)))
                if role != "s":
                    options.append((left + 1, "R", best(at + 1, after, 0)))
        if at < len(turns):
            options.append((2, "D", best(at + 1, roles, 0)))
        return min(((o[0] + o[2][0], o[1] + o[2][1]) if len(o) == 3 else o for o in options), default=(10 ** 9, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first_by_letters():
    rng = random.Random(3)
    assert cheapest_edits("") == (0, "") and cheapest_edits("sua") == (0, "KKK")
    for _ in range(4000):
        turns = "".join(rng.choices("suaoxSUAO", [2, 6, 6, 1, 1, .3, 1, 1, .3], k=rng.randrange(9)))
        assert cheapest_edits(turns) == best_by_hand(turns), turns


def test_long_conversations_take_linear_time():
    rng = random.Random(4)
    turns = "".join(rng.choices("suaxUA", [3, 9, 9, 1, 1, 1], k=100_000))
    begin = time.process_time()
    cost, audit = cheapest_edits(turns)
    assert time.process_time() - begin < 20 and len(audit.replace("I", "")) == len(turns)
    assert cost == audit.count("D") * 2 + audit.count("R") + audit.count("I") * 5 + 5 * sum(
        t.isupper() and e != "D" for t, e in zip(turns, audit.replace("I", "")))


def test_conversations_are_judged_and_repaired(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, 5, "user", "Hello!"), (2, 5, "user", "Hello!"), (2, 8, "assistant", " \t"), (2, 9, "assistant", "Hi. "),
            (3, None, "user", "One."), (3, 1, None, "Two."), (4, 1, "user", None), (None, 1, "user", "Whose?"),
            (None, 2, "assistant", "Nobody's."), (5, 1, "user", "it breaks"), (5, 2, "user", "And?")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4)
    faults = conversation_faults(turns)
    got = {r.conv_id: tuple(r)[1:] for r in faults.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 4, "KDDK"), 3: (0, 0, 0, 0, 1, 1, "KR"),
                   4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 1, 1, 4, "DD")}
    left = {}
    for r in sorted(repaired_conversations(turns, faults).collect(), key=lambda r: (str(r.conv_id), r.turn)):
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert left == {1: ["system:Be brief.", "user:Why?", "assistant:So."], 2: ["user:Hello!", "assistant:Hi. "],
                    3: ["user:One.", "assistant:Two."], None: ["user:Whose?", "assistant:Nobody's."]}
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(turns, faults).collect()}
    assert digests == {i: hashlib.sha256("\n".join(left.get(i, [])).encode()).hexdigest() for i in got}


def test_inserted_turns_are_written(spark):
    turns = spark.createDataFrame([(1, i, r, f"Text {i}.", None) for i, r in enumerate(["user"])], SCHEMA)
    faults = conversation_faults(turns).selectExpr("conv_id", "'IIKI' AS audit")
    got = repaired_conversations(turns, faults).orderBy("turn").collect()
    assert [(r.role, r.text) for r in got] == [("user", ""), ("assistant", ""), ("user", "Text 0."), ("assistant", "")]


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    faults = conversation_faults(turns)
    assert faults.count() == 0 and repaired_conversations(turns, faults).count() == 0
