"""Cheapest repairs against trying out every list of edits."""

import hashlib
import random
import re
from itertools import product

from quarry.llm import conversations as co

GOOD = re.compile("(s?(ua)+)?")


def plain_faults(turns):
    faults, seen = [], set()
    for role, text in turns:
        core = text.strip(co.WHITE)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """Cost, edits and turns of the best repair, by trying all."""
    choices = []
    for (role, text), fault in zip(turns, plain_faults(turns)):
        own = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            own += [(more, "K", [(role, text)]), (more + 1, "R", [("user", text)]), (more + 1, "R", [("assistant", text)])]
        choices += [[(5 * len(new), "I" * len(new), [(r, "") for r in new]) for n in range(3)
                     for new in product(("user", "assistant"), repeat=n)], own]
    choices.append(choices[0] if choices else [(0, "", [])])
    best = None
    for picked in product(*choices):
        cost, edits = sum(c for c, _, _ in picked), "".join(e for _, e, _ in picked)
        if best is None or (cost, edits) < best[:2]:
            after = [t for _, _, own in picked for t in own]
            if GOOD.fullmatch("".join((r or "?")[0] for r, _ in after)):
                best = cost, edits, after
    return best


def random_turns(rng, n):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", " "]), rng.choice(["Yes.", "No!", "so", "Why? ", "", "\t", "and"]))
            for _ in range(n)]


def learnt(sequences):
    """Rules of a small made-up corpus: the pairs of the first sequences, two levels deep."""
    rules = {}
    for _ in range(2):
        for letters in sequences:
            short = co.compress(letters, rules)
            if len(short) > 1 and short[:2] not in rules.values():
                rules[chr(0x100 + len(rules))] = short[:2]
    return rules


def letters_of(turns):
    return "".join(co.LETTERS[role[0] if role[0] in "sua" else "?", fault] for (role, _), fault in zip(turns, plain_faults(turns)))


def test_edits_match_trying_all():
    rng = random.Random(8)
    cases = [random_turns(rng, n) for n in (0, 1, 2, 3) for _ in range(40)]
    rules = learnt([letters_of(c) for c in cases])
    tables = co.rule_tables(rules)
    assert len(rules) > 20
    for turns in cases:
        cost, edits = co.cheapest_edits(letters_of(turns), rules, tables)
        want = plain_repair(turns)
        assert (cost, edits) == want[:2]
        assert list(co.repaired_turns(edits, iter(turns))) == want[2]


def test_rules_change_no_result():
    rng = random.Random(9)
    cases = [letters_of(random_turns(rng, 40)) for _ in range(60)]
    rules = learnt(cases)
    plain, shared = co.rule_tables({}), co.rule_tables(rules)
    for letters in cases:
        assert co.cheapest_edits(letters, {}, plain) == co.cheapest_edits(letters, rules, shared)


def test_repair_counts_faults_and_hashes_the_result(spark, monkeypatch):
    monkeypatch.setattr(co, "HELD_BYTES", 64)  # the longer conversations go through a file
    rng = random.Random(10)
    # Made-up turns, some without role or text, some repeated.
    convs = {c: random_turns(rng, c % 4) for c in range(1, 60)}
    convs[100] = [("user", "Hello there."), ("user", "Hello there."), ("assistant", "Yes.")]
    rows = [(c, t * 2, None if role == " " else role, text, "clash") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letter string").repartition(5)
    got = {r["conv_id"]: r for r in co.repair(df).collect()}
    assert set(got) == {c for c, turns in convs.items() if turns}
    for c, r in got.items():
        faults, initials = plain_faults(convs[c]), [role[0] for role, _ in convs[c]]
        cost, edits, after = plain_repair(convs[c])
        assert (r["cost"], r["audit"], r["gaps"]) == (cost, edits, len(faults) - 1)
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in co.FAULTS[1:]]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in after).encode()).hexdigest()


def test_ties_nulls_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, None, "user", "A."), (None, 3, "assistant", "B."), (1, 2, "user", "C."), (1, 2, "user", "C."), (1, 2, "assistant", "D."),
            (2, None, None, None)]
    got = {r["conv_id"]: r for r in co.repair(spark.createDataFrame(rows, schema)).collect()}
    assert (got[None]["audit"], got[None]["gaps"]) == ("KK", 0)
    assert (got[1]["audit"], got[1]["duplicate"], got[1]["cost"], got[1]["gaps"]) == ("RRD", 1, 4, 0)
    assert (got[2]["audit"], got[2]["blank"], got[2]["gaps"]) == ("D", 1, 0)
    assert co.repair(spark.createDataFrame([], schema)).count() == 0


def test_frequent_pairs_become_rules(spark):
    sequences = spark.createDataFrame([("EIEIEIEI", 50), ("EI", 10), ("A", 3)], "letters string, n long")
    rules = co.learn_rules(sequences)
    assert len(co.compress("EIEIEIEI", rules)) == 1 and rules["Ā"] == "EI"
    assert co.learn_rules(sequences.where("n < 5")) == {}


def test_long_conversation():
    n = 5000
    letters = co.LETTERS["u", ""] * n
    cost, edits = co.cheapest_edits(letters, {}, co.rule_tables({}))
    assert cost == n // 2 and edits == "KR" * (n // 2)
