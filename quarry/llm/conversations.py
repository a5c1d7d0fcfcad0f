"""Repair of conversations: the cheapest edits that restore the order of roles.

A whole conversation is an optional system turn, then user and assistant turns
in alternation, or nothing.  Each turn becomes a letter for its role and fault.
Pairs of neighbouring letters that are frequent in the corpus become rules of a
shared grammar (Re-Pair), and every rule gets one transfer table: the cheapest
way from each state of the expected order to each other one across all turns
the rule stands for.  Tables are built bottom-up from those of the rule's two
parts, so wording that many conversations share is solved once.  How a rule's
edits are made up of its parts' edits is kept as references, and read out only
for the path a conversation takes.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections import Counter
from itertools import groupby, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quarry.session import work_root

WHITE = "".join(map(chr, [32, *range(9, 14)]))
ROLES, FAULTS = "sua?", ("", "blank", "duplicate", "truncated")
#: One letter per role initial (any other is "?") and fault.
LETTERS = {(r, f): chr(ord("A") + i) for i, (r, f) in enumerate(product(ROLES, FAULTS))}

#: What may follow: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: A pair becomes a rule if it makes up this share of all neighbouring pairs, and rules are
#: sought while a pass covers the second share.  Both decide how many tables are shared, not
#: what they hold.
RULE_SHARE, PASS_SHARE = 1 / 1000, 1 / 10
#: Distinct sequences that one task counts at least.
TASK_SEQUENCES = 10_000
#: Bytes of one conversation held in memory while its edits are not known yet; more goes to a file of the task.
HELD_BYTES = 1 << 24


class Way(NamedTuple):
    """The best edits from one state to another: their cost, their place in ASCII order among
    those from the same state, and the edits: text, or the two ways they consist of."""
    cost: int
    place: int
    edits: str | tuple[Way, Way]


Table = dict[tuple[int, int], Way]


def best_ways(options: dict[int, list[tuple]]) -> dict[int, Way]:
    """The best option ``(cost, order, edits)`` for each state reached, with places by order.

    Edits end with one for a turn, never with an insertion, and states follow
    from edits.  So no two edits from one state are equal or begin with each
    other, and their order stays whatever follows.
    """
    best = {state: min(ways, key=lambda w: w[:2]) for state, ways in options.items() if ways}
    order = sorted(best, key=lambda state: best[state][1])
    return {state: Way(best[state][0], order.index(state), best[state][2]) for state in best}


def insertions(state: int) -> list[tuple[int, str]]:
    """States reached by no, one or two inserted turns; more only lead back."""
    reached = [(state, "")]
    while len(reached) < 3:
        at, edits = reached[-1]
        reached.append((FOLLOWS[at, "a" if at == USER else "u"], edits + "I"))
    return reached


def turn_table(role: str, fault: str) -> Table:
    """Ways across one turn, insertions before it included."""
    table = {}
    for start in STATES:
        options = {state: [] for state in STATES}
        for at, before in insertions(start):
            cost = INSERT * len(before)
            options[at].append((cost + DELETE, before + "D", before + "D"))
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                if (at, role) in FOLLOWS:
                    options[FOLLOWS[at, role]].append((cost + KEEP + extra, before + "K", before + "K"))
                new = "a" if at == USER else "u"
                options[FOLLOWS[at, new]].append((cost + REROLE + extra, before + "R", before + "R"))
        table |= {(start, end): way for end, way in best_ways(options).items()}
    return table


def joined(left: Table, right: Table) -> Table:
    """Ways across two neighbouring parts: the min-plus product of their tables."""
    table = {}
    for start in STATES:
        options = {state: [] for state in STATES}
        for middle, end in product(STATES, STATES):
            a, b = left.get((start, middle)), right.get((middle, end))
            if a and b:
                options[end].append((a.cost + b.cost, (a.place, b.place), (a, b)))
        table |= {(start, end): way for end, way in best_ways(options).items()}
    return table


def spelled(way: Way) -> str:
    """The edits of a way, read out from left to right."""
    out, waiting = [], [way.edits]
    while waiting:
        edits = waiting.pop()
        if isinstance(edits, str):
            out.append(edits)
        else:
            waiting += [edits[1].edits, edits[0].edits]
    return "".join(out)


def compress(letters: str, rules: dict[str, str]) -> str:
    """Replace pairs by their rules, in the order the rules were made."""
    for rule, pair in rules.items():
        letters = letters.replace(pair, rule)
    return letters


def rule_tables(rules: dict[str, str]) -> dict[str, Table]:
    tables = {letter: turn_table(*kind) for kind, letter in LETTERS.items()}
    for rule, (left, right) in rules.items():
        tables[rule] = joined(tables[left], tables[right])
    return tables


def cheapest_edits(letters: str, rules: dict[str, str], tables: dict[str, Table]) -> tuple[int, str]:
    """Cost and edits that make a conversation whole; of equally cheap ones the first in ASCII order."""
    ways = {START: Way(0, 0, "")}
    for symbol in compress(letters, rules):
        options = {state: [] for state in STATES}
        for (middle, end), b in tables[symbol].items():
            if a := ways.get(middle):
                options[end].append((a.cost + b.cost, (a.place, b.place), (a, b)))
        ways = best_ways(options)
    ends = [(way.cost + INSERT * len(added), way.place, added, way) for state, way in ways.items()
            for at, added in insertions(state) if at in ENDS]
    cost, _, added, way = min(ends, key=lambda e: e[:3])
    return cost, spelled(way) + added


def learn_rules(sequences: DataFrame) -> dict[str, str]:
    """Rules for the frequent pairs of ``letters``, weighted by ``n``.

    Each pass counts the pairs that are left and turns the frequent ones into
    rules, the most frequent first; pairs that share a letter with an earlier
    one wait for the next pass.  The counts that reach the driver are at most the
    square of the number of letters and rules, which the shares limit.
    """
    sequences = sequences.coalesce(1 + sequences.count() // TASK_SEQUENCES)
    rules: dict[str, str] = {}
    while True:
        known = dict(rules)

        def count(batches):
            pairs = Counter()
            for batch in batches:
                for letters, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    symbols = compress(letters, known)
                    for pair in zip(symbols, symbols[1:]):
                        pairs["".join(pair)] += n
            yield pa.record_batch([pa.array(list(pairs), pa.string()), pa.array(list(pairs.values()), pa.int64())], names=["pair", "n"])

        counts = sequences.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n")).collect()
        total = sum(n for _, n in counts)
        frequent = sorted((-n, pair) for pair, n in counts if n > 1 and n >= total * RULE_SHARE)
        used, covered = set(), 0
        for n, pair in frequent:
            if not used & set(pair):
                rules[chr(0x100 + len(rules))] = pair
                used |= set(pair)
                covered -= n
        if covered <= total * PASS_SHARE:
            return rules


def with_letters(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation and put in order, with ``letter`` for role and first fault."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    core = F.rtrim("text", F.lit(WHITE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(core == "", "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    first = F.substring("role", 1, 1)
    kind = F.concat(F.when(first.isin("s", "u", "a"), first).otherwise("?"), fault)
    letters = F.create_map(*[F.lit(x) for (r, f), letter in LETTERS.items() for x in (r + f, letter)])
    return (turns.select("conv_id", F.col("turn").cast("long"), text("role"), text("text")).repartition("conv_id")
            .withColumn("seen", seen).withColumn("letter", letters[kind])
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen").drop("seen"))


def turn_stream(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


RESULT = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
          "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
KINDS = {letter: kind for kind, letter in LETTERS.items()}


def repaired_turns(audit: str, turns):
    """``role``, ``text`` of the repaired conversation."""
    state = START
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == USER else "user"
        state = FOLLOWS[state, role[0]]
        yield role, text


def repair(turns: DataFrame) -> DataFrame:
    """Find each conversation's faults and the cheapest edits that make it whole.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken by ``turn`` (nulls first), then role and text.
    A null role or text counts as one space, and turns without ``conv_id`` form
    one conversation.  A turn is blank, or a duplicate of an earlier one with
    the same role and text, or truncated if it ends without ``.``, ``!`` or ``?``.

    Edits: keep (K, cost 0), give the role user or assistant (R, 1), delete (D,
    2; blank turns and duplicates must go), insert an empty turn (I, 5);
    a truncated turn that stays adds 5.

    One row per conversation: ``conv_id``, ``gaps`` (missing turn numbers),
    the counts ``blank``, ``duplicate``, ``truncated`` and ``illegal``
    (neighbouring roles out of order), ``cost``, ``audit`` (the edits' letters)
    and ``repaired_sha256`` of the repaired lines ``role:text``.  An empty
    table gives an empty result.
    """
    work_root(turns.sparkSession)
    ordered = with_letters(turns)

    def spell(batches):
        whole = Counter()
        for _, own in groupby(turn_stream(batches), key=lambda t: t[0]):
            whole["".join(letter for _, letter in own)] += 1
            if len(whole) >= 10_000:
                yield counted(whole)
                whole.clear()
        yield counted(whole)

    def counted(whole):
        return pa.record_batch([pa.array(list(whole), pa.string()), pa.array(list(whole.values()), pa.int64())], names=["letters", "n"])

    sequences = ordered.select("conv_id", "letter").mapInArrow(spell, "letters string, n long")
    rules = learn_rules(sequences.groupBy("letters").agg(F.sum("n").alias("n")).checkpoint())

    def solve(batches):
        tables, solved, rows = rule_tables(rules), {}, []
        for conv_id, own in groupby(turn_stream(batches), key=lambda t: t[0]):
            with tempfile.SpooledTemporaryFile(HELD_BYTES) as held:
                letters, numbers, least, last = [], 0, None, None
                for _, turn, role, text, letter in own:
                    letters.append(letter)
                    if turn is not None and turn != last:
                        least, last, numbers = turn if least is None else least, turn, numbers + 1
                    for part in (role.encode(), text.encode()):
                        held.write(len(part).to_bytes(4) + part)
                held.seek(0)
                letters = "".join(letters)
                if letters not in solved:
                    if len(solved) >= 10_000:
                        solved.clear()
                    solved[letters] = cheapest_edits(letters, rules, tables)
                cost, audit = solved[letters]
                part = lambda: held.read(int.from_bytes(held.read(4))).decode()
                digest, kept = hashlib.sha256(), 0
                for kept, (role, text) in enumerate(repaired_turns(audit, ((part(), part()) for _ in letters))):
                    digest.update(f"{chr(10) * (kept > 0)}{role}:{text}".encode())
            kinds = Counter(KINDS[x][1] for x in letters)
            roles = [KINDS[x][0] for x in letters]
            rows.append((conv_id, last - least + 1 - numbers if numbers else 0, kinds["blank"], kinds["duplicate"], kinds["truncated"],
                         sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, digest.hexdigest()))
            if len(rows) >= 1000:
                yield results(rows)
                rows = []
        yield results(rows)

    def results(rows):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(RESULT), RESULT.values())], names=list(RESULT))

    return ordered.mapInArrow(solve, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string, repaired_sha256 string")
