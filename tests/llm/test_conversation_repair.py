"""Conversation repair against a search that keeps every best string; all turns are made up for the tests."""

import itertools
import random
import re

from tabflow.llm.conversation_repair import plan, repair_conversations


def best_repair(codes):
    """Cost, letters and role initials of the best repair: every state keeps its whole best string."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        best = dict(best)
        for _ in range(3):
            for last, (cost, audit, roles) in list(best.items()):
                new = next(c for c in follows[last] if c != "s")
                way = (cost + 3, audit + "I", roles + new)
                best[new] = min(best.get(new, way), way)
        return best

    best = {"": (0, "", "")}
    for initial, fault in codes:
        found = {}
        for last, (cost, audit, roles) in [*best.items(), *with_inserts(best).items()]:
            ways = [(last, 4, "D", "")]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                ways += [(c, extra, "K", c) for c in follows[last] if c == initial]
                ways += [(c, extra + 3, "R", c) for c in follows[last] if c != "s"]
            for end, price, letter, role in ways:
                way = (cost + price, audit + letter, roles + role)
                found[end] = min(found.get(end, way), way)
        best = found
    ends = [way for last, way in [*best.items(), *with_inserts(best).items()] if last in ("", "a")]
    return min(ends)


def all_repairs(codes):
    """The best of all letter strings with up to two inserts between rows, tried one by one."""
    found = []
    gaps = ["", "I", "II"]
    for letters in itertools.product("DKR", repeat=len(codes)):
        for inserts in itertools.product(gaps, repeat=len(codes) + 1):
            cost, states = 0, {""}
            audit = "".join(i + x for i, x in zip(inserts, letters)) + inserts[-1]
            row = 0
            for x in audit:
                if x == "I":
                    cost, states = cost + 3, {s + c for s in states for c in "ua"}
                    continue
                initial, fault = codes[row]
                row += 1
                if x == "D":
                    cost += 4
                    continue
                if fault in "bd":
                    break
                cost += 3 * (fault == "t") + 3 * (x == "R")
                states = {s + c for s in states for c in (initial if x == "K" else "ua")}
            else:
                if any(re.fullmatch("(s?(ua)+)?", s) for s in states):
                    found.append((cost, audit))
    return min(found)


def test_plan_is_the_cheapest_and_first_in_ascii():
    kinds = ["".join(k) for k in itertools.product("suax", "-bt")]
    for n in range(4):
        for codes in itertools.product(kinds, repeat=n) if n < 3 else random.Random(1).sample(list(itertools.product(kinds, repeat=3)), 60):
            got = plan("".join(codes))
            assert (got["cost"], got["audit"]) == best_repair(codes)[:2] == all_repairs(codes), codes


def test_long_conversations_equal_the_full_search():
    rng = random.Random(2)
    for n in (5, 8, 13, 40, 400):
        for _ in range(60 if n < 50 else 5):
            codes = [rng.choice("suax" if rng.random() < 0.2 else "ua") + rng.choice("---tbd") for _ in range(n)]
            got = plan("".join(codes))
            assert (got["cost"], got["audit"]) == best_repair(codes)[:2]
            roles = "".join((t["role"] or codes[t["row"]])[0] for t in got["turns"])
            assert re.fullmatch("(s?(ua)+)?", roles)


def test_rows_to_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."), (1, 5, "user", "And then"),
        (2, 3, "assistant", "Hello."), (2, None, "user", " \t\n"), (3, 1, None, "x."), (3, 1, "user", None), (4, None, "user", "Only this."),
        (5, 1, "user", "Cut off"), (5, 1, "user", "Cut off"), (5, 2, "assistant", "Yes."),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, gaps string").repartition(4)
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.audit, one.cost) == ("KKKDD", 8)
    assert [tuple(t) for t in one.repaired] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]
    assert (got[2].blank, got[2].audit, got[2].cost, got[2].gaps) == (1, "DIK", 7, 0)
    assert [tuple(t) for t in got[2].repaired] == [("user", ""), ("assistant", "Hello.")]
    assert (got[3].blank, got[3].audit) == (1, "DD") and got[3].repaired == []
    assert (got[4].audit, got[4].gaps, [tuple(t) for t in got[4].repaired]) == ("KI", 0, [("user", "Only this."), ("assistant", "")])
    assert (got[5].duplicate, got[5].truncated, got[5].audit) == (1, 1, "KDK")  # the first of equal rows is the original
    assert repair_conversations(df.limit(0)).collect() == []
