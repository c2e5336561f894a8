import hashlib
import itertools
import random
import re

import pytest

from shelfmark.llm.conversation_repair import repair_report, repaired_pieces, turn_symbol
from shelfmark.llm.turn_grammar import CLOSING, START, TURNS, TurnGrammar, apply_edits, last_state

SCHEMA = "conv_id long, turn long, role string, text string, piece string"
ORDER = r"(s?(ua)+)?"


def cheapest(turns):
    """(cost, edits) by trying all edits up to the cost found."""
    found = []

    def go(i, roles, cost, edits):
        if found and cost > found[0][0]:
            return
        if i == len(turns):
            if re.fullmatch(ORDER, roles):
                found[:] = [min([*found, (cost, edits)])]
        else:
            turn = turns[i]
            go(i + 1, roles, cost + 3, edits + "D")
            if turn not in "bd":
                for role, price, edit in ((turn.lower(), 0, "K"), ("u", 2, "R"), ("a", 2, "R")):
                    go(i + 1, roles + role, cost + price + turn.isupper(), edits + edit)
        if len(roles) < len(turns) + 3:
            for role in "ua":
                if re.fullmatch("(s?(ua)*u?)?", roles + role):
                    go(i, roles + role, cost + 2, edits + "I")

    go(0, "", 0, "")
    return found[0]


@pytest.mark.parametrize("pairs", [[], ["ua", "\ue000\ue000", "\ue001\ue001", "ub", "aa", "\ue000u"]])
def test_cheapest_edits_equal_a_search_of_all(pairs):
    grammar = TurnGrammar([(chr(0xE000 + i), p) for i, p in enumerate(pairs)])
    draw = random.Random(5)
    longer = ("".join(draw.choices(TURNS if n < 5 else "uauaubaUsd", k=n)) for n in (3, 4, 5, 6) for _ in range(60))
    for turns in itertools.chain(TURNS, map("".join, itertools.product(TURNS, repeat=2)), longer):
        cost, end = last_state(grammar.matrix(turns))
        assert (cost, grammar.edits(turns, START, end) + "I" * CLOSING[end]) == cheapest(turns)


def conversations():
    """Made-up chat turns, with gaps, repeats, blanks, odd roles and one long conversation."""
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", None, "Yes.", "ü" * 10_000 + "."]
    rows = [(c, draw.choice([None, *range(12)]), draw.choice(["system", "user", "assistant", "assistant", "user", "tool", "", None]),
             draw.choice(texts), "clash") for c in range(12) for _ in range(draw.randrange(1, 9))]
    rows += [(50, t, "user" if t % 2 == 0 else "assistant", f"{t}." if t % 5 else "Yes.", "") for t in range(200)]
    return rows + [(None, None, None, None, None), (None, 1, "user", "Hello.", "")] + rows[:3]


def expected(rows):
    out, grammar = {}, TurnGrammar([])
    for conv in {r[0] for r in rows}:
        turns = sorted(((t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv),
                       key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
        symbols = "".join(turn_symbol(r, x, (r, x) in [t[1:] for t in turns[:i]]) for i, (_, r, x) in enumerate(turns))
        cost, end = last_state(grammar.matrix(symbols))
        edits = grammar.edits(symbols, START, end) + "I" * CLOSING[end]
        left = apply_edits(edits, [t[1:] for t in turns])
        assert re.fullmatch(ORDER, "".join(r[0] for r, _ in left))
        numbers = {t for t, _, _ in turns if t is not None}
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, symbols.count("b"), symbols.count("d"),
                     sum(c.isupper() for c in symbols),
                     sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, edits,
                     hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest())
    return out


@pytest.mark.parametrize("piece_turns", [3, 4096])
def test_report_equals_plain_python(spark, piece_turns):
    rows = conversations()
    report = repair_report(repaired_pieces(spark.createDataFrame(rows, SCHEMA).repartition(3), piece_turns)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in report} == expected(rows) and len(report) == len({r[0] for r in rows})


def test_no_rows(spark):
    assert repair_report(repaired_pieces(spark.createDataFrame([], SCHEMA))).count() == 0
