"""The cheapest repair of a sequence of conversation turns, over a grammar that many sequences share.

A turn is one character: ``b`` or ``d`` must be deleted (blank, duplicate); ``s``, ``u``, ``a`` and ``o``
are a system, user, assistant or other turn, in capitals if its text is cut off. Repaired
turns read ``(s?(ua)+)?``. Edits are K (keep, 0), R (give the role that is due, 2), D (delete, 3)
and I (insert an empty turn, 2); a cut-off turn that stays adds 1. Of equally cheap repairs the one
whose letters sort first is taken.

Each symbol has a min-plus transfer matrix: the least cost from each state to each other. A symbol
is a turn or a grammar rule, which stands for two symbols and gets its matrix by one product. The
product also notes the state between the two, so that a rule's edits are a rope: they are spelled out
from its parts only where a sequence needs them. Two ways from one state never share all their
letters, so a rank of each state's ways is enough to compare the letters of longer ones.
"""

from __future__ import annotations

from functools import lru_cache

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FAR = 1 << 60
TURNS = "bdsuaoSUAO"
#: The state that a role leads to from each state, and the state of the role that is due there.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Turns to insert at the end of a sequence, by its last state.
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


def _ranked(row: list[tuple]) -> list[int]:
    order = sorted(STATES, key=lambda j: row[j])
    return [order.index(j) for j in STATES]


def _turn_matrix(turn: str) -> tuple[list, list, list]:
    """(costs, ranks, letters) of one turn, with the turns inserted before it."""
    best = [[(FAR, "~")] * 4 for _ in STATES]
    for i in STATES:
        state = i
        for inserted in range(3):
            ways = [(state, 3, "D")]
            if turn not in "bd":
                kept = FOLLOWS.get((state, turn.lower()))
                ways += [(DUE[state], 2 + turn.isupper(), "R")] + ([] if kept is None else [(kept, turn.isupper(), "K")])
            for j, cost, letter in ways:
                best[i][j] = min(best[i][j], (2 * inserted + cost, "I" * inserted + letter))
            state = DUE[state]
    return ([[c for c, _ in row] for row in best], [_ranked([w for _, w in row]) for row in best],
            [[w for _, w in row] for row in best])


def joined(left: tuple, right: tuple) -> tuple[list, list, list]:
    """(costs, ranks, states between) of two matrices one after the other."""
    costs, ranks, between = [], [], []
    for i in STATES:
        ways = [min((left[0][i][k] + right[0][k][j], left[1][i][k], k) for k in STATES) for j in STATES]
        costs.append([min(c, FAR) for c, _, _ in ways])
        between.append([k for _, _, k in ways])
        ranks.append(_ranked([(c >= FAR, rank, right[1][k][j]) for j, (c, rank, k) in enumerate(ways)]))
    return costs, ranks, between


def last_state(matrix: tuple, start: int = START) -> tuple[int, int]:
    """(cost, last state) of the best way to a complete conversation, with the turns to insert at its end."""
    cost, _, state = min((matrix[0][start][j] + 2 * CLOSING[j], matrix[1][start][j], j) for j in STATES)
    return cost, state


class TurnGrammar:
    """Matrices of all turns and of ``rules``: (symbol, pair of symbols), each pair known before its rule."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = dict(rules)
        self.matrices = {t: _turn_matrix(t) for t in TURNS}
        for symbol, pair in rules:
            self.matrices[symbol] = joined(self.matrices[pair[0]], self.matrices[pair[1]])
        self.letters = lru_cache(1 << 16)(self._letters)
        self.matrix = lru_cache(1 << 14)(self._matrix)
        self.edits = lru_cache(1 << 14)(self._edits)

    def __reduce__(self):
        return TurnGrammar, (list(self.rules.items()),)

    def compressed(self, turns: str) -> str:
        for symbol, pair in self.rules.items():
            turns = turns.replace(pair, symbol)
        return turns

    def _letters(self, symbol: str, start: int, end: int) -> str:
        if symbol in TURNS:
            return self.matrices[symbol][2][start][end]
        between = self.matrices[symbol][2][start][end]
        left, right = self.rules[symbol]
        return self.letters(left, start, between) + self.letters(right, between, end)

    def _matrix(self, turns: str) -> tuple:
        """The matrix of at least one turn."""
        first, *rest = self.compressed(turns)
        whole = self.matrices[first]
        for symbol in rest:
            whole = joined(whole, self.matrices[symbol])
        return whole

    def _edits(self, turns: str, start: int, end: int) -> str:
        """The letters of the best way over ``turns`` from one state to another."""
        symbols = self.compressed(turns)
        whole, between = self.matrices[symbols[0]], []
        for symbol in symbols[1:]:
            whole = joined(whole, self.matrices[symbol])
            between.append(whole[2])
        letters = []
        for i in range(len(symbols) - 1, 0, -1):
            middle = between[i - 1][start][end]
            letters.append(self.letters(symbols[i], middle, end))
            end = middle
        return self.letters(symbols[0], start, end) + "".join(reversed(letters))


def apply_edits(edits: str, turns: list[tuple[str, str]], state: int = START) -> list[tuple[str, str]]:
    """The (role, text) turns that are left; ``state`` is that of the turns before."""
    out, rest = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = FOLLOWS[state, role[0]] if edit == "K" else DUE[state]
        out.append((role if edit == "K" else ("user" if state == USER else "assistant"), text))
    return out
