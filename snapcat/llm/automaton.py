"""Regular expressions compiled into deterministic automata over bytes.

Supported: literals, ``[...]`` classes with ranges, groups, ``(?i:...)`` for letters in either case, ``|``, ``?``, ``*``,
``+``, ``{m}``, ``{m,}`` and ``\\xNN`` or escaped characters.  Classes cannot be negated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: A byte that no UTF-8 text has, so no expression matches it.
SEPARATOR = 0xFF


@dataclass
class _Part:
    """Positions of an expression where a match can begin and end, and whether it matches nothing."""

    first: set[int]
    last: set[int]
    empty: bool


@dataclass
class Positions:
    """One expression as numbered byte sets, with the positions that may follow each other."""

    members: list[frozenset[int]] = field(default_factory=list)
    follow: list[set[int]] = field(default_factory=list)
    first: set[int] = field(default_factory=set)
    last: set[int] = field(default_factory=set)


class _Reader:
    """Recursive descent over the pattern; a repeated part is read again for each copy."""

    def __init__(self, pattern: str):
        self.text, self.at, self.fold, self.out = pattern, 0, False, Positions()
        whole = self.either()
        if self.at != len(pattern) or whole.empty:
            raise ValueError(f"not supported, or matches the empty text: {pattern}")
        self.out.first, self.out.last = whole.first, whole.last

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def either(self) -> _Part:
        out = self.sequence()
        while self.peek() == "|":
            self.at += 1
            other = self.sequence()
            out = _Part(out.first | other.first, out.last | other.last, out.empty or other.empty)
        return out

    def sequence(self) -> _Part:
        out = _Part(set(), set(), True)
        while self.peek() not in ("", "|", ")"):
            out = self.then(out, self.repeated())
        return out

    def then(self, a: _Part, b: _Part) -> _Part:
        for p in a.last:
            self.out.follow[p] |= b.first
        return _Part(a.first | b.first if a.empty else a.first, a.last | b.last if b.empty else b.last,
                     a.empty and b.empty)

    def repeated(self) -> _Part:
        begin = self.at
        part = self.single()
        sign = self.peek()
        if sign == "{":
            end = self.text.index("}", self.at)
            least, comma, most = self.text[self.at + 1:end].partition(",")
            if most or int(least) < 1:
                raise ValueError(f"not supported: {self.text[self.at:end + 1]}")
            for _ in range(int(least) - 1):
                self.at = begin
                copy = self.single()
                part, last = self.then(part, copy), copy
                if comma and _ == int(least) - 2:
                    self.then(last, last)
            if comma and int(least) == 1:
                self.then(part, part)
            self.at = end + 1
        elif sign and sign in "?*+":
            self.at += 1
            if sign in "*+":
                self.then(part, part)
            part = _Part(part.first, part.last, part.empty or sign in "?*")
        return part

    def single(self) -> _Part:
        if self.peek() == "(":
            fold, self.at = self.fold, self.at + 1
            if self.text.startswith("?i:", self.at):
                self.fold, self.at = True, self.at + 3
            part = self.either()
            if self.peek() != ")":
                raise ValueError(f"a group is not closed: {self.text}")
            self.fold, self.at = fold, self.at + 1
            return part
        if self.peek() == "[":
            self.at += 1
            found: set[int] = set()
            while self.peek() != "]":
                low = self.character()
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.at += 1
                    found |= set(range(low, self.character() + 1))
                else:
                    found.add(low)
            self.at += 1
        else:
            found = {self.character()}
        if self.fold:
            found |= {ord(chr(c).swapcase()) for c in found if chr(c).isalpha()}
        self.out.members.append(frozenset(found))
        self.out.follow.append(set())
        at = {len(self.out.members) - 1}
        return _Part(at, set(at), False)

    def character(self) -> int:
        c = self.text[self.at]
        self.at += 1
        if c == "\\":
            c = self.text[self.at]
            self.at += 1
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        if ord(c) > 127:
            raise ValueError(f"only ASCII is supported: {self.text}")
        return ord(c)


def positions(pattern: str) -> Positions:
    return _Reader(pattern).out


@dataclass(frozen=True)
class Automaton:
    """Transition arrays: the next state for a state and a byte's class, and what each state accepts (a bit per rule).

    State 0 is the start.  States that accept something come last, from ``accepting`` on.
    """

    byte_class: np.ndarray
    classes: int
    next_state: np.ndarray
    accepts: np.ndarray
    accepting: int

    @property
    def resets(self) -> np.ndarray:
        """For each byte, whether it leads to the start from every state, so that a scan can begin after it."""
        table = self.next_state.reshape(-1, self.classes)
        return (table == 0).all(axis=0)[self.byte_class]


def compile_rules(rules: list[Positions], backward: bool, anywhere: bool) -> Automaton:
    """One minimal automaton for all rules by subset construction and partition refinement.

    ``backward`` reads the text from its end; ``anywhere`` lets a match begin at every byte.
    """
    members, follow, begin, accept = [], [], set(), {}
    for number, rule in enumerate(rules):
        base = len(members)
        members += rule.members
        arcs = [set() for _ in rule.members]
        for p, after in enumerate(rule.follow):
            for q in after:
                (arcs[q] if backward else arcs[p]).add((p if backward else q) + base)
        follow += arcs
        begin |= {p + base for p in (rule.last if backward else rule.first)}
        for p in rule.first if backward else rule.last:
            accept[p + base] = 1 << number
    kinds: dict[tuple, int] = {}
    byte_class = np.array([kinds.setdefault(tuple(p for p, m in enumerate(members) if b in m), len(kinds))
                           for b in range(256)])
    holds = [frozenset(k) for k in kinds]

    start: frozenset[int] = frozenset([-1])
    number, todo, table = {start: 0}, [start], []
    while len(table) < len(todo):
        state = todo[len(table)]
        ahead = set(begin) if anywhere or state == start else set()
        for p in state - {-1}:
            ahead |= follow[p]
        row = []
        for held in holds:
            reached = frozenset(ahead & held) or (start if anywhere else frozenset())
            if reached not in number:
                number[reached] = len(number)
                todo.append(reached)
            row.append(number[reached])
        table.append(row)
    arcs, accepts = np.array(table), np.array([sum({accept.get(p, 0) for p in s}) for s in todo])

    _, block = np.unique(accepts, return_inverse=True)
    while True:  # states stay together while they accept the same and lead to the same blocks
        _, finer = np.unique(np.column_stack((block, block[arcs])), axis=0, return_inverse=True)
        if finer.max() == block.max():
            break
        block = finer
    _, one = np.unique(block, return_index=True)
    rank = np.lexsort((one != one[block[0]], accepts[one] > 0))  # the start first, accepting states last
    place = np.argsort(rank)
    one = one[rank]
    return Automaton(byte_class.astype(np.uint8), len(holds), place[block[arcs[one]]].ravel().astype(np.int32),
                     accepts[one], int((accepts[one] == 0).sum()))


def scan_backward(automaton: Automaton, data: np.ndarray, lanes: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Read bytes from the end to the front; returns where the automaton accepts, in order, and what.

    The bytes are cut after bytes that reset the automaton, and the pieces are read side by side, one byte of each
    at a step.  The result is that of one pass over all bytes.
    """
    resets = np.flatnonzero(automaton.resets[data])
    cuts = np.searchsorted(resets, np.linspace(0, len(data), lanes, endpoint=False)[1:])
    low = np.unique(np.concatenate(([0], resets[cuts[cuts < len(resets)]])))
    high = np.append(low[1:], len(data))
    order = np.argsort(low - high, kind="stable")
    low, high = low[order], high[order]
    length = high - low
    active = np.searchsorted(-length, -np.arange(int(length[0]) if len(data) else 0), "left")
    symbol = automaton.byte_class[data].astype(np.int32)
    state = np.zeros(len(low), np.int32)
    at, what = [], []
    for step, n in enumerate(active.tolist()):
        here = high[:n] - 1 - step
        state[:n] = automaton.next_state[state[:n] * automaton.classes + symbol[here]]
        hit = np.flatnonzero(state[:n] >= automaton.accepting)
        if len(hit):
            at.append(here[hit])
            what.append(automaton.accepts[state[hit]])
    if not at:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, kind = np.concatenate(at), np.concatenate(what)
    order = np.argsort(place)
    return place[order], kind[order]


def longest_match(automaton: Automaton, data: memoryview, start: int) -> int:
    """End of the longest match that begins at ``start``, or ``start`` if there is none."""
    state, end, size = 0, start, automaton.classes
    table, symbol, dead = automaton.next_state, automaton.byte_class, _dead(automaton)
    for at in range(start, len(data)):
        state = table[state * size + symbol[data[at]]]
        if state == dead:
            break
        if state >= automaton.accepting:
            end = at + 1
    return end


def _dead(automaton: Automaton) -> int:
    """State from which nothing can match, which the separator leads to from the start."""
    return int(automaton.next_state[automaton.byte_class[SEPARATOR]])
