"""Regular expressions compiled together into minimal byte automata.

Patterns are parsed into nondeterministic automata over bytes, turned
deterministic by subset construction and minimised by refining blocks of states.
A combined automaton follows any number of patterns at once with one table step
for each byte.

Supported: literals, escapes (``\\\\x20``, ``\\\\.``), classes, groups, ``(?i:...)`` for
ASCII letters in either case, ``|``, ``?``, ``*``, ``+`` and ``{m,n}``.
"""

from __future__ import annotations

from collections.abc import Sequence

# A parsed pattern is nested tuples: ("set", bytes), ("cat", parts), ("or", parts),
# ("repeat", part, least, most or None).


class _Parser:
    def __init__(self, pattern: str):
        self.text, self.at, self.fold = pattern, 0, False

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self, expected: str = "") -> str:
        char = self.peek()
        if not char or (expected and char != expected):
            raise ValueError(f"expected {expected or 'more'} at {self.at} in {self.text!r}")
        self.at += 1
        return char

    def alternatives(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("or", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                part = ("repeat", part, *self.counts())
            parts.append(part)
        return ("cat", parts)

    def counts(self) -> tuple[int, int | None]:
        sign = self.take()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        end = self.text.index("}", self.at)
        least, comma, most = self.text[self.at : end].partition(",")
        self.at = end + 1
        return int(least), int(most) if most else None if comma else int(least)

    def atom(self) -> tuple:
        char = self.take()
        if char == "(":
            outer = self.fold
            if self.text.startswith("?i:", self.at):
                self.at, self.fold = self.at + 3, True
            inner = self.alternatives()
            self.take(")")
            self.fold = outer
            return inner
        if char == "[":
            chosen: set[int] = set()
            while self.peek() != "]":
                first = last = self.byte(self.take())
                if self.peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                    self.take()
                    last = self.byte(self.take())
                chosen.update(range(first, last + 1))
            self.take("]")
            return self.folded(chosen)
        return self.folded({self.byte(char)})

    def byte(self, char: str) -> int:
        if char == "\\":
            char = self.take()
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(char)

    def folded(self, chosen: set[int]) -> tuple:
        if self.fold:
            chosen = {ord(c) for b in chosen for c in (chr(b).lower(), chr(b).upper())}
        return ("set", frozenset(chosen))


def parse(pattern: str) -> tuple:
    parser = _Parser(pattern)
    tree = parser.alternatives()
    if parser.peek():
        raise ValueError(f"unmatched ) in {pattern!r}")
    return tree


def reverse(tree: tuple) -> tuple:
    """The pattern that matches the same strings read backwards."""
    kind, inner, *rest = tree
    if kind == "set":
        return tree
    if kind == "repeat":
        return (kind, reverse(inner), *rest)
    parts = [reverse(part) for part in inner]
    return (kind, parts[::-1] if kind == "cat" else parts)


class _Nfa:
    """Moves on byte sets and empty moves between numbered states."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Add a pattern after ``start``; the state reached at its end."""
        kind, inner, *rest = tree
        if kind == "set":
            end = self.state()
            self.moves[start].append((inner, end))
            return end
        if kind == "cat":
            for part in inner:
                start = self.add(part, start)
            return start
        end = self.state()
        if kind == "or":
            for part in inner:
                self.empty[self.add(part, start)].append(end)
            return end
        least, most = rest
        for _ in range(least):
            start = self.add(inner, start)
        if most is None:
            loop = self.state()
            self.empty[start].append(loop)
            self.empty[self.add(inner, loop)].append(loop)
            self.empty[loop].append(end)
            return end
        self.empty[start].append(end)
        for _ in range(most - least):
            start = self.add(inner, start)
            self.empty[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for other in self.empty[todo.pop()]:
                if other not in states:
                    states.add(other)
                    todo.append(other)
        return frozenset(states)


def _subsets(nfa: _Nfa, start: int, ends: Sequence[int], anywhere: bool):
    """Deterministic moves per byte and, for each state, the patterns it ends."""
    first = nfa.closure({start})
    number, todo, table, accepts = {first: 0}, [first], [], []
    for states in todo:
        accepts.append(tuple(k for k, end in enumerate(ends) if end in states))
        reached: list[set[int]] = [set() for _ in range(256)]
        for state in states:
            for chosen, target in nfa.moves[state]:
                for byte in chosen:
                    reached[byte].add(target)
        row, seen = [], {}
        for targets in reached:
            key = frozenset(targets)
            if key not in seen:
                found = nfa.closure(targets | ({start} if anywhere else set()))
                if found not in number:
                    number[found] = len(todo)
                    todo.append(found)
                seen[key] = number[found]
            row.append(seen[key])
        table.append(row)
    return table, accepts


def _minimise(table: list[list[int]], accepts: list[tuple[int, ...]]):
    """Merge states that no continuation tells apart; state 0 stays first."""
    block = _number(accepts)
    while True:
        finer = _number([(block[s], *(block[t] for t in row)) for s, row in enumerate(table)])
        if max(finer) == max(block):
            break
        block = finer
    kept = {b: s for s, b in reversed(list(enumerate(block)))}
    return [[block[t] for t in table[kept[b]]] for b in sorted(kept)], [accepts[kept[b]] for b in sorted(kept)]


def _number(keys: list) -> list[int]:
    numbers: dict = {}
    return [numbers.setdefault(key, len(numbers)) for key in keys]


def compile_rows(trees: Sequence[tuple], anywhere: bool) -> list:
    """The start row of a minimal automaton for all patterns together.

    A row is a list: entry ``byte`` is the next row, entry 256 the numbers of the
    patterns that end here. ``anywhere`` lets a match begin at every byte.
    """
    nfa = _Nfa()
    start = nfa.state()
    ends = [nfa.add(tree, start) for tree in trees]
    table, accepts = _minimise(*_subsets(nfa, start, ends, anywhere))
    rows: list[list] = [[] for _ in table]
    for row, moves, ended in zip(rows, table, accepts, strict=True):
        row.extend([rows[t] for t in moves])
        row.append(ended)
    return rows[0]
