"""Regular expressions joined into one minimal deterministic automaton over bytes.

The automaton reads text backwards, so that one pass over the bytes marks every position where a
match of some rule starts, for all rules at once. Transitions are one flat array.
"""

from __future__ import annotations

from collections.abc import Iterator
from re import _constants as C
from re import _parser

import numpy as np

#: Fewer texts than this are cheaper to step through one at a time.
FEW_LANES = 24


class _Pieces:
    """Nondeterministic automaton under construction: empty steps and steps on sets of bytes."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.on: list[list[tuple[frozenset[int], int]]] = []

    def node(self) -> int:
        self.empty.append([])
        self.on.append([])
        return len(self.on) - 1

    def add(self, tree, start: int, any_case: bool) -> int:
        """Appends what matches tree, reversed, after start; returns its end."""
        for op, arg in reversed(list(tree)):
            if op is C.SUBPATTERN:
                start = self.add(arg[3], start, any_case)
            elif op is C.BRANCH:
                ends, after = [self.add(branch, start, any_case) for branch in arg[1]], self.node()
                for end in ends:
                    self.empty[end].append(after)
                start = after
            elif op in (C.MAX_REPEAT, C.MIN_REPEAT):
                least, most, part = arg
                for _ in range(least):
                    start = self.add(part, start, any_case)
                if most is C.MAXREPEAT:
                    loop = self.node()
                    self.empty[start].append(loop)
                    self.empty[self.add(part, loop, any_case)].append(loop)
                    start = loop
                else:
                    after = self.node()
                    for _ in range(most - least):
                        self.empty[start].append(after)
                        start = self.add(part, start, any_case)
                    self.empty[start].append(after)
                    start = after
            else:
                after = self.node()
                self.on[start].append((_bytes_of(op, arg, any_case), after))
                start = after
        return start


def _bytes_of(op, arg, any_case: bool) -> frozenset[int]:
    if op is C.LITERAL:
        found = {arg}
    elif op is C.IN and arg[0][0] is not C.NEGATE:
        found = set()
        for kind, value in arg:
            if kind not in (C.LITERAL, C.RANGE):
                raise ValueError(f"unsupported in a rule: {kind}")
            found |= {value} if kind is C.LITERAL else set(range(value[0], value[1] + 1))
    else:
        raise ValueError(f"unsupported in a rule: {op}")
    if any_case:
        found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
    return frozenset(found)


class StartScanner:
    """Finds where matches of each rule start. rules: (pattern, whether letters match in either case)."""

    def __init__(self, rules: list[tuple[str, bool]]) -> None:
        pieces = _Pieces()
        root = pieces.node()
        pieces.on[root].append((frozenset(range(256)), root))
        accepts = {}
        for bit, (pattern, any_case) in enumerate(rules):
            begin = pieces.node()
            pieces.empty[root].append(begin)
            accepts[pieces.add(_parser.parse(pattern), begin, any_case)] = 1 << bit
        self._determine(pieces, root, accepts)

    def _determine(self, pieces: _Pieces, root: int, accepts: dict[int, int]) -> None:
        """Subset construction over classes of bytes that all steps treat alike, then minimisation."""

        def closed(nodes) -> frozenset[int]:
            found, todo = set(nodes), list(nodes)
            while todo:
                for after in pieces.empty[todo.pop()]:
                    if after not in found:
                        found.add(after)
                        todo.append(after)
            return frozenset(found)

        sets = list({s for steps in pieces.on for s, _ in steps})
        kinds: dict[tuple[bool, ...], int] = {}
        classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
        sample = [int(np.flatnonzero(classes == k)[0]) for k in range(len(kinds))]
        states, rows = {closed([root]): 0}, []
        for state in (order := list(states)):  # grows while it is read
            row = []
            for byte in sample:
                after = closed({n for node in state for s, n in pieces.on[node] if byte in s})
                if after not in states:
                    states[after] = len(states)
                    order.append(after)
                row.append(states[after])
            rows.append(row)
        table = np.array(rows)
        marks = np.array([sum({accepts.get(node, 0) for node in state}) for state in order])

        # States stay together while they have the same marks and step to the same groups.
        group = np.unique(marks, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].reshape(-1)
            if finer.max() == group.max():
                break
            group = finer
        # Marked states last, so that one comparison tells them.
        first = np.unique(group, return_index=True)[1]
        first = first[np.argsort(marks[first] > 0, kind="stable")]
        place = np.empty(len(first), int)
        place[group[first]] = np.arange(len(first))
        small = place[group[table[first]]]
        self.states, self.width = small.shape
        self.classes = classes.astype(np.uint8)
        self.marks = marks[first]
        self.first_marked = int((self.marks == 0).sum()) * self.width
        self.root = int(place[group[0]]) * self.width
        self.steps = (small * self.width).reshape(-1).astype(np.int32)
        self.steps_list = self.steps.tolist()
        # After such a byte the past no longer matters.
        self.resets = (small == place[group[0]]).all(axis=0)[classes]

    def starts(self, data: np.ndarray, lanes: int = 4096) -> Iterator[tuple[int, int]]:
        """(position, bits of the rules that match from there), by position. data: uint8.

        The data is cut just before resetting bytes, and the cuts are scanned side by side.
        """
        if not len(data):
            return
        cuts = np.flatnonzero(self.resets[data])
        wanted = np.arange(0, len(data), max(256, len(data) // lanes))[1:]
        at = np.searchsorted(cuts, wanted)
        edges = np.unique(np.concatenate([[0], cuts[at[at < len(cuts)]], [len(data)]]))
        begin, end = edges[:-1], edges[1:]
        order = np.argsort(begin - end, kind="stable")
        begin, end = begin[order], end[order]
        lengths = end - begin
        kinds = self.classes[data]
        state = np.full(len(begin), self.root, np.int32)
        where, what = [], []
        step, active = 0, len(begin)
        while active > FEW_LANES:
            at = end[:active] - 1 - step
            state = self.steps[state[:active] + kinds[at]]
            hits = np.flatnonzero(state >= self.first_marked)
            if len(hits):
                where.append(at[hits])
                what.append(state[hits])
            step += 1
            active = int(np.searchsorted(-lengths, -step, side="left"))
        places, states = [], []
        for lane in range(active):
            now, left = int(state[lane]), int(begin[lane])
            for i, kind in zip(range(int(end[lane]) - 1 - step, left - 1, -1), kinds[left : int(end[lane]) - step][::-1].tolist(), strict=True):
                now = self.steps_list[now + kind]
                if now >= self.first_marked:
                    places.append(i)
                    states.append(now)
        where, what = np.concatenate([*where, np.array(places, int)]), np.concatenate([*what, np.array(states, int)])
        if len(where):
            order = np.argsort(where)
            yield from zip(where[order].tolist(), self.marks[what[order] // self.width].tolist(), strict=True)
