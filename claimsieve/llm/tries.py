"""A trie in two arrays, walked by many positions at once.

State s goes on with symbol c to t = base[s] + c if owner[t] == s. A number is
three symbols, its digits to the base of 256, so that a state has few ways on and
the arrays stay dense.
"""

from __future__ import annotations

import numpy as np

DIGITS = 256
#: States with fewer ways on than this are fitted between those already placed.
SPARSE = 24
WINDOW = 64


def _digits(numbers: np.ndarray) -> list[np.ndarray]:
    return [numbers >> 16, numbers >> 8 & 255, numbers & 255]


class _Slots:
    """Free places of the two arrays."""

    def __init__(self, size: int):
        self.taken = np.zeros(size, bool)
        # States leave and enter below any base, so bases are never negative.
        self.low = self.end = DIGITS

    def place(self, symbols: np.ndarray) -> int:
        """A base under which all symbols fall on free places; takes them."""
        base = self._between(symbols) if len(symbols) < SPARSE else None
        if base is None:
            base = self.end - int(symbols[0])
        top = base + int(symbols[-1]) + 1
        if top > len(self.taken):
            self.taken = np.append(self.taken, np.zeros(max(top, len(self.taken)), bool))
        self.taken[base + symbols] = True
        self.end = max(self.end, top)
        return base

    def _between(self, symbols: np.ndarray) -> int | None:
        free = self.low + np.flatnonzero(~self.taken[self.low : min(self.low + 64 * WINDOW, self.end)])
        if len(free) < WINDOW:
            self.low = min(self.low + 32 * WINDOW, self.end)
        bases = free[:: max(1, len(free) // WINDOW)] - symbols[0]
        bases = bases[bases + symbols[-1] < self.end]
        fits = np.flatnonzero(~self.taken[bases[:, None] + symbols].any(1))
        if len(fits):
            return int(bases[fits[0]])
        self.low = min(self.low + 16 * WINDOW, self.end)
        return None

    def singles(self, symbols: np.ndarray) -> np.ndarray:
        """Bases for states with one way on each."""
        free = DIGITS + np.flatnonzero(~self.taken[DIGITS : self.end])[: len(symbols)]
        places = np.append(free, np.arange(self.end, self.end + len(symbols) - len(free)))
        self.end = max(self.end, int(places.max(initial=0)) + 1)
        return places - symbols


class PhraseTrie:
    """Phrases of one length, given as distinct rows of numbers below 2**24."""

    def __init__(self, phrases: np.ndarray):
        digits = [digit for column in phrases.T for digit in _digits(column)]
        order = np.lexsort(digits[::-1])
        rows = np.column_stack(digits)[order]
        new = np.zeros(len(rows), bool)
        new[:1] = True
        # Nodes are numbered level by level: their parent and the symbol to them.
        node, parents, symbols, count = np.zeros(len(rows), np.int64), [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 1
        for column in rows.T:
            new[1:] |= column[1:] != column[:-1]
            parents.append(node[new])
            symbols.append(column[new])
            node = count + np.cumsum(new) - 1
            count += int(new.sum())
        parent, symbol = np.concatenate(parents)[1:], np.concatenate(symbols)[1:]
        begins = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])[: len(parent)])
        sizes = np.diff(np.append(begins, len(parent)))
        slots = _Slots(2 * len(parent) + 4 * DIGITS)
        bases = np.zeros(count, np.int64)
        for group in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            first = begins[group]
            bases[parent[first]] = slots.place(symbol[first : first + sizes[group]])
        alone = begins[sizes == 1]
        bases[parent[alone]] = slots.singles(symbol[alone])
        # States are places in the arrays; the root is at 0, which nothing reaches.
        state = np.append(0, bases[parent] + symbol)
        size = slots.end + DIGITS
        self.base, self.owner = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[state] = bases
        self.owner[state[1:]] = state[parent]
        #: The row of `phrases` that ends in a state.
        self.phrase = np.full(size, -1, np.int32)
        if len(rows):
            self.phrase[state[node]] = order

    def advance(self, states: np.ndarray | None, numbers: np.ndarray) -> np.ndarray:
        """Go on by a number each, from the root where `states` is None. A state
        is -1 where no phrase goes on so, and stays -1; the number -1 leads there."""
        states = np.zeros(len(numbers), np.int64) if states is None else states
        known = (states >= 0) & (numbers >= 0)
        for digit in _digits(np.maximum(numbers, 0)):
            after = self.base[states] + digit
            known &= self.owner[after] == states
            states = np.where(known, after, 0)
        return np.where(known, states, -1)
