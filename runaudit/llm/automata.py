"""Probabilistic automata learned from example strings by merging the states of their prefix tree."""

from __future__ import annotations

from math import log, log10, sqrt

#: Chance to tell two states apart though they follow the same law.
ALPHA = 0.01


class Automaton:
    """States with counts: how many examples reach them, end there, and go on by each symbol."""

    def __init__(self, examples: list[str]):
        self.seen, self.ends, self.next = [0], [0], [{}]
        for text in examples:
            state = 0
            self.seen[0] += 1
            for symbol in text:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.seen)
                    self.seen.append(0)
                    self.ends.append(0)
                    self.next.append({})
                state = self.next[state][symbol]
                self.seen[state] += 1
            self.ends[state] += 1
        self.arcs = [{c: self.seen[t] for c, t in out.items()} for out in self.next]
        self.merge_all()

    def differ(self, a: int, b: int) -> bool:
        """Whether two states end or go on by some symbol at rates too far apart for one law."""
        n, m = self.seen[a], self.seen[b]
        bound = sqrt(0.5 * log(2 / ALPHA)) * (1 / sqrt(n) + 1 / sqrt(m))
        rates = [(self.ends[a], self.ends[b])]
        rates += [(self.arcs[a].get(c, 0), self.arcs[b].get(c, 0)) for c in {*self.arcs[a], *self.arcs[b]}]
        return any(abs(x / n - y / m) > bound for x, y in rates)

    def alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them agree."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if self.differ(a, b):
                return False
            pairs += [(self.next[a][c], t) for c, t in self.next[b].items() if c in self.next[a]]
        return True

    def fold(self, into: int, state: int) -> None:
        """Add the counts of a subtree to those of the states it now belongs to."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for c, n in self.arcs[b].items():
                self.arcs[a][c] = self.arcs[a].get(c, 0) + n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def merge_all(self) -> None:
        """Go through the tree from its root; merge each state into a kept one that agrees, or keep it."""
        kept, open_arcs = [0], [(0, c) for c in sorted(self.next[0])]
        while open_arcs:
            open_arcs.sort(key=lambda arc: -self.seen[self.next[arc[0]][arc[1]]])
            source, symbol = open_arcs.pop(0)
            state = self.next[source][symbol]
            same = next((k for k in kept if self.alike(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.next[source][symbol] = same
                self.fold(same, state)
            done = set(kept)
            open_arcs = [(k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in done]

    def score(self, text: str) -> float:
        """Log10 probability per symbol that the automaton writes exactly ``text``."""
        state, total = 0, 0.0
        for symbol in text:
            n = self.arcs[state].get(symbol)
            if n is None:
                return -9.0
            total += log10(n / self.seen[state])
            state = self.next[state][symbol]
        return (total + log10(max(self.ends[state], 1e-9) / self.seen[state])) / (len(text) + 1)
