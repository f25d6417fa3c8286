"""Byte-pair encoding as a forward pass over prefixes, shared by all words that begin alike.

A list of pieces is the encoding of its text exactly if no two neighbours
would have merged. So the last piece of every prefix is fixed by the prefixes
before it, and words sorted as in a trie reuse the scores of what they share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import inf


class Merges:
    """Pieces, and the rank at which two neighbours merge (infinite: never)."""

    def __init__(self, pieces: Iterable[str], rank: Callable[[str, str], float]):
        self.rank = rank
        self.pieces = frozenset(pieces)
        self.longest: dict[str, int] = {}
        for piece in self.pieces:
            if len(piece) > self.longest.get(piece[-2:], 1):
                self.longest[piece[-2:]] = len(piece)
        self.edges: dict[tuple[str, bool], list[tuple[float, str]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def halves(self, piece: str) -> tuple[str, str]:
        """The two pieces whose merge, the last one, makes this piece."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank(a, b) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, piece: str, left: bool) -> list[tuple[float, str]]:
        """What stands at one end of the piece while it is merged together, and from which rank on."""
        if (known := self.edges.get((piece, left))) is None:
            if len(piece) == 1:
                known = [(-1.0, piece)]
            else:
                a, b = self.halves(piece)
                known = [*self.edge(a if left else b, left), (self.rank(a, b), piece)]
            self.edges[piece, left] = known
        return known

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether the pieces, side by side, are the encoding of their text."""
        if (known := self.apart.get((a, b))) is None:
            known = self.apart[a, b] = self._stay_apart(self.edge(a, False), self.edge(b, True))
        return known

    def _stay_apart(self, a: list[tuple[float, str]], b: list[tuple[float, str]]) -> bool:
        i = j = 0
        while True:
            across = self.rank(a[i][1], b[j][1])
            next_a = a[i + 1][0] if i + 1 < len(a) else inf
            next_b = b[j + 1][0] if j + 1 < len(b) else inf
            if across < next_a and across <= next_b:  # of equal ranks, the leftmost pair merges first
                return False
            if next_a == next_b == inf:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def forward(self, words: Iterable[str]) -> Iterator[tuple[list[str], list[int]]]:
        """For each word, the last piece and the number of pieces of every prefix, from the empty one on.

        Sorted words share the work on common prefixes. A character without a
        piece stands alone. The lists change when the next word is taken.
        """
        pieces, apart, longest = self.pieces, self.apart, self.longest  # of those with the same two last characters
        before, last, count = "", [""], [0]
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest.get(word[end - 2 : end], 1)) if end > 1 else 0, end):
                    piece = word[start:end]
                    if piece in pieces or start == end - 1:
                        previous = last[start]
                        if not previous:
                            break
                        if (fits := apart.get((previous, piece))) is None:
                            fits = self.stay_apart(previous, piece)
                        if fits:
                            break
                last.append(piece)
                count.append(count[start] + 1)
            before = word
            yield last, count


def path(last: list[str]) -> list[str]:
    """The pieces of a word, from the last pieces of its prefixes."""
    at, out = len(last) - 1, []
    while at:
        out.append(last[at])
        at -= len(last[at])
    return out[::-1]
