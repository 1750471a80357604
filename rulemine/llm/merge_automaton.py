"""A byte-pair merge list compiled into a deterministic automaton.

The automaton reads tokens.  Its paths spell every text's one correct
tokenization and nothing else (after Berglund, Martens and van der Merwe, 2024).
It starts as one state that every byte leaves and re-enters.  Each merge of a and
b then changes it by one gadget, in rank order:

* the state that a leads to is copied without the arc b, and a now leads to the copy;
* every state that a leaves gains an arc ab, to where b led from the old state.

A token thus always leads to one state, whatever came before it, and a copy shares
all arcs of its original but one.  So the automaton is kept as the list of arcs
taken away, and whether an arc leaves a state is read from it in a few steps.

To encode a word, :class:`WordEncoder` follows arcs whose tokens spell it.
"""

from __future__ import annotations

from struct import pack

class MergeAutomaton:
    """Which token may follow which; labels 0 to 255 are bytes, then one per merge."""

    def __init__(self, merges: list[tuple[int, int]]) -> None:
        self.parts: list[tuple[int, int] | None] = [None] * 256
        self.removed: dict[tuple[int, int], int] = {}
        self.useful: list[bool] = [True] * 256
        for left, right in merges:
            label = len(self.parts)
            apply = self.useful[left] and self.useful[right] and self.follows(left, right)
            if apply:
                self.removed[left, right] = label
            self.parts.append((left, right))
            self.useful.append(apply)  # else no text ever brings the two together

    def follows(self, last: int, label: int) -> bool:
        """Whether the arc ``label`` leaves the state that ``last`` leads to.

        The younger of the two came from a merge; what holds for it was copied at
        that moment from one of its parts, so the question passes on to that part.
        """
        since = len(self.parts)
        while True:
            if self.removed.get((last, label), since) < since:
                return False
            if last < 256 and label < 256:
                return True
            if last > label:
                since, last = last, self.parts[last][1]  # where its right part led before the merge
            else:
                since, label = label + 1, self.parts[label][0]  # states its left part left, that merge's copy included


class WordEncoder:
    """Encodes words by following arcs of the automaton from the start to the word's end.

    At each byte the longest token that has an arc is tried first.  Only one path leads
    to any byte, so a byte from which no arc goes on is never looked at again, and the
    time grows with the length of the word.  Arcs are looked up in a table that holds
    those met so far, ``most_arcs`` at most; a full one is emptied and filled anew.
    """

    def __init__(self, merges: list[tuple[int, int]], ids: list[int], most_arcs: int = 1 << 18) -> None:
        self.automaton = MergeAutomaton(merges)
        self.ids, self.most_arcs = ids, most_arcs
        self.arcs: dict[tuple[int, int], bool] = {}
        spelled = [bytes([byte]) for byte in range(256)]
        for left, right in merges:
            spelled.append(spelled[left] + spelled[right])
        self.labels = {text: label for label, text in enumerate(spelled) if self.automaton.useful[label]}
        if len(self.labels) < sum(self.automaton.useful):
            raise ValueError("two merges spell the same token")
        self.longest: dict[bytes, int] = {}  # the longest token that starts with these one or two bytes
        for text in self.labels:
            self.longest[text[:2]] = max(len(text), self.longest.get(text[:2], 1))

    def _follows(self, last: int, label: int) -> bool:
        known = self.arcs.get((last, label))
        if known is None:
            if len(self.arcs) >= self.most_arcs:
                self.arcs.clear()
            known = self.arcs[last, label] = self.automaton.follows(last, label)
        return known

    def encode(self, word: bytes) -> bytes:
        """The word's token ids as little-endian unsigned 32-bit integers."""
        labels, longest, size, path, closed = self.labels, self.longest, len(word), [], set()
        at, last, end = 0, -1, min(size, longest.get(word[:2], 1))
        while at < size:
            while end > at:
                label = labels.get(word[at:end])
                if label is not None and end not in closed and (last < 0 or self._follows(last, label)):
                    path.append((at, last, end - 1))
                    at, last = end, label
                    end = min(size, end + longest.get(word[end : end + 2], 1))
                    break
                end -= 1
            else:
                closed.add(at)
                at, last, end = path.pop()
        found = [last for _, last, _ in path[1:]] + [last] * (at > 0)
        return pack(f"<{len(found)}I", *map(self.ids.__getitem__, found))
