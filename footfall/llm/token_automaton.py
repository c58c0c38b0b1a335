"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Construction starts from one state with an arc for every base symbol and applies the merge rules in order
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The gadget for merge (left, right)

- adds an arc for the merged token to every state with a `left` arc, pointing to the target of `right`, and
- redirects the `left` arcs to a copy of their target state in which `right` is disallowed.

All arcs with the same label lead to the same state, so the transition table needs one row per label. Labels are
numbered so that a token and all tokens that later merges form by extending it to the right are contiguous. Each
gadget then disallows one range of numbers, and a row stores the sorted bounds of the state's disallowed ranges.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence

_NONE = -1


class TokenAutomaton:
    """A DFA compiled from a `vocabulary` of token ids and its `merges`, each of which must produce a distinct token."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        symbols = {
            token: label for token, label in vocabulary.items() if len(token) == 1
        }
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        size = max(vocabulary.values()) + 1
        self._number = array("i", [_NONE]) * size
        self._closed: list[array | None] = [None] * size
        self._add_gadgets(list(symbols.values()), rules)

        reachable = {
            token: label
            for token, label in vocabulary.items()
            if self._closed[label] is not None
        }
        self._longest = {"": _NONE}
        self._shorter = array("i", [_NONE]) * size
        self._length = array("i", [0]) * size
        for token in sorted(reachable, key=len):
            for stop in range(1, len(token)):
                self._longest.setdefault(token[:stop], self._longest[token[: stop - 1]])
            label = self._longest[token] = reachable[token]
            self._shorter[label], self._length[label] = self._longest[token[:-1]], len(
                token
            )

    def has_arc(self, previous: int, label: int) -> bool:
        """Return whether the state reached through the arc `previous` has an outgoing arc for `label`."""
        return bisect_right(self._closed[previous], self._number[label]) % 2 == 0

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique path that spells `word`.

        Tries the longest matching token first and backtracks to the next shorter one at a dead end. At most one path
        reaches each position in the word, so no position is visited twice and the time is linear in the word's length.
        """
        path, pos = [], 0
        while pos < len(word):
            label = self._longest_at(word, pos)
            while label == _NONE or (path and not self.has_arc(path[-1], label)):
                if label == _NONE:
                    if not path:
                        raise ValueError(f"the vocabulary cannot spell {word!r}")
                    label = path.pop()
                    pos -= self._length[label]
                label = self._shorter[label]
            path.append(label)
            pos += self._length[label]
        return path

    def _longest_at(self, word: str, pos: int) -> int:
        label, prefix_table = _NONE, self._longest
        for stop in range(pos + 1, len(word) + 1):
            match = prefix_table.get(word[pos:stop])
            if match is None:
                break
            label = match
        return label

    def _add_gadgets(
        self, symbols: list[int], rules: list[tuple[int, int, int]]
    ) -> None:
        subtree_size = [1] * len(self._number)
        for left, _, merged in reversed(rules):
            subtree_size[left] += subtree_size[merged]

        # `range_end[label]` is the exclusive upper bound on the numbers of a label and its not yet created descendants.
        range_end = {}
        next_number = 0
        start_state = array("i")
        for symbol in symbols:
            self._number[symbol], self._closed[symbol] = next_number, start_state
            range_end[symbol] = next_number = next_number + subtree_size[symbol]

        for left, right, merged in rules:
            if left not in range_end or right not in range_end or merged in range_end:
                raise ValueError(
                    "every merge must join two earlier tokens into a new one"
                )
            if (
                self._closed[left] is not None
                and self._closed[right] is not None
                and self.has_arc(left, right)
            ):
                state = self._closed[left]
                disallowed_range = array("i", [self._number[right], range_end[right]])
                insert_idx = bisect_right(state, disallowed_range[0])
                self._closed[merged] = self._closed[right]
                self._closed[left] = (
                    state[:insert_idx] + disallowed_range + state[insert_idx:]
                )
            range_end[merged] = range_end[left]
            range_end[left] = self._number[merged] = (
                range_end[left] - subtree_size[merged]
            )
