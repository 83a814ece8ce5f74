"""A minimal acyclic transducer from words to token ids.

Words that share an ending share its states, so the automaton stays small. Every edge carries the
number of words that sort before those behind it; summed along a word's path it is the word's
place in the list of outputs. The whole lexicon is one flat array of integers in one file, which
every process of a machine maps into memory instead of loading a copy.
"""

import numpy as np

HEADER = 4


def build_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """The flat lexicon of ``words`` and their ids: sizes, edge keys, targets and counts, ends, offsets, ids.

    States are made from the last word backwards in a trie path that is frozen as soon as no later
    word can extend it; a frozen state equal to an earlier one is replaced by that one.
    """
    known: dict[tuple, int] = {}
    counts: list[int] = []

    def freeze(final: bool, edges: dict[int, int]) -> int:
        shape = (final, *edges.items())
        if shape not in known:
            known[shape] = len(counts)
            counts.append(final + sum(counts[t] for t in edges.values()))
        return known[shape]

    path: list[list] = [[False, {}]]  # open states of the latest word: is it a word's end, frozen edges
    previous = b""
    for word in [*sorted(words), None]:
        shared = 0
        if word is not None:
            while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
                shared += 1
        for depth in range(len(previous), shared, -1):
            path[depth - 1][1][previous[depth - 1]] = freeze(*path.pop())
        if word is not None:
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] = True
            previous = word
    root = freeze(*path[0])
    keys, targets, before, ends = [], [], [], [0] * len(counts)
    for (final, *edges), state in known.items():
        ends[state], passed = int(final), int(final)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            before.append(passed)
            passed += counts[target]
    order = np.argsort(np.array(keys, np.int64))
    ids = [words[w] for w in sorted(words)]
    offsets = np.cumsum([0, *map(len, ids)])
    flat = [len(keys), len(ends), len(ids), root], *(np.array(x, np.int64)[order] for x in (keys, targets, before)), ends, offsets
    return np.concatenate([*(np.asarray(x, np.int64) for x in flat), *(np.array(x, np.int64) for x in ids)]).astype(np.int32)


class Lexicon:
    """Looks words up in a flat lexicon, all words of a list at once."""

    def __init__(self, flat: np.ndarray):
        edges, states, words, self.root = (int(x) for x in flat[:HEADER])
        parts = np.split(flat[HEADER:], np.cumsum([edges, edges, edges, states, words + 1]))
        self.keys, self.targets, self.before, self.ends, self.offsets, self.ids = parts

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None for a word that isn't in the lexicon."""
        if not len(self.keys) or not words:
            return [None] * len(words)
        text = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        state, place = np.full(len(words), self.root, np.int32), np.zeros(len(words), np.int32)
        active, depth = np.flatnonzero(sizes), 0
        while len(active):
            key = state[active] * np.int32(256) + text[starts[active] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[edge] == key
            state[active[~there]] = -1
            active, edge = active[there], edge[there]
            state[active] = self.targets[edge]
            place[active] += self.before[edge]
            depth += 1
            active = active[sizes[active] > depth]
        found = (state >= 0) & (self.ends[state] == 1)
        return [self.ids[self.offsets[p]:self.offsets[p + 1]] if f else None for p, f in zip(place, found)]
