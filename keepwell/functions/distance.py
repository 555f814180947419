"""Optimal string alignment distance, and exact k-nearest matching over a list of words.

The distance counts insertions, deletions, substitutions and swaps of two
adjacent characters, each costing 1, with no substring edited twice. Spark's
``levenshtein`` charges 2 for a swap, so the full distance runs in Python on the
executors, vectorised with numpy across all candidates that share a beginning.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Table cells that one step of a search holds, and pairs of a word and a candidate that it
# may find.
CELLS_AT_ONCE = 1 << 17
FOUND_AT_ONCE = 1 << 23


def osa(a: str, b: str) -> int:
    """Optimal string alignment distance of two strings, over code points."""
    m, n = len(a), len(b)
    prev2: list[int] = []
    prev = list(range(n + 1))
    for i in range(1, m + 1):
        cur = [i] + [0] * n
        for j in range(1, n + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        prev2, prev = prev, cur
    return prev[n]


class Level(NamedTuple):
    """All beginnings of one length among the candidates, in code-point order."""

    last: np.ndarray  # the last character
    child: np.ndarray  # first longer beginning, in the next level
    children: np.ndarray
    word: np.ndarray  # the candidate that ends here, or -1
    shortest: np.ndarray  # characters that candidates have after it
    longest: np.ndarray


class Candidates:
    """Distinct candidate words in code-point order, as a tree of their beginnings, so that
    a search works out the distances of what words share once and leaves out the
    beginnings that lead to no word near enough."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        self.lengths = np.sort(lengths)
        width = int(lengths.max()) if len(lengths) else 0
        codes = np.full((len(lengths), width), -1, dtype=np.int32)
        codes[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(self.words).encode("utf-32-le", "surrogatepass"), np.int32)
        differs = np.ones((len(lengths), width), dtype=bool)
        differs[1:] = np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1)
        rows = np.arange(len(lengths))
        self.known = set("".join(self.words))
        self.letters = np.array([ord(c) for c in self.known], dtype=np.int32)
        self.levels: list[Level] = []
        for depth in range(width + 1):
            within = rows[lengths >= depth]
            begins = np.flatnonzero(differs[within, depth - 1]) if depth else np.zeros(min(1, len(rows)), np.int64)
            first = within[begins]
            longer = rows[lengths > depth]
            below = longer[differs[longer, depth]] if depth < width else longer
            child = np.searchsorted(below, first)
            rest = (lengths[within] - depth).astype(np.int16 if width < 1 << 14 else np.int32)
            self.levels.append(Level(
                codes[first, depth - 1] if depth else np.full(len(first), -1, np.int32), child, np.diff(np.append(child, len(below))),
                np.where(lengths[first] == depth, first, -1), np.minimum.reduceat(rest, begins) if len(first) else rest, np.maximum.reduceat(rest, begins) if len(first) else rest,
            ))

    def within(self, word: str, reach: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The candidates at a distance of at most ``reach``, their distances, and how many
        beginnings were looked at."""
        _, found, far, seen = self.within_each([word], reach)
        return found, far, int(seen[0])

    def within_each(self, words: Sequence[str], reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For ``words`` of one length: every pair of a word, by its position, and a candidate
        at a distance of at most ``reach``, their distance, and for each word how many
        beginnings were looked at.

        Each pair of a word and a beginning has a row of the distance table: the distance of
        the beginning to those beginnings of the word whose length differs from its own by
        ``least`` to ``most``. All others would need more edits than ``reach``. Rows are worked
        out from those of the two beginnings before, for all words at once.
        """
        size = len(words[0])
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.int32).reshape(len(words), size).T.copy()
        kind = np.int16 if size + len(self.levels) + reach < 1 << 14 else np.int32
        # Characters still to come that some candidate has: no more than these can match.
        usable = np.zeros((size + 1, len(words)), kind)
        usable[:size] = np.cumsum(np.isin(letters, self.letters)[::-1], axis=0)[::-1]
        all_usable = bool((usable[0] == size).all())
        seen = np.zeros(len(words), np.int64)
        none = np.zeros(0, np.int64)
        found, far, whose = [none], [none.astype(kind)], [none]
        longer, shorter = (min(reach, size - int(self.lengths[0])), max(-reach, size - int(self.lengths[-1]))) if self.words else (-1, 0)
        if longer < shorter:
            return none, none, far[0], seen
        least, most = -((reach - shorter) // 2), (reach + longer) // 2
        start = np.arange(least, most + 1)
        start = np.where((start < 0) | (start > size), reach + 1, start).astype(kind)
        todo = [(0, np.zeros(len(words), np.int64), np.arange(len(words)), np.repeat(start[:, None], len(words), axis=1), None, None)]
        at_once = max(1, CELLS_AT_ONCE // len(start))
        while todo:
            depth, nodes, word, table, before, previous = todo.pop()
            if len(nodes) > at_once:
                for s in range(0, len(nodes), at_once):
                    part = slice(s, s + at_once)
                    todo.append((depth, nodes[part], word[part], *(x if x is None else x[..., part] for x in (table, before, previous))))
                continue
            level = self.levels[depth]
            if depth:
                # ``table`` and ``before`` still are the rows of the beginnings one and two shorter.
                last = level.last[nodes]
                before, table, previous = table, self._next_row(depth, least, letters, word, last, table, before, previous, reach), last
            seen += np.bincount(word, minlength=len(words))
            shortest, longest = level.shortest[nodes], level.longest[nodes]
            near = np.zeros(len(nodes), bool)
            for i in range(max(0, -depth - least), min(len(table), size - depth - least + 1)):
                at = depth + least + i
                apart = np.maximum(shortest, size - at) - np.minimum(longest, size - at if all_usable else usable[at][word])
                near |= table[i] + apart <= reach
            held = np.flatnonzero(near)
            if 0 <= size - depth - least < len(table):
                distance = table[size - depth - least]
                ends = held[(level.word[nodes[held]] >= 0) & (distance[held] <= reach)]
                found.append(level.word[nodes[ends]])
                far.append(distance[ends])
                whose.append(word[ends])
            children = level.children[nodes[held]]
            if not children.sum():
                continue
            up = np.repeat(held, children)
            offset = np.arange(len(up)) - np.repeat(np.cumsum(children) - children, children)
            todo.append((depth + 1, level.child[nodes[up]] + offset, word[up], table[:, up], before[:, up] if depth else None, previous[up] if depth else None))
        return np.concatenate(whose), np.concatenate(found), np.concatenate(far), seen

    @staticmethod
    def _next_row(depth, least, letters, word, last, table, before, previous, reach) -> np.ndarray:
        """The rows of beginnings of ``depth`` characters that end in ``last``."""
        row = np.empty_like(table)
        one_back = letters[depth + least - 2][word] if 2 <= depth + least <= len(letters) + 1 else None
        for i in range(len(table)):
            at = depth + least + i
            if not 0 < at <= len(letters):
                row[i] = depth if at == 0 else reach + 1
                continue
            letter = letters[at - 1][word]
            best = table[i] + (last != letter)
            if i + 1 < len(table):
                np.minimum(best, table[i + 1] + 1, out=best)
            if i:
                np.minimum(best, row[i - 1] + 1, out=best)
            if before is not None and at > 1:
                swap = (last == one_back) & (previous == letter)
                np.minimum(best, before[i] + 1, out=best, where=swap)
            row[i], one_back = best, letter
        return row

    def shortened(self, word: str) -> tuple[str, int]:
        """``word`` with long runs of one character cut, and how much nearer that brings it
        to every candidate. No candidate can take up more of a run than its own length, so
        the rest of the run is deleted whatever the candidate. Characters that no candidate
        has count as one and the same."""
        longest = max(len(self.levels) - 1, 2)
        strange = next(c for c in map(chr, range(1, len(self.known) + 2)) if c not in self.known)
        plain = "".join(c if c in self.known else strange for c in word)
        cut = re.sub(rf"(?s)(.)\1{{{longest},}}", lambda run: run[0][:longest], plain)
        return cut, len(word) - len(cut)

    def nearest(self, word: str, k: int) -> list[tuple[int, str, int]]:
        """The ``k`` nearest candidates as (rank, word, distance): by distance, then by
        the candidate in code-point order."""
        return self.nearest_each([word], k)[0]

    def nearest_each(self, words: Sequence[str], k: int) -> list[list[tuple[int, str, int]]]:
        """What ``nearest`` finds for each of ``words``.

        The reach of a word grows until it holds ``k``, from the least that lengths and shared
        characters allow. Once much of the tree has been looked at, it becomes the distance
        that ``k`` candidates next to the word in order are known to keep. Words of the same
        length and reach are looked up together.
        """
        k = min(k, len(self.words))
        results: list[list[tuple[int, str, int]]] = [[] for _ in words]
        if not k:
            return results
        plain = [self.shortened(word) for word in words]
        least: dict[tuple[int, int], int] = {}
        waiting: dict[tuple[int, int], list[int]] = {}
        for i, (word, _) in enumerate(plain):
            size = len(word), sum(c in self.known for c in word)
            if size not in least:
                least[size] = int(np.partition(np.maximum(self.lengths, size[0]) - np.minimum(self.lengths, size[1]), k - 1)[k - 1])
            waiting.setdefault((least[size], size[0]), []).append(i)
        at_once = max(1, FOUND_AT_ONCE // len(self.words))
        while waiting:
            reach, size = min(waiting)
            group = waiting.pop((reach, size))
            for s in range(0, len(group), at_once):
                asked = group[s : s + at_once]
                whose, found, far, seen = self.within_each([plain[i][0] for i in asked], reach)
                order = np.lexsort((found, far, whose))
                whose, found, far = whose[order], found[order], far[order]
                first = np.searchsorted(whose, np.arange(len(asked) + 1))
                for n, i in enumerate(asked):
                    word, cut = plain[i]
                    if first[n + 1] - first[n] >= k:
                        best = slice(first[n], first[n] + k)
                        results[i] = [(r, self.words[c], d + cut) for r, (c, d) in enumerate(zip(found[best].tolist(), far[best].tolist()), 1)]
                        continue
                    further = reach + 1
                    if 8 * seen[n] > len(self.words):
                        place = bisect.bisect(self.words, words[i])
                        start = max(0, min(place - k // 2, len(self.words) - k))
                        further = max(osa(word, other) for other in self.words[start : start + k])
                    waiting.setdefault((further, size), []).append(i)
        return results


def sorted_words(words: Iterable[str]) -> list[str]:
    """Distinct words in code-point order, the tie-break order of ``nearest``."""
    return sorted(set(words))


def swaps(word: str) -> list[str]:
    """Every string made by swapping two adjacent characters of ``word``."""
    return sorted({word[:i] + word[i + 1] + word[i] + word[i + 2 :] for i in range(len(word) - 1)} - {word})


def within_one_edit(text: Column, word: str) -> Column:
    """True when ``text`` is within optimal-string-alignment distance 1 of ``word``:
    one insertion, deletion or substitution (Levenshtein at most 1) or one swap of
    adjacent characters. Stays in the JVM."""
    near = F.levenshtein(text, F.lit(word), 1) >= 0
    options = swaps(word)
    return near | text.isin(*options) if options else near
