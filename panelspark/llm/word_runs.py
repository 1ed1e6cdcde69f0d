"""Stretches of text that repeat the same words over and over, found in near-linear time.

A suffix automaton holds every stretch of words once. Its suffix links form a tree
whose paths say where each stretch was last seen. Appending a word recolours the path
of the text so far (the access step of a link-cut tree): each piece of the path that
had one colour tells how far back, and how many words long, the text repeats itself.
A repeat that reaches back no further than its own length is periodic.

Only stretches that can hold a run go through the automaton. After its first period,
every word of a run has stood at most one period earlier, and the run holds several
periods. Words that stood longer ago than the stretch around them allows cut it apart,
until nothing more can be cut; this loses no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words of consecutive texts searched together; a longer text is searched alone.
CHUNK_WORDS = 1 << 18
NEVER = 1 << 62


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of each state, and the state of the text up to each word. State 1 is the empty stretch."""
    length, link, steps = [0, 0], [0, 0], [{}, {}]
    ends, last = [], 1
    for n, word in enumerate(words, 1):
        new = len(length)
        length.append(n)
        link.append(1)
        steps.append({})
        ends.append(new)
        at, last = last, new
        while at and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if not at:
            continue
        seen = steps[at][word]
        if length[seen] != length[at] + 1:
            whole, seen = seen, len(length)
            length.append(length[at] + 1)
            link.append(link[whole])
            steps.append(steps[whole].copy())
            link[whole] = seen
            while at and steps[at].get(word) == whole:
                steps[at][word] = seen
                at = link[at]
        link[new] = seen
    return length, link, ends


class LastSeen:
    """A link-cut tree whose preferred paths each carry the number of the last word that passed them.

    Each path is a splay tree ordered by depth; ``colour`` is valid at its top. Node 0 is none.
    """

    def __init__(self, parents: list[int]) -> None:
        self.up = parents.copy()
        self.left, self.right = [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _raise(self, x: int) -> None:
        """Rotate ``x`` over its parent within their path."""
        up, left, right = self.up, self.left, self.right
        p = up[x]
        top = up[p]
        if left[top] == p:
            left[top] = x
        elif right[top] == p:
            right[top] = x
        else:
            self.colour[x] = self.colour[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, top

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) and (left[p] == x or right[p] == x):
            top = up[p]
            if top and (left[top] == p or right[top] == p):
                self._raise(p if (left[top] == p) == (left[p] == x) else x)
            self._raise(x)

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Recolour the path from the root to ``node``; its pieces so far, each as colour and deepest node."""
        pieces, below = [], 0
        while node:
            self._splay(node)
            pieces.append((self.colour[node], node))
            if cut := self.right[node]:
                self.colour[cut] = self.colour[node]
            self.right[node] = below
            node, below = self.up[node], node
        self.colour[below] = colour
        return pieces


def runs_in(words: list[int], after: int, times: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` of a stretch that the word ``after`` follows."""
    length, link, ends = suffix_automaton(words)
    paths, words = LastSeen(link), [*words, after]
    for now, end in enumerate(ends):
        for before, node in paths.access(end, now):
            period, repeated = now - before, length[node]
            if before < 0 or repeated + period < max(least, times * period):
                continue
            if words[now + 1] != words[now + 1 - period]:
                yield now + 1 - repeated - period, repeated + period, period


def stretches(words: np.ndarray, first: np.ndarray, times: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold runs; text ``i`` has ``words[first[i]:first[i + 1]]``.

    No word may occur in two texts.
    """
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gap = np.full(len(words), NEVER)
    gap[order[again + 1]] = order[again + 1] - order[again]
    at = np.flatnonzero(gap < NEVER)
    while True:
        start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        size = np.diff(np.append(start, len(at)))
        longest = size // (times - 1)
        longest[size + longest < least] = 0
        kept = gap[at] <= np.repeat(longest, size)
        if kept.all():
            break
        at = at[kept]
    if not len(at):
        return at, at
    begin, end = at[start], at[start] + size
    begin = np.maximum(begin - longest, first[np.searchsorted(first, begin, "right") - 1])
    begin = np.minimum.accumulate(begin[::-1])[::-1]  # overlapping stretches become one
    apart = np.flatnonzero(np.append(True, begin[1:] >= end[:-1]))
    return begin[apart], end[np.append(apart[1:], len(end)) - 1]


def _search(texts: list[list[bytes]], times: int, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and then period."""
    first = np.cumsum([0, *map(len, texts)])
    numbers: list[int] = []
    for text, at in zip(texts, first.tolist(), strict=False):
        numbers += map({}.setdefault, text, range(at, at + len(text)))
    words = np.array(numbers, dtype=np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for begin, end in zip(*(x.tolist() for x in stretches(words, first, times, least)), strict=True):
        text = int(np.searchsorted(first, begin, "right")) - 1
        after = numbers[end] if end < first[text + 1] else -1
        shift = begin - int(first[text])
        found[text] += [(start + shift, n, period) for start, n, period in runs_in(numbers[begin:end], after, times, least)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def word_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """Periodic runs of words in each document, and its text with every run cut to its first period.

    Columns: ``doc_id``, ``runs`` (``start, length, period`` in words, by start and then
    period) and ``collapsed`` (the words kept, joined by single spaces). Words are
    separated by ASCII white space and compared exactly. A run has at least ``least``
    words and ``times`` periods, its period is the smallest one, and no neighbouring
    word continues it. ``times`` is at least 2.

    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows and rows
    with a null id give a row each. An empty table gives an empty result; other columns
    are ignored. Memory follows the longest repetitive stretch of one text: about one
    kilobyte a word.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):
                texts, size, start = [], 0, at
                while at < len(batch) and size < CHUNK_WORDS:
                    texts.append((batch.column(1)[at].as_py() or "").encode().split())
                    size, at = size + len(texts[-1]), at + 1
                found = _search(texts, times, least)
                flat = np.array([run for runs in found for run in runs], dtype=np.int64).reshape(-1, 3)
                runs = pa.StructArray.from_arrays([pa.array(x) for x in flat.T], ["start", "length", "period"])
                first = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                collapsed = [_without_repeats(*x).decode() for x in zip(texts, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, at - start), pa.ListArray.from_arrays(first, runs), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        rows, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
