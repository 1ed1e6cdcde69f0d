"""Benchmark passages inside documents, found by greedy string tiling.

Every run of ``seed_words`` words of the benchmark is hashed, and documents are
scanned for the same hashes in one pass. Where a document and an item share seeds,
their longest common runs of words are tiled: the longest run not yet marked is marked
in both texts, again and again, until none of seed length is left. The share of an
item's words under tiles tells how much of it the document holds, in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.words import PUNCTUATION, SPACES, text_chunks, windows

#: Benchmark text sent to the workers at a time; a larger benchmark takes more scans of the documents.
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22
#: In place of a word before or after a text; a document's edge never equals an item's.
_TEXT_EDGE, _ITEM_EDGE = np.uint64(0), ~np.uint64(0)


def longest_tiles(runs: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(document word, item word, length)`` from all longest common runs, given in the same form.

    Ties go to the earliest place in the item, then in the document.
    """
    tiles = []
    while len(runs):
        best = runs[np.lexsort((runs[:, 0], runs[:, 1], -runs[:, 2]))[0]]
        tiles.append(tuple(best.tolist()))
        for side in (0, 1):  # what lies under the tile no longer counts; a run across it leaves two ends
            low, high = best[side], best[side] + best[2]
            start, end = runs[:, side], runs[:, side] + runs[:, 2]
            before, after = np.minimum(end, low) - start, end - np.maximum(start, high)
            head, tail = runs.copy(), runs.copy()
            head[:, 2] = before
            tail[:, :2] += (runs[:, 2] - after)[:, None]
            tail[:, 2] = after
            apart = (end <= low) | (start >= high)
            runs = np.concatenate([runs[apart], head[~apart], tail[~apart]])
            runs = runs[runs[:, 2] >= seed_words]
    return tiles


def neighbours(hashes: np.ndarray, first: np.ndarray, size: int, edge: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all runs of ``size`` words inside one text, and hashes of the words before and after each.

    Text ``i`` has the words ``first[i]:first[i + 1]``. ``edge`` stands for the word before or after a text.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(max(0, len(hashes) - size + 1))
    place = place[text[place] == text[place + size - 1]]
    around = np.concatenate([[edge], hashes, [edge]])
    before = np.where(place == first[text[place]], edge, around[place])
    after = np.where(place + size == first[text[place] + 1], edge, around[place + size + 1])
    return place, before, after


class Seeds:
    """Seeds of a block of benchmark items, sorted to find where common runs of words start and end.

    A common run starts at equal seeds with different words before them, and ends at
    equal seeds with different words after them. Only those are listed, so a word that is
    repeated a million times costs no more than its places.
    """

    def __init__(self, items: list[tuple[int, str]], seed_words: int) -> None:
        self.size = seed_words
        self.ids = np.array([i for i, _ in items], dtype=np.int64)
        self.lengths = np.zeros(len(items), dtype=np.int64)
        parts = []
        for row, words in text_chunks(pa.array([t for _, t in items], pa.string()), SPACES + PUNCTUATION):
            texts = len(words.first) - 1
            self.lengths[row : row + texts] = np.diff(words.first)
            place, before, after = neighbours(words.hashes, words.first, seed_words, _ITEM_EDGE)
            item = words.text[place]
            parts.append((windows(words.hashes, seed_words)[place], before, after, row + item, place - words.first[item]))
        none = [np.empty(0, np.uint64)] * 3 + [np.empty(0, np.int64)] * 2
        hashes, before, after, item, place = (np.concatenate(x) for x in zip(none, *parts, strict=True))
        self.hashes, seed, count = np.unique(hashes, return_inverse=True, return_counts=True)
        self.first = np.concatenate([[0], np.cumsum(count)])
        self.sides = []
        for side in (before, after):
            key = _side_key(seed, side)
            order = np.argsort(key, kind="stable")
            self.sides.append((key[order], item[order], place[order]))
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def runs(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """All longest common runs of texts and items: text, item, place in the text, place in the item, length."""
        place, before, after = neighbours(hashes, first, self.size, _TEXT_EDGE)
        own = windows(hashes, self.size)[place] if len(place) else np.empty(0, np.uint64)
        at = np.flatnonzero(self.maybe[own >> np.uint64(64 - _FILTER_BITS)])
        seed = np.searchsorted(self.hashes, own[at])
        held = self.hashes[np.minimum(seed, len(self.hashes) - 1)] == own[at] if len(self.hashes) else np.zeros(len(at), bool)
        at, seed = at[held], seed[held]
        ends = []
        for (keys, items, places), side in zip(self.sides, (before, after), strict=True):
            # of the seed's places in the items, those from ``low`` to before ``high`` have the same word beside them
            key = _side_key(seed, side[at])
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            count = self.first[seed + 1] - self.first[seed] - (high - low)
            which = np.repeat(np.arange(len(at)), count)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + self.first[seed][which]
            nth += np.where(nth >= low[which], (high - low)[which], 0)
            text = np.searchsorted(first, place[at[which]], "right") - 1
            in_text, in_item = place[at[which]] - first[text], places[nth]
            order = np.lexsort((in_item, in_text - in_item, items[nth], text))
            ends.append([x[order] for x in (text, items[nth], in_text, in_item)])
        # along each diagonal starts and ends alternate, so the n-th start belongs to the n-th end
        (text, item, in_text, in_item), last = ends
        return text, item, in_text, in_item, last[2] - in_text + self.size


def _side_key(seed: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Sorts by seed number, then by 40 bits of the word's hash."""
    return (seed.astype(np.uint64) << np.uint64(40)) | (word >> np.uint64(24))


def _scan(docs: DataFrame, seeds: Seeds, min_coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value
        for batch in batches:
            found = []
            for row, words in text_chunks(batch.column(1), SPACES + PUNCTUATION):
                text, item, at, place, length = seeds.runs(words.hashes, words.first)
                cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
                for own in np.split(np.arange(len(text)), cuts) if len(text) else []:
                    t, i = text[own[0]], item[own[0]]
                    under = np.zeros(seeds.lengths[i] + 1, dtype=np.int64)
                    np.add.at(under, place[own], 1)
                    np.add.at(under, place[own] + length[own], -1)
                    if np.count_nonzero(np.cumsum(under)) < min_coverage * seeds.lengths[i]:
                        continue
                    tiles = longest_tiles(np.column_stack([at[own], place[own], length[own]]), seeds.size)
                    covered = sum(n for _, _, n in tiles) / seeds.lengths[i]
                    if covered >= min_coverage:
                        tiles.sort()
                        found.append((batch.column(0)[row + int(t)].as_py(), int(seeds.ids[i]), covered, tiles))
            doc, item, covered, tiles = zip(*found, strict=True) if found else ((), (), (), ())
            spans = [[{"doc_word": d, "item_word": i, "words": n} for d, i, n in x] for x in tiles]
            kind = pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(item, pa.int64()), pa.array(covered, pa.float64()), pa.array(spans, kind)],
                ["doc_id", "item_id", "coverage", "tiles"],
            )

    return docs.mapInArrow(
        rows,
        "doc_id long, item_id long, coverage double, tiles array<struct<doc_word: long, item_word: long, words: long>>",
    )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Document and item pairs where the document holds at least ``min_coverage`` of the item's words.

    Columns: ``doc_id, item_id, coverage, tiles`` (word positions of the common runs).
    Case, punctuation and spacing don't count. Items shorter than a seed match
    nothing, as do null or empty texts and rows with a null id. Repeated rows give
    their pairs once; an empty table gives an empty result; other columns are ignored.
    The benchmark is sent to the workers in blocks of at most ``BLOCK_BYTES``.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        pairs = _scan(docs, Seeds(sorted(map(tuple, own.collect())), seed_words), min_coverage)
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()
