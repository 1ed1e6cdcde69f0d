"""Documents whose word-shingle sets are nearly equal, found by a join of parity sketches.

A document is the set of its distinct word shingles. The set is cut into blocks by
hash range, and each block is XOR-hashed to a 64-bit parity word. One differing
shingle changes one block at most, so the number of differing blocks is a lower
bound of the symmetric difference. Similar sets of one size band differ in ``d``
shingles at most, and so agree in all blocks but ``d``. If both keep only the first
``d + 1`` of their blocks in an order that follows from the blocks themselves, they
still share one. The fullest blocks come first, as they tell most. Candidates are
joined on equal blocks and verified on the full sets, so the links are exact.

A group of copies is never expanded into pairs. Equal sets collapse first; in a
block shared by many sets, each is compared with the block's smallest and largest
document, and only sets still unconnected after that are compared with each other,
behind a bound from a second, bitwise parity sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.graph import components
from panelspark.llm.scratch import Scratch
from panelspark.llm.words import mix, text_chunks, windows
from panelspark.session import materialize

#: Each size band ends at this multiple of its start.
BAND_RATIO = 2
#: Blocks for each one that becomes a join key of a band's largest set.
SPARE_BLOCKS = 1.2
#: 64-bit words of the bitwise parity sketch.
SKETCH_WORDS = 8
#: A group of equal sets that holds more than one in so many documents is joined by broadcast; there are fewer such groups.
LARGE_GROUPS = 1000


class Bands:
    """Size bands and their block counts for one similarity threshold."""

    def __init__(self, similarity: Fraction) -> None:
        self.similarity = similarity
        self.starts = [1]

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, int(self.starts[-1] * BAND_RATIO)))
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def most_different(self, one: int, other: int) -> int:
        """The most shingles by which similar sets of these sizes can differ."""
        return int((one + other) * (1 - self.similarity) / (1 + self.similarity))

    def joined_by(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Bands in which a set of this size looks for partners, their numbers of blocks, and the differences it allows.

        A pair meets in the band of its smaller set.
        """
        own = self.of(size)
        for band in range(self.of(ceil(size * self.similarity)), own + 1):
            largest = self.starts[band + 1] - 1
            partner = int(size / self.similarity) if band == own else largest
            blocks = ceil(SPARE_BLOCKS * (self.most_different(largest, int(largest / self.similarity)) + 1))
            yield band, blocks, self.most_different(size, partner)


def document_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of a text's words; a shorter text is one shingle."""
    if 0 < len(hashes) < size:
        return windows(hashes, len(hashes))
    return np.unique(windows(hashes, size))


def block_keys(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """Join keys of a sorted shingle set: its fullest blocks, for each band it joins."""
    keys = []
    for band, blocks, allowed in bands.joined_by(len(shingles)):
        if allowed:
            block = (((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(block, prepend=-1))
            parity = np.zeros(blocks, dtype=np.uint64)
            parity[block[first]] = np.bitwise_xor.reduceat(mix(shingles), first)
            key = mix(parity + mix(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 40)))
            keys.append(key[np.lexsort((key, -np.bincount(block, minlength=blocks)))[: allowed + 1]])
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit sketch in which each shingle flips one bit."""
    flips = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, id_col: str, text_col: str, size: int, similarity: Fraction) -> DataFrame:
    """Per document: set size, fingerprint of the set, join keys and bit sketch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(similarity)
        for batch in batches:
            for row, words in text_chunks(batch.column(1)):
                sizes, prints, keys, sketches = [], [], [], []
                for i in range(len(words.first) - 1):
                    own = document_shingles(words.hashes[words.first[i] : words.first[i + 1]], size)
                    sizes.append(len(own))
                    prints.append(blake2b(own.tobytes(), digest_size=16).digest())
                    keys.append(block_keys(own, bands).view(np.int64))
                    sketches.append(parity_sketch(own))
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(prints, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
                        pa.array([s.tolist() for s in sketches], pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "print", "keys", "sketch"],
                )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        rows, "id long, n_shingles long, print binary, keys array<long>, sketch array<long>"
    )


def _shingle_arrays(texts: DataFrame, size: int) -> DataFrame:
    """Columns ``id, shingles`` of the given ``id, text`` rows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in text_chunks(batch.column(1)):
                own = [
                    document_shingles(words.hashes[a:b], size)
                    for a, b in zip(words.first[:-1], words.first[1:], strict=True)
                ]
                ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(own)), lists], ["id", "shingles"])

    return texts.mapInArrow(rows, "id long, shingles array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, size: int, similarity: Fraction, scratch: Scratch, name: str) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity; ``texts`` are all ``id, text`` rows."""
    pairs = scratch.save(pairs, f"{name}-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shingles = scratch.save(_shingle_arrays(texts.join(ids, "id", "left_semi"), size), f"{name}-shingles")
    left = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    links = pairs.join(left, "a").join(right, "b").where(common * similarity.denominator >= union * similarity.numerator)
    return scratch.save(links.select("a", "b"), f"{name}-links")


def _within_bound(similarity: Fraction) -> F.Column:
    """Whether sizes and bit sketches of ``x`` and ``y`` allow the similarity."""
    apart = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    n, d = similarity.numerator, similarity.denominator
    sizes = F.col("x.n_shingles") + F.col("y.n_shingles")
    return (
        (apart * (d + n) <= sizes * (d - n))
        & (F.col("x.n_shingles") * d >= F.col("y.n_shingles") * n)
        & (F.col("y.n_shingles") * d >= F.col("x.n_shingles") * n)
    )


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links between documents whose
    shingle sets have a Jaccard similarity of at least ``similarity``. A text with
    fewer words than a shingle is one shingle. Null or blank texts have no shingles
    and link with nothing. Repeated rows stay repeated; rows of one id that hold
    different texts connect what each of them links to. An empty table gives an
    empty result; other columns are ignored.
    """
    exact = Fraction(str(similarity))
    with Scratch(docs.sparkSession, "similar-groups") as scratch:
        sets = scratch.save(_sets(docs, id_col, text_col, shingle_words, exact), "sets")
        some = sets.where("n_shingles > 0")
        named = scratch.save(some.groupBy("print").agg(F.min("id").alias("rep"), F.count("*").alias("n")), "named")
        is_large = F.col("n") * LARGE_GROUPS > (named.agg(F.sum("n")).first()[0] or 0)
        large, small = F.broadcast(named.where(is_large).drop("n")), named.where(~is_large).drop("n")
        prints = some.select("id", "print")
        copies = prints.join(large, "print").unionByName(prints.join(large, "print", "left_anti").join(small, "print"))
        copies = scratch.save(copies.where("id <> rep").distinct(), "copies")
        chosen = some.join(copies, ["id", "print"], "left_anti")
        keyed = chosen.select(F.explode("keys").alias("key"), F.col("id").alias("rep"))
        shared = scratch.save(
            keyed.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high"), "shared"
        )
        met = scratch.save(keyed.join(shared, "key"), "met")
        ends = met.select(F.explode(F.array("low", "high")).alias("a"), F.col("rep").alias("b")).where("a <> b")
        ends = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        ids = met.select(F.col("rep").alias("id")).distinct()
        sketches = sets.join(ids, "id", "left_semi").select("id", "n_shingles", "sketch")
        near = (
            ends.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
            .join(sketches.alias("y"), F.col("b") == F.col("y.id"))
            .where(_within_bound(exact))
            .select("a", "b")
            .distinct()
        )
        links = _similar(near, texts, shingle_words, exact, scratch, "near")
        first = components(links, scratch, "first")

        placed = met.select("key", "rep").join(first, F.col("rep") == F.col("node"), "left")
        placed = placed.select("key", "rep", F.coalesce("component", "rep").alias("component"))
        spread = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        open_keys = scratch.save(spread.where("low < high").select("key"), "open-keys")
        left = scratch.save(
            placed.join(open_keys, "key")
            .join(sketches, F.col("rep") == F.col("id"))
            .select("key", "rep", "component", "n_shingles", "sketch"),
            "left",
        )
        more = (
            left.alias("x")
            .join(left.alias("y"), "key")
            .where((F.col("x.component") < F.col("y.component")) & _within_bound(exact))
            .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
            .distinct()
        )
        all_links = links.unionByName(_similar(more, texts, shingle_words, exact, scratch, "more"))
        final = components(all_links.unionByName(copies.select(F.col("id").alias("a"), F.col("rep").alias("b"))), scratch, "final")
        out = sets.join(final, F.col("id") == F.col("node"), "left").select(
            F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
        )
        return materialize(out, "similar-groups")
