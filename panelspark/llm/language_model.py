"""Log-probabilities of texts under an n-gram model whose pair counts live in a Bloom filter.

Word counts are exact. Counts of word pairs are rounded down to powers of two, and a
pair of level ``n`` is entered in the filter ``n`` times, as (pair, 1) to (pair, n).
Its count is read back by asking for one level after the other until one is missing.
The filter grows with the corpus. It is cut into segments, each pair lying in one, and
goes to the workers in blocks of bounded size: every block adds the gains of its pairs to
the scores. The commonest words go to the workers too; counts of rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.scratch import Scratch
from panelspark.llm.words import Words, mix, text_chunks
from panelspark.session import materialize

#: The most words whose counts are sent to the workers.
COMMON_WORDS = 1 << 20
#: Bytes of the filter that are sent to the workers at a time, if a segment is not larger.
BLOCK_BYTES = 64 << 20
#: Pairs seen once say little; none is entered at any size.
LEAST_PAIR_COUNT = 2
#: Weight of the word's own frequency against its count after the word before.
SMOOTHING = 2000.0
BITS_AN_ENTRY, PROBES = 12, 5
#: Training words for each segment of the filter, and words counted at a time in a task.
SEGMENT_WORDS, BUFFER_WORDS = 1 << 21, 1 << 21
#: The hash of the end of a text, which is a token.
END = np.uint64(0x5EED)


def tokens_with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, and the first token of each text."""
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before; the first follows an end."""
    return mix(np.concatenate([[END], tokens[:-1]]).astype(np.uint64) * np.uint64(3) + tokens)


class PairFilter:
    """Consecutive segments of a log-frequency Bloom filter, from segment ``low`` of ``total`` on."""

    def __init__(self, segments: list[np.ndarray], low: int = 0, total: int | None = None) -> None:
        self.bits = np.concatenate(segments)
        self.first = np.cumsum([0, *map(len, segments)])
        self.low, self.total = low, total or len(segments)

    @staticmethod
    def build(rest: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The bits of one segment."""
        levels = np.log2(counts).astype(np.int64) + 1
        size = max(8, int(levels.sum()) * BITS_AN_ENTRY // 8)
        bits = np.zeros(8 * size, dtype=bool)
        for level in range(1, levels.max(initial=0) + 1):
            step = mix(rest[levels >= level] + np.uint64(level << 33))
            for _ in range(PROBES):
                bits[_place(step, np.uint64(8 * size))] = True
                step = mix(step)
        return np.packbits(bits, bitorder="little")

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The lower end of each pair's count, 0 if it is not held."""
        segment = split_pair(pairs, self.total)[0] - self.low
        inside = np.flatnonzero((segment >= 0) & (segment < len(self.first) - 1))
        distinct, place = np.unique(pairs[inside], return_inverse=True)
        segment, rest = split_pair(distinct, self.total)
        segment -= self.low
        found, left, level = np.zeros(len(distinct)), np.arange(len(distinct)), 0
        sizes = (np.diff(self.first) * 8).astype(np.uint64)
        while len(left):
            level += 1
            held, step = np.arange(len(left)), mix(rest[left] + np.uint64(level << 33))
            for _ in range(PROBES):  # most pairs fail at the first bit and are not asked for again
                own = segment[left[held]]
                at = _place(step, sizes[own]) + self.first[own] * 8
                hit = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                held, step = held[hit], mix(step[hit])
            left = left[held]
            found[left] = 2.0 ** (level - 1)
        out = np.zeros(len(pairs))
        out[inside] = np.where(found < LEAST_PAIR_COUNT, 0, found)[place]
        return out


def _place(step: np.ndarray, bits: np.ndarray | np.uint64) -> np.ndarray:
    return ((step >> np.uint64(32)) * bits >> np.uint64(32)).astype(np.int64)


def split_pair(pairs: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The segment of each pair hash, and the 32 bits that tell it apart there."""
    return ((pairs >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF)


@dataclass
class LanguageModel:
    """Exact word counts (a table ``word, n``), their sums, the commonest words, and the pair filter.

    ``pairs`` is a table ``segment, bits``; ``blocks`` are the first segments of the
    parts in which it is sent to the workers, and the number of segments.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    common: Broadcast
    pairs: DataFrame
    blocks: list[int]

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` ids with ``n_tokens, n_known, base_score, score``.

        ``base_score`` is the log10 probability by word counts plus one, ``score`` that
        of the model. A null text is empty and has its end as only token. Repeated rows
        stay repeated; an empty table gives an empty result; other columns are ignored.

        The model's probability of a word is its share, times a weight that depends on
        the word before, times a gain if the pair is held. So a text's score is a sum
        over its words and one over its pairs, which blocks of the filter add to.
        """
        total = F.lit(float(self.tokens + self.distinct + 1))
        texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").selectExpr("*", "xxhash64(doc_id, text) key")
        with Scratch(docs.sparkSession, "text-scores") as scratch:
            seen = []
            for block in range(len(self.blocks) - 1):
                pairs = self._send(block)
                part = texts.mapInArrow(self._sums(pairs, block == 0), _SUMS)
                part = part.withColumns({"block": F.lit(block), "row": F.monotonically_increasing_id()})
                seen.append(scratch.save(part, f"seen-{block}"))
                pairs.unpersist()
            parts = reduce(DataFrame.unionByName, seen)
            rare = parts.select("block", "row", F.inline("rare")).join(self.counts, "word", "left")
            count = F.coalesce("n", F.lit(0))
            once = F.col("block") == 0
            rare = rare.groupBy("block", "row").agg(
                F.sum(((count > 0) & once).cast("long")).alias("more_known"),
                F.sum(F.when(once, F.log10((count + 1) / total))).alias("more_base"),
                F.sum(F.when(once, F.log10(SMOOTHING / (count + SMOOTHING)))).alias("more_weight"),
                F.sum(F.log10(1 + F.least("pair", count) * total / (SMOOTHING * (count + 1)))).alias("more_gain"),
            )
            added = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
            parts = parts.join(rare, ["block", "row"], "left").select(
                "block", "key", "doc_id", "n_tokens", *(added(name).alias(name) for name in ("known", "base", "weight", "gain"))
            )
            scored = parts.where(once)
            if len(seen) > 1:
                # repeated rows have one key and equal gains
                later = parts.where(~once).groupBy("key", "block").agg(F.max("gain").alias("later")).groupBy("key").agg(F.sum("later").alias("later"))
                scored = scored.join(later, "key", "left").withColumn("gain", F.col("gain") + F.coalesce("later", F.lit(0.0)))
            scored = scored.select(
                "doc_id",
                "n_tokens",
                F.col("known").alias("n_known"),
                F.col("base").alias("base_score"),
                (F.col("base") + F.col("weight") + F.col("gain")).alias("score"),
            )
            return materialize(scored, "text-scores")

    def _send(self, block: int) -> Broadcast:
        low, high = self.blocks[block : block + 2]
        held = self.pairs.where(F.col("segment").between(low, high - 1)).collect()
        parts = {r.segment: np.frombuffer(r.bits, np.uint8) for r in held}
        empty = np.zeros(8, np.uint8)
        pairs = PairFilter([parts.get(s, empty) for s in range(low, high)], low, self.blocks[-1])
        return self.pairs.sparkSession.sparkContext.broadcast(pairs)

    def _sums(self, pairs: Broadcast, every_word: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Sums of each text over the pairs held, and over all words if ``every_word``; words not sent are listed."""
        common, total = self.common, float(self.tokens + self.distinct + 1)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words_held, counts_held = common.value
            for batch in batches:
                for row, words in text_chunks(batch.column(1)):
                    tokens, first = tokens_with_ends(words)
                    pair = pairs.value.counts(pairs_of(tokens))
                    asked = np.arange(len(tokens)) if every_word else np.flatnonzero(pair)
                    pair, count = pair[asked], look_up(words_held, counts_held, tokens[asked])
                    known, texts = count > 0, len(first) - 1
                    text = np.searchsorted(first, asked, "right") - 1
                    sums = [
                        np.where(known, np.log10((count + 1) / total), 0),
                        np.log10(SMOOTHING / (count + SMOOTHING)),
                        np.log10(1 + np.minimum(pair, count) * total / (SMOOTHING * (count + 1))),
                    ]
                    rare = np.flatnonzero(~known)
                    ends = np.searchsorted(text[rare], np.arange(texts + 1)).astype(np.int32)
                    listed = pa.StructArray.from_arrays([pa.array(tokens[asked[rare]].view(np.int64)), pa.array(pair[rare])], ["word", "pair"])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(row, texts),
                            batch.column(2).slice(row, texts),
                            pa.array(np.diff(first)),
                            pa.array(np.bincount(text[known], minlength=texts)),
                            *(pa.array(np.bincount(text, x, texts)) for x in sums),
                            pa.ListArray.from_arrays(pa.array(ends), listed),
                        ],
                        ["doc_id", "key", "n_tokens", "known", "base", "weight", "gain", "rare"],
                    )

        return rows


_SUMS = (
    "doc_id long, key long, n_tokens long, known long, base double, weight double, gain double, "
    "rare array<struct<word: long, pair: double>>"
)


def look_up(held: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The count of each token among the sorted ``held``, 0 if it is not there."""
    if not len(held):
        return np.zeros(len(tokens), dtype=np.int64)
    distinct, place = np.unique(tokens, return_inverse=True)
    at = np.minimum(np.searchsorted(held, distinct), len(held) - 1)
    return np.where(held[at] == distinct, counts[at], 0)[place]


def _buffered(batches: Iterator[pa.RecordBatch], make) -> Iterator[np.ndarray]:
    """``make(tokens)`` of every chunk of text, joined up to about ``BUFFER_WORDS`` and counted."""
    held, size = [], 0
    for batch in batches:
        for _, words in text_chunks(batch.column(0)):
            held.append(make(tokens_with_ends(words)[0]))
            size += len(held[-1])
            if size >= BUFFER_WORDS:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def _word_counts(texts: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in _buffered(batches, lambda tokens: tokens):
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pair_segments(texts: DataFrame, segments: int) -> DataFrame:
    """Columns ``segment, bits``: the filter of all pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, counts in _buffered(batches, pairs_of):
            segment, rest = split_pair(pairs, segments)
            cuts = np.searchsorted(segment, np.arange(segments + 1))
            held = np.flatnonzero(np.diff(cuts))
            parts = [(rest[cuts[s] : cuts[s + 1]].astype("<u4"), counts[cuts[s] : cuts[s + 1]].astype("<u4")) for s in held]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held), pa.array([r.tobytes() for r, _ in parts]), pa.array([c.tobytes() for _, c in parts])],
                ["segment", "pairs", "counts"],
            )

    def build(table: pa.Table) -> pa.Table:
        pairs, counts = (np.frombuffer(b"".join(table[name].to_pylist()), dtype="<u4") for name in ("pairs", "counts"))
        distinct, place = np.unique(pairs, return_inverse=True)
        total = np.bincount(place, counts)
        often = total >= LEAST_PAIR_COUNT
        bits = PairFilter.build(distinct[often].astype(np.uint64), total[often])
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([bits.tobytes()])})

    counted = texts.mapInArrow(count, "segment long, pairs binary, counts binary")
    return counted.groupBy("segment").applyInArrow(build, "segment long, bits binary")


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from all texts of ``docs``; a null text counts as empty.

    A word is common if it occurs at least as often as the smallest power of two that
    leaves ``COMMON_WORDS`` words at most.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    counts = materialize(_word_counts(texts), "word-counts")
    octave: Column = F.floor(F.log2("n")).cast("int")
    sizes = counts.groupBy(octave.alias("octave")).agg(F.count("*"), F.sum("n")).collect()
    distinct, tokens = sum(r[1] for r in sizes), sum(r[2] for r in sizes)
    floor = min((f for f in range(65) if sum(r[1] for r in sizes if r[0] >= f) <= COMMON_WORDS), default=64)
    held = counts.where(octave >= floor).toArrow()
    words = np.asarray(held["word"]).view(np.uint64)
    order = np.argsort(words)
    common = spark.sparkContext.broadcast((words[order], np.asarray(held["n"])[order]))
    segments = 1 + tokens // SEGMENT_WORDS
    pairs = materialize(_pair_segments(texts, segments), "word-pairs")
    blocks, size = [0], 0
    for segment, n in sorted(map(tuple, pairs.select("segment", F.length("bits")).collect())):
        if size and size + n > BLOCK_BYTES:
            blocks, size = [*blocks, segment], 0
        size += n
    return LanguageModel(counts, tokens, distinct, common, pairs, [*blocks, segments])
