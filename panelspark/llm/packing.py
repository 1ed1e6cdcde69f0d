"""Training sequences filled with related documents, found through a sharded BM25 index.

Each task gathers documents into index shards of bounded size. In a shard, a seed
document opens a window, and its best-scoring unused neighbours fill it. The last
one is cut where the window is full and its rest seeds the next window, so windows
have no padding. What is left at the end of a shard is cut at powers of two, which
need none either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelspark.llm.tokens import id_memory

#: Token ids in one index shard (four bytes each).
SHARD_TOKENS = 1 << 22
#: Terms of a seed document that are looked up at a time, the rarest first.
QUERY_TERMS = 24
K1, B = 1.2, 0.75


class Index:
    """BM25 postings over the token ids of a shard's documents."""

    def __init__(self, ids: list[np.ndarray]) -> None:
        self.ids = ids
        lengths = np.array([len(x) for x in ids])
        keys = np.concatenate(ids).astype(np.uint64) << np.uint64(32) | np.repeat(np.arange(len(ids)), lengths).astype(np.uint64)
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        often = np.diff(np.append(first, len(keys)))
        term = (keys[first] >> np.uint64(32)).astype(np.int64)
        self.doc = (keys[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.start = np.searchsorted(term, np.arange(term[-1] + 2))
        held = np.diff(self.start)
        self.rarity = np.log1p((len(ids) - held + 0.5) / (held + 0.5))
        self.rarity[held < 2] = 0  # in no other document
        size = K1 * (1 - B + B * lengths / lengths.mean())
        self.weight = self.rarity[term] * often * (K1 + 1) / (often + size[self.doc])

    def neighbours(self, seed: int, used: np.ndarray | None = None) -> Iterator[int]:
        """All documents not ``used`` so far that share a term with the seed: first those that share its rarest terms, best first.

        Ties go to the earlier one. More common terms are looked up only when the documents found so far are used up.
        """
        terms = np.unique(self.ids[seed])
        terms = terms[self.rarity[terms] > 0]
        terms, seen = terms[np.argsort(-self.rarity[terms], kind="stable")], np.zeros(len(self.ids), dtype=bool) if used is None else used.copy()
        for at in range(0, len(terms), QUERY_TERMS):
            spans = [slice(self.start[t], self.start[t + 1]) for t in terms[at : at + QUERY_TERMS]]
            docs = np.concatenate([self.doc[s] for s in spans])
            score = np.bincount(docs, np.concatenate([self.weight[s] for s in spans]), len(seen))
            found = np.flatnonzero((score > 0) & ~seen)
            seen[found] = True
            yield from found[np.argsort(-score[found], kind="stable")].tolist()


def fill_windows(ids: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every id once."""
    index, used = Index(ids), np.zeros(len(ids), dtype=bool)
    pieces, sequence, offset, unseen, doc = [], 0, 0, 0, None
    near: Iterator[int] = iter(())
    while True:
        if doc is None:
            doc = next((n for n in near if not used[n]), None)
            while doc is None and unseen < len(ids):
                doc, unseen = (None if used[unseen] else unseen), unseen + 1
            if doc is None:
                break
            used[doc], start = True, 0
        if offset == 0 and len(ids[doc]) - start < window:
            near = index.neighbours(doc, used)
        length = min(window - offset, len(ids[doc]) - start)
        pieces.append((doc, start, length, sequence, offset))
        start, offset = start + length, offset + length
        if start == len(ids[doc]):
            doc = None
        if offset == window:
            sequence, offset = sequence + 1, 0
    return _cut_last(pieces, sequence, offset)


def _cut_last(pieces: list[tuple[int, int, int, int, int]], last: int, size: int) -> list[tuple[int, int, int, int, int]]:
    """Cut the last sequence of ``size`` ids into sequences whose lengths are powers of two, the longest first."""
    done = [p for p in pieces if p[3] != last]
    left = [p for p in pieces if p[3] == last]
    low = 0
    for part, bit in enumerate(b for b in reversed(range(size.bit_length())) if size >> b & 1):
        high = low + (1 << bit)
        for doc, start, length, _, offset in left:
            a, b = max(offset, low), min(offset + length, high)
            if a < b:
                done.append((doc, start + a - offset, b - a, last + part, a - low))
        low = high
    return done


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``window`` token ids.

    Columns: ``doc_id, start, length`` (which ids of the document), ``ids`` (unsigned
    32-bit little-endian), ``doc_tokens``, ``sequence_id, offset``. A document's ids
    are those of its text and ``end_id``; a null or empty text has only the latter.
    Repeated rows are packed as often as they occur. An empty table gives an empty
    result; other columns are ignored. A sequence is either full or as long as a
    power of two. Every piece of a document comes from one task, so a rerun task
    replaces all of it.
    """

    def pack(shard: list[tuple[int, bytes]], first: int) -> Iterator[pa.RecordBatch]:
        pieces = fill_windows([np.frombuffer(ids, dtype="<u4") for _, ids in shard], window)
        for at in range(0, len(pieces), 1000):
            own = pieces[at : at + 1000]
            doc, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*own, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard[d][0] for d in doc], pa.int64()),
                    pa.array(start),
                    pa.array(length),
                    pa.array([shard[d][1][4 * s : 4 * (s + n)] for d, s, n, _, _ in own], pa.binary()),
                    pa.array([len(shard[d][1]) // 4 for d in doc], pa.int64()),
                    pa.array(sequence + first),
                    pa.array(offset),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end = id_memory(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        shard, size, first = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = b"".join(memory.values(text.as_py() or "")) + end
                shard.append((doc_id.as_py(), ids))
                size += len(ids) // 4
                if size >= SHARD_TOKENS:
                    yield from pack(shard, first)
                    first += size  # more than the shard's sequences
                    shard, size = [], 0
        if shard:
            yield from pack(shard, first)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        rows,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
