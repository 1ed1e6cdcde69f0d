"""Token counts and packed ids against the tokenizer itself."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from panelspark.llm.packing import Index, pack_documents
from panelspark.llm.token_counts import token_counts
from panelspark.llm.tokens import count_memory, load_tokenizer
from panelspark.session import run_dir

ODD = [*" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　ab'sT1é́ñΣİ!.日​\x00", "<|endoftext|>", "  ", "'ll", " Word,"]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return f"{os.environ['TOKENIZER_DIR']}/{request.param}"


def odd_texts(n):
    """Made-up texts of characters that tokenizers treat in special ways."""
    rnd = random.Random(7)
    return [None, "", *("".join(rnd.choices(ODD, k=rnd.randint(1, 14))) for _ in range(n)), "long " * 9000 + "x" * 5000]


def test_piecewise_counts_equal_the_library(tokenizer):
    memory, direct = count_memory(tokenizer), load_tokenizer(tokenizer)
    for text in odd_texts(20_000)[1:]:
        assert sum(memory.values(text)) == len(direct.encode(text, add_special_tokens=False).ids), repr(text)


def test_counts_and_cache(spark, tokenizer):
    texts = odd_texts(200)
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").selectExpr("*", "1 n_tokens", "2 digest")
    cache, direct = run_dir(spark, "test-counts"), load_tokenizer(tokenizer)
    expected = sorted(
        (i, len((t or "").encode()), n := len(direct.encode(t or "", add_special_tokens=False).ids), n > 1024)
        for i, t in [*enumerate(texts), (3, texts[3])]
    )
    some = token_counts(docs.limit(50), tokenizer, cache)
    assert some.count() == 50
    assert sorted(map(tuple, token_counts(docs, tokenizer, cache).collect())) == expected
    stored = spark.read.parquet(f"{cache}/*")
    assert stored.count() == len({t or "" for t in texts}) == stored.select("digest").distinct().count()
    assert token_counts(docs.limit(0), tokenizer, cache).count() == 0


def test_packed_pieces_hold_every_id_once(spark, tokenizer):
    rnd = random.Random(8)
    texts = odd_texts(300) + [" ".join(rnd.choices(["red", "green", "blue", "seven"], k=rnd.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 start", "2 ids")
    pieces = pack_documents(docs, tokenizer, window=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    direct = load_tokenizer(tokenizer)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        sizes = np.cumsum([0, *(p.length for p in own)]).tolist()
        assert [p.offset for p in own] == sizes[:-1]
        assert sizes[-1] <= 256 and sizes[-1].bit_count() == 1
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_windows_hold_related_documents(spark, tokenizer):
    rnd = random.Random(9)
    topics = [[f"{a}{b}{c}" for b in "aeiou" for c in "kmnrst"] for a in ("b", "d", "f", "g")]
    texts = [(i, " ".join(rnd.choices(topics[i % 4], k=60))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    mates = defaultdict(list)
    for p in pack_documents(docs, tokenizer, window=512).collect():
        mates[p.sequence_id].append(p.doc_id % 4)
    same = sum(t == own[0] for own in mates.values() for t in own[1:]) / sum(len(own) - 1 for own in mates.values())
    assert same > 0.7


def test_neighbours_by_common_terms_follow_those_by_rare_ones():
    names = np.arange(100, 140)
    seed = np.concatenate([[1, 2, 3], names])
    alone = [np.array([50 + i]) for i in range(20)]
    index = Index([seed, names, np.array([1, 2, 3, 4]), np.array([1, 2, 5]), np.array([1, 6]), *alone])
    assert [n for n in index.neighbours(0) if n] == [1, 2, 3, 4]
