"""Near-equal groups against a comparison of all pairs."""

import random

from panelspark.llm.shingle_join import similar_groups


def brute_force(rows, size, percent):
    """Set sizes and smallest reachable ids, from every pair of rows."""
    sets = []
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        own = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
        sets.append((doc_id, own))
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets)


def edited_copies(seed, texts, copies):
    """Made-up word salad with copies that differ in a few words."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(texts):
        words = rnd.choices(vocabulary, k=rnd.choice([1, 2, 3, 5, 9, 14, 40, 90, 200, 700]))
        for _ in range(rnd.randint(1, copies)):
            own = list(words)
            for _ in range(rnd.choice([0, 0, 1, 1, 2, 4, 8])):
                own[rnd.randrange(len(own))] = rnd.choice(vocabulary)
            rows.append((len(rows), " ".join(own)))
    return rows


def groups(spark, rows, **how):
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), **how)
    return sorted(map(tuple, found.collect()))


def test_equals_all_pairs_at_three_words_and_nine_tenths(spark):
    rows = edited_copies(1, 60, 12)
    rows += [(5000, None), (5001, ""), (5002, " \t "), (5003, "W1  w2"), (5004, "w1 W2\n"), (5005, "w1 w2 w3 w4")]
    assert groups(spark, rows, shingle_words=3, similarity=0.9) == brute_force(rows, 3, 90)


def test_equals_all_pairs_at_five_words_and_eight_tenths(spark):
    rows = edited_copies(2, 50, 14)
    assert groups(spark, rows) == brute_force(rows, 5, 80)


def test_one_large_group_of_edited_copies(spark):
    rnd = random.Random(3)
    base = [f"w{rnd.randrange(900)}" for _ in range(150)]
    rows = []
    for i in range(500):
        own = list(base)
        for _ in range(rnd.randint(0, 6)):
            own[rnd.randrange(150)] = f"x{rnd.randrange(900)}"
        rows.append((i, " ".join(own)))
    assert groups(spark, rows, shingle_words=3, similarity=0.9) == brute_force(rows, 3, 90)


def test_empty_table_and_clashing_columns(spark):
    assert groups(spark, []) == []
    docs = spark.createDataFrame([(1, "a b c", 7, 8), (2, "a b c", 7, 8)], "doc_id long, text string, rep long, id long")
    assert sorted(map(tuple, similar_groups(docs).collect())) == [(1, 1, 1), (2, 1, 1)]


def test_one_id_with_two_texts_connects_both(spark):
    words = [f"w{i}" for i in range(60)]
    first, second = " ".join(words[:30]), " ".join(words[30:])
    rows = [(1, first), (2, first), (2, second), (3, second + " end"), (4, "else where")]
    assert [(i, c) for i, _, c in groups(spark, rows)] == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]
