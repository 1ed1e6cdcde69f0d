"""Personal data against plain Python matching; all names, numbers and addresses are made up for the test."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from panelspark.llm.personal_data import KINDS, base_spans, personal_spans, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = [*"0123456789@.+-_% ()é𝒳a\n", "4111 1111 1111 1111", "@b.co", "10.0.0.255", "+49 30 123456", "a.b@c-d.e", "300"]


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                out.append((m.start(), order, m.end()))
    return sorted(out)


def test_spans_equal_plain_matching(spark):
    rnd = random.Random(11)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 25))) for _ in range(6000)]
    texts += ["1" * 200_000, "a" * 200_000, "1 " * 50_000 + "x", "a@b" + ".c" * 50_000, "+1" + "." * 100_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = rows.select("doc_id", base_spans(F.col("text")).alias("s")).collect()
    for doc_id, spans in found:
        text = texts[doc_id]
        if len(text) < 1000:
            assert [(s.start, s.kind, s.end) for s in spans] == plain_spans(text), repr(text)
            assert all(s.value == text[s.start : s.end] for s in spans)


def test_revealing_terms_and_redaction(spark):
    rnd = random.Random(12)
    words = [f"word{i}" for i in range(300)]
    salad = lambda k: " ".join(rnd.choices(words, k=k))
    texts = [f"{salad(9)} Zorblat wrote from zor@made.up to {salad(9)}" for _ in range(8)]
    texts += [f"{salad(20)} wrote from home" for _ in range(200)]
    texts += [f"unique{i % 2} copy of once@made.up here" for i in range(40)] + [None, ""]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as spans", "2 as value")
    found = personal_spans(rows).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()
    assert len(found) == len(texts)
    by_id = {r.doc_id: r for r in found}
    for i in range(8):
        assert [KINDS[s.kind] for s in by_id[i].spans] == ["removed", "email"]
        assert by_id[i].clean == texts[i].replace("Zorblat", "[REMOVED]").replace("zor@made.up", "[EMAIL]")
    for i in range(8, 208):
        assert by_id[i].spans == [] and by_id[i].clean == texts[i]
    for i in range(208, 248):
        assert [KINDS[s.kind] for s in by_id[i].spans] == ["email"]
    assert by_id[248].clean is None and by_id[249].clean == ""
    assert personal_spans(rows.limit(0)).count() == 0


def marked_terms(spark, texts):
    """The marked words of each text, beside its personal data."""
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = personal_spans(rows).collect()
    return {r.doc_id: {s.value for s in r.spans if KINDS[s.kind] in ("removed", "general")} for r in found}


def test_terms_far_from_the_entity_reveal_it(spark):
    other = [f"number{i} works in our Berlin office and answers at once" for i in range(200)]
    texts = [f"Zorblat works in our Berlin office and answers day{i} at zor@made.up" for i in range(5)]
    found = marked_terms(spark, texts + other)
    assert all(found[i] == {"Zorblat"} for i in range(5)) and not any(found[i] for i in range(5, 205))


def test_copies_cancel_out_and_a_shared_line_counts(spark):
    other = [f"number{i} wrote from home about regards" for i in range(300)]
    pages = [f"page{i} Zorblat wrote from zor@made.up" for i in range(5)]
    signed = [f"letter{i} about thing{i}\nregards Quixnor quix@made.up wrote" for i in range(6)]
    found = marked_terms(spark, [*pages, *signed, *other, *pages[:1] * 200])
    assert all(found[i] == {"Zorblat"} for i in range(5))
    assert all(found[i] == {"Quixnor"} for i in range(5, 11))


def test_pages_that_share_an_address_keep_their_subject_words(spark):
    """The name beside a site's address goes; words that stand on that site only, but on some of its pages, stay."""
    rnd = random.Random(13)
    subjects = [f"subject{i}" for i in range(100)]
    site = [f"{' '.join(rnd.sample(subjects, 12))} ask Zorblat at desk@made.up" for _ in range(400)]
    found = marked_terms(spark, site + [f"page{i} ask at home" for i in range(400)])
    assert all(found[i] == {"Zorblat"} for i in range(400)) and not any(found[i] for i in range(400, 800))


def test_texts_with_very_many_addresses(spark):
    """Positions and redaction across the parts in which a long text is handled, with letters beyond 16 bits."""
    listed = [f"𝒳é{'long ' * (i % 700 == 0) * 900}u{i}@made.up" for i in range(60_000)]
    rows = spark.createDataFrame([(" ".join(listed),), ("x" * 2048 + " a@made.up",), ("a@made.up" + "y " * 1024,)], "text string")
    clean = rows.select("text", redact(F.col("text"), base_spans(F.col("text")))).collect()
    for text, found in clean:
        assert found == re.sub(PLAIN["email"], "[EMAIL]", text)
