"""Personal data in texts, and the words of the same texts that would give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern. Blanking
them is not enough where a word reveals them: if a name stands in the texts with an
address and in no others, the name tells the address. How much a term ``t`` discloses an
entity ``e`` is their pointwise mutual information, estimated from the corpus, as a
share of the entity's own information: 1 means that whoever reads ``t`` knows ``e``.
In documents that hold the entity, telling terms are generalised or removed.

Everything is Spark SQL expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.scratch import Scratch
from panelspark.session import materialize

# Each pattern takes runs of characters whole (possessive) and starts where a run does, or where the last match ended:
# the same matches as without, in time proportional to the text.
_LOCAL, _HOST, _OCTET = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]", "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
EMAIL, IP, CARD, PHONE, GENERAL, REMOVED = "email", "ip", "card", "phone", "general", "removed"
#: In the order in which spans with one start are listed.
KINDS = [EMAIL, IP, CARD, PHONE, GENERAL, REMOVED]
PATTERNS = {
    EMAIL: rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    IP: r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
REPLACEMENTS = {EMAIL: "[EMAIL]", IP: "[IP]", CARD: "[CARD]", PHONE: "[PHONE]", REMOVED: "[REMOVED]"}
_TERM = r"[\p{L}\p{N}_]{3,}"
#: Finding a position in a text runs over all before it, so texts are read in pieces of this size.
_PIECE_CHARS = 1024


@dataclass(frozen=True)
class Disclosure:
    """When a term gives an entity away: shares of the entity's information, and the evidence asked for."""

    generalise: float = 0.8
    remove: float = 0.95
    #: Different texts in which term and entity must stand together; copies of a text add none.
    least_texts: int = 3
    #: Least share of the entity's texts in which the term stands: a name does, a word of some page's subject does not.
    least_share: float = 0.5


def _is_personal(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == IP:
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == CARD:
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == PHONE:
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _personal_filter(kind: str) -> Callable[[Column], Column]:
    return lambda span: _is_personal(kind, span["value"])


def _located(text: Column, pattern: Column, kind: Column) -> Column:
    """Spans ``start, kind, end, value`` of all matches, in code points: the text between matches gives their places."""
    between = F.transform(F.split(text, pattern, -1), F.length)

    def spans(matches: Column) -> Column:
        ends = _running(F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, m: gap + F.length(m)), lambda x, y: x + y)
        span = lambda m, end: F.struct((end - F.length(m)).alias("start"), kind.alias("kind"), end.alias("end"), m.alias("value"))
        return F.zip_with(matches, ends, span)

    empty = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    return F.when(F.rlike(text, pattern), _once(F.regexp_extract_all(text, pattern, F.lit(0)), spans)).otherwise(empty)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` where the value is computed once, however often and in whatever loop it is read."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array joined with all before it.

    Each pass doubles how far back the values reach. A fold that gathers an array would
    copy it for every item.
    """

    def scan(values: Column) -> Column:
        passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
        steps = F.transform(F.sequence(F.lit(0), passes - 1), lambda k: F.pow(F.lit(2), k).cast("int"))

        def reach(held: Column, step: Column) -> Column:
            return F.transform(held, lambda x, i: F.when(i >= step, join(x, F.get(held, i - step))).otherwise(x))

        return F.aggregate(steps, values, reach)

    return _once(values, scan)


def base_spans(text: Column) -> Column:
    """Spans of all personal data in a text, by start and kind (a position in ``KINDS``)."""
    found = []
    for kind, pattern in PATTERNS.items():
        number = F.lit(KINDS.index(kind))
        found.append(F.filter(_located(text, F.lit(pattern), number), _personal_filter(kind)))
    return F.array_sort(F.concat(*found))


def revealing_terms(found: DataFrame, rule: Disclosure) -> DataFrame:
    """Columns ``entity, term, disclosure``: terms that give away an entity of the corpus.

    ``found`` has the columns ``text`` and ``spans`` of every document. Entities, terms
    and both together are counted in different whole texts, without the personal data.
    """
    with Scratch(found.sparkSession, "revealing-terms") as scratch:
        rest = F.lower(_blanked(F.col("text"), F.col("spans")))
        words = F.array_join(F.array_distinct(F.regexp_extract_all(rest, F.lit(_TERM), F.lit(0))), " ")
        texts = found.where("text is not null").select(
            F.xxhash64("text").alias("key"), F.array_distinct("spans.value").alias("entities"), words.alias("words")
        )
        texts = scratch.save(texts.dropDuplicates(["key"]), "texts")
        held = texts.where(F.size("entities") > 0).select(F.explode("entities").alias("entity"), "words")
        entities = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= rule.least_texts)
        pairs = held.join(entities, "entity").select("entity", "n_entity", F.explode(F.split("words", " ")).alias("term"))
        # grouped by one struct, so that the texts of a frequent entity are counted in many tasks
        pairs = pairs.where("term != ''").groupBy(F.struct("entity", "n_entity", "term").alias("pair")).agg(F.count("*").alias("n_both"))
        pairs = pairs.select("pair.*", "n_both").where(F.col("n_both") >= F.greatest(F.lit(rule.least_texts), rule.least_share * F.col("n_entity")))
        pairs = scratch.save(pairs, "pairs")
        if pairs.isEmpty():
            return materialize(pairs.select("entity", "term", F.lit(0.0).alias("disclosure")), "revealing-terms")
        held_by = texts.select(F.explode(F.split("words", " ")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
        own = F.log2(texts.count() / F.col("n_entity"))
        other = F.log2(F.col("n_term") / F.col("n_both"))
        known = pairs.join(held_by, "term").withColumn("disclosure", F.when(own > 0, 1 - other / own).otherwise(0.0))
        known = known.where(F.col("disclosure") >= rule.generalise).select("entity", "term", "disclosure")
        return materialize(known, "revealing-terms")


def personal_spans(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with a column ``spans``: ``start, kind, end, value`` of personal data and revealing terms.

    Positions are code points, the end exclusive, and ``kind`` is a position in
    ``KINDS``. Terms are marked in the documents that hold the entity they reveal. A
    null text has no spans; repeated rows stay repeated; an empty table stays empty.
    A column of ``docs`` named ``spans`` is replaced.
    """
    found = docs.withColumn("spans", base_spans(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    known = revealing_terms(found.select("text", "spans"), rule)
    if known.isEmpty():
        return found
    removed = F.col("disclosure") >= rule.remove
    entities = found.where(F.size("spans") > 0).select(F.xxhash64("text").alias("_text"), F.explode("spans.value").alias("entity"))
    marks = entities.distinct().join(known, "entity").groupBy("_text")
    marks = marks.agg(
        F.array_join(F.sort_array(F.collect_set(F.when(removed, F.col("term")))), "|").alias("_removed"),
        F.array_join(F.sort_array(F.collect_set(F.when(~removed, F.col("term")))), "|").alias("_general"),
    )
    joined = found.withColumn("_text", F.xxhash64("text")).join(marks, "_text", "left")
    joined = joined.withColumn("_rest", F.when(F.col("_removed").isNotNull(), _blanked(F.col("text"), F.col("spans"))))
    spans = [F.col("spans")]
    for name, kind in (("_removed", REMOVED), ("_general", GENERAL)):
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}_])(?:"), F.col(name), F.lit(r")(?![\p{L}\p{N}_])"))
        terms = F.when(F.length(name) > 0, _located(F.col("_rest"), pattern, F.lit(KINDS.index(kind))))
        spans.append(F.coalesce(terms, F.slice("spans", 1, 0)))
    return joined.withColumn("spans", F.array_sort(F.concat(*spans))).select(*found.columns)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind's mark; a generalised term keeps its first letter.

    Of overlapping spans the first one gives the mark, and all they cover goes.
    """
    marks = F.create_map(*(F.lit(x) for kind, mark in REPLACEMENTS.items() for x in (KINDS.index(kind), mark)))
    own = lambda s: F.coalesce(marks[s["kind"]], F.concat(F.substring(s["value"], 1, 1), F.lit(".")))
    return _replaced(text, spans, lambda s, start: F.when(s["start"] == start, own(s)).otherwise(""))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all else keeps its position."""
    return _replaced(text, spans, lambda s, start: F.repeat(F.lit(" "), s["end"] - start))


def _replaced(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mark(span, start)`` for each span; ``start`` is the first position that no earlier span covers."""

    def replaced(pieces: Column, covered: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(covered, i - 1)).otherwise(0)
            start = F.greatest(before, s["start"])
            return F.concat(_between(pieces, before, start), mark(s, start))

        return F.concat(F.array_join(F.transform(spans, part), ""), _between(pieces, F.element_at(covered, -1), F.length(text)))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE_CHARS}}}"), F.lit(0))
    covered = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, _once(pieces, lambda p: _once(covered, lambda c: replaced(p, c)))).otherwise(text)


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text cut into pieces."""
    place = lambda at: F.floor(at / _PIECE_CHARS).cast("int")
    piece = lambda at: F.coalesce(F.get(pieces, place(at)), F.lit(""))
    first, skipped = start % _PIECE_CHARS + 1, place(end) - place(start) - 1
    whole = F.when(skipped > 0, F.array_join(F.slice(pieces, place(start) + 2, skipped), "")).otherwise("")
    across = F.concat(F.substring(piece(start), first, F.lit(_PIECE_CHARS)), whole, F.substring(piece(end), F.lit(1), end % _PIECE_CHARS))
    return F.when(skipped < 0, F.substring(piece(start), first, end - start)).otherwise(across)
