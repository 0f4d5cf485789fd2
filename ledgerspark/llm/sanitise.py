"""Personal data: spans of emails, addresses, card and phone numbers, and of terms that give them away.

Everything runs as Spark expressions. A term in a text with a protected value
discloses it as far as the term's information about the value reaches the
value's own information: PMI(value; term) / -log p(value), with probabilities
estimated by counting the different texts of the whole corpus. Terms at or above
a threshold, and together with the value more often than chance explains, are
replaced in the same way as the values.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import materialise

#: What a value of each kind looks like. Possessive quantifiers and the look-behinds change no match; they keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{M}\p{N}]++"
#: Share of a value's information that a term may disclose.
DISCLOSURE = 0.9
#: How many unrelated terms may be taken for related to a value, as expected from chance over the whole vocabulary.
CHANCE = 0.05
#: Words on either side of a term by which copies of one passage are known.
_AROUND = 3
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where lambdas inside the body use it."""
    return F.transform(F.array(value), body)[0]


def _append_totals(values: Column) -> Column:
    start = F.array().cast("array<int>")
    return F.aggregate(values, start, lambda acc, v: F.array_append(acc, v + F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0))))


def running_totals(values: Column) -> Column:
    """The running totals of an array of integers; long arrays are summed in blocks."""

    def joined(parts: Column) -> Column:
        ends = _append_totals(F.transform(parts, lambda p: F.element_at(p, -1)))
        return _let(ends, lambda e: F.flatten(F.transform(parts, lambda p, k: F.transform(p, lambda v: v + F.when(k == 0, 0).otherwise(e[k - 1])))))

    def parts(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array), F.lit(_BLOCK))
        return F.transform(starts, lambda at: _append_totals(F.slice(array, at, F.lit(_BLOCK))))

    return _let(values, lambda array: F.when(F.size(array) == 0, F.array().cast("array<int>")).otherwise(_let(parts(array), joined)))


def match_positions(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``end`` (exclusive, in code points) and ``value``."""

    def structs(matches: Column, pieces: Column) -> Column:
        steps = F.zip_with(F.slice(pieces, F.lit(1), F.size(matches)), matches, lambda p, m: F.char_length(p) + F.char_length(m))
        fields = lambda end, k: F.struct((end - F.char_length(matches[k])).alias("start"), end.alias("end"), matches[k].alias("value"))
        return F.transform(running_totals(steps), fields)

    def placed(matches: Column) -> Column:
        pieces = F.when(F.size(matches) > 0, F.split(text, pattern, -1)).otherwise(F.array(F.lit("")))
        return _let(pieces, lambda p: structs(matches, p))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _passes_luhn(digits: Column) -> Column:
    def weighted(k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda acc, k: acc + weighted(k)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: _let(F.ltrim(p, F.lit("0")), lambda n: (F.char_length(n) <= 3) & (F.lpad(n, 3, "0") <= "255")))
    if kind == "card":
        return _let(digits, lambda d: F.when(F.char_length(d).between(16, 19), _passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def _values(text: Column, kind: str) -> Column:
    valid = F.filter(match_positions(text, PATTERNS[kind]), lambda m: _is_valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), *[m[c].alias(c) for c in ("start", "end", "value")]))


def personal_data(text: Column) -> Column:
    """The valid values in a text by kind, then start: structs of ``kind``, ``start``, ``end`` and ``value``.

    Matches of a kind do not overlap each other; those of different kinds may.
    A match that fails its check (parts of an address over 255, a card number
    of other than 16 to 19 digits or with a wrong check digit, a phone number of
    other than 8 to 15 digits) is dropped whole. NULL counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_values(text, kind) for kind in PATTERNS])


def _merged(spans: Column) -> Column:
    """The spans in order of their start, those that overlap joined into one under the first one's kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (span["start"] < last["end"]), joined).otherwise(F.array_append(done, span))

    return F.aggregate(ordered, F.slice(ordered, F.lit(1), F.lit(0)), add)


def _replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with ``by`` of every span in its place; there must be a span."""

    def rebuilt(merged: Column) -> Column:
        def part(span: Column, k: Column) -> Column:
            at = F.when(k == 0, 0).otherwise(merged[k - 1]["end"])
            return F.concat(F.substring(text, at + 1, span["start"] - at), by(span))

        rest = F.substring(text, F.element_at(merged, -1)["end"] + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(merged, part), ""), rest)

    return _let(_merged(spans), rebuilt)


def _terms(texts: DataFrame) -> DataFrame:
    """The words outside the ``values`` of each ``text``: ``key``, ``start``, ``end``, ``term`` and ``context``, a hash of the words around it."""
    blanked = _replaced(F.col("text"), F.col("values"), lambda v: F.repeat(F.lit(" "), v["end"] - v["start"]))
    words = texts.select("key", blanked.alias("rest")).select("key", match_positions(F.col("rest"), TERM).alias("words"))
    words = words.select("key", "words", F.transform("words", lambda w: F.lower(w["value"])).alias("terms"))
    context = lambda k: F.xxhash64(*[F.get("terms", k + step) for step in range(-_AROUND, _AROUND + 1)])
    fields = lambda w, k: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.get("terms", k).alias("term"), context(k).alias("context"))
    return words.select("key", F.explode(F.transform("words", fields)).alias("t")).select("key", "t.*")


def count_terms(docs: DataFrame, text: str) -> DataFrame:
    """In how many different texts each ``term`` occurs (``with_term``), for terms of more than one text."""
    texts = docs.groupBy(F.xxhash64(text).alias("key")).agg(F.first(text).alias("text"))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term")
    return texts.select(words).groupBy("term").agg(F.count(F.lit(1)).alias("with_term")).where("with_term > 1")


def _log_choose(n: Column, k: Column) -> Column:
    """The logarithm of the number of ways to choose ``k`` of ``n``, by Gosper's formula for factorials."""

    def factorial(x: Column) -> Column:
        x = F.greatest(x, F.lit(1)).cast("double")
        return x * F.log(x) - x + F.log((2 * x + 1 / 3) * math.pi) / 2

    return factorial(n) - factorial(k) - factorial(n - k)


def disclosing_terms(values: DataFrame, terms: DataFrame, known: DataFrame, texts: int, disclosure: float, chance: float) -> DataFrame:
    """Pairs of ``entity`` and ``term`` in which the term discloses the protected value.

    ``values`` has a row for each ``entity`` and text ``key``, with the number of
    texts ``with_entity``; ``terms`` has the terms of these texts, ``known`` is
    the result of ``count_terms`` and ``texts`` the number of different texts.

    A term that is unrelated to a value stands in k given texts of its own with a
    probability that falls with every text, so two texts can be enough for a rare
    value. Texts in which the same words surround the term count once, as copies
    of one passage prove nothing. In a single text all its rare words stand with
    the value alike, so one text proves nothing either.
    """
    count, total = F.count(F.lit(1)), F.lit(float(max(texts, 1)))
    information = F.log(total / F.col("with_entity"))

    def discloses(near: Column) -> Column:
        shared = F.log(near * total / (F.col("with_entity") * F.col("with_term")))
        return (information > 0) & (shared >= disclosure * information - 1e-9)

    used = terms.groupBy("key", "term").agg(F.bit_xor("context").alias("context")).join(known, "term")
    pairs = used.join(values, "key").where(discloses(F.least("with_entity", "with_term")))
    by = ["entity", "term", "with_entity", "with_term"]
    pairs = pairs.groupBy(*by, "context").agg(count.alias("n")).groupBy(*by).agg(F.sum("n").alias("near"), count.alias("uses"))
    uses = F.col("uses")
    unrelated = _log_choose(F.col("with_entity"), uses) + _log_choose(F.col("with_term"), uses) - _log_choose(total, uses)
    supported = (uses > 1) & (unrelated + math.log(max(known.count(), 1)) <= math.log(chance))
    return pairs.where(discloses(F.col("near")) & supported).select("entity", "term")


def find_personal_data(docs: DataFrame, text: str = "text", id_column: str = "doc_id", disclosure: float = DISCLOSURE, chance: float = CHANCE) -> DataFrame:
    """All spans of every document: the protected values and the terms that disclose them.

    Returns ``id``, ``key`` (a hash of the text, which tells rows with equal ids
    apart) and ``spans``, structs of ``kind``, ``start`` and ``end`` (exclusive)
    in code points, by kind as in ``PATTERNS`` with ``term`` last, then by
    start. Documents without personal data have no spans. Repeated rows give
    repeated rows; an empty table gives an empty result.
    """
    filled = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = filled.select("id", F.xxhash64("text").alias("key"), personal_data(F.col("text")).alias("values"), "text")
    found = materialise(found.withColumn("text", F.when(F.size("values") > 0, F.col("text"))), "personal-data")
    holding = found.where(F.col("text").isNotNull())
    entity = F.xxhash64("value.kind", F.lower("value.value")).alias("entity")
    values = holding.select("key", F.explode("values").alias("value")).select("key", entity).distinct()
    holders = values.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).where("with_entity > 1")
    values = materialise(values.join(holders, "entity"), "shared-values")
    texts = holding.join(values.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    terms = materialise(_terms(texts), "terms")
    known = materialise(count_terms(filled, "text"), "known-terms")
    telling = disclosing_terms(values, terms, known, found.select("key").distinct().count(), disclosure, chance)
    spans = (
        telling.join(values, "entity").select("key", "term").distinct().join(terms, ["key", "term"])
        .groupBy("key").agg(F.array_sort(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms"))
    )
    plain = F.transform("values", lambda v: F.struct(v["kind"].alias("kind"), v["start"].alias("start"), v["end"].alias("end")))
    joined = found.drop("text").join(spans, "key", "left")
    return joined.select("id", "key", F.when(F.col("terms").isNull(), plain).otherwise(F.concat(plain, "terms")).alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, such as ``<EMAIL>``."""
    return _replaced(text, spans, lambda s: F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))


def mask_personal_data(docs: DataFrame, text: str = "text", id_column: str = "doc_id", **thresholds: float) -> DataFrame:
    """The documents with all personal data in ``text`` generalised to its kind; all rows and columns stay."""
    found = find_personal_data(docs, text, id_column, **thresholds).where(F.size("spans") > 0).dropDuplicates(["id", "key"])
    found = found.select(F.col("id").alias("__id"), F.col("key").alias("__key"), F.col("spans").alias("__spans"))
    joined = docs.join(found, F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__key")), "left")
    masked = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(mask_spans(F.col(text), F.col("__spans")))
    return joined.withColumn(text, masked).select(*docs.columns)
