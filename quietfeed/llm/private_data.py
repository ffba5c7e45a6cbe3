"""Personal data: identifiers found by pattern, and words that give an identifier away.

Identifiers are e-mail addresses, IP addresses, card numbers and phone numbers.  The
corpus then shows which words keep company with one identifier: how much of the
information about the identifier does the word carry?  Such words are removed or
generalised in the documents that name the identifier, since a text is not anonymous
while they stand.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored
from quietfeed.llm.words import bind, word_array
from quietfeed.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "generalise", "remove")

# A run of the leading class can only match from its start, or from where the last match
# ended (\G); without that, long runs would be searched again from each character.
# Possessive quantifiers keep long matches off the stack.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Four parts of at most 255, leading zeros allowed.
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: Array elements handled together where a text has very many matches.
BLOCK = 256


@dataclass(frozen=True)
class DisclosureRules:
    """A word is company of an identifier wherever it stands in a text that names it.  It
    needs ``min_contexts`` different texts as evidence, so copies of one text prove
    nothing.  What it carries is a lower bound, ``deviations`` standard deviations under the
    share seen, so a few chance meetings with a common identifier don't count.  Words that carry at least ``generalise_at`` of the information about the
    identifier are generalised, from ``remove_at`` on they are removed."""

    min_contexts: int = 3
    deviations: float = 2.0
    generalise_at: float = 0.7
    remove_at: float = 0.9


def running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``start`` and then each value combined with all before it.

    ``step`` must be associative, with ``start`` as its neutral element.  Appending copies the
    array, so blocks of BLOCK values are scanned on their own and then moved by what stands before them.
    """
    def scan(part: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, v: F.array_append(done, step(F.element_at(done, -1), v)))

    def joined(blocks: Column) -> Column:
        before = scan(F.transform(blocks, lambda b: F.element_at(b, -1)))
        moved = bind(before, lambda sums: F.transform(blocks, lambda b, i: F.transform(
            F.slice(b, 2, BLOCK), lambda v: step(F.get(sums, i), v))))
        return F.concat(F.array(start), F.flatten(moved))

    return bind(values, lambda all_values: bind(F.transform(_blocks(all_values), scan), joined))


def _blocks(values: Column) -> Column:
    """An array cut into arrays of BLOCK elements."""
    firsts = F.filter(F.sequence(F.lit(1), F.size(values) + 1, F.lit(BLOCK)), lambda i: i <= F.size(values))
    return F.transform(firsts, lambda i: F.slice(values, i, BLOCK))


def matches(text: Column, pattern: Column | str) -> Column:
    """Array of (start, end, value) of all matches, in code points, end exclusive."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def placed(both: Column) -> Column:
        found, gaps = both["found"], both["gaps"]
        lengths = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        ends = running(lengths, F.lit(0), lambda a, b: a + b)
        return bind(ends, lambda e: F.transform(found, lambda m, i: F.struct(
            (F.get(e, i + 1) - F.length(m)).alias("start"), F.get(e, i + 1).alias("end"), m.alias("value"))))

    return bind(F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                         F.split(text, pattern, -1).alias("gaps")), placed)


def _luhn(digits: Column) -> Column:
    """From the right, every second digit counts twice, with the digits of the product added."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    total = F.aggregate(
        F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)


def identifiers(text: Column) -> Column:
    """Array of (start, kind number, end, value) of the identifiers in a text, in order."""
    some_digits = text.rlike("[0-9]{2}|[0-9][. -][0-9]")
    rules = (
        (F.contains(text, F.lit("@")), EMAIL, None),
        (some_digits, IP, lambda v: v.rlike(IP_PARTS)),
        (some_digits, CARD, _is_card),
        (F.contains(text, F.lit("+")), PHONE, lambda v: F.length(_digits(v)).between(10, 15)),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    parts = []
    for number, (likely, pattern, valid) in enumerate(rules):
        found = matches(text, pattern)
        found = found if valid is None else F.filter(found, lambda m: valid(m["value"]))
        shaped = F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))
        parts.append(F.when(likely, shaped).otherwise(none))
    return F.sort_array(F.concat(*parts))


def _context(words: Column) -> Column:
    """Equal for copies of a text, also for most with a few changed words: the least of two hashes over its pairs of neighbouring words."""
    return F.xxhash64(*[F.array_min(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(F.lit(n), a, b)))
                        for n in range(2)])


def _disclosing_terms(found: DataFrame, docs: DataFrame, text: str, rules: DisclosureRules) -> DataFrame:
    """(identifier, term, remove) of the words that give an identifier away.

    Shares are shares of documents.  With p(e) of the documents naming the identifier and
    p(e|w) of those holding the word, the word carries log(p(e|w)/p(e)) / log(1/p(e)) of the
    information: 0 for a word that is nothing special, 1 for one never seen without it.
    p(e|w) is the lower end of its Wilson interval, with copies of a text as one observation.
    """
    names = found.where(F.size("spans") > 0).select("key", F.explode(F.array_distinct("spans.value")).alias("identifier"))
    # An identifier in fewer documents can't have as many different texts.
    named = names.groupBy("identifier").agg(F.count("*").alias("named_in")).where(F.col("named_in") >= rules.min_contexts)
    named = stored(named, "recurring-identifiers")
    holders = names.join(named, "identifier").groupBy(F.col("key").alias("holder")).agg(F.collect_set("identifier").alias("identifiers"))
    texts = docs.join(stored(holders, "texts-with-recurring-identifiers"), F.col("key") == F.col("holder"))
    # The identifiers are no company of each other; they are taken out anyway.
    company = F.filter(F.array_distinct("words"), lambda w: w.rlike(r"\p{L}{3}") & ~F.exists("identifiers", lambda i: F.contains(w, i)))
    texts = texts.select("identifiers", word_array(F.col(text)).alias("words")).select(
        "identifiers", _context(F.col("words")).alias("context"), company.alias("company"))
    terms = texts.select("context", "company", F.explode("identifiers").alias("identifier")).select(
        "context", "identifier", F.explode("company").alias("term"))
    terms = terms.groupBy("identifier", "term").agg(F.count("*").alias("together"), F.count_distinct("context").alias("contexts"))
    terms = terms.where(F.col("contexts") >= rules.min_contexts)
    usual = F.col("named_in") / F.lit(max(found.count(), 1))
    seen, spread = F.col("together") / F.col("seen_in"), rules.deviations ** 2
    trials = F.col("contexts") / seen
    least = (seen + spread / (2 * trials) - rules.deviations * F.sqrt(
        F.greatest(seen * (1 - seen), F.lit(0.0)) / trials + spread / (4 * trials * trials))) / (1 + spread / trials)
    share = F.log(least / usual) / F.log(1 / usual)
    terms = stored(terms.join(named, "identifier").where(usual < 1), "company-of-identifiers")
    # All words are counted where they are read, and only the counts meet the terms.
    words = docs.select(F.explode(F.array_distinct(word_array(F.col(text)))).alias("word"))
    counted = words.groupBy("word").agg(F.count("*").alias("seen_in"))
    return terms.join(counted, F.col("term") == F.col("word")).withColumn("carried", share).where(
        F.col("carried") >= rules.generalise_at).select("identifier", "term", (F.col("carried") >= rules.remove_at).alias("remove"))


def find_private(docs: DataFrame, ident: str = "doc_id", text: str = "text",
                 rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """All spans of personal data, one row for each input row.

    Returns ``ident``, ``key`` (a hash of id and text, by which spans can be joined to the
    documents) and ``spans``, an array of (start, kind, end) ordered by start and kind,
    where kind is an index into KINDS.  A null or empty text has no spans.  Repeated rows
    get the same spans; no other column of the input is used.
    """
    keyed = docs.select(F.col(ident).alias("ident"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("ident", "text"))
    found = keyed.select("ident", "key", identifiers(F.col("text")).alias("spans"))
    found = stored(found, "identifiers")
    terms = stored(_disclosing_terms(found, keyed, "text", rules), "disclosing-terms")
    hit = found.where(F.size("spans") > 0).select("key", F.explode("spans.value").alias("identifier"))
    hit = hit.join(terms, "identifier").groupBy("key").agg(
        F.collect_set(F.when(F.col("remove"), F.col("term"))).alias("removed"),
        F.collect_set(F.when(~F.col("remove"), F.col("term"))).alias("general"))
    hit = stored(hit, "texts-with-disclosing-terms").withColumnRenamed("key", "hit")

    def spans_of(terms: str, kind: int) -> Column:
        either = F.concat_ws("|", F.transform(terms, lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))))
        pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), either, F.lit(r")(?![^\x20\x09-\x0D])"))
        placed = F.transform(matches(F.col("text"), pattern), lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
        return F.when(F.size(terms) > 0, placed).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))

    extra = keyed.join(hit, F.col("key") == F.col("hit")).dropDuplicates(["hit"]).select("hit", F.concat(
        spans_of("general", KINDS.index("generalise")), spans_of("removed", KINDS.index("remove"))).alias("extra"))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    joined = found.join(stored(extra, "term-spans"), F.col("key") == F.col("hit"), "left")
    return joined.select(F.col("ident").alias(ident), "key", F.sort_array(
        F.when(F.col("extra").isNull(), base).otherwise(F.concat(base, "extra"))).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def redact(docs: DataFrame, ident: str = "doc_id", text: str = "text", rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """The documents with personal data taken out of their texts.

    Identifiers become ``<email>``, ``<ip>``, ``<card>`` and ``<phone>``, generalised words
    ``<term>``; removed words leave nothing.  Of overlapping spans the first is replaced and
    the others lose what is left of them.  Null texts stay null; all other columns are kept.
    """
    spans = find_private(docs, ident, text, rules).where(F.size("spans") > 0).select(
        F.col("key").alias("found"), F.col("spans").alias("found_spans")).dropDuplicates(["found"])
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(ident), F.coalesce(F.col(text), F.lit(""))).alias("key"))
    joined = packed.join(stored(spans, "spans-to-redact"), F.col("key") == F.col("found"), "left")
    marks = F.array(*[F.lit(m) for m in ("<email>", "<ip>", "<card>", "<phone>", "<term>", "")])
    body = F.col("row")[text]

    def pieces(part: Column) -> Column:
        """What stands between the spans of one block and before them, each with its span's mark."""
        first = F.get(part, 0)["at"]
        near = F.substring(body, first + 1, F.greatest(F.element_at(part, -1)["start"] - first, F.lit(0)))
        return bind(near, lambda text: F.transform(part, lambda s: F.concat(
            F.substring(text, s["at"] - first + 1, F.greatest(s["start"] - s["at"], F.lit(0))),
            F.when(s["start"] >= s["at"], F.get(marks, s["kind"])).otherwise(""))))

    def cleaned(ends: Column) -> Column:
        spans = F.transform("found_spans", lambda s, i: F.struct(F.get(ends, i).alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))
        return F.concat(F.concat_ws("", F.flatten(F.transform(bind(spans, _blocks), pieces))),
                        F.substring(body, F.element_at(ends, -1) + 1, F.length(body)))

    clean = bind(running(F.transform("found_spans", lambda s: s["end"]), F.lit(0), F.greatest), cleaned)
    changed = F.when(F.col("found").isNull(), body).otherwise(clean)
    return joined.select(F.col("row").withField(text, changed).alias("row")).select("row.*")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of the ``documents`` table."""
    found = find_private(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
