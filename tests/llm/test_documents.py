"""Corpus operators on small tables made up for the tests, against plain Python versions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quietfeed.llm.decontamination import find_leaks
from quietfeed.llm.near_duplicates import near_duplicates
from quietfeed.llm.private_data import KINDS, find_private, redact, span_text
from quietfeed.llm.quality_rules import judge_documents
from quietfeed.llm.repeated_passages import find_repeats, remove_repeats
from quietfeed.llm.source_mix import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, quality string, size long"


def words(n, seed, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_texts():
    base = words(300, 1)
    near = list(base)
    near[40], near[200] = "other", "another"
    far = base[:150] + words(150, 2)
    return [None, "", " \n\t ", "One", "one", "a b c d", " ".join(base), " ".join(base), " ".join(near), " ".join(far).upper(),
            "x y " * 300, "é" * 5000 + " z", "same line of text\n" * 5 + "end # * |", " ".join(words(20_000, 3, 10**6))]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns row, quality and size clash with names that the operators use themselves."""
    rows = [(n, t, None if n % 5 == 0 else f"s{n % 3}", "r", "q", n) for n, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + rows[6:7], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_facts(docs, nothing):
    got = judge_documents(docs).collect()
    assert len(got) == 15 and judge_documents(nothing).count() == 0
    for r in got:
        text, q = r.row.text or "", r.quality
        found = WORD.findall(text)
        runs = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        covered = {i + k for i in range(len(found) - 4) if runs[tuple(found[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert q.base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        assert not (q.kept and q.base_failed)


def test_a_bad_host_gets_strict_limits(spark):
    marked = " ".join(f"{w}#" if n % 4 == 0 else w for n, w in enumerate(words(80, 5)))
    rows = [(n, "too short", "bad") for n in range(40)] + [(100 + n, " ".join(words(80, n)), "good") for n in range(40)]
    rows += [(200, marked, "bad"), (201, marked, "good"), (202, " ".join(words(80, 9)), "bad")]
    got = {r.row.doc_id: r.quality.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (got[200], got[201], got[202]) == (False, True, True)


def test_a_host_is_compared_with_other_hosts(spark):
    """One host in 20 fails at 35 percent where 5 to 10 are usual; hosts that differ by chance are left alone."""
    def rejected(odd_share):
        marked = " ".join(f"{w}#" if n % 4 == 0 else w for n, w in enumerate(words(40, 5)))
        rng = random.Random(7)
        rows = [(f"h{host}", marked if rng.random() < (odd_share if host == 3 else 0.07) else " ".join(words(12, n))) for host in range(20) for n in range(200)]
        judged = judge_documents(spark.createDataFrame(rows, "source string, text string"))
        return {tuple(r) for r in judged.where("not quality.kept").select("row.source", F.col("quality.n_symbols") > 0).distinct().collect()}

    assert rejected(0.35) == {("h3", True)}
    assert rejected(0.07) == set()


def test_mix_meets_targets(spark, nothing):
    rows = [(n, " ".join(["w"] * (1 + n % 17)), None if n % 10 == 0 else "tiny" if n < 30 else f"s{n % 2}") for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).select("row.doc_id", "row.source", "mix.*").collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(5)).select("row.doc_id", "row.source", "mix.*").collect())
    targets = {r.source: r.target for r in got}
    sizes = {r.source: r.source_size for r in got}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in got))
    assert targets["tiny"] == 3 * sizes["tiny"]
    # s0, s1, tiny and null weigh 1, 2, 3 and 1; null comes last.
    assert targets["s1"] == pytest.approx(2 * targets["s0"]) and targets[None] == pytest.approx(min(targets["s0"], 3 * sizes[None]))
    for source, target in targets.items():
        assert abs(sum(r.size * r.copies for r in got if r.source == source) - target) <= 9
    assert max(r.copies for r in got) <= 3 and mix_sources(nothing).count() == 0


def test_private_spans(spark, nothing):
    # Identifiers made up for the test.
    texts = [None, "", "mail é a.b@c.de, x@y z@w.co a@b.cc%d@e.ff", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8", "card 4111 1111 1111-1111, 1234567890123456",
             "+49 (170) 123-4567. +1 2", "7" * 50_000, "a@" * 20_000, ".".join("1" * 5000), "x@y.zz " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(2, texts[2])], "doc_id long, text string")
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and sum(
                 int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(d))) % 10 == 0),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15)]
    got = find_private(docs).select("doc_id", span_text(F.col("spans")).alias("s")).collect()
    assert len(got) == len(texts) + 1 and find_private(nothing).count() == 0
    for r in got:
        text = texts[r.doc_id] or ""
        if len(text) == 40_000:
            assert r.s == ""  # the plain patterns would take too long here
            continue
        want = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))
        assert r.s == ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in want)
    assert redact(docs.where("doc_id = 4")).first().text == "card <card>, 1234567890123456"


def test_words_that_give_an_identifier_away(spark):
    # An invented address whose owner's nickname stands beside it again and again.
    named = [(n, f"{' '.join(words(12, n))} zorblax writes from who@mail.example.org {' '.join(words(12, n + 50))}") for n in range(6)]
    others = [(100 + n, f"{' '.join(words(30, n + 200))} writes from home") for n in range(40)]
    docs = spark.createDataFrame(named + others, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert all("zorblax" not in clean[n] and "writes" in clean[n] and "<email>" in clean[n] for n in range(6))
    assert all(clean[n] == text for n, text in others)


def test_a_name_far_from_the_identifier_gives_it_away(spark):
    # Invented letters: a name at the head, or alone beside the address, and one closing line for all.
    closing = "please send all of your questions and remarks about this letter by mail to"
    far = [(n, f"Zorblax {' '.join(words(60, n + 300))} {closing} who@mail.example.org") for n in range(6)]
    copies = [(20 + n, f"Quembly {' '.join(words(60, 320))} {closing} copied@mail.example.org") for n in range(6)]
    start = [(40 + n, f"Frimble ann@mail.example.org {' '.join(words(30, n + 340))}") for n in range(6)]
    others = [(100 + n, f"{' '.join(words(30, n + 400))} {closing}") for n in range(40)]
    clean = {r.doc_id: r.text for r in redact(spark.createDataFrame(far + copies + start + others, "doc_id long, text string")).collect()}
    assert all("Zorblax" not in clean[n] and clean[n].endswith(f"{closing} <email>") for n in range(6))
    assert all("Quembly" in clean[20 + n] and "Frimble" not in clean[40 + n] for n in range(6))


def test_chance_company_of_a_common_identifier_stays(spark):
    # One invented address on a quarter of random texts: rare words meet it three times by chance.
    texts = {n: " ".join(f"word{w[1:]}" for w in words(30, n + 5000, 20_000)) for n in range(2000)}
    docs = spark.createDataFrame([(n, f"{t} desk@mail.example.org" if n % 4 == 0 else t) for n, t in texts.items()], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean == {n: f"{t} <email>" if n % 4 == 0 else t for n, t in texts.items()}


def test_leaks_survive_changed_words(spark, docs):
    items = [(1, " ".join(words(30, 70))), (2, " ".join(words(20, 71))), (3, None), (4, "short one")]
    leaked = words(30, 70)
    leaked[7], leaked[19] = "changed", "words"
    texts = [(1, " ".join(words(200, 72) + leaked + words(50, 73))), (2, ("And, " + " ".join(words(20, 71)) + "!").upper()),
             (3, " ".join(words(400, 74))), (4, None), (5, ""), (6, "short one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(spark.createDataFrame(texts + texts[:1], "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_matched) for r in got) == [(1, 1, 28), (2, 2, 20)]
    assert find_leaks(docs, benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).count() == 0


def test_quotations_of_a_long_item_are_leaks(spark):
    item = words(300, 75)
    quoted = item[100:250]
    quoted[30], quoted[90] = "changed", "words"
    texts = [(1, " ".join(words(80, 76) + quoted + words(50, 77))), (2, " ".join(words(80, 78) + item[40:50] + words(50, 79)))]
    got = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.n_words) for r in got.collect()] == [(1, 1, 300)]


def test_repeated_passages(spark, docs, nothing):
    passage, other = " ".join(words(60, 80)), " ".join(words(30, 81))
    texts = [(5, f"own\n{passage}\nlast"), (3, f"first\n{passage}"), (7, f"{passage.upper()}\n\n{other}\nx"), (8, f"{other}\nnew"), (9, None),
             (1, f"{passage[:-1]}?\nmine")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.first_doc_id) for r in find_repeats(table).collect()}
    assert got == {(5, 4, 4 + len(passage), 3), (7, 0, len(passage), 3)}
    clean = {r.doc_id: r.text for r in remove_repeats(table).collect()}
    assert clean[5] == "own\nlast" and clean[7] == f"\n{other}\nx" and clean[3] == texts[1][1] and clean[9] is None
    assert find_repeats(nothing).count() == 0 and remove_repeats(docs).columns == docs.columns


def test_repeated_passage_inside_a_line(spark):
    ws = words(90, 82)
    # Sentences of 25, 10 and 25 words; only parts of the outer ones are copied.
    text = f"{' '.join(ws[:25])}. {' '.join(ws[25:35])}. {' '.join(ws[35:60])}."
    long, short = ws[3:25], ws[35:57]
    copy = f"new start {' '.join(long)}. {' '.join(ws[25:35])}. {' '.join(short)} new end."
    less = f"new start {' '.join(ws[10:25])}. {' '.join(ws[25:35])}. {' '.join(ws[35:50])} new end."
    only = f"{' '.join(ws[25:35])}."
    table = spark.createDataFrame([(1, text), (2, copy), (3, less), (4, only), (5, f"{' '.join(ws[60:])}. {only}")], "doc_id long, text string")
    start = copy.index(ws[25] + " " + ws[26])
    got = [tuple(r) for r in find_repeats(table).collect()]
    assert got == [(2, start, start + len(only), 54, 1, text.index(only))]


def test_repeated_passage_with_a_common_sentence_at_its_edge(spark):
    ws = words(60, 83)
    common = "So it goes."
    text = f"{' '.join(ws[:30])}. {common} {' '.join(ws[30:])}."
    copy = f"new start {' '.join(ws[3:30])}. {common} {' '.join(ws[30:57])} new end."
    table = spark.createDataFrame([(1, f"Unrelated words. {common} Others follow."), (2, text), (3, copy)], "doc_id long, text string")
    start = copy.index(common)
    assert [tuple(r) for r in find_repeats(table).collect()] == [(3, start, start + len(common), 57, 1, 17)]


def _components(texts):
    sets = {}
    for ident, text in texts:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[ident] = {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_near_duplicates_against_all_pairs(spark, docs, nothing):
    rng = random.Random(4)
    texts = list(enumerate(odd_texts()))
    for family, size in enumerate((6, 9, 14, 30, 60, 120, 400)):
        base = ["common", "words", "that", "all", "of", "these", "texts", "share"] + words(size, 300 + family)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 30 + 1)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append((len(texts), " ".join(copy[rng.randrange(2) :])))
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _components(texts)
    assert near_duplicates(docs).count() == 15 and near_duplicates(nothing).count() == 0
