"""Fingerprint groups against plain Python versions, on texts and numbers made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from quietfeed.llm import simhash
from quietfeed.llm.components import connected


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    votes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in votes) > len(votes))


def plain_groups(numbers):
    """The smallest position that links lead to, for each of a list of fingerprints."""
    first = list(range(len(numbers)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(numbers):
            for j in range(i):
                if first[i] != first[j] and (a ^ numbers[j]).bit_count() <= 2:
                    first[i] = first[j] = min(first[i], first[j])
                    changed = True
    return first


def texts():
    rng = random.Random(7)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    out = [None, "", " \n\t", "One", "one", "a b", "A  b c", "é ß É", "x " * 5000, " ".join(f"v{rng.random()}" for _ in range(70_000))]
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(400)] = f"new{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    return out + out[-3:]


@pytest.mark.parametrize("crowded", [200, 3])
def test_groups_of_texts(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rows = [(n, t, "f", "c") for n, t in enumerate(texts())]
    # The names of the other columns clash with those of the result.
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string").repartition(3)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts()]
    assert got == {n: pair for n, pair in enumerate(zip(prints, plain_groups(prints)))}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "same text here"), (2, "same text here"), (None, "same text here"), (None, "alone in this")], "doc_id long, text string")
    got = simhash.simhash_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 2), (2, 2), (2, 2)]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [10**6, 5, 0])
def test_links_of_close_numbers(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(crowded)
    numbers = []
    for _ in range(6):
        centre = rng.getrandbits(64)
        numbers += [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(40)]
    numbers = sorted(set(numbers))
    known = spark.createDataFrame([(simhash._signed(n),) for n in numbers], "fingerprint long")
    found = {r.node: r.component for r in connected(simhash.close_fingerprints(known)).collect()}
    groups = {}
    for n, first in zip(numbers, plain_groups(numbers)):
        groups.setdefault(first, set()).add(found.get(simhash._signed(n), simhash._signed(n)))
    assert all(len(names) == 1 for names in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_long_chains_are_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1, 300).select(F.lit(1000).cast("long").alias("a"), (F.col("id") + 1000).alias("b"))
    found = connected(chain.union(star).union(star)).collect()
    assert len(found) == 801 and len({r.component for r in found if r.node < 900}) == 1
    assert len({r.component for r in found}) == 2
