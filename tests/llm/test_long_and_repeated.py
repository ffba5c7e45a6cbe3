"""Rows that repeat, and very long or broken texts."""

import time

from pyspark.sql import functions as F

from quietfeed.llm.private_data import find_private, redact, running
from quietfeed.llm.site_tree import main_text
from quietfeed.llm.web_archive import archive_round_trip


def test_repeated_pages_are_captures_of_their_own(spark):
    long = "x" * 2000
    rows = [(1, "http://a.org/1", long), (2, "http://a.org/2", long), (2, "http://a.org/2", long), (2, "http://a.org/3", long),
            (3, None, None), (3, None, None), (4, "http://a.org/4", "short"), (None, None, "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = archive_round_trip(pages).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 2000, "revisit", 2), *[(2, 2000, "response", None)] * 3, *[(3, 0, "response", None)] * 2,
        (4, 5, "response", None), (None, 5, "response", None)], key=str)
    assert archive_round_trip(pages.limit(0)).count() == 0


def test_running_totals_across_blocks(spark):
    sizes = [0, 1, 255, 256, 257, 1000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n int")
    values = F.filter(F.sequence(F.lit(0), F.col("n")), lambda v: v < F.col("n"))
    for n, totals in rows.select("n", running(values, F.lit(0), lambda a, b: a + b)).collect():
        assert totals == [k * (k - 1) // 2 for k in range(n + 1)]


def test_a_text_with_very_many_addresses(spark):
    # Made-up addresses.
    text = " ".join(f"u{n}@x.org" for n in range(80_000))
    docs = spark.createDataFrame([(1, text), (2, "write to é u1@x.org, or u2@x.org!")], "doc_id long, text string")
    start = time.monotonic()
    spans = {r.doc_id: r.spans for r in find_private(docs).collect()}
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert time.monotonic() - start < 90
    assert [text[s.start : s.end] for s in spans[1]] == text.split(" ")
    assert clean == {1: " ".join(["<email>"] * 80_000), 2: "write to é <email>, or <email>!"}


def test_broken_markup_takes_time_in_proportion():
    article = "<article><p>The story.</p></article>"
    start = time.monotonic()
    for broken in ("<a ", '<a x="', '<a x=">"', "<a '", '<a"', "</x>", "<!-", "<"):
        main_text(article + broken * 100_000)
        assert main_text(article + broken * 100_000 + ">").startswith("The story.")
    main_text("<div>" * 50_000 + "</p>" * 50_000)
    assert time.monotonic() - start < 60


def test_quoted_brackets_and_open_comments():
    assert main_text('<p title="a > b">One</p><!-- x > y --><p>two<!-- open <p>three') == "One two"
    assert main_text('<p title="open>One</p><p>1 < 2</p>') == "One 1 < 2"
