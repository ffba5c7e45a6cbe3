"""The corpus pipeline over a small folder of tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def prose(seed, n=120):
    rng = random.Random(seed)
    return [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(n)]


def test_each_stage_takes_effect(spark, tmp_path):
    clean = {n: " ".join(prose(n)) for n in range(1, 13)}
    near = clean[1].split()
    near[60] = "changed"
    item = " ".join(prose(900, 30))
    texts = clean | {
        20: clean[2], 21: " ".join(near),  # an exact and a near copy
        22: " ".join([*prose(901, 60), item, *prose(902, 60)]),  # holds a benchmark item
        23: "buy now " * 100, 24: None,  # rejected by the quality rules
        25: f"{' '.join(prose(903))} someone@mail.example.org"}  # a made-up address
    rows = [(n, t, f"s{n % 2}", "en", len(t or "")) for n, t in texts.items()]
    # A row that repeats as a whole.
    docs = spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, source string, lang string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(mixed.columns)
    found = {r.doc_id: r.text for r in mixed.select("doc_id", "text").distinct().collect()}
    # The mix leaves out whole documents of a source whose target is below its size.
    assert set(found) <= {*clean, 25} and len(found) >= 8
    assert all(found[n] == clean[n] for n in found if n != 25)

    kept = docs
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        sizes.append(sorted(r.doc_id for r in kept.select("doc_id").collect()))
    assert sizes[0] == sorted([*clean, 5, 20, 21, 22, 25])
    assert sizes[1] == sorted([*clean, 22, 25])
    assert sizes[2] == sizes[3] == sorted([*clean, 25])
    assert kept.where("doc_id = 25").select(F.element_at(F.split("text", " "), -1)).first()[0] == "<email>"
