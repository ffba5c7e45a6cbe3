"""The manifest against a plain Python version, on rows made up for the test."""

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from quietfeed.llm.manifest import build_manifest, folded, row_digest, siblings, verified_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """(root, siblings of each leaf)."""
    paths, owners = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 16)
        for start in runs:
            for k in range(start, min(start + 16, len(leaves))):
                for i in owners[k]:
                    paths[i] += "".join(d for n, d in enumerate(leaves[start : start + 16], start) if n != k)
        owners = [sum(owners[s : s + 16], []) for s in runs]
        leaves = [sha("".join(leaves[s : s + 16])) for s in runs]
    return leaves[0], paths


def rows_of(sizes):
    rng = random.Random(3)
    ids = rng.sample(range(10**6), sum(sizes.values()))
    out = []
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "lower case", f"Some É text {rng.random()}", "UPPER"])
            out.append((ids.pop(), source, rng.choice([None, "en"]), None if text is None else len(text), text))
    return out


def check(spark, rows, folder):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).withColumn("digest", F.lit("extra")).repartition(5).write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in verified_documents(spark, folder).collect()}
    assert len(got) == len(rows)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted(r for r in rows if r[1] == source)
        trees.append((mine, *plain_tree([leaf(r) for r in mine])))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    for (mine, subroot, paths), above in zip(trees, upper):
        for row, path in zip(mine, paths):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(row), subroot, root, sha(path + above))
            assert r.verified == (r.folded_root == root)
    return got


def test_trees_of_many_sizes(spark, tmp_path):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "big": 700, "é": 257, "~": 33} | {f"s{n}": 1 for n in range(12)}
    rows = rows_of(sizes)
    got = check(spark, rows, str(tmp_path))
    for row in rows:
        changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None and any("A" <= c <= "Z" for c in row[4])
        assert got[row[0]].verified == (not changed)


def test_one_row(spark, tmp_path):
    got = check(spark, [(7, "a", None, 3, "abc")], str(tmp_path))
    assert got[7].root == got[7].leaf and got[7].verified


def test_repeated_and_missing_rows(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", None, None), (None, 2, "y")], "source string, id long, text string")
    rows = rows.select("source", row_digest(F.col("id"), F.col("text")).alias("digest"), F.struct("id", "text").alias("item"))
    got = build_manifest(rows).select("*", folded(F.col("digest"), F.col("path")).alias("found"), siblings(F.col("path")).alias("s")).collect()
    assert len(got) == 4 and {r.found for r in got} == {got[0].root}
    assert build_manifest(rows.limit(0)).count() == 0
