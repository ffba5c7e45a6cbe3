"""From raw documents to a training mix: five stages, each over all that the one before has kept.

Every stage takes (session, documents, data folder) and returns documents; :func:`run` writes each
stage's result to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.decontamination import find_leaks
from quietfeed.llm.near_duplicates import near_duplicates
from quietfeed.llm.private_data import redact
from quietfeed.llm.quality_rules import judge_documents
from quietfeed.llm.source_mix import mix_sources
from quietfeed.llm.storage import stored
from quietfeed.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among ``dropped``; those without an id stay."""
    dropped = stored(dropped.select(F.col("doc_id").alias("dropped")).distinct(), "dropped-documents")
    return docs.join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    judged = judge_documents(docs.select("doc_id", "text", "source"), carry=["doc_id"])
    return _without(docs, judged.where("not quality.kept").select("row.doc_id"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of those that repeat."""
    kept = _without(docs, near_duplicates(docs).where("doc_id != component_id"))
    repeated = docs.groupBy(F.col("doc_id").alias("repeated")).count().where("count > 1").select("repeated")
    repeated = stored(repeated, "repeated-documents")
    same = F.col("doc_id").eqNullSafe(F.col("repeated"))
    once, often = kept.join(repeated, same, "left_anti"), kept.join(repeated, same, "left_semi")
    return once.unionByName(often.dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, folder, "benchmark")))


def hide_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take personal data out of the texts."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks, numbered by ``repetition``."""
    mixed = mix_sources(docs).where("mix.copies > 0")
    return mixed.select("row.*", F.explode(F.sequence(F.lit(1), "mix.copies")).alias("repetition"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", hide_private),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
