"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(ident: str, folds: int) -> Column:
    """The fold of a document, by its id alone."""
    return F.crc32(F.col(ident).cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, ident: str = "doc_id", text: str = "text",
                   per_class: int = 3000, max_chars: int = 30_000) -> pd.DataFrame:
    """Texts and labels (columns ``text`` and ``label``) of at most ``per_class`` documents of each class.

    Only rows of ``labels`` for which ``usable`` holds are read, in the order of a hash of their
    id.  Documents longer than ``max_chars`` and labels other than 0 and 1 are passed over, so the
    sample is bounded in bytes as well.
    """
    known = labels.where(usable & F.col(ident).isNotNull()).select(F.col(ident).alias("labelled"), F.col(label).cast("int").alias("label"))
    order = F.xxhash64("labelled")
    sample = known.where("label = 0").orderBy(order, "labelled").limit(per_class).union(
        known.where("label = 1").orderBy(order, "labelled").limit(per_class))
    # The sample's size is bounded by per_class, so it fits every task.
    texts = docs.where(F.length(text).between(1, max_chars)).join(F.broadcast(sample), F.col(ident) == F.col("labelled"))
    return texts.select(F.col("labelled"), F.col(text).alias("text"), "label").dropDuplicates(["labelled"]).toPandas().sort_values(
        "labelled", ignore_index=True)[["text", "label"]]
