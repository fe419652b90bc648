"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One document in FOLDS is held out of every fit.
FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents that no classifier learns from; null ids are held out."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def sample_ids(labels: DataFrame, per_label: int | dict) -> DataFrame:
    """(doc_id, label): about ``per_label`` documents of every label, or all if fewer.

    ``per_label`` may also name a number for each label; others are left out.
    ``labels`` holds doc_id and label.  A document is taken when a hash of its
    id falls under its label's rate, so the choice is repeatable, needs no
    sort, and its expected size doesn't grow with the corpus.
    """
    counts = labels.groupBy("label").count().collect()
    if not counts:
        return labels.limit(0)
    scale = 1 << 30
    rate = F.lit(0)
    for row in counts:
        wanted = per_label.get(row["label"], 0) if isinstance(per_label, dict) else per_label
        rate = F.when(F.col("label") == F.lit(row["label"]), F.lit(int(scale * min(1.0, wanted / row["count"])))).otherwise(rate)
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < rate)


def labelled_texts(documents: DataFrame, labels: DataFrame, per_label: int | dict) -> list[tuple[str, object]]:
    """[(text, label)] of such a sample, each text once, in a fixed order.

    The sampled ids are few by construction and so are broadcast.
    """
    chosen = F.broadcast(sample_ids(labels, per_label).dropDuplicates(["doc_id"]))
    rows = documents.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", "label")
    return sorted({row["text"]: row["label"] for row in rows.collect()}.items())
