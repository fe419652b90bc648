"""Helpers for functions that see a batch of texts at a time inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
MOST_TEXTS = 500


def limit_batches() -> None:
    """Let the session hand Python at most MOST_TEXTS rows at a time.

    Spark's default of 10,000 suits narrow rows; as many whole texts, held on
    both sides of the exchange, take hundreds of megabytes in every task.
    """
    spark = SparkSession.active()
    if not 0 < int(spark.conf.get(ROWS_PER_BATCH)) <= MOST_TEXTS:
        spark.conf.set(ROWS_PER_BATCH, MOST_TEXTS)


def text_ranges(texts: Sequence[str], max_chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of about ``max_chars`` characters.

    A single longer text is a run of its own, so nothing is cut or left out;
    the bound only keeps the working memory of one run small.
    """
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > max_chars:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def distinct(words: list) -> tuple[np.ndarray, np.ndarray]:
    """(code of every word, the distinct words): work per word is done once per distinct word."""
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.factorize(column)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes that lay the runs ``[start, start + length)`` one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
