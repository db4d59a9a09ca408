"""Hashes of runs of consecutive words, built from SQL array functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_ngram_hashes(df: DataFrame, words: str, size: int, name: str) -> DataFrame:
    """Add array ``name`` with one 64-bit hash per run of ``size`` entries of array ``words``.

    ``words`` holds longs (hashes of words). Runs are combined by doubling: two runs of n
    entries give one of up to 2n, where they may overlap, so a run of 13 takes four steps
    instead of 13. The array is null where ``words`` has fewer than ``size`` entries.
    Each step is its own projection, so no step is computed more than once a row.
    """
    covered, runs = 1, F.col(words)
    while covered < size:
        step = min(covered, size - covered)
        df = df.withColumn(name, _joined(runs, step))
        covered, runs = covered + step, F.col(name)
    return df.withColumn(name, F.when(F.size(words) >= size, F.slice(runs, F.lit(1), F.size(words) - (size - 1))))


def _joined(runs: Column, step: int) -> Column:
    """Hash every run with the one ``step`` places later; the last ``step`` entries stand for no full run."""
    return F.zip_with(runs, F.slice(runs, F.lit(step + 1), F.greatest(F.size(runs), F.lit(0))), lambda a, b: F.xxhash64(a, b))
