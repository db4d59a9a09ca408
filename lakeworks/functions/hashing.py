"""Digests and reproducible random draws.

A draw ``u`` in [0, 1) is a pure function of a seed, a purpose name and a row
key: the first 8 hex digits of ``md5("seed:name:key")`` read as an integer and
divided by 2^32. It does not depend on partitioning or task order, so results
stay the same after a repartition or a task retry, and other engines can
compute the same number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.casting import ColumnOrName, col


def sha1_hex(c: ColumnOrName) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 text; null stays null."""
    return F.sha1(col(c).cast("binary"))


def hash_columns(df: DataFrame, cols: Sequence[str], suffix: str = "_sha1") -> DataFrame:
    """Add a SHA-1 fingerprint column for each named text column."""
    return df.withColumns({f"{name}{suffix}": sha1_hex(name) for name in cols})


def uniform(seed: int, name: str, key: ColumnOrName) -> Column:
    """Reproducible uniform draw in [0, 1) for a row key."""
    text = F.concat(F.lit(f"{seed}:{name}:"), col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def with_weighted_label(
    df: DataFrame, name: str, weights: Sequence[tuple[str, float]], key: str, seed: int, draw: str | None = None
) -> DataFrame:
    """Add a category drawn with the given weights (cumulative thresholds on one draw)."""
    u = uniform(seed, draw or name, key)
    expr = None
    acc = 0.0
    for label, w in weights[:-1]:
        acc = round(acc + w, 12)
        expr = F.when(u < acc, label) if expr is None else expr.when(u < acc, label)
    last = F.lit(weights[-1][0])
    return df.withColumn(name, last if expr is None else expr.otherwise(last))


def with_uniform_choice(
    df: DataFrame, name: str, values: Sequence[str], key: str, seed: int, draw: str | None = None
) -> DataFrame:
    """Add an item picked uniformly from ``values``."""
    u = uniform(seed, draw or name, key)
    idx = F.floor(u * len(values)).cast("int") + 1
    return df.withColumn(name, F.element_at(F.array(*[F.lit(v) for v in values]), idx))


def with_uniform_int(
    df: DataFrame, name: str, lo: int, hi: int, key: str, seed: int, draw: str | None = None
) -> DataFrame:
    """Add a uniform integer between ``lo`` and ``hi``, both included."""
    u = uniform(seed, draw or name, key)
    return df.withColumn(name, (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("int"))
