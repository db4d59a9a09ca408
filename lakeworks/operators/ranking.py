"""Sorting, numbering and top-k.

Top-k over a whole table is ``orderBy().limit()``, which Spark plans as a
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
are merged. Top-k per group filters a ``row_number``/``rank`` window, which
Spark plans with a ``WindowGroupLimit`` before the shuffle, so a large group
is cut to k rows per task before it moves. Numbering a whole table uses a
range partitioning with per-partition offsets instead of a single-partition
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.hashing import uniform
from lakeworks.session import materialize

# A sort key: (column name, ascending).
SortKey = tuple[str, bool]


def sort_cols(order: Sequence[SortKey]) -> list[Column]:
    """Sort expressions: ascending nulls first, descending nulls last (Spark's defaults)."""
    return [F.col(n).asc_nulls_first() if asc else F.col(n).desc_nulls_last() for n, asc in order]


def sort_rows(df: DataFrame, order: Sequence[SortKey]) -> DataFrame:
    """Multi-key sort; strings compare by code point."""
    return df.orderBy(*sort_cols(order))


def head(df: DataFrame, n: int, order: Sequence[SortKey]) -> DataFrame:
    """The first ``n`` rows by ``order``."""
    return df.orderBy(*sort_cols(order)).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[SortKey], rank: str | None = "rank") -> DataFrame:
    """The k first rows by ``order`` (give a total order), with their 1-based rank."""
    best = df.orderBy(*sort_cols(order)).limit(k)
    if rank is None:
        return best
    # At most k rows reach this window.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*sort_cols(order))))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: Sequence[SortKey], rank: str = "rank", ties: bool = False
) -> DataFrame:
    """The k first rows of each group by ``order``; with ``ties`` rows equal to the k-th stay."""
    fn = F.rank() if ties else F.row_number()
    w = Window.partitionBy(*keys).orderBy(*sort_cols(order))
    return df.withColumn(rank, fn.over(w)).filter(F.col(rank) <= k)


def number_rows(
    df: DataFrame,
    order: Sequence[SortKey],
    name: str = "n",
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Number rows from 1 by ``order``, over the whole table or within each ``by`` group,
    with no gaps or repeats (give a total order).

    The table is range-partitioned on (``by``, ``order``) and sorted in each
    partition, so a large group spans several partitions instead of filling
    one task. Each row takes its place among its group's rows in its
    partition, plus the count of that group's rows in earlier partitions.
    The counts table has one row per (partition, group) present; without
    groups it has one row per partition and is broadcast. The sorted table is
    checkpointed to the shared folder so both uses see the same partitioning.
    The number of range partitions defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b).asc_nulls_first() for b in by] + sort_cols(order)
    ranged = materialize(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    )
    part = ranged.withColumn("_part", F.shiftright("_mid", 33))
    # Within a partition a group's rows are contiguous, so a row's place in its
    # group is its distance from the group's first row there.
    counts = part.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_opart"),
        *[F.col(b).alias(f"_o_{b}") for b in by],
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
    )
    cond = F.col("_part") == F.col("_opart")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_o_{b}"))
    joined = part.join(offsets if by else F.broadcast(offsets), cond)
    return joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")).drop(
        "_mid", "_part", "_opart", "_first", "_offset", *[f"_o_{b}" for b in by]
    )


def sample_rows(df: DataFrame, n: int, key: str, seed: int, draw: str | None = None, u: str = "u") -> DataFrame:
    """A reproducible uniform sample of ``n`` rows: the smallest draws ``u`` of the key, ties by key."""
    return (
        df.withColumn(u, uniform(seed, draw or key, key))
        .orderBy(F.col(u).asc(), F.col(key).asc())
        .limit(n)
    )
