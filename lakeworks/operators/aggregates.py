"""Aggregations.

Everything here is a declarative aggregate, so Spark plans it as a partial
(map-side) aggregate, a shuffle of one row per key and task, and a final
aggregate. A key that holds a large share of the rows is combined inside each
task before the shuffle instead of landing whole in one reducer. Choosing one
row per key (``dedup_by_key``, ``arg_max``) is expressed as a ``min`` over a
struct of sort keys for the same reason, rather than as a window that would
sort every row of a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType

from lakeworks.session import materialize

# A sort key: (column name, ascending).
SortKey = tuple[str, bool]


def _sort_fields(df: DataFrame, order: Sequence[SortKey]) -> list[Column]:
    """Struct fields whose ascending order is the requested order, nulls last."""
    fields = []
    for i, (name, ascending) in enumerate(order):
        c = F.col(name)
        dtype = df.schema[name].dataType
        fields.append(c.isNull().alias(f"_n{i}"))
        if ascending:
            key = c
        elif isinstance(dtype, IntegralType):
            key = F.bitwise_not(c)
        elif isinstance(dtype, (DoubleType, FloatType)):
            key = F.when(F.isnan(c), F.lit(float("-inf"))).otherwise(-c)
        elif isinstance(dtype, NumericType):
            key = -c
        else:
            raise TypeError(f"descending order on {dtype.simpleString()} column {name!r} is not supported")
        fields.append(key.alias(f"_k{i}"))
    return fields


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order``; partial-aggregated, so hot keys do not skew.

    Without keys and without rows there is nothing to pick, and the result is empty.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    best = F.min(F.struct(*_sort_fields(df, order), F.struct(*cols).alias("_row"))).alias("_best")
    agg = df.groupBy(*keys).agg(best) if keys else df.agg(best)
    return agg.filter(F.col("_best").isNotNull()).select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in cols])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey]) -> DataFrame:
    """Keep one row per key, the first by ``order`` (a total order makes the result deterministic)."""
    return pick_one(df, keys, order).select(*df.columns)


def arg_max(df: DataFrame, metric: str, cols: Sequence[str], order: Sequence[SortKey] = ()) -> DataFrame:
    """The row with the largest non-null, non-NaN metric; ties go to the first by ``order``."""
    dtype = df.schema[metric].dataType
    valid = F.col(metric).isNotNull()
    if isinstance(dtype, (DoubleType, FloatType)):
        valid = valid & ~F.isnan(metric)
    return pick_one(df.filter(valid), [], [(metric, False), *order], [metric, *[c for c in cols if c != metric]])


def stage_counts(df: DataFrame, filters: Sequence[tuple[str, Column]]) -> DataFrame:
    """Row count at the start and after each cumulative filter, in one pass."""
    aggs = [F.count(F.lit(1)).alias("input")]
    cond = F.lit(True)
    for name, pred in filters:
        cond = cond & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(cond).alias(name))
    return df.agg(*aggs)


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row with the number of rows meeting each predicate."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])


def total_and_mean(df: DataFrame, column: str) -> DataFrame:
    """Whole-table sum and mean; the mean of no rows is 0."""
    return df.agg(F.sum(column).alias("total"), F.coalesce(F.avg(column), F.lit(0.0)).alias("mean"))


def group_sum(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Sum per key; keys whose values are all null are left out."""
    out = name or f"{column}_total"
    return df.filter(F.col(column).isNotNull()).groupBy(*keys).agg(F.sum(column).alias(out))


def group_max(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Maximum per key, e.g. the latest update; keys with only nulls are left out."""
    out = name or f"{column}_max"
    return df.filter(F.col(column).isNotNull()).groupBy(*keys).agg(F.max(column).alias(out))


def frequencies(df: DataFrame, keys: Sequence[str], share: bool = False, count_as: str = "rows") -> DataFrame:
    """Row count per key, optionally with the share of all rows.

    For shares the counts are checkpointed to the shared folder, so the input
    is aggregated once; the total is a one-row sum over the counts,
    cross-joined as a broadcast of that single row.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
    if not share:
        return counts
    counts = materialize(counts)
    total = counts.agg(F.sum(count_as).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        *keys, count_as, (F.col(count_as) / F.col("_total")).alias("share")
    )


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column summed exactly as decimal, so it does not depend on row order."""
    v = F.col(c) if isinstance(c, str) else c
    return F.avg(v.cast("decimal(38,18)")).cast("double")


def group_means(
    df: DataFrame,
    keys: Sequence[str],
    means: Mapping[str, str],
    count_as: str | None = None,
    exact: Sequence[str] = (),
) -> DataFrame:
    """Several means ``{output: input}`` and an optional row count per key.

    Inputs named in ``exact`` are averaged as decimals (see ``exact_mean``).
    """
    aggs = [(exact_mean(src) if src in exact else F.avg(src)).alias(out) for out, src in means.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove identical rows, over all or the named columns."""
    return (df.select(*cols) if cols else df).distinct()


def first_last(df: DataFrame, column: str, order: str, keys: Sequence[str] = ()) -> DataFrame:
    """Value in the first and the last record by position ``order``, per key if given."""
    aggs = [F.min_by(column, order).alias(f"first_{column}"), F.max_by(column, order).alias(f"last_{column}")]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def word_count(df: DataFrame, column: str, keep_empty: bool = True) -> DataFrame:
    """Split on single spaces and count each token; case and punctuation are kept."""
    words = df.filter(F.col(column).isNotNull()).select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
    if not keep_empty:
        words = words.filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
