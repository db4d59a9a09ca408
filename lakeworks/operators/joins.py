"""Joins, lookups and key checks.

No join here forces a strategy: Spark picks broadcast or sort-merge from table
statistics, and adaptive execution re-plans with the runtime sizes (and splits
skewed partitions of a sort-merge join). A side is broadcast explicitly only
where its size is bounded by construction, such as a one-row total or a
parameter list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def merge_sources(
    left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str] = ("", "_right")
) -> DataFrame:
    """Full outer join on one key; the key is coalesced and clashing names get a suffix."""
    shared = (set(left.columns) & set(right.columns)) - {on}
    lsel = [F.col(c).alias(c + suffixes[0]) if c in shared else F.col(c) for c in left.columns if c != on]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in shared else F.col(c) for c in right.columns if c != on]
    l2 = left.select(F.col(on).alias("_lk"), *lsel)
    r2 = right.select(F.col(on).alias("_rk"), *rsel)
    return l2.join(r2, F.col("_lk") == F.col("_rk"), "full").select(
        F.coalesce("_lk", "_rk").alias(on), *[c for c in l2.columns if c != "_lk"], *[c for c in r2.columns if c != "_rk"]
    )


def attach_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join of a fact to a dimension on shared columns."""
    return fact.join(dim, on, "inner")


def enrich_left(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left join bringing in dimension attributes; unmatched facts stay with nulls."""
    keys = [on] if isinstance(on, str) else list(on)
    return fact.join(dim.select(*keys, *cols), keys, "left")


def lookup_by_name(
    df: DataFrame, column: str, dim: DataFrame, name: str, id_col: str, out: str = "lookup_id"
) -> DataFrame:
    """Case-insensitive name to id, ignoring surrounding spaces; the smallest id wins; null if none."""
    names = dim.select(F.lower(F.trim(F.col(name))).alias("_name"), F.col(id_col).alias("_id"))
    best = names.groupBy("_name").agg(F.min("_id").alias(out))
    return df.join(best, F.lower(F.trim(F.col(column))) == F.col("_name"), "left").drop("_name")


def lookup_with_fallback(
    wanted: DataFrame,
    catalog: DataFrame,
    wanted_id: str,
    wanted_title: str,
    id_col: str = "id",
    title_col: str = "title",
) -> DataFrame:
    """Resolve wanted rows to catalog ids: by id, else by the smallest id with an equal title.

    Adds ``matched_by`` ('id', 'title' or 'none') and ``resolved_id``. The
    title side is made unique first (one row per title), so neither join can
    multiply wanted rows.
    """
    ids = catalog.select(F.col(id_col).alias("_by_id"))
    titles = (
        catalog.filter(F.col(title_col).isNotNull())
        .groupBy(F.col(title_col).alias("_title"))
        .agg(F.min(id_col).alias("_by_title"))
    )
    joined = wanted.join(ids, F.col(wanted_id) == F.col("_by_id"), "left").join(
        titles, F.col(wanted_title) == F.col("_title"), "left"
    )
    return joined.select(
        *wanted.columns,
        F.when(F.col("_by_id").isNotNull(), "id").when(F.col("_by_title").isNotNull(), "title").otherwise("none").alias(
            "matched_by"
        ),
        F.coalesce("_by_id", "_by_title").alias("resolved_id"),
    )


def key_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null or repeated primary keys: one row per (table, key) with the problem and row count.

    ``tables`` maps a table name to ``(rows, primary key column)``.
    """
    parts = []
    for tname, (rows, pk) in tables.items():
        counted = rows.groupBy(F.col(pk).cast("bigint").alias("chave")).agg(F.count(F.lit(1)).alias("linhas"))
        parts.append(
            counted.filter(F.col("chave").isNull() | (F.col("linhas") > 1)).select(
                F.lit(tname).alias("tabela"),
                "chave",
                F.when(F.col("chave").isNull(), "null").otherwise("repeated").alias("problema"),
                "linhas",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row."""
    return child.filter(F.col(fk).isNotNull()).join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_date: str, right_date: str, order: list[str], values: list[str]
) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the last row of ``right`` on or before its date.

    Rows match on ``key``, null matching null; of several on one date the last by ``order``
    counts (null first). Without an earlier row the values are null. ``right`` is first
    reduced to one row per key and date, and only the dates that ``left`` asks for are
    ordered beside them, so a key with very many rows costs no more than its number of dates.
    """
    names = {"_key": F.col(key), "_date": F.col(right_date)}
    last = F.max_by(F.struct(*values), F.struct(*order, *values)).alias("_last")
    known = right.filter(F.col(right_date).isNotNull()).groupBy(*(c.alias(n) for n, c in names.items())).agg(last)
    asked = left.select(F.col(key).alias("_key"), F.col(left_date).alias("_date")).distinct()
    line = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("_key").orderBy("_date", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("_last", F.last("_last", ignorenulls=True).over(so_far)).filter("_asked").drop("_asked")
    same = left[key].eqNullSafe(found["_key"]) & left[left_date].eqNullSafe(found["_date"])
    return left.join(found, same, "left").select(left["*"], "_last.*")
