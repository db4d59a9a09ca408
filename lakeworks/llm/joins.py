"""Joins of texts with small tables of decisions about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import materialize

BROADCAST_BYTES = 64 << 20


def broadcast_if_small(table: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Mark a written table for broadcast if its rows add up to at most BROADCAST_BYTES.

    Texts joined with it then stay where they are. Beyond that size Spark shuffles both
    sides. ``row_bytes`` is the size of a row, 16 bytes unless given.
    """
    total = table.agg(F.sum(F.lit(16) if row_bytes is None else row_bytes)).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_BYTES else table


def one_row_per_id(table: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Of several rows with one id, that with the longest text; rows with a null id all stay.

    A table without repeated ids is returned as it is, after a look at its ids alone.
    """
    ids = table.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    repeated = materialize(ids.filter(F.col("n") > 1).select(key))
    if repeated.isEmpty():
        return table
    repeated = broadcast_if_small(repeated)
    longest = F.max_by(F.struct(*table.columns), F.struct(F.char_length(text), text))
    chosen = table.join(repeated, key, "left_semi").groupBy(key).agg(longest.alias("row")).select("row.*")
    return table.join(repeated, key, "left_anti").select(table.columns).unionByName(materialize(chosen))
