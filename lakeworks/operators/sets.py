"""Appending tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def consolidate(reports: Sequence[DataFrame], stamp: Column | str | None = None, name: str = "consolidated_at") -> DataFrame:
    """Append reports by column name, keeping duplicates and each report's own columns.

    With ``stamp`` every row also gets the consolidation time.
    """
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    if stamp is not None:
        out = out.withColumn(name, F.lit(stamp) if isinstance(stamp, str) else stamp)
    return out
