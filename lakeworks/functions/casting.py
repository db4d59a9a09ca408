"""Typed reads of text columns.

Raw zones hold text. These helpers turn it into typed columns with the
``try_`` family of expressions, so that an unreadable value becomes null instead
of failing the job under ANSI mode, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_double(c: ColumnOrName) -> Column:
    """Text as double; comma decimals, suffixes like ``1.2k`` and placeholders give null."""
    return col(c).try_cast("double")


def try_long(c: ColumnOrName) -> Column:
    """Text as a 64-bit integer; anything but an integer literal gives null."""
    return col(c).try_cast("bigint")


def year_date(c: ColumnOrName) -> Column:
    """Trimmed text as a date, a bare ``yyyy`` meaning 1 January; unreadable gives null."""
    return F.trim(col(c)).try_cast("date")


def iso_date(c: ColumnOrName) -> Column:
    """Text in ``yyyy-MM-dd`` as a date; unreadable or impossible dates give null."""
    return F.try_to_date(col(c), "yyyy-MM-dd")


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast several columns at once; a value that does not convert becomes null."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def cast_or_default(df: DataFrame, name: str, to: str | DataType, default=0) -> DataFrame:
    """Trim and cast one column; an unreadable or missing value takes ``default``."""
    return df.withColumn(name, F.coalesce(F.trim(F.col(name)).try_cast(to), F.lit(default).cast(to)))


def parse_amounts(
    df: DataFrame,
    cols: list[str],
    strip: str = "$,+",
    decimal_mark: str = ".",
    to: str = "decimal(18,2)",
) -> DataFrame:
    """Remove currency and grouping marks, fix the decimal mark, and convert.

    With ``decimal_mark=","`` the comma is the decimal separator and dots are
    grouping marks; otherwise the characters in ``strip`` are removed.
    """
    out = {}
    for name in cols:
        c = F.col(name)
        if decimal_mark == ",":
            c = F.translate(F.translate(c, strip.replace(",", "") + ".", ""), ",", ".")
        else:
            c = F.translate(c, strip, "")
        out[name] = c.try_cast(to)
    return df.withColumns(out)


def parse_dates(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Text to date by a pattern per column; unreadable text gives null."""
    return df.withColumns({name: F.try_to_date(F.col(name), fmt) for name, fmt in formats.items()})


def with_year(df: DataFrame, source: str, name: str) -> DataFrame:
    """Add the integer year of a year or date text column (``'1999'`` is 1999)."""
    return df.withColumn(name, F.year(year_date(source)))
