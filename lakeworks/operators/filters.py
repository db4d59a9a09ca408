"""Row filters and projections.

All predicates are plain Column expressions, so Catalyst pushes them into the
Parquet scan where the column is stored (``contains`` becomes a pushed
``StringContains``) and prunes every column the projection drops.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType

from lakeworks.functions.casting import ColumnOrName, col


def project(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select output columns: ``{new_name: source column, expression or constant Column}``."""
    return df.select(*[col(src).alias(name) for name, src in mapping.items()])


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows whose column contains ``text`` (case-sensitive); null values are dropped."""
    return df.filter(F.col(column).contains(text))


def filter_range(
    df: DataFrame, column: str, lo=None, hi=None, closed: str = "both"
) -> DataFrame:
    """Keep rows with ``lo <(=) column <(=) hi``; ``closed`` is 'both', 'left', 'right' or 'neither'."""
    c = F.col(column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if closed in ("both", "left") else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if closed in ("both", "right") else (c < hi))
    return df.filter(cond)


def equals_ignore_case(column: ColumnOrName, value: str) -> Column:
    return F.lower(col(column)) == F.lit(value.lower())


def filter_any_of(df: DataFrame, groups: Sequence[Sequence[Column | str]]) -> DataFrame:
    """Keep rows meeting every condition of at least one group (an OR of AND-groups).

    Conditions are Columns or SQL predicate text.
    """
    def as_col(c):
        return F.expr(c) if isinstance(c, str) else c

    cond = None
    for group in groups:
        g = None
        for c in group:
            g = as_col(c) if g is None else g & as_col(c)
        cond = g if cond is None else cond | g
    return df.filter(F.coalesce(cond, F.lit(False)))


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or in the named ones."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls by a default per column."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in defaults.items()})


def drop_short_rows(lines: DataFrame, column: str, sep: str, min_fields: int) -> DataFrame:
    """Keep text lines with at least ``min_fields`` fields; quoted spans count as one field."""
    unquoted = F.regexp_replace(F.col(column), r'"([^"]|"")*"', "q")
    return lines.filter(F.size(F.split(unquoted, _regex_escape(sep), -1)) >= min_fields)


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def _missing_check(df: DataFrame, name: str) -> Column:
    """True when the field counts as missing: null, empty text, zero number or empty list."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return c.isNull() | (c == "")
    if isinstance(dtype, NumericType):
        return c.isNull() | (c == 0)
    if isinstance(dtype, ArrayType):
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def missing_fields(df: DataFrame, required: Sequence[str], checks: Mapping[str, Column] | None = None) -> Column:
    """Array of the required field names that fail, in the given order.

    ``checks`` overrides the failure predicate for some fields.
    """
    checks = dict(checks or {})
    flags = [F.when(checks[n] if n in checks else _missing_check(df, n), F.lit(n)) for n in required]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_complete(
    df: DataFrame, required: Sequence[str], checks: Mapping[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into complete ones and rejected ones carrying a ``missing`` list."""
    flagged = df.withColumn("missing", missing_fields(df, required, checks))
    ok = flagged.filter(F.size("missing") == 0).drop("missing")
    rejected = flagged.filter(F.size("missing") > 0)
    return ok, rejected
