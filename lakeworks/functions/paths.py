"""Load dates carried by lake paths, and the date keys of folders and run stamps."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.casting import ColumnOrName, col

# First yyyy/MM/dd run of a path, such as raw/local/csv/movies/2024/05/23/movies_000.csv.
DATED_PATH = r"(\d{4})/(\d{2})/(\d{2})"


def path_date(path: ColumnOrName, strict: bool = True, after: str | None = None) -> Column:
    """The first ``yyyy/MM/dd`` in a path as a date.

    With ``after`` (a folder name such as ``"movies"``), only a date right
    below that folder counts, so dates elsewhere in a long path are ignored.
    With ``strict`` a path without one, or with an impossible date, raises an
    error in the task, which fails the job instead of loading undated rows.
    """
    p = col(path)
    pattern = DATED_PATH if after is None else f"(?:^|/){re.escape(after)}/" + f"({DATED_PATH})"
    found = F.regexp_extract(p, pattern, 0 if after is None else 1)
    d = F.try_to_date(found, "yyyy/MM/dd")
    if not strict:
        return d
    # Coalesced, so that each path is searched and parsed once.
    return F.coalesce(d, F.raise_error(F.concat(F.lit("no load date yyyy/MM/dd in path: "), F.coalesce(p, F.lit("null")))))


def load_date_from_path(df: DataFrame, path_col: str, name: str = "dt", strict: bool = True) -> DataFrame:
    """Add the load date found in each row's file path."""
    return df.withColumn(name, path_date(path_col, strict))


def date_folder(d: ColumnOrName) -> Column:
    """Folder key ``yyyy/MM/dd`` of a date."""
    return F.date_format(col(d), "yyyy/MM/dd")


def with_date_keys(df: DataFrame, source: str, patterns: dict[str, str]) -> DataFrame:
    """Add formatted keys of a date or timestamp column, one per ``name: pattern``."""
    return df.withColumns({name: F.date_format(F.col(source), fmt) for name, fmt in patterns.items()})
