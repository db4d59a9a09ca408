"""Labelling values by ranges or patterns, with the lake's label presets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.casting import ColumnOrName, col

# (low, high, label); both ends inclusive, None for an open end.
Range = tuple[int | None, int | None, str]

# Generation of a film's release year; years outside every range are pre-century.
FILM_GENERATIONS: list[Range] = [
    (1946, 1964, "Baby Boomers"),
    (1965, 1979, "Geração X"),
    (1980, 1994, "Millennials"),
    (1995, 2012, "Geração Z"),
    (2013, None, "Geração Alpha"),
]
FILM_GENERATION_DEFAULT = "Pré-Século XX"

# Generation of a person's birth year; other years have no generation.
PEOPLE_GENERATIONS: list[Range] = [
    (1944, 1964, "Baby Boomers"),
    (1965, 1979, "Geração X"),
    (1980, 1994, "Millennials"),
    (1995, 2015, "Geração Z"),
]

# Pandemic period of a release year.
PANDEMIC_PERIODS: list[Range] = [
    (None, 2019, "Pré-Pandemia"),
    (2020, 2022, "Durante-Pandemia"),
]
PANDEMIC_DEFAULT = "Pós-Pandemia"

# Franchise of a film title: (substring, label) rules and the label for the rest.
FRANCHISE_RULES: list[tuple[str, str]] = [("Crepúsculo", "Crepúsculo")]
FRANCHISE_DEFAULT = "After"


def bucket_ranges(value: ColumnOrName, ranges: Sequence[Range], default: str | None = None) -> Column:
    """Label of the first inclusive range holding ``value``; ``default`` otherwise (nulls too)."""
    v = col(value)
    expr = None
    for lo, hi, label in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    default_col = F.lit(default).cast("string")
    return default_col if expr is None else expr.otherwise(default_col)


def label_by_contains(value: ColumnOrName, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first rule whose text the value contains (case-sensitive); nulls take ``default``."""
    v = col(value)
    expr = None
    for text, label in rules:
        cond = F.coalesce(v.contains(text), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def label_by_regex(value: ColumnOrName, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first unanchored regular expression that matches; ``default`` otherwise."""
    v = col(value)
    expr = None
    for pattern, label in rules:
        cond = F.coalesce(v.rlike(pattern), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def film_generation(year: ColumnOrName) -> Column:
    return bucket_ranges(year, FILM_GENERATIONS, FILM_GENERATION_DEFAULT)


def people_generation(year: ColumnOrName) -> Column:
    return bucket_ranges(year, PEOPLE_GENERATIONS, None)


def pandemic_period(year: ColumnOrName) -> Column:
    return bucket_ranges(year, PANDEMIC_PERIODS, PANDEMIC_DEFAULT)


def franchise(title: ColumnOrName) -> Column:
    return label_by_contains(title, FRANCHISE_RULES, FRANCHISE_DEFAULT)
