"""Column-level helpers built on Spark SQL expressions."""

from lakeworks.functions.casting import (
    cast_columns,
    cast_or_default,
    iso_date,
    parse_amounts,
    parse_dates,
    try_double,
    try_long,
    with_year,
    year_date,
)
from lakeworks.functions.hashing import (
    hash_columns,
    sha1_hex,
    uniform,
    with_uniform_choice,
    with_uniform_int,
    with_weighted_label,
)
from lakeworks.functions.labels import (
    bucket_ranges,
    film_generation,
    franchise,
    label_by_contains,
    label_by_regex,
    pandemic_period,
    people_generation,
)
from lakeworks.functions.paths import date_folder, load_date_from_path, path_date, with_date_keys

__all__ = [
    "bucket_ranges",
    "cast_columns",
    "cast_or_default",
    "date_folder",
    "film_generation",
    "franchise",
    "hash_columns",
    "iso_date",
    "label_by_contains",
    "label_by_regex",
    "load_date_from_path",
    "pandemic_period",
    "parse_amounts",
    "parse_dates",
    "path_date",
    "people_generation",
    "sha1_hex",
    "try_double",
    "try_long",
    "uniform",
    "with_date_keys",
    "with_uniform_choice",
    "with_uniform_int",
    "with_weighted_label",
    "with_year",
    "year_date",
]
