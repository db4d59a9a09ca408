"""The raw zone of the film lake: film CSV lines landed unparsed under dated folders.

Lines are landed as headed pipe-separated text under ``movies/yyyy/MM/dd`` by
the load date in their source path, with their field values unchanged; the
trusted loads read them back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.paths import path_date
from lakeworks.sources.files import read_delimited
from lakeworks.sources.sinks import land_raw

# The twelve text fields of a raw film line, in file order.
RAW_FIELDS = [
    "id",
    "tituloPrincipal",
    "tituloOriginal",
    "anoLancamento",
    "tempoMinutos",
    "genero",
    "notaMedia",
    "numeroVotos",
    "nomeArtista",
    "personagem",
    "profissao",
    "titulosMaisConhecidos",
]

# The raw files' marker for a missing person name.
MISSING_NAME = "\\N"

LANDED_COLUMNS = [*RAW_FIELDS, "source_path", "line_no"]
LANDED_SCHEMA = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", source_path string, line_no bigint"

# Headed pipe-separated text that keeps values exactly (spaces, quotes, null apart from empty).
LANDED_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_load_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("load_date", path_date("source_path"))


def land_raw_movies(raw: DataFrame, root: str) -> list[str]:
    """Land raw lines unparsed as headed pipe-separated text under ``root/movies/yyyy/MM/dd``."""
    landed = with_load_date(raw).select(*LANDED_COLUMNS, "load_date")
    return land_raw(landed, root, "movies", "load_date", "csv", LANDED_CSV_OPTIONS)


def read_landed_movies(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw lines with the load date of the folder each was read from."""
    df = read_delimited(spark, f"{root.rstrip('/')}/movies/*/*/*/", sep="|", schema=LANDED_SCHEMA, multiline=True)
    return df.select(*LANDED_COLUMNS, path_date(F.col("_metadata.file_path"), after="movies").alias("load_date"))
