"""Quality rules: robust multivariate outliers among document statistics.

Documents are compared with others of their language and source, or with the whole
language or table where those are few. Per such cell a minimum-covariance-determinant
estimate finds the centre and covariance of the densest ``CORE_SHARE`` of the documents, so
that junk cannot widen the estimate that is meant to reject it. Documents far from the
centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.joins import broadcast_if_small
from lakeworks.llm.statistics import STATISTICS, text_statistics
from lakeworks.session import materialize, read_named

#: The transformed statistics, each with the smallest spread that counts as one: an estimate
#: of a cell where a statistic hardly varies would otherwise reject any document that differs.
FEATURES = {"word_length": 0.05, "symbol_rate": 0.05, "upper_share": 0.05, "dup_line_share": 0.1, "repeat_share": 0.1}
MIN_CELL = 100
#: Size of a row of any of the tables with one row per cell.
CELL_BYTES = 400
CORE_SHARE = 0.75
STEPS = 4
TAIL_Z = 3.0
#: Statistics of a text of this many words are pulled half-way to the cell's median (in variance).
SHRINK_WORDS = 200

PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))


def transformed() -> dict[str, Column]:
    """The statistics as rates on a log or square-root scale, where their spread is even."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbol_rate": F.sqrt(F.col("n_symbols") / words),
        "upper_share": F.sqrt(F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1))),
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
    }


def chi_square(z: float, degrees: int) -> float:
    """Chi-square quantile at the normal deviate ``z`` (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + z * spread**0.5) ** 3


def _with_cells(stats: DataFrame) -> DataFrame:
    """Each document once per cell that it helps to estimate; ``judged`` marks the one it is judged by.

    That is its language and source, or only the language, or the whole table, where rows
    are few. The wider cells hold all rows of the language or table, those of large sources
    too, but are left out where they judge nothing.
    """
    sizes = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    langs = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    # Nulls are written out, so that a null source is not taken for the whole language.
    key = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    source, lang, table = key("s.lang", "s.source"), key("s.lang"), F.lit("all")
    judge = F.when(F.col("n") >= MIN_CELL, source).when(F.col("n_lang") >= MIN_CELL, lang).otherwise(table)
    cells = (
        sizes.alias("s")
        .join(langs.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
        .select(
            F.col("s.lang").alias("cell_lang"),
            F.col("s.source").alias("cell_source"),
            judge.alias("judge"),
            F.explode(F.array(source, lang, table)).alias("cell"),
        )
    )
    cells = materialize(cells)
    judges = cells.select(F.col("judge").alias("cell")).distinct()
    cells = _per_cell(cells.join(judges, "cell", "left_semi").withColumn("judged", F.col("cell") == F.col("judge")).drop("judge"))
    same = F.col("lang").eqNullSafe(F.col("cell_lang")) & F.col("source").eqNullSafe(F.col("cell_source"))
    return stats.join(cells, same).drop("cell_lang", "cell_source")


def _inverse_root(moments: DataFrame) -> DataFrame:
    """Per cell: centre ``m<i>`` and lower-triangular ``w<i>_<j>`` with W'W the inverse covariance.

    A Cholesky factor of the covariance is found column by column, then inverted row by
    row. The table has one row per cell, so each step is a cheap projection.
    """
    size = len(FEATURES)
    root, inverse = (lambda i, j: F.col(f"r{i}_{j}")), (lambda i, j: F.col(f"w{i}_{j}"))
    for j in range(size):
        for i in range(j, size):
            rest = F.col(f"c{j}_{i}") - sum((root(i, k) * root(j, k) for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"r{i}_{j}", F.sqrt(rest) if i == j else rest / root(j, j))
    for i in range(size):
        for j in range(i + 1):
            total = F.lit(1.0) if i == j else -sum((root(i, k) * inverse(k, j) for k in range(j, i)), F.lit(0.0))
            moments = moments.withColumn(f"w{i}_{j}", total / root(i, i))
    weights = [f"w{i}_{j}" for i in range(size) for j in range(i + 1)]
    return moments.select("cell", *[f"m{i}" for i in range(size)], *weights)


def _per_cell(table: DataFrame) -> DataFrame:
    """A table of one row per cell, written and marked for broadcast, so that documents stay where they are in joins with it."""
    return broadcast_if_small(materialize(table), F.lit(CELL_BYTES))


def _with_distances(vectors: DataFrame, shape: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance ``d2`` of each document from its cell's centre."""
    size = len(FEATURES)
    off = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(size)]
    rows = [sum((F.col(f"w{i}_{j}") * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(size)]
    return vectors.join(_per_cell(shape), "cell").select(*vectors.columns, sum((r * r for r in rows), F.lit(0.0)).alias("d2"))


def _core_moments(measured: DataFrame) -> DataFrame:
    """Centre and covariance of the ``CORE_SHARE`` of each cell that is nearest to its centre."""
    limits = measured.groupBy("cell").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("limit"))
    core = measured.join(_per_cell(limits), "cell").filter(F.col("d2") <= F.col("limit"))
    floors = list(FEATURES.values())
    return core.groupBy("cell").agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(len(floors))],
        *[
            (F.covar_pop(f"x{i}", f"x{j}") + (floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}_{j}")
            for i, j in PAIRS
        ],
    )


def reject_outliers(stats: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``distance`` (squared, scaled) and ``outlier`` to rows of ``text_statistics``.

    The start is each cell's medians and quartile spreads; ``STEPS`` concentration steps
    then re-estimate from the core of each cell. Distances are scaled so that their median
    is that of a chi-square variable; rows beyond its quantile at ``TAIL_Z`` standard
    deviations are outliers. Null languages and sources form cells of their own. Rows of
    small cells are judged by the estimate of their whole language, those of small
    languages by that of all rows. Equal rows get equal verdicts. An empty table gives an
    empty result.
    """
    names = list(FEATURES)
    keep = [key, *[c for c in STATISTICS if c in stats.columns]]
    rates = _with_cells(stats).select("cell", "judged", *keep, *[c.alias(n) for n, c in transformed().items()])
    quartiles = _per_cell(rates.groupBy("cell").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{n}") for n in names]))
    weight = F.sqrt(F.col("n_words") / (F.col("n_words") + SHRINK_WORDS))
    vectors = materialize(
        rates.join(quartiles, "cell").select(
            "cell", "judged", *keep, *[((F.col(n) - F.col(f"q_{n}")[1]) * weight).alias(f"x{i}") for i, n in enumerate(names)]
        )
    )
    spread = {n: (F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0]) / 1.349 for n in names}
    start = quartiles.select(
        "cell",
        *[F.lit(0.0).alias(f"m{i}") for i in range(len(names))],
        *[
            (spread[names[i]] ** 2 + FEATURES[names[i]] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}_{j}")
            for i, j in PAIRS
        ],
    )
    shape = _inverse_root(start)
    for _ in range(STEPS):
        shape = _inverse_root(_core_moments(_with_distances(vectors, shape)))
    measured = _with_distances(vectors, shape)
    middle = measured.groupBy("cell").agg(F.percentile_approx("d2", 0.5, 1000).alias("middle"))
    scale = F.greatest(F.lit(1.0), F.col("middle") / chi_square(0.0, len(names)))
    distance = F.col("d2") / scale
    return measured.filter("judged").join(_per_cell(middle), "cell").select(
        *keep, distance.alias("distance"), (distance > chi_square(TAIL_Z, len(names))).alias("outlier")
    )


def quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics and verdict per document: ``kept`` unless a fixed rule or the outlier test rejects it.

    Texts of under 20 words, and those with more than 30% of their words in repeated
    windows, fail the fixed rules (``base_failed``). A null text has no words and fails.
    """
    stats = materialize(text_statistics(docs.select("doc_id", "lang", "source", "text")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return reject_outliers(stats).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("outlier")).alias("kept"),
        "distance",
    )


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the table ``documents`` under ``root``."""
    return quality_rules(read_named(spark, root, "documents"))
