"""Film lake: raw credit lines to the trusted zone, the conformed film table,
the refined star schema and the questions asked of it.

Plan shape. The raw table holds one line per (film, credited person), so film
attributes repeat on every credit line and one film can hold a large share of
all lines. The genre filter is pushed into the Parquet scan; the conformed
table keeps one line per (film, year) with a partial aggregate (``pick_one``),
so a hot film is reduced inside each task before the shuffle. Everything
downstream works on the conformed table, which is far smaller than the raw
lines, and each fact is one more aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.casting import try_double, try_long, year_date
from lakeworks.functions.labels import film_generation, pandemic_period
from lakeworks.functions.paths import path_date
from lakeworks.operators.aggregates import exact_mean, pick_one
from lakeworks.operators.filters import filter_contains
from lakeworks.operators.joins import merge_sources
from lakeworks.operators.ranking import top_k, top_k_per_group
from lakeworks.plans.raw_zone import MISSING_NAME, land_raw_movies, read_landed_movies
from lakeworks.session import materialize, read_named, run_dir
from lakeworks.sources.catalog import register_table
from lakeworks.sources.files import read_table
from lakeworks.sources.sinks import write_dated, write_tables

# The genre the film lake is built for.
GENRE = "Romance"

# ---------------------------------------------------------------- trusted zone


def genre_lines(raw: DataFrame, genre: str = GENRE) -> DataFrame:
    """Raw lines whose genre list contains ``genre`` (case-sensitive; null fails)."""
    return filter_contains(raw, "genero", genre)


def trusted_films(raw: DataFrame, genre: str = GENRE, path_col: str = "source_path") -> DataFrame:
    """Typed trusted rows of one genre: seven renamed columns and the load date ``dt``.

    Ratings and votes that do not read as numbers become null; the year text is
    read as a date (a bare year is 1 January). A line whose path carries no
    load date fails the job.
    """
    return genre_lines(raw, genre).select(
        "id",
        F.col("tituloOriginal").alias("titulo_original"),
        "genero",
        try_double("notaMedia").alias("nota_media"),
        try_long("numeroVotos").alias("numero_votos"),
        F.col("titulosMaisConhecidos").alias("titulos_mais_conhecidos"),
        year_date("anoLancamento").alias("ano_lancamento"),
        path_date(path_col).alias("dt"),
    )


def trusted_stage_counts(raw: DataFrame, genre: str = GENRE) -> DataFrame:
    """Rows at each stage of the trusted load, per load date, in one pass."""
    per_date = raw.withColumn("load_date", path_date("source_path"))
    is_genre = F.coalesce(F.col("genero").contains(genre), F.lit(False))
    return per_date.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_genre).alias("romance_rows"),
        F.count_if(is_genre & year_date("anoLancamento").isNotNull()).alias("typed_year_rows"),
    )


def load_trusted_films(raw: DataFrame, path: str, genre: str = GENRE) -> dict[str, int]:
    """Write the trusted film table, replacing only the load dates present.

    Returns the row counts before and after the genre filter. They are
    gathered with an ``Observation`` in the same pass as the write, so the
    load reads its input once; the observation sits on the raw rows, below
    the genre filter, which Spark still pushes into the scan.
    """
    counts = Observation("trusted_film_counts")
    observed = raw.observe(
        counts,
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.coalesce(F.col("genero").contains(genre), F.lit(False))).alias("genre_rows"),
    )
    write_dated(trusted_films(observed, genre), path)
    return {k: int(v) for k, v in counts.get.items()}


# ------------------------------------------------------------------ conformed


def complete_films(trusted: DataFrame, *more: str) -> DataFrame:
    """Film columns, and those named in ``more``, of rows with a year and a title; missing ratings and votes are 0."""
    typed = trusted.select(
        "id",
        "titulo_original",
        F.coalesce(F.col("nota_media"), F.lit(0.0)).alias("nota_media"),
        F.coalesce(F.col("numero_votos"), F.lit(0)).cast("bigint").alias("numero_votos"),
        F.year("ano_lancamento").alias("ano_lancamento_int"),
        *more,
    )
    return typed.filter(F.col("ano_lancamento_int").isNotNull() & F.col("titulo_original").isNotNull())


def conform_films(trusted: DataFrame, genre: str = GENRE, other: DataFrame | None = None) -> DataFrame:
    """One clean film row per (id, release year).

    In order: optional full outer merge with a second listing source on id,
    genre filter, genre set to that one value, year derived, rows without year
    or title dropped, rating and votes zero-filled, and one row kept per
    (id, year): most votes, then highest rating, then smallest title. The
    genre filter rejects rows found only in ``other`` and the per-key pick
    removes fan-out, so ``other`` cannot change the result.
    """
    base = trusted
    if other is not None:
        base = merge_sources(trusted, other, "id", suffixes=("", "_other")).select(*trusted.columns)
    typed = complete_films(filter_contains(base, "genero", genre))
    best = pick_one(
        typed,
        ["id", "ano_lancamento_int"],
        [("numero_votos", False), ("nota_media", False), ("titulo_original", True)],
    )
    return best.select(
        "id",
        "titulo_original",
        F.lit(genre).alias("genero"),
        "nota_media",
        "numero_votos",
        "ano_lancamento_int",
    )


def conformed_from_raw(raw: DataFrame, genre: str = GENRE, other: DataFrame | None = None) -> DataFrame:
    """Conformed films straight from raw lines (the trusted typing without the load date)."""
    typed = genre_lines(raw, genre).select(
        "id",
        F.col("tituloOriginal").alias("titulo_original"),
        "genero",
        try_double("notaMedia").alias("nota_media"),
        try_long("numeroVotos").alias("numero_votos"),
        year_date("anoLancamento").alias("ano_lancamento"),
    )
    return conform_films(typed, genre, other)


# --------------------------------------------------------------- refined star


def dim_film(conformed: DataFrame) -> DataFrame:
    """Film dimension: distinct film, title, genre and release year."""
    return conformed.select(
        F.col("id").alias("filme_id"),
        "titulo_original",
        "genero",
        F.col("ano_lancamento_int").alias("ano_lancamento"),
    ).distinct()


def dim_generation(conformed: DataFrame) -> DataFrame:
    """Generation dimension: each release year present, with its generation."""
    years = conformed.select("ano_lancamento_int").distinct()
    return years.select("ano_lancamento_int", film_generation("ano_lancamento_int").alias("geracao"))


def fact_popularity(conformed: DataFrame) -> DataFrame:
    """Mean votes and mean rating per (release year, generation).

    The generation is a function of the year, so the aggregate groups by year
    alone and labels the result; ratings are averaged exactly as decimals.
    """
    per_year = conformed.groupBy("ano_lancamento_int").agg(
        F.avg("numero_votos").alias("media_popularidade"),
        exact_mean("nota_media").alias("media_nota"),
    )
    return per_year.select(
        "ano_lancamento_int",
        film_generation("ano_lancamento_int").alias("geracao"),
        "media_popularidade",
        "media_nota",
    )


def fact_period_popularity(conformed: DataFrame) -> DataFrame:
    """Mean votes, mean rating and film count per (pandemic period, release year)."""
    per_year = conformed.groupBy("ano_lancamento_int").agg(
        F.avg("numero_votos").alias("media_popularidade_periodo"),
        exact_mean("nota_media").alias("media_nota_periodo"),
        F.count(F.lit(1)).alias("total_filmes"),
    )
    return per_year.select(
        pandemic_period("ano_lancamento_int").alias("periodo"),
        "ano_lancamento_int",
        "media_popularidade_periodo",
        "media_nota_periodo",
        "total_filmes",
    )


STAR_TABLES = ("dim_filme", "dim_geracao", "fato_popularidade", "fato_periodo_popularidade")


def build_refined_star(conformed: DataFrame, root: str) -> dict[str, str]:
    """Write the four refined tables as Parquet folders under ``root`` (each overwritten).

    The conformed table feeds all four writes, so it is checkpointed once to
    the shared folder instead of being recomputed from the raw lines per write.
    """
    shared = materialize(conformed)
    return write_tables(
        {
            "dim_filme": dim_film(shared),
            "dim_geracao": dim_generation(shared),
            "fato_popularidade": fact_popularity(shared),
            "fato_periodo_popularidade": fact_period_popularity(shared),
        },
        root,
    )


# ------------------------------------------------------------------ questions


def most_watched(conformed: DataFrame, years: tuple[int, int] = (2000, 2024), k: int = 10) -> DataFrame:
    """The k films of the years with most votes (votes stand in for views)."""
    lo, hi = years
    films = conformed.filter(F.col("ano_lancamento_int").between(lo, hi))
    order = [("numero_votos", False), ("nota_media", False), ("id", True), ("ano_lancamento_int", True)]
    return top_k(films, k, order).select(
        F.col("rank").cast("int"), "id", "titulo_original", "ano_lancamento_int", "numero_votos", "nota_media"
    )


def top_actors_by_year(raw: DataFrame, years: tuple[int, int] = (2000, 2024), genre: str = GENRE) -> DataFrame:
    """Per release year, the actors credited in the most distinct films of the genre; ties kept."""
    lo, hi = years
    credits = (
        genre_lines(raw, genre)
        .filter(F.col("profissao").isin("actor", "actress"))
        .filter(F.col("nomeArtista").isNotNull() & (F.col("nomeArtista") != MISSING_NAME))
        .select(F.year(year_date("anoLancamento")).alias("ano_lancamento_int"), "nomeArtista", "id")
        .filter(F.col("ano_lancamento_int").between(lo, hi))
    )
    counts = credits.groupBy("ano_lancamento_int", "nomeArtista").agg(F.count_distinct("id").alias("filmes"))
    best = top_k_per_group(counts, ["ano_lancamento_int"], 1, [("filmes", False)], rank="_r", ties=True)
    return best.select("ano_lancamento_int", F.col("nomeArtista").alias("nome_artista"), "filmes")


def films_with_year_mean(conformed: DataFrame, years: tuple[int, int] = (2019, 2024)) -> DataFrame:
    """Films of the years, each beside the mean votes of all films of its year."""
    lo, hi = years
    # Both the films and their yearly means come from these rows: compute them once.
    films = materialize(conformed.filter(F.col("ano_lancamento_int").between(lo, hi)))
    means = films.groupBy("ano_lancamento_int").agg(F.avg("numero_votos").alias("media_ano"))
    return films.join(means, "ano_lancamento_int").select(
        "id", "titulo_original", "ano_lancamento_int", "numero_votos", "media_ano"
    )


# Eras compared by the best-and-worst question: (label, first year, last year).
ERAS = [("1990-2000", 1990, 2000), ("2010-2020", 2010, 2020)]


def best_and_worst_by_era(conformed: DataFrame, eras=ERAS, k: int = 10) -> DataFrame:
    """The k highest and k lowest rated films of each era; ties by votes, id, year.

    The films of all eras are computed once and checkpointed to the shared
    folder; each (era, side) is then a top-k over that small table, planned as
    a ``TakeOrderedAndProject`` that keeps k rows per task.
    """
    in_any = None
    for _, lo, hi in eras:
        cond = F.col("ano_lancamento_int").between(lo, hi)
        in_any = cond if in_any is None else in_any | cond
    films = materialize(conformed.filter(in_any))
    parts = []
    for name, lo, hi in eras:
        in_era = films.filter(F.col("ano_lancamento_int").between(lo, hi))
        for side, asc in (("best", False), ("worst", True)):
            order = [("nota_media", asc), ("numero_votos", False), ("id", True), ("ano_lancamento_int", True)]
            parts.append(top_k(in_era, k, order).withColumn("era", F.lit(name)).withColumn("side", F.lit(side)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "era",
        "side",
        F.col("rank").cast("int"),
        "id",
        "titulo_original",
        "ano_lancamento_int",
        "nota_media",
        "numero_votos",
    )


def generation_ranking(conformed: DataFrame) -> DataFrame:
    """Generations ranked by total votes and by mean rating over film rows."""
    per_gen = conformed.groupBy(film_generation("ano_lancamento_int").alias("geracao")).agg(
        F.count(F.lit(1)).alias("filmes"),
        F.sum("numero_votos").alias("total_votos"),
        exact_mean("nota_media").alias("media_nota"),
    )
    # One row per generation label: a handful of rows reach these windows.
    return per_gen.select(
        "geracao",
        "filmes",
        "total_votos",
        "media_nota",
        F.rank().over(Window.orderBy(F.col("total_votos").desc())).cast("int").alias("rank_votos"),
        F.rank().over(Window.orderBy(F.col("media_nota").desc())).cast("int").alias("rank_nota"),
    )


def fastest_rising(raw: DataFrame, genre: str = GENRE, k: int = 10) -> DataFrame:
    """The k films of a genre that gained the most votes in each load month.

    A film's gain is its highest vote count of the month less that of all earlier months;
    films without earlier votes have none.
    """
    monthly = (
        genre_lines(raw, genre)
        .select("id", F.date_format(path_date("source_path"), "yyyy-MM").alias("mes"), try_long("numeroVotos").alias("votos"))
        .filter(F.col("votos").isNotNull())
        .groupBy("id", "mes")
        .agg(F.max("votos").alias("votos_depois"))
    )
    earlier = Window.partitionBy("id").orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    gains = monthly.withColumn("votos_antes", F.max("votos_depois").over(earlier)).withColumn(
        "ganho", F.col("votos_depois") - F.col("votos_antes")
    )
    best = top_k_per_group(gains.filter(F.col("ganho") > 0), ["mes"], k, [("ganho", False), ("id", True)])
    return best.select("mes", F.col("rank").cast("int").alias("posicao"), "id", "votos_antes", "votos_depois", "ganho")


def enriched_films(conformed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Conformed films with budget, revenue and return from the detail catalog.

    Of the catalog entries with a film's id the most popular is used, ties by smaller id. An
    amount of 0 is unknown. Films without an entry stay, with nulls.
    """
    known = catalog.filter(F.col("imdb_id").isNotNull()).select(
        "imdb_id",
        F.when(~F.isnan("popularity"), F.col("popularity")).alias("popularity"),
        F.col("id").alias("catalogo_id"),
        F.nullif("budget", F.lit(0)).alias("orcamento"),
        F.nullif("revenue", F.lit(0)).alias("receita"),
    )
    entries = pick_one(known, ["imdb_id"], [("popularity", False), ("catalogo_id", True)])
    return conformed.join(entries, conformed["id"] == entries["imdb_id"], "left").select(
        "id", "titulo_original", "ano_lancamento_int", "numero_votos", "nota_media", "catalogo_id", "orcamento", "receita",
        (F.col("receita") / F.col("orcamento")).alias("retorno"),
    )


def costar_pairs(raw: DataFrame, genre: str = GENRE, large_cast: int = 200) -> DataFrame:
    """Pairs of actors with two or more films of the genre in common, and the number of those films.

    Only actors with two films can be in a pair. Films with up to ``large_cast`` such actors
    give all their pairs. A pair that shares larger films only must share two of them, so those
    films give pairs only among the actors of any two, each of which is a result. However
    many actors large films have, pairs that share just one of them are never formed.
    """
    acting = genre_lines(raw, genre).filter(F.col("profissao").isin("actor", "actress") & (F.col("nomeArtista") != MISSING_NAME))
    credits = materialize(acting.filter(F.col("id").isNotNull()).select("id", F.col("nomeArtista").alias("ator")).distinct())
    often = credits.groupBy("ator").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("ator")
    casts = materialize(credits.join(often, "ator"))
    large = casts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > large_cast).select("id")
    large = materialize(large)
    in_large = casts.join(large, "id").groupBy("ator").agg(F.collect_set("id").alias("grandes"))
    in_small = casts.join(large, "id", "left_anti").join(in_large, "ator", "left")
    in_two_large = in_large.withColumn("id", F.explode("grandes")).withColumn("outro", F.explode("grandes")).filter("id < outro")
    groups = materialize(
        in_small.select("id", F.lit("").alias("outro"), "ator", F.coalesce("grandes", F.array().cast("array<string>")).alias("grandes"))
        .unionByName(in_two_large)
    )
    side = lambda s: groups.select("id", "outro", F.col("ator").alias(f"ator_{s}"), F.col("grandes").alias(f"grandes_{s}"))
    together = side("a").join(side("b"), ["id", "outro"]).filter("ator_a < ator_b")
    small_films = F.count_if(F.col("outro") == "")
    large_films = F.max(F.size(F.array_intersect("grandes_a", "grandes_b")))
    pairs = together.groupBy("ator_a", "ator_b").agg((small_films + large_films).alias("filmes"))
    return pairs.filter("filmes > 1")


def vote_quantiles_by_generation(conformed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact film count and approximate median and 90th percentile of votes per generation.

    ``percentile_approx`` merges fixed-size sketches, so a generation holding
    most films costs no more memory than a small one.
    """
    q = F.percentile_approx("numero_votos", [0.5, 0.9], accuracy)
    per_gen = conformed.groupBy(film_generation("ano_lancamento_int").alias("geracao")).agg(
        F.count(F.lit(1)).alias("filmes"), q.alias("_q")
    )
    return per_gen.select(
        "geracao", "filmes", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def approx_distinct_people_by_year(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct credited persons per release year (HyperLogLog++)."""
    named = raw.filter(F.col("nomeArtista").isNotNull() & (F.col("nomeArtista") != MISSING_NAME))
    per_year = named.select(F.year(year_date("anoLancamento")).alias("ano_lancamento_int"), "nomeArtista").filter(
        F.col("ano_lancamento_int").isNotNull()
    )
    return per_year.groupBy("ano_lancamento_int").agg(
        F.approx_count_distinct("nomeArtista", rsd).cast("double").alias("pessoas")
    )


# ---------------------------------------------------------------- jobs on tables


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "movies_raw")


def _conformed(spark: SparkSession, root: str) -> DataFrame:
    return conformed_from_raw(_raw(spark, root))


def run_conformed_romance_films(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root)


def run_dim_film(spark: SparkSession, root: str) -> DataFrame:
    return dim_film(_conformed(spark, root))


def run_dim_generation(spark: SparkSession, root: str) -> DataFrame:
    return dim_generation(_conformed(spark, root))


def run_fact_popularity(spark: SparkSession, root: str) -> DataFrame:
    return fact_popularity(_conformed(spark, root))


def run_fact_period_popularity(spark: SparkSession, root: str) -> DataFrame:
    return fact_period_popularity(_conformed(spark, root))


def run_most_watched_romance(spark: SparkSession, root: str) -> DataFrame:
    return most_watched(_conformed(spark, root))


def run_top_actors_by_year(spark: SparkSession, root: str) -> DataFrame:
    return top_actors_by_year(_raw(spark, root))


def run_films_with_year_mean(spark: SparkSession, root: str) -> DataFrame:
    return films_with_year_mean(_conformed(spark, root))


def run_best_and_worst_by_era(spark: SparkSession, root: str) -> DataFrame:
    return best_and_worst_by_era(_conformed(spark, root))


def run_generation_ranking(spark: SparkSession, root: str) -> DataFrame:
    return generation_ranking(_conformed(spark, root))


def run_fastest_rising_romance_films(spark: SparkSession, root: str) -> DataFrame:
    return fastest_rising(_raw(spark, root))


def run_enriched_romance_films(spark: SparkSession, root: str) -> DataFrame:
    return enriched_films(_conformed(spark, root), read_named(spark, root, "movie_details"))


def run_costar_pairs(spark: SparkSession, root: str) -> DataFrame:
    return costar_pairs(_raw(spark, root))


def run_vote_quantiles_by_generation(spark: SparkSession, root: str) -> DataFrame:
    return vote_quantiles_by_generation(_conformed(spark, root))


def run_approx_distinct_actors_by_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_people_by_year(_raw(spark, root))


def run_trusted_load_counts(spark: SparkSession, root: str) -> DataFrame:
    return trusted_stage_counts(_raw(spark, root))


def run_trusted_movies(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Raw film lines to the trusted zone; returns the rows of the written table.

    The lines are landed in the raw zone as headed pipe-separated text, and the
    trusted load reads that text back. The load's row counts before and after
    the genre filter are written as a one-row report beside the table.
    """
    lake = lake or run_dir(spark, "trusted_movies")
    raw_root = f"{lake}/raw/local/csv"
    land_raw_movies(_raw(spark, root), raw_root)
    path = f"{lake}/trusted/filmes_csv"
    counts = load_trusted_films(read_landed_movies(spark, raw_root), path)
    spark.createDataFrame([counts]).write.mode("overwrite").parquet(f"{lake}/trusted/_load_reports/filmes_csv")
    return spark.read.parquet(path)


def run_refined_film_star(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Trusted films to the refined star; returns the written popularity fact."""
    lake = lake or run_dir(spark, "refined_film_star")
    trusted_path = f"{lake}/trusted/filmes_csv"
    write_dated(trusted_films(_raw(spark, root)), trusted_path)
    paths = build_refined_star(conform_films(read_table(spark, trusted_path)), f"{lake}/refined")
    return spark.read.parquet(paths["fato_popularidade"])


def register_lake(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """Register the trusted film table (with its existing partitions) and the refined star by name."""
    tables = {"filmes_csv": register_table(spark, "filmes_csv", f"{lake}/trusted/filmes_csv", partitioned=True)}
    for name in STAR_TABLES:
        tables[name] = register_table(spark, name, f"{lake}/refined/{name}", partitioned=False)
    return tables


def run_register_lake_tables(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Load trusted films and the refined star, register them by name, and count trusted rows per load date by name."""
    lake = lake or run_dir(spark, "register_lake_tables")
    trusted_path = f"{lake}/trusted/filmes_csv"
    write_dated(trusted_films(_raw(spark, root)), trusted_path)
    build_refined_star(conform_films(read_table(spark, trusted_path)), f"{lake}/refined")
    register_lake(spark, lake)
    return spark.sql("SELECT dt, count(*) AS linhas FROM filmes_csv GROUP BY dt")
