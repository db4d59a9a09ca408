"""Side analyses: sales run reports, grade means, SQL over a CSV, a people
census with reproducible random attributes, book exports and an actor
box-office profile.

Each takes its input as a DataFrame with the columns named in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.hashing import with_uniform_choice, with_uniform_int, with_weighted_label
from lakeworks.functions.labels import people_generation
from lakeworks.operators.aggregates import arg_max, word_count
from lakeworks.operators.ranking import number_rows, top_k, top_k_per_group
from lakeworks.operators.sets import consolidate
from lakeworks.session import materialize
from lakeworks.sources.catalog import sql_over
from lakeworks.sources.files import read_delimited, read_lines
from lakeworks.sources.sinks import snapshot, write_delimited

# ------------------------------------------------------------------ sales runs


def sales_run_summary(sales: DataFrame, run: str = "ano", order: str = "id", date: str = "data", qty: str = "quantidade") -> DataFrame:
    """Per run: first and last sale date by position (not earliest or latest), sales and total quantity.

    Sales of no run (null) are left out.
    """
    return sales.filter(F.col(run).isNotNull()).groupBy(run).agg(
        F.min_by(date, order).alias("first_date"),
        F.max_by(date, order).alias("last_date"),
        F.count(F.lit(1)).alias("vendas"),
        F.sum(qty).cast("bigint").alias("total_quantidade"),
    )


def sales_run_report(
    sales: DataFrame,
    root: str,
    stamp: str,
    run: str = "ano",
    order: str = "id",
    date: str = "data",
    qty: str = "quantidade",
    preview: int = 9,
) -> DataFrame:
    """Report every run of the sales file and keep its artifacts under ``root``.

    Writes, per run, a report stamped with the run time ``stamp`` (a
    ``yyyyMMddHHmmss`` text given by the caller) and a preview of its first
    ``preview`` sales by position; a gzip-compressed snapshot of the sales under
    a ``yyyyMMdd`` folder; and appends the reports to one consolidated report,
    keeping duplicates. Returns the per-run summary.
    """
    summary = sales_run_summary(sales, run, order, date, qty)
    stamped = summary.withColumn("run_stamp", F.lit(stamp))
    first = top_k_per_group(sales, [run], preview, [(order, True)], rank="preview_rank")
    base = root.rstrip("/")
    stamped.write.mode("overwrite").parquet(f"{base}/reports/{stamp}/summary")
    first.withColumn("run_stamp", F.lit(stamp)).write.mode("overwrite").parquet(f"{base}/reports/{stamp}/preview")
    snapshot(sales, f"{base}/backup", stamp[:8])
    spark = sales.sparkSession
    reports = spark.read.parquet(f"{base}/reports/*/summary")
    consolidate([reports], F.lit(stamp)).write.mode("overwrite").parquet(f"{base}/consolidated_{stamp}")
    return summary


# ---------------------------------------------------------------- grade means


def line_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Words of the text files under ``path``, split at single spaces, with their number of occurrences."""
    return word_count(read_lines(spark, path), "value").withColumnRenamed("n", "count")


def best_n_mean(grades: DataFrame, student: str = "student", grade: str = "grade", n: int = 3) -> DataFrame:
    """Each student's ``n`` best grades, descending, and their sum divided by ``n`` to 2 places.

    Grades come one per row. A window limited to the first ``n`` rows per
    student (planned with a per-task group limit) keeps only those before
    they are gathered into a list, so a student with many grades costs no
    more than one with three. Null grades sort last and do not count: a student
    with no other has an empty list and a mean of 0. Halves round away from zero.
    """
    best = top_k_per_group(grades, [student], n, [(grade, False)], rank="_r")
    listed = best.groupBy(student).agg(F.sort_array(F.collect_list(F.col(grade).cast("double")), asc=False).alias("best"))
    # Summed and divided as decimals, so a mean such as 2.675 rounds up as written.
    total = F.aggregate(
        "best", F.lit(0).cast("decimal(38,10)"), lambda acc, x: (acc + x.cast("decimal(38,10)")).cast("decimal(38,10)")
    )
    return listed.select(student, "best", F.round(total / F.lit(n), 2).cast("double").alias("media"))


# ------------------------------------------------------------------ CSV query


def query_csv(spark: SparkSession, path: str, sql: str, view: str = "csv_source", schema: str | None = None) -> DataFrame:
    """Run filter-and-limit SQL straight over a headed CSV file exposed as ``view``.

    Values are read as text (or typed by ``schema``) and the SQL is planned
    by Spark, so its filter runs during the scan.
    """
    return sql_over(spark, sql, **{view: read_delimited(spark, path, sep=",", header=True, schema=schema)})


# ------------------------------------------------------------------ people

# Countries a person may be given, in draw order.
COUNTRIES = [
    "Brasil",
    "Argentina",
    "Chile",
    "Uruguai",
    "Paraguai",
    "Bolívia",
    "Peru",
    "Equador",
    "Colômbia",
    "Venezuela",
    "Guiana",
    "Suriname",
    "Guiana Francesa",
]
# Schooling levels and their weights.
SCHOOLING = [("Fundamental", 0.33), ("Médio", 0.4422), ("Superior", 0.2278)]
# First and last birth year a person may be given.
BIRTH_YEARS = (1945, 2010)


def enrich_people(people: DataFrame, key: str = "key", seed: int = 42) -> DataFrame:
    """Add reproducible random schooling (weighted), country (uniform) and birth year (uniform).

    Every draw is a function of the seed, the attribute and the row key, so
    the result does not depend on partitioning.
    """
    out = with_weighted_label(people, "escolaridade", SCHOOLING, key, seed, draw="Escolaridade")
    out = with_uniform_choice(out, "pais", COUNTRIES, key, seed, draw="Pais")
    return with_uniform_int(out, "ano_nascimento", BIRTH_YEARS[0], BIRTH_YEARS[1], key, seed, draw="AnoNascimento")


CENSUS_SQL = """
SELECT pais, geracao, count(*) AS pessoas
FROM pessoas
WHERE geracao IS NOT NULL
GROUP BY pais, geracao
ORDER BY pais, geracao
"""


def generation_census(people: DataFrame, key: str = "key", seed: int = 42) -> DataFrame:
    """Head count per (country, generation), answered with SQL over the enriched people view."""
    enriched = enrich_people(people, key, seed).withColumn("geracao", people_generation("ano_nascimento"))
    return sql_over(people.sparkSession, CENSUS_SQL, pessoas=enriched)


BORN_AFTER_SQL = """
SELECT count_if(ano_nascimento > {year}) AS strict, count_if(ano_nascimento >= {year}) AS inclusive FROM pessoas
"""


def born_after_counts(people: DataFrame, year: int = 2000, key: str = "key", seed: int = 42) -> DataFrame:
    """People born after ``year``, strictly and inclusively, computed in DataFrame and SQL forms.

    The two forms are joined and any disagreement fails the job.
    """
    enriched = enrich_people(people, key, seed)
    frame = enriched.agg(
        F.count_if(F.col("ano_nascimento") > year).alias("strict"),
        F.count_if(F.col("ano_nascimento") >= year).alias("inclusive"),
    )
    sql = sql_over(people.sparkSession, BORN_AFTER_SQL.format(year=int(year)), pessoas=enriched)
    both = frame.crossJoin(sql.withColumnsRenamed({"strict": "_s", "inclusive": "_i"}))
    agree = (F.col("strict") == F.col("_s")) & (F.col("inclusive") == F.col("_i"))
    return both.select(
        F.when(agree, F.col("strict")).otherwise(F.raise_error(F.lit("DataFrame and SQL counts differ"))).alias("strict"),
        "inclusive",
    )


# ------------------------------------------------------------------ books


def priciest_books(books: DataFrame, authors: DataFrame, publishers: DataFrame, k: int = 10) -> DataFrame:
    """The k dearest books with author and publisher, dearest first; ties by smaller book id.

    Every book competes: author and publisher are left joins, null when unknown.
    """
    best = top_k(books, k, [("Valor", False), ("CodLivro", True)], rank=None)
    named = best.join(authors, "CodAutor", "left").join(publishers, "CodEditora", "left")
    columns = ["CodLivro", "NomeLivro", "CodAutor", "NomeAutor", "Valor", "CodEditora", "NomeEditora"]
    return named.select(columns).orderBy(F.desc("Valor"), "CodLivro")


def books_per_publisher(books: DataFrame, publishers: DataFrame) -> DataFrame:
    """Book count per publisher that has books."""
    counts = books.groupBy("CodEditora").agg(F.count(F.lit(1)).alias("Quantidade_Livros"))
    return publishers.join(counts, "CodEditora").select("CodEditora", "NomeEditora", "Quantidade_Livros")


def export_priciest_books(books: DataFrame, authors: DataFrame, publishers: DataFrame, path: str, k: int = 10) -> DataFrame:
    """Write the dearest books as semicolon CSV with a header (k rows, one file)."""
    out = priciest_books(books, authors, publishers, k)
    write_delimited(out.orderBy(F.col("Valor").desc(), "CodLivro"), path, sep=";", single_file=True)
    return out


def export_books_per_publisher(books: DataFrame, publishers: DataFrame, path: str) -> DataFrame:
    """Write the per-publisher counts as pipe CSV with a header, most books first."""
    out = books_per_publisher(books, publishers)
    ordered = out.orderBy(F.col("Quantidade_Livros").desc(), "CodEditora")
    ordered.write.mode("overwrite").option("sep", "|").option("header", True).csv(path)
    return out


# ------------------------------------------------------------------ actors


def actor_statistics(actors: DataFrame) -> DataFrame:
    """Answers about an actor box-office file, as one frame with a ``section`` column.

    ``actors`` has Actor, Total_Gross, Number_of_Movies, Average_per_Movie,
    Top_Movie and Gross. Sections: 'most_films' (the actor with most films,
    ties to the earlier name), 'mean_gross' (mean Gross of all rows, 0 when
    empty), 'best_average' (largest average per film), 'top_movie_counts'
    (how many actors have each #1 film, numbered by count then name) and
    'by_gross' (actors by Gross, descending, numbered).
    """
    schema_cols = ["section", "n", "name", "value"]

    def shape(df: DataFrame, section: str, n, name, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            (n if n is not None else F.lit(None)).cast("bigint").alias("n"),
            F.col(name).cast("string").alias("name") if isinstance(name, str) else name.cast("string").alias("name"),
            F.col(value).cast("double").alias("value") if isinstance(value, str) else value.cast("double").alias("value"),
        )

    # Five answers read the same rows: compute them once.
    actors = materialize(actors)
    most = arg_max(actors, "Number_of_Movies", ["Actor"], [("Actor", True)])
    mean = actors.agg(F.coalesce(F.avg("Gross"), F.lit(0.0)).alias("mean_gross"))
    best_avg = arg_max(actors, "Average_per_Movie", ["Actor"], [("Actor", True)])
    tops = actors.filter(F.col("Top_Movie").isNotNull()).groupBy("Top_Movie").agg(F.count(F.lit(1)).alias("actors"))
    tops_numbered = number_rows(tops, [("actors", False), ("Top_Movie", True)], "n")
    by_gross = number_rows(actors.filter(F.col("Gross").isNotNull()), [("Gross", False), ("Actor", True)], "n")
    parts = [
        shape(most, "most_films", None, "Actor", "Number_of_Movies"),
        shape(mean, "mean_gross", None, F.lit(None), "mean_gross"),
        shape(best_avg, "best_average", None, "Actor", "Average_per_Movie"),
        shape(tops_numbered, "top_movie_counts", F.col("n"), "Top_Movie", "actors"),
        shape(by_gross, "by_gross", F.col("n"), "Actor", "Gross"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*schema_cols)

