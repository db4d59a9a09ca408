"""Merged film sources, entries of the same film, changes by load and estimated box office."""

from __future__ import annotations

import math
from datetime import date
from statistics import median

import pytest

from lakeworks.operators.graphs import connected_components
from lakeworks.plans import estimates, film_history, films, films_sql, matching, matching_sql
from lakeworks.session import read_named
from tests.oracle import assert_same_rows, duck

CASES = [
    (matching.run_unified_films, matching_sql.UNIFIED_FILMS_SQL),
    (matching.run_same_film_groups, matching_sql.SAME_FILM_GROUPS_SQL),
    (film_history.run_film_changes_by_load, films_sql.FILM_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_sources_fill_what_others_lack(spark):
    # Made-up films: 'a' lacks a title in its newest line, 'b' is in the feed and the catalog, 'c' in the catalog only.
    lines = spark.createDataFrame(
        [("a", "Old", "1999", "5", "x/2024/01/01/m.csv"), ("a", "New", " ", "1.2k", "x/2024/01/02/m.csv"),
         ("a", "\\N", "2001-02-03", None, "x/2024/01/03/m.csv"), (" ", "No id", "1999", "5", "x/2024/01/01/m.csv")],
        "id string, tituloOriginal string, anoLancamento string, numeroVotos string, source_path string",
    )
    pages = spark.sql("""
        SELECT TIMESTAMP_NTZ'2024-01-01 10:00:00' AS fetched_at, array(
          named_struct('id', 'b', 'title', 'n/a', 'release_date', '0000-00-00', 'numeroVotos', '7'),
          named_struct('id', 'a', 'title', 'Feed', 'release_date', '2005-01-01', 'numeroVotos', '9')) AS results
        UNION ALL SELECT TIMESTAMP_NTZ'2024-01-02 10:00:00', NULL""")
    catalog = spark.createDataFrame(
        [(2, "Second", "2010-01-01", "b"), (1, "First", None, "b"), (3, "", "2021-13-40", "c")],
        "id long, title string, release_date string, imdb_id string",
    )
    got = sorted(map(tuple, matching.unified_films(lines, pages, catalog).collect()))
    assert got == [("a", "New", "csv", 2001, "csv", 9), ("b", "First", "catalogo", 2010, "catalogo", 7), ("c", None, None, None, None, None)]


def test_same_films_are_found_through_others(spark):
    # Made-up entries: 1 and 2 share an id, 2 and 3 a title and date; 9 is alone, and 7 and 8 share only what links nothing.
    rows = [(1, "tt1", "Ação", None), (2, "tt1", " AÇÃO", "2020-01-01"), (3, None, "Ação ", "2020-01-01"),
            (7, "tt", "", "2020-01-01"), (8, "tt", "", "2020-01-01"), (9, "tt9", "Ação", "2020-01-02")]
    catalog = spark.createDataFrame(rows, "id long, imdb_id string, title string, release_date string")
    assert sorted(map(tuple, matching.same_film_groups(catalog).collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert matching.same_film_groups(catalog.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


def _film_lines(spark, day, *rows):
    """Made-up Romance lines of one load date: (id, title, rating, votes)."""
    schema = "id string, tituloOriginal string, notaMedia string, numeroVotos string"
    columns = ["*", "'Romance' AS genero", "'1999' AS anoLancamento", "'' AS titulosMaisConhecidos", f"'x/2024/01/{day:02d}/m.csv' AS source_path"]
    return spark.createDataFrame(list(rows), schema).selectExpr(*columns)


def test_changes_do_not_depend_on_how_dates_are_loaded(spark, tmp_path):
    days = [
        _film_lines(spark, 1, ("a", "A", "5", "10"), ("b", "B", "5", "10")),
        _film_lines(spark, 2, ("a", "A", "5", "10"), ("b", "B", "6", "10")),
        _film_lines(spark, 3, ("a", "A", "4", "12"), ("c", "C", None, "n/a")),
    ]
    want = [
        (1, "a", "novo", "A", 5.0, 10), (1, "b", "novo", "B", 5.0, 10), (2, "b", "alterado", "B", 6.0, 10),
        (3, "a", "alterado", "A", 4.0, 12), (3, "c", "novo", "C", 0.0, 0),
    ]
    together = days[0].union(days[1]).union(days[2])
    orders = {"together": [together], "in order": days, "late": [days[0], days[2], days[1]], "again": [together, days[1], days[0]]}
    for name, loads in orders.items():
        store = str(tmp_path / name)
        for load in loads:
            film_history.load_film_changes(load, store)
        got = film_history.film_changes(spark, store).drop("ano_lancamento_int").collect()
        assert sorted((r[0].day, *r[1:]) for r in got) == want, name
    # A corrected date whose film is no longer Romance takes its changes back.
    film_history.load_film_changes(days[1].filter("false").union(_film_lines(spark, 2, ("b", "B", "6", "10"))).selectExpr("* EXCEPT (genero)", "'Drama' AS genero"), store)
    got = film_history.film_changes(spark, store).collect()
    assert {r.dt for r in got} == {date(2024, 1, 1), date(2024, 1, 3)}


def test_last_change_is_the_conformed_film(spark, sf001, tmp_path):
    film_history.run_film_changes_by_load(spark, sf001, str(tmp_path))
    store = f"{tmp_path}/refined/film_history"
    conformed = films.run_conformed_romance_films(spark, sf001).select(*film_history.FILM_COLUMNS)
    assert sorted(map(tuple, film_history.films_as_of(spark, store).collect())) == sorted(map(tuple, conformed.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_box_office_estimates_beat_one_guess(spark, request, which):
    root = request.getfixturevalue(which)
    rows = estimates.run_missing_box_office(spark, root).collect()
    tests = [r for r in rows if r.situacao == "teste"]
    assert len(tests) >= 50 and all(0 < r.estimativa < math.inf for r in rows)
    assert all((r.valor is None) == (r.situacao == "ausente") and (r.valor is None or r.id % 5 == 0) for r in rows)
    guess = duck(root).execute("""
        SELECT median(y) FROM (SELECT DISTINCT * EXCLUDE (source_path), coalesce(
            CASE WHEN try_cast(bilheteira AS DOUBLE) > 0 THEN try_cast(bilheteira AS DOUBLE) END, try_cast(receita AS DOUBLE)) AS y
          FROM detail_records WHERE try_cast(orcamento AS DOUBLE) > 0 AND id % 5 <> 0) WHERE y > 0""").fetchone()[0]
    error = lambda estimate: median(abs(math.log(estimate(r) / r.valor)) for r in tests)
    assert error(lambda r: r.estimativa) <= 0.8 * error(lambda r: guess)
    assert sorted(map(repr, rows)) == sorted(map(repr, estimates.run_missing_box_office(spark, root).collect()))


def test_box_office_without_anything_to_learn_from(spark, sf001):
    details = read_named(spark, sf001, "detail_records").filter("id % 5 = 0")
    rows = estimates.missing_box_office(details).collect()
    assert rows and all(0 < r.estimativa < math.inf for r in rows)
    assert estimates.missing_box_office(details.limit(0)).count() == 0


@pytest.mark.parametrize("large_cast", [0, 3, 10**6])
def test_costars_are_the_same_whichever_films_count_as_large(spark, sf001, large_cast):
    raw = read_named(spark, sf001, "movies_raw")
    assert_same_rows(films.costar_pairs(raw, large_cast=large_cast), duck(sf001), films_sql.COSTAR_PAIRS_SQL)


def test_two_huge_casts_do_not_form_all_pairs(spark):
    # Made-up credits: two films of 30,000 actors each, which share three; all pairs would be 900 million.
    raw = spark.sql("""
        SELECT f AS id, 'Romance' AS genero, 'actor' AS profissao, 'P' || if(n < 3, string(n), f || n) AS nomeArtista
        FROM range(30000) AS r(n) CROSS JOIN (VALUES ('a'), ('b')) AS films(f)
        UNION ALL SELECT 's' || f || (n DIV 2), 'Romance', 'actor', 'P' || f || n FROM range(3, 30000) AS r(n) CROSS JOIN (VALUES ('a'), ('b')) AS films(f)""")
    got = {(r.ator_a, r.ator_b) for r in films.costar_pairs(raw).filter("filmes = 2 AND length(ator_a) = 2 AND length(ator_b) = 2").collect()}
    assert got == {("P0", "P1"), ("P0", "P2"), ("P1", "P2")}
