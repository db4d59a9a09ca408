"""Sketches of credited people per load date against exact counts."""

from __future__ import annotations

import pytest

from lakeworks.plans import people
from tests.oracle import duck

EXACT_SQL = """
WITH n AS (
  SELECT CAST(strptime(regexp_extract(source_path, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), '%Y/%m/%d') AS DATE) AS load_date,
         CASE WHEN nomeArtista <> '\\N' THEN nomeArtista END AS name FROM movies_raw),
first AS (SELECT name, min(load_date) AS load_date FROM n WHERE name IS NOT NULL GROUP BY 1),
new AS (SELECT load_date, count(*) AS n FROM first GROUP BY 1)
SELECT load_date, count(DISTINCT name), (SELECT coalesce(sum(n), 0) FROM new WHERE new.load_date <= n.load_date) FROM n GROUP BY 1
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_estimates_are_near_exact_counts(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.load_date: (r.pessoas, r.pessoas_acumuladas) for r in people.run_persons_seen_by_load(spark, root).collect()}
    exact = {date: counts for date, *counts in duck(root).execute(EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for date, counts in exact.items():
        assert got[date] == pytest.approx(tuple(map(float, counts)), rel=0.1)


def test_new_load_needs_only_its_own_lines(spark, tmp_path):
    # Made-up lines: one person is seen on two dates, and one date has no names.
    def lines(day, *names):
        rows = [(f"raw/csv/movies/2024/01/{day}/m.csv", name) for name in names]
        return spark.createDataFrame(rows, "source_path string, nomeArtista string")

    path = str(tmp_path / "names")
    seen = lambda: [(r.load_date.day, r.pessoas, r.pessoas_acumuladas) for r in people.people_seen(people.read_name_sketches(spark, path)).orderBy("load_date").collect()]
    people.store_name_sketches(lines("01", "Ana", "Ana", "ana").union(lines("02", None, "\\N")), path)
    assert seen() == [(1, 2, 2), (2, 0, 2)]
    for _ in range(2):  # a repeated load changes nothing
        people.store_name_sketches(lines("03", "Ana", "Rui"), path)
        assert seen() == [(1, 2, 2), (2, 0, 2), (3, 2, 3)]
    with pytest.raises(Exception, match="no load date"):
        people.store_name_sketches(lines("no date", "Ana"), path)
