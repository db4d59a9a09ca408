"""Text reports on actors against DuckDB SQL, and their parsing of quoted fields."""

from __future__ import annotations

import pytest

from lakeworks.plans import actor_reports, actor_reports_sql
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(actor_reports.run_actor_text_reports(spark, root), duck(root), actor_reports_sql.ACTOR_TEXT_REPORTS_SQL)


def test_reports_are_written_in_order(spark, tmp_path):
    # Made-up lines: a header, quoted fields, an unreadable number, a short line, an empty and a null one.
    lines = ["a,b,c,d,e,f", '"Ana ""A"", Jr.",10 ,3,5.50 ,"Lua, e Mar",7.00 ', "Rui,1,n/a,9,Sol,12.25", "Eva,1,2", "", None, ",,,,,"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "source_path string, line_no long, line string")
    actor_reports.actor_text_reports(table, str(tmp_path))
    read = lambda n: "".join(p.read_text() for p in sorted((tmp_path / f"relatorio-{n}").glob("part-*"))).splitlines()
    assert [read(n) for n in (1, 2, 3)] == [
        ['Ator: Ana "A", Jr. com 3 filmes'], ["A média da receita é 6.42"], ["O ator de maior media é Rui com 9.0 por filme"]
    ]
    assert read(4) == ["1 -  aparece 1", "2 - Lua, e Mar aparece 1", "3 - Sol aparece 1"]
    assert read(5) == ["Rui - 12.25", 'Ana "A", Jr. - 7.0', " - 0.0"]
    assert actor_reports.actor_text_reports(table.limit(0), str(tmp_path / "none")).count() == 0
