"""DuckDB SQL for the text reports on actors."""

ACTOR_TEXT_REPORTS_SQL = r"""
WITH f AS (
  SELECT source_path, line_no, line, regexp_extract_all(',' || line, ',(\s*"[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS f
  FROM actor_lines WHERE line_no > 1),
u AS (
  SELECT source_path, line_no, line, list_transform(f, lambda x: CASE WHEN starts_with(trim(x), '"')
         THEN trim(replace(trim(x)[2:-2], '""', '"')) ELSE trim(x) END) AS f
  FROM f WHERE len(f) >= 6),
r AS (
  SELECT source_path, line_no, line, f[1] AS ator, coalesce(try_cast(f[3] AS BIGINT), 0) AS filmes, f[5] AS filme,
         coalesce(try_cast(f[4] AS DECIMAL(28, 6)), 0) AS media, coalesce(try_cast(f[6] AS DECIMAL(28, 6)), 0) AS receita
  FROM u),
films AS (SELECT filme, count(*) AS n, row_number() OVER (ORDER BY filme) AS linha FROM r GROUP BY filme)
SELECT * FROM (SELECT 1 AS relatorio, 1 AS linha, 'Ator: ' || ator || ' com ' || filmes || ' filmes' AS texto
               FROM r ORDER BY filmes DESC, source_path, line_no LIMIT 1)
UNION ALL SELECT 2, 1, 'A média da receita é ' || CAST(round(CAST(sum(receita) AS DOUBLE) / count(*), 2) AS DECIMAL(28, 2)) FROM r
UNION ALL SELECT * FROM (SELECT 3, 1, 'O ator de maior media é ' || ator || ' com '
                         || regexp_replace(media::VARCHAR, '(\.\d+?)0+$', '\1') || ' por filme'
                         FROM r ORDER BY media DESC, source_path, line_no LIMIT 1)
UNION ALL SELECT 4, linha, linha || ' - ' || filme || ' aparece ' || n FROM films
UNION ALL SELECT 5, row_number() OVER (ORDER BY receita DESC, source_path, line_no, line),
                 ator || ' - ' || regexp_replace(receita::VARCHAR, '(\.\d+?)0+$', '\1') FROM r
"""
