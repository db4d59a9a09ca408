"""DuckDB SQL for merged film sources and for catalog entries of the same film."""

_YEAR = """CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}') THEN CAST(trim({c}) AS INTEGER)
  WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN year(try_cast(trim({c}) AS DATE)) END"""

UNIFIED_FILMS_SQL = f"""
WITH records AS (
  SELECT 0 AS source, 'csv' AS fonte, id, tituloOriginal AS title, {_YEAR.format(c="anoLancamento")} AS ano,
         try_cast(numeroVotos AS BIGINT) AS votos,
         CAST(strptime(regexp_extract(source_path, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'), '%Y/%m/%d') AS TIMESTAMP) AS seen, 0 AS entry
  FROM movies_raw
  UNION ALL
  SELECT 1, 'feed', r.id, r.title, {_YEAR.format(c="r.release_date")}, try_cast(r.numeroVotos AS BIGINT), fetched_at, 0
  FROM (SELECT fetched_at, unnest(results) AS r FROM feed_pages)
  UNION ALL
  SELECT 2, 'catalogo', imdb_id, title, {_YEAR.format(c="release_date")}, NULL, NULL, id FROM movie_details),
films AS (
  SELECT * REPLACE (CASE WHEN trim(title) <> '' AND title NOT IN ('\\N', 'n/a') THEN title END AS title)
  FROM records WHERE trim(id) <> '' AND id <> '\\N'),
titles AS (SELECT id, title, fonte FROM films WHERE title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source, seen DESC NULLS LAST, entry, title) = 1),
years AS (SELECT id, ano, fonte FROM films WHERE ano IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source, seen DESC NULLS LAST, entry, ano) = 1)
SELECT f.id, t.title, t.fonte, CAST(y.ano AS INTEGER), y.fonte, f.votos
FROM (SELECT id, max(votos) AS votos FROM films GROUP BY id) f LEFT JOIN titles t USING (id) LEFT JOIN years y USING (id)
"""

SAME_FILM_GROUPS_SQL = """
WITH RECURSIVE entries AS (
  SELECT id, CASE WHEN regexp_full_match(imdb_id, 'tt[0-9]+') THEN imdb_id END AS imdb_id,
         nullif(lower(trim(nfc_normalize(title), ' ')), '') AS title,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(release_date AS DATE) END AS released
  FROM movie_details),
links AS (
  SELECT a.id AS a, b.id AS b FROM entries a JOIN entries b USING (imdb_id) WHERE a.id <> b.id
  UNION SELECT a.id, b.id FROM entries a JOIN entries b USING (title, released) WHERE a.id <> b.id),
reached AS (SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT id, min(other) AS grupo, count(*) AS entradas FROM reached GROUP BY id
"""
