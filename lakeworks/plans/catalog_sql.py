"""DuckDB SQL for the detail catalog queries."""

WANTED_FILM_RESOLUTION_SQL = """
WITH w AS (SELECT id AS wanted_id, title AS wanted_title, count(*) AS requests FROM wanted_films GROUP BY 1, 2),
t AS (SELECT title, min(id) AS tid FROM movie_details WHERE title IS NOT NULL GROUP BY title)
SELECT w.wanted_id, w.wanted_title, w.requests,
       CASE WHEN d.id IS NOT NULL THEN 'id' WHEN t.tid IS NOT NULL THEN 'title' ELSE 'none' END AS matched_by,
       coalesce(d.id, t.tid) AS resolved_id
FROM w LEFT JOIN movie_details d ON d.id = w.wanted_id LEFT JOIN t ON t.title = w.wanted_title
"""

INCOMPLETE_DETAIL_REPORT_SQL = f"""
WITH r AS ({WANTED_FILM_RESOLUTION_SQL}),
j AS (SELECT r.wanted_id, r.wanted_title, d.* FROM r JOIN movie_details d ON d.id = r.resolved_id),
f AS (SELECT wanted_id, wanted_title, id, list_filter([
        CASE WHEN title IS NULL OR title = '' THEN 'titulo' END,
        CASE WHEN release_date IS NULL OR release_date = '' THEN 'data_lancamento' END,
        CASE WHEN vote_average IS NULL OR vote_average = 0 THEN 'nota_media' END,
        CASE WHEN popularity IS NULL OR popularity = 0 THEN 'popularidade' END,
        CASE WHEN imdb_id IS NULL OR imdb_id = '' THEN 'id_imdb' END,
        CASE WHEN production_countries IS NULL OR len(production_countries) = 0 THEN 'pais_producao' END,
        CASE WHEN overview IS NULL OR overview = '' THEN 'sinopse' END,
        CASE WHEN len(genres) = 0 THEN 'generos' END], lambda x: x IS NOT NULL) AS missing FROM j)
SELECT * FROM f WHERE len(missing) > 0
"""

EXTRACT_FRANCHISE_DETAILS_SQL = f"""
WITH r AS ({WANTED_FILM_RESOLUTION_SQL}),
j AS (SELECT r.wanted_id, r.wanted_title, r.matched_by, d.* FROM r JOIN movie_details d ON d.id = r.resolved_id),
m AS (SELECT wanted_id, wanted_title, id, title AS titulo, release_date AS data_lancamento, vote_average AS nota_media,
             popularity AS popularidade, imdb_id AS id_imdb,
             coalesce(CAST(budget AS VARCHAR), 'Não Disponível') AS orcamento,
             coalesce(CAST(revenue AS VARCHAR), 'Não Disponível') AS receita,
             coalesce(CAST(revenue AS VARCHAR), 'Não Disponível') AS bilheteira,
             list_transform(production_countries, lambda x: x.name) AS pais_producao, overview AS sinopse,
             coalesce(list_transform(genres, lambda x: x.name), ['Não Disponível']) AS generos, matched_by FROM j)
SELECT * FROM m
WHERE titulo IS NOT NULL AND titulo <> '' AND data_lancamento IS NOT NULL AND data_lancamento <> ''
  AND id_imdb IS NOT NULL AND id_imdb <> '' AND sinopse IS NOT NULL AND sinopse <> ''
  AND nota_media IS NOT NULL AND nota_media <> 0 AND popularidade IS NOT NULL AND popularidade <> 0
  AND len(pais_producao) > 0 AND len(generos) > 0
"""

SYNOPSIS_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(overview, ' ')) AS word FROM movie_details WHERE overview IS NOT NULL)
GROUP BY word
"""

CATALOG_SAMPLE_SQL = """
SELECT id, title, CAST(('0x' || substr(md5('42:id:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
FROM movie_details ORDER BY u, id LIMIT 100
"""

TITLE_FINGERPRINTS_SQL = """
SELECT id, sha1(title) AS title_sha1, sha1(overview) AS overview_sha1 FROM movie_details
"""
