"""DuckDB SQL for the film queries, over views named after the tables.

Used by the tests to check the Spark plans against an independent engine. A
bare four-digit year reads as 1 January of that year, as in Spark's cast.
"""

_YEAR = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}') THEN CAST(trim({c}) AS INTEGER) "
    "ELSE year(try_cast(trim({c}) AS DATE)) END"
)

_GENERATION = """CASE
  WHEN {y} BETWEEN 1946 AND 1964 THEN 'Baby Boomers'
  WHEN {y} BETWEEN 1965 AND 1979 THEN 'Geração X'
  WHEN {y} BETWEEN 1980 AND 1994 THEN 'Millennials'
  WHEN {y} BETWEEN 1995 AND 2012 THEN 'Geração Z'
  WHEN {y} >= 2013 THEN 'Geração Alpha'
  ELSE 'Pré-Século XX' END"""

CONFORMED_FILMS_SQL = f"""
WITH typed AS (
  SELECT id, tituloOriginal AS titulo_original,
         coalesce(try_cast(notaMedia AS DOUBLE), 0) AS nota_media,
         coalesce(try_cast(numeroVotos AS BIGINT), 0) AS numero_votos,
         {_YEAR.format(c="anoLancamento")} AS ano_lancamento_int
  FROM movies_raw WHERE contains(genero, 'Romance')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, ano_lancamento_int
                               ORDER BY numero_votos DESC, nota_media DESC, titulo_original ASC) AS rn
  FROM typed WHERE ano_lancamento_int IS NOT NULL AND titulo_original IS NOT NULL
)
SELECT id, titulo_original, 'Romance' AS genero, nota_media, numero_votos,
       CAST(ano_lancamento_int AS INTEGER) AS ano_lancamento_int
FROM ranked WHERE rn = 1
"""

DIM_FILM_SQL = f"""
SELECT DISTINCT id AS filme_id, titulo_original, genero, ano_lancamento_int AS ano_lancamento
FROM ({CONFORMED_FILMS_SQL}) c
"""

DIM_GENERATION_SQL = f"""
SELECT DISTINCT ano_lancamento_int, {_GENERATION.format(y="ano_lancamento_int")} AS geracao
FROM ({CONFORMED_FILMS_SQL}) c
"""

FACT_POPULARITY_SQL = f"""
SELECT ano_lancamento_int, {_GENERATION.format(y="ano_lancamento_int")} AS geracao,
       avg(numero_votos) AS media_popularidade, avg(nota_media) AS media_nota
FROM ({CONFORMED_FILMS_SQL}) c
GROUP BY 1, 2
"""

FACT_PERIOD_POPULARITY_SQL = f"""
SELECT CASE WHEN ano_lancamento_int < 2020 THEN 'Pré-Pandemia'
            WHEN ano_lancamento_int <= 2022 THEN 'Durante-Pandemia'
            ELSE 'Pós-Pandemia' END AS periodo,
       ano_lancamento_int,
       avg(numero_votos) AS media_popularidade_periodo, avg(nota_media) AS media_nota_periodo,
       count(*) AS total_filmes
FROM ({CONFORMED_FILMS_SQL}) c
GROUP BY 1, 2
"""

MOST_WATCHED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY numero_votos DESC, nota_media DESC, id, ano_lancamento_int) AS INTEGER) AS rank,
       id, titulo_original, ano_lancamento_int, numero_votos, nota_media
FROM ({CONFORMED_FILMS_SQL}) c
WHERE ano_lancamento_int BETWEEN 2000 AND 2024
ORDER BY rank LIMIT 10
"""

TOP_ACTORS_BY_YEAR_SQL = f"""
WITH credits AS (
  SELECT {_YEAR.format(c="anoLancamento")} AS y, nomeArtista, id
  FROM movies_raw
  WHERE contains(genero, 'Romance') AND profissao IN ('actor', 'actress')
    AND nomeArtista IS NOT NULL AND nomeArtista <> '\\N'
), counts AS (
  SELECT y, nomeArtista, count(DISTINCT id) AS filmes FROM credits
  WHERE y BETWEEN 2000 AND 2024 GROUP BY 1, 2
)
SELECT CAST(y AS INTEGER) AS ano_lancamento_int, nomeArtista AS nome_artista, filmes
FROM counts
QUALIFY filmes = max(filmes) OVER (PARTITION BY y)
"""

FILMS_WITH_YEAR_MEAN_SQL = f"""
SELECT id, titulo_original, ano_lancamento_int, numero_votos,
       avg(numero_votos) OVER (PARTITION BY ano_lancamento_int) AS media_ano
FROM ({CONFORMED_FILMS_SQL}) c
WHERE ano_lancamento_int BETWEEN 2019 AND 2024
"""

BEST_AND_WORST_BY_ERA_SQL = f"""
WITH c AS ({CONFORMED_FILMS_SQL}),
eras AS (SELECT * FROM (VALUES ('1990-2000', 1990, 2000), ('2010-2020', 2010, 2020)) t(era, lo, hi)),
films AS (SELECT e.era, c.* FROM c JOIN eras e ON c.ano_lancamento_int BETWEEN e.lo AND e.hi),
best AS (
  SELECT era, 'best' AS side,
         row_number() OVER (PARTITION BY era ORDER BY nota_media DESC, numero_votos DESC, id, ano_lancamento_int) AS rank, *
  FROM films),
worst AS (
  SELECT era, 'worst' AS side,
         row_number() OVER (PARTITION BY era ORDER BY nota_media ASC, numero_votos DESC, id, ano_lancamento_int) AS rank, *
  FROM films)
SELECT era, side, CAST(rank AS INTEGER) AS rank, id, titulo_original, ano_lancamento_int, nota_media, numero_votos
FROM (SELECT * FROM best UNION ALL SELECT * FROM worst) WHERE rank <= 10
"""

GENERATION_RANKING_SQL = f"""
WITH g AS (
  SELECT {_GENERATION.format(y="ano_lancamento_int")} AS geracao, count(*) AS filmes,
         sum(numero_votos) AS total_votos, avg(nota_media) AS media_nota
  FROM ({CONFORMED_FILMS_SQL}) c GROUP BY 1)
SELECT geracao, filmes, CAST(total_votos AS BIGINT) AS total_votos, media_nota,
       CAST(rank() OVER (ORDER BY total_votos DESC) AS INTEGER) AS rank_votos,
       CAST(rank() OVER (ORDER BY media_nota DESC) AS INTEGER) AS rank_nota
FROM g
"""

TRUSTED_LOAD_COUNTS_SQL = f"""
SELECT CAST(strptime(regexp_extract(source_path, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'), '%Y/%m/%d') AS DATE) AS load_date,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE contains(genero, 'Romance')) AS romance_rows,
       count(*) FILTER (WHERE contains(genero, 'Romance') AND {_YEAR.format(c="anoLancamento")} IS NOT NULL) AS typed_year_rows
FROM movies_raw GROUP BY 1
"""

TRUSTED_MOVIES_SQL = f"""
SELECT id, tituloOriginal AS titulo_original, genero,
       try_cast(notaMedia AS DOUBLE) AS nota_media, try_cast(numeroVotos AS BIGINT) AS numero_votos,
       titulosMaisConhecidos AS titulos_mais_conhecidos,
       CASE WHEN regexp_full_match(trim(anoLancamento), '[0-9]{{4}}') THEN make_date(CAST(trim(anoLancamento) AS INTEGER), 1, 1)
            ELSE try_cast(trim(anoLancamento) AS DATE) END AS ano_lancamento,
       CAST(strptime(regexp_extract(source_path, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'), '%Y/%m/%d') AS DATE) AS dt
FROM movies_raw WHERE contains(genero, 'Romance')
"""

REGISTERED_ROWS_PER_DATE_SQL = """
SELECT CAST(strptime(regexp_extract(source_path, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), '%Y/%m/%d') AS DATE) AS dt,
       count(*) AS linhas
FROM movies_raw WHERE contains(genero, 'Romance') GROUP BY 1
"""

FASTEST_RISING_FILMS_SQL = r"""
WITH m AS (SELECT id, replace(regexp_extract(source_path, '(\d{4}/\d{2})/\d{2}/', 1), '/', '-') AS mes,
                  max(try_cast(numeroVotos AS BIGINT)) AS votos_depois
           FROM movies_raw WHERE contains(genero, 'Romance') AND try_cast(numeroVotos AS BIGINT) IS NOT NULL GROUP BY ALL),
g AS (SELECT a.mes, a.id, max(b.votos_depois) AS votos_antes, a.votos_depois, a.votos_depois - max(b.votos_depois) AS ganho
      FROM m a JOIN m b ON a.id = b.id AND b.mes < a.mes GROUP BY a.mes, a.id, a.votos_depois)
SELECT mes, CAST(row_number() OVER (PARTITION BY mes ORDER BY ganho DESC, id) AS INTEGER) AS posicao,
       id, votos_antes, votos_depois, ganho
FROM g WHERE ganho > 0 QUALIFY posicao <= 10
"""

ENRICHED_FILMS_SQL = f"""
WITH entries AS (
  SELECT imdb_id, id AS catalogo_id, nullif(budget, 0) AS orcamento, nullif(revenue, 0) AS receita
  FROM movie_details
  QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY CASE WHEN isnan(popularity) THEN NULL ELSE popularity END
                             DESC NULLS LAST, id) = 1)
SELECT c.id, titulo_original, ano_lancamento_int, numero_votos, nota_media, catalogo_id, orcamento, receita,
       receita / orcamento AS retorno
FROM ({CONFORMED_FILMS_SQL}) c LEFT JOIN entries e ON e.imdb_id = c.id
"""

COSTAR_PAIRS_SQL = """
WITH credits AS (
  SELECT DISTINCT id, nomeArtista AS ator FROM movies_raw
  WHERE contains(genero, 'Romance') AND profissao IN ('actor', 'actress') AND nomeArtista <> '\\N')
SELECT a.ator AS ator_a, b.ator AS ator_b, count(*) AS filmes
FROM credits a JOIN credits b ON a.id = b.id AND a.ator < b.ator
GROUP BY 1, 2 HAVING count(*) > 1
"""

FILM_CHANGES_SQL = f"""
WITH lines AS (
  SELECT CAST(strptime(regexp_extract(source_path, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'), '%Y/%m/%d') AS DATE) AS dt, id,
         {_YEAR.format(c="anoLancamento")} AS ano, tituloOriginal AS titulo,
         coalesce(try_cast(notaMedia AS DOUBLE), 0) AS nota, coalesce(try_cast(numeroVotos AS BIGINT), 0) AS votos
  FROM movies_raw WHERE contains(genero, 'Romance')),
valid AS (SELECT * FROM lines WHERE ano IS NOT NULL AND titulo IS NOT NULL),
dates AS (SELECT DISTINCT dt, id, ano FROM valid),
states AS (
  SELECT d.dt, d.id, d.ano, v.titulo, v.nota, v.votos FROM dates d JOIN valid v ON v.id = d.id AND v.ano = d.ano AND v.dt <= d.dt
  QUALIFY row_number() OVER (PARTITION BY d.dt, d.id, d.ano ORDER BY v.votos DESC, v.nota DESC, v.titulo) = 1),
compared AS (SELECT *, lag((titulo, nota, votos)) OVER (PARTITION BY id, ano ORDER BY dt) AS was FROM states)
SELECT dt, id, CAST(ano AS INTEGER), CASE WHEN was IS NULL THEN 'novo' ELSE 'alterado' END, titulo, nota, votos
FROM compared WHERE was IS DISTINCT FROM (titulo, nota, votos)
"""
