"""DuckDB SQL for the franchise questions and the detail zones."""

RECORDS_SQL = """
SELECT *, CASE WHEN contains(titulo, 'Crepúsculo') THEN 'Crepúsculo' ELSE 'After' END AS franquia
FROM (SELECT DISTINCT source_path, id, titulo, data_lancamento, nota_media, popularidade, id_imdb, orcamento, receita,
                      bilheteira, pais_producao, sinopse, generos FROM detail_records)
"""

FRANCHISE_LEADERS_SQL = f"""
WITH r AS ({RECORDS_SQL}), long AS (
  SELECT franquia, 'popularidade' AS metrica, id, titulo, popularidade AS valor FROM r UNION ALL
  SELECT franquia, 'nota_media', id, titulo, nota_media FROM r UNION ALL
  SELECT franquia, 'bilheteira', id, titulo, try_cast(bilheteira AS DOUBLE) FROM r UNION ALL
  SELECT franquia, 'orcamento', id, titulo, try_cast(orcamento AS DOUBLE) FROM r)
SELECT franquia, metrica, id, titulo, valor FROM long
WHERE valor IS NOT NULL AND NOT isnan(valor)
QUALIFY row_number() OVER (PARTITION BY franquia, metrica ORDER BY valor DESC, id, titulo) = 1
"""

FRANCHISE_KPIS_SQL = f"""
SELECT franquia, count(DISTINCT id) AS filmes,
       sum(try_cast(orcamento AS DOUBLE)) AS orcamento_total, sum(try_cast(bilheteira AS DOUBLE)) AS bilheteira_total,
       avg(popularidade) AS media_popularidade, avg(nota_media) AS media_nota
FROM ({RECORDS_SQL}) GROUP BY franquia
"""

FRANCHISE_TIMELINE_SQL = f"""
SELECT franquia, CAST(year(try_strptime(data_lancamento, '%Y-%m-%d')) AS INTEGER) AS ano, count(DISTINCT id) AS filmes,
       sum(try_cast(orcamento AS DOUBLE)) AS orcamento_total, sum(try_cast(bilheteira AS DOUBLE)) AS bilheteira_total
FROM ({RECORDS_SQL}) WHERE try_strptime(data_lancamento, '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2
"""

SYNOPSIS_NAME_MENTIONS_SQL = f"""
WITH r AS ({RECORDS_SQL}),
w AS (SELECT franquia, id, unnest(regexp_extract_all(nfc_normalize(sinopse), '\\p{{L}}+')) AS word FROM r),
names(nome) AS (VALUES ('Amor'), ('Noite'), ('Verão'), ('Destino'), ('Segredo')),
p AS (SELECT franquia, nome, count(*) AS mencoes, count(DISTINCT id) AS filmes
      FROM w JOIN names ON lower(w.word) = lower(names.nome) GROUP BY 1, 2)
SELECT franquia, nome, mencoes, filmes, mencoes / sum(mencoes) OVER (PARTITION BY franquia) AS share FROM p
"""

TRUSTED_FRANCHISE_DETAILS_SQL = """
SELECT id, titulo, CAST(try_strptime(data_lancamento, '%Y-%m-%d') AS DATE) AS data_lancamento, nota_media, popularidade,
       id_imdb, try_cast(orcamento AS DOUBLE) AS orcamento, try_cast(receita AS DOUBLE) AS receita,
       try_cast(bilheteira AS DOUBLE) AS bilheteira, pais_producao, sinopse, generos,
       CAST(strptime(regexp_extract(source_path, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), '%Y/%m/%d') AS DATE) AS dt
FROM detail_records
"""

REFINED_FRANCHISE_FILMS_SQL = """
SELECT id_imdb, titulo, CAST(try_strptime(data_lancamento, '%Y-%m-%d') AS DATE) AS data_lancamento, nota_media, popularidade,
       CAST(trunc(try_cast(orcamento AS DOUBLE)) AS BIGINT) AS orcamento,
       CAST(trunc(try_cast(receita AS DOUBLE)) AS BIGINT) AS receita,
       CAST(trunc(try_cast(bilheteira AS DOUBLE)) AS BIGINT) AS bilheteira,
       array_to_string(list_filter(pais_producao, lambda x: x IS NOT NULL), ', ') AS pais_producao, sinopse,
       array_to_string(list_filter(generos, lambda x: x IS NOT NULL), ', ') AS generos,
       CASE WHEN contains(titulo, 'Crepúsculo') THEN 'Crepúsculo' ELSE 'After' END AS franquia
FROM detail_records
"""

FRANCHISE_GENRE_COUNTS_SQL = f"""
SELECT franquia, genero, count(DISTINCT id) AS filmes
FROM (SELECT franquia, id, unnest(generos) AS genero FROM ({RECORDS_SQL}))
WHERE genero IS NOT NULL AND genero <> 'Não Disponível'
GROUP BY 1, 2
"""

DETAIL_RECORDS_SQL = """
SELECT id, titulo, data_lancamento, nota_media, popularidade, id_imdb, orcamento, receita, bilheteira,
       pais_producao, sinopse, generos, source_path
FROM detail_records
"""

BUDGET_CORRELATION_SQL = """
WITH r AS (
  SELECT *, CASE WHEN contains(titulo, 'Crepúsculo') THEN 'Crepúsculo' ELSE 'After' END AS franquia,
         try_cast(orcamento AS DOUBLE) AS x
  FROM (SELECT DISTINCT * EXCLUDE (source_path) FROM detail_records)),
long AS (
  SELECT franquia, 'bilheteira' AS metrica, x, try_cast(bilheteira AS DOUBLE) AS y FROM r UNION ALL
  SELECT franquia, 'popularidade', x, popularidade FROM r UNION ALL
  SELECT franquia, 'nota_media', x, nota_media FROM r),
numbers AS (SELECT franquia, metrica, CASE WHEN NOT isnan(x) AND NOT isnan(y) THEN x END AS x,
                   CASE WHEN NOT isnan(x) AND NOT isnan(y) THEN y END AS y FROM long)
SELECT franquia, metrica, count(x) AS registros,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlacao
FROM numbers GROUP BY 1, 2
"""
