"""DuckDB SQL for the listing feed queries."""

FEED_RECORDS_SQL = """
WITH p AS (SELECT * FROM feed_pages QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY page_no))
SELECT page_no, fetched_at, generate_subscripts(results, 1) AS position, unnest(results) AS rec FROM p
"""

TRUSTED_FEED_LISTING_SQL = f"""
SELECT page_no, CAST(position AS INTEGER) AS position, rec.id, rec.title, rec.release_date, rec.popularity,
       try_cast(rec.numeroVotos AS DOUBLE) AS numero_votos, rec.genero,
       CAST(try_strptime(rec.dt, '%Y-%m-%d') AS DATE) AS record_dt,
       coalesce(list_transform(rec.credits."cast", lambda x: x.name), []) AS actors,
       CAST(fetched_at AS DATE) AS dt
FROM ({FEED_RECORDS_SQL})
"""

MOST_POPULAR_PER_LOAD_DATE_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS load_date,
       CAST(row_number() OVER (PARTITION BY CAST(fetched_at AS DATE) ORDER BY rec.popularity DESC, page_no, position) AS INTEGER) AS rank,
       page_no, CAST(position AS INTEGER) AS position, rec.id, rec.title, rec.popularity
FROM ({FEED_RECORDS_SQL})
WHERE rec.popularity IS NOT NULL AND NOT isnan(rec.popularity)
QUALIFY rank <= 10
"""

FEED_GENRE_POPULARITY_SQL = f"""
WITH g AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(rec.genero, ','), lambda t: trim(t)), lambda t: t <> ''))) AS genre,
         CASE WHEN NOT isnan(rec.popularity) THEN rec.popularity END AS pop,
         try_cast(rec.numeroVotos AS DOUBLE) AS votes
  FROM ({FEED_RECORDS_SQL}))
SELECT genre, count(*) AS registros, avg(pop) AS media_popularidade, avg(votes) AS media_votos FROM g GROUP BY genre
"""

LISTING_SOURCE_COVERAGE_SQL = f"""
WITH c AS (SELECT id, count(*) AS n, max(try_cast(numeroVotos AS BIGINT)) AS v FROM movies_raw
           WHERE contains(genero, 'Romance') AND id IS NOT NULL GROUP BY id),
f AS (SELECT rec.id AS id, count(*) AS n, max(try_cast(rec.numeroVotos AS BIGINT)) AS v FROM ({FEED_RECORDS_SQL})
      WHERE rec.id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.id, f.id) AS id, coalesce(c.n, 0) AS csv_linhas, coalesce(f.n, 0) AS feed_registros,
       c.v AS csv_votos, f.v AS feed_votos
FROM c FULL OUTER JOIN f ON c.id = f.id
"""

FEED_REFETCH_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT ON (page_no, fetched_at) page_no, fetched_at, results FROM feed_refetches),
r AS (SELECT page_no, fetched_at, generate_subscripts(results, 1) AS position, unnest(results) AS rec FROM f),
film AS (SELECT page_no, fetched_at, rec.id AS id, rec.popularity AS p, try_cast(rec.numeroVotos AS BIGINT) AS v FROM r
         WHERE rec.id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY page_no, fetched_at, rec.id ORDER BY position) = 1),
s AS (SELECT page_no, min(fetched_at) AS t FROM f GROUP BY page_no)
SELECT l.page_no, l.fetched_at, l.id, b.p AS popularidade_antes, l.p AS popularidade_depois,
       b.v AS votos_antes, l.v AS votos_depois
FROM film l JOIN s ON l.page_no = s.page_no AND l.fetched_at > s.t
JOIN film b ON b.page_no = s.page_no AND b.fetched_at = s.t AND b.id = l.id
WHERE b.p IS DISTINCT FROM l.p OR b.v IS DISTINCT FROM l.v
"""
