"""DuckDB SQL for the raw-line profiles."""

_LOAD_DATE = "CAST(strptime(regexp_extract(source_path, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), '%Y/%m/%d') AS DATE)"

RAW_LOAD_DATES_SQL = f"""
SELECT {_LOAD_DATE} AS load_date, count(*) AS lines, count(DISTINCT source_path) AS files FROM movies_raw GROUP BY 1
"""

# Text columns profiled by the quality check, with the parse test of the typed ones.
_QUALITY_COLUMNS = [
    ("id", None),
    ("tituloPrincipal", None),
    ("tituloOriginal", None),
    ("anoLancamento", "CASE WHEN regexp_full_match(trim(v), '[0-9]{4}') THEN 1 ELSE year(try_cast(trim(v) AS DATE)) END"),
    ("tempoMinutos", "try_cast(trim(v) AS INTEGER)"),
    ("genero", None),
    ("notaMedia", "try_cast(trim(v) AS DOUBLE)"),
    ("numeroVotos", "try_cast(trim(v) AS BIGINT)"),
    ("nomeArtista", None),
    ("personagem", None),
    ("profissao", None),
    ("titulosMaisConhecidos", None),
    ("source_path", None),
]

MOVIES_RAW_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE v IS NULL) AS nulos,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v) IN ('', '\\N', 'n/a')) AS marcadores,
       {f"count(*) FILTER (WHERE v IS NOT NULL AND trim(v) NOT IN ('', '\\N', 'n/a') AND ({check}) IS NULL)" if check else "0"} AS ilegiveis,
       count(DISTINCT v) AS distintos
FROM (SELECT {c} AS v FROM movies_raw)"""
    for c, check in _QUALITY_COLUMNS
)

ACTOR_FILM_COUNTS_SQL = """
SELECT nomeArtista AS nome_artista, count(DISTINCT id) AS filmes, count(*) AS linhas FROM movies_raw
WHERE nomeArtista IS NOT NULL AND nomeArtista <> '\\N' GROUP BY 1
"""

FILM_CREDIT_COUNTS_SQL = """
SELECT id, count(*) AS linhas, count(DISTINCT CASE WHEN nomeArtista <> '\\N' THEN nomeArtista END) AS pessoas,
       count(DISTINCT source_path) AS arquivos
FROM movies_raw GROUP BY id
"""

_KNOWN_PAIRS = """
SELECT DISTINCT nomeArtista AS nome_artista, trim(k) AS known_id
FROM movies_raw, unnest(string_split(titulosMaisConhecidos, ',')) AS t(k)
WHERE nomeArtista IS NOT NULL AND nomeArtista <> '\\N' AND trim(k) <> '' AND trim(k) <> '\\N'
"""

KNOWN_TITLES_RESOLUTION_SQL = f"""
WITH pairs AS ({_KNOWN_PAIRS}),
titles AS (SELECT id, min(tituloOriginal) AS titulo FROM movies_raw WHERE tituloOriginal IS NOT NULL GROUP BY id)
SELECT nome_artista, known_id, titulo FROM pairs LEFT JOIN titles ON titles.id = pairs.known_id
"""

KNOWN_TITLE_FREQUENCIES_SQL = f"""
SELECT row_number() OVER (ORDER BY pessoas DESC, known_id) AS n, known_id, pessoas
FROM (SELECT known_id, count(*) AS pessoas FROM ({_KNOWN_PAIRS}) GROUP BY known_id)
"""

GENRE_ID_LOOKUP_SQL = """
WITH t AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(genero, ','), lambda x: trim(x)),
                                          lambda x: x <> '' AND x <> '\\N'))) AS genre FROM movies_raw),
c AS (SELECT genre, count(*) AS lines FROM t GROUP BY genre),
g AS (SELECT lower(trim(name)) AS n, min(id) AS genre_id FROM genre_list GROUP BY 1)
SELECT c.genre, g.genre_id, c.lines FROM c LEFT JOIN g ON g.n = lower(c.genre)
"""

LAND_RAW_MOVIES_SQL = f"""
SELECT id, tituloPrincipal, tituloOriginal, anoLancamento, tempoMinutos, genero, notaMedia, numeroVotos, nomeArtista,
       personagem, profissao, titulosMaisConhecidos, source_path, line_no, {_LOAD_DATE} AS load_date
FROM movies_raw
"""

STALE_VOTE_LINES_SQL = f"""
WITH v AS (SELECT {_LOAD_DATE} AS load_date, id, try_cast(numeroVotos AS BIGINT) AS votes FROM movies_raw),
d AS (SELECT id, load_date, max(votes) AS date_max FROM v GROUP BY 1, 2),
p AS (SELECT id, load_date, max(date_max) OVER (PARTITION BY id ORDER BY load_date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT v.load_date, count(*) AS lines, count(*) FILTER (WHERE v.votes < p.prior_max) AS stale_lines
FROM v JOIN p ON p.id = v.id AND p.load_date = v.load_date GROUP BY 1
"""
