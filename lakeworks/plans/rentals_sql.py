"""DuckDB SQL for the rental star."""

RENTAL_CUSTOMER_DIMENSION_SQL = """
SELECT DISTINCT idCliente, nomeCliente, cidadeCliente, estadoCliente, paisCliente FROM rental_rows
"""

RENTAL_CAR_DIMENSION_SQL = """
SELECT DISTINCT idCarro, idCombustivel, classiCarro, marcaCarro, modeloCarro, anoCarro FROM rental_rows
"""

RENTAL_STAR_MODEL_SQL = """
WITH r AS (SELECT DISTINCT idLocacao, idCliente, idCarro, idVendedor, dataLocacao, horaLocacao, qtdDiaria, vlrDiaria
           FROM rental_rows),
c AS (SELECT DISTINCT idCarro, idCombustivel FROM rental_rows)
SELECT r.idLocacao, r.idCliente, r.idCarro, r.idVendedor, c.idCombustivel, r.dataLocacao, r.horaLocacao,
       r.qtdDiaria, r.vlrDiaria
FROM r LEFT JOIN c ON c.idCarro = r.idCarro
"""

_ENTITY = {
    "customer": ("idCliente", "idCliente, nomeCliente, cidadeCliente, estadoCliente, paisCliente"),
    "car": ("idCarro", "idCarro, idCombustivel, classiCarro, marcaCarro, modeloCarro, anoCarro"),
    "fuel": ("idCombustivel", "idCombustivel, tipoCombustivel"),
    "seller": ("idVendedor", "idVendedor, nomeVendedor, sexoVendedor, estadoVendedor"),
    "rental": ("idLocacao", "idLocacao, idCliente, idCarro, idVendedor, dataLocacao, horaLocacao, qtdDiaria, vlrDiaria"),
}

RENTAL_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS tabela, CAST({pk} AS BIGINT) AS chave,
       CASE WHEN {pk} IS NULL THEN 'null' ELSE 'repeated' END AS problema, count(*) AS linhas
FROM (SELECT DISTINCT {cols} FROM rental_rows) GROUP BY {pk} HAVING {pk} IS NULL OR count(*) > 1"""
    for name, (pk, cols) in _ENTITY.items()
)

RENTAL_TOTALS_BY_SELLER_SQL = """
SELECT idVendedor, count(DISTINCT idLocacao) AS locacoes, CAST(sum(qtdDiaria) AS BIGINT) AS diarias,
       CAST(sum(CAST(qtdDiaria AS BIGINT) * vlrDiaria) AS BIGINT) AS receita
FROM (SELECT DISTINCT * FROM rental_rows) GROUP BY idVendedor
"""

RENTAL_REVENUE_BY_MONTH_SQL = """
SELECT strftime(try_strptime(dataLocacao, '%Y-%m-%d'), '%Y-%m') AS mes, count(DISTINCT idLocacao) AS locacoes,
       CAST(sum(qtdDiaria) AS BIGINT) AS diarias, CAST(sum(CAST(qtdDiaria AS BIGINT) * vlrDiaria) AS BIGINT) AS receita
FROM (SELECT DISTINCT idLocacao, dataLocacao, qtdDiaria, vlrDiaria FROM rental_rows)
WHERE try_strptime(dataLocacao, '%Y-%m-%d') IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_BY_RENTALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY locacoes DESC, idCliente) AS INTEGER) AS rank, idCliente, locacoes
FROM (SELECT idCliente, count(DISTINCT idLocacao) AS locacoes FROM rental_rows GROUP BY idCliente)
ORDER BY rank LIMIT 10
"""

RENTAL_CUSTOMER_HISTORY_SQL = """
WITH r AS (
  SELECT idCliente, cidadeCliente, estadoCliente, paisCliente, CAST(try_strptime(dataLocacao, '%Y-%m-%d') AS DATE) AS dia,
         row(cidadeCliente, estadoCliente, paisCliente)::VARCHAR AS endereco,
         row_number() OVER (PARTITION BY idCliente ORDER BY dataLocacao, horaLocacao NULLS FIRST, idLocacao NULLS FIRST,
                            cidadeCliente NULLS FIRST, estadoCliente NULLS FIRST, paisCliente NULLS FIRST) AS lugar
  FROM (SELECT DISTINCT * FROM rental_rows) WHERE try_strptime(dataLocacao, '%Y-%m-%d') IS NOT NULL),
v AS (
  SELECT *, sum(muda) OVER (PARTITION BY idCliente ORDER BY lugar) AS versao
  FROM (SELECT *, CASE WHEN endereco IS DISTINCT FROM lag(endereco) OVER (PARTITION BY idCliente ORDER BY lugar)
                       THEN 1 ELSE 0 END AS muda FROM r)),
g AS (SELECT idCliente, CAST(versao AS INTEGER) AS versao, any_value(cidadeCliente) AS cidadeCliente,
             any_value(estadoCliente) AS estadoCliente, any_value(paisCliente) AS paisCliente, min(dia) AS valido_de,
             count(*) AS locacoes FROM v GROUP BY 1, 2)
SELECT idCliente, versao, cidadeCliente, estadoCliente, paisCliente, valido_de,
       lead(valido_de) OVER (PARTITION BY idCliente ORDER BY versao) AS valido_ate, locacoes
FROM g
"""

RENTAL_ADDRESSES_AS_OF_SQL = """
WITH r AS (
  SELECT DISTINCT *, CAST(try_strptime(dataLocacao, '%Y-%m-%d') AS DATE) AS dia FROM rental_rows
  WHERE try_strptime(dataLocacao, '%Y-%m-%d') IS NOT NULL),
m AS (
  SELECT idLocacao, 'locacao' AS momento, idCliente, dia AS data FROM r
  UNION ALL SELECT idLocacao, 'devolucao', idCliente, CAST(dia + CAST(qtdDiaria AS INTEGER) AS DATE) FROM r)
SELECT m.*, v.cidadeCliente AS cidade, v.estadoCliente AS estado, v.paisCliente AS pais
FROM m LEFT JOIN LATERAL (
  SELECT r.* FROM r WHERE r.idCliente IS NOT DISTINCT FROM m.idCliente AND r.dia <= m.data
  ORDER BY dia DESC, horaLocacao DESC NULLS LAST, idLocacao DESC NULLS LAST LIMIT 1) v ON true
"""

CAR_OCCUPANCY_BY_MONTH_SQL = """
WITH r AS (
  SELECT DISTINCT *, CAST(try_strptime(dataLocacao, '%Y-%m-%d') AS DATE) AS dia FROM rental_rows
  WHERE try_strptime(dataLocacao, '%Y-%m-%d') IS NOT NULL AND qtdDiaria > 0),
d AS (SELECT idCarro, dia + CAST(unnest(range(CAST(qtdDiaria AS BIGINT))) AS INTEGER) AS dia FROM r),
n AS (SELECT idCarro, dia, count(*) AS n FROM d GROUP BY 1, 2)
SELECT idCarro, strftime(dia, '%Y-%m') AS mes, CAST(count(*) AS INTEGER) AS dias_ocupados,
       CAST(count(*) FILTER (n > 1) AS INTEGER) AS dias_em_conflito, count(*) / day(last_day(any_value(dia))) AS ocupacao
FROM n GROUP BY 1, 2
"""
