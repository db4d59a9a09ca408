"""Rental star against DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import rentals, rentals_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (rentals.run_rental_star_model, rentals_sql.RENTAL_STAR_MODEL_SQL),
    (rentals.run_rental_customer_dimension, rentals_sql.RENTAL_CUSTOMER_DIMENSION_SQL),
    (rentals.run_rental_car_dimension, rentals_sql.RENTAL_CAR_DIMENSION_SQL),
    (rentals.run_rental_key_violations, rentals_sql.RENTAL_KEY_VIOLATIONS_SQL),
    (rentals.run_rental_totals_by_seller, rentals_sql.RENTAL_TOTALS_BY_SELLER_SQL),
    (rentals.run_rental_customer_history, rentals_sql.RENTAL_CUSTOMER_HISTORY_SQL),
    (rentals.run_rental_addresses_as_of, rentals_sql.RENTAL_ADDRESSES_AS_OF_SQL),
    (rentals.run_car_occupancy_by_month, rentals_sql.CAR_OCCUPANCY_BY_MONTH_SQL),
    (rentals.run_rental_revenue_by_month, rentals_sql.RENTAL_REVENUE_BY_MONTH_SQL),
    (rentals.run_top_customers_by_rentals, rentals_sql.TOP_CUSTOMERS_BY_RENTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_fact_has_one_row_per_rental_and_fuel(spark):
    rentals_table = spark.createDataFrame([(1, 7)], "idLocacao long, idCarro long")
    for column in rentals.FACT_COLUMNS:
        if column not in ("idLocacao", "idCarro", "idCombustivel"):
            rentals_table = rentals_table.withColumn(column, F.lit(None).cast("string"))
    # One car, recorded twice with fuel 1 under different classes, and once with fuel 2.
    cars = spark.createDataFrame([(7, 1, "A"), (7, 1, "B"), (7, 2, "A")], "idCarro long, idCombustivel long, classiCarro string")
    assert sorted(r.idCombustivel for r in rentals.rental_fact(rentals_table, cars).collect()) == [1, 2]


def test_address_history_links_months_and_returns(spark, sf001):
    # Made-up rentals of one customer: A in two months, then B, then A again; one without a readable date.
    columns = spark.read.parquet(f"{sf001}/rental_rows.parquet").limit(1).drop("idLocacao", "idCliente", "cidadeCliente", "dataLocacao", "horaLocacao")
    rows = [(1, 5, "A", "2024-01-03"), (2, 5, "A", "2024-02-01"), (3, 5, None, "2024-02-01"), (4, 5, "A", "2024-04-09"), (5, 5, "C", "soon")]
    made = spark.createDataFrame(rows, "idLocacao long, idCliente long, cidadeCliente string, dataLocacao string")
    history = rentals.customer_history(made.withColumn("horaLocacao", F.lit("10:00")).crossJoin(columns)).orderBy("versao").collect()
    assert [(r.versao, r.cidadeCliente, str(r.valido_de), str(r.valido_ate), r.locacoes) for r in history] == [
        (1, "A", "2024-01-03", "2024-02-01", 2),
        (2, None, "2024-02-01", "2024-04-09", 1),
        (3, "A", "2024-04-09", "None", 1),
    ]


def test_rentals_carry_the_address_of_their_days(spark):
    # Made-up rentals: customer 1 moves between two rentals of 5 March, and customer 2 while the car is out.
    columns = "idLocacao long, idCliente long, dataLocacao string, horaLocacao string, qtdDiaria long, cidadeCliente string, estadoCliente string, paisCliente string"
    rows = [
        (1, 1, "2024-03-01", "10:00", 4, "A", None, "BR"),
        (2, 1, "2024-03-05", "09:00", 1, "A", None, "BR"),
        (3, 1, "2024-03-05", "11:00", 2, "B", "SP", "BR"),
        (4, 2, "2024-03-01", None, 30, "C", "RJ", "BR"),
        (5, 2, "2024-03-20", "08:00", 0, "D", "RJ", "BR"),
        (6, None, "2024-03-20", "08:00", 1, "E", None, None),
        (7, 2, "soon", "08:00", 1, "F", None, None),
    ]
    got = rentals.rental_addresses(spark.createDataFrame(rows, columns)).collect()
    cities = {(r.idLocacao, r.momento): r.cidade for r in got}
    expected = {1: ("A", "B"), 2: ("B", "B"), 3: ("B", "B"), 4: ("C", "D"), 5: ("D", "D"), 6: ("E", "E")}
    assert cities == {(i, m): city for i, both in expected.items() for m, city in zip(("locacao", "devolucao"), both)}
    assert len(got) == 12
