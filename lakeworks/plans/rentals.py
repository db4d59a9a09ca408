"""Car-rental star: normalize flat rental records and model them.

Each entity is the distinct rows of its columns, a single aggregate with
map-side combine. Customers are heavily skewed in the rental records, but no
step groups or joins on the customer; the fact joins rentals to cars on the
car id, after both sides are made distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.joins import as_of_join, key_violations, orphan_keys
from lakeworks.operators.ranking import top_k
from lakeworks.session import materialize, read_named, run_dir
from lakeworks.sources.sinks import write_tables

ENTITIES = {
    "customer": ["idCliente", "nomeCliente", "cidadeCliente", "estadoCliente", "paisCliente"],
    "car": ["idCarro", "idCombustivel", "classiCarro", "marcaCarro", "modeloCarro", "anoCarro"],
    "fuel": ["idCombustivel", "tipoCombustivel"],
    "seller": ["idVendedor", "nomeVendedor", "sexoVendedor", "estadoVendedor"],
    "rental": ["idLocacao", "idCliente", "idCarro", "idVendedor", "dataLocacao", "horaLocacao", "qtdDiaria", "vlrDiaria"],
}
PRIMARY_KEYS = {"customer": "idCliente", "car": "idCarro", "fuel": "idCombustivel", "seller": "idVendedor", "rental": "idLocacao"}
FACT_COLUMNS = [
    "idLocacao",
    "idCliente",
    "idCarro",
    "idVendedor",
    "idCombustivel",
    "dataLocacao",
    "horaLocacao",
    "qtdDiaria",
    "vlrDiaria",
]


def normalize_rentals(flat: DataFrame) -> dict[str, DataFrame]:
    """Split flat rental records into customer, car, fuel, seller and rental tables."""
    return {name: flat.select(*cols).distinct() for name, cols in ENTITIES.items()}


def rental_fact(rentals: DataFrame, cars: DataFrame) -> DataFrame:
    """Distinct rentals with each fuel key recorded for the rented car.

    ``rentals`` and ``cars`` are the distinct entity tables. A car recorded
    with two fuels gives two fact rows; one recorded twice with other
    attributes gives one. A rental whose car has no row keeps a null fuel key.
    """
    fuels = cars.select("idCarro", "idCombustivel").distinct()
    return rentals.join(fuels, "idCarro", "left").select(*FACT_COLUMNS)


def rental_dimensions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Customer, car, fuel and seller dimensions (distinct rows of each entity)."""
    return {f"dim_{name}": tables[name] for name in ("customer", "car", "fuel", "seller")}


def rental_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated primary keys of already normalized tables."""
    return key_violations({name: (tables[name], pk) for name, pk in PRIMARY_KEYS.items()})


def rental_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Rentals whose customer, car or seller key has no row in its table."""
    parts = []
    for fk, parent in (("idCliente", "customer"), ("idCarro", "car"), ("idVendedor", "seller")):
        orphans = orphan_keys(tables["rental"], fk, tables[parent], PRIMARY_KEYS[parent])
        parts.append(orphans.select(F.lit(parent).alias("tabela"), F.col(fk).cast("bigint").alias("chave"), "idLocacao"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_rental_star(flat: DataFrame, root: str) -> DataFrame:
    """Write the normalized tables, the four dimensions, the fact and the key report under ``root``.

    The distinct rental records are checkpointed once to the shared folder and
    feed every table. Returns the written fact.
    """
    base = materialize(flat.select(*sorted({c for cols in ENTITIES.values() for c in cols})).distinct())
    tables = normalize_rentals(base)
    paths = write_tables(
        {
            **{f"tb_{name}": df for name, df in tables.items()},
            **rental_dimensions(tables),
            "fato_locacao": rental_fact(tables["rental"], tables["car"]),
            "key_violations": rental_key_violations(tables),
            "orphan_keys": rental_orphans(tables),
        },
        root,
    )
    return flat.sparkSession.read.parquet(paths["fato_locacao"])


def totals_by_seller(flat: DataFrame) -> DataFrame:
    """Rentals, rental days and revenue per seller (null sellers form one group).

    Equal rental ids are copies, so the distinct records needed here are the
    distinct rows of the four columns used.
    """
    rentals = flat.select("idLocacao", "idVendedor", "qtdDiaria", "vlrDiaria").distinct()
    return rentals.groupBy("idVendedor").agg(
        F.count_distinct("idLocacao").alias("locacoes"),
        F.sum("qtdDiaria").cast("bigint").alias("diarias"),
        F.sum(F.col("qtdDiaria").cast("bigint") * F.col("vlrDiaria")).cast("bigint").alias("receita"),
    )


def revenue_by_month(flat: DataFrame) -> DataFrame:
    """Rentals, rental days and revenue per calendar month of the rental date (undated rentals left out)."""
    rentals = flat.select("idLocacao", "dataLocacao", "qtdDiaria", "vlrDiaria").distinct()
    dated = rentals.withColumn("mes", F.date_format(F.try_to_date("dataLocacao", "yyyy-MM-dd"), "yyyy-MM"))
    return dated.filter(F.col("mes").isNotNull()).groupBy("mes").agg(
        F.count_distinct("idLocacao").alias("locacoes"),
        F.sum("qtdDiaria").cast("bigint").alias("diarias"),
        F.sum(F.col("qtdDiaria").cast("bigint") * F.col("vlrDiaria")).cast("bigint").alias("receita"),
    )


def top_customers(flat: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most distinct rentals, ties by smaller customer id.

    A few customers hold most rentals; counting is a partial aggregate, so
    their rows are combined in each task before the shuffle, and the top-k
    keeps k rows per task.
    """
    per_customer = flat.select("idCliente", "idLocacao").distinct().groupBy("idCliente").agg(
        F.count(F.lit(1)).alias("locacoes")
    )
    return top_k(per_customer, k, [("locacoes", False), ("idCliente", True)]).select(
        F.col("rank").cast("int"), "idCliente", "locacoes"
    )


ADDRESS = ["cidadeCliente", "estadoCliente", "paisCliente"]


def customer_history(flat: DataFrame) -> DataFrame:
    """Versions of each customer's address with the dates between which each held.

    A version starts where a rental's address differs from that of the rental before. A few
    customers hold most rentals, so rentals are compared within each customer's months, and
    the months are then linked by their last address. Only the starts of versions, which are
    few, are ordered per customer.
    """
    rows = _dated(flat).select(
        "idCliente", F.trunc("dia", "month").alias("mes"), F.struct(*ADDRESS).alias("endereco"),
        F.struct("dia", "horaLocacao", "idLocacao", *ADDRESS).alias("ordem"),
    )
    rows = materialize(rows)
    months = rows.groupBy("idCliente", "mes").agg(F.count(F.lit(1)).alias("n"), F.max("ordem").alias("ultimo"))
    by_month, customer = Window.partitionBy("idCliente").orderBy("mes"), Window.partitionBy("idCliente")
    months = months.select(
        F.col("idCliente").alias("cliente"),
        F.col("mes").alias("mes_"),
        F.lag(F.struct(*[F.col(f"ultimo.{c}") for c in ADDRESS])).over(by_month).alias("endereco_antes"),
        (F.sum("n").over(by_month) - F.col("n")).alias("antes"),
        F.sum("n").over(customer).alias("total"),
    )
    in_month = Window.partitionBy("idCliente", "mes").orderBy("ordem")
    placed = rows.withColumns({"lugar": F.row_number().over(in_month), "anterior": F.lag("endereco").over(in_month)})
    linked = placed.join(months, placed["idCliente"].eqNullSafe(months["cliente"]) & (placed["mes"] == months["mes_"]))
    before = F.when(F.col("lugar") == 1, F.col("endereco_antes")).otherwise(F.col("anterior"))
    starts = linked.filter(~before.eqNullSafe(F.col("endereco"))).withColumn("lugar", F.col("antes") + F.col("lugar"))
    versions = Window.partitionBy("idCliente").orderBy("lugar")
    return starts.select(
        "idCliente",
        F.row_number().over(versions).alias("versao"),
        "endereco.*",
        F.col("ordem.dia").alias("valido_de"),
        F.lead("ordem.dia").over(versions).alias("valido_ate"),
        (F.lead("lugar").over(versions) - F.col("lugar")).alias("locacoes"),
        (F.col("total") + 1 - F.col("lugar")).alias("restantes"),
    ).withColumn("locacoes", F.coalesce("locacoes", "restantes")).drop("restantes")


def _dated(flat: DataFrame) -> DataFrame:
    """Distinct rentals with a readable date, which becomes ``dia``."""
    return flat.distinct().withColumn("dia", F.expr("try_to_date(dataLocacao, 'yyyy-MM-dd')")).filter(F.col("dia").isNotNull())


def rental_addresses(flat: DataFrame) -> DataFrame:
    """Two rows per rental: the customer's address on the day the car goes out and on the day it is due back.

    The address on a day is that of the customer's last rental up to then.
    """
    rentals = materialize(_dated(flat))
    moments = F.array(
        F.struct(F.lit("locacao").alias("momento"), F.col("dia").alias("data")),
        F.struct(F.lit("devolucao").alias("momento"), F.date_add("dia", F.col("qtdDiaria").cast("int")).alias("data")),
    )
    asked = rentals.select("idLocacao", "idCliente", F.explode(moments).alias("m")).select("idLocacao", "m.momento", "idCliente", "m.data")
    versions = rentals.select("idCliente", "dia", "horaLocacao", "idLocacao", *ADDRESS)
    found = as_of_join(asked, versions, "idCliente", "data", "dia", ["horaLocacao", "idLocacao"], ADDRESS)
    return found.withColumnsRenamed(dict(zip(ADDRESS, ("cidade", "estado", "pais"))))


def car_occupancy(flat: DataFrame) -> DataFrame:
    """Per car and month, the days on which it is out, those on which it is booked twice, and the share of days out.

    A rental holds its car for ``qtdDiaria`` days from its date on. Days are counted per car
    and day first, which spreads a car with very many rentals over its days.
    """
    held = _dated(flat).filter(F.col("qtdDiaria") > 0)
    last = F.date_add("dia", F.col("qtdDiaria").cast("int") - 1)
    days = held.select("idCarro", F.explode(F.sequence("dia", last)).alias("dia")).groupBy("idCarro", "dia").agg(F.count(F.lit(1)).alias("n"))
    month = F.trunc("dia", "month")
    per_month = days.groupBy("idCarro", month.alias("inicio")).agg(
        F.count(F.lit(1)).cast("int").alias("dias_ocupados"), F.count_if(F.col("n") > 1).cast("int").alias("dias_em_conflito")
    )
    return per_month.select(
        "idCarro",
        F.date_format("inicio", "yyyy-MM").alias("mes"),
        "dias_ocupados",
        "dias_em_conflito",
        (F.col("dias_ocupados") / F.dayofmonth(F.last_day("inicio"))).alias("ocupacao"),
    )


# ---------------------------------------------------------------- jobs on tables


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "rental_rows")


def run_rental_star_model(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    return build_rental_star(_flat(spark, root), lake or run_dir(spark, "rental_star_model"))


def run_rental_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return normalize_rentals(_flat(spark, root))["customer"]


def run_rental_car_dimension(spark: SparkSession, root: str) -> DataFrame:
    return normalize_rentals(_flat(spark, root))["car"]


def run_rental_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return rental_key_violations(normalize_rentals(_flat(spark, root)))


def run_rental_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(_flat(spark, root))


def run_rental_addresses_as_of(spark: SparkSession, root: str) -> DataFrame:
    return rental_addresses(_flat(spark, root))


def run_car_occupancy_by_month(spark: SparkSession, root: str) -> DataFrame:
    return car_occupancy(_flat(spark, root))


def run_rental_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_month(_flat(spark, root))


def run_top_customers_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(_flat(spark, root))


def run_rental_totals_by_seller(spark: SparkSession, root: str) -> DataFrame:
    return totals_by_seller(_flat(spark, root))
