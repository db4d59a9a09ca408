"""Box office of films that lack one, estimated from their budget and franchise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.aggregates import exact_mean
from lakeworks.plans.franchises import money_double, records
from lakeworks.session import materialize, read_named

#: Every record whose id is divisible by this is held out to test the estimates.
HELD_OUT = 5
#: A franchise moves its estimates in full only with many more films than this.
SHRINK = 20
#: Estimates stay finite: exp(700) is near the largest double.
LARGEST_LOG = 700.0


def known_amount(text: str) -> Column:
    """Money text as a finite number above 0, or null."""
    amount = money_double(text)
    return F.when((amount > 0) & (amount < float("inf")), amount)


def missing_box_office(details: DataFrame) -> DataFrame:
    """Estimated box office of records without one ('ausente') and of held-out ones ('teste').

    The logarithm of the box office is fitted as a line over that of the budget, and each
    franchise adds its films' mean distance from the line, drawn towards 0 where films are
    few. Only records with a known box office that are not held out are learned from; without
    any, the budget itself is the estimate. Records without a known budget are left out.
    Sums are exact decimals, so a rerun gives the same estimates.
    """
    films = materialize(
        records(details.drop("source_path")).select(
            "id",
            "titulo",
            "franquia",
            F.ln(known_amount("orcamento")).alias("x"),
            F.coalesce(known_amount("bilheteira"), known_amount("receita")).alias("valor"),
        ).filter(F.col("x").isNotNull())
    )
    held_out = F.col("id") % HELD_OUT == 0
    learned = films.filter(F.col("valor").isNotNull() & ~held_out).withColumn("y", F.ln("valor"))
    means = learned.agg(*(exact_mean(c).alias(n) for n, c in {
        "mx": F.col("x"), "my": F.col("y"), "mxx": F.col("x") * F.col("x"), "mxy": F.col("x") * F.col("y")
    }.items()))
    spread = F.col("mxx") - F.col("mx") * F.col("mx")
    slope = F.when(spread > 1e-9, (F.col("mxy") - F.col("mx") * F.col("my")) / spread).otherwise(1.0)
    line = F.broadcast(means.select(slope.alias("slope"), "mx", "my"))  # one row
    fitted = F.coalesce(F.col("my") + F.col("slope") * (F.col("x") - F.col("mx")), F.col("x"))

    distance = learned.crossJoin(line).select("franquia", (F.col("y") - fitted).alias("d"))
    n = F.count(F.lit(1))
    franchises = distance.groupBy("franquia").agg((exact_mean("d") * n / (n + SHRINK)).alias("shift"))

    asked = films.filter(F.col("valor").isNull() | held_out).crossJoin(line).join(franchises, "franquia", "left")
    log_estimate = fitted + F.coalesce("shift", F.lit(0.0))
    return asked.select(
        "id",
        "titulo",
        F.when(F.col("valor").isNull(), "ausente").otherwise("teste").alias("situacao"),
        "valor",
        F.exp(F.greatest(F.least(log_estimate, F.lit(LARGEST_LOG)), F.lit(-LARGEST_LOG))).alias("estimativa"),
    )


def run_missing_box_office(spark: SparkSession, root: str) -> DataFrame:
    return missing_box_office(read_named(spark, root, "detail_records"))
