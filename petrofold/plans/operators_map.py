"""Production per real operator, through a hand-kept list of operator names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrofold.operators.lookup import broadcast_if_small
from petrofold.plans.analysis import YEAR, well_years
from petrofold.plans.filings import folded_name
from petrofold.session import work_path
from petrofold.sources.tables import overwrite_table, read_table


def resolve_operators(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every name with its operator: (company_name, operator, matched).

    Names match regardless of case, punctuation and white space. Of several
    operators the first in code point order counts; the list is applied once,
    never to its own results.
    """
    known = aliases.select(folded_name(F.col("alias_name")).alias("_folded"), "operator_name").where("_folded <> ''")
    first = broadcast_if_small(known.groupBy("_folded").agg(F.min("operator_name").alias("_operator")))
    found = names.withColumn("_folded", folded_name(F.col("company_name"))).join(first, "_folded", "left")
    return found.select("company_name", F.coalesce("_operator", "company_name").alias("operator"), F.col("_operator").isNotNull().alias("matched"))


def operator_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production, share and rank per real operator and year.

    Also writes the resolved names, the reported names that no alias matches
    and the aliases that point to different operators, for whoever keeps the list.
    """
    def write(df: DataFrame, name: str) -> DataFrame:
        return overwrite_table(df, work_path(spark, data_dir, "operators", name))

    aliases = read_table(spark, data_dir, "operator_aliases")
    per_name = write(
        well_years(spark, data_dir).groupBy("company_name", YEAR).agg(
            F.count(F.lit(1)).alias("wells"),  # a well has one row a year
            F.sum("oil_produced_bbl").alias("oil"),
            F.sum("gas_produced_mcf").alias("gas"),
            F.sum("water_produced_bbl").alias("water"),
        ),
        "production_by_name",
    )
    names = write(resolve_operators(per_name.select("company_name").where("company_name IS NOT NULL").distinct(), aliases), "resolved_names")
    write(names.where("NOT matched").select("company_name"), "unmatched_names")
    by_alias = aliases.withColumn("folded_name", folded_name(F.col("alias_name"))).where("folded_name <> ''").groupBy("folded_name")
    unclear = by_alias.agg(F.sort_array(F.collect_set("alias_name")).alias("aliases"), F.sort_array(F.collect_set("operator_name")).alias("operators"))
    write(unclear.where(F.size("operators") > 1), "conflicting_aliases")

    totals = per_name.join(names, "company_name", "left").groupBy("operator", YEAR).agg(
        F.sort_array(F.collect_set("company_name")).alias("company_names"), *[F.sum(c).alias(c) for c in ["wells", "oil", "gas", "water"]]
    )
    year = Window.partitionBy(YEAR)
    whole = F.sum("oil").over(year)
    return totals.withColumns({
        "oil_share": F.when(whole != 0, F.col("oil") / whole),
        "rank": F.rank().over(year.orderBy(F.desc("oil"))).cast("int"),
    })
