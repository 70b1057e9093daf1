"""Following published figures back to the reports, and finding those to doubt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrofold.functions.keys import null_as_zero
from petrofold.operators.dedup import asc, best_of, desc
from petrofold.plans.analysis import WELL, YEAR, well_years
from petrofold.plans.contract import load_contract, load_null_tokens
from petrofold.plans.ingest import FILE_COLUMNS, clean_rows, file_acceptance
from petrofold.plans.marts import ATTRS, MEASURES, conform_staging, representative_order
from petrofold.sources.tables import read_table

SHORT_NAMES = dict(zip(MEASURES, ("oil", "gas", "water")))


def suspect_volumes(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Yearly volumes more than ``factor`` times above or below the median of the years around them.

    Each measure is compared with the well's own two positive volumes before
    and after; where fewer than three exist, there is nothing to compare with.
    """
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(m).alias("volume")) for m, name in SHORT_NAMES.items()]))
    volumes = well_years(spark, data_dir).select(WELL, YEAR, each).where(F.col("volume") > 0)
    in_order = Window.partitionBy(WELL, "measure").orderBy(YEAR)
    around = F.array_sort(F.array_compact(F.array(*[F.lag("volume", k).over(in_order) for k in (2, 1, -1, -2)])))
    compared = volumes.withColumn("around", around).where(F.size("around") >= 3)
    second, third = F.get("around", 1), F.get("around", 2)
    middle = F.when(F.size("around") == 3, second).otherwise((second + third) / 2)
    found = compared.withColumn("expected", middle).where((F.col("volume") > factor * F.col("expected")) | (F.col("volume") < F.col("expected") / factor))
    return found.select(WELL, YEAR, "measure", "volume", "expected", (F.col("volume") / F.col("expected")).alias("ratio"))


def trace_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row with what it adds to its well-year, and whether the well-year shows its attributes.

    Repeated rows are folded into one with their number before anything is
    cleaned, and come apart again at the end. A well-year's totals and its best
    row come from one pre-aggregated pass, so that a pooled well's many rows
    never meet in one task.
    """
    contract = load_contract(spark, data_dir)
    columns = [*FILE_COLUMNS, *contract.names]
    folded = read_table(spark, data_dir, "well_filings").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("row_id", F.xxhash64(*columns))
    clean = clean_rows(folded, contract, load_null_tokens(spark, data_dir))
    gate = file_acceptance(clean, contract)
    rows = conform_staging(clean, keep=[*FILE_COLUMNS, "copies", "row_id"]).join(gate, "source_file")

    order = [*representative_order(), *map(asc, ATTRS), asc("source_file"), asc("line_no"), desc("oil_produced_bbl"), desc("gas_produced_mcf")]
    totals = rows.where("accepted").groupBy(F.col(WELL).alias("w"), F.col(YEAR).alias("y")).agg(
        F.sum(null_as_zero(F.col("oil_produced_bbl")) * F.col("copies")).alias("year_oil"), best_of(order, ["row_id"]).alias("best")
    ).select("w", "y", "year_oil", F.col("best.row_id").alias("best_row"))
    traced = rows.join(totals, F.col(WELL).eqNullSafe(F.col("w")) & F.col(YEAR).eqNullSafe(F.col("y")), "left")
    adds = {name: F.when(F.col("accepted"), null_as_zero(F.col(m))).otherwise(0.0).alias(name) for m, name in SHORT_NAMES.items()}
    is_best = F.col("accepted") & (F.col("row_id") == F.col("best_row"))
    return traced.select(
        *FILE_COLUMNS, WELL, YEAR, "accepted", *adds.values(),
        F.when(F.col("accepted"), F.try_divide(null_as_zero(F.col("oil_produced_bbl")), F.col("year_oil"))).alias("oil_share"),
        is_best.alias("best"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).select(*FILE_COLUMNS, WELL, YEAR, "accepted", *adds, "oil_share", (F.col("best") & (F.col("copy") == 1)).alias("gives_attributes"))
