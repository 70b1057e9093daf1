"""Exact quantiles and histograms from one sorted table, computed without one big group.

Spark's exact ``percentile`` merges every distinct value of a group into one
final task. Here the distinct values (with their counts) are range-
partitioned over the cluster, so a group larger than any one task spans many
partitions:

1. count rows per (group, value);
2. range-partition by (group, value) and give each value its running count
   inside its partition (a window per partition, bounded by partition size);
3. add the rows of the group's earlier partitions (a tiny per-partition
   table), which gives every distinct value its global rank interval;
4. look up the two order statistics around position q * (n - 1) for each
   requested q with a broadcast of the (small, size-checked) target list.

``value_ranks`` does steps 1 to 3 once; quantiles, bins and moments all follow
from its distinct values, which are far fewer than the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrofold.operators.lookup import broadcast_if_small
from petrofold.session import ensure_checkpoint_dir


def value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each distinct non-null ``value`` of a group with the ranks that its rows take.

    Columns: keys, value, _start (rows before it), _end (those and its own)
    and _n (rows of the group).
    """
    keys = list(keys)
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    # The partition numbers are read twice below and must agree, so they are stored.
    ensure_checkpoint_dir(spark)
    ranged = counted.repartitionByRange(parts, *keys, value).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_cum", F.sum("_c").over(Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    )
    per_part = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pc"))
    before = F.sum("_pc").over(Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_part.select("_pid", *keys, F.coalesce(before, F.lit(0)).alias("_off"), F.sum("_pc").over(Window.partitionBy(*keys)).alias("_n"))
    off = broadcast_if_small(offsets.select("_pid", *[F.col(k).alias(f"_o_{k}") for k in keys], "_off", "_n").withColumnRenamed("_pid", "_opid"))
    on = [F.col("_pid") == F.col("_opid")] + [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    return local.join(off, on).select(
        *keys, value, (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_start"), (F.col("_off") + F.col("_cum")).alias("_end"), "_n"
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """``ranked_quantiles`` of rows that were not ranked before."""
    return ranked_quantiles(value_ranks(df, keys, value), keys, value, qs)


def ranked_quantiles(ranks: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """(keys..., q, value): the q-quantile of ``value`` per group, NULLs ignored.

    Matches linear interpolation between the order statistics at positions
    floor and ceil of q * (n - 1), counted from 0 (pandas' default).
    """
    keys = list(keys)
    totals = ranks.where(F.col("_start") == 0).select(*keys, "_n")
    pos = F.col("q") * (F.col("_n") - 1)
    targets = totals.select(*keys, "_n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")).select(
        *keys, "q", pos.alias("_pos"), F.floor(pos).alias("_lo"), F.ceil(pos).alias("_hi")
    )
    side = targets.select(*keys, "q", "_pos", F.explode(F.array(F.struct(F.lit(0).alias("w"), F.col("_lo").alias("r")), F.struct(F.lit(1).alias("w"), F.col("_hi").alias("r")))).alias("_t"))
    side = broadcast_if_small(side.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "q", "_pos", "_t.w", "_t.r"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [(F.col("r") >= F.col("_start")) & (F.col("r") < F.col("_end"))]
    hits = ranks.join(side, cond).select(*[F.col(f"_k_{k}").alias(k) for k in keys], "q", "_pos", "w", F.col(value).alias("_v"))
    out = hits.groupBy(*keys, "q", "_pos").agg(
        F.max(F.when(F.col("w") == 0, F.col("_v"))).alias("_vlo"), F.max(F.when(F.col("w") == 1, F.col("_v"))).alias("_vhi")
    )
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    return out.select(*keys, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).cast("double").alias(value))
