"""Mixing document sources to target weights.

Each source is one long stream of words, cut into fixed-length blocks. A
source's slots in the mix are dealt to output shards by a multinomial draw,
its slots run through a pseudorandom permutation of its block numbers, pass
after pass, and slots meet blocks in a join on the block number. All steps are
built-in expressions; no source is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrofold.llm.rows import WORD, running_totals, shuffle_width, text_or_empty
from petrofold.operators.lookup import broadcast_if_small

ROUNDS = 16


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0..size-1, chosen by ``key``.

    Swap-or-not shuffle (Hoang, Morris, Rogaway 2012): each round pairs all
    numbers and a hash of the pair decides whether its two numbers trade
    places, so any size works and nothing is stored.
    """

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        trade = F.pmod(F.xxhash64(F.lit(1), r, F.greatest(x, partner), *key), F.lit(2)) == 0
        return F.when(trade, partner).otherwise(x)

    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), index, swap)


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: source, source_no, source_size, target (in words).

    Sources in code-point order (NULL last) get the weights in turn and split
    ``share`` times all words by weight. No target exceeds ``most`` times the
    source's words; what is cut off goes to the others by weight. Sorted by
    how soon they fill up, the sources before the highest water level are
    full and the others get their weight times that level.
    """
    # One row per source from here on, so the unpartitioned windows stay small.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
        .withColumn("full", F.lit(float(most)) * F.col("source_size"))
    )
    filling = Window.orderBy(F.col("full") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    return (
        totals.withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_spent", F.coalesce(F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.max((F.col("_all") - F.col("_spent")) / F.col("_open")).over(everything))
        .select("source", "source_no", "source_size", F.least("full", F.col("_level") * F.col("weight")).alias("target"))
    )


def place_documents(docs: DataFrame, id_col: str, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Documents with size, source_size, target and their place in the source's word stream.

    Needs columns ``source`` and ``size``. ``doc_no`` numbers a source's rows
    and ``first_word`` is the place of the row's first word.
    """
    targets = source_targets(docs, weights, share, most)
    targets = broadcast_if_small(targets)
    numbered = docs.join(targets, docs["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    return running_totals(
        numbered.withColumn("_one", F.lit(1)), "source_no", [id_col, "size"], {"_one": "doc_no", "size": "first_word"}
    ).drop("_one")


def mix(placed: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix: one row per document piece in a slot of an output shard.

    Returns shard, slot (within the source's part of the shard), pass (how
    often the source had been used up before), source_no, doc_no, start (the
    piece's first word in its document) and length. The last block of a source
    may be short. A source's words in the mix differ from its target by at
    most one block.
    """
    size, block = F.col("source_size"), F.lit(block_words)
    sources = (
        placed.where("size > 0").groupBy("source_no").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("blocks", F.ceil(size / block))
        .withColumn("slots", F.round(F.col("target") / size * F.col("blocks")).cast("long"))
        .select("source_no", "blocks", "slots")
    )
    width = shuffle_width(placed)
    total = F.sum("slots").over(Window.partitionBy())
    runs = (
        sources.withColumn("shards", F.ceil(total / F.lit(shard_slots)))
        .where("slots > 0")
        .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / F.lit(shard_slots)))))
        .repartition(width, "source_no", "run")
    )
    # Each slot of a source picks its shard: multinomial counts per shard whose
    # sum over the shards is exactly the source's number of slots.
    first = F.col("run") * shard_slots
    draws = (
        runs.withColumn("i", F.explode(F.sequence(first, F.least(first + shard_slots, F.col("slots")) - 1)))
        .groupBy("source_no", "blocks", F.pmod(F.xxhash64(F.lit(seed), "source_no", "i"), F.col("shards")).alias("shard"))
        .agg(F.count("*").alias("drawn"))
    )
    up_to = Window.partitionBy("source_no").orderBy("shard")
    slots = (
        draws.withColumn("index", F.sum("drawn").over(up_to) - F.col("drawn"))
        .repartition(width, "source_no", "shard")
        .select("source_no", "blocks", "shard", "index", F.explode(F.sequence(F.lit(0).cast("long"), F.col("drawn") - 1)).alias("slot"))
        .withColumn("index", F.col("index") + F.col("slot"))
        .withColumn("pass", F.floor(F.col("index") / F.col("blocks")))
        .withColumn("block", permuted(F.pmod("index", "blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.col("pass")))
        .select("source_no", "block", "shard", "slot", "pass")
    )
    at, end = F.col("first_word"), F.col("first_word") + F.col("size")
    pieces = (
        placed.where("size > 0")
        .select("source_no", "doc_no", "first_word", "size", F.explode(F.sequence(F.floor(at / block), F.floor((end - 1) / block))).alias("block"))
        .withColumn("start", F.greatest(F.col("block") * block - at, F.lit(0)))
        .withColumn("length", F.least((F.col("block") + 1) * block, end) - at - F.col("start"))
        .select("source_no", "block", "doc_no", "start", "length")
    )
    # Spark takes the exploded slots for a small table; they grow with the mix.
    return slots.hint("merge").join(pieces, ["source_no", "block"]).drop("block")


def taken_words(
    docs: DataFrame,
    id_col: str = "doc_id",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shard_slots: int = 16384,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Every input row gives one row: the id, size, source_size, target and
    taken. NULL and empty texts have size 0 and are never taken; a NULL source
    is a source of its own; repeated rows and ids are mixed as separate
    documents; an empty table gives no rows. Other columns are ignored.
    """
    sized = docs.select(F.col(id_col), "source", F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("size"))
    placed = place_documents(sized.checkpoint(), id_col, weights, share, most).checkpoint()
    taken = mix(placed, block_words, shard_slots, seed).groupBy("source_no", "doc_no").agg(F.sum("length").alias("taken"))
    return placed.join(taken, ["source_no", "doc_no"], "left").select(
        id_col, "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.0,
    most: float = 2.0,
    block_words: int = 64,
    shard_slots: int = 16384,
    seed: int = 17,
) -> DataFrame:
    """The mix as documents: one row per unbroken run of a row's taken words, for each pass over its source.

    A row taken whole keeps its text unchanged; of others each run of words
    that follow each other is a text of its own, with the white space after
    them, so no text hides a gap. Rows without words are not in the mix. Rows
    equal in id, source and text are placed once and all get what is taken of
    it. All input columns are kept; an empty table gives no rows.
    """
    row = F.xxhash64(text_or_empty("text"))
    sized = docs.select(F.col(id_col), "source", F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("size"), row.alias("_row"))
    placed = place_documents(sized.distinct().checkpoint(), id_col, weights, share, most).checkpoint()
    parts = (
        mix(placed, block_words, shard_slots, seed)
        .groupBy("source_no", "doc_no", "pass")
        .agg(F.collect_list("start").alias("_starts"), F.collect_list(F.col("start") + F.col("length")).alias("_ends"), F.sum("length").alias("_taken"))
        # Where one piece ends and another starts, the run goes on.
        .withColumn("_from", F.sort_array(F.array_except("_starts", "_ends")))
        .withColumn("_to", F.sort_array(F.array_except("_ends", "_starts")))
        .join(placed, ["source_no", "doc_no"])
        .select("_row", F.col(id_col).alias("_id"), F.col("source").alias("_source"), "_from", "_to", (F.col("_taken") == F.col("size")).alias("_whole"))
    )
    joined = docs.join(parts, (row == parts["_row"]) & docs[id_col].eqNullSafe(parts["_id"]) & docs["source"].eqNullSafe(parts["_source"]))
    # The outer transform binds the list of words once per row.
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    run = lambda w: lambda start, end: F.array_join(F.slice(w, (start + 1).cast("int"), (end - start).cast("int")), "")
    cut = F.transform(F.array(words), lambda w: F.zip_with("_from", "_to", run(w)))[0]
    texts = F.when(F.col("_whole"), F.array("text")).otherwise(cut)
    # No list is empty; a plain explode would build each one twice to check that.
    return joined.withColumn("text", F.explode_outer(texts)).select(*docs.columns)
