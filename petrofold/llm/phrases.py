"""Finding phrases of a test set in a corpus, through a positional inverted index."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrofold.llm.rows import text_or_empty
from petrofold.operators.lookup import broadcast_if_small
from petrofold.session import shared_dir

# Letters, digits and everything beyond ASCII. Java matches the negated class of
# all other characters several times slower.
TERM = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# So many posting lists of a phrase are intersected, from its rarest term on.
LISTS = 2


def terms_of(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(TERM), 0)


def _row_keys(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("row")]


def store_postings(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write where each of ``terms`` (term) stands in each document, and return a scan of that index.

    One row per occurrence: id, row (a hash of the text, telling apart rows
    that share an id), pos (from 0) and term (a hash). The table lies in the
    shared folder, so later steps never split the texts again.
    """
    spark = docs.sparkSession
    path = f"{shared_dir(spark)}/petrofold/postings/{uuid.uuid4().hex}"
    spelled = docs.select(*_row_keys(id_col, text_col), F.posexplode(terms_of(text_or_empty(text_col))).alias("pos", "term"))
    found = spelled.join(broadcast_if_small(terms.select("term").distinct()), "term", "left_semi")
    found.select("id", "row", "pos", F.xxhash64("term").alias("term")).write.parquet(path)
    return spark.read.parquet(path)


def find_phrases(docs: DataFrame, phrases: DataFrame, slack: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all occurrences of ``phrases`` (phrase: words in lower case, joined by single spaces).

    The posting lists of a phrase's rarest terms are shifted by each term's
    place in the phrase and intersected; what is left is compared with the
    text word by word. With ``slack``, a phrase also matches where each word
    stands at most so many words from its place, counted from the rarest one.

    Returns id, row, and places: an array of (start, size, phrase), start
    counting words from 0, for each document that holds any. A phrase is found
    wherever it stands, also within or across others. Repeated rows of one id
    and text come once. NULL counts as an empty text.
    """
    known = phrases.where(F.length("phrase") > 0).select("phrase", F.xxhash64("phrase").alias("key")).distinct()
    spelled = known.select("key", F.posexplode(F.split("phrase", " ")).alias("at", "term"))
    index = store_postings(docs, spelled, id_col, text_col)
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    rarest = F.row_number().over(Window.partitionBy("key").orderBy(F.coalesce("n", F.lit(0)), "at"))
    lists = (
        spelled.withColumn("term", F.xxhash64("term")).distinct().join(counts, "term", "left")
        .withColumn("nth", rarest).where(F.col("nth") <= LISTS)
        .select("key", "at", "term", "nth", F.least(F.count("*").over(Window.partitionBy("key")), F.lit(LISTS)).alias("lists"))
        .checkpoint()
    )
    start = F.col("pos") - F.col("at")
    moved = start if slack == 0 else F.explode(F.when(F.col("nth") == 1, F.array(start)).otherwise(F.sequence(start - slack, start + slack)))
    met = (
        index.join(broadcast_if_small(lists), "term").select("id", "row", "key", "nth", "lists", moved.alias("start"))
        .where(F.col("start") >= -slack)
        .groupBy("id", "row", "key", "start").agg(F.bit_or(F.expr("shiftleft(1, nth - 1)")).alias("met"), F.max("lists").alias("lists"))
        .where(F.col("met") == F.expr("shiftleft(1, lists) - 1"))
    )
    places = (
        met.join(broadcast_if_small(known), "key")
        .groupBy("id", "row").agg(F.collect_set(F.struct("start", F.size(F.split("phrase", " ")).alias("size"), "phrase")).alias("places"))
    )

    def stands(words: Column, place: Column) -> Column:
        term = lambda k: F.get(F.split(place["phrase"], " "), k)
        first = lambda k: F.greatest(place["start"] + k - slack, F.lit(0))
        near = lambda k: F.slice(words, first(k) + 1, F.greatest(place["start"] + k + slack - first(k) + 1, F.lit(0)))
        return F.forall(F.sequence(F.lit(0), place["size"] - 1), lambda k: F.array_contains(near(k), term(k)))

    # The outer transform splits each text once.
    exact = F.transform(F.array(terms_of(F.col("text"))), lambda words: F.filter("places", lambda place: stands(words, place)))[0]
    texts = docs.select(*_row_keys(id_col, text_col), text_or_empty(text_col).alias("text")).alias("d")
    same = F.col("d.id").eqNullSafe(F.col("p.id")) & (F.col("d.row") == F.col("p.row"))
    found = texts.join(places.alias("p"), same).select("d.id", "d.row", exact.alias("places"))
    return found.where(F.size("places") > 0).dropDuplicates(["id", "row"])


def _covered(places: Column) -> Column:
    """How many words lie inside any of the places."""
    step = lambda done, p: F.struct(
        F.greatest(done["end"], p["start"] + p["size"]).alias("end"),
        (done["n"] + F.greatest(p["start"] + p["size"] - F.greatest(done["end"], p["start"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(F.array_sort(places), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda done: done["n"])


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Find the test items of which any ``window`` consecutive words stand in a document.

    An item of fewer words, but not none, must stand there whole. Returns one
    row per document row: the id, n_words, n_hit (words inside any such
    passage), n_items, items (their ids as sorted strings) and contaminated.

    NULL and empty texts have no words. Items without an id count for n_hit
    alone; items sharing an id count as one. Repeated rows, and rows without an
    id, each get their result. An empty table gives no rows, an empty test set
    no hits. Other columns are ignored.
    """
    words = items.select(F.col(item_col).cast("string").alias("item"), terms_of(text_or_empty(item_text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    windows = words.select("item", "words", F.explode(starts).alias("at")).select(
        "item", F.array_join(F.slice("words", F.col("at") + 1, window), " ").alias("phrase")
    ).distinct().checkpoint()
    hits = find_phrases(docs, windows, id_col=id_col, text_col=text_col)
    found = (
        hits.select("id", "row", _covered(F.col("places")).alias("n_hit"), F.explode(F.array_distinct("places.phrase")).alias("phrase"))
        .join(broadcast_if_small(windows), "phrase")
        .groupBy("id", "row").agg(F.max("n_hit").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    every = docs.select(*_row_keys(id_col, text_col), F.regexp_count(text_or_empty(text_col), F.lit(TERM)).cast("long").alias("n_words")).alias("d")
    same = F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.row") == F.col("f.row"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    list_of = F.coalesce("items", F.array().cast("array<string>"))
    return every.join(found.alias("f"), same, "left").select(
        F.col("d.id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(list_of).cast("long").alias("n_items"), list_of.alias("items"), (n_hit > 0).alias("contaminated")
    )
