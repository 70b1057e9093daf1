"""Finding documents that share most of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.components import components
from petrofold.llm.rows import text_or_empty
from petrofold.llm.words import mixed, ngram_hashes, word_hashes

TREES = 24
DEEPEST = 12
# A group of possible copies above this size is compared in blocks of it.
BLOCK_TEXTS = 512


def prefix_length(similarity: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """Shorten the matched prefix until a pair of the given similarity is met with the target recall.

    Two texts agree on each hash with a probability equal to their similarity,
    so they share a prefix of k hashes in one of the trees with probability
    1 - (1 - similarity**k) ** trees.
    """
    k = deepest
    while k > 1 and 1 - (1 - similarity**k) ** trees < recall:
        k -= 1
    return k


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct hashes of a text's word n-grams; a shorter text counts as one n-gram."""
    found = word_hashes(text)
    return np.unique(ngram_hashes(found, min(words, max(len(found), 1))))


def _tree_keys(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash per tree of the prefix of the text's MinHash signature."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.array([(low * f).min() for f in factors.ravel()], np.uint64).reshape(factors.shape)
    out = np.arange(len(factors), dtype=np.uint64)
    for k in range(factors.shape[1]):
        out = mixed(out * np.uint64(3) + least[:, k])
    return out.view(np.int64)


def _compare(key, texts: pd.DataFrame, words: int, similarity: float) -> pd.DataFrame:
    """Verify all pairs of a group, or of two blocks of one, by their full sets of n-grams."""
    first, second = key[1], key[2]
    texts = texts.drop_duplicates("node")
    sets = [shingles(t, words) for t in texts["text"]]
    nodes, block = texts["node"].to_numpy(), texts["block"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, grams = np.unique(np.concatenate(sets), return_inverse=True)
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    has = np.zeros(grams.max() + 1, np.int32)
    for i in range(len(nodes)):
        own = grams[starts[i] : starts[i] + sizes[i]]
        has[own] = 1
        shared = np.add.reduceat(has[grams], starts)
        has[own] = 0
        linked = shared >= similarity * (sizes[i] + sizes - shared) - 1e-9
        linked[i] = False
        if first != second:  # pairs within a block are counted where the block meets itself
            linked &= block != block[i]
        links[i] = linked.sum()
        together = np.unique(root[np.append(np.flatnonzero(linked), i)])
        if len(together) > 1:
            root[np.isin(root, together)] = together[0]
    return pd.DataFrame({"node": nodes, "root": nodes[root], "links": links})


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of their word n-grams of ``similarity`` or more.

    Candidates share a prefix of MinHashes in one of several trees. All prefixes
    have one length, worked out beforehand so that pairs at the threshold are
    met with the target ``recall``. Groups of
    candidates are then compared in full, large ones block by block, so each
    link is exact and no list of pairs is ever written.

    Returns one row per input row: the id, class_id (the smallest id among all
    directly or indirectly linked documents), n_links (the number of other
    different texts linked directly), text_hash and text_class, the smallest
    text hash of the class. Equal texts share a class. Texts without words
    link to none but their copies; NULL counts as empty. An empty table gives
    no rows; other columns are ignored.
    """
    depth = prefix_length(similarity, recall)
    factors = np.random.default_rng(5).integers(0, 1 << 31, (TREES, depth), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys = [_tree_keys(g, factors).tolist() if len(g := shingles(t, words)) else [] for t in b["text"]]
            yield pd.DataFrame({"node": b["node"], "keys": keys})

    prefixes = (
        rows.select("node", "text").mapInPandas(sign, "node long, keys array<long>")
        .select("node", F.explode("keys").alias("key")).distinct().checkpoint()
    )
    shared = prefixes.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b")
    groups = components(prefixes.join(shared, "key").select(F.col("node").alias("a"), "b")).checkpoint()
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = groups.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # One row carries each text: the one with the smallest id.
    carriers = rows.join(members, "node").groupBy("node", "root", "blocks", "block").agg(F.min("text").alias("text"))
    other = F.col("other")
    paired = carriers.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", other).alias("first"), F.greatest("block", other).alias("second"), "node", "block", "text"
    )
    verified = (
        paired.groupBy("root", "first", "second")
        .applyInPandas(lambda key, pdf: _compare(key, pdf, words, similarity), "node long, root long, links long")
        .checkpoint()
    )
    links = verified.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    labelled = (
        rows.select("id", "node").join(classes, "node", "left").join(links, "node", "left")
        .select("id", F.col("node").alias("text_hash"), F.coalesce("root", "node").alias("text_class"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )
    least = labelled.groupBy("text_class").agg(F.min("id").alias("class_id"))
    return labelled.join(least, "text_class").select(F.col("id").alias(id_col), "class_id", "n_links", "text_hash", "text_class")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """Keep one document of each class of near copies: the one with the largest id.

    That is also the one in which a line shared by many documents stays. All
    columns are kept. Repeated rows stay once. Where no document of a class
    has an id, the one with the largest text hash stays.
    """
    best = F.max(F.struct(F.col(id_col).alias("id"), "text_hash"))
    kept = near_copies(docs, id_col, text_col, **limits).groupBy("text_class").agg(best.alias("k")).select(
        F.col("k.id").alias("_id"), F.col("k.text_hash").alias("_hash")
    )
    hashed = docs.withColumn("_hash", F.xxhash64(text_or_empty(text_col)))
    return hashed.join(kept, "_hash").where(F.col(id_col).eqNullSafe(F.col("_id"))).dropDuplicates(["_hash"]).select(*docs.columns)
