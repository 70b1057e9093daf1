"""Grouping words that differ by one letter, to find the usual spelling of each."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.operators.lookup import broadcast_if_small

# Letters are counted in so many places, and these in so many classes; a block
# holds the words with equal class counts, so that their lengths are equal too.
PLACES, CLASSES = 32, 4
# A block whose rows hold more letters than this is compared in parts.
BLOCK_LETTERS = 4_000_000
SLICE = 1024


def letter_runs(docs: DataFrame, least_letters: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of all texts, one row per occurrence: the id and word, with A-Z in lower case.

    A word is a longest run of Latin letters. Shorter words than
    ``least_letters`` are left out; NULL and empty texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}"), 0)
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def _codes(words: pd.Series) -> np.ndarray:
    """Code points, one row per word, filled up with zeros."""
    text = words.to_numpy(dtype=str)
    return text.view(np.uint32).reshape(len(text), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter; letters sharing a place are counted together."""
    row, col = np.nonzero(codes)
    at = row * PLACES + codes[row, col] % PLACES
    return np.bincount(at, minlength=len(codes) * PLACES).reshape(-1, PLACES)


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Send each word to its own block, and to the blocks that one edit can lead to.

    An edit adds a letter, or swaps one for another. Of two blocks, only the
    words of one visit the other, so no pair meets twice.
    """
    digits = np.int64(1 << 15) ** np.arange(CLASSES)
    steps = [*digits, *(a - b for a, b in permutations(digits, 2) if a > b)]
    for b in batches:
        counts = _letter_counts(_codes(b["word"]))
        own = np.minimum(np.stack([counts[:, c::CLASSES].sum(axis=1) for c in range(CLASSES)], axis=1), (1 << 15) - 1) @ digits
        for role, step in [("home", 0), ("same", 0), *(("near", s) for s in steps)]:
            yield b.assign(block=own + step, role=role)


def _one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` turns into the same row of ``b`` by one inserted, deleted or replaced letter."""
    a, b = (np.pad(m, ((0, 0), (0, 1))) for m in (a, b))
    longer = (a != 0).sum(axis=1) - (b != 0).sum(axis=1)
    short, long = np.where(longer[:, None] > 0, b, a), np.where(longer[:, None] > 0, a, b)
    differ = short != long
    before = np.arange(a.shape[1]) < differ.argmax(axis=1)[:, None]
    rest = np.pad(long[:, 1:], ((0, 0), (0, 1)))
    return np.where(longer == 0, differ.sum(axis=1) == 1, (np.abs(longer) == 1) & ((short == rest) | before).all(axis=1))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of one edit between the words at home in a block and its visitors."""
    home, visitors = rows[rows["role"] == "home"], rows[rows["role"] != "home"]
    found = [rows.iloc[:0].assign(near="", near_n=0)[["word", "n", "near", "near_n"]]]
    if len(home) and len(visitors):
        codes = _codes(rows["word"])
        if codes.max() < 256:
            codes = codes.astype(np.uint8)
        # Squares of the letter counts must be exact.
        counts = _letter_counts(codes).astype(np.float32 if codes.shape[1] < 2000 else float)
        squares = (counts**2).sum(axis=1, keepdims=True)
        here, there = np.flatnonzero(rows["role"] == "home"), np.flatnonzero(rows["role"] != "home")
        # One product gives minus the squared distance.
        right = np.hstack([2 * counts, -squares, -np.ones_like(squares)])[here].T
        left = np.hstack([counts, np.ones_like(squares), squares])[there]
        words, n, same = rows["word"].to_numpy(), rows["n"].to_numpy(), (rows["role"] == "same").to_numpy()
        for at in range(0, len(there), SLICE):
            v, h = np.nonzero(left[at : at + SLICE] @ right >= -2)
            v, h = there[v + at], here[h]
            real = _one_edit_apart(codes[v], codes[h])
            v, h = v[real], h[real]
            once = ~same[v] | (words[v] < words[h])
            for a, b in ((v[once], h[once]), (h[once], v[once])):
                found.append(pd.DataFrame({"word": words[a], "n": n[a], "near": words[b], "near_n": n[b]}))
    return pd.concat(found)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different ``words`` (word, n) one inserted, deleted or replaced letter apart.

    Returns word, n, near, near_n, each pair in both directions. Such words
    have letter counts at a squared distance of at most two, which products of
    blocks of counts find; the edit itself is then checked.
    """
    rows = words.select("word", "n").mapInPandas(_visits, "word string, n long, block long, role string")
    large = (
        rows.groupBy("block").agg(F.sum(F.length("word")).alias("letters")).where(F.col("letters") > BLOCK_LETTERS)
        .select("block", F.ceil(F.col("letters") / BLOCK_LETTERS).cast("int").alias("parts")).checkpoint()
    )
    parts = F.coalesce("parts", F.lit(1))
    own, each = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    at_home = F.col("role") == "home"
    dealt = (
        rows.join(broadcast_if_small(large), "block", "left").withColumn("parts", parts)
        .withColumns({"own": own, "each": each})
        .withColumns({"home_part": F.when(at_home, F.col("own")).otherwise(F.col("each")), "visit_part": F.when(at_home, F.col("each")).otherwise(F.col("own"))})
    )
    return dealt.select("word", "n", "role", "block", "home_part", "visit_part").groupBy("block", "home_part", "visit_part").applyInPandas(
        _compare, "word string, n long, near string, near_n long"
    )


def group_variants(occurrences: DataFrame, word_col: str = "word", least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Lead each word to its usual spelling.

    Words of at least ``least_letters`` letters that occur at least
    ``least_count`` times take part. Near words are one inserted, deleted or
    replaced letter apart. A word's form is its most frequent near word (of
    equals the first in code-point order) if that is at least ``times`` as
    frequent as the word, else NULL.

    Returns word, form, root (where following forms ends; the word itself if it
    has none), n, n_near (near words) and form_n. Each occurrence is one row;
    NULL words and other columns are ignored; an empty table gives no rows.
    """
    words = (
        occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= least_letters)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    )
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best")["col1"] >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best")["col1"]).alias("form_n"),
    ).checkpoint()
    # Each round doubles the steps that a word has gone; forms grow in frequency, so rounds are few.
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
