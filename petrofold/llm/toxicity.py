"""A toxicity classifier: FTRL-proximal logistic regression on hashed words.

Features are the words of a text and their first letters, pairs of neighbours
and pairs with one word between them, hashed into a fixed number of places. Per-coordinate learning
rates and an L1 penalty leave few weights, which every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.words import LETTERS, mixed, ngram_hashes, word_hashes

BITS = 22
STEM_BYTES = 5
# The classifier learns from at most this many labelled documents of each class,
# those whose ids have the smallest hashes.
SAMPLE_PER_CLASS = 10_000


def places(text: str | None) -> np.ndarray:
    """The places of a text's features, repeats included."""
    words = word_hashes(text, LETTERS)
    skips = mixed(words[:-2] * np.uint64(5) + words[2:])
    stems = mixed(word_hashes(text, LETTERS, STEM_BYTES))
    return (np.concatenate([words, stems, ngram_hashes(words, 2), skips]) >> np.uint64(64 - BITS)).astype(np.uint32)


class Ftrl:
    """Follow-the-regularised-leader for logistic loss (McMahan et al. 2013).

    The default rate and penalty made the fewest errors in cross-validation.
    """

    def __init__(self, alpha: float = 0.25, beta: float = 1.0, l1: float = 24.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        self.bias = 0.0

    def weights(self, at) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int, importance: float) -> None:
        w = self.weights(at)
        g = importance * (1 / (1 + np.exp(-np.clip(self.bias + w.sum(), -35, 35))) - label)
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g
        self.bias -= 0.02 * g


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", epochs: int = 4) -> DataFrame:
    """Learn weights from labelled documents: rows (place, weight), place -1 holding the bias.

    Labels other than 0 and 1 and labels without a document are ignored; of
    repeated labels of one id the largest counts. Unless both classes are there,
    nothing can be learnt and there are no weights. Texts are turned into
    features where they are read; one task then learns from the bounded sample.
    """
    one_each = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("_label"))
    order = F.xxhash64(id_col)
    pick = lambda label: one_each.where(F.col("_label") == label).orderBy(order, id_col).limit(SAMPLE_PER_CLASS)
    sample = F.broadcast(pick(0).unionByName(pick(1)))
    texts = docs.select(id_col, "text").join(sample, id_col).select(order.alias("at"), F.col("_label").alias("label"), "text")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"at": b["at"], "label": b["label"], "places": [np.unique(places(t)).tobytes() for t in b["text"]]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(label, np.frombuffer(p, np.uint32)) for b in batches for label, p in zip(b["label"], b["places"])]
        model = Ftrl()
        # Both classes weigh the same, however rare toxic texts are.
        counts = np.bincount([label for label, _ in rows], minlength=2)
        if not counts.all():
            return
        importance = counts.sum() / 2 / counts
        for _ in range(epochs):
            for label, found in rows:
                model.learn(found, label, importance[label])
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"place": [-1, *kept], "weight": [model.bias, *weights[kept]]})

    found = texts.mapInPandas(extract, "at long, label int, places binary")
    return found.repartition(1).sortWithinPartitions("at", "places").mapInPandas(learn, "place long, weight double")


def score(docs: DataFrame, weights: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row.

    Whole texts are scored; NULL and empty texts get the score of a text
    without features, and without weights every score is 0. Repeated rows are
    scored each; other columns are kept, but for an earlier ``score``.
    """
    rows = weights.collect()  # at most 2**BITS, a few thousand after the L1 penalty
    model = docs.sparkSession.sparkContext.broadcast({r[0]: r[1] for r in rows})

    @F.pandas_udf("double")
    def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = dict(model.value)
        if not known:
            yield from (pd.Series(0.0, index=t.index) for t in batches)
            return
        bias = known.pop(-1, 0.0)
        table = np.zeros(1 << BITS)
        table[np.array(list(known), np.int64)] = list(known.values())
        used = table != 0

        def one(text: str | None) -> float:
            at = places(text)
            return bias + table[np.unique(at[used[at]])].sum()

        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip([one(t) for t in texts], -35, 35))))

    return docs.withColumn("score", toxic(F.col(text_col)))
