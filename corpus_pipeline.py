"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.llm import line_dedup, mixing, ngram_join, packing, toxicity
from petrofold.session import shared_dir
from petrofold.sources.tables import read_table


def _narrow(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, with all others in one, so that no name meets one of a stage's own."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select("doc_id", "source", "text", F.struct(*others).alias("others"))


def _restored(found: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again, with a new text and its character count where one is given."""
    new = {"text": F.col("text")}
    if text is not None:
        new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn toxicity from the labels and drop documents that are likelier toxic than not.

    Where the labels do not show both classes, all documents stay.
    """
    weights = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return _restored(toxicity.score(_narrow(docs), weights).where("score < 0.5"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share from all but one of them."""
    found = line_dedup.drop_shared_lines(_narrow(docs))
    return _restored(found, docs, F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group sharing most five-word sequences."""
    return _restored(ngram_join.drop_near_copies(_narrow(docs)), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words from the sources by weight; a document taken twice comes twice.

    The mix is half as large again as the documents, so that few sources lose
    text to it, and long blocks leave most documents whole.
    """
    return _restored(mixing.mixed_documents(_narrow(docs), share=1.5, block_words=512), docs, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("reject_toxic", reject_toxic),
    ("drop_shared_lines", drop_shared_lines),
    ("keep_one_of_near_copies", keep_one_of_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``.

    Each stage's result is written below the shared folder and read by the
    next one, so a lost executor never repeats earlier stages.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = f"{shared_dir(spark)}/petrofold/pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
