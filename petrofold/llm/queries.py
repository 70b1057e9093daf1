"""Ready-made jobs of the text operators on the ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.llm import exact_dedup, katz, line_dedup, mixing, ngram_join, packing, phrases, sharding, token_counts, top_k, toxicity, whitening
from petrofold.session import shared_dir
from petrofold.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _remainder(id_col: str = "doc_id"):
    """Which fifth of the documents a row belongs to, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5, F.lit(2))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of its sources with weights 3, 1 and 2 in turn."""
    return mixing.taken_words(read_table(spark, data_dir, "documents"))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because other documents hold them too."""
    found = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a fifth of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    weights = toxicity.train(docs, labels.where(_remainder() != 0))
    return toxicity.score(docs, weights).select(
        "doc_id", (_remainder() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        _tokenizer("piece_bpe_32k.model", tokenizer_dir),
        shared_dir(spark) + "/petrofold/token_counts",
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model that never saw a fifth of them."""
    held_out = _remainder() == 1
    docs = read_table(spark, data_dir, "documents")
    return katz.score_texts(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal size, with copies of a text in one shard."""
    found = sharding.shard_documents(read_table(spark, data_dir, "documents"), 8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their five-word sequences."""
    return ngram_join.near_copies(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four uncorrelated components of largest variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and how many of their words do."""
    found = phrases.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
