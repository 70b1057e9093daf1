"""Scoring texts with a Katz backoff language model.

Every training token and every pair of neighbouring tokens is counted, however
rare. A word is predicted from the word before it: seen pairs by Good-Turing
discounted counts, others by the backoff weight of the context times the
word's own probability. All probabilities of a context sum to one.

The counts lie in a table partitioned by the hash of the word or pair. Texts
are looked up in chunks: a chunk sends each distinct word and pair once to the
part that counts it, and the part answers with the total. So a frequent word
weighs no more than a rare one and no task holds the whole table.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrofold.llm.rows import text_or_empty
from petrofold.llm.words import ngram_hashes, word_hashes

# Counts above this one are not discounted.
DISCOUNTED = 5
# Ends every text, and so is also the context of a text's first word.
END = np.uint64(0)
# Texts are looked up together until they hold this many tokens.
CHUNK_TOKENS = 1 << 21
# Tokens of all texts for each part of the table of counts.
PART_TOKENS = 1 << 20
WORDS, PAIRS = 0, 1


def tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(text), END)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, first bytes first: high bytes are mostly alike.

    Low bytes seldom repeat in longer runs, so only runs of one byte are looked for.
    """
    squeeze = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return squeeze.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()) + squeeze.flush()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes by their distances, which are shorter."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _in_order(answers: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    """The answers of all parts, in the order of the keys that were asked."""
    return np.concatenate([np.empty(0, kind), *(unpacked(a, kind) for a in answers.sort_values("part")[column])])


def _slices(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Where the keys of each part lie among sorted keys; a part is a range of hashes."""
    parts, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    for part, a, b in zip(parts.tolist(), starts, [*starts[1:], len(keys)]):
        yield part, slice(a, b)


def _by_frequency(times: np.ndarray) -> np.ndarray:
    """The places of words, the most frequent word first."""
    return np.argsort(-times, kind="stable")


def _chunks(rows: DataFrame) -> DataFrame:
    """Texts put together: their distinct words, how often each occurs, and each token's rank by frequency.

    Most tokens have a low rank, which packs better than a place among the hashes.
    """

    def chunk(ids: list, learn: list, found: list) -> pd.DataFrame:
        words, at, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        rank = np.empty(len(words), np.int32)
        rank[_by_frequency(times)] = np.arange(len(words), dtype=np.int32)
        lengths = np.array([len(t) for t in found], np.int64)
        return pd.DataFrame({
            "chunk": [uuid.uuid4().hex], "size": [len(at)], "ids": [ids], "learn": [packed(np.array(learn, bool))],
            "lengths": [packed(lengths)], "words": [packed_keys(words)], "times": [packed(times)], "tokens": [packed(rank[at])],
        })

    def put_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, learn, found, size = [], [], [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids.append(row.id)
                learn.append(row.learn)
                found.append(tokens(row.text))
                size += len(found[-1])
                if size >= CHUNK_TOKENS:
                    yield chunk(ids, learn, found)
                    ids, learn, found, size = [], [], [], 0
        if ids:
            yield chunk(ids, learn, found)

    return rows.mapInPandas(put_together, "chunk string, size long, ids array<string>, learn binary, lengths binary, words binary, times binary, tokens binary")


class Chunk:
    """An unpacked chunk with its distinct pairs.

    ``token`` and ``before`` are places in ``words``, ``pair`` is each token's
    place in ``pairs`` and ``first`` a token where each pair is found.
    """

    def __init__(self, row):
        self.words = unpacked_keys(row.words)
        self.token = _by_frequency(unpacked(row.times, np.int64)).astype(np.int32)[unpacked(row.tokens, np.int32)]
        self.lengths, self.learn = unpacked(row.lengths, np.int64), unpacked(row.learn, bool)
        self.before = np.append(np.int32(0), self.token[:-1])  # END is the least hash
        self.pairs, self.first, self.pair = np.unique(
            ngram_hashes(np.append(END, self.words[self.token]), 2), return_index=True, return_inverse=True
        )


def _asked(chunks: DataFrame, bits: int) -> DataFrame:
    """Each chunk's distinct words and pairs with their counts in its training texts, by part."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                c = Chunk(row)
                learnt = np.repeat(c.learn, c.lengths)
                for kind, keys, at in ((WORDS, c.words, c.token), (PAIRS, c.pairs, c.pair)):
                    times = np.bincount(at[learnt], minlength=len(keys))
                    yield pd.DataFrame(
                        [(kind, part, row.chunk, packed_keys(keys[s]), packed(times[s])) for part, s in _slices(keys, bits)],
                        columns=["kind", "part", "chunk", "keys", "times"],
                    )

    return chunks.select("chunk", "learn", "lengths", "words", "times", "tokens").mapInPandas(ask, "kind int, part long, chunk string, keys binary, times binary")


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """Total counts of one part, for each chunk that asked.

    ``own`` marks each seen key in one chunk only; ``total`` and ``seen`` (how
    many keys have each count) are over these, so they can be summed.
    """
    keys, times = [unpacked_keys(k) for k in rows["keys"]], np.concatenate([unpacked(t, np.int64) for t in rows["times"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, at, times)
    learnt, own = np.flatnonzero(times), np.zeros(len(times), bool)
    own[learnt[np.unique(at[learnt], return_index=True)[1]]] = True
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    out = []
    for n, mine in zip(np.split(totals[at], cuts), np.split(own, cuts)):
        seen = np.bincount(np.minimum(n[mine], DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        out.append((packed(n), packed(mine), int(n[mine].sum()), seen.tolist()))
    return pd.concat([rows[["kind", "part", "chunk"]].reset_index(drop=True), pd.DataFrame(out, columns=["counts", "own", "total", "seen"])], axis=1)


def discounts(seen: dict[int, int]) -> list[float]:
    """The factor for each count up to ``DISCOUNTED``, from how many pairs have each count.

    Katz's form of the Good-Turing estimate. Where few pairs make it leave the
    range from 0 to 1, half a count is taken off instead.
    """
    n = [seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut < 1 else 0.0
        out.append(d if 0 < d < 1 else (r - 0.5) / r)
    return out


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts by a model learnt from the rows where ``learn`` holds.

    Returns one row per input row: the id, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability by single-token counts plus a half) and score (by the backoff
    model). NULL and empty texts hold the end alone; repeated rows are scored
    each; without training rows every token has probability 1; an empty table
    gives no rows; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType
    chunks = _chunks(
        docs.select(F.col(id_col).cast("string").alias("id"), text_or_empty(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    ).checkpoint()
    size = chunks.agg(F.sum("size")).first()[0] or 0
    bits = max(1, (size // PART_TOKENS).bit_length())
    answers = _asked(chunks, bits).groupBy("kind", "part").applyInPandas(
        _count, "kind int, part long, chunk string, counts binary, own binary, total long, seen array<long>"
    ).checkpoint()
    sums = {
        r[0]: r[1:]
        for r in answers.groupBy("kind").agg(F.sum("total"), *[F.sum(F.col("seen")[r]) for r in range(DISCOUNTED + 3)]).collect()
    }
    total, *kinds = sums.get(WORDS, (0,))
    whole = total + 0.5 * (sum(kinds) + 1)  # all unseen words share one half
    kept = np.array([0.0, *discounts(dict(enumerate(sums.get(PAIRS, (0,))[1:]))), 1.0])

    def start(chunk: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        """Score what needs no backoff weight; note which weights are owed to which text."""
        c = Chunk(next(chunk.itertuples(index=False)))
        of_words, of_pairs = counted[counted["kind"] == WORDS], counted[counted["kind"] == PAIRS]
        times, n = _in_order(of_words, "counts", np.int64), _in_order(of_pairs, "counts", np.int64)
        own = _in_order(of_pairs, "own", bool)
        single = (times + 0.5) / whole
        context, word = c.before[c.first], c.token[c.first]
        # One more than was seen, so that every context keeps something for unseen words.
        p = kept[np.minimum(n, DISCOUNTED + 1)] * n / (times[context] + 1)
        value = np.log10(np.where(n > 0, p, single[word]))
        owed = np.flatnonzero(((n == 0) & (times[context] > 0))[c.pair])
        asks = np.zeros(len(c.words), bool)
        asks[c.before[owed]] = True
        needed = asks.copy()
        needed[context[own]] = True
        of_context = lambda x: np.bincount(context[own], x[own], len(c.words))[needed]
        starts = np.cumsum(c.lengths) - c.lengths
        per_text = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({
            "chunk": chunk["chunk"], "ids": chunk["ids"], "lengths": chunk["lengths"],
            "known": [packed(per_text((times > 0)[c.token].astype(np.int64)))],
            "base": [packed(per_text(np.log10(single)[c.token]))], "score": [packed(per_text(value[c.pair]))],
            "owed_text": [packed(np.repeat(np.arange(len(starts), dtype=np.int32), c.lengths)[owed])],
            "owed": [packed((np.cumsum(needed) - 1)[c.before[owed]].astype(np.int32))],
            "contexts": [packed_keys(c.words[needed])], "asks": [packed(asks[needed])],
            # Twice the counts plus a half of the words seen after the context: whole numbers pack well.
            "seen": [packed(of_context(p))], "covered": [packed(of_context(2 * times[word] + 1).astype(np.int64))],
        })

    started = chunks.groupBy("chunk").cogroup(answers.select("kind", "part", "chunk", "counts", "own").groupBy("chunk")).applyInPandas(
        start,
        "chunk string, ids array<string>, lengths binary, known binary, base binary, score binary, "
        "owed_text binary, owed binary, contexts binary, asks binary, seen binary, covered binary",
    ).checkpoint()

    def ask_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys, asks = unpacked_keys(row.contexts), unpacked(row.asks, bool)
                seen, covered = unpacked(row.seen, float), unpacked(row.covered, np.int64)
                yield pd.DataFrame(
                    [(part, row.chunk, packed_keys(keys[s]), packed(asks[s]), packed(seen[s]), packed(covered[s])) for part, s in _slices(keys, bits)],
                    columns=["part", "chunk", "keys", "asks", "seen", "covered"],
                )

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        """The log of each context's backoff weight, for each chunk that asks; 0 for those that only add to the sums."""
        keys = [unpacked_keys(k) for k in rows["keys"]]
        at = np.unique(np.concatenate(keys), return_inverse=True)[1]
        asks, seen, covered = (np.concatenate([unpacked(x, kind) for x in rows[c]]) for c, kind in (("asks", bool), ("seen", float), ("covered", np.int64)))
        weights = np.log10((1 - np.bincount(at, seen)) * whole / (whole - np.bincount(at, covered) / 2))[at] * asks
        out = np.split(weights, np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"part": rows["part"], "chunk": rows["chunk"], "weights": [packed(w) for w in out]})

    def finish(chunk: pd.DataFrame, weighed: pd.DataFrame) -> pd.DataFrame:
        row, weights = next(chunk.itertuples(index=False)), _in_order(weighed, "weights", float)
        score = unpacked(row.score, float)
        score = score + np.bincount(unpacked(row.owed_text, np.int32), weights[unpacked(row.owed, np.int32)], len(score))
        return pd.DataFrame({
            "id": row.ids, "n_tokens": unpacked(row.lengths, np.int64), "n_known": unpacked(row.known, np.int64),
            "train_tokens": total, "base_score": unpacked(row.base, float), "score": score,
        })

    weights = started.select("chunk", "contexts", "asks", "seen", "covered").mapInPandas(
        ask_weights, "part long, chunk string, keys binary, asks binary, seen binary, covered binary"
    ).groupBy("part").applyInPandas(weigh, "part long, chunk string, weights binary")
    return (
        started.drop("contexts", "asks", "seen", "covered").groupBy("chunk").cogroup(weights.groupBy("chunk"))
        .applyInPandas(finish, "id string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_col)
    )
