"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.tokens import id_encoder

# Documents whose last pieces are packed together; bounds a task's memory.
PACKED_TOGETHER = 8192


class OpenWindows:
    """Open windows by remaining room, in a segment tree that counts them."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the fullest window with room for ``need``."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Place pieces, longest first, each where the least room is left.

    Returns each piece's window and offset and the number of windows.
    """
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenWindows(length), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = tree.take_tightest(need)
        if found is None:
            found, used = (length, used), used + 1
        room, window[i] = found
        offset[i] = length - room
        if room > need:
            tree.add(room - need, int(window[i]))
    return window, offset, used


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pack all documents' tokens into sequences of at most ``length`` tokens.

    A document's ids end with ``end_id``. Whole windows are cut off first and
    fill a sequence each; the rest of each document is placed by best-fit
    decreasing. Every input partition packs its own documents, some thousand at
    a time, so nothing is shuffled; a sequence never spans two partitions.

    Returns one row per piece: the id, start, length, doc_tokens, sequence_id,
    offset and token_ids (little-endian unsigned 32-bit). NULL and empty texts
    hold the end id alone; repeated rows are packed each; an empty table gives
    no rows; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = id_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def packed() -> pd.DataFrame:
            nonlocal sequence
            window, offset, used = best_fit_decreasing(np.array([len(w[2]) // 4 for w in waiting]), length)
            out = pd.DataFrame(waiting, columns=["id", "start", "token_ids", "doc_tokens"])
            out["sequence_id"], out["offset"] = window + sequence, offset
            sequence += used
            waiting.clear()
            return out

        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.iloc[at : at + 1024]
                whole = []
                for doc, ids in zip(some["id"], encoder.encode(some["text"].tolist())):
                    ids += end
                    tokens = len(ids) // 4
                    full = tokens - tokens % length
                    for start in range(0, full, length):
                        whole.append((doc, start, ids[4 * start : 4 * (start + length)], tokens, sequence, 0))
                        sequence += 1
                    if tokens > full:
                        waiting.append((doc, full, ids[4 * full :], tokens))
                if whole:
                    yield pd.DataFrame(whole, columns=["id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"])
                if len(waiting) >= PACKED_TOGETHER:
                    yield packed()
        if waiting:
            yield packed()

    # Ids travel as text: pandas would turn integers next to NULLs into floats.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "id string, start long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return texts.mapInPandas(pack, schema).select(
        F.col("id").cast(id_type).alias(id_col), "start", (F.length("token_ids") / 4).cast("long").alias("length"), "doc_tokens", "sequence_id", "offset", "token_ids"
    )
