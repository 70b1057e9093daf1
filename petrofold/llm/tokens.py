"""Exact token ids and counts at the speed of a dictionary.

Both vocabularies used here never join characters across a space: the words
of a text can be encoded one by one. Words repeat, so each task remembers
what it has encoded and asks the tokenizer library for new words only.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable

import numpy as np


class WordMemo:
    """Remembers ``encode(words)`` per word; at most ``limit`` words stay between batches."""

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 800_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def look_up(self, texts: list[list[str]]) -> list[list]:
        new = list(set().union(*texts).difference(self.known))
        for at in range(0, len(new), 50_000):
            some = new[at : at + 50_000]
            self.known.update(zip(some, self.encode(some)))
        out = [list(map(self.known.__getitem__, words)) for words in texts]
        if len(self.known) > self.limit:
            for word in new:
                del self.known[word]
        return out


class IdEncoder:
    """Token ids of texts by a ``tokenizers`` file, as little-endian unsigned 32-bit bytes.

    For tokenizers that drop white space and split words before merging. New
    words are encoded a hundred at a time, as one text with a control character
    between them, whose token shows where the ids of each word end.
    """

    _MARK = "\x01"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(self._MARK, add_special_tokens=False).ids
        # Every Python process of an executor has a memory of its own, so it stays small.
        self.memo = WordMemo(self._encode, limit=250_000)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> list[bytes]:
        groups = [words[at : at + 100] for at in range(0, len(words), 100)]
        out = []
        for group, ids in zip(groups, self._ids([f" {self._MARK} ".join(g) for g in groups])):
            marks = np.flatnonzero(np.isin(ids, self.mark))
            if len(marks) != len(group) - 1:  # a word holds the mark itself
                out += [found.tobytes() for found in self._ids(group)]
                continue
            data, start = ids.tobytes(), 0
            for end in [*(4 * marks).tolist(), len(data)]:
                out.append(data[start:end])
                start = end + 4
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for at in range(0, len(texts), 256):  # the words of so many texts are in memory at once
            words = [t.replace("\n", " ").split(" ") for t in texts[at : at + 256]]
            out += [b"".join(ids) for ids in self.memo.look_up(words)]
        return out


@functools.lru_cache(maxsize=1)
def id_encoder(path: str) -> IdEncoder:
    """The encoder of this Python process, so that later tasks know the words of earlier ones."""
    return IdEncoder(path)


class TokenCounter:
    """Token counts of texts by a ``sentencepiece`` model file, without added tokens."""

    _UNIT = re.compile(" +[^ ]*")

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        # Words can be encoded on their own if no piece goes on past a word's end.
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.memo = WordMemo(lambda words: map(len, self.model.encode(words, num_threads=1)))
        self.memo.known[""] = 1  # what is left of a single space that ends a text

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return [len(ids) for ids in self.model.encode(texts, num_threads=1)]
        return [sum(n) for n in self.memo.look_up([self._units(t) for t in texts])]

    def _units(self, text: str) -> list[str]:
        """Parts to encode on their own. The model puts a space before each, so they come without their first one."""
        if "▁" in text:  # the model's own sign for a space
            return [text]
        if "  " in text or text[:1] == " ":
            return [u[1:] for u in self._UNIT.findall(" " + text)]
        return text.split(" ") if text else []
