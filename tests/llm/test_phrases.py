"""Phrase search and contamination against a plain search, on made-up texts with odd rows."""

import random
import re
import string
import time

import pytest
from pyspark.sql import functions as F

from petrofold.llm.phrases import find_contamination, find_phrases, terms_of
from tests.llm.plain import ASCII_LOWER

terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))


def plain(docs, items, window):
    out = []
    for i, text in docs:
        words, hit, held = terms(text), set(), set()
        for item, phrase in items:
            t = terms(phrase)
            size = min(window, len(t))
            for a in range(len(t) - size + 1 if t else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == t[a : a + size]:
                        hit |= set(range(b, b + size))
                        held |= {str(item)} - {"None"}
        out.append((i, len(words), len(hit), len(held), sorted(held), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [10, 3, 1])
def test_contamination(spark, window):
    r = random.Random(4)
    sentence = lambda n: " ".join(r.choice(["the", "The", "of", "a", "été", "x9", "blue", "green"]) for _ in range(n))
    items = [(i, sentence(r.choice([2, 9, 10, 14]))) for i in range(12)] + [(12, None), (13, ""), (14, "  ... "), (None, "quite another phrase"), (3, "held twice by one id")]
    docs = []
    for i in range(60):
        held = r.choice(items)[1] or ""
        docs.append((i, [sentence(40), f"{sentence(9)}, {held.upper()}--{held}; {sentence(3)}", held][i % 3]))
    docs += [(60, None), (61, ""), (62, "held twice by one id. " * 3000), (None, "quite another phrase"), (0, docs[0][1]), (0, "quite another phrase, then")]
    table = spark.createDataFrame([(i, t, "clash", 7) for i, t in docs], "doc_id long, text string, places string, row int").repartition(4)
    got = find_contamination(table, spark.createDataFrame(items, "item_id long, text string"), window)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, window)


def test_words_near_their_places(spark):
    docs = spark.createDataFrame([(1, "so the quick brown fox ran"), (2, "so the quick and brown fox ran"), (3, "quick fox and the brown"), (4, "fox")], "doc_id long, text string")
    wanted = spark.createDataFrame([("the quick brown fox",), ("",)], "phrase string")
    found = lambda slack: {r.id for r in find_phrases(docs, wanted, slack).collect()}
    assert found(0) == {1} and found(1) == {1, 2} and found(4) == {1, 2} and found(5) == {1, 2, 3}


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, none).collect()] == [(1, 2, 0, 0, [], False)]
    assert find_contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_word_characters(spark):
    text = " ".join(f"a{chr(c)}B" for c in [*range(0x250), 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF])
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert table.select(terms_of(F.col("text"))).first()[0] == terms(text)
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(table, none).first().n_words == len(terms(text))


def test_splitting_is_as_fast_as_finding_letters(spark):
    texts = spark.range(0, 800, 1, 8).select(F.concat(F.col("id").cast("string"), F.repeat(F.lit(" The quick brown fox, it ran."), 1000)).alias("text")).cache()
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)

    def seconds(words):
        begun = time.perf_counter()
        texts.agg(F.sum(F.size(words))).collect()
        return time.perf_counter() - begun

    ways = terms_of(F.col("text")), F.regexp_extract_all(lowered, F.lit("[a-z]+"), 0)
    split, letters = (min(seconds(way) for _ in range(4)) for way in ways)
    texts.unpersist()
    assert split < 3 * letters
