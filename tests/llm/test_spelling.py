"""Spelling groups against a plain comparison of all words, on made-up words."""

import random
from collections import Counter

import pytest

from petrofold.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(occurrences, least_letters=5, least_count=3, times=2):
    n = {w: k for w, k in Counter(w for w in occurrences if w and len(w) >= least_letters).items() if k >= least_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= times * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_letters", [spelling.BLOCK_LETTERS, 40])
def test_variants(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    r = random.Random(6)
    words = ["".join(r.choice("abé") for _ in range(r.randint(4, 7))) for _ in range(150)] + ["x" * 3000, "x" * 3001, "x" * 2999 + "y"]
    said = [w for w in words for _ in range(r.choice([1, 3, 3, 7, 20, 50]))]
    said += ["oftenn"] * 3 + ["oftent"] * 8 + ["oftest"] * 30 + [None, "", None]
    table = spark.createDataFrame([(w, 1, "clash") for w in said], "word string, n int, near string").repartition(5)
    want = plain(said)
    assert sum(row[1] is not None for row in want) > 10 and any(row[1] != row[2] for row in want if row[1])
    assert sorted(map(tuple, spelling.group_variants(table).collect()), key=str) == want


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été,Hello-WORLDS abcd3fghij ÀLPHAS"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.letter_runs(docs).collect()) == ["fghij", "hello", "worlds", "Àlphas"]


def test_empty_table_gives_no_rows(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []
