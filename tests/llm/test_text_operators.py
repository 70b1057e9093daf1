"""The text operators against plain versions, on small invented tables with odd rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrofold.llm import exact_dedup, katz, line_dedup, mixing, ngram_join, packing, sharding, token_counts, top_k, toxicity
from petrofold.llm.components import components
from petrofold.llm.words import PIECE_BYTES, word_hashes
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, h1 string, n long"


def invented(n=120):
    """Made-up documents: copies, near copies, shared lines, NULLs, empty and long texts."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefgé") for _ in range(r.randint(1, 6)))
    line = lambda k: " ".join(word() for _ in range(k))
    footer = "  This FOOTER line is found in a great many of the documents\t"
    texts = [None, "", "", " \n\t ", "one", "a b c d", "ab " * 9000]
    base = line(60)
    for i in range(n):
        kind = i % 6
        near = base.split(" ")
        near[r.randrange(60)] = word()
        texts.append([line(r.randint(1, 90)), line(20) + "\n" + footer + "\n" + line(4), base, " ".join(near), f"{footer.upper()}\n{line(30)}", line(9) + "\n\n" + line(3)][kind])
    return [(i * 7, t, None, [None, "x", "y", "zz"][i % 4], "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def pairs(rows):
    return [(r[0], r[1]) for r in rows]


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_shared_lines(docs, pairs):
    out = line_dedup.drop_shared_lines(docs)
    got = found(out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256)))
    assert got == plain.shared_lines(pairs)
    assert sum(r[2] for r in got) > 30


@pytest.mark.parametrize("hot_copies", [20_000, 3])
def test_exact_copies_also_when_sorted_in_several_runs(docs, pairs, hot_copies):
    assert found(exact_dedup.mark_copies(docs, hot_copies=hot_copies)) == sorted(plain.exact_copies(pairs), key=str)


def test_near_copies(docs, pairs, monkeypatch):
    want = plain.near_copies(pairs)
    for block in (512, 8):
        monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
        got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_copies(docs).collect()}
        assert got == want
    kept = {r.doc_id for r in ngram_join.drop_near_copies(docs).collect()}
    assert kept == {max(i for i, (c, _) in want.items() if c == least) for least, _ in want.values()}


def test_a_shared_line_outlives_its_near_copies(spark):
    """Made-up texts; the last of five holders of a line has an earlier near copy."""
    line = "this long line stands in five of the documents here"
    text = lambda i, n=200: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(i, f"{text(i)}\n{line}") for i in range(1, 5)] + [(0, text(9)), (9, f"{text(9)}\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    thinned = line_dedup.drop_shared_lines(docs).select("doc_id", F.col("kept_text").alias("text"))
    left = ngram_join.drop_near_copies(thinned).collect()
    assert {r.doc_id for r in left} == {1, 2, 3, 4, 9}
    assert sum(line in r.text for r in left) == 1


def test_mixing(docs, rows):
    size = {r[0]: len(plain.words(r[1])) for r in rows}
    source = {r[0]: r[3] for r in rows}
    sizes = {s: sum(n for i, n in size.items() if source[i] == s) for s in set(source.values())}
    want, got = plain.targets(sizes), mixing.taken_words(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mixing.taken_words(docs).collect())
    for s in sizes:
        mine = [r for r in got if source[r.doc_id] == s]
        assert all(r.size == size[r.doc_id] and r.taken <= 2 * r.size and abs(r.target - want[s]) < 1e-6 for r in mine)
        assert abs(sum(r.taken for r in mine) - want[s]) <= 130
    mixed = mixing.mixed_documents(docs, share=1.0)
    assert mixed.columns == docs.columns
    assert abs(sum(len(plain.words(r.text)) for r in mixed.collect()) - sum(sizes.values())) <= 500


def test_mixed_texts_hide_no_gap(spark):
    """Made-up texts of numbered words, so that a gap shows as a jump."""
    rows = [(i, " ".join(f"{i}-{k}" for k in range(1000)), "ab"[i % 2]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(docs, weights=(1, 4), share=0.5).collect()
    assert abs(sum(len(plain.words(r.text)) for r in got) - 6000) <= 130
    whole = {r[0]: r[1] for r in rows}
    assert len(got) > 12 and all(r.text in whole[r.doc_id] for r in got)
    taken = [w for r in got for w in plain.words(r.text)]
    assert len(taken) == len(set(taken))
    # Runs are as long as they can be: none begins where another ends.
    ends = {plain.words(r.text)[-1] for r in got}
    before = lambda w: "-".join([w.split("-")[0], str(int(w.split("-")[1]) - 1)])
    assert not any(before(plain.words(r.text)[0]) in ends for r in got)


def test_permutation_hits_every_number_once(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_shards(docs, pairs):
    got = sharding.shard_documents(docs, 4).collect()
    text = {i: t or "" for i, t in pairs}
    assert all(r.size == len(text[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) for r in got)
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert len(got) == len(pairs)


def test_packing_keeps_every_token_once(docs, pairs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at = Tokenizer.from_file(path), {}
    got = packing.pack_documents(docs, path, length=256).collect()
    for r in got:
        at.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.token_ids, "<u4").tolist()
    for i, text in pairs:
        assert sum((at[i][s] for s in sorted(at[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    windows = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert windows.get(r.sequence_id, 0) == r.offset
        windows[r.sequence_id] = r.offset + r.length
    assert max(windows.values()) <= 256


def test_best_fit_takes_the_tightest_window():
    window, offset, used = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert used == 2 and window.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_token_counts_with_and_without_a_cache(docs, pairs, tmp_path):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    want = sorted(((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in pairs), key=str)
    for _ in range(2):
        assert found(token_counts.count_tokens(docs, path, str(tmp_path / "cache"))) == want


def test_language_model(docs, pairs):
    learn = F.col("doc_id") % 5 != 0
    got = {r.doc_id: r for r in katz.score_texts(docs, learn).collect()}
    for i, (n, known, total, base) in plain.single_token_scores(pairs, lambda i: i % 5 != 0).items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (n, known, total)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score <= 0


@pytest.mark.parametrize("chunk_tokens", [1 << 21, 50])
def test_language_model_counts_every_pair_of_words(spark, docs, pairs, monkeypatch, chunk_tokens):
    monkeypatch.setattr(katz, "CHUNK_TOKENS", chunk_tokens)
    monkeypatch.setattr(katz, "PART_TOKENS", 1000)
    used = []
    discounts = katz.discounts
    monkeypatch.setattr(katz, "discounts", lambda seen: used.append(discounts(seen)) or used[-1])
    got = {r.doc_id: r.score for r in katz.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    assert got == pytest.approx(plain.pair_scores(pairs, lambda i: i % 5 != 0, used[0]), rel=1e-9)


def test_frequent_words_take_little_space(spark):
    """Made-up text: the nth of 5000 words occurs about 20,000 / n times, in any order."""
    words = np.random.default_rng(1).permutation(np.repeat(np.arange(1, 5001), 20_000 // np.arange(1, 5001)))
    texts = spark.createDataFrame([("1", " ".join(f"w{n}" for n in words), True)], "id string, text string, learn boolean")
    chunk = katz._chunks(texts).first()
    assert len(chunk.tokens) + len(chunk.times) < 1.4 * len(words)
    assert (katz.Chunk(chunk).words[katz.Chunk(chunk).token] == katz.tokens(" ".join(f"w{n}" for n in words))).all()


def test_order_of_rare_words_matters(spark):
    """Made-up texts; each rare word is far below a ten-thousandth of all tokens."""
    rows = [(i, "common words again " * 2000) for i in range(10)] + [(10, "zorp quimble fandor"), (11, "zorp quimble fandor"), (12, "fandor quimble zorp")]
    got = {r.doc_id: r for r in katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 11).collect()}
    assert got[11].base_score == pytest.approx(got[12].base_score)
    assert got[11].score > got[12].score + 1


def test_top_k(spark):
    r = np.random.default_rng(1)
    rows = [(i, r.normal(size=8).tolist()) for i in range(300)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [1e308] * 2), (350, [])]
    rows += [(i, [0.5] * 8) for i in range(400, 420)]
    got = found(top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0))
    usable = [x for x in rows if x[0] != 303]
    assert got == sorted(plain.top_k(usable, lambda i: i % 50 == 0), key=str)


def test_clustered_vectors_skip_most_products(monkeypatch):
    """Each query of 40 made-up clusters scores only the blocks near its own, and still finds the best rows."""
    r = np.random.default_rng(2)
    centres = r.integers(-200, 200, (40, 32))
    vectors = centres[r.permutation(np.arange(4000) % 40)] + r.integers(-8, 9, (4000, 32))
    done, multiply = [], top_k._multiply
    monkeypatch.setattr(top_k, "_multiply", lambda a, b: done.append(len(a) * len(b)) or multiply(a, b))
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 100)
    order, asked = top_k.similar_together(vectors, 100), np.arange(0, 4000, 50)
    assert sorted(order) == list(range(4000))
    found = top_k.search_blocks(asked, vectors[asked], order, vectors[order], 5)
    assert sum(done) < 0.25 * len(asked) * len(vectors)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -(10**15)
    best = np.lexsort((np.broadcast_to(np.arange(4000), scores.shape), -scores), axis=1)[:, :5]
    assert found["vec_id"].tolist() == best.ravel().tolist()


def test_toxicity_on_held_out_texts(spark):
    """Invented texts; those holding one of two made-up rude words are toxic."""
    r = random.Random(5)
    make = lambda bad: " ".join(r.choice(["grumf", "blarg"]) if bad and k % 9 == 4 else r.choice("abcdefghijk") * r.randint(1, 4) for k in range(40))
    data = [(i, make(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in data] + [(None, None), (-1, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in data if i % 5] + [(7, None), (None, 1)], "doc_id long, toxic int")
    got = {x.doc_id: x.score for x in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    right = [(got[i] >= 0.5) == bool(y) for i, _, y in data if i % 5 == 0]
    assert np.mean(right) > 0.95 and 0 <= got[-1] <= 1


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_long_texts_hash_like_short_ones():
    text = "word other " * (PIECE_BYTES // 6)
    assert word_hashes(text).tolist() == word_hashes("word other").tolist() * (PIECE_BYTES // 6)


def test_empty_table_gives_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    for out in (
        line_dedup.drop_shared_lines(none), exact_dedup.mark_copies(none), ngram_join.near_copies(none), mixing.taken_words(none),
        sharding.shard_documents(none, 4), packing.pack_documents(none, folder + "/word_bpe_49k.json"),
        token_counts.count_tokens(none, folder + "/piece_bpe_32k.model", str(tmp_path / "c")), katz.score_texts(none, F.lit(True)),
        toxicity.score(none, toxicity.train(none, none.select("doc_id", F.lit(1).alias("toxic")))),
        top_k.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert out.collect() == []


def test_rows_without_ids_and_repeated_rows(spark, rows, tmp_path):
    table = spark.createDataFrame([*rows[:20], *rows[:20], (None, "a b", None, None, None, None), (None, None, None, None, None, None)], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    for out in (
        line_dedup.drop_shared_lines(table), exact_dedup.mark_copies(table), ngram_join.near_copies(table), mixing.taken_words(table),
        sharding.shard_documents(table, 4), token_counts.count_tokens(table, folder + "/piece_bpe_32k.model", str(tmp_path / "c")),
        katz.score_texts(table, F.lit(True)), packing.pack_documents(table, folder + "/word_bpe_49k.json", length=1 << 20),
    ):
        assert out.count() == 42
